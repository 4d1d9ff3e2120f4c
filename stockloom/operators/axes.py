"""Pivot values along a low-cardinality axis, such as warehouse or snapshot date.

Jobs represent these values as one sparse, sorted array per product. The array is densified for
nested output, or flattened to one column per value for wide output.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    collect_list,
    concat,
    from_json,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from stockloom.errors import AxisTooLongError
from stockloom.functions.base import quote_identifier
from stockloom.operators.columns import disambiguate_labels

MAX_AXIS_LENGTH = 100_000


@dataclass(frozen=True)
class Axis:
    """The distinct values of a column, in ascending order."""

    name: str
    data_type: str
    values: tuple

    @classmethod
    def of(cls, df: DataFrame, name: str, max_length: int = MAX_AXIS_LENGTH) -> Axis:
        """Build an axis from a null-free column; raise if cardinality exceeds ``max_length``."""
        distinct_rows = df.select(name).distinct().limit(max_length + 1).collect()
        if len(distinct_rows) > max_length:
            raise AxisTooLongError(f"{name} has over {max_length} distinct values")
        data_type = df.schema[name].dataType.simpleString()
        return cls(name, data_type, tuple(sorted(value for (value,) in distinct_rows)))

    def literals(self) -> list[str]:
        """Return the values as SQL literals, hex-encoded so that no characters need escaping."""
        string_exprs = (
            f"string(X'{str(value).encode().hex()}')" for value in self.values
        )
        return [f"CAST({expr} AS {self.data_type})" for expr in string_exprs]

    def array(self) -> Column:
        """Return the values as a constant array, using a single literal to keep planning fast."""
        values_json = json.dumps(list(map(str, self.values)))
        return from_json(lit(values_json), "array<string>").cast(
            f"array<{self.data_type}>"
        )

    def holds(self) -> Column:
        """Return an axis membership predicate that can be pushed down to the scan."""
        return F.expr(
            f"{self.name} IN ({', '.join(self.literals())})" if self.values else "false"
        )

    def entries(
        self, measure_exprs: Sequence[Mapping[str, str]], types: Mapping[str, str]
    ) -> str:
        """Build SQL for an array with one struct per axis value and the measures in ``types``."""
        if not self.values:
            fields = ", ".join(
                f"{n}: {t}" for n, t in {self.name: self.data_type, **types}.items()
            )
            return f"CAST(array() AS array<struct<{fields}>>)"
        rows = [
            {self.name: v, **row}
            for v, row in zip(self.literals(), measure_exprs, strict=True)
        ]
        structs = [
            ", ".join(f"{sql} AS {name}" for name, sql in row.items()) for row in rows
        ]
        return f"array({', '.join(f'struct({fields})' for fields in structs)})"


def axis_per_group(df: DataFrame, group_cols: Sequence[str], name: str) -> DataFrame:
    """Collect each group's sorted, distinct values of ``name`` into the array column ``axis``."""
    return df.groupBy(*group_cols).agg(
        F.expr(f"sort_array(collect_set({name})) AS axis")
    )


def collect_along(name: str, measures: Sequence[str]) -> Column:
    """Aggregate rows into a sparse, sorted array. Rows must be unique on axis column ``name``."""
    return sort_array(collect_list(struct(name, *measures)))


def fill_along(
    axis: Column, name: str, sparse_col: str, measures: Sequence[str]
) -> Column:
    """Densify a nullable sparse array by adding a zero-filled struct for each missing axis value.

    Missing values are found by hashing and merged in as a second sorted run, so the cost is linear.
    """
    fields = ", ".join(f"{sparse_col}.{field}" for field in (name, *measures))
    present = F.expr(f"coalesce(arrays_zip({fields}), array())")
    missing = array_except(axis, F.expr(f"coalesce({sparse_col}.{name}, array())"))
    zeros = [lit(0).alias(measure) for measure in measures]
    zero_filled = transform(missing, lambda value: struct(value.alias(name), *zeros))
    is_complete = array_size(sparse_col) == size(axis)
    return when(is_complete, present).otherwise(
        sort_array(concat(present, zero_filled))
    )


class WideFormat:
    """Converts between nested format (arrays along an axis) and wide format (labelled columns).

    ``labels`` maps columns to headers, and array measures to templates such as ``"{}_available"``
    that are formatted with the axis value. Unlabelled fields use their own names.
    """

    def __init__(
        self, schema: StructType, axis: Axis | None, labels: Mapping[str, str]
    ):
        self._nested = schema
        self._axis = axis
        wide_columns = []
        for field in schema:
            if not self._follows_axis(field):
                label = labels.get(field.name, field.name)
                wide_columns.append(
                    (quote_identifier(field.name), label, field.dataType)
                )
                continue
            for idx, value in enumerate(axis.values):
                for measure in field.dataType.elementType[1:]:
                    source = f"{quote_identifier(field.name)}[{idx}].{measure.name}"
                    template = labels.get(measure.name, "{}_" + measure.name)
                    wide_columns.append(
                        (source, template.format(value), measure.dataType)
                    )
        self.sources, headers, types = zip(*wide_columns, strict=True)
        self.schema = StructType(
            list(map(StructField, disambiguate_labels(headers), types))
        )

    def _follows_axis(self, field: StructField) -> bool:
        return (
            self._axis is not None
            and isinstance(field.dataType, ArrayType)
            and isinstance(field.dataType.elementType, StructType)
            and field.dataType.elementType.names[0] == self._axis.name
        )

    def widen(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.sources).toDF(*self.schema.names)

    def nest(self, wide_df: DataFrame) -> DataFrame:
        """Convert a wide DataFrame back to nested format; the inverse of :meth:`widen`."""
        aliases = [f"_{idx}" for idx in range(len(self.schema))]
        alias_iter, columns = iter(aliases), []
        for field in self._nested:
            if self._follows_axis(field):
                types = {
                    m.name: m.dataType.simpleString()
                    for m in field.dataType.elementType[1:]
                }
                exprs = [
                    {name: next(alias_iter) for name in types}
                    for _ in self._axis.values
                ]
                columns.append(self._axis.entries(exprs, types))
            else:
                columns.append(next(alias_iter))
        alias_by_label = dict(zip(self.schema.names, aliases, strict=True))
        aliased_df = wide_df.toDF(*[alias_by_label[label] for label in wide_df.columns])
        return aliased_df.selectExpr(*columns).toDF(*self._nested.names)
