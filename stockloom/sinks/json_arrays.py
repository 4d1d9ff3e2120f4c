"""Serialize records as one indented JSON array per file, for consumers that load whole files.

Spark only writes JSON Lines, so the formatting is built from column expressions. Each file is
emitted as one row per record, so it never has to fit in memory.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lead,
    lit,
    map_entries,
    regexp_extract,
    row_number,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType, MapType, StructType

INDENT = " " * 4


def to_json_array_chunks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return consecutive rows per group whose ``payload`` chunks form a UTF-8 JSON array.

    All columns except ``keys`` and ``order_by`` become JSON fields. Nulls and non-ASCII text are
    preserved. Each group is written by a single task, so the caller must bound the group size.
    """
    record_schema = df.drop(*keys, *order_by).schema
    record_json = to_indented_json(struct(*record_schema.names), record_schema, depth=1)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    prefix = when(row_number().over(window) == 1, f"[\n{INDENT}").otherwise(
        f",\n{INDENT}"
    )
    suffix = when(lead(lit(True)).over(window), "").otherwise("\n]")
    payload = concat(prefix, "text", suffix).cast("binary").alias("payload")
    chunks_df = df.select(*keys, *order_by, record_json.alias("text")).select(
        *keys, *order_by, payload
    )
    return chunks_df.sortWithinPartitions(*keys, *order_by).drop(*order_by)


def to_indented_json(value: Column, dtype: DataType, depth: int = 0) -> Column:
    """Serialize a value as indented JSON, with each struct field or map entry on its own line."""

    def format_member(
        name: Column, member_value: Column, member_type: DataType
    ) -> Column:
        return concat(
            _to_compact_json(name),
            lit(": "),
            to_indented_json(member_value, member_type, depth + 1),
        )

    if isinstance(dtype, StructType):
        members = array(
            *[format_member(lit(f.name), value[f.name], f.dataType) for f in dtype]
        )
    elif isinstance(dtype, MapType):
        entries = map_entries(value)
        members = transform(
            entries,
            lambda entry: format_member(entry.key, entry.value, dtype.valueType),
        )
    else:
        return _to_compact_json(value)
    outer = "\n" + INDENT * depth
    inner = "\n" + INDENT * (depth + 1)
    json_obj = concat(
        lit("{" + inner), array_join(members, "," + inner), lit(outer + "}")
    )
    if isinstance(dtype, MapType):
        json_obj = when(size(value) == 0, "{}").otherwise(json_obj)
    return when(value.isNull(), "null").otherwise(json_obj)


def _to_compact_json(value: Column) -> Column:
    """Serialize a value inside an array and strip the brackets, as ``to_json`` rejects scalars."""
    return regexp_extract(to_json(array(value)), r"(?s)\[(.*)\]", 1)
