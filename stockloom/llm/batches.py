"""Running Python over a table in pieces of bounded size."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_BATCH_ROWS = 10_000
_BATCH_BYTES = 4 << 20


def to_utf8(column: str) -> Column:
    """The UTF-8 bytes of a text column; null is empty."""
    return coalesce(col(column), lit("")).cast("binary")


def map_values(function: Callable, result: str, *columns: Column) -> Column:
    """A column of the SQL type ``result``. Only one row at a time becomes Python objects."""
    kind = DataType.fromDDL(result)
    arrow_kind = to_arrow_type(kind)

    @arrow_udf(kind)
    def mapped(*arrays: pa.Array) -> pa.Array:
        return pa.array(itertools.starmap(function, _rows(arrays)), arrow_kind)

    return mapped(*columns)


def map_rows(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``function``, which may yield any number of its own."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def pack(held: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(values) for values in zip(*held)], schema=arrow_schema
        )

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in function(row for batch in batches for row in _rows(batch.columns)):
            held.append(row)
            size += sum([len(value) for value in row if type(value) is bytes])
            if len(held) >= _BATCH_ROWS or size >= _BATCH_BYTES:
                yield pack(held)
                held, size = [], 0
        if held:
            yield pack(held)

    return rows.mapInArrow(mapped, struct)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer ``key`` so that no key is torn apart.

    Each has ``rows`` rows and the rest of its last key, so the caller must have bounded the keys.
    """
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        keys = held[key].to_numpy()
        while len(keys) > rows and (
            cut := keys.searchsorted(keys[rows - 1], "right")
        ) < len(keys):
            yield held.slice(0, cut)
            held, keys = held.slice(cut), keys[cut:]
    if held is not None:
        yield held


def _rows(arrays: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*[(value.as_py() for value in array) for array in arrays])
