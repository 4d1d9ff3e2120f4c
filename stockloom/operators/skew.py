"""Joins and group aggregates that handle data skew through broadcasting and salting."""

from collections.abc import Sequence
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, desc, explode, lit, sequence

from stockloom.functions.base import aliased_exprs, quote_identifier
from stockloom.runtime import parallelism

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MIN_SHARDS = 64
MIN_SHARD_ROWS = 32

_KNOWN_SMALL: WeakSet[DataFrame] = WeakSet()


def broadcast_if_small(rows: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Materialize a lookup table and mark it for broadcast if it is within the size limits.

    Spark cannot tell that an aggregate of a huge table, such as the list of reports, is tiny, and
    would shuffle the other side on a low-cardinality key. A table over the limits is returned
    unchanged, for a regular join.
    """
    arrow_table = _collect_if_small(
        rows, MAX_BROADCAST_ROWS if max_rows is None else max_rows
    )
    if arrow_table is None or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return rows
    broadcast_df = broadcast(
        rows.sparkSession.createDataFrame(arrow_table, rows.schema)
    )
    _KNOWN_SMALL.add(broadcast_df)
    return broadcast_df


def _collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``rows`` to Arrow, or return None if their count or size as text exceeds the limits.

    The first pass collects only the size of any row over the per-row byte budget. This protects
    driver memory from large values, while a table without any is still computed only once.
    """
    max_row_bytes = MAX_BROADCAST_BYTES // (max_rows + 1)
    sized = rows.selectExpr("*", "octet_length(string(struct(*))) AS _size")
    masked_cols = [
        F.expr(
            f"if(_size <= {max_row_bytes}, {quote_identifier(field.name)}, NULL)"
        ).cast(field.dataType)
        for field in rows.schema.toNullable()
    ]
    head = (
        sized.select(*masked_cols, "_size")
        .toDF(*sized.columns)
        .limit(max_rows + 1)
        .toArrow()
    )
    row_sizes = head["_size"].to_pylist()
    if len(row_sizes) > max_rows or sum(row_sizes) > MAX_BROADCAST_BYTES:
        return None
    return (
        rows.toArrow()
        if max(row_sizes, default=0) > max_row_bytes
        else head.drop_columns("_size")
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on possibly skewed keys: a broadcast join if ``lookup`` is small, else a salted join."""
    maybe_broadcast = lookup if lookup in _KNOWN_SMALL else broadcast_if_small(lookup)
    if maybe_broadcast in _KNOWN_SMALL:
        return rows.join(maybe_broadcast, list(keys), how)
    return salted_join(rows, lookup, keys, salt_by, how)


def salted_cross_join(rows: DataFrame, items: DataFrame, salt_by: str) -> DataFrame:
    """Cross join ``rows`` with ``items`` over evenly sized salt buckets, for inputs of any size."""
    all_salts = explode(
        sequence(lit(0), lit(_salt_bucket_count(rows) - 1).cast("long"))
    )
    replicated = items.withColumn("_shard", all_salts)
    return (
        _with_salt(rows, salt_by)
        .join(replicated, "_shard")
        .select(*items.columns, *rows.columns)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup`` with salting. Supports inner, left and left semi.

    Rows are assigned to salt buckets by a hash of ``salt_by``, which should vary within each key.
    Lookup rows are replicated only to the buckets that their key occupies, so single-row keys need
    no extra copies. Adaptive query execution cannot be relied on for this: it does not split a
    skewed join that has an aggregation directly beneath it.
    """
    salted = _with_salt(rows, salt_by)
    replicated = salted.select(*keys, "_shard").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def salted_join_by_counts(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    count: str,
    how: str = "inner",
) -> DataFrame:
    """Like :func:`salted_join`, for a materialized ``lookup`` with per-key row counts in ``count``.

    This avoids a second pass over ``rows``. Only hot keys are salted, with a bucket count
    proportional to their row count; no other key can have more rows than one such bucket. The hot
    keys are broadcast, and their number is bounded by the cluster size alone.
    """
    bucket_counts = _shards_of_hot_keys(lookup, keys, count)

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined = df.join(broadcast(bucket_counts), list(keys), "left").fillna(
            {"_shards": 1}
        )
        return joined.withColumn("_shard", F.expr(salt_expr)).drop("_shards")

    salted = add_salt(rows, f"pmod(xxhash64({salt_by}), _shards)")
    replicated = add_salt(lookup, "explode(sequence(0L, _shards - 1))")
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Each aggregate is ``name=(function, SQL expression)``, where the function is ``sum``, ``min`` or
    ``max``. Groups are salted by a hash of ``salt_by``, which should vary within a group. Partial
    aggregates per salt bucket are merged into one row per group, which lists the buckets that the
    group occupies and is joined back to each. Keys must not be null.
    """
    salted = _with_salt(rows, salt_by)
    partial_aggs = salted.groupBy(*keys, "_shard").agg(
        *[
            F.expr(f"{agg_func}({expr}) AS {name}")
            for name, (agg_func, expr) in aggregates.items()
        ]
    )
    group_aggs = partial_aggs.groupBy(*keys).agg(
        *[
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in aggregates.items()
        ],
        collect_list("_shard").alias("_shard"),
    )
    replicated = group_aggs.withColumn("_shard", explode("_shard"))
    return salted.join(replicated, [*keys, "_shard"]).select(*rows.columns, *aggregates)


def _shards_of_hot_keys(
    lookup: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Return the hottest keys, capped at the salt bucket count, with buckets per key in ``_shards``."""
    num_buckets = _salt_bucket_count(lookup)
    key_counts = lookup.selectExpr(*keys, f"{count} AS _rows").filter(
        f"_rows > {MIN_SHARD_ROWS}"
    )
    # Break ties deterministically, so that both sides of a join see the same hot keys.
    hot_keys = key_counts.orderBy(desc("_rows"), *keys).limit(num_buckets)
    return (
        hot_keys.agg(
            *aliased_exprs(_total="sum(_rows)", _hot="collect_list(struct(*))")
        )
        .selectExpr(
            f"greatest(_total / {num_buckets}, {MIN_SHARD_ROWS}) AS _shard_rows",
            "inline(_hot)",
        )
        .groupBy(*keys)
        .agg(*aliased_exprs(_shards="max(ceil(_rows / _shard_rows))"))
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "_shard", F.expr(f"pmod(xxhash64({salt_by}), {_salt_bucket_count(rows)})")
    )


def _salt_bucket_count(rows: DataFrame) -> int:
    return max(4 * parallelism(rows.sparkSession), MIN_SHARDS)
