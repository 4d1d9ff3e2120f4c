"""Ranks and running totals that scale to large, skewed groups.

A plain window would sort a whole group in one task, and one product line can hold a third of all
products. Instead, rows are range-partitioned and processed in parallel, and each partition is offset
by the total of the preceding ones. Range boundaries are sampled, so the partitioned rows are
materialized before being read twice. ``by`` must not be null, and ``order`` must break all ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from stockloom.functions.base import aliased_exprs
from stockloom.operators.skew import broadcast_if_small
from stockloom.runtime import materialize

Order = Sequence[Column | str]


def rank_rows(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    """Sort the rows by group and ``order``, and add a 1-based ``rank`` within each group."""
    # IDs are consecutive within a partition, so rank is the ID plus an offset per group and partition.
    id_cols = {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
    partitioned = materialize(rows.orderBy(*by, *order).withColumns(id_cols))
    keys = [*by, "_slice"]
    partition_stats = partitioned.groupBy(*keys).agg(
        *aliased_exprs(size="count(1)", first_id="min(_id)")
    )
    offset = _sum_preceding_slices("size", by) + 1 - col("first_id")
    offsets = partition_stats.select(*keys, offset.alias("_shift"))

    lookup = broadcast_if_small(offsets)
    ranked = partitioned.join(lookup, keys).withColumn("rank", F.expr("_id + _shift"))
    if lookup is offsets:
        # There are too many groups to broadcast, and a shuffle join does not preserve row order.
        ranked = ranked.orderBy(*by, "rank")
    return ranked.drop(*id_cols, "_shift")


def running_totals(
    rows: DataFrame, by: Sequence[str], order: Order, **totals: str
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each ``name="SQL expression"``.

    ``whole_<name>`` holds the total for the entire group.
    """
    partitioned = rows.repartitionByRange(*by, *order).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    keys = [*by, "_slice"]
    sums = {name: F.expr(f"sum({expr})") for name, expr in totals.items()}
    partition_totals = partitioned.groupBy(*keys).agg(
        *[total.alias(name) for name, total in sums.items()]
    )
    offsets = partition_totals.select(
        *keys,
        *[_sum_preceding_slices(name, by).alias(f"_before_{name}") for name in totals],
        *[
            F.sum(name).over(Window.partitionBy(*by)).alias(f"whole_{name}")
            for name in totals
        ],
    )

    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumns(
            {name: total.over(running_window) for name, total in sums.items()}
        )
        .join(offsets, keys)
        .withColumns({name: F.expr(f"{name} + _before_{name}") for name in totals})
        .drop("_slice", *[f"_before_{name}" for name in totals])
    )


def _sum_preceding_slices(col_name: str, by: Sequence[str]) -> Column:
    """Sum a column over the group's preceding partitions. Expects one row per group and partition."""
    window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum(col_name).over(window))


def top_rows(rows: DataFrame, by: Sequence[str], order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their ``rank``.

    Spark applies a row-number limit within each task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups are never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)
