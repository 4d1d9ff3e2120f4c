"""Daily snapshots of reference stock.

An *entry* is a snapshot row with a SKU and a stock value. Manual edits can create duplicates for a
SKU and date; the first is used as that SKU's time series *point*. A *move* is the change in stock
since the SKU's previous point.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stockloom.functions.base import aliased_exprs
from stockloom.functions.text import clean_code
from stockloom.operators.columns import with_clean_key
from stockloom.runtime import parallelism

# A SKU has at most one point per day, so window partitions stay small even if entries are skewed.
SKU_DATE_WINDOW = "PARTITION BY sku ORDER BY snapshot_date"
# Grouping and sorting this many entries uses a few hundred MB per task.
ENTRIES_PER_TASK = 500_000


def clean_entries(raw_df: DataFrame) -> DataFrame:
    """Clean snapshot or saved run state rows, dropping those without a SKU or stock value."""
    return with_clean_key(raw_df.filter("stock IS NOT NULL"), "sku", clean_code("sku"))


def repartition_by_sku(entries: DataFrame, size: int | None = None) -> DataFrame:
    """Repartition by SKU into enough partitions for ``size`` entries, counting them if omitted.

    Nearly every entry is a point, so aggregation holds them all in memory, and Spark never raises
    the session's shuffle partition count. Later aggregations, windows and inner or outer joins by
    SKU reuse this partitioning. A semi join may not, as Spark can push it below this shuffle.
    """
    num_partitions = math.ceil(
        (entries.count() if size is None else size) / ENTRIES_PER_TASK
    )
    return entries.repartition(
        max(num_partitions, parallelism(entries.sparkSession)), "sku"
    )


def aggregate_to_points(
    entries: DataFrame, scope: Sequence[str] = ("snapshot_date",)
) -> DataFrame:
    """Deduplicate entries to points. ``scope`` is the snapshot key, empty for a single snapshot."""
    return entries.groupBy(*scope, "sku").agg(
        *aliased_exprs(stock="min_by(stock, pos)")
    )


def daily_stock(entries: DataFrame) -> DataFrame:
    """Return each point with ``mean_stock``, the mean of its entries, used to compute trends."""
    return entries.groupBy("snapshot_date", "sku").agg(
        *aliased_exprs(stock="min_by(stock, pos)", mean_stock="avg(stock)")
    )


def with_stock_movements(points: DataFrame) -> DataFrame:
    """Add stock change ``move`` and elapsed ``move_days``, both null for a SKU's first point."""
    return points.selectExpr(
        "*",
        f"stock - lag(stock) OVER ({SKU_DATE_WINDOW}) AS move",
        f"datediff(snapshot_date, lag(snapshot_date) OVER ({SKU_DATE_WINDOW})) AS move_days",
    )
