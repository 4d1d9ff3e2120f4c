"""Purchasing signals: stockouts, days of cover, dead stock and unusual drops."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.history import SKU_DATE_WINDOW, with_stock_movements


@job
def stockout_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Find every period in which a SKU had no reference stock, along with its restock date."""
    # Gaps and islands: counting prior in-stock rows gives a stockout and its restock the same ID.
    preceding_window = (
        f"OVER ({SKU_DATE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    stockout_date_expr = "if(stock <= 0, snapshot_date, NULL)"
    return (
        Inventory.of(spark, source)
        .points.selectExpr("*", f"count_if(stock > 0) {preceding_window} AS spell")
        .groupBy("sku", "spell")
        .agg(
            *aliased_exprs(
                start_date=f"min({stockout_date_expr})",
                end_date=f"max({stockout_date_expr})",
                points=f"int(count({stockout_date_expr}))",
                duration_days=f"datediff(max({stockout_date_expr}), min({stockout_date_expr})) + 1",
                restocked_date="max(if(stock > 0, snapshot_date, NULL))",
            )
        )
        .filter("points > 0")
        .drop("spell")
    )


@job
def days_of_cover(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate how many days each SKU's stock will last at its historical outflow rate."""
    sku_stats = _current_codes(
        Inventory.of(spark, source),
        outflow="sum(greatest(-move, 0))",
        span_days="datediff(max(snapshot_date), min(snapshot_date))",
    )
    cover_expr = "if(stock <= 0, 0, try_divide(double(stock) * span_days, outflow)) AS cover_days"
    return sku_stats.selectExpr("sku", "stock", "outflow", "span_days", cover_expr)


@job
def dead_stock(
    spark: SparkSession, source: Source, min_idle_days: int = 28
) -> DataFrame:
    """List in-stock products with no drop for at least ``min_idle_days``, and their stock value."""
    inventory = Inventory.of(spark, source)
    last_drop_expr = "max(if(move < 0, snapshot_date, NULL))"
    idle_skus = (
        _current_codes(
            inventory, idle_since=f"coalesce({last_drop_expr}, min(snapshot_date))"
        )
        .selectExpr("*", "datediff(last_date, idle_since) AS idle_days")
        .filter((col("stock") > 0) & (col("idle_days") >= min_idle_days))
    )
    return idle_skus.join(inventory.products.select("sku", "price"), "sku").selectExpr(
        "sku", "stock", "idle_since", "idle_days", "stock * price AS stock_value"
    )


def _current_codes(inventory: Inventory, **agg_exprs: str) -> DataFrame:
    """Return the SKUs in the latest snapshot, with their ``stock`` and movement aggregates."""
    latest_date = inventory.entries.agg(F.max("snapshot_date")).scalar()
    latest_aggs = aliased_exprs(
        last_date="max(snapshot_date)", stock="max_by(stock, snapshot_date)"
    )
    sku_stats = (
        with_stock_movements(inventory.points)
        .groupBy("sku")
        .agg(*latest_aggs, *aliased_exprs(**agg_exprs))
    )
    return sku_stats.filter(col("last_date") == latest_date)


@job
def unusual_stock_drops(
    spark: SparkSession, source: Source, factor: float = 5, min_drops: int = 7
) -> DataFrame:
    """Flag one-day stock drops of at least ``factor`` times the SKU's median drop.

    These outliers may indicate bulk orders, losses or errors.
    """
    drops = (
        with_stock_movements(Inventory.of(spark, source).points)
        .filter("move < 0 AND move_days = 1")
        .selectExpr(
            "sku",
            "snapshot_date",
            "-move AS drop_units",
            "median(-move) OVER (PARTITION BY sku) AS median_drop",
            "count(1) OVER (PARTITION BY sku) AS drops",
        )
    )
    is_outlier = f"drops >= {min_drops} AND drop_units >= {factor} * median_drop"
    return drops.filter(is_outlier).drop("drops")
