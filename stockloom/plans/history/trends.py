"""Stock trends by SKU and product line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from stockloom.functions.base import aliased_exprs
from stockloom.functions.trend import trend_label
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.axes import fill_along
from stockloom.operators.catalogs import filter_by_active_lines
from stockloom.operators.reports import (
    TREND_DATES,
    get_date_axis,
    build_stock_series,
    trend_from_endpoints,
    with_last_known,
    with_trend_endpoints,
)
from stockloom.plans.daily.reports import build_trend_series
from stockloom.runtime import materialize


@job
def trend_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List published trends affected by a missing entry, alongside the forward-filled trend.

    The report treats a missing entry as zero stock, so a SKU absent on either date appears to rise
    or fall. ``known_trend`` uses the last known values on or before those dates instead, and is
    null for SKUs first seen after the base date. ``misleading`` is true if the two trends differ.
    """
    series, dates = build_trend_series(Inventory.of(spark, source))
    endpoints = with_last_known(with_trend_endpoints(series, dates.array()))
    no_gap = "known_latest.snapshot_date = latest_date AND known_base.snapshot_date <=> base_date"
    known_trend = trend_label(col("known_latest.stock"), col("known_base.stock"))
    return (
        endpoints.filter(f"base IS NOT NULL AND NOT ({no_gap})")
        .select(
            "sku",
            "base_date",
            "latest_date",
            trend_from_endpoints().alias("trend"),
            *aliased_exprs(
                known_base="known_base.stock", known_latest="known_latest.stock"
            ),
            when(isnotnull("known_base"), known_trend).alias("known_trend"),
        )
        .selectExpr("*", "NOT trend <=> known_trend AS misleading")
    )


@job
def trend_history_by_line(
    spark: SparkSession, source: Source, span: int = TREND_DATES
) -> DataFrame:
    """Count rising, falling and steady SKUs per product line for each historical snapshot date."""
    inventory = Inventory.of(spark, source)
    series = build_stock_series(inventory.points, inventory.general, value="stock")
    # Join before materializing to avoid shuffling the series a second time.
    series = materialize(
        series.join(inventory.products.select("sku", "line"), "sku", "left")
    )
    history = fill_along(
        get_date_axis(series).array(), "snapshot_date", "series", ["stock"]
    )
    sku_columns = aliased_exprs(
        line="coalesce(line, '')", since="series[0].snapshot_date"
    )
    endpoints = (
        series.select(history.alias("base"), *sku_columns)
        .selectExpr("*", f"slice(base, {span}, size(base)) AS now")
        .selectExpr("line", "since", "inline(arrays_zip(now, base))")
        .filter("now.snapshot_date >= since")
    )
    keys = aliased_exprs(
        snapshot_date="now.snapshot_date", line="line", base_date="base.snapshot_date"
    )
    return endpoints.groupBy(*keys).agg(
        *aliased_exprs(
            rising="count_if(now.stock > base.stock)",
            falling="count_if(now.stock < base.stock)",
            steady="count_if(now.stock = base.stock)",
        )
    )


@job
def line_in_stock_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the daily and 7-day rolling in-stock rate of listed products per active line."""
    inventory = Inventory.of(spark, source)
    products = filter_by_active_lines(
        inventory.products.select("sku", "line"), inventory.active_lines
    )
    listed_products = products.join(inventory.general_entries, "sku", "left_semi")
    daily_counts = (
        inventory.points.join(listed_products, "sku")
        .groupBy("line", "snapshot_date")
        .agg(*aliased_exprs(products="count(1)", in_stock="count_if(stock > 0)"))
    )
    window_7d = "OVER (PARTITION BY line ORDER BY snapshot_date RANGE 6 PRECEDING)"
    return daily_counts.selectExpr(
        "*",
        "in_stock / products AS rate",
        f"sum(in_stock) {window_7d} / sum(products) {window_7d} AS rate_7d",
    )


@job
def stock_trend_slopes(
    spark: SparkSession, source: Source, min_points: int = 7
) -> DataFrame:
    """Fit a linear trend to each SKU's full history, which is more stable than comparing two days."""
    epoch_day = "unix_date(snapshot_date)"
    is_constant = "min(stock) = max(stock)"
    regressions = (
        Inventory.of(spark, source)
        .points.groupBy("sku")
        .agg(
            *aliased_exprs(
                points="int(count(1))",
                slope=f"if({is_constant}, 0, regr_slope(stock, {epoch_day}))",
                r_squared=f"if({is_constant}, NULL, regr_r2(stock, {epoch_day}))",
            )
        )
    )
    return regressions.filter(col("points") >= min_points)
