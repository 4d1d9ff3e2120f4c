"""Steps that rank, pivot and nest."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import feeds, reports, stock
from stockloom.operators.axes import WideFormat
from stockloom.operators.columns import disambiguate_labels
from stockloom.operators.ranking import rank_rows
from stockloom.plans.daily.reports import listed_products, build_trend_series


@job
def sorted_axis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the warehouses and snapshot dates with their column order in pivoted outputs."""
    inventory = Inventory.of(spark, source)
    warehouses_df = inventory.stock_rows.selectExpr(
        "'warehouse' AS axis", "warehouse AS value"
    )
    dates_df = inventory.entries.select("snapshot_date").distinct()
    axes_df = warehouses_df.distinct().union(
        dates_df.selectExpr("'snapshot_date'", "string(snapshot_date)")
    )
    return axes_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY axis ORDER BY value) AS place"
    )


@job
def nest_warehouses(spark: SparkSession, source: Source) -> DataFrame:
    """Return each SKU in the latest report with nested quantities for every warehouse."""
    inventory = Inventory.of(spark, source)
    stock_df = stock.stock_by_product(
        inventory.latest_readings, inventory.reference_warehouse
    )
    return stock_df.select(
        "sku", stock.fill_missing_warehouses(inventory.warehouses.array())
    )


@job
def pivot_warehouses(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot the latest report to one column per warehouse and quantity, with SQL-safe names."""
    inventory = Inventory.of(spark, source)
    nested_df = nest_warehouses(spark, inventory)
    wide_df = WideFormat(nested_df.schema, inventory.warehouses, {}).widen(nested_df)
    return wide_df.toDF(
        *disambiguate_labels([re.sub(r"\W", "_", col) for col in wide_df.columns])
    )


@job
def select_by_pattern(
    spark: SparkSession, source: Source, pattern: str = ".*_available"
) -> DataFrame:
    """Select the SKU and the columns matching ``pattern`` from the pivoted latest report."""
    wide_df = pivot_warehouses(spark, source)
    return wide_df.select(wide_df.colRegex(f"`sku|{pattern}`"))


@job
def pivot_history(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot each catalog SKU's history, including today, to one column per date."""
    series_df, dates = build_trend_series(Inventory.of(spark, source))
    nested_df = reports.with_trend_endpoints(series_df, dates.array()).select(
        "sku", "history"
    )
    return WideFormat(nested_df.schema, dates, {"stock": "{}"}).widen(nested_df)


@job
def trend_endpoints(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest and baseline values that determine each catalog SKU's trend."""
    series_df, dates = build_trend_series(Inventory.of(spark, source))
    return reports.with_trend_endpoints(series_df, dates.array()).select(
        "sku", "latest", "base"
    )


@job
def trend_label(spark: SparkSession, source: Source) -> DataFrame:
    """Return each catalog SKU's trend label with its latest and baseline values."""
    return trend_endpoints(spark, source).withColumn(
        "trend", reports.trend_from_endpoints()
    )


@job
def rank_within_line(spark: SparkSession, source: Source) -> DataFrame:
    """Rank catalog products within each product line by catalog order, then by SKU."""
    ranked_df = rank_rows(
        _build_sections(Inventory.of(spark, source)), ["line"], reports.CATALOG_ORDER
    )
    return ranked_df.select("line", *reports.CATALOG_ORDER, "rank")


@job
def sort_report(spark: SparkSession, source: Source) -> DataFrame:
    """Rank catalog products across the line report as ``place``, by line and then catalog order."""
    sort_cols = ["line_order", *reports.CATALOG_ORDER]
    ranked_df = rank_rows(_build_sections(Inventory.of(spark, source)), [], sort_cols)
    return ranked_df.select(
        F.col("rank").alias("place"), "line", *reports.CATALOG_ORDER
    )


@job
def search_keywords(spark: SparkSession, source: Source) -> DataFrame:
    """Return the search keywords for every product, including those in inactive lines."""
    products_df = Inventory.of(spark, source).products
    return products_df.select("sku", feeds.product_keywords().alias("keywords"))


def _build_sections(inventory: Inventory) -> DataFrame:
    sections_df = reports.build_line_sections(
        listed_products(inventory), inventory.active_lines
    )
    return sections_df.select("line", "line_order", *reports.CATALOG_ORDER)
