"""Steps that clean, filter and deduplicate the rows of one input."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import consolidation
from stockloom.operators.catalogs import CATALOG_DEFAULTS, deduplicate_product_lines
from stockloom.operators.history import (
    repartition_by_sku,
    daily_stock,
    aggregate_to_points,
)
from stockloom.operators.master import FLAG_FIELDS, PRODUCT_FIELDS
from stockloom.operators.spellings import value_counts
from stockloom.operators.stock import QUANTITIES


@job
def drop_null_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock rows after dropping those with a missing SKU or warehouse."""
    stock_df = Inventory.of(spark, source).stock_rows
    return stock_df.select("report_ts", "pos", "sku", "warehouse", *QUANTITIES)


@job
def first_per_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest report, deduplicated by SKU and warehouse."""
    return Inventory.of(spark, source).latest_readings


@job
def reference_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest report's available stock at the reference warehouse, for all SKUs."""
    return Inventory.of(spark, source).ref_stock


@job
def dedup_keep_first(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product master, deduplicated by SKU."""
    return Inventory.of(spark, source).products.select("pos", *PRODUCT_FIELDS)


@job
def drop_if_present(spark: SparkSession, source: Source) -> DataFrame:
    """Drop the flag columns from the raw product master. Flagged rows are retained."""
    return Inventory.of(spark, source).table("product_master").drop(*FLAG_FIELDS)


@job
def filter_line(
    spark: SparkSession, source: Source, line: str | None = None
) -> DataFrame:
    """Filter products by an exact match on ``line``, which defaults to the first active line."""
    inventory = Inventory.of(spark, source)
    first_line = inventory.active_lines.agg(min_by("line", "line_order")).scalar()
    filtered_df = inventory.products.filter(
        F.col("line") == (first_line if line is None else line)
    )
    return filtered_df.select("sku", "name", "line")


@job
def prepare_catalogs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned SKUs and product lines from the three manually maintained lists."""
    inventory = Inventory.of(spark, source)
    lines_df = deduplicate_product_lines(inventory.table("report_lines")).selectExpr(
        "'lines'", "pos", "line"
    )
    return inventory.catalog.selectExpr("source", "pos", "sku AS entry").union(lines_df)


@job
def union_catalogs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and first position per source and SKU in the union of the catalogs."""
    catalog_df = Inventory.of(spark, source).catalog
    return catalog_df.groupBy("source", "sku").agg(
        *aliased_exprs(first_pos="min(pos)", source_rows="count(1)")
    )


@job
def union_by_priority(spark: SparkSession, source: Source) -> DataFrame:
    """Return one catalog entry per SKU, preferring the general catalog over the special catalog."""
    entries_df = Inventory.of(spark, source).catalog_entries
    return entries_df.select("sku", *CATALOG_DEFAULTS, "in_general", "in_special")


@job
def snapshot_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the history in snapshot store format: each data point and the mean of its entries."""
    inventory = Inventory.of(spark, source)
    return daily_stock(repartition_by_sku(inventory.entries, inventory.history_size))


@job
def snapshot_at(
    spark: SparkSession, source: Source, day: date | None = None
) -> DataFrame:
    """Return the stock snapshot for exactly ``day``, which defaults to the latest date with data."""
    inventory = Inventory.of(spark, source)
    day = day or inventory.entries.agg(F.max("snapshot_date")).first()[0]
    return aggregate_to_points(
        inventory.entries.filter(F.col("snapshot_date") == lit(day))
    )


@job
def lookback_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lookback snapshot dates for each report."""
    date_cols = consolidation.lookback_dates(F.col("report_date"))
    lookback_cols = [
        col.alias(name.replace("stock", "date")) for name, col in date_cols.items()
    ]
    return Inventory.of(spark, source).reports.select("report_ts", *lookback_cols)


@job
def distinct_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct catalog SKUs, product lines and warehouses used in the run."""
    inventory = Inventory.of(spark, source)
    dfs_by_column = {"sku": inventory.catalog, "line": inventory.products}
    return value_counts(**dfs_by_column, warehouse=inventory.stock_rows).drop(
        "row_count"
    )
