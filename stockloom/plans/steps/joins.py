"""Steps that join two inputs."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.catalogs import (
    CATALOG_DEFAULTS,
    filter_by_active_lines,
    with_catalog_entry,
)
from stockloom.operators.consolidation import with_lookback_stock, with_stock
from stockloom.operators.reports import with_product_attributes


@job
def join_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's sort order and pack size, excluding SKUs not in the product master."""
    inventory = Inventory.of(spark, source)
    joined_df = with_catalog_entry(
        inventory.products.select("sku"), inventory.catalog_entries
    )
    return joined_df.select("sku", *CATALOG_DEFAULTS)


@job
def join_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's reference stock, excluding SKUs not in the product master."""
    return Inventory.of(spark, source).stocked_products.select("sku", "ref_stock")


@job
def fill_defaults(spark: SparkSession, source: Source) -> DataFrame:
    """Return products that use defaults for a missing catalog entry or reference stock reading."""
    inventory = Inventory.of(spark, source)
    products_df = with_catalog_entry(
        inventory.products.select("sku"), inventory.catalog_entries
    )
    joined_df = with_stock(
        products_df, inventory.ref_stock.selectExpr("*", "true AS found")
    )
    match_flags = [
        "in_general OR in_special AS has_entry",
        "found IS NOT NULL AS has_reading",
    ]
    flagged_df = joined_df.selectExpr(
        "sku", *CATALOG_DEFAULTS, "ref_stock", *match_flags
    )
    return flagged_df.filter("NOT (has_entry AND has_reading)")


@job
def join_previous_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's stock from the previous run."""
    inventory = Inventory.of(spark, source)
    lookbacks = {"stock_prev_run": inventory.previous_points}
    return with_lookback_stock(inventory.products.select("sku"), lookbacks)


@job
def join_yesterday(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's stock exactly one day before the run date."""
    inventory = Inventory.of(spark, source)
    return _with_lookback(inventory.products.select("sku"), inventory, "stock_1d")


@job
def join_week_ago(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's stock exactly seven days before the run date."""
    inventory = Inventory.of(spark, source)
    return _with_lookback(inventory.products.select("sku"), inventory, "stock_7d")


@job
def daily_delta(spark: SparkSession, source: Source) -> DataFrame:
    """Return each product's day-over-day change in reference stock."""
    inventory = Inventory.of(spark, source)
    joined_df = _with_lookback(inventory.stocked_products, inventory, "stock_1d")
    return joined_df.selectExpr(
        "sku", "ref_stock", "stock_1d", "ref_stock - stock_1d AS delta_1d"
    )


@job
def semi_join_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products listed in the general catalog."""
    inventory = Inventory.of(spark, source)
    matched_df = inventory.products.join(inventory.general_entries, "sku", "left_semi")
    return matched_df.select("sku", "name", "line")


@job
def semi_join_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the products that belong to an active product line."""
    inventory = Inventory.of(spark, source)
    return filter_by_active_lines(inventory.products, inventory.active_lines).select(
        "sku", "name", "line"
    )


@job
def lookup_names(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the trend report's product name for each SKU in the history; null if unmatched."""
    inventory = Inventory.of(spark, source)
    skus_df = inventory.entries.select("sku").distinct()
    return skus_df.join(inventory.products.select("sku", "name"), "sku", "left")


@job
def join_watchlist(spark: SparkSession, source: Source) -> DataFrame:
    """Return special-catalog rows joined to their products, before nulls are filled with zeros."""
    inventory = Inventory.of(spark, source)
    df = with_product_attributes(
        inventory.special, inventory.stocked_products, ["name", "ref_stock"]
    )
    return df.select("pos", "sku", "reason", "name", "ref_stock")


def _with_lookback(
    products_df: DataFrame, inventory: Inventory, column: str
) -> DataFrame:
    return with_lookback_stock(products_df, {column: inventory.lookbacks[column]})
