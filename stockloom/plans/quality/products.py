"""Data quality checks for the product master and the catalogs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, min_by, when

from stockloom.functions.barcodes import barcode_status
from stockloom.functions.base import aliased_exprs
from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.functions.text import strip
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import feeds
from stockloom.operators.catalogs import effective_value_sql, with_catalog_entry
from stockloom.operators.master import FLAG_FIELDS, PRODUCT_FIELDS
from stockloom.operators.skew import with_group_aggregates
from stockloom.operators.spellings import find_spelling_variants, value_counts


@job
def master_duplicate_codes(spark: SparkSession, source: Source) -> DataFrame:
    """List SKUs with duplicate master rows, the retained row and the conflicting fields."""
    conflict_exprs = ", ".join(
        f"if(min({field}) < max({field}) OR count({field}) NOT IN (0, count(1)), '{field}', NULL)"
        for field in PRODUCT_FIELDS[1:]
    )
    sku_stats = (
        Inventory.of(spark, source)
        .master.groupBy("sku")
        .agg(
            *aliased_exprs(
                source_rows="count(1)",
                kept_pos="min(pos)",
                differing=f"array_compact(array({conflict_exprs}))",
            )
        )
    )
    return sku_stats.filter("source_rows > 1")


@job
def catalog_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """List SKUs with conflicting catalog pack sizes, along with the effective size."""
    sku_stats = (
        Inventory.of(spark, source)
        .catalog.groupBy("sku")
        .agg(
            *aliased_exprs(
                general_rows="count_if(source = 'general')",
                special_rows="count_if(source = 'special')",
                pack_sizes="sort_array(collect_set(units_per_box))",
                units_per_box=effective_value_sql("units_per_box"),
            )
        )
    )
    return sku_stats.filter("size(pack_sizes) > 1")


@job
def unknown_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Find SKUs in stock, catalogs or history that go unreported because the master lacks them."""
    inventory = Inventory.of(spark, source)
    latest_pos = when(
        col("report_ts") == timestamp_ntz_literal(inventory.report_ts), col("pos")
    )
    warehouse_stock = inventory.stock_rows.groupBy("sku", "warehouse").agg(
        min_by("available", latest_pos).alias("units")
    )
    datasets = {
        "in_stock": warehouse_stock,
        "in_general": inventory.general,
        "in_special": inventory.special,
        "in_history": inventory.entries,
        "in_master": inventory.master,
    }
    tagged_dfs = [
        df.selectExpr(
            "sku",
            f"'{name}' AS place",
            "units" if df is warehouse_stock else "0 AS units",
        )
        for name, df in datasets.items()
    ]
    flags = {name: f"bool_or(place = '{name}')" for name in datasets}
    sku_presence = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("sku")
        .agg(*aliased_exprs(**flags, available_units="coalesce(sum(units), 0)"))
    )
    return sku_presence.filter("NOT in_master").drop("in_master")


@job
def barcode_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find barcodes that are malformed, fail their check digit or are shared between products."""
    barcodes = (
        Inventory.of(spark, source)
        .products.unpivot("sku", ["ean", "ean_14"], "field", "barcode")
        .filter("barcode != ''")
    )
    # Barcodes can be skewed: a large share of products may use a placeholder such as "0".
    barcode_counts = with_group_aggregates(
        barcodes, ["field", "barcode"], "sku", holders=("sum", "1")
    )
    status = barcode_status(col("barcode"), expr("if(field = 'ean', 13, 14)"))
    audit = barcode_counts.select(
        "sku", "field", "barcode", status.alias("status"), "holders"
    )
    return audit.filter("holders > 1 OR status != 'ok'")


@job
def feed_schema_violations(spark: SparkSession, source: Source) -> DataFrame:
    """List product fields that violate the nested feed's schema and whether each blocks the feed."""
    inventory = Inventory.of(spark, source)
    # All other fields get a default during cleaning.
    invalid_field = explode(feeds.schema_violations(["name", "line"])).alias("field")
    violations = with_catalog_entry(
        inventory.products.select("sku", "line", invalid_field),
        inventory.catalog_entries,
    )
    flagged_violations = feeds.with_feed_membership(violations, inventory.active_lines)
    return flagged_violations.selectExpr("sku", "field", "in_feed AS blocks_feed")


@job
def flagged_products_in_stock(spark: SparkSession, source: Source) -> DataFrame:
    """List inactive or discontinued products that still have stock or are still in a catalog."""
    inventory = Inventory.of(spark, source)
    flags = [strip(flag).eqNullSafe("1").alias(flag) for flag in FLAG_FIELDS]
    flagged_products = inventory.products.select("sku", "price", *flags).filter(
        " OR ".join(FLAG_FIELDS)
    )
    units = inventory.latest_readings.groupBy("sku").agg(
        *aliased_exprs(units="sum(total)")
    )
    return (
        with_catalog_entry(flagged_products, inventory.catalog_entries)
        .join(units, "sku", "left")
        .selectExpr(
            "sku",
            *FLAG_FIELDS,
            "in_general OR in_special AS listed",
            "coalesce(units, 0) AS total_units",
            "coalesce(units, 0) * price AS stock_value",
        )
        .filter("listed OR total_units > 0")
    )


@job
def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """List SKUs, lines and warehouses that are spelling variants of a more frequent value.

    Strings are matched exactly, so a line with the wrong case is dropped from its section, a
    warehouse gets a second column, and a SKU whose leading zeros were stripped by a spreadsheet
    matches no product. SKUs are counted in the products and both catalogs, lines in the products,
    and warehouses in the readings of all reports.
    """
    inventory = Inventory.of(spark, source)
    skus = inventory.products.select("sku").union(inventory.catalog.select("sku"))
    counts = value_counts(
        sku=skus, line=inventory.products, warehouse=inventory.readings
    )
    return find_spelling_variants(counts)
