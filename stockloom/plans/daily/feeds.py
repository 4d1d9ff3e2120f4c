"""Jobs that build the search feed and the nested feed directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import feeds
from stockloom.operators.axes import Axis
from stockloom.operators.catalogs import with_catalog_entry
from stockloom.operators.consolidation import with_stock
from stockloom.operators.master import PRODUCT_FIELDS
from stockloom.operators.stock import (
    deduplicate_readings,
    stock_by_product,
    filter_by_report_ts,
)
from stockloom.runtime import OutputDir, create_local_df, materialize, output_folder
from stockloom.sinks.feeds import Feed, ValidatedFeed
from stockloom.sinks.tables import UpsertTable, compute_totals

_ATTEMPTS_SCHEMA = (
    "attempt int, offered bigint, invalid bigint, published boolean, live_records bigint, "
    "live_stock_sum bigint"
)


@job
def search_feed(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Publish the search app's feed of products in active lines, with stock and keywords."""
    inventory = Inventory.of(spark, source)
    inventory.prefetch("stocked_products", "catalog_entries", "active_lines")
    products = with_catalog_entry(inventory.stocked_products, inventory.catalog_entries)
    records = feeds.build_search_records(products, inventory.active_lines)
    feed = Feed(output_folder(spark, output_dir) / "search_feed")
    return (
        feed.read(records.schema)
        if feed.publish(records).row_count
        else records.limit(0)
    )


@job
def nested_feed(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Build and validate the feed of listed products with their stock per warehouse.

    If any record is invalid, the previous feed stays live. The records are returned either way,
    and ``published`` indicates whether they were published.
    """
    records = materialize(nested_feed_records(Inventory.of(spark, source)))
    result = ValidatedFeed(output_folder(spark, output_dir) / "nested_feed").offer(
        records
    )
    return records.withColumn("published", lit(result.published))


def nested_feed_records(inventory: Inventory) -> DataFrame:
    """Build the candidate records for the nested feed from the latest report."""
    products = _with_report_stock(
        _get_feed_products(inventory), inventory.latest_rows, inventory
    )
    return feeds.build_nested_records(products, inventory.warehouses.array())


@job
def nested_feed_publish_gate(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Publish the largest valid nested feed, trying listed products first and then all products.

    Each attempt replaces the feed atomically. The result has one row per attempt, with its
    validation counts and the totals of the live feed afterwards.
    """
    inventory = Inventory.of(spark, source).prefetch(
        "products", "catalog_entries", "warehouses"
    )
    products = _with_report_stock(
        _get_catalog_products(inventory), inventory.latest_rows, inventory
    )
    flagged = products.withColumn("listed", expr("in_general OR in_special"))
    records = materialize(
        feeds.build_nested_records(flagged, inventory.warehouses.array(), ["listed"])
    )

    feed = ValidatedFeed(output_folder(spark, output_dir) / "nested_feed")
    attempts = []
    for attempt, candidates in enumerate([records.filter("listed"), records], 1):
        result = feed.offer(candidates.drop("listed"))
        live_totals = compute_totals(feed.read("ref_stock bigint"), "ref_stock")
        attempts.append(
            (attempt, result.offered, result.invalid, result.published, *live_totals)
        )
    return create_local_df(spark, attempts, _ATTEMPTS_SCHEMA)


@job
def nested_feed_sync(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Sync a keyed replica of the nested feed to the latest report, upserting only the changes.

    A new replica is initialized from the second most recent report. Products added to the feed
    since the last sync are inserted. Returns the products whose stock changed and the affected
    warehouses.
    """
    inventory = Inventory.of(spark, source)
    products = materialize(_get_feed_products(inventory))

    def build_records(rows: DataFrame, warehouses: Axis) -> DataFrame:
        return feeds.build_nested_records(
            _with_report_stock(products, rows, inventory), warehouses.array()
        )

    latest = build_records(inventory.latest_rows, inventory.warehouses)
    replica = UpsertTable(
        output_folder(spark, output_dir) / "nested_feed_copy", latest.schema, ["sku"]
    )
    if not replica.exists():
        is_older = col("report_ts") < timestamp_ntz_literal(inventory.report_ts)
        prev_ts = (
            inventory.table("stock_rows")
            .filter(is_older)
            .agg(F.max("report_ts"))
            .first()[0]
        )
        rows = filter_by_report_ts(inventory.stock_rows, prev_ts)
        replica.upsert(build_records(rows, Axis.of(rows, "warehouse")))

    existing = replica.read().selectExpr(
        "sku", "ref_stock AS old_ref_stock", "warehouses AS old"
    )
    has_changed = "size(changed_warehouses) > 0"
    changes = materialize(
        latest.join(existing, "sku", "left")
        .withColumn("changed_warehouses", feeds.changed_warehouses("old", "warehouses"))
        .filter(f"old IS NULL OR {has_changed}")
    )
    if not changes.isEmpty():
        replica.upsert(changes)
    stock_changes = changes.filter(has_changed).fillna({"old_ref_stock": 0})
    return stock_changes.select(
        "sku", "old_ref_stock", "ref_stock", "changed_warehouses"
    )


def _get_feed_products(inventory: Inventory) -> DataFrame:
    inventory.prefetch("products", "catalog_entries", "active_lines", "warehouses")
    return feeds.select_feed_products(
        _get_catalog_products(inventory), inventory.active_lines
    )


def _get_catalog_products(inventory: Inventory) -> DataFrame:
    return with_catalog_entry(
        inventory.products.select(*PRODUCT_FIELDS), inventory.catalog_entries
    )


def _with_report_stock(
    products: DataFrame, rows: DataFrame, inventory: Inventory
) -> DataFrame:
    readings = deduplicate_readings(rows, scope=())
    return with_stock(
        products, stock_by_product(readings, inventory.reference_warehouse)
    )
