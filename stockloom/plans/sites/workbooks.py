"""Validate the sites' workbooks, ingest them into tables, and aggregate their stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.catalogs import clean_catalog, deduplicate_product_lines
from stockloom.operators.dedupe import last_per_key
from stockloom.operators.master import PRODUCT_FIELDS, clean_master
from stockloom.operators.stock import QUANTITIES, clean_stock_rows, deduplicate_readings
from stockloom.runtime import OutputDir, materialize, output_folder
from stockloom.sinks.tables import AppendedTable, UpsertTable, VersionedTable
from stockloom.sources import workbooks
from stockloom.sources.files import fetch_selected_files, get_latest_files

_STOCK_ROWS_SCHEMA = (
    "file_id bigint, row_no int, site_id bigint, sku string, warehouse string, "
    "total bigint, reserved bigint, available bigint"
)


@job
def workbook_scan(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Read each workbook's first sheet into rows of text cells, and record unreadable files."""
    files = Inventory.of(spark, source).table("site_workbooks")
    sheets = materialize(workbooks.open_workbooks(files))
    unreadable = sheets.filter("error IS NOT NULL")
    VersionedTable(output_folder(spark, output_dir) / "unreadable_workbooks").replace(
        unreadable.selectExpr("file_id", "site_id", "file_name", "error AS cause")
    )
    return sheets.selectExpr("file_id", "inline(rows)")


@job
def input_file_check(spark: SparkSession, source: Source) -> DataFrame:
    """Check before a run that each site's workbooks exist, open and have their required columns."""
    files = Inventory.of(spark, source).table("site_workbooks")
    statuses = workbooks.get_file_statuses(workbooks.read_sheets(files))
    all_statuses = statuses.unionByName(
        workbooks.find_missing_files(files), allowMissingColumns=True
    )
    return all_statuses.select("site_id", "kind", "file_name", "status", "data_rows")


@job
def stock_report_ingest(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Append new stock report workbooks to a typed table, and return the whole table.

    The table's ledger records every processed file, with the cause if it was rejected. Files in the
    ledger are not reprocessed.
    """
    files = workbooks.filter_by_kinds(
        Inventory.of(spark, source).table("site_workbooks"), ["stock"]
    )
    table = AppendedTable(output_folder(spark, output_dir) / "site_stock_rows")
    if (new_files := table.not_in_ledger(files, "file_id")) is not None:
        sheets = materialize(workbooks.read_sheets(new_files, ["stock"]))
        rows = clean_stock_rows(
            workbooks.extract_sheet_table(sheets, "stock")
        ).selectExpr(
            "file_id", "pos AS row_no", "site_id", "sku", "warehouse", *QUANTITIES
        )
        table.append(rows, ledger=workbooks.get_file_statuses(sheets))
    return table.read(_STOCK_ROWS_SCHEMA)


@job
def cross_site_stock(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Sum each SKU's stock across the sites' latest reports, and find its best-stocked site.

    A site whose latest report is missing or invalid is excluded and recorded with the cause.
    Falling back to an older report would present stale stock as current.
    """
    files = Inventory.of(spark, source).table("site_workbooks")
    latest_files = get_latest_files(
        workbooks.filter_by_kinds(files, ["stock"]), ["site_id"]
    )
    sheets = materialize(
        workbooks.read_sheets(fetch_selected_files(files, latest_files), ["stock"])
    )
    statuses = workbooks.get_file_statuses(sheets).unionByName(
        workbooks.find_missing_files(files), allowMissingColumns=True
    )
    excluded_sites = statuses.filter("kind = 'stock' AND status != 'ok'")
    VersionedTable(output_folder(spark, output_dir) / "sites_without_stock").replace(
        excluded_sites.select("site_id", "file_name", "cause")
    )

    sum_exprs = {quantity: f"sum({quantity})" for quantity in QUANTITIES}
    rows = clean_stock_rows(workbooks.extract_sheet_table(sheets, "stock"))
    site_totals = (
        deduplicate_readings(rows, ["site_id"])
        .groupBy("sku", "site_id")
        .agg(*aliased_exprs(**sum_exprs))
    )
    return site_totals.groupBy("sku").agg(
        *aliased_exprs(
            sites="count(1)",
            sold_out_sites="count_if(available <= 0)",
            **sum_exprs,
            top_site_id="min(struct(-available, site_id)).site_id",
            top_available="max(available)",
        )
    )


@job
def master_workbook_ingest(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Load the sites' product masters, whose headers vary, into one table with a standard schema.

    Unrecognized columns are preserved in ``extras``.
    """
    output = output_folder(spark, output_dir)
    sheets = _read_and_record_rejects(
        Inventory.of(spark, source), output / "rejected_masters", "master"
    )
    rows = clean_master(
        workbooks.extract_sheet_table(sheets, "master", workbooks.master_extras())
    )
    masters = rows.selectExpr("site_id", "pos AS row_no", *PRODUCT_FIELDS, "extras")
    return VersionedTable(output / "site_masters").replace(masters)


@job
def catalog_workbook_ingest(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Load the manually maintained catalogs and line lists, with defaults for missing columns."""
    rejects_folder = output_folder(spark, output_dir) / "rejected_catalogs"
    sheets = _read_and_record_rejects(
        Inventory.of(spark, source), rejects_folder, "general", "special", "lines"
    )

    def extract_table(kind: str) -> DataFrame:
        return workbooks.extract_sheet_table(sheets, kind, col("kind"))

    catalogs = clean_catalog(
        extract_table("general").union(extract_table("special"))
    ).fillna({"reason": ""})
    lines = deduplicate_product_lines(
        extract_table("lines"), ["file_id", "site_id", "kind"]
    )
    return catalogs.unionByName(lines, allowMissingColumns=True).selectExpr(
        "site_id",
        "kind",
        "pos AS row_no",
        "sku",
        "sort_order",
        "units_per_box",
        "reason",
        "line",
    )


@job
def master_upsert(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Upsert the sites' master workbooks into a product table seeded from ``inventory.products``.

    For each SKU, the most recently landed file takes precedence and overwrites name, line and price
    with its non-null values. Nothing is deleted, and only new or changed products are written.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    sheets = _read_and_record_rejects(inventory, output / "rejected_masters", "master")
    master_rows = clean_master(
        workbooks.extract_sheet_table(sheets, "master"), junk=None
    )
    incoming = last_per_key(master_rows, ["sku"], ["landed_ts", "file_id", "-pos"])

    products = inventory.products.select(*PRODUCT_FIELDS)
    table = UpsertTable(output / "products", products.schema, ["sku"])
    is_initial_load = not table.exists()
    merged = materialize(
        _merge_products(products if is_initial_load else table.read(), incoming)
    )
    changes = merged if is_initial_load else merged.filter("outcome != 'unchanged'")
    if is_initial_load or not changes.isEmpty():
        table.upsert(changes)
    return merged.select("sku", "name", "line", "price", "outcome")


def _merge_products(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    product_struct = f"struct({', '.join(PRODUCT_FIELDS)})"
    joined = existing.selectExpr("sku", f"{product_struct} AS old").join(
        incoming.selectExpr("sku", f"{product_struct} AS new"), "sku", "full"
    )
    return joined.selectExpr(
        "sku",
        "old",
        "coalesce(new.name, old.name) AS name",
        "coalesce(new.line, old.line) AS line",
        "coalesce(new.price, old.price, 0) AS price",
        "coalesce(old.ean, new.ean) AS ean",
        "coalesce(old.ean_14, new.ean_14) AS ean_14",
        "coalesce(old.unit_kg, new.unit_kg, 0) AS unit_kg",
    ).selectExpr(
        *PRODUCT_FIELDS,
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN name <=> old.name AND line <=> old.line AND price = old.price THEN 'unchanged'
                ELSE 'updated' END AS outcome""",
    )


def _read_and_record_rejects(
    inventory: Inventory, rejects_folder: Folder, *kinds: str
) -> DataFrame:
    sheets = materialize(
        workbooks.read_sheets(inventory.table("site_workbooks"), kinds)
    )
    rejected = (
        workbooks.get_file_statuses(sheets).filter("status != 'ok'").drop("data_rows")
    )
    VersionedTable(rejects_folder).replace(rejected)
    return sheets
