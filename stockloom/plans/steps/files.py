"""Steps that parse raw files into rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, lit

from stockloom.functions import dates
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.catalogs import CATALOG_DEFAULTS, clean_catalog
from stockloom.sources import state_files, workbooks


@job
def report_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cells of the stock report workbooks, skipping the banner and header rows."""
    rows = workbooks.data_rows(_sheets(spark, source, "stock"), "stock")
    return rows.select("file_id", "row_no", "cells")


@job
def select_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return the six columns selected by position from the stock report workbooks, as raw text."""
    rows = workbooks.extract_sheet_table(_sheets(spark, source, "stock"), "stock")
    return rows.select("file_id", "pos", *workbooks.STOCK_COLUMNS)


@job
def standardize_headers(spark: SparkSession, source: Source) -> DataFrame:
    """Map each master, catalog and line list header to its standard field name, if any."""
    first_chunks = _sheets(spark, source, *workbooks.FIELDS).filter("chunk = 0")
    columns = first_chunks.selectExpr(
        "file_id", "fields", "posexplode(header) AS (place, header)"
    )
    return columns.selectExpr(
        "file_id", "place + 1 AS column_no", "header", "fields[place] AS field"
    )


@job
def require_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the workbooks that are readable but rejected for missing a required column."""
    statuses = workbooks.get_file_statuses(_sheets(spark, source, *workbooks.KINDS))
    return statuses.filter("status = 'missing_columns'").select(
        "file_id", "site_id", "kind", "cause"
    )


@job
def ensure_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return general catalog rows with defaults for missing columns, listed in ``absent``."""
    missing_columns = array_except(lit(list(CATALOG_DEFAULTS)), "fields").alias(
        "absent"
    )
    rows = workbooks.extract_sheet_table(
        _sheets(spark, source, "general"), "general", missing_columns
    )
    return clean_catalog(rows).select(
        "file_id", "pos", "sku", *CATALOG_DEFAULTS, "absent"
    )


@job
def keyed_json_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Return the SKU and stock entries of every JSON file, regardless of file name."""
    files = Inventory.of(spark, source).table("site_json_files")
    return state_files.extract_stock_entries(
        state_files.parse_json_objects(files), ["file_id"]
    )


@job
def snapshot_date_from_name(spark: SparkSession, source: Source) -> DataFrame:
    """Return the snapshot date parsed from each JSON file's name, if any."""
    files = Inventory.of(spark, source).table("site_json_files")
    snapshot_date = dates.snapshot_date_from_name("file_name")
    return files.select("file_id", "file_name", snapshot_date.alias("snapshot_date"))


def _sheets(spark: SparkSession, source: Source, *kinds: str) -> DataFrame:
    return workbooks.read_sheets(
        Inventory.of(spark, source).table("site_workbooks"), kinds
    )
