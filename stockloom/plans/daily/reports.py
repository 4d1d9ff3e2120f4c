"""Jobs that build the consolidated table and the three reports directly from the input tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import reports
from stockloom.operators.axes import Axis
from stockloom.operators.consolidation import consolidate, build_consolidated_table
from stockloom.operators.history import repartition_by_sku, daily_stock
from stockloom.runtime import OutputDir, run_concurrently, materialize, output_folder
from stockloom.sinks import layouts, workbooks
from stockloom.sinks.files import publish_files
from stockloom.sinks.reports import Report

log = logging.getLogger(__name__)


@job
def consolidate_stock(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    report_format: str = "parquet",
) -> DataFrame:
    """Build and publish the base table for all reports, with one column per warehouse and quantity.

    Each product row holds its catalog attributes, its stock in every warehouse of the latest
    report, and its reference stock as of now, the previous run, one day ago and one week ago.
    """
    inventory = Inventory.of(spark, source)
    consolidated_df = consolidated(inventory, stock_prev_run=inventory.previous_points)
    folder = output_folder(spark, output_dir) / "consolidated"
    report = Report(folder, layouts.CONSOLIDATED, inventory.warehouses, report_format)
    return report.publish_and_read(
        build_consolidated_table(consolidated_df, inventory.warehouses.array())
    )


@job
def watchlist_report(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    report_format: str = "parquet",
) -> DataFrame:
    """Report each watchlist SKU with its reason, availability by warehouse and lookback stock."""
    inventory = Inventory.of(spark, source)
    rows = watchlist_rows(inventory)
    folder = output_folder(spark, output_dir) / "watchlist_report"
    report = Report(
        folder, layouts.WATCHLIST_REPORT, inventory.warehouses, report_format
    )
    return report.publish_and_read(rows)


def watchlist_rows(inventory: Inventory) -> DataFrame:
    """Build the rows of the watchlist report."""
    return reports.watchlist(
        inventory.special, consolidated(inventory), inventory.warehouses.array()
    )


def consolidated(inventory: Inventory, **extra_lookbacks: DataFrame) -> DataFrame:
    """Consolidate the latest report with the standard lookbacks and any ``extra_lookbacks``."""
    inventory.prefetch(
        "products", "catalog_entries", "latest_readings", "lookbacks", "warehouses"
    )
    return consolidate(
        inventory.products,
        inventory.catalog_entries,
        inventory.latest_readings,
        extra_lookbacks | inventory.lookbacks,
        inventory.reference_warehouse,
    )


@job
def trend_report(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    report_format: str = "parquet",
) -> DataFrame:
    """Report each listed SKU's daily reference stock over the full history, along with its trend.

    The run date is included: if it is missing from the history, the latest report is used for it.
    """
    inventory = Inventory.of(spark, source)
    series, dates = build_trend_series(inventory)
    rows = reports.build_trend_report(series, inventory.products, dates.array())
    folder = output_folder(spark, output_dir) / "trend_report"
    layout = layouts.TREND_REPORT.naming(inventory.reference_warehouse)
    return Report(folder, layout, dates, report_format).publish_and_read(rows)


def build_trend_series(
    inventory: Inventory, history: DataFrame | None = None
) -> tuple[DataFrame, Axis]:
    """Return each listed SKU's daily stock series and the distinct dates across all series.

    ``history`` defaults to the input history plus the run date.
    """
    history = (
        history_with_today(inventory)
        if history is None
        else repartition_by_sku(history)
    )
    series = materialize(reports.build_stock_series(history, inventory.general))
    dates = reports.get_date_axis(series)
    if not dates.values:
        log.warning("No listed code has any history, so there is no trend to report")
    return series, dates


def history_with_today(inventory: Inventory) -> DataFrame:
    """Return ``mean_stock`` per SKU and day, filling a missing run date from the latest report."""
    inventory.prefetch("entries", "history_size", "stocked_products", "general")
    entries = inventory.entries.select("snapshot_date", "sku", "stock", "pos")
    run_date = lit(inventory.run_date)
    run_date_entries = entries.filter(col("snapshot_date") == run_date)
    if inventory.report_ts and run_date_entries.isEmpty():
        current_stock = inventory.stocked_products.select(
            run_date, "sku", "ref_stock", lit(0)
        )
        entries = entries.union(current_stock)
    return daily_stock(repartition_by_sku(entries, inventory.history_size)).drop(
        "stock"
    )


@job
def line_report(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    report_format: str = "parquet",
) -> DataFrame:
    """Publish the current reference stock of listed products by active line, in catalog order."""
    inventory = Inventory.of(spark, source)
    rows = build_line_report_rows(listed_products(inventory), inventory.active_lines)
    folder = output_folder(spark, output_dir) / "line_report"
    layout = layouts.LINE_REPORT.naming(inventory.reference_warehouse)
    published_df, _ = run_concurrently(
        spark,
        partial(
            Report(folder, layout, file_format=report_format).publish_and_read, rows
        ),
        partial(warn_of_empty_lines, inventory.active_lines, rows),
    )
    return published_df


def listed_products(inventory: Inventory) -> DataFrame:
    """Return the general-catalog products with their sort order, pack size and reference stock."""
    inventory.prefetch("stocked_products", "general_entries", "active_lines")
    return inventory.stocked_products.join(inventory.general_entries, "sku")


def build_line_report_rows(listed: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the rows of the line report."""
    return reports.rank_sections(reports.build_line_sections(listed, lines))


def warn_of_empty_lines(lines: DataFrame, listed: DataFrame) -> None:
    """Log a warning for each active line with no ``listed`` products, often caused by a typo."""
    for line in Axis.of(reports.find_empty_lines(lines, listed), "line").values:
        log.warning("The active line %r has no listed products", line)


@job
def line_workbook_export(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    rows_per_workbook: int = workbooks.ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Export the line report as one workbook per line, splitting lines that exceed the row limit.

    To export the other reports as workbooks, pass them ``report_format="xlsx"``.
    """
    inventory = Inventory.of(spark, source)
    rows = build_line_report_rows(listed_products(inventory), inventory.active_lines)
    layout = layouts.LINE_REPORT.naming(inventory.reference_warehouse)
    files, _ = run_concurrently(
        spark,
        lambda: materialize(
            workbooks.build_section_workbooks(rows, layout, None, rows_per_workbook)
        ),
        partial(warn_of_empty_lines, inventory.active_lines, rows),
    )
    publish_files(files, output_folder(spark, output_dir) / "line_workbooks")
    return files.select("line", "workbook_no", "sheet_name", "row_count", "payload")


@job
def report_column_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the display width of every column in each section of the line report."""
    inventory = Inventory.of(spark, source)
    layout = layouts.LINE_REPORT.naming(inventory.reference_warehouse)
    # The maximum rank equals the section's row count, so there is no need to rank the rows.
    max_length_exprs = {
        header: (
            "length(string(count(1)))"
            if column == "rank"
            else workbooks.longest(column)
        )
        for column, header in layout.labels.items()
    }
    sections = reports.build_line_sections(
        listed_products(inventory), inventory.active_lines
    )
    return workbooks.compute_column_widths(sections, ["line"], max_length_exprs, layout)
