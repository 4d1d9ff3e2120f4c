"""Per-site Excel and JSON exports for site staff and applications.

If a site is skipped or its report is empty, its previous workbook is left in place.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import reports
from stockloom.operators.axes import axis_per_group
from stockloom.operators.catalogs import CATALOG_DEFAULTS
from stockloom.operators.consolidation import LOOKBACK_DAYS
from stockloom.operators.master import PRODUCT_FIELDS
from stockloom.plans.outputs import log_row_warnings
from stockloom.plans.sites.day import SiteDay
from stockloom.plans.sites.inputs import SITE_KEY
from stockloom.plans.sites.state import SiteHistory
from stockloom.runtime import OutputDir, materialize, output_folder
from stockloom.sinks import layouts
from stockloom.sinks.files import publish_files
from stockloom.sinks.site_files import SiteFiles
from stockloom.sinks.site_sheets import SiteSheet
from stockloom.sinks.workbooks import build_site_workbooks

# Site staff expect their reports under these file names.
LINE_WORKBOOK_NAME = "reporte_stock_hoy.xlsx"
WATCHLIST_WORKBOOK_NAME = "reporte_especiales.xlsx"
TREND_WORKBOOK_NAME = "reporte_historico_general_VES.xlsx"
CONSOLIDATED_WORKBOOK_NAME = "data_stock_completo.xlsx"


@job
def site_line_workbooks(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Export each runnable site's line report as a workbook with one sheet per product line."""
    day = SiteDay.of(spark, source, output_dir)
    workbook_files = materialize(line_workbooks(day))
    SiteFiles(day.output / "site_reports").publish(lambda: workbook_files)
    return workbook_files.drop("file_name")


@job
def site_watchlist_workbooks(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Export each runnable site's watchlist as a workbook, with its warehouses as columns.

    Returns the rows as read back from the files, numbered by ``place``.
    """
    day = SiteDay.of(spark, source, output_dir)
    return build_watchlist_sheet(day).publish(day.output / "site_watchlist_workbooks")


@job
def site_trend_workbooks(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Export each runnable site's trend report as a workbook, with its snapshot dates as columns.

    Today's stock is included even if it is not stored yet. No file is written for a site with no
    history for any general catalog SKU. Returns the rows as read back from the files.
    """
    day = SiteDay.of(spark, source, output_dir)
    return (
        build_trend_sheet(day)
        .publish(day.output / "site_trend_workbooks")
        .drop("place")
    )


@job
def site_consolidated_workbooks(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Export each runnable site's consolidated table as a workbook.

    The workbook includes the site's warehouses and any unrecognized master and catalog columns.
    Returns the rows as read back from the files, with the unrecognized columns in ``extras``.
    """
    day = SiteDay.of(spark, source, output_dir)
    written = build_consolidated_sheet(day).publish(
        day.output / "site_consolidated_workbooks"
    )
    non_null_extras = expr(
        "sort_array(filter(extras, extra -> extra.cell IS NOT NULL))"
    )
    return (
        written.drop("place")
        .fillna("", ["ean", "ean_14"])
        .withColumn("extras", non_null_extras)
    )


@job
def snapshot_json_export(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Export the history table as cleaned JSON snapshot files, one per site and day.

    Use this to restore a site's folder after data loss, or to backfill it with snapshots saved
    centrally. Each snapshot came from a single file or sheet, so it fits in one output file.
    """
    output = output_folder(spark, output_dir)
    history = SiteHistory(output)
    history.import_files(Inventory.of(spark, source).table("site_json_files"))
    body_expr = (
        "to_json(map_from_entries(sort_array(collect_list(struct(sku, stock)))))"
    )
    snapshots = (
        history.read()
        .groupBy("site_id", "snapshot_date")
        .agg(*aliased_exprs(body=body_expr))
    )
    file_name_expr = "concat('stock_snapshot_', snapshot_date, '.json') AS file_name"
    files = materialize(snapshots.selectExpr("site_id", file_name_expr, "body"))

    path_expr = "concat('site_id=', site_id, '/', file_name) AS path"
    publish_files(
        files.selectExpr(path_expr, "binary(body) AS payload"),
        output / "site_snapshot_files",
    )
    return files


def line_workbooks(day: SiteDay) -> DataFrame:
    sections = reports.build_line_sections(
        day.today.filter("in_general"), day.inputs.lines, SITE_KEY
    )
    layout = layouts.LINE_REPORT.naming(day.warehouse)
    workbook_files = build_site_workbooks(
        reports.rank_sections(sections, SITE_KEY), layout
    )
    return workbook_files.withColumn("file_name", lit(LINE_WORKBOOK_NAME))


def build_watchlist_sheet(day: SiteDay) -> SiteSheet:
    layout = replace(layouts.WATCHLIST_REPORT, hidden=("pos",))
    site_warehouses = day.axes.withColumnRenamed("axis", "warehouses")
    return SiteSheet(
        day.watchlist_rows(), site_warehouses, layout, WATCHLIST_WORKBOOK_NAME
    )


def build_trend_sheet(day: SiteDay) -> SiteSheet:
    rows, dates = day.trend_rows(day.history_with_today(), "stock")
    log_row_warnings(
        day.axes.select(SITE_KEY).subtract(dates.select(SITE_KEY)),
        "No listed code of site %d has any history, so it gets no trend",
        day.output / "sites_without_trend",
    )
    layout = layouts.TREND_REPORT.naming(day.warehouse)
    return SiteSheet(
        rows, dates.withColumnRenamed("axis", "history"), layout, TREND_WORKBOOK_NAME
    )


def build_consolidated_sheet(day: SiteDay) -> SiteSheet:
    extra_columns = axis_per_group(day.inputs.extra_columns(), SITE_KEY, "column")
    site_columns = day.axes.withColumnRenamed("axis", "warehouses").join(
        extra_columns, SITE_KEY, "left"
    )
    site_columns = site_columns.withColumn("axis", expr("coalesce(axis, array())"))
    aligned_extras_expr = """transform(axis, column -> struct(
        column.header, get(filter(extras, extra -> extra.column = column), 0).cell AS cell
    )) AS extras"""
    fields = [
        *PRODUCT_FIELDS,
        *CATALOG_DEFAULTS,
        "ref_stock",
        "stock_prev_run",
        *LOOKBACK_DAYS,
    ]
    rows = day.consolidated_rows().join(site_columns.drop("warehouses"), SITE_KEY)
    return SiteSheet(
        rows.selectExpr("site_id", *fields, "warehouses", aligned_extras_expr),
        site_columns.selectExpr("site_id", "warehouses", "axis.header AS extras"),
        layouts.SITE_CONSOLIDATED,
        CONSOLIDATED_WORKBOOK_NAME,
    )
