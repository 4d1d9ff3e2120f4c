"""Steps that label, validate and write the outputs."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import feeds, reports
from stockloom.operators.axes import WideFormat
from stockloom.operators.catalogs import CATALOG_DEFAULTS
from stockloom.operators.consolidation import LOOKBACK_DAYS
from stockloom.operators.master import PRODUCT_FIELDS
from stockloom.plans.daily import reports as daily
from stockloom.plans.daily.feeds import nested_feed_records, search_feed
from stockloom.runtime import OutputDir, run_concurrently, output_folder
from stockloom.sinks import layouts, workbooks
from stockloom.sinks.feeds import to_feed_format
from stockloom.sinks.reports import Report
from stockloom.sinks.tables import VersionedTable
from stockloom.sources.files import read_site_files
from stockloom.sources.workbooks import open_workbooks

_STOCK_COLUMNS = ("ref_stock", "stock_prev_run", *LOOKBACK_DAYS)


@job
def consolidate(spark: SparkSession, source: Source) -> DataFrame:
    """Return the consolidated table that all outputs derive from, including catalog flags."""
    inventory = Inventory.of(spark, source)
    consolidated_df = daily.consolidated(
        inventory, stock_prev_run=inventory.previous_points
    )
    return consolidated_df.select(
        *PRODUCT_FIELDS, *CATALOG_DEFAULTS, "in_general", "in_special", *_STOCK_COLUMNS
    )


@job
def report_projection(spark: SparkSession, source: Source) -> DataFrame:
    """Return the watchlist's fixed columns in report order, with their display headers."""
    df = daily.watchlist_rows(Inventory.of(spark, source)).drop("warehouses")
    return WideFormat(df.schema, None, layouts.WATCHLIST_REPORT.labels).widen(df)


@job
def column_widths(spark: SparkSession, source: Source) -> DataFrame:
    """Return the display width of each column in the watchlist report."""
    inventory = Inventory.of(spark, source)
    layout = layouts.WATCHLIST_REPORT
    df = daily.watchlist_rows(inventory)
    fmt = WideFormat(df.schema, inventory.warehouses, layout.labels)
    max_lengths = dict(
        zip(fmt.schema.names, map(workbooks.longest, fmt.sources), strict=True)
    )
    return workbooks.compute_column_widths(df, [], max_lengths, layout)


@job
def skip_if_empty(spark: SparkSession, source: Source) -> DataFrame:
    """Return the active lines omitted from the line report because they have no products."""
    inventory = Inventory.of(spark, source)
    return reports.find_empty_lines(
        inventory.active_lines, daily.listed_products(inventory)
    )


@job
def validate_records(spark: SparkSession, source: Source) -> DataFrame:
    """Return the fields that violate the nested feed's schema for each candidate record."""
    records_df = nested_feed_records(Inventory.of(spark, source))
    return records_df.select("sku", feeds.schema_violations().alias("null_fields"))


@job
def typed_record(spark: SparkSession, source: Source) -> DataFrame:
    """Serialize each candidate record for the nested feed to JSON, as it would be published."""
    feed_df = to_feed_format(nested_feed_records(Inventory.of(spark, source)))
    record_json = to_json(struct("*"), {"ignoreNullFields": "false"})
    return feed_df.select(
        col(feed_df.columns[0]).alias("sku"), record_json.alias("record")
    )


@job
def table_sink(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Publish the consolidated table as CSV and read back its stock columns."""
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    df = daily.consolidate_stock(spark, inventory, output.path, "csv")
    report = Report(
        output / "consolidated", layouts.CONSOLIDATED, inventory.warehouses, "csv"
    )
    return report.read(df.schema).select("sku", *_STOCK_COLUMNS)


@job
def partitioned_report_sink(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Publish the line report as CSV and return totals for each output partition."""
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    df = daily.line_report(spark, inventory, output.path, "csv")
    layout = layouts.LINE_REPORT.naming(inventory.reference_warehouse)
    report = Report(output / "line_report", layout, file_format="csv")
    totals = aliased_exprs(
        row_count="count(1)", last_rank="max(rank)", stock_sum="sum(ref_stock)"
    )
    return report.read(df.schema).groupBy("line", "line_order").agg(*totals)


@job
def json_sink(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Publish the search feed and return its records with their published field names."""
    return to_feed_format(search_feed(spark, source, output_dir))


@job
def workbook_export(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Publish the trend and watchlist reports as workbooks, and count the rows in those files."""
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    run_concurrently(
        spark,
        partial(daily.trend_report, spark, inventory, output.path, "xlsx"),
        partial(daily.watchlist_report, spark, inventory, output.path, "xlsx"),
    )
    workbook_dfs = [
        read_site_files(spark, published.path)["site_workbooks"].withColumn(
            "report", lit(name)
        )
        for name in ("trend_report", "watchlist_report")
        if (published := VersionedTable(output / name).current())
    ]
    sheets_df = open_workbooks(reduce(DataFrame.union, workbook_dfs)).filter(
        "chunk = 0"
    )
    return sheets_df.groupBy("report").agg(
        *aliased_exprs(workbooks="count(1)", data_rows="sum(row_count - 1)")
    )
