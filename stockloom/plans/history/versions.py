"""A compact, versioned (SCD Type 2) history of all stock reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.skew import broadcast_if_small, lookup_join
from stockloom.operators.stock import (
    clean_stock_rows,
    deduplicate_readings,
    filter_by_reports,
)
from stockloom.operators.versions import VERSIONS_SCHEMA, merge_reports
from stockloom.runtime import OutputDir, as_struct, output_folder
from stockloom.sinks.tables import AppendedTable
from stockloom.sources.ledger import load_reports


@job
def stock_change_history(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Incrementally merge new reports into the stock versions table and return the table.

    Most readings are unchanged between full reports, so versions with a validity period store the
    same data in far fewer rows. Merged reports do not need to be retained, and their files are
    never read again.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    table = StockVersions(output / "stock_versions")
    report_store = load_reports(inventory, output)
    available_reports = report_store.landings().select("report_ts")
    new_reports = broadcast_if_small(
        available_reports.join(table.reports(), "report_ts", "left_anti")
    )
    table.merge(
        new_reports,
        deduplicate_readings(
            clean_stock_rows(
                filter_by_reports(report_store.open(new_reports), new_reports)
            )
        ),
    )
    return table.read()


class StockVersions:
    """Stock versions table, written as one batch per merge and partitioned by close date.

    A merge rewrites only versions that are open or that close after its oldest report. In-order
    reports therefore leave closed versions untouched, while the cost of a late-arriving report
    grows with its delay.
    """

    def __init__(self, folder: Folder):
        self.table = AppendedTable(folder)

    def reports(self) -> DataFrame:
        """Return each merged report with its ``merge`` batch number."""
        return self.table.ledger("report_ts timestamp_ntz, merge int")

    def merge(self, new_reports: DataFrame, readings: DataFrame) -> None:
        """Merge the ``readings`` of ``new_reports``. Do nothing if there are no new reports."""
        min_report_ts = new_reports.agg(F.min("report_ts")).first()[0]
        if min_report_ts is None:
            return
        merged_reports = self.reports().selectExpr("report_ts", "false AS is_new")
        all_reports = merged_reports.union(new_reports.selectExpr("report_ts", "true"))
        versions = merge_reports(
            self.read(unsettled_at=min_report_ts), all_reports, readings
        )
        ledger = new_reports.select(
            "report_ts", lit(self.table.next_number()).alias("merge")
        )
        self.table.append(
            versions.withColumn("closed_on", to_date("valid_to")), ["closed_on"], ledger
        )

    def read(self, unsettled_at: datetime | None = None) -> DataFrame:
        """Return the versions that no later merge has rewritten.

        If ``unsettled_at`` is given, return only those that are open or that close after it.
        """
        versions = self.table.read(f"{VERSIONS_SCHEMA}, batch int, closed_on date")
        is_latest_batch = col("batch") == self.table.next_number() - 1
        versions = versions.filter(is_latest_batch | isnotnull("closed_on"))
        if unsettled_at:
            versions = versions.filter(
                isnull("closed_on") | (col("closed_on") >= unsettled_at.date())
            )
            versions = versions.filter(
                isnull("valid_to")
                | (col("valid_to") > timestamp_ntz_literal(unsettled_at))
            )
        reports_by_batch = self.reports().groupBy(col("merge").alias("batch"))
        later_batches_window = "OVER (ORDER BY batch DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        rewrite_cutoffs = reports_by_batch.agg(
            *aliased_exprs(oldest="min(report_ts)")
        ).selectExpr("batch", f"min(oldest) {later_batches_window} AS rewritten_from")
        return (
            lookup_join(versions, rewrite_cutoffs, ["batch"], "sku")
            .filter("rewritten_from IS NULL OR valid_to < rewritten_from")
            .select(*as_struct(VERSIONS_SCHEMA).names)
        )
