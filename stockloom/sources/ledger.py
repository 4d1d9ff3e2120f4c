"""Locate stock reports across many files without scanning irrelevant ones.

Parquet data skipping does not work on a report's ``timestamp_ntz``, and text files do not support
it at all. Jobs that process individual reports therefore keep a ledger of the reports in each file.
Indexing a file reads two of its columns once; after that, it is read only for its own reports.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory
from stockloom.operators import stock
from stockloom.operators.axes import Axis
from stockloom.sinks.tables import UpsertTable
from stockloom.sources.tables import TableFiles

_FILE_KEY = ["file", "stamp"]


class Reports(Protocol):
    """A collection of stock reports that a job can read selectively."""

    def landings(self) -> DataFrame:
        """Return one row per report, with ``report_ts``, ``report_date`` and ``landed_ts``."""

    def open(self, requested_df: DataFrame) -> DataFrame:
        """Read the raw rows of all requested reports, including as few others as possible."""


@dataclass(frozen=True)
class FileBackedReports:
    """Reports referenced by a set of ledger ``entries``."""

    files: TableFiles
    entries: DataFrame

    def landings(self) -> DataFrame:
        return stock.get_report_arrivals(self.entries.filter("report_ts IS NOT NULL"))

    def open(self, requested_df: DataFrame) -> DataFrame:
        matched_df = self.entries.join(requested_df, "report_ts", "left_semi")
        return self.files.read(matched_df.select("file").distinct())


@dataclass(frozen=True)
class TableBackedReports:
    """Reports in any table of raw rows. Reads are pruned by ``report_date`` if it is present."""

    rows: DataFrame

    def landings(self) -> DataFrame:
        return stock.get_report_arrivals(self.rows)

    def open(self, requested_df: DataFrame) -> DataFrame:
        if "report_date" not in self.rows.columns:
            return self.rows
        dates = Axis.of(
            requested_df.selectExpr("to_date(report_ts) AS report_date"), "report_date"
        )
        return self.rows.filter(dates.holds())


class ReportLedger:
    """A ledger with one entry per file and report. An empty file has one with a null report.

    ``stamp`` distinguishes versions of a file with the same name. In streaming, ``batch`` is the
    micro-batch that claimed the entry, or null while the entry is pending.
    """

    SCHEMA = (
        "file string, stamp bigint, report_ts timestamp_ntz, landed_ts timestamp_ntz, "
        "row_count bigint, batch bigint"
    )

    def __init__(self, folder: Folder, files: TableFiles):
        self.table = UpsertTable(folder, self.SCHEMA, [*_FILE_KEY, "report_ts"])
        self.files = files

    def entries(self) -> DataFrame:
        return self.table.read()

    def present(self) -> FileBackedReports:
        """Index any new files and return the reports in all files that currently exist."""
        listing_df = self.files.listing()
        new_files_df = listing_df.join(self.entries(), _FILE_KEY, "left_anti")
        if not (self.table.exists() and new_files_df.isEmpty()):
            self.table.upsert(self._entries_of(new_files_df))
        return FileBackedReports(
            self.files, self.entries().join(listing_df, _FILE_KEY, "left_semi")
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> FileBackedReports:
        """Claim and return the complete reports that are due, given each ``file`` in a micro-batch.

        A report is due if one of those files contains part of it, or part of a report that landed
        later. The inbox is listed only when a file is not in the ledger, so a backlog is listed
        once. Entries are tagged with ``batch_id`` before being returned, so replays are idempotent.
        """
        ledger_df = self.entries()
        pending_df = ledger_df.filter("batch IS NULL").selectExpr(
            "*", "false AS is_new"
        )
        if not (
            self.table.exists()
            and batch_df.join(ledger_df, "file", "left_anti").isEmpty()
        ):
            new_df = self._entries_of(
                self.files.listing().join(ledger_df, "file", "left_anti")
            )
            pending_df = pending_df.unionByName(
                new_df.selectExpr("*", "true AS is_new")
            )

        # Only pending entries remain, so an unpartitioned window is cheap.
        first_landed_expr = "min(landed_ts) OVER (PARTITION BY report_ts) AS lands"
        is_due_expr = "max(begun) OVER (ORDER BY lands DESC, report_ts DESC)"
        self.table.upsert(
            pending_df.join(
                batch_df.selectExpr("file", "true AS begun"), "file", "left"
            )
            .repartition(1)
            .selectExpr("*", first_landed_expr)
            .withColumn("batch", expr(f"if({is_due_expr}, {batch_id}L, NULL)"))
            .filter("is_new OR batch IS NOT NULL")
        )
        return FileBackedReports(
            self.files, self.entries().filter(col("batch") == batch_id)
        )

    def _entries_of(self, files_df: DataFrame) -> DataFrame:
        report_stats_df = (
            self.files.read(files_df)
            .groupBy("file", "report_ts")
            .agg(*aliased_exprs(landed_ts="min(landed_ts)", row_count="count(1)"))
        )
        entries_df = files_df.join(report_stats_df, "file", "left").fillna(
            {"row_count": 0}
        )
        return entries_df.withColumn("batch", lit(None).cast("long"))


def load_reports(inventory: Inventory, output_dir: Folder) -> Reports:
    """Load all reports in an inventory. File-backed reports keep their ledger in ``output_dir``."""
    if not inventory.has_files("stock_rows"):
        return TableBackedReports(inventory.table("stock_rows"))
    files = TableFiles(
        inventory.location("stock_rows"), "stock_rows", inventory.file_format
    )
    return ReportLedger(output_dir / "report_files", files).present()
