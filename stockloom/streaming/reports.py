"""Streaming jobs that process complete stock reports.

A report must arrive atomically: in a single file, or as a folder renamed into the inbox. Each
stream keeps a ledger of the reports in every landed file. The ledger is used to complete reports
that ``files_per_batch`` splits across batches, and to fully read only the files of the reports that
are needed. The product master and the catalogs are reloaded for every batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import stock
from stockloom.operators.skew import broadcast_if_small
from stockloom.plans.daily.snapshots import get_report_snapshots, backfill_missing_days
from stockloom.runtime import OutputDir, materialize, output_folder
from stockloom.sinks.snapshots import SnapshotStore
from stockloom.sinks.tables import AppendedTable, VersionedTable
from stockloom.sources.ledger import ReportLedger, Reports
from stockloom.sources.tables import SOURCE_FILE_EXPR
from stockloom.streaming.inbox import CATCH_UP, Inbox, checkpoint_location

_LEVELS_SCHEMA = "report_ts timestamp_ntz, sku string, ref_stock bigint"
_ALERTS_SCHEMA = "report_ts timestamp_ntz, sku string, alert string, previous_ref_stock bigint, ref_stock bigint"


@job
def stream_daily_snapshot(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    inbox: Inbox = CATCH_UP,
) -> DataFrame:
    """Save each day's first report as the daily snapshot, as reports arrive.

    A late report backfills a missing day but never overwrites an existing one. Each day is written
    only once, so replaying a batch is a no-op.
    """
    store, _ = _save_daily_snapshots(
        Inventory.of(spark, source), output_folder(spark, output_dir), inbox
    )
    return get_report_snapshots(store)


@job
def stream_snapshot_ledger(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    inbox: Inbox = CATCH_UP,
) -> DataFrame:
    """Update the daily snapshots and return the outcome of every report ever received.

    ``snapshot_ts`` identifies the report used for that day's snapshot. ``outcome`` is ``saved`` for
    that report, ``overtaken`` for an earlier one that arrived too late, and ``skipped`` otherwise.
    ``row_count`` includes duplicate deliveries. The report files do not need to be retained.
    """
    store, ledger = _save_daily_snapshots(
        Inventory.of(spark, source), output_folder(spark, output_dir), inbox
    )
    snapshots = get_report_snapshots(store).selectExpr(
        "snapshot_date", "report_ts AS snapshot_ts"
    )
    outcome = """CASE WHEN report_ts = snapshot_ts THEN 'saved'
                      WHEN report_ts < snapshot_ts THEN 'overtaken'
                      ELSE 'skipped' END AS outcome"""
    return (
        ledger.entries()
        .filter("batch IS NOT NULL AND report_ts IS NOT NULL")
        .groupBy("report_ts", *aliased_exprs(snapshot_date="to_date(report_ts)"))
        .agg(*aliased_exprs(landed_ts="min(landed_ts)", row_count="sum(row_count)"))
        .join(snapshots.distinct(), "snapshot_date", "left")
        .selectExpr("*", outcome)
    )


@job
def stream_watchlist_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    inbox: Inbox = CATCH_UP,
) -> DataFrame:
    """Emit an alert when a watchlist SKU sells out or is restocked at the reference warehouse.

    Out-of-order reports, which arrive after a newer one, are skipped.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    alerts = AppendedTable(output / "watchlist_alerts")
    levels_table = VersionedTable(output / "watchlist_levels")

    def emit_alerts(incoming: Reports, batch_id: int) -> None:
        previous_levels = levels_table.read(_LEVELS_SCHEMA)
        reports = broadcast_if_small(
            _filter_in_order_reports(incoming.landings(), previous_levels)
        )
        latest_ts = reports.agg(F.max("report_ts")).first()[0]
        if latest_ts is None:
            return
        reloaded = inventory.reopened()
        watchlist = reloaded.special.select("sku").distinct()
        rows = stock.clean_stock_rows(incoming.open(reports))
        warehouse = reloaded.reference_warehouse
        levels = materialize(
            stock.reference_stock_by_report(watchlist, rows, reports, warehouse)
        )
        # Write alerts before updating state, so a replay finds either that this batch's alerts are
        # already stored or that its reports are no longer new.
        alerts.append(
            _detect_stock_transitions(previous_levels.unionByName(levels)),
            batch=batch_id,
        )
        levels_table.replace(
            levels.filter(col("report_ts") == timestamp_ntz_literal(latest_ts))
        )

    _process_complete_reports(inbox, inventory, output, "watchlist_alerts", emit_alerts)
    return alerts.read(_ALERTS_SCHEMA)


def _save_daily_snapshots(
    inventory: Inventory, output: Folder, inbox: Inbox
) -> tuple[SnapshotStore, ReportLedger]:
    store = SnapshotStore(output / "snapshots")

    def save_new_days(incoming: Reports, _batch_id: int) -> None:
        backfill_missing_days(store, incoming, inventory.reopened())

    return store, _process_complete_reports(
        inbox, inventory, output, "daily_snapshot", save_new_days
    )


def _process_complete_reports(
    inbox: Inbox,
    inventory: Inventory,
    output: Folder,
    job_name: str,
    handler: Callable[[Reports, int], None],
) -> ReportLedger:
    """Pass complete reports in arrival order to ``handler``, which must skip processed ones."""
    checkpoint = checkpoint_location(output, job_name)
    # The ledger records this checkpoint's batch IDs, so it is reset along with the checkpoint.
    ledger = ReportLedger(
        checkpoint / "report_files", inbox.files(inventory, "stock_rows")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(
            ledger.take(broadcast_if_small(batch_df.distinct()), batch_id), batch_id
        )

    inbox.drain(inventory, "stock_rows", [SOURCE_FILE_EXPR], checkpoint, process_batch)
    return ledger


def _filter_in_order_reports(
    arrivals: DataFrame, previous_levels: DataFrame
) -> DataFrame:
    """Return the reports that are newer than every report that arrived before them."""
    running_max = "max(report_ts) OVER (ORDER BY landed_ts, report_ts) AS newest"
    in_order = arrivals.selectExpr("*", running_max).filter("report_ts = newest")
    if last_processed_ts := previous_levels.agg(F.max("report_ts")).first()[0]:
        in_order = in_order.filter(
            col("report_ts") > timestamp_ntz_literal(last_processed_ts)
        )
    return in_order.select("report_ts")


def _detect_stock_transitions(levels: DataFrame) -> DataFrame:
    return levels.selectExpr(
        "report_ts",
        "sku",
        "if(ref_stock > 0, 'restocked', 'sold_out') AS alert",
        "lag(ref_stock) OVER (PARTITION BY sku ORDER BY report_ts) AS previous_ref_stock",
        "ref_stock",
    ).filter("(previous_ref_stock > 0) != (ref_stock > 0)")
