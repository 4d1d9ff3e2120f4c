"""Jobs that maintain the snapshot store, which holds one immutable snapshot per day."""

from pyspark.sql import DataFrame, SparkSession

from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import stock
from stockloom.operators.skew import broadcast_if_small
from stockloom.runtime import OutputDir, run_concurrently, output_folder
from stockloom.sinks.snapshots import SnapshotStore
from stockloom.sources.ledger import Reports, load_reports


@job
def snapshot_write_once(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Save today's reference stock snapshot unless it already exists, and return all snapshots.

    Dates that exist only in the input history are imported first.
    """
    inventory = Inventory.of(spark, source)
    store = SnapshotStore(output_folder(spark, output_dir) / "snapshots")
    current_stock, _ = run_concurrently(
        spark,
        lambda: inventory.stocked_products,
        lambda: store.import_entries(inventory.entries),
    )
    if inventory.report_ts:
        store.save(current_stock, inventory.report_ts)
    return store.read().select("snapshot_date", "sku", "stock")


@job
def snapshot_backfill(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Backfill missing dates in the snapshot store from the retained stock reports.

    Returns the snapshots derived from a report rather than from the input history. If interrupted,
    a rerun resumes with the dates that are still missing and reads only their reports.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    store = SnapshotStore(output / "snapshots")
    available_reports, _ = run_concurrently(
        spark,
        lambda: load_reports(inventory, output),
        lambda: store.import_entries(inventory.entries),
    )
    backfill_missing_days(store, available_reports, inventory)
    return get_report_snapshots(store)


def backfill_missing_days(
    store: SnapshotStore, available_reports: Reports, inventory: Inventory
) -> None:
    """Backfill each report date missing from the store, using its earliest-arriving report.

    That is the report a run on that date would have used. Reports are not merged: a product missing
    from it gets 0, even if it appears in other reports of the same date.
    """
    pending_arrivals = available_reports.landings().filter(store.lacks("report_date"))
    first_reports = broadcast_if_small(stock.first_report_per_day(pending_arrivals))
    if not first_reports.isEmpty():
        rows = stock.clean_stock_rows(available_reports.open(first_reports))
        products = inventory.products
        warehouse = inventory.reference_warehouse
        store.save_reports(
            stock.reference_stock_by_report(products, rows, first_reports, warehouse)
        )


def get_report_snapshots(store: SnapshotStore) -> DataFrame:
    """Return the snapshot rows derived from a report, with that report's ``report_ts``."""
    report_snapshots = store.read().filter("report_ts IS NOT NULL")
    return report_snapshots.select("snapshot_date", "sku", "report_ts", "stock")
