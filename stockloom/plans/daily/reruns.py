"""Intraday reruns: one run per stock report, in arrival order."""

from collections.abc import Iterator
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import stock
from stockloom.operators.axes import Axis
from stockloom.operators.consolidation import with_lookback_stock, with_stock
from stockloom.plans.daily.run import DailyJob
from stockloom.runtime import (
    OutputDir,
    run_concurrently,
    create_local_df,
    materialize,
    output_folder,
)
from stockloom.sinks.snapshots import RunState
from stockloom.sinks.tables import VersionedTable

_CHANGES_SCHEMA = "report_ts timestamp_ntz, sku string, ref_stock bigint, stock_prev_run bigint, delta bigint"


@job
def same_day_rerun(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Consolidate the run date's reports in order, then compare the result with the snapshot.

    The consolidated table reflects the latest run, while the snapshot keeps the day's first run.
    Lookbacks are read from the job's own snapshot store, and a missing catalog is treated as empty.
    """
    inventory = Inventory.of(spark, source).reopened(
        ["general_catalog", "special_catalog"]
    )
    inventory.prefetch("report_ts", "products", "catalog_entries")
    daily_job = DailyJob(inventory, output_folder(spark, output_dir))
    for report_ts, readings in _iter_run_date_reports(inventory):
        consolidated_df, warehouses = run_concurrently(
            spark,
            partial(daily_job.consolidate, readings, daily_job.store.on),
            partial(Axis.of, readings, "warehouse"),
        )
        run_concurrently(
            spark,
            partial(daily_job.publish_consolidated, consolidated_df, warehouses),
            partial(daily_job.store.save, consolidated_df, report_ts),
        )
        daily_job.save_state(consolidated_df)

    latest = VersionedTable(daily_job.output / "consolidated").read(
        "sku string, ref_stock bigint"
    )
    snapshot = daily_job.store.read().filter(
        col("snapshot_date") == lit(inventory.run_date)
    )
    return snapshot.selectExpr("sku", "snapshot_date", "stock AS snapshot_stock").join(
        latest, "sku"
    )


@job
def run_state_carry_over(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Compute each product's stock change since the previous run, for every report of the run date.

    Each run reads the saved state and then overwrites it. If no state exists yet, it falls back to
    the ``previous_stock`` input.
    """
    inventory = Inventory.of(spark, source).prefetch(
        "report_ts", "products", "previous_points"
    )
    state = RunState(output_folder(spark, output_dir) / "run_state")
    run_results = [create_local_df(spark, [], _CHANGES_SCHEMA)]
    for report_ts, readings in _iter_run_date_reports(inventory):
        previous_stock = state.load() if state.exists() else inventory.previous_points
        current_stock = stock.get_reference_stock(
            readings, inventory.reference_warehouse
        )
        products = with_stock(inventory.products.select("sku"), current_stock)
        changes = with_lookback_stock(
            products, {"stock_prev_run": previous_stock}
        ).select(
            timestamp_ntz_literal(report_ts).alias("report_ts"),
            "*",
            expr("ref_stock - stock_prev_run AS delta"),
        )
        run_results.append(state.replace(changes))
    return reduce(DataFrame.union, run_results)


def _iter_run_date_reports(
    inventory: Inventory,
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield ``(report_ts, readings)`` for each of the run date's few reports, in arrival order."""
    raw_df = stock.filter_by_report_date(
        inventory.table("stock_rows"), inventory.run_date
    )
    arrivals = stock.get_report_arrivals(raw_df).selectExpr(
        "struct(landed_ts, report_ts) AS landing"
    )
    readings, sorted_arrivals = run_concurrently(
        inventory.spark,
        lambda: materialize(stock.deduplicate_readings(stock.clean_stock_rows(raw_df))),
        lambda: Axis.of(arrivals, "landing").values,
    )
    for _, report_ts in sorted_arrivals:
        yield report_ts, stock.filter_by_report_ts(readings, report_ts)
