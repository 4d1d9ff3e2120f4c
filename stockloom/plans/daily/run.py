"""End-to-end daily job: consolidate once, save the daily snapshot, publish reports and feeds."""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import consolidation, feeds, reports
from stockloom.operators.axes import Axis
from stockloom.plans.daily.preparation import warn_missing_warehouse
from stockloom.plans.daily.reports import (
    build_line_report_rows,
    build_trend_series,
    warn_of_empty_lines,
)
from stockloom.plans.outputs import OutputCollector
from stockloom.runtime import (
    OutputDir,
    run_concurrently,
    create_local_df,
    materialize,
    output_folder,
)
from stockloom.sinks import layouts
from stockloom.sinks.feeds import Feed, ValidatedFeed
from stockloom.sinks.reports import Report
from stockloom.sinks.snapshots import RunState, SnapshotStore
from stockloom.sinks.tables import Totals
from stockloom.sources.tables import DAILY_INPUTS

log = logging.getLogger(__name__)

OUTPUTS = (
    "consolidated",
    "snapshot",
    "trend_report",
    "line_report",
    "watchlist_report",
    "search_feed",
    "nested_feed",
)


@job
def daily_run(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    report_format: str = "parquet",
) -> DataFrame:
    """Run the daily job on the latest report, and return the totals of its seven outputs.

    To override the run date or reference warehouse, pass an ``Inventory`` with those settings.
    """
    daily_job = DailyJob(
        Inventory.of(spark, source), output_folder(spark, output_dir), report_format
    )
    summary = [(name, *totals) for name, totals in daily_job.run().items()]
    return create_local_df(
        spark, summary, "output_name string, row_count bigint, stock_sum bigint"
    )


class DailyJob:
    """The daily job for one output folder. Safe to rerun at any time, including after a crash."""

    def __init__(
        self, inventory: Inventory, output: Folder, report_format: str = "parquet"
    ):
        self.inventory = inventory
        self.output = output
        self.report_format = report_format
        self.store = SnapshotStore(output / "snapshots")
        self.state = RunState(output / "run_state")

    def run(self) -> dict[str, Totals]:
        """Write all outputs and return their totals, which are zero for empty or rejected outputs.

        A missing input or column aborts the run before anything is written. A failed output does
        not block the others; ``OutputsFailedError`` is raised at the end.
        """
        inventory = self.inventory
        inventory.open(*DAILY_INPUTS)
        inventory.prefetch(
            "latest_readings", "products", "catalog_entries", "active_lines"
        )
        if inventory.report_ts is None or inventory.active_lines.isEmpty():
            log.error(
                "The run is cancelled: it needs a stock report and at least one active line"
            )
            return dict.fromkeys(OUTPUTS, Totals())

        outputs = OutputCollector(inventory.spark)
        (consolidated_df, warehouses), _ = run_concurrently(
            inventory.spark,
            self._consolidate_latest,
            lambda: outputs.write(
                history=partial(self.store.import_entries, inventory.entries)
            ),
        )
        outputs.write(
            consolidated=partial(
                self.publish_consolidated, consolidated_df, warehouses
            ),
            snapshot=outputs.after(
                "history",
                partial(self.store.save, consolidated_df, inventory.report_ts),
            ),
        )
        outputs.write(
            trend_report=outputs.after(
                "history", partial(self._publish_trend, consolidated_df)
            ),
            line_report=partial(self._publish_lines, consolidated_df),
            watchlist_report=partial(self._publish_watchlist, consolidated_df),
            search_feed=partial(self._publish_search_feed, consolidated_df),
            nested_feed=partial(self._publish_nested_feed, consolidated_df),
        )
        outputs.raise_failures()
        self.save_state(consolidated_df)
        return {name: outputs.totals[name] for name in OUTPUTS}

    def consolidate(
        self, readings: DataFrame, read_snapshot: Callable[[date], DataFrame]
    ) -> DataFrame:
        """Consolidate one run-date report and materialize the result for reuse by all outputs."""
        inventory = self.inventory
        previous_stock = (
            self.state.load() if self.state.exists() else inventory.previous_points
        )
        lookbacks = {
            name: read_snapshot(inventory.run_date - timedelta(days))
            for name, days in consolidation.LOOKBACK_DAYS.items()
        }
        consolidated_df = consolidation.consolidate(
            inventory.products,
            inventory.catalog_entries,
            readings,
            {"stock_prev_run": previous_stock, **lookbacks},
            inventory.reference_warehouse,
        )
        return materialize(consolidated_df)

    def save_state(self, consolidated_df: DataFrame) -> None:
        """Save the run state. Call this last, so a retry compares against the same previous run."""
        self.state.replace(consolidated_df.select("sku", "ref_stock"))

    def publish_consolidated(
        self, consolidated_df: DataFrame, warehouses: Axis
    ) -> Totals:
        rows = consolidation.build_consolidated_table(
            consolidated_df, warehouses.array()
        )
        return self._report("consolidated", layouts.CONSOLIDATED, warehouses).publish(
            rows
        )

    def _consolidate_latest(self) -> tuple[DataFrame, Axis]:
        """Return the consolidated latest report and its warehouses, scanning its rows only once."""
        inventory = self.inventory
        readings = inventory.save_latest_readings()
        consolidated_df, warehouses, _ = run_concurrently(
            inventory.spark,
            partial(self.consolidate, readings, self._points_on),
            lambda: inventory.warehouses,
            partial(self._log_inputs, readings),
        )
        if inventory.reference_warehouse not in warehouses.values:
            warn_missing_warehouse(inventory.report_ts, inventory.reference_warehouse)
        return consolidated_df, warehouses

    def _points_on(self, day: date) -> DataFrame:
        """Read a snapshot from the store, or from the input history if it is not imported yet."""
        return (
            self.store.on(day) if self.store.has(day) else self.inventory.points_on(day)
        )

    def _log_inputs(self, readings: DataFrame) -> None:
        """Log the row counts of this run's inputs, skipping the tables that grow with history."""
        table_names = [
            name
            for name in DAILY_INPUTS
            if name not in ("stock_rows", "stock_snapshots")
        ]
        inputs = {"readings": readings} | {
            name: self.inventory.table(name) for name in table_names
        }
        counts = [
            df.agg(*aliased_exprs(name=f"'{name}'", row_count="count(1)"))
            for name, df in inputs.items()
        ]
        for name, row_count in reduce(DataFrame.union, counts).collect():
            log.info("Input %s: %d rows", name, row_count)

    def _report(
        self, name: str, layout: layouts.Layout, axis: Axis | None = None
    ) -> Report:
        layout = layout.naming(self.inventory.reference_warehouse)
        return Report(self.output / name, layout, axis, self.report_format)

    def _publish_trend(self, consolidated_df: DataFrame) -> Totals:
        series, dates = build_trend_series(self.inventory, self.store.read())
        rows = reports.build_trend_report(series, consolidated_df, dates.array())
        # The trend shows snapshot stock, which can differ from current stock on a same-day rerun.
        snapshot_expr = f"filter(history, day -> day.snapshot_date = DATE'{self.inventory.run_date}')"
        report = self._report("trend_report", layouts.TREND_REPORT, dates)
        return report.publish(rows, stock=f"bigint(get({snapshot_expr}, 0).stock)")

    def _publish_lines(self, consolidated_df: DataFrame) -> Totals:
        listed = consolidated_df.filter("in_general")
        lines = self.inventory.active_lines
        warn_of_empty_lines(lines, listed)
        return self._report("line_report", layouts.LINE_REPORT).publish(
            build_line_report_rows(listed, lines)
        )

    def _publish_watchlist(self, consolidated_df: DataFrame) -> Totals:
        warehouses = self.inventory.warehouses
        rows = reports.watchlist(
            self.inventory.special, consolidated_df, warehouses.array()
        )
        report = self._report("watchlist_report", layouts.WATCHLIST_REPORT, warehouses)
        return report.publish(rows, stock="stock_1d + delta_1d")

    def _publish_search_feed(self, consolidated_df: DataFrame) -> Totals:
        records = feeds.build_search_records(
            consolidated_df, self.inventory.active_lines
        )
        return Feed(self.output / "search_feed").publish(records)

    def _publish_nested_feed(self, consolidated_df: DataFrame) -> Totals:
        products = feeds.select_feed_products(
            consolidated_df, self.inventory.active_lines
        )
        records = feeds.build_nested_records(
            products, self.inventory.warehouses.array()
        )
        return ValidatedFeed(self.output / "nested_feed").offer(records).written
