"""Data persisted between runs: daily snapshots and the previous run's state."""

import logging
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame

from stockloom.folders import Folder
from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.operators.axes import Axis
from stockloom.operators.history import repartition_by_sku, daily_stock
from stockloom.runtime import create_local_df, materialize
from stockloom.sinks.tables import (
    Totals,
    VersionedTable,
    observe_totals,
    compute_totals,
)

log = logging.getLogger(__name__)


class SnapshotStore:
    """Daily reference stock per product, stored as Parquet partitioned by ``snapshot_date``.

    Partitions are immutable once written, so history shows the stock at the start of each day.
    ``report_ts`` identifies the source report and is null for imported history. ``mean_stock``
    differs from ``stock`` only where imported history had duplicate SKUs within a day.
    """

    DAY_SCHEMA = "sku string, stock bigint, mean_stock double, report_ts timestamp_ntz"
    SCHEMA = f"{DAY_SCHEMA}, snapshot_date date"

    def __init__(self, folder: Folder):
        self.folder = folder

    def days(self) -> list[date]:
        return [
            date.fromisoformat(day)
            for day in self.folder.partition_values("snapshot_date")
        ]

    def has(self, day: date) -> bool:
        return _partition_folder(self.folder, day).exists()

    def lacks(self, date_col: str) -> Column:
        """Return a predicate that is true where the date in ``date_col`` has no snapshot yet."""
        return ~Axis(date_col, "date", tuple(self.days())).holds()

    def read(self) -> DataFrame:
        """Read all stored snapshots."""
        return _read_if_present(self.folder, self.SCHEMA)

    def on(self, day: date) -> DataFrame:
        """Read one partition without listing the others. Return no rows if it is missing."""
        return _read_if_present(_partition_folder(self.folder, day), self.DAY_SCHEMA)

    def save(self, products: DataFrame, report_ts: datetime) -> Totals:
        """Save ``ref_stock`` for the report date unless already stored; return that day's totals."""
        day = report_ts.date()
        if self.has(day):
            log.info("The snapshot of %s exists already and stays as it is", day)
            return compute_totals(self.on(day), "stock")
        ref_stock_df = products.select(
            "sku", "ref_stock", timestamp_ntz_literal(report_ts).alias("report_ts")
        )
        snapshot_df, get_totals = observe_totals(
            _to_snapshot_rows(ref_stock_df).drop("snapshot_date"), "stock"
        )
        with self.folder.staging() as staging_dir:
            self._write_day(snapshot_df, staging_dir)
            # An empty partition would count as stored and block a later run from saving real data.
            if get_totals().row_count:
                staging_dir.move_to(_partition_folder(self.folder, day))
        return get_totals()

    def _write_day(self, df: DataFrame, staging_dir: Folder) -> None:
        df.write.parquet(staging_dir.path)

    def save_reports(self, ref_stock_df: DataFrame) -> Totals:
        """Save ``ref_stock`` from reports with distinct dates; return totals for the days added."""
        return self._add_days(_to_snapshot_rows(ref_stock_df))

    def import_entries(self, entries_df: DataFrame) -> Totals:
        """Backfill missing days from external history and return their totals."""
        missing_df = repartition_by_sku(entries_df.filter(self.lacks("snapshot_date")))
        daily_df = daily_stock(missing_df).withColumn(
            "report_ts", timestamp_ntz_literal(None)
        )
        # Rebalance to avoid small files: otherwise every task would write one file per date, across
        # many dates. Spark splits any partition that is too large for a single task.
        return self._add_days(daily_df.hint("rebalance", "snapshot_date"))

    def _add_days(self, df: DataFrame) -> Totals:
        new_df, get_totals = observe_totals(
            df.filter(self.lacks("snapshot_date")), "stock"
        )
        with self.folder.staging() as staging_dir:
            new_df.write.partitionBy("snapshot_date").parquet(staging_dir.path)
            for day in SnapshotStore(staging_dir).days():
                _partition_folder(staging_dir, day).move_to(
                    _partition_folder(self.folder, day)
                )
        return get_totals()


class RunState:
    """The reference stock saved by the previous run."""

    def __init__(self, folder: Folder):
        self.table = VersionedTable(folder)

    def exists(self) -> bool:
        return self.table.exists()

    def load(self) -> DataFrame:
        """Load the saved ``sku`` and ``stock``. Missing or corrupt state is treated as empty."""
        state_df = self.table.read("sku string, ref_stock bigint").toDF("sku", "stock")
        try:
            return materialize(state_df)
        except (Py4JJavaError, PySparkException) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
            log.warning(
                "The run state in %s is damaged and counts as empty",
                self.table.current(),
            )
            return state_df.limit(0)

    def replace(self, products: DataFrame) -> DataFrame:
        """Replace the state with rows containing ``sku`` and ``ref_stock``, and read them back."""
        return self.table.replace(products)


def _to_snapshot_rows(ref_stock_df: DataFrame) -> DataFrame:
    return ref_stock_df.selectExpr(
        "sku",
        "ref_stock AS stock",
        "double(ref_stock) AS mean_stock",
        "report_ts",
        "to_date(report_ts) AS snapshot_date",
    )


def _partition_folder(root: Folder, day: date) -> Folder:
    return root / f"snapshot_date={day.isoformat()}"


def _read_if_present(folder: Folder, schema: str) -> DataFrame:
    if not folder.exists():
        return create_local_df(folder.spark, [], schema)
    return folder.spark.read.schema(schema).parquet(folder.path)
