"""Input tables for one business, and the cleaned views shared by all jobs."""

from __future__ import annotations

import copy
import logging
from collections.abc import Callable, Collection, Hashable, Mapping
from datetime import date, datetime, timedelta
from functools import partial, wraps
from os import PathLike
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockloom.errors import MissingInputError
from stockloom.folders import Folder
from stockloom.operators import catalogs, history, master, stock
from stockloom.operators.axes import Axis
from stockloom.operators.consolidation import LOOKBACK_DAYS, with_stock
from stockloom.operators.dedupe import first_per_key
from stockloom.operators.skew import broadcast_if_small
from stockloom.runtime import run_concurrently, create_local_df, materialize
from stockloom.sources import tables

log = logging.getLogger(__name__)

_SAVED_READINGS = "saved readings"


def _locked_cached_property(build: Callable) -> property:
    """Create a thread-safe cached property that is computed only once."""
    return property(wraps(build)(lambda self: self._once(build, partial(build, self))))


class Inventory:
    """Input tables and the settings used to read them.

    ``source`` is a directory containing ``<table>.<file_format>``, or a mapping from table name to
    DataFrame. Tables are loaded lazily, so a job only requires the ones it reads. Jobs that report
    current stock use the latest report, or the latest one taken on ``run_date`` if given. With
    ``match_by_name``, the reference warehouse is the first in that report whose name contains
    ``reference_warehouse``, ignoring case.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | PathLike | Mapping[str, DataFrame],
        *,
        reference_warehouse: str = stock.REFERENCE_WAREHOUSE,
        match_by_name: bool = False,
        run_date: date | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.file_format = file_format
        self.wanted_warehouse = reference_warehouse
        self.match_by_name = match_by_name
        self._wanted_date = run_date
        is_mapping = isinstance(source, Mapping)
        self._folder = None if is_mapping else Folder(spark, source)
        self._given = (
            {n: tables.enforce_schema(df, n) for n, df in source.items()}
            if is_mapping
            else {}
        )
        self._may_be_absent = tables.OPTIONAL_TABLES
        self._built = dict(self._given)
        self._locks: dict[Hashable, Lock] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Inventory:
        """Return ``source`` if it is an inventory, or create one from it with default settings."""
        return source if isinstance(source, cls) else cls(spark, source)

    def reopened(self, optional_tables: Collection[str] = ()) -> Inventory:
        """Return a copy with the cache reset, since loaded tables never pick up new files.

        Tables in ``optional_tables`` are treated as empty if they are missing.
        """
        refreshed = copy.copy(self)
        refreshed._built, refreshed._locks = dict(self._given), {}
        refreshed._may_be_absent = self._may_be_absent.union(optional_tables)
        return refreshed

    def location(self, name: str) -> Folder:
        """Return the storage location of a table."""
        if self._folder is None:
            raise MissingInputError(f"{name} was not given as files")
        return tables.table_location(self._folder, name, self.file_format)

    def has_files(self, name: str) -> bool:
        return self._folder is not None and self.location(name).exists()

    def table(self, name: str) -> DataFrame:
        """Return a raw input table with its declared schema."""
        return self._once(name, partial(self._open, name))

    def open(self, *names: str) -> None:
        """Load tables concurrently, raising if a table or a required column is missing."""
        run_concurrently(self.spark, *[partial(self.table, name) for name in names])

    def prefetch(self, *views: str) -> Inventory:
        """Build views concurrently, since each mostly waits on a file listing or a small query."""
        run_concurrently(self.spark, *[partial(getattr, self, view) for view in views])
        return self

    def _open(self, name: str) -> DataFrame:
        if self.has_files(name):
            return tables.read_table(self.location(name), name, self.file_format)
        if name not in self._may_be_absent:
            raise MissingInputError(f"The required input {name} is missing")
        log.info("There is no %s; it counts as empty", name)
        return create_local_df(self.spark, [], tables.TABLES[name].schema)

    def _once(self, key: Hashable, build: Callable):
        with self._locks.setdefault(key, Lock()):
            if key not in self._built:
                self._built[key] = build()
            return self._built[key]

    # Stock reports

    @_locked_cached_property
    def stock_rows(self) -> DataFrame:
        """Typed rows from all reports, excluding rows without a SKU or a warehouse."""
        return stock.clean_stock_rows(self.table("stock_rows"))

    @_locked_cached_property
    def readings(self) -> DataFrame:
        """Stock rows deduplicated to the first row per report, SKU and warehouse."""
        return stock.deduplicate_readings(self.stock_rows)

    @_locked_cached_property
    def reports(self) -> DataFrame:
        """The event time and arrival time of each report."""
        return broadcast_if_small(stock.get_report_arrivals(self.table("stock_rows")))

    @_locked_cached_property
    def report_ts(self) -> datetime | None:
        """The timestamp of the latest report, or ``None`` if there is no report.

        If the table is partitioned by ``report_date``, partitions are scanned newest first until a
        report is found.
        """
        df = self.table("stock_rows")
        days = [self._wanted_date] if self._wanted_date else self._report_partitions()
        partition_dfs = (
            (stock.filter_by_report_date(df, day) for day in reversed(days))
            if days
            else [df]
        )
        max_timestamps = (
            part.agg(F.max("report_ts")).collect()[0][0] for part in partition_dfs
        )
        return next(filter(None, max_timestamps), None)

    def _report_partitions(self) -> list[date]:
        df = self.table("stock_rows")
        if "report_date" not in df.columns:
            return []
        if self._folder is None:
            return [df.agg(F.max("report_date")).collect()[0][0]]
        partition_values = self.location("stock_rows").partition_values("report_date")
        return list(map(date.fromisoformat, partition_values))

    @property
    def run_date(self) -> date | None:
        return self._wanted_date or (self.report_ts and self.report_ts.date())

    @_locked_cached_property
    def latest_rows(self) -> DataFrame:
        return stock.filter_by_report_ts(self.stock_rows, self.report_ts)

    @_locked_cached_property
    def latest_readings(self) -> DataFrame:
        return stock.deduplicate_readings(self.latest_rows, scope=())

    def save_latest_readings(self) -> DataFrame:
        """Materialize the latest readings once, for jobs that reuse them."""
        return self._once(_SAVED_READINGS, lambda: materialize(self.latest_readings))

    @_locked_cached_property
    def warehouses(self) -> Axis:
        """The warehouses that have a reading in the latest report."""
        return Axis.of(self._built.get(_SAVED_READINGS, self.latest_rows), "warehouse")

    @_locked_cached_property
    def reference_warehouse(self) -> str:
        requested = self.wanted_warehouse
        names = self.warehouses.values if self.match_by_name else ()
        return next(
            (name for name in names if requested.upper() in name.upper()), requested
        )

    @_locked_cached_property
    def ref_stock(self) -> DataFrame:
        """Available units for each SKU listed at the reference warehouse in the latest report."""
        return stock.get_reference_stock(self.latest_rows, self.reference_warehouse)

    # Products and catalogs

    @_locked_cached_property
    def master(self) -> DataFrame:
        """Typed product master rows that have a SKU, including duplicates."""
        return master.clean_master(self.table("product_master"))

    @_locked_cached_property
    def products(self) -> DataFrame:
        return master.deduplicate_products(self.master)

    @_locked_cached_property
    def stocked_products(self) -> DataFrame:
        """All products, joined with their ``ref_stock``."""
        self.prefetch("products", "ref_stock")
        return with_stock(self.products.select(*master.PRODUCT_FIELDS), self.ref_stock)

    @_locked_cached_property
    def general(self) -> DataFrame:
        return catalogs.clean_catalog(self.table("general_catalog"))

    @_locked_cached_property
    def special(self) -> DataFrame:
        return catalogs.clean_catalog(self.table("special_catalog"))

    @_locked_cached_property
    def catalog(self) -> DataFrame:
        """The union of the general and special catalogs."""
        return catalogs.union_catalogs(self.general, self.special)

    @_locked_cached_property
    def catalog_entries(self) -> DataFrame:
        return catalogs.resolve_catalog_entries(self.catalog)

    @_locked_cached_property
    def general_entries(self) -> DataFrame:
        """Order and pack size from the first row per SKU in the general catalog."""
        return first_per_key(self.general, ["sku"]).select(
            "sku", *catalogs.CATALOG_DEFAULTS
        )

    @_locked_cached_property
    def active_lines(self) -> DataFrame:
        return broadcast_if_small(catalogs.get_active_lines(self.table("report_lines")))

    # History

    @_locked_cached_property
    def entries(self) -> DataFrame:
        """Snapshot rows that have a SKU and a stock value."""
        return history.clean_entries(self.table("stock_snapshots"))

    @_locked_cached_property
    def history_size(self) -> int:
        """The snapshot row count. For Parquet, this only reads file metadata."""
        return self.table("stock_snapshots").count()

    @_locked_cached_property
    def points(self) -> DataFrame:
        """The first entry per snapshot date and SKU."""
        return history.aggregate_to_points(
            history.repartition_by_sku(self.entries, self.history_size)
        )

    def points_on(self, day: date | None) -> DataFrame:
        """Return the points for exactly this date; empty if its snapshot is missing."""
        return history.aggregate_to_points(
            self.entries.filter(col("snapshot_date") == lit(day)), scope=()
        )

    @_locked_cached_property
    def lookbacks(self) -> dict[str, DataFrame]:
        """The points from one day and one week before the run date, keyed by output column name."""
        day = self.prefetch("entries", "report_ts").run_date
        return {
            name: self.points_on(day and day - timedelta(n))
            for name, n in LOOKBACK_DAYS.items()
        }

    @_locked_cached_property
    def previous_points(self) -> DataFrame:
        """Stock per SKU as of the previous run."""
        return history.aggregate_to_points(
            history.clean_entries(self.table("previous_stock")), scope=()
        )


Source = str | PathLike | Inventory
