"""Import the sites' JSON state: daily snapshots and the previous run's stock."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stockloom.folders import Folder
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.runtime import OutputDir, materialize, output_folder
from stockloom.sinks.tables import AppendedTable, Totals, observe_totals
from stockloom.sources import state_files
from stockloom.sources.files import fetch_selected_files, filter_by_sites

log = logging.getLogger(__name__)

_SITE_DAY_KEY = ["site_id", "snapshot_date"]


@job
def snapshot_json_import(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Import new daily snapshot files into the sites' history table, and return the whole table."""
    history = SiteHistory(output_folder(spark, output_dir))
    history.import_files(Inventory.of(spark, source).table("site_json_files"))
    return history.read()


@job
def previous_stock_import(spark: SparkSession, source: Source) -> DataFrame:
    """Load each site's previous-run stock, treating a missing or corrupt file as a first run."""
    return state_files.previous_run_entries(
        Inventory.of(spark, source).table("site_json_files")
    )


class SiteHistory:
    """Daily snapshots for all sites, partitioned by date and written only once per site and day.

    The ledger records every stored snapshot and every skipped file, the latter with a cause.
    If ``sites`` is given, entries are filtered to those sites on read, before any shuffle.
    """

    SCHEMA = "site_id bigint, snapshot_date date, sku string, stock bigint"
    LEDGER = "site_id bigint, snapshot_date date, file_id bigint, file_name string, cause string"

    def __init__(self, output: Folder, sites: DataFrame | None = None):
        self.table = AppendedTable(output / "site_snapshots")
        self._sites = sites

    def read(self) -> DataFrame:
        entries = self.table.read(self.SCHEMA)
        return entries if self._sites is None else filter_by_sites(entries, self._sites)

    def ledger(self) -> DataFrame:
        return self.table.ledger(self.LEDGER)

    def import_files(self, files: DataFrame) -> None:
        """Incrementally import snapshot files, reading only those not yet in the ledger."""
        new_files = self.table.not_in_ledger(
            state_files.find_snapshot_files(files), "file_id"
        )
        if new_files is None:
            return
        parsed = materialize(
            state_files.parse_snapshot_files(fetch_selected_files(files, new_files))
        )
        entries = state_files.extract_snapshot_entries(parsed)
        stored_days = self.stored_days()
        non_empty_days = entries.select(*_SITE_DAY_KEY).distinct()
        cause_expr = """CASE WHEN cause IS NOT NULL THEN cause
                        WHEN taken THEN 'The day is stored already'
                        WHEN filled IS NULL THEN 'The file has no entry' END AS cause"""
        ledger = (
            parsed.join(
                stored_days.selectExpr("*", "true AS taken"), _SITE_DAY_KEY, "left"
            )
            .join(
                non_empty_days.selectExpr("*", "true AS filled"), _SITE_DAY_KEY, "left"
            )
            .selectExpr(*_SITE_DAY_KEY, "file_id", "file_name", cause_expr)
        )
        ledger, get_totals = observe_totals(ledger, "int(cause IS NOT NULL)")
        new_entries = entries.join(stored_days, _SITE_DAY_KEY, "left_anti")
        self.table.append(
            new_entries.hint("rebalance", "snapshot_date"), ["snapshot_date"], ledger
        )
        file_count, skipped_count = get_totals()
        if skipped_count:
            log.warning(
                "Skipped %d of %d snapshot files; the ledger has the causes",
                skipped_count,
                file_count,
            )

    def save(self, products: DataFrame, run_dates: DataFrame) -> Totals:
        """Save each site's ``ref_stock`` as the snapshot for its ``run_date``, if none exists."""
        dated_products = products.select("site_id", "sku", "ref_stock").join(
            run_dates, "site_id"
        )
        return self.save_days(dated_products)

    def save_days(self, products: DataFrame) -> Totals:
        """Save new snapshots from rows that already have a ``run_date``, possibly several per site.

        Nothing is recorded for a site without products, because an empty snapshot would prevent a
        later run from saving real data for that date.
        """
        stock = products.select("site_id", "run_date", "sku", "ref_stock")
        stock = stock.toDF(*_SITE_DAY_KEY, "sku", "stock")
        days = stock.select(_SITE_DAY_KEY).distinct()
        new_days = materialize(
            days.join(self.stored_days(), _SITE_DAY_KEY, "left_anti")
        )
        if new_days.isEmpty():
            return Totals()
        new_entries, get_totals = observe_totals(
            stock.join(new_days, _SITE_DAY_KEY), "stock"
        )
        self.table.append(new_entries, ["snapshot_date"], new_days)
        return get_totals()

    def stored_days(self) -> DataFrame:
        return self.ledger().filter("cause IS NULL").select(*_SITE_DAY_KEY)
