"""Trigger a site's daily job whenever a stock workbook arrives.

Every stock workbook triggers a *run* for its site on its arrival date. A batch may contain many
runs for one site. They are validated together, in arrival order, and only the net result of running
them sequentially is written: the first snapshot of each day and the files of the last run.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.consolidation import LOOKBACK_DAYS, with_stock
from stockloom.operators.dedupe import last_per_key
from stockloom.operators.ranking import top_rows
from stockloom.operators.stock import get_reference_stock
from stockloom.plans.outputs import log_row_warnings
from stockloom.plans.sites import exports
from stockloom.plans.sites.day import SiteDay, resolve_reference_warehouse
from stockloom.plans.sites.feeds import SiteFeeds
from stockloom.plans.sites.inputs import SITE_KEY, SiteInputs, SiteSheets
from stockloom.plans.sites.state import SiteHistory
from stockloom.runtime import (
    OutputDir,
    run_concurrently,
    materialize,
    materialize_as_table,
    output_folder,
)
from stockloom.sinks.layouts import SITE_CONSOLIDATED
from stockloom.sinks.site_files import SiteFiles
from stockloom.sinks.tables import AppendedTable
from stockloom.sources import workbooks
from stockloom.sources.files import (
    fetch_selected_files,
    get_latest_files,
    filter_by_sites,
)
from stockloom.sources.state_files import previous_run_entries
from stockloom.streaming.inbox import CATCH_UP, Inbox, checkpoint_location

_LANDING_ORDER = ("landed_ts", "file_name", "file_id")


@job
def stream_site_runs(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    inbox: Inbox = CATCH_UP,
) -> DataFrame:
    """Refresh each site's snapshot, four workbooks and two feeds as its stock workbooks arrive.

    A run is skipped and logged with its cause if the site's inputs are invalid, or if the site has
    already published a workbook whose name sorts later. Returns the products in each site's live
    consolidated workbook with the run that produced it. That run is ``outdated`` if a workbook
    whose name sorts later has arrived but was not published.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    runs = SiteRuns(output)

    def run_sites(batch_df: DataFrame, _batch_id: int) -> None:
        runs.start(workbooks.filter_by_kinds(batch_df, ["stock"]), inventory.reopened())

    inbox.drain(
        inventory,
        "site_workbooks",
        ["*"],
        checkpoint_location(output, "site_runs"),
        run_sites,
    )
    return runs.live_stock()


class SiteRuns:
    """Manage the published outputs and the run log for all sites.

    A batch's files and log entries are committed atomically, and a logged workbook is never
    reprocessed. Everything written before the commit is write-once, so batches are safe to replay.
    """

    LOG = (
        "site_id bigint, file_id bigint, file_name string, landed_ts timestamp_ntz, run_date date, "
        "causes array<string>, version int"
    )

    def __init__(self, output: Folder):
        self.output = output
        self.files = SiteFiles(output / "site_files")
        self.history = SiteHistory(output)

    def log(self) -> DataFrame:
        """Return the run log. A run with no ``causes`` was published in output ``version``."""
        return self.files.ledger(self.LOG)

    def start(self, stock_files: DataFrame, inventory: Inventory) -> None:
        """Start a run for each unprocessed stock file, without opening other sites' files."""
        new_files = self.files.not_in_ledger(stock_files, "file_id")
        if new_files is None or new_files.isEmpty():
            return
        new_files = materialize_as_table(new_files.dropDuplicates(["file_id"]))
        json_files = filter_by_sites(inventory.table("site_json_files"), new_files)
        workbook_files = filter_by_sites(inventory.table("site_workbooks"), new_files)
        lookups = workbooks.filter_by_kinds(workbook_files, list(workbooks.FIELDS))
        latest_lookups = fetch_selected_files(
            lookups, get_latest_files(lookups, ["site_id", "kind"])
        )
        workbook_files = latest_lookups.unionByName(new_files, allowMissingColumns=True)
        sheets, previous_stock, _ = run_concurrently(
            inventory.spark,
            partial(SiteSheets, workbook_files),
            partial(previous_run_entries, json_files),
            partial(self.history.import_files, json_files),
        )
        version = self.files.next_number()
        runs, _ = run_concurrently(
            inventory.spark,
            lambda: materialize(self._judged(sheets.faults(workbook_files), version)),
            lambda: sheets.readings,
        )

        rejected = runs.filter("size(causes) > 0")
        accepted = runs.filter("size(causes) = 0")
        AppendedTable(self.output / "unpublished_runs").append(rejected, batch=version)
        log_row_warnings(
            rejected.select("site_id", "file_name", "causes"), "Site %d skips %s: %s"
        )
        if accepted.isEmpty():
            self.files.publish(ledger=runs)
            return
        inputs = SiteInputs(
            sheets, materialize(last_per_key(accepted, SITE_KEY, _LANDING_ORDER))
        )
        self.history.save_days(
            _first_run_stock_per_day(accepted, sheets, inputs, inventory)
        )
        site_history = SiteHistory(self.output, inputs.running)
        self._publish(
            SiteDay(inventory, self.output, inputs, previous_stock, site_history),
            runs,
            version,
        )

    def live_stock(self) -> DataFrame:
        """Return the products in each site's live workbook, joined to the run date's snapshot."""
        log = self.log()
        max_file_names = log.groupBy(SITE_KEY).agg(
            *aliased_exprs(greatest_name="max(file_name)")
        )
        last_runs = last_per_key(
            log.filter("size(causes) = 0"), SITE_KEY, ["version", *_LANDING_ORDER]
        )
        snapshots = self.history.read().toDF(
            "site_id", "run_date", "sku", "snapshot_stock"
        )

        def cell_expr(name: str) -> str:
            label = SITE_CONSOLIDATED.labels[name]
            return f"get(cells, int(array_position(header, '{label}')) - 1)"

        stock_exprs = {
            name: f"bigint({cell_expr(name)})" for name in ("ref_stock", *LOOKBACK_DAYS)
        }
        return (
            workbooks.open_workbooks(
                self.files.read(exports.CONSOLIDATED_WORKBOOK_NAME)
            )
            .selectExpr("site_id", "header", "inline(rows)")
            .filter("row_no > 1")
            .select("site_id", *aliased_exprs(sku=cell_expr("sku"), **stock_exprs))
            .join(last_runs.join(max_file_names, SITE_KEY), SITE_KEY)
            .join(snapshots, ["site_id", "run_date", "sku"], "left")
            .selectExpr(
                "site_id",
                "sku",
                "file_id",
                "run_date",
                "ref_stock",
                "nvl(snapshot_stock, 0) AS snapshot_stock",
                *LOOKBACK_DAYS,
                "greatest_name > file_name AS outdated",
            )
        )

    def _judged(self, file_errors: DataFrame, version: int) -> DataFrame:
        """Build log entries for the new runs, with any rejection reasons in ``causes``."""
        lookup_errors = file_errors.filter("kind != 'stock'").groupBy(SITE_KEY)
        published = self.log().filter("size(causes) = 0").groupBy(SITE_KEY)
        window = f"OVER (PARTITION BY site_id ORDER BY {', '.join(_LANDING_ORDER)})"
        max_name = f"greatest(before, max(if(size(causes) = 0, file_name, NULL)) {window}) AS newest"
        superseded_causes = (
            "array_append(causes, 'stock: ' || newest || ' is published already')"
        )
        return (
            file_errors.filter("kind = 'stock'")
            .join(
                lookup_errors.agg(*aliased_exprs(shared="collect_list(fault)")),
                SITE_KEY,
            )
            .join(
                published.agg(*aliased_exprs(before="max(file_name)")), SITE_KEY, "left"
            )
            .selectExpr(
                "*", "sort_array(array_compact(array_append(shared, fault))) AS causes"
            )
            .selectExpr("*", max_name)
            .selectExpr(
                "site_id",
                *_LANDING_ORDER,
                "to_date(landed_ts) AS run_date",
                f"if(file_name < newest, {superseded_causes}, causes) AS causes",
                f"{version} AS version",
            )
        )

    def _publish(self, site_day: SiteDay, runs: DataFrame, version: int) -> None:
        site_feeds = SiteFeeds(site_day)
        AppendedTable(self.output / "feed_rejections").append(
            site_feeds.invalid, batch=version
        )
        self.files.publish(
            lambda: exports.build_consolidated_sheet(site_day).files(),
            lambda: exports.build_trend_sheet(site_day).files(),
            lambda: exports.build_watchlist_sheet(site_day).files(),
            partial(exports.line_workbooks, site_day),
            site_feeds.search_files,
            site_feeds.nested_files,
            ledger=runs,
        )


def _first_run_stock_per_day(
    accepted_runs: DataFrame,
    sheets: SiteSheets,
    inputs: SiteInputs,
    inventory: Inventory,
) -> DataFrame:
    """Return each product's ``ref_stock`` from the first run per site and ``run_date``."""
    first_runs = top_rows(accepted_runs, ["site_id", "run_date"], _LANDING_ORDER, 1)
    readings, warehouse = resolve_reference_warehouse(
        sheets.readings, inventory, ["file_id"]
    )
    products = (
        inputs.master.select("site_id", "sku").distinct().join(first_runs, SITE_KEY)
    )
    return with_stock(
        products, get_reference_stock(readings, warehouse, ["file_id"]), ["file_id"]
    )
