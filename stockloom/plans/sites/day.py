"""Consolidated daily data for all sites, shared by the downstream reports and feeds."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    expr,
    get,
    sort_array,
    upper,
)

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.operators import catalogs, consolidation, master, reports
from stockloom.operators.axes import axis_per_group
from stockloom.plans.sites.inputs import SITE_KEY, SiteInputs
from stockloom.plans.sites.state import SiteHistory
from stockloom.runtime import OutputDir, run_concurrently, materialize, output_folder
from stockloom.sinks.tables import VersionedTable
from stockloom.sources.state_files import previous_run_entries

log = logging.getLogger(__name__)

_SITE_DAY_KEY = ["site_id", "snapshot_date"]


class SiteDay:
    """Consolidated products (``today``) and warehouse lists (``axes``) for the runnable sites.

    If the inventory matches the reference warehouse by name, it is resolved separately per site.
    If ``previous`` is None, neither previous-run stock nor lookback stock is joined to products.
    """

    def __init__(
        self,
        inventory: Inventory,
        output: Folder,
        inputs: SiteInputs,
        previous: DataFrame | None,
        history: SiteHistory | None = None,
    ):
        self.spark = inventory.spark
        self.output = output
        self.inputs = inputs
        self.history = history or SiteHistory(output)
        self.warehouse = inventory.wanted_warehouse
        self._match_by_name = inventory.match_by_name
        self.today, self.axes = run_concurrently(
            self.spark,
            lambda: materialize(self._consolidated(inventory, previous)),
            lambda: materialize(self._warehouse_axes()),
        )

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        source: Source,
        output_dir: OutputDir,
        with_history: bool = True,
    ) -> SiteDay:
        """Read the latest workbooks, optionally import snapshots, and record the skipped sites."""
        inventory = Inventory.of(spark, source)
        output = output_folder(spark, output_dir)
        workbook_files = inventory.table("site_workbooks")
        if with_history:
            json_files = inventory.table("site_json_files")
            inputs, previous, _ = run_concurrently(
                spark,
                partial(SiteInputs.newest, workbook_files, json_files),
                partial(previous_run_entries, json_files),
                partial(SiteHistory(output).import_files, json_files),
            )
        else:
            inputs = SiteInputs.newest(workbook_files)
            previous = None
        write_skipped = partial(
            VersionedTable(output / "skipped_sites").replace, inputs.skipped
        )
        return run_concurrently(
            spark, partial(cls, inventory, output, inputs, previous), write_skipped
        )[0]

    def consolidated_rows(self) -> DataFrame:
        rows = consolidation.build_consolidated_table(
            self.today.join(self.axes, SITE_KEY), col("axis")
        )
        return rows.drop("axis", "master_pos")

    def watchlist_rows(self) -> DataFrame:
        special_catalog = self.inputs.special.join(self.axes, SITE_KEY)
        return reports.watchlist(special_catalog, self.today, col("axis"), SITE_KEY)

    def trend_rows(
        self, history: DataFrame, value_expr: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the trend rows for the SQL expression ``value_expr``, and each site's dates."""
        series = materialize(
            reports.build_stock_series(
                history, self.inputs.general, SITE_KEY, value_expr
            )
        )
        points = series.selectExpr("site_id", "inline(series)")
        dates = axis_per_group(points, SITE_KEY, "snapshot_date")
        return (
            reports.build_trend_report(
                series.join(dates, SITE_KEY), self.today, col("axis"), SITE_KEY
            ),
            dates,
        )

    def history_with_today(self) -> DataFrame:
        """Union the stored history with today's reference stock for run dates not yet saved."""
        run_dates = self.inputs.running.selectExpr(
            "site_id", "run_date AS snapshot_date"
        )
        unsaved = self.today.join(
            run_dates.subtract(self.history.stored_days()), SITE_KEY
        )
        return self.history.read().union(
            unsaved.select(*_SITE_DAY_KEY, "sku", "ref_stock")
        )

    def publish_warnings(self) -> DataFrame:
        """Write one row of warnings per runnable site, and log the site count for each warning."""
        table = VersionedTable(self.output / "site_warnings")
        missing_warehouse_expr = (
            "matched_warehouse IS NULL" if self._match_by_name else "lacks_ves"
        )
        checks = {
            f"no warehouse {self.warehouse}, so their reference stock is 0": missing_warehouse_expr,
            "an active line without listed products": "size(empty_lines) > 0",
            "no snapshot of yesterday or of a week ago": "size(missing_snapshots) > 0",
        }
        observation = Observation()
        counts = [
            count_if(expr(condition)).alias(message)
            for message, condition in checks.items()
        ]
        written = table.replace(self._warnings().observe(observation, *counts))
        for message, site_count in observation.get.items():
            if site_count:
                log.warning(
                    "%d sites have %s; see %s", site_count, message, table.folder
                )
        return written

    def _consolidated(
        self, inventory: Inventory, previous: DataFrame | None
    ) -> DataFrame:
        inputs, prior_stock = self.inputs, {}
        if previous is not None:
            history = self.history.read()
            prior_stock = {"stock_prev_run": previous}
            for name, lookback_date in consolidation.lookback_dates(
                col("run_date")
            ).items():
                lookback_keys = inputs.running.select(
                    "site_id", lookback_date.alias("snapshot_date")
                )
                prior_stock[name] = history.join(lookback_keys, _SITE_DAY_KEY)
        products = master.deduplicate_products(inputs.master, SITE_KEY).withColumn(
            "master_pos", col("pos")
        )
        catalog = catalogs.union_catalogs(inputs.general, inputs.special)
        entries = catalogs.resolve_catalog_entries(catalog, SITE_KEY)
        readings, ref_warehouse = resolve_reference_warehouse(
            inputs.readings, inventory, SITE_KEY
        )

        today = consolidation.consolidate(
            products, entries, readings, prior_stock, ref_warehouse, SITE_KEY
        )
        extras_expr = (
            "concat(master_extras, coalesce(catalog_extras, array())) AS extras"
        )
        return today.selectExpr("* EXCEPT (master_extras, catalog_extras)", extras_expr)

    def _warehouse_axes(self) -> DataFrame:
        site_warehouses = axis_per_group(self.inputs.readings, SITE_KEY, "warehouse")
        axes = self.inputs.running.join(site_warehouses, SITE_KEY, "left")
        return axes.selectExpr("site_id", "coalesce(axis, array()) AS axis")

    def _warnings(self) -> DataFrame:
        is_warehouse_missing = ~array_contains("axis", self.warehouse)
        matched_warehouse = _first_matching_warehouse(self.warehouse)
        sites = self.axes.select(
            "site_id", is_warehouse_missing.alias("lacks_ves"), matched_warehouse
        )
        matched_units_expr = "get(filter(stock, found -> found.warehouse = matched_warehouse), 0).available"
        stock_summary = (
            self.today.join(sites, SITE_KEY)
            .groupBy(SITE_KEY)
            .agg(
                *aliased_exprs(
                    units=f"sum({matched_units_expr})",
                    listed="collect_set(if(in_general, line, NULL))",
                )
            )
        )
        lines = self.inputs.lines.groupBy(SITE_KEY).agg(
            *aliased_exprs(
                lines="sort_array(collect_list(struct(line_order, line))).line"
            )
        )
        stored_dates = axis_per_group(
            self.history.stored_days(), SITE_KEY, "snapshot_date"
        )
        lookbacks = sort_array(
            array(*consolidation.lookback_dates(col("run_date")).values())
        )
        return (
            self.inputs.running.withColumn("lookbacks", lookbacks)
            .join(sites, SITE_KEY)
            .join(lines, SITE_KEY)
            .join(stock_summary, SITE_KEY, "left")
            .join(stored_dates, SITE_KEY, "left")
            .select(
                "site_id",
                "run_date",
                "lacks_ves",
                "matched_warehouse",
                *aliased_exprs(
                    matched_units="nvl(units, 0)",
                    empty_lines="array_except(lines, nvl(listed, array()))",
                    missing_snapshots="array_except(lookbacks, nvl(axis, array()))",
                ),
            )
        )


def resolve_reference_warehouse(
    readings: DataFrame, inventory: Inventory, group_keys: Sequence[str]
) -> tuple[DataFrame, str | Column]:
    """Return the readings and their reference warehouse, resolved per group if matched by name."""
    if not inventory.match_by_name:
        return readings, inventory.wanted_warehouse
    axes = axis_per_group(readings, group_keys, "warehouse")
    matches = axes.select(
        *group_keys, _first_matching_warehouse(inventory.wanted_warehouse)
    )
    return readings.join(matches, list(group_keys)), col("matched_warehouse")


def _first_matching_warehouse(warehouse: str) -> Column:
    matches = F.filter("axis", lambda name: upper(name).contains(warehouse.upper()))
    return get(matches, 0).alias("matched_warehouse")
