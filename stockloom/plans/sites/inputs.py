"""Load the daily job's inputs from the sites' raw files."""

from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit

from stockloom.errors import MissingInputError
from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory
from stockloom.operators.catalogs import get_active_lines, clean_catalog
from stockloom.operators.columns import disambiguate_labels
from stockloom.operators.master import clean_master
from stockloom.operators.stock import clean_stock_rows, deduplicate_readings
from stockloom.runtime import run_concurrently, materialize, materialize_as_table
from stockloom.sources import state_files, workbooks
from stockloom.sources.files import fetch_selected_files, get_latest_files

SITE_KEY = ["site_id"]

# A row's non-null cells in extra (unrecognized) columns.
_EXTRAS = """filter(
    zip_with(extra_columns, cells, (column, cell) -> struct(column, cell)),
    extra -> extra.column IS NOT NULL AND extra.cell IS NOT NULL
)"""


class SiteSheets:
    """Parsed workbooks for multiple sites, with each file read only once.

    A sheet holds about a million rows at most, which bounds each file's contribution to a join.
    """

    def __init__(self, files: DataFrame):
        sheets = workbooks.read_sheets(files).withColumn(
            "extra_columns", workbooks.extra_columns()
        )
        self.rows = materialize_as_table(sheets, "kind")

    @cached_property
    def lines(self) -> DataFrame:
        """Each site's active product lines."""
        return materialize(
            get_active_lines(
                workbooks.extract_sheet_table(self.rows, "lines"), SITE_KEY
            )
        )

    @cached_property
    def readings(self) -> DataFrame:
        """Cleaned stock readings, deduplicated within each workbook."""
        rows = clean_stock_rows(workbooks.extract_sheet_table(self.rows, "stock"))
        return materialize_as_table(deduplicate_readings(rows, ["site_id", "file_id"]))

    def faults(self, all_files: DataFrame) -> DataFrame:
        """Return each workbook's status, with any validation error in ``fault``.

        Includes a row for each required workbook that a site in ``all_files`` is missing.
        """
        sites_with_lines = self.lines.selectExpr(
            "site_id", "true AS has_lines"
        ).distinct()
        no_lines_error_expr = (
            "if(kind = 'lines' AND has_lines IS NULL, 'No active line', NULL)"
        )
        return (
            workbooks.get_file_statuses(self.rows)
            .unionByName(
                workbooks.find_missing_files(all_files), allowMissingColumns=True
            )
            .join(sites_with_lines, SITE_KEY, "left")
            .selectExpr(
                "*", f"kind || ': ' || coalesce(cause, {no_lines_error_expr}) AS fault"
            )
        )


class SiteInputs:
    """Input tables for one run per site.

    ``runs`` holds each site's ``run_date``, the ``file_id`` of its stock workbook, and its
    validation errors in ``causes``. A site is runnable if it has no errors, and skipped otherwise.
    """

    def __init__(self, sheets: SiteSheets, runs: DataFrame):
        self._sheets = sheets.rows
        self.lines = sheets.lines
        valid_runs = runs.filter("size(causes) = 0")
        self.running = valid_runs.select("site_id", "run_date")
        self.skipped = runs.filter("size(causes) > 0").select("site_id", "causes")
        self.readings = sheets.readings.join(
            valid_runs.select("file_id"), "file_id", "left_semi"
        )

        self.master, self.general, self.special = run_concurrently(
            runs.sparkSession,
            lambda: clean_master(
                self.table("master", *aliased_exprs(master_extras=_EXTRAS))
            ),
            lambda: clean_catalog(
                self.table("general", *aliased_exprs(catalog_extras=_EXTRAS))
            ),
            lambda: clean_catalog(
                self.table("special", *aliased_exprs(catalog_extras=_EXTRAS))
            ),
        )

    @classmethod
    def newest(cls, files: DataFrame, json_files: DataFrame | None = None) -> Self:
        """Load the latest workbook of each kind for every site with at least one file."""
        latest_files = get_latest_files(
            workbooks.filter_by_kinds(files), ["site_id", "kind"]
        )
        sheets = SiteSheets(fetch_selected_files(files, latest_files))
        if json_files is not None:
            files = files.unionByName(json_files, allowMissingColumns=True)
        agg_exprs = aliased_exprs(
            file_id="max(if(kind = 'stock', file_id, NULL))",
            run_date="max(if(kind = 'stock', to_date(landed_ts), NULL))",
            causes="sort_array(collect_list(fault))",
        )
        runs, _ = run_concurrently(
            files.sparkSession,
            lambda: materialize(sheets.faults(files).groupBy(SITE_KEY).agg(*agg_exprs)),
            lambda: sheets.readings,
        )
        return cls(sheets, runs)

    def table(self, kind: str, *additional_columns: Column) -> DataFrame:
        """Return the raw rows from the runnable sites' workbooks of the given ``kind``."""
        sheets = self._sheets.join(self.running, SITE_KEY, "left_semi")
        rows = workbooks.extract_sheet_table(sheets, kind, *additional_columns)
        return rows if kind == "stock" else rows.drop("file_id", "landed_ts")

    def extra_columns(self) -> DataFrame:
        """Return each site's unrecognized master and catalog columns, indexed by ``place``."""
        return (
            self._sheets.filter(
                "chunk = 0 AND kind IN ('master', 'general', 'special')"
            )
            .selectExpr(
                "site_id", "kind", "posexplode(extra_columns) AS (place, column)"
            )
            .filter("column IS NOT NULL")
        )


def get_site_tables(inventory: Inventory, site_id: int) -> dict[str, DataFrame]:
    """Load one site's raw files as ``Inventory`` tables, so that any job can run on them."""
    site_filter = col("site_id") == site_id
    json_files = inventory.table("site_json_files").filter(site_filter)
    inputs = SiteInputs.newest(
        inventory.table("site_workbooks").filter(site_filter), json_files
    )
    if inputs.running.isEmpty():
        skipped = inputs.skipped.first()
        causes = "; ".join(skipped.causes) if skipped else "it has no workbooks"
        raise MissingInputError(f"Site {site_id} cannot run: {causes}")

    extras = inputs.extra_columns().orderBy("place").collect()

    def build_table(kind: str) -> DataFrame:
        table_extras = [extra for extra in extras if extra.kind == kind]
        rows = inputs.table(
            kind, *[get("cells", extra.place) for extra in table_extras]
        ).drop("site_id")
        known_columns = rows.columns[: len(rows.columns) - len(table_extras)]
        return rows.toDF(
            *disambiguate_labels(
                [*known_columns, *[extra.column.header for extra in table_extras]]
            )
        )

    snapshot_files = fetch_selected_files(
        json_files, state_files.find_snapshot_files(json_files)
    )
    snapshots = state_files.parse_snapshot_files(snapshot_files)
    return {
        "stock_rows": inputs.table("stock").withColumn("report_ts", col("landed_ts")),
        "product_master": build_table("master"),
        "general_catalog": build_table("general"),
        "special_catalog": build_table("special"),
        "report_lines": build_table("lines"),
        # SKUs are unique within a file, so its entries need no ordering.
        "stock_snapshots": state_files.extract_snapshot_entries(snapshots).withColumn(
            "pos", lit(0)
        ),
        "previous_stock": state_files.previous_run_entries(json_files).withColumn(
            "pos", lit(0)
        ),
    }
