"""Jobs that clean the inputs of the daily job."""

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, lit, to_date, upper, when

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.functions.text import clean_code
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import stock
from stockloom.operators.axes import Axis, axis_per_group
from stockloom.operators.catalogs import parse_product_line
from stockloom.operators.master import FLAG_FIELDS
from stockloom.operators.skew import broadcast_if_small, lookup_join
from stockloom.plans.outputs import log_row_warnings
from stockloom.runtime import (
    OutputDir,
    run_concurrently,
    materialize_as_table,
    output_folder,
)
from stockloom.sinks.layouts import PREPARED_STOCK
from stockloom.sinks.reports import Report
from stockloom.sinks.tables import VersionedTable
from stockloom.sources.tables import DAILY_INPUTS

log = logging.getLogger(__name__)

_MISSING_WAREHOUSE = "The report of %s has no warehouse %s; its stock is 0"


@job
def stock_readings(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Deduplicate each stock report, keeping the first reading per product and warehouse.

    ``source_rows`` is the number of distinct input rows per reading. The output table is
    partitioned by report date.
    """
    inventory = Inventory.of(spark, source)
    keys = ["report_ts", "sku", "warehouse"]
    first_value_exprs = {
        quantity: f"min_by({quantity}, pos)" for quantity in stock.QUANTITIES
    }
    readings = inventory.stock_rows.groupBy(*keys).agg(
        *aliased_exprs(
            pos="min(pos)", **first_value_exprs, source_rows="count(DISTINCT pos)"
        )
    )
    dated_readings = readings.withColumn("report_date", to_date("report_ts"))
    table = VersionedTable(output_folder(spark, output_dir) / "stock_readings")
    return table.replace(dated_readings, partition_by=["report_date"]).drop(
        "report_date"
    )


@job
def prepare_stock(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Aggregate each stock report to one row per SKU, with per-warehouse and reference stock.

    Publishes a wide table with one column per warehouse and quantity. Each returned row lists only
    the warehouses that appear in its own report.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    ref_warehouse = inventory.reference_warehouse
    product_stock = stock.stock_by_product(
        inventory.readings, ref_warehouse, ["report_ts"]
    )
    product_stock = materialize_as_table(product_stock)
    exploded = product_stock.selectExpr(
        "report_ts", "explode(stock.warehouse) AS warehouse"
    )
    report_axes = broadcast_if_small(
        axis_per_group(exploded.distinct(), ["report_ts"], "warehouse")
    )
    reports_without_ref = report_axes.filter(~array_contains("axis", ref_warehouse))
    warehouses, _ = run_concurrently(
        spark,
        lambda: Axis.of(
            report_axes.selectExpr("explode(axis) AS warehouse"), "warehouse"
        ),
        lambda: _warn_missing_warehouse_reports(
            reports_without_ref, ref_warehouse, output / "reports_without_reference"
        ),
    )

    base_cols = ["report_ts", "sku", "ref_stock"]
    report = Report(output / "prepared_stock", PREPARED_STOCK, warehouses)
    report.publish(
        product_stock.select(
            *base_cols, stock.fill_missing_warehouses(warehouses.array())
        )
    )
    stock_with_axis = lookup_join(product_stock, report_axes, ["report_ts"], "sku")
    return stock_with_axis.select(
        *base_cols, stock.fill_missing_warehouses(col("axis"))
    )


@job
def reference_warehouse_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Read reference stock from the first warehouse whose name contains the reference name.

    This supports sources that add a prefix or suffix, as in ``Almacén Ves``. The match is
    resolved per report and returned in ``warehouse``, because a name such as ``NAVES`` also matches.
    """
    inventory = Inventory.of(spark, source)
    ref_name = inventory.reference_warehouse.upper()
    matched_name = when(upper("warehouse").contains(ref_name), col("warehouse"))
    report_warehouses = inventory.stock_rows.select("report_ts", "warehouse").distinct()
    first_matches = report_warehouses.groupBy("report_ts").agg(
        F.min(matched_name).alias("choice")
    )
    warehouse_lookup = broadcast_if_small(first_matches)
    _warn_missing_warehouse_reports(
        warehouse_lookup.filter("choice IS NULL"), f"*{ref_name}*"
    )

    first_reading_expr = "min_by(available, if(warehouse = choice, pos, NULL))"
    return (
        lookup_join(inventory.stock_rows, warehouse_lookup, ["report_ts"], "pos")
        .groupBy("report_ts", "sku", "choice")
        .agg(*aliased_exprs(ref_stock=f"coalesce({first_reading_expr}, 0)"))
        .withColumnRenamed("choice", "warehouse")
    )


def _warn_missing_warehouse_reports(
    reports: DataFrame, warehouse: str, table: Folder | None = None
) -> None:
    log_row_warnings(
        reports.select("report_ts", lit(warehouse)), _MISSING_WAREHOUSE, table
    )


def warn_missing_warehouse(report_ts: datetime, warehouse: str) -> None:
    log.warning(_MISSING_WAREHOUSE, report_ts, warehouse)


@job
def warehouse_axis(spark: SparkSession, source: Source) -> DataFrame:
    """List warehouses in wide-output order, with first and last report, report and SKU counts."""
    warehouse_stats = (
        Inventory.of(spark, source)
        .stock_rows.groupBy("warehouse")
        .agg(
            *aliased_exprs(
                first_report_ts="min(report_ts)",
                last_report_ts="max(report_ts)",
                reports="count(DISTINCT report_ts)",
                codes="count(DISTINCT sku)",
            )
        )
    )
    # An unpartitioned window is safe here: there is only one row per warehouse.
    axis_order_expr = "row_number() OVER (ORDER BY warehouse) AS axis_order"
    return warehouse_stats.selectExpr(
        "warehouse", axis_order_expr, "* EXCEPT (warehouse)"
    )


@job
def prepare_master(spark: SparkSession, source: Source) -> DataFrame:
    """Clean and cast the product master, dropping the flag columns but keeping flagged products."""
    return Inventory.of(spark, source).master.drop(*FLAG_FIELDS)


@job
def combine_catalogs(spark: SparkSession, source: Source) -> DataFrame:
    """Union the general and special catalogs into one typed catalog, keeping duplicates."""
    catalog = Inventory.of(spark, source).catalog
    return catalog.select(
        "source", "pos", "sku", "sort_order", "units_per_box", "reason"
    )


@job
def active_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Clean the list of product lines to report, and count total and listed products per line."""
    inventory = Inventory.of(spark, source).prefetch(
        "products", "general_entries", "active_lines"
    )
    counts = (
        inventory.products.select("sku", "line")
        .join(inventory.general_entries, "sku", "left")
        .groupBy("line")
        .agg(*aliased_exprs(products="count(1)", listed_products="count(sort_order)"))
    )
    lines = inventory.active_lines.join(counts, "line", "left")
    return lines.fillna(0, ["products", "listed_products"])


@job
def stage_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the input and output rows of each preparation stage."""
    inventory = Inventory.of(spark, source)
    inventory.open(*DAILY_INPUTS)

    def read_with_clean_sku(table_name: str) -> DataFrame:
        return inventory.table(table_name).withColumn("sku", clean_code("sku"))

    latest = stock.filter_by_report_ts(
        inventory.table("stock_rows"), inventory.report_ts
    )
    general = read_with_clean_sku("general_catalog")
    special = read_with_clean_sku("special_catalog")
    lines = inventory.table("report_lines").withColumn("line", parse_product_line())
    valid_sku_expr = "if(stock IS NULL, NULL, sku)"
    stages = {
        "stock": (
            stock.parse_stock_rows(latest),
            "DISTINCT if(warehouse IS NULL, NULL, sku)",
        ),
        "master": (read_with_clean_sku("product_master"), "sku"),
        "general": (general, "sku"),
        "special": (special, "sku"),
        "catalog": (general.select("sku").union(special.select("sku")), "DISTINCT sku"),
        "lines": (lines, "DISTINCT line"),
        "snapshots": (
            read_with_clean_sku("stock_snapshots"),
            f"DISTINCT snapshot_date, {valid_sku_expr}",
        ),
        "previous": (
            read_with_clean_sku("previous_stock"),
            f"DISTINCT {valid_sku_expr}",
        ),
    }
    counts = [
        df.agg(
            *aliased_exprs(
                stage=f"'{stage}'", rows_in="count(1)", rows_out=f"count({expr})"
            )
        )
        for stage, (df, expr) in stages.items()
    ]
    return reduce(DataFrame.union, counts)
