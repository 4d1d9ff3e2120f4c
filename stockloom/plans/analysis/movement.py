"""Stock movement between reports and candidates for warehouse transfers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.catalogs import filter_by_active_lines, with_catalog_entry
from stockloom.operators.consolidation import with_lookback_stock
from stockloom.operators.history import aggregate_to_points
from stockloom.operators.ranking import top_rows
from stockloom.operators.skew import lookup_join
from stockloom.operators.stock import reference_stock_by_report
from stockloom.runtime import materialize_as_table


@job
def top_movers_per_line(
    spark: SparkSession, source: Source, limit: int = 10
) -> DataFrame:
    """Return each active line's largest day-over-day increases and decreases in reference stock."""
    inventory = Inventory.of(spark, source)
    inventory.prefetch("stocked_products", "active_lines", "lookbacks")
    products = filter_by_active_lines(
        inventory.stocked_products, inventory.active_lines
    )
    changes = (
        with_lookback_stock(products, {"stock_1d": inventory.lookbacks["stock_1d"]})
        .filter("ref_stock != stock_1d")
        .selectExpr(
            "*",
            "ref_stock - stock_1d AS delta_1d",
            "if(ref_stock > stock_1d, 'up', 'down') AS direction",
        )
    )
    top_movers = top_rows(
        changes, ["line", "direction"], [F.abs("delta_1d").desc(), "sku"], limit
    )
    return top_movers.select(
        "line", "direction", "rank", "sku", "ref_stock", "stock_1d", "delta_1d"
    )


@job
def transfer_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find the best-stocked source warehouse for each product sold out at the reference warehouse."""
    inventory = Inventory.of(spark, source)
    inventory.prefetch("latest_readings", "products", "catalog_entries")
    is_reference = col("warehouse") == inventory.reference_warehouse
    transferable_units = "if(NOT is_reference AND available > 0, available, NULL)"
    stock_by_sku = (
        inventory.latest_readings.withColumn("is_reference", is_reference)
        .selectExpr("*", f"{transferable_units} AS spare")
        .groupBy("sku")
        .agg(
            *aliased_exprs(
                ref_stock="coalesce(max(if(is_reference, available, NULL)), 0)",
                from_warehouse="min(if(spare > 0, struct(-spare, warehouse), NULL)).warehouse",
                available="max(spare)",
                available_elsewhere="sum(spare)",
            )
        )
    )
    sold_out = stock_by_sku.filter("ref_stock <= 0 AND available > 0")
    products = sold_out.join(inventory.products, "sku", "left_semi")
    return (
        with_catalog_entry(products, inventory.catalog_entries)
        .withColumn("units_per_box", expr("greatest(units_per_box, 1)"))
        .selectExpr(
            "sku",
            "ref_stock",
            "from_warehouse",
            "available",
            "units_per_box",
            "available DIV units_per_box AS boxes",
            "available % units_per_box AS loose_units",
            "available_elsewhere",
        )
    )


@job
def intraday_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the change in available stock between each day's first and last report.

    This shows how stale the morning snapshot is by the end of the day.
    """
    inventory = Inventory.of(spark, source)
    rows_by_date = inventory.table("stock_rows").groupBy(
        to_date("report_ts").alias("report_date")
    )
    daily_bounds = rows_by_date.agg(
        *aliased_exprs(opening="min(report_ts)", closing="max(report_ts)")
    )
    endpoint_reports = daily_bounds.filter("opening < closing").unpivot(
        "report_date", ["opening", "closing"], "end", "report_ts"
    )

    def available_at(endpoint: str) -> str:
        return f"coalesce(min_by(available, if(`end` = '{endpoint}', pos, NULL)), 0)"

    drifts = (
        lookup_join(inventory.stock_rows, endpoint_reports, ["report_ts"], "pos")
        .groupBy("report_date", "warehouse", "sku")
        .agg(
            *aliased_exprs(
                drift=f"{available_at('closing')} - {available_at('opening')}"
            )
        )
    )
    return drifts.groupBy("report_date", "warehouse").agg(
        *aliased_exprs(
            codes="count(1)",
            changed_codes="count_if(drift != 0)",
            units_gained="sum(greatest(drift, 0))",
            units_lost="sum(greatest(-drift, 0))",
        )
    )


@job
def watchlist_replay(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute the watchlist's day-over-day change for every retained stock report.

    If the previous day's data point is missing, ``has_1d`` is false and the change is ``ref_stock``.
    """
    inventory = Inventory.of(spark, source)
    reports = materialize_as_table(
        inventory.table("stock_rows").select("report_ts").distinct()
    )
    special_skus = inventory.special.select("sku").distinct()
    watchlist_skus = special_skus.join(inventory.products, "sku", "left_semi")
    stock_by_report = reference_stock_by_report(
        watchlist_skus, inventory.stock_rows, reports, inventory.reference_warehouse
    )
    previous_date_expr = "to_date(report_ts) - 1 AS snapshot_date"
    previous_dates = reports.selectExpr(previous_date_expr).distinct()
    entries = lookup_join(
        inventory.entries, previous_dates, ["snapshot_date"], "pos", "left_semi"
    )
    return (
        stock_by_report.selectExpr("*", previous_date_expr)
        .join(aggregate_to_points(entries), ["snapshot_date", "sku"], "left")
        .selectExpr(
            "report_ts",
            "sku",
            "ref_stock",
            "coalesce(stock, 0) AS stock_1d",
            "stock IS NOT NULL AS has_1d",
            "ref_stock - coalesce(stock, 0) AS delta_1d",
        )
    )
