"""Data quality checks for the stock reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import stock
from stockloom.operators.dedupe import last_per_key
from stockloom.operators.history import aggregate_to_points
from stockloom.operators.skew import lookup_join
from stockloom.runtime import OutputDir, materialize_as_table, output_folder
from stockloom.sinks.tables import VersionedTable

_HAS_KEYS = "sku IS NOT NULL AND warehouse IS NOT NULL"
_READING_KEY = ("report_ts", "sku", "warehouse")
_RAW_COLUMNS = ("sku", "warehouse", *stock.QUANTITIES)


@job
def stock_row_quarantine(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Quarantine the stock rows that cleaning drops or alters, with raw values and reasons."""
    inventory = Inventory.of(spark, source)
    raw_rows = inventory.table("stock_rows")
    raw_values = {f"raw_{name}": col(name) for name in _RAW_COLUMNS}
    key_checks = {"no_code": "sku IS NULL", "no_warehouse": "warehouse IS NULL"}
    quantity_checks = {
        f"junk_{quantity}": f"{quantity} IS NULL" for quantity in stock.QUANTITIES
    }
    checked_rows = stock.parse_stock_rows(
        raw_rows.withColumns(raw_values), junk=None
    ).select(
        "report_ts", "pos", *raw_values, *aliased_exprs(**key_checks, **quantity_checks)
    )

    # Join to the retained rows on position, which is unique after deduplication. SKU can be skewed.
    join_keys = ["pos", "report_ts"]
    retained_rows = inventory.readings.selectExpr("report_ts", "pos", "true AS wins")
    reasons = [*key_checks, "repeat", *quantity_checks]
    reason_exprs = ", ".join(f"if({reason}, '{reason}', NULL)" for reason in reasons)
    quarantined = (
        last_per_key(checked_rows, join_keys, ["pos"])
        .join(retained_rows, join_keys, "left")
        .selectExpr("*", "wins IS NULL AND NOT no_code AND NOT no_warehouse AS repeat")
        .filter(" OR ".join(reasons))
        .selectExpr(
            "report_ts",
            "pos",
            *raw_values,
            f"array_compact(array({reason_exprs})) AS problems",
        )
    )
    return VersionedTable(output_folder(spark, output_dir) / "quarantine").replace(
        quarantined
    )


@job
def report_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each report to detect late, truncated or invalid data before it is snapshotted."""
    rows = stock.parse_stock_rows(
        Inventory.of(spark, source).table("stock_rows"), junk=None
    )
    has_invalid_quantity = " OR ".join(
        f"{quantity} IS NULL" for quantity in stock.QUANTITIES
    )
    reading_stats = rows.groupBy(*_READING_KEY).agg(
        *aliased_exprs(
            landed_ts="min(landed_ts)",
            raw_rows="count(1)",
            distinct_rows="count(DISTINCT pos)",
            has_junk=f"min_by({has_invalid_quantity}, pos)",
        )
    )
    report_stats = reading_stats.groupBy("report_ts").agg(
        *aliased_exprs(
            landed_ts="min(landed_ts)",
            raw_rows="sum(raw_rows)",
            distinct_rows="sum(distinct_rows)",
            keyless_rows=f"sum(if({_HAS_KEYS}, 0, distinct_rows))",
            readings=f"count_if({_HAS_KEYS})",
            junk_readings=f"count_if({_HAS_KEYS} AND has_junk)",
        )
    )
    # An unpartitioned window is safe here because there is only one row per report.
    return report_stats.selectExpr(
        "*",
        "readings - lag(readings) OVER (ORDER BY report_ts) AS readings_change",
        "min(landed_ts) OVER (ORDER BY report_ts DESC) < landed_ts AS is_late",
    )


@job
def conflicting_readings(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate rows for a report, SKU and warehouse with different available quantities.

    Deduplication keeps only the first row, so these conflicts may hide stock.
    """
    rows = (
        Inventory.of(spark, source)
        .stock_rows.select(*_READING_KEY, "pos", "available")
        .distinct()
    )
    reading_stats = rows.groupBy(*_READING_KEY).agg(
        *aliased_exprs(
            source_rows="count(1)",
            kept_available="min_by(available, pos)",
            min_available="min(available)",
            max_available="max(available)",
            sum_available="sum(available)",
        )
    )
    return reading_stats.filter("min_available < max_available")


@job
def availability_mismatch(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile reported available units with total minus reserved, per report and warehouse."""
    raw_rows = Inventory.of(spark, source).table("stock_rows")
    readings = stock.deduplicate_readings(stock.clean_stock_rows(raw_rows, junk=None))
    differences = readings.selectExpr("*", "total - reserved - available AS gap")
    return differences.groupBy("report_ts", "warehouse").agg(
        *aliased_exprs(
            readings="count(1)",
            checked="count(gap)",
            mismatched="count_if(gap != 0)",
            gap_units="coalesce(sum(abs(gap)), 0)",
            oversold="count_if(available < 0)",
        )
    )


@job
def snapshot_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each daily snapshot with that day's first report and list the mismatches.

    Snapshots are written only once, so errors from a partial report or a stale master would
    otherwise go undetected. Days without a retained report cannot be checked.
    """
    inventory = Inventory.of(spark, source)
    first_reports = stock.first_report_per_day(
        stock.get_report_arrivals(inventory.table("stock_rows"))
    )
    snapshot_dates = inventory.entries.select("snapshot_date").distinct()
    reports = materialize_as_table(
        first_reports.toDF("snapshot_date", "report_ts").join(
            snapshot_dates, "snapshot_date"
        )
    )

    expected = stock.reference_stock_by_report(
        inventory.products, inventory.stock_rows, reports, inventory.reference_warehouse
    )
    entries = lookup_join(inventory.entries, reports, ["snapshot_date"], "pos")
    return (
        expected.join(
            aggregate_to_points(entries, ["report_ts"]), ["report_ts", "sku"], "full"
        )
        .filter("NOT (stock <=> ref_stock)")
        .selectExpr(
            "to_date(report_ts) AS snapshot_date",
            "sku",
            "report_ts",
            "stock AS stored_stock",
            "ref_stock AS expected_stock",
            """CASE WHEN stock IS NULL THEN 'missing'
                    WHEN ref_stock IS NULL THEN 'no_product'
                    ELSE 'differs' END AS finding""",
        )
    )
