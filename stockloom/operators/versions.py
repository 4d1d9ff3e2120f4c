"""SCD Type 2 stock history: one row per run of consecutive reports with an unchanged reading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stockloom.functions.base import aliased_exprs
from stockloom.operators.skew import broadcast_if_small, lookup_join
from stockloom.operators.stock import QUANTITIES

VERSIONS_SCHEMA = (
    "sku string, warehouse string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "total bigint, reserved bigint, available bigint"
)
_KEY = ("sku", "warehouse")
_VERSION_WINDOW = "PARTITION BY sku, warehouse ORDER BY valid_from"


def merge_reports(
    versions: DataFrame, reports: DataFrame, readings: DataFrame
) -> DataFrame:
    """Merge the ``readings`` of the ``reports`` marked ``is_new`` into the existing ``versions``.

    Each report is valid until the next one. Existing versions are clipped to the intervals still
    covered by previously merged reports, each new reading takes its report's validity interval, and
    adjacent versions with equal quantities are merged. The result matches a full rebuild, even for
    reports that arrive out of order.
    """
    report_window = "OVER (ORDER BY report_ts)"
    # ``stretch`` identifies a run of previously merged reports with no new report in between.
    timeline = broadcast_if_small(
        reports.selectExpr(
            "*",
            f"lead(report_ts) {report_window} AS next_ts",
            f"NOT is_new AND lag(is_new, 1, true) {report_window} AS opens",
        ).selectExpr("*", f"count_if(opens) {report_window} AS stretch")
    )
    new_intervals = timeline.filter("is_new").selectExpr(
        "report_ts", "report_ts AS valid_from", "next_ts AS valid_to"
    )
    segments = lookup_join(readings, new_intervals, ["report_ts"], "sku").select(
        *versions.columns
    )
    if last_interval_id := timeline.agg(F.max("stretch")).first()[0]:
        segments = segments.unionByName(
            _clip_to_intervals(versions, timeline, last_interval_id)
        )
    return _merge_adjacent_versions(segments)


def _clip_to_intervals(
    versions: DataFrame, timeline: DataFrame, last_interval_id: int
) -> DataFrame:
    """Clip versions to the intervals of previously merged reports. A null end means open-ended."""
    merged_reports = timeline.filter("NOT is_new")
    for bound_col, interval_col in (("valid_from", "first"), ("valid_to", "last")):
        interval_ids = merged_reports.select("report_ts", "stretch").toDF(
            bound_col, interval_col
        )
        versions = lookup_join(versions, interval_ids, [bound_col], "sku", "left")
    spanned_ids = expr(f"explode(sequence(first, coalesce(last, {last_interval_id})))")
    intervals = merged_reports.groupBy("stretch").agg(
        *aliased_exprs(since="min(report_ts)", until="max_by(next_ts, report_ts)")
    )
    return (
        lookup_join(
            versions.withColumn("stretch", spanned_ids), intervals, ["stretch"], "sku"
        )
        .selectExpr(
            *_KEY,
            "greatest(valid_from, since) AS valid_from",
            "least(valid_to, `until`) AS valid_to",
            *QUANTITIES,
        )
        .filter("valid_to IS NULL OR valid_from < valid_to")
    )


def _merge_adjacent_versions(segments: DataFrame) -> DataFrame:
    equality_checks = [
        f"lag({quantity}) OVER ({_VERSION_WINDOW}) = {quantity}"
        for quantity in QUANTITIES
    ]
    extends_previous = " AND ".join(
        [f"lag(valid_to) OVER ({_VERSION_WINDOW}) = valid_from", *equality_checks]
    )
    return (
        segments.selectExpr("*", f"if({extends_previous}, NULL, valid_from) AS starts")
        .selectExpr(
            "*",
            f"max(starts) OVER ({_VERSION_WINDOW} ROWS UNBOUNDED PRECEDING) AS version",
        )
        .groupBy(*_KEY, "version", *QUANTITIES)
        .agg(*aliased_exprs(valid_to="max_by(valid_to, valid_from)"))
        .selectExpr(*_KEY, "version AS valid_from", "valid_to", *QUANTITIES)
    )
