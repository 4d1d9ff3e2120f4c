"""Daily and weekly views of the snapshot history."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_sub, inline, lit, struct

from stockloom.functions.base import aliased_exprs
from stockloom.functions.dates import week_start
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.consolidation import LOOKBACK_DAYS, lookback_dates
from stockloom.operators.history import SKU_DATE_WINDOW

EXAMPLE_DAY = date(2024, 3, 15)


@job
def snapshot_on_date(
    spark: SparkSession, source: Source, day: date = EXAMPLE_DAY
) -> DataFrame:
    """Read the snapshots from exactly one and seven days before ``day``, if they exist."""
    inventory = Inventory.of(spark, source)
    snapshots = [
        inventory.points_on(day - timedelta(days)).select(
            lit(days).alias("days_back"),
            "sku",
            date_sub(lit(day), days).alias("snapshot_date"),
            "stock",
        )
        for days in LOOKBACK_DAYS.values()
    ]
    return reduce(DataFrame.union, snapshots)


@job
def snapshot_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Report snapshot coverage by date to expose gaps, which make lookbacks default to zero."""
    daily_totals = (
        Inventory.of(spark, source)
        .points.groupBy("snapshot_date")
        .agg(*aliased_exprs(codes="count(1)", stock_sum="sum(stock)"))
    )
    # An unpartitioned window is safe here: there is only one row per day.
    date_window = "OVER (ORDER BY snapshot_date)"
    calendar_df = _forward_fill_days(
        daily_totals.selectExpr("*", f"row_number() {date_window} AS axis_order"),
        date_window,
    ).selectExpr(
        "day AS snapshot_date",
        "if(age_days = 0, codes, 0) AS codes",
        "if(age_days = 0, stock_sum, 0) AS stock_sum",
        "if(age_days = 0, axis_order, NULL) AS axis_order",
    )
    lookback_exprs = [
        f"lag(codes, {n}, 0) {date_window} > 0 AS has_{n}d"
        for n in LOOKBACK_DAYS.values()
    ]
    return calendar_df.selectExpr("*", *lookback_exprs)


@job
def lookback_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report the snapshot coverage of each lookback column for every report date.

    ``products`` counts the products with a snapshot row on the lookback's ``snapshot_date``; stock
    defaults to 0 for all others. ``nearest_date`` is the latest date on or before it with a row for
    any product, and shows how stale a fallback snapshot would be.
    """
    inventory = Inventory.of(spark, source)
    snapshots = inventory.points.join(inventory.products.select("sku"), "sku")
    daily_counts = snapshots.groupBy("snapshot_date").agg(
        *aliased_exprs(products="count(1)")
    )
    lookback_structs = [
        struct(lit(name).alias("lookback"), day.alias("snapshot_date"))
        for name, day in lookback_dates(col("run_date")).items()
    ]
    run_dates = inventory.reports.selectExpr("report_date AS run_date").distinct()
    # An unpartitioned window is safe here: there are only a few rows per day.
    nearest_date_expr = (
        "max(if(products > 0, snapshot_date, NULL)) OVER (ORDER BY snapshot_date)"
    )
    return (
        run_dates.select("run_date", inline(array(*lookback_structs)))
        .join(daily_counts, "snapshot_date", "full")
        .select(
            "run_date",
            "lookback",
            "snapshot_date",
            *aliased_exprs(nearest_date=nearest_date_expr, products="nvl(products, 0)"),
        )
        .filter("run_date IS NOT NULL")
    )


@job
def stock_as_of_every_day(spark: SparkSession, source: Source) -> DataFrame:
    """Build a continuous daily series per SKU, forward-filling stock over missing dates."""
    snapshots = Inventory.of(spark, source).points
    return _forward_fill_days(snapshots, f"OVER ({SKU_DATE_WINDOW})").selectExpr(
        "sku", "day AS as_of_date", "stock", "snapshot_date AS source_date", "age_days"
    )


def _forward_fill_days(df: DataFrame, over_clause: str) -> DataFrame:
    """Explode each row into one per ``day``: its own date and the missing dates that follow it."""
    last_day_expr = (
        f"coalesce(lead(snapshot_date) {over_clause} - 1, snapshot_date) AS last_day"
    )
    age_days_expr = (
        "explode(sequence(0, datediff(last_day, snapshot_date))) AS age_days"
    )
    exploded = df.selectExpr("*", last_day_expr).selectExpr("*", age_days_expr)
    return exploded.selectExpr("*", "snapshot_date + age_days AS day")


@job
def lookback_history(spark: SparkSession, source: Source) -> DataFrame:
    """Add the one-day and seven-day lookback stock and the daily change to every snapshot row."""
    lookback_exprs = [f"""coalesce(max(stock) OVER (
            {SKU_DATE_WINDOW} RANGE BETWEEN {days} PRECEDING AND {days} PRECEDING
        ), 0) AS {name}""" for name, days in LOOKBACK_DAYS.items()]
    snapshots = Inventory.of(spark, source).points
    return snapshots.selectExpr("*", *lookback_exprs).selectExpr(
        "*", "stock - stock_1d AS delta_1d"
    )


@job
def weekly_stock_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each SKU's snapshots to weekly opening, closing, min, max and mean stock."""
    snapshots = Inventory.of(spark, source).points
    return snapshots.groupBy(
        "sku", week_start("snapshot_date").alias("week_start")
    ).agg(
        *aliased_exprs(
            days_seen="int(count(1))",
            opening="min_by(stock, snapshot_date)",
            closing="max_by(stock, snapshot_date)",
            lowest="min(stock)",
            highest="max(stock)",
            mean_stock="avg(stock)",
        )
    )
