"""Approximate aggregates over all stock reports, using sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, to_date, when

from stockloom.functions.base import aliased_exprs
from stockloom.functions.dates import week_start
from stockloom.functions.text import clean_code
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job


@job
def approx_distinct_products(
    spark: SparkSession, source: Source, relative_error: float = 0.015
) -> DataFrame:
    """Estimate each warehouse's distinct SKU count per day, per week and overall.

    Only HyperLogLog sketches are shuffled, never SKUs. ``relative_error`` is the maximum relative
    standard deviation of the estimates.
    """
    stock_rows = Inventory.of(spark, source).stock_rows.withColumn(
        "day", to_date("report_ts")
    )
    grouping_sets = [("warehouse", "day"), ("warehouse", "week"), ("warehouse",)]
    estimates = (
        stock_rows.withColumn("week", week_start("day"))
        .groupingSets(grouping_sets, "warehouse", "day", "week")
        .agg(
            F.min("report_ts").alias("first_report_ts"),
            approx_count_distinct("sku", relative_error).alias("codes"),
        )
    )
    return estimates.selectExpr(
        "warehouse",
        "CASE WHEN day IS NOT NULL THEN 'day' WHEN week IS NOT NULL THEN 'week' ELSE 'all' END"
        " AS period",
        "coalesce(day, week, to_date(first_report_ts)) AS period_start",
        "codes",
    )


@job
def approx_stock_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the median and upper percentiles of available stock per line and warehouse.

    The rank error of each estimate is at most the number of readings divided by ``accuracy``.
    """
    inventory = Inventory.of(spark, source)
    lines = inventory.products.selectExpr("sku", "coalesce(line, '') AS line")
    quantiles = f"percentile_approx(available, array(0.5, 0.9, 0.99), {accuracy})"
    return (
        inventory.readings.join(lines, "sku")
        .groupBy("line", "warehouse")
        .agg(*aliased_exprs(readings="count(1)", found=quantiles))
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )


@job
def approx_heavy_codes(
    spark: SparkSession, source: Source, min_percent: float = 1
) -> DataFrame:
    """Detect catch-all SKUs, each of which accounts for at least ``min_percent`` of all stock rows.

    A frequent-items sketch returns at most ``200 / min_percent`` heavy-hitter candidates, with no
    false negatives. A second pass counts the candidates and puts all other SKUs in one group, which
    removes false positives and makes the counts exact.
    """
    raw_df = Inventory.of(spark, source).table("stock_rows")
    skus = raw_df.select(clean_code("sku").alias("sku")).filter("sku IS NOT NULL")
    candidates = skus.freqItems(["sku"], min_percent / 200).first()[0]
    candidate_sku = when(col("sku").isin(candidates), col("sku")).alias("sku")
    return (
        skus.groupBy(candidate_sku)
        .agg(*aliased_exprs(estimated_rows="count(1)"))
        .selectExpr("*", "sum(estimated_rows) OVER () AS all_rows")
        .filter(f"sku IS NOT NULL AND estimated_rows * 100 >= all_rows * {min_percent}")
    )
