"""Stock valuation based on the latest report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.ranking import running_totals


@job
def stock_valuation_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Sum stock units, value and weight by line and warehouse, with subtotals labeled ``*``."""
    inventory = Inventory.of(spark, source)
    # Flag one reading per product so that distinct product counts are additive. The cube then runs
    # on a few hundred pre-aggregated rows, instead of four copies of every reading.
    in_stock = inventory.latest_readings.filter("total > 0").selectExpr(
        "*", "row_number() OVER (PARTITION BY sku ORDER BY warehouse) = 1 AS is_first"
    )
    products = inventory.products.selectExpr(
        "sku", "coalesce(line, '') AS line", "price", "unit_kg"
    )
    pre_aggregated = (
        in_stock.join(products, "sku")
        .groupBy("line", "warehouse")
        .agg(
            *aliased_exprs(
                readings="count(1)",
                firsts="count_if(is_first)",
                units="sum(total)",
                stock_value="sum(total * price)",
                weight_kg="sum(total * unit_kg)",
            )
        )
    )
    sums = {name: f"sum({name})" for name in ("units", "stock_value", "weight_kg")}
    rollup = pre_aggregated.cube("line", "warehouse").agg(
        *aliased_exprs(
            level="array('line_warehouse', 'line', 'warehouse', 'all')[int(grouping_id())]",
            products="if(grouping(warehouse) = 1, sum(firsts), sum(readings))",
            **sums,
        )
    )
    subtotals = rollup.fillna("*", ["line", "warehouse"])
    return subtotals.select("level", "line", "warehouse", "products", *sums)


@job
def abc_classes(
    spark: SparkSession, source: Source, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank products by stock value and assign their ABC class.

    Class A covers the first ``a_share`` of total value, and A and B together cover ``b_share``.
    Values are integer cents, so that shares do not depend on summation order.
    """
    inventory = Inventory.of(spark, source)
    units = inventory.latest_readings.groupBy("sku").agg(
        *aliased_exprs(units="sum(total)")
    )
    prices = inventory.products.selectExpr("sku", "bigint(round(price * 100)) AS cents")
    stock_values = (
        units.join(prices, "sku")
        .filter("units > 0 AND cents > 0")
        .selectExpr("sku", "units * cents AS value_cents")
    )
    order = [desc("value_cents"), "sku"]
    ranked = running_totals(
        stock_values, [], order, rank="1", value="CAST(value_cents AS decimal(20, 0))"
    )
    share_before = "double(value - value_cents) / double(whole_value) AS share_before"
    share = col("share_before")
    return ranked.selectExpr("sku", "value_cents", "rank", share_before).withColumn(
        "abc_class",
        when(share < a_share, "A").when(share < b_share, "B").otherwise("C"),
    )
