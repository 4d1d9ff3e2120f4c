"""Value-cleaning steps. Each returns distinct ``raw`` strings with counts and cleaned values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from stockloom.functions import barcodes, numbers, text
from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.stock import QUANTITIES


@job
def strip_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and trimmed product line names from the product master."""
    return _count_raw_spellings(
        Inventory.of(spark, source).table("product_master"), ["line"], text.strip
    )


@job
def normalize_sku(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and normalized SKUs from the stock reports."""
    return _count_raw_spellings(
        Inventory.of(spark, source).table("stock_rows"), ["sku"], text.clean_code
    )


@job
def clean_barcode(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw and cleaned barcodes from the product master."""
    master_df = Inventory.of(spark, source).table("product_master")
    return _count_raw_spellings(master_df, ["ean", "ean_14"], barcodes.clean_barcode)


@job
def to_number(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the prices and weights in the product master; invalid values become null."""
    master_df = Inventory.of(spark, source).table("product_master")
    return _count_raw_spellings(master_df, ["price", "unit_kg"], numbers.to_number)


@job
def to_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the quantities in the stock reports; invalid values become null."""
    stock_df = Inventory.of(spark, source).table("stock_rows")
    return _count_raw_spellings(stock_df, list(QUANTITIES), numbers.to_quantity)


def _count_raw_spellings(
    df: DataFrame, columns: list[str], clean_fn: Callable[[str], Column]
) -> DataFrame:
    raw_df = df.selectExpr(f"explode(array({', '.join(columns)})) AS raw")
    return (
        raw_df.groupBy("raw")
        .agg(*aliased_exprs(uses="count(1)"))
        .withColumn("clean", clean_fn("raw"))
    )
