"""Build the consolidated table, which combines all data for each product as of the run date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_sub

from stockloom.operators.catalogs import with_catalog_entry
from stockloom.operators.master import FLAG_FIELDS
from stockloom.operators.stock import fill_missing_warehouses, stock_by_product

# Offset of each lookback column, in calendar days before the run date.
LOOKBACK_DAYS = {"stock_1d": 1, "stock_7d": 7}


def lookback_dates(run_date: Column) -> dict[str, Column]:
    """Return the snapshot date for each lookback column. There is no fallback to other dates."""
    return {name: date_sub(run_date, days) for name, days in LOOKBACK_DAYS.items()}


def with_stock(
    products: DataFrame, stock: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join current stock (one row per SKU). SKUs with no matching product are dropped."""
    products = products.drop("ref_stock", "stock")
    return products.join(stock, [*scope, "sku"], "left").fillna({"ref_stock": 0})


def with_lookback_stock(
    products: DataFrame, lookbacks: Mapping[str, DataFrame], scope: Sequence[str] = ()
) -> DataFrame:
    """Add a stock column for each named lookback snapshot, using 0 for missing products."""
    join_keys = [*scope, "sku"]
    products = products.drop(*lookbacks)
    for name, points in lookbacks.items():
        products = products.join(
            points.selectExpr(*join_keys, f"stock AS {name}"), join_keys, "left"
        )
    return products.fillna(0, list(lookbacks))


def consolidate(
    products: DataFrame,
    catalog_entries: DataFrame,
    readings: DataFrame,
    lookbacks: Mapping[str, DataFrame],
    warehouse: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join products with their catalog entries, one report's readings and historical stock.

    Each input is first reduced to one row per SKU. This prevents join fan-out and key skew, and
    lets every join reuse the SKU partitioning produced by those aggregations.
    """
    with_catalog = with_catalog_entry(
        products.drop("pos", *FLAG_FIELDS), catalog_entries, scope
    )
    enriched = with_stock(
        with_catalog, stock_by_product(readings, warehouse, scope), scope
    )
    return with_lookback_stock(enriched, lookbacks, scope)


def build_consolidated_table(consolidated: DataFrame, warehouses: Column) -> DataFrame:
    """Build the published table by filling in missing warehouses and dropping internal columns."""
    filled = consolidated.withColumn("warehouses", fill_missing_warehouses(warehouses))
    return filled.drop("stock", "in_general", "in_special")
