"""Build the application feeds: a flat search feed and a feed nested by warehouse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, expr

from stockloom.functions.text import search_keywords
from stockloom.operators.catalogs import join_lines, filter_by_active_lines
from stockloom.operators.master import PRODUCT_FIELDS
from stockloom.operators.stock import fill_missing_warehouses

NESTED_SCALARS = (*PRODUCT_FIELDS, "units_per_box", "ref_stock")


def product_keywords() -> Column:
    """Return the keywords the search app uses to match a product."""
    return search_keywords("name", "sku", "ean", "ean_14")


def build_search_records(
    products: DataFrame,
    lines: DataFrame,
    scope: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build a search record per product on an active line, regardless of catalog membership."""
    keywords = array_join(product_keywords(), " ").alias("keywords")
    leading_cols = [
        "sku",
        "name",
        "ean",
        "ean_14",
        "units_per_box",
        "ref_stock",
        "line",
    ]
    searchable = filter_by_active_lines(products, lines, scope)
    return searchable.select(
        *scope, *extra_cols, *leading_cols, keywords, "price", "unit_kg"
    )


def with_feed_membership(
    products: DataFrame, lines: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``in_feed``: true for watchlist products and general catalog products on active lines."""
    return (
        join_lines(products, lines, scope, "left")
        .withColumn(
            "in_feed", expr("in_special OR (in_general AND line_order IS NOT NULL)")
        )
        .drop("line_order")
    )


def select_feed_products(
    products: DataFrame, lines: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each product that belongs in the nested feed."""
    return (
        with_feed_membership(products, lines, scope).filter("in_feed").drop("in_feed")
    )


def build_nested_records(
    products: DataFrame, warehouses: Column, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Project products to the nested feed schema, with ``extra_cols`` first.

    Every record includes every warehouse. Reserved units are internal and are excluded.
    """
    return products.select(
        *extra_cols,
        *NESTED_SCALARS,
        fill_missing_warehouses(warehouses, ["total", "available"]),
    )


def schema_violations(
    fields: Sequence[str] = (*NESTED_SCALARS, "warehouses")
) -> Column:
    """Return the names of the fields that violate the nested feed's non-null constraint."""
    checks = ", ".join(f"if({field} IS NULL, '{field}', NULL)" for field in fields)
    return expr(f"array_compact(array({checks}))")


def changed_warehouses(old_col: str, new_col: str) -> Column:
    """Return the sorted warehouses that differ between two records. Missing ones count as zero."""
    before, after = (
        f"coalesce(filter({column}, w -> w.total != 0 OR w.available != 0), array())"
        for column in (old_col, new_col)
    )
    symmetric_diff = (
        f"concat(array_except({before}, {after}), array_except({after}, {before}))"
    )
    return expr(f"sort_array(array_distinct({symmetric_diff}.warehouse))")
