"""Manually maintained catalogs: reported products (general), the watchlist (special) and lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, lit, nullif, row_number

from stockloom.functions.base import aliased_exprs, quote_identifier
from stockloom.functions.numbers import to_quantity
from stockloom.functions.text import clean_code, non_blank
from stockloom.operators.columns import ensure_columns, require_columns, with_clean_key
from stockloom.operators.skew import lookup_join

CATALOG_DEFAULTS = {"sort_order": 0, "units_per_box": 1}
# Sentinel in the product line list that refers to the watchlist rather than a real product line.
WATCHLIST_PSEUDO_LINE = "ESPECIALES"


def clean_catalog(raw_df: DataFrame) -> DataFrame:
    """Cast catalog columns, dropping rows without a SKU and the stale name and line columns."""
    df = ensure_columns(
        require_columns(raw_df, ["sku"], "A catalog"), [*CATALOG_DEFAULTS, "reason"]
    )
    quantities = {
        name: to_quantity(name, default) for name, default in CATALOG_DEFAULTS.items()
    }
    return with_clean_key(
        df.drop("name", "line"), "sku", clean_code("sku")
    ).withColumns(quantities)


def union_catalogs(general: DataFrame, special: DataFrame) -> DataFrame:
    """Union the two cleaned catalogs, tagging each row with its ``source``."""
    return (
        general.withColumn("source", lit("general"))
        .unionByName(
            special.withColumn("source", lit("special")), allowMissingColumns=True
        )
        .withColumn("reason", expr("if(source = 'special', coalesce(reason, ''), '')"))
    )


def effective_value_sql(name: str) -> str:
    """Build aggregate SQL for a column's value in the first general row, or else the first row."""
    first_general = (
        f"min_by({quote_identifier(name)}, if(source = 'general', pos, NULL))"
    )
    return f"if(bool_or(source = 'general'), {first_general}, min_by({quote_identifier(name)}, pos))"


def resolve_catalog_entries(catalog: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one entry per SKU with membership flags. The general catalog takes precedence."""
    keys = [*scope, "sku"]
    value_exprs = {
        c: effective_value_sql(c)
        for c in catalog.columns
        if c not in (*keys, "pos", "source", "reason")
    }
    flags = {
        f"in_{source}": f"bool_or(source = '{source}')"
        for source in ("general", "special")
    }
    return catalog.groupBy(*keys).agg(*aliased_exprs(**value_exprs | flags))


def with_catalog_entry(
    products: DataFrame, entries: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Left join products to their catalog entries, filling in defaults for unlisted products.

    Sort order and pack size come from the catalogs; other shared columns come from the master.
    """
    join_keys = [*scope, "sku"]
    defaults = {**CATALOG_DEFAULTS, "in_general": False, "in_special": False}
    products = products.drop(*defaults)
    master_cols = [name for name in products.columns if name not in join_keys]
    return products.join(entries.drop(*master_cols), join_keys, "left").fillna(defaults)


def parse_product_line() -> Column:
    """Parse the ``line`` column, returning null for blanks and the watchlist sentinel."""
    return nullif(non_blank("line"), lit(WATCHLIST_PSEUDO_LINE))


def deduplicate_product_lines(
    raw_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct valid product lines, each with its first ``pos``."""
    lines = with_clean_key(raw_df, "line", parse_product_line())
    return lines.groupBy(*scope, "line").agg(*aliased_exprs(pos="min(pos)"))


def get_active_lines(raw_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the lines to report with their ``line_order``. Expects only a few dozen per list."""
    line_order = row_number().over(Window.partitionBy(*scope).orderBy("pos"))
    return deduplicate_product_lines(raw_df, scope).select(
        *scope, "line", line_order.alias("line_order")
    )


def filter_by_active_lines(
    products: DataFrame, lines: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep products whose line exactly matches one of ``lines``."""
    return join_lines(products, lines, scope, "left_semi")


def join_lines(
    products: DataFrame, lines: DataFrame, scope: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join on ``line``, a skewed key unless combined with a ``scope`` such as the site."""
    if scope:
        return products.join(lines, [*scope, "line"], how)
    return lookup_join(products, lines, ["line"], "sku", how)
