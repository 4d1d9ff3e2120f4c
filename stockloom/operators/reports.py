"""The three user-facing reports: stock by line, the watchlist and the trend."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from stockloom.functions.base import aliased_exprs
from stockloom.functions.trend import TREND_LABELS, TrendLabels, trend_label
from stockloom.operators.axes import Axis, collect_along, fill_along
from stockloom.operators.catalogs import join_lines
from stockloom.operators.ranking import rank_rows
from stockloom.operators.skew import salted_join
from stockloom.operators.stock import fill_missing_warehouses

# A trend compares the latest snapshot date with the seventh most recent.
TREND_DATES = 7
CATALOG_ORDER = ("sort_order", "sku")


def build_line_sections(
    catalog_products: DataFrame, lines: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Build the unranked rows of the line report: general-catalog products on active lines."""
    columns = ["line", "sort_order", "sku", "ean", "name", "units_per_box", "ref_stock"]
    return join_lines(catalog_products.select(*scope, *columns), lines, scope)


def rank_sections(sections: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sort and rank each line's products in catalog order, breaking ties by SKU."""
    ranked = rank_rows(sections, [*scope, "line_order"], CATALOG_ORDER)
    return ranked.select(
        *scope,
        "line",
        "line_order",
        "rank",
        "sku",
        "ean",
        "name",
        "units_per_box",
        "ref_stock",
    )


def find_empty_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product lines that have no rows in ``products``."""
    return lines.select("line").subtract(products.select("line").distinct())


def with_product_attributes(
    catalog: DataFrame,
    products: DataFrame,
    attributes: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left join product ``attributes`` onto a catalog, salting to handle heavily repeated SKUs."""
    keys = [*scope, "sku"]
    return salted_join(
        catalog.drop(*attributes),
        products.select(*keys, *attributes),
        keys,
        "pos",
        "left",
    )


def watchlist(
    special_catalog: DataFrame,
    consolidated: DataFrame,
    warehouses: Column,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return every special-catalog row with its product's stock and the change since yesterday.

    SKUs with no matching product are kept and zero-filled, so that catalog errors stay visible.
    """
    numeric_cols = ["units_per_box", "stock_1d", "stock_7d"]
    joined = with_product_attributes(
        special_catalog,
        consolidated,
        ["name", *numeric_cols, "ref_stock", "stock"],
        scope,
    )
    return joined.fillna(0, [*numeric_cols, "ref_stock"]).select(
        *scope,
        "pos",
        "sku",
        "name",
        *numeric_cols,
        "reason",
        fill_missing_warehouses(warehouses, ["available"]),
        *aliased_exprs(delta_1d="ref_stock - stock_1d"),
    )


def get_catalog_history(
    daily_stock: DataFrame,
    general_catalog: DataFrame,
    scope: Sequence[str] = (),
    value: str = "mean_stock",
) -> DataFrame:
    """Return the daily ``value`` of each general-catalog SKU, aliased as ``stock``."""
    keys = [*scope, "sku"]
    history = daily_stock.selectExpr(*keys, "snapshot_date", f"{value} AS stock")
    return history.join(general_catalog.select(*keys).distinct(), keys)


def build_stock_series(
    daily_stock: DataFrame,
    general_catalog: DataFrame,
    scope: Sequence[str] = (),
    value: str = "mean_stock",
) -> DataFrame:
    """Collect each general-catalog SKU's daily ``value`` into a ``series`` array ordered by date."""
    series = collect_along("snapshot_date", ["stock"]).alias("series")
    return (
        get_catalog_history(daily_stock, general_catalog, scope, value)
        .groupBy(*scope, "sku")
        .agg(series)
    )


def get_date_axis(series: DataFrame) -> Axis:
    """Return the axis of dates that appear in any series."""
    return Axis.of(series.selectExpr("inline(series)"), "snapshot_date")


def with_trend_endpoints(
    series: DataFrame, dates: Column, window_size: int = TREND_DATES
) -> DataFrame:
    """Add the gap-filled ``history`` and the two values that a trend compares.

    All SKUs share the ``dates`` axis, and gaps count as zero stock. ``latest`` is the value on the
    latest date, and ``base`` on the ``window_size``-th most recent, or null if there are fewer dates.
    """
    history = fill_along(dates, "snapshot_date", "series", ["stock"])
    return series.withColumn("history", history).selectExpr(
        "*",
        "try_element_at(history, -1).stock AS latest",
        f"try_element_at(history, {-window_size}).stock AS base",
    )


def with_last_known(endpoints: DataFrame, window_size: int = TREND_DATES) -> DataFrame:
    """Add each endpoint's date and the SKU's last observed value as of that date.

    ``known_latest`` and ``known_base`` are structs of date and stock, or null if there is none.
    """
    for endpoint, index in {"latest": -1, "base": -window_size}.items():
        endpoint_date = expr(f"try_element_at(history, {index}).snapshot_date")
        last_known = f"try_element_at(filter(series, point -> point.snapshot_date <= {endpoint}_date), -1)"
        endpoints = endpoints.withColumn(f"{endpoint}_date", endpoint_date).withColumn(
            f"known_{endpoint}", expr(last_known)
        )
    return endpoints


def trend_from_endpoints(labels: TrendLabels = TREND_LABELS) -> Column:
    """Return the trend label for the ``latest`` and ``base`` columns."""
    return trend_label(col("latest"), col("base"), labels)


def build_trend_report(
    series: DataFrame,
    products: DataFrame,
    dates: Column,
    scope: Sequence[str] = (),
    window_size: int = TREND_DATES,
    labels: TrendLabels = TREND_LABELS,
) -> DataFrame:
    """Build the trend report with each SKU's name, full history and trend label."""
    keys = [*scope, "sku"]
    named_series = series.join(products.select(*keys, "name"), keys, "left")
    endpoints = with_trend_endpoints(named_series, dates, window_size)
    return endpoints.select(
        *keys, "name", "history", trend_from_endpoints(labels).alias("trend")
    )
