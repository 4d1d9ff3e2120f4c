"""Transform raw stock report rows into readings and reference stock.

A *report* is one full stock extract, identified by ``report_ts``. A *reading* is the first row in a
report for a SKU and warehouse; later duplicates of the pair are dropped, never summed.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when, zeroifnull

from stockloom.functions.base import aliased_exprs
from stockloom.functions.dates import timestamp_ntz_literal
from stockloom.functions.numbers import to_quantity
from stockloom.functions.text import clean_code, non_blank
from stockloom.operators.axes import collect_along, fill_along
from stockloom.operators.columns import with_clean_key
from stockloom.operators.dedupe import first_per_key
from stockloom.operators.skew import salted_cross_join, lookup_join

REFERENCE_WAREHOUSE = "VES"
QUANTITIES = ("total", "reserved", "available")


def parse_stock_rows(raw_df: DataFrame, junk: int | None = 0) -> DataFrame:
    """Clean SKUs and warehouses, converting blanks to null, and parse the three quantity columns."""
    key_cols = {"sku": clean_code("sku"), "warehouse": non_blank("warehouse")}
    return raw_df.withColumns(key_cols | _quantity_columns(raw_df, junk))


def clean_stock_rows(raw_df: DataFrame, junk: int | None = 0) -> DataFrame:
    """Parse the rows and drop those with a missing SKU or warehouse."""
    with_warehouse = with_clean_key(raw_df, "warehouse", non_blank("warehouse"))
    return with_clean_key(with_warehouse, "sku", clean_code("sku")).withColumns(
        _quantity_columns(raw_df, junk)
    )


def _quantity_columns(raw_df: DataFrame, junk: int | None) -> dict[str, Column]:
    return {
        name: to_quantity(name, junk) for name in QUANTITIES if name in raw_df.columns
    }


def deduplicate_readings(
    df: DataFrame, scope: Sequence[str] = ("report_ts",)
) -> DataFrame:
    """Deduplicate clean rows into readings. ``scope`` is the report key, empty for a single report."""
    keys = [*scope, "sku", "warehouse"]
    return first_per_key(df.select(*keys, "pos", *QUANTITIES), keys)


def get_report_arrivals(raw_df: DataFrame) -> DataFrame:
    """Return one row per report with its ``report_ts``, ``report_date`` and earliest ``landed_ts``."""
    arrivals = raw_df.groupBy("report_ts").agg(
        *aliased_exprs(landed_ts="min(landed_ts)")
    )
    return arrivals.withColumn("report_date", to_date("report_ts"))


def first_report_per_day(arrivals: DataFrame) -> DataFrame:
    """Return the ``report_ts`` of the first report to arrive for each ``report_date``."""
    first_report = aliased_exprs(
        report_ts="min_by(report_ts, struct(landed_ts, report_ts))"
    )
    return arrivals.groupBy("report_date").agg(*first_report)


def filter_by_report_date(df: DataFrame, report_date: date | None) -> DataFrame:
    """Return the rows of all reports for the given date.

    Parquet data skipping does not work on ``timestamp_ntz`` columns, so a large table of reports
    should be partitioned by ``report_date``. The filter uses that column when it is present.
    """
    date_col = (
        col("report_date") if "report_date" in df.columns else to_date("report_ts")
    )
    return df.filter(date_col == lit(report_date))


def filter_by_report_ts(df: DataFrame, report_ts: datetime | None) -> DataFrame:
    """Return the rows of a single report."""
    report_rows = df.filter(col("report_ts") == timestamp_ntz_literal(report_ts))
    return filter_by_report_date(report_rows, report_ts and report_ts.date())


def get_reference_stock(
    df: DataFrame, warehouse: str | Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``ref_stock``, the units available at ``warehouse``, for each SKU reported there."""
    keys = [*scope, "sku"]
    warehouse_rows = df.filter(col("warehouse") == warehouse)
    return warehouse_rows.groupBy(*keys).agg(
        *aliased_exprs(ref_stock="min_by(available, pos)")
    )


def filter_by_reports(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows whose ``report_ts`` appears in ``reports``."""
    return lookup_join(df, reports, ["report_ts"], "pos", "left_semi")


def reference_stock_by_report(
    skus: DataFrame, stock_rows: DataFrame, reports: DataFrame, warehouse: str
) -> DataFrame:
    """Return ``ref_stock`` for every SKU and report pair, defaulting to 0 if there is no reading."""
    ref_stock = get_reference_stock(
        filter_by_reports(stock_rows, reports), warehouse, ["report_ts"]
    )
    grid = salted_cross_join(skus.select("sku"), reports.select("report_ts"), "sku")
    return grid.join(ref_stock, ["report_ts", "sku"], "left").fillna({"ref_stock": 0})


def stock_by_product(
    readings: DataFrame, warehouse: str | Column, scope: Sequence[str] = ()
) -> DataFrame:
    """Collect each SKU's readings into the ``stock`` array, and add its ``ref_stock``."""
    ref_stock = F.max(when(col("warehouse") == warehouse, col("available")))
    return readings.groupBy(*scope, "sku").agg(
        zeroifnull(ref_stock).alias("ref_stock"),
        collect_along("warehouse", QUANTITIES).alias("stock"),
    )


def fill_missing_warehouses(
    axis: Column, quantities: Sequence[str] = QUANTITIES
) -> Column:
    """Build the ``warehouses`` array from ``stock``, zero-filling missing warehouses on the axis."""
    return fill_along(axis, "warehouse", "stock", quantities).alias("warehouses")
