"""Tests that a longer history increases task count, not task size, without changing results."""

import re
from datetime import date, timedelta

import pytest

from stockloom import Inventory
from stockloom.operators import history
from stockloom.plans.daily.reports import build_trend_series
from stockloom.plans.history import trends
from stockloom.plans.history.availability import stockout_spells
from stockloom.plans.history.calendar import lookback_coverage, weekly_stock_summary
from stockloom.runtime import materialize
from stockloom.sources.tables import DAILY_INPUTS
from tests.comparison import collect_sorted_rows
from tests.samples import SHOP, write_tables

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

CODES, DAYS = 600, 8
MONDAY = date(2024, 1, 1)


@pytest.fixture
def tasks(spark, monkeypatch):
    """Make the history require more tasks than the default parallelism and return that count."""
    required_tasks = spark.sparkContext.defaultParallelism + 12
    monkeypatch.setattr(
        history, "ENTRIES_PER_TASK", CODES * DAYS // required_tasks, raising=False
    )
    return required_tasks


@pytest.fixture
def inventory(spark, tmp_path):
    """Build an inventory of listed SKUs with zero stock for three days, then one more unit a day."""
    base_inventory = Inventory(spark, write_tables(tmp_path, SHOP))
    skus_df = spark.range(CODES).selectExpr("id AS pos", "'P' || id AS sku")
    sku_days_df = skus_df.selectExpr("*", f"explode(sequence(0, {DAYS - 1})) AS day")
    overrides = {
        "product_master": skus_df.selectExpr("*", "'Pen' AS name", "'L' AS line"),
        "general_catalog": skus_df,
        "stock_snapshots": sku_days_df.selectExpr(
            f"DATE'{MONDAY}' + day AS snapshot_date",
            "pos",
            "sku",
            "greatest(day - 2, 0) AS stock",
        ),
    }
    return Inventory(
        spark, {name: base_inventory.table(name) for name in DAILY_INPUTS} | overrides
    )


def sku_shuffle_partition_counts(df, capsys):
    """Return the partition count of each history shuffle whose keys include the SKU."""
    df.explain("formatted")
    exchange_pattern = r"Exchange\nInput .*(?:snapshot_date|series)#.*\n"
    sku_key_pattern = r"Arguments: hashpartitioning\(.*sku#.*, (\d+)\),"
    return list(
        map(
            int, re.findall(exchange_pattern + sku_key_pattern, capsys.readouterr().out)
        )
    )


def test_trend_series_has_enough_partitions(inventory, tasks):
    series_df, dates = build_trend_series(inventory)
    assert series_df.rdd.getNumPartitions() >= tasks
    assert dates.values == tuple(MONDAY + timedelta(day) for day in range(DAYS))
    assert (
        collect_sorted_rows(series_df.select("series.stock"))
        == [((0, 0, 0, 1, 2, 3, 4, 5),)] * CODES
    )


def test_lookback_coverage_join_has_enough_partitions(spark, inventory, tasks, capsys):
    coverage_df = lookback_coverage(spark, inventory)
    assert min(sku_shuffle_partition_counts(coverage_df, capsys)) >= tasks
    latest_df = coverage_df.filter("run_date = DATE'2024-01-08'")
    assert collect_sorted_rows(latest_df, "lookback", "products") == [
        ("stock_1d", CODES),
        ("stock_7d", CODES),
    ]


def test_stockout_spells_shuffle_once_with_enough_partitions(
    spark, inventory, tasks, capsys
):
    spells_df = stockout_spells(spark, inventory)
    (num_partitions,) = sku_shuffle_partition_counts(spells_df, capsys)
    assert num_partitions >= tasks
    expected_spell = (MONDAY, MONDAY + timedelta(2), 3, 3, MONDAY + timedelta(3))
    assert collect_sorted_rows(spells_df.drop("sku")) == [expected_spell] * CODES


def test_weekly_summaries_shuffle_once_with_enough_partitions(
    spark, inventory, tasks, capsys
):
    weekly_df = weekly_stock_summary(spark, inventory)
    (num_partitions,) = sku_shuffle_partition_counts(weekly_df, capsys)
    assert num_partitions >= tasks
    actual = collect_sorted_rows(
        weekly_df, "week_start", "days_seen", "opening", "closing"
    )
    assert (
        actual
        == [(MONDAY, 7, 0, 4)] * CODES + [(MONDAY + timedelta(7), 1, 5, 5)] * CODES
    )


def test_trend_history_materializes_series_with_enough_partitions(
    spark, inventory, tasks, capsys, monkeypatch
):
    partition_counts = []

    def spy_materialize(df):
        partition_counts.extend(sku_shuffle_partition_counts(df, capsys))
        return materialize(df)

    monkeypatch.setattr(trends, "materialize", spy_materialize)
    trend_df = trends.trend_history_by_line(spark, inventory)
    assert (
        min(partition_counts) >= tasks
        and sku_shuffle_partition_counts(trend_df, capsys) == []
    )
    assert (
        collect_sorted_rows(trend_df, "line", "rising", "falling", "steady")
        == [("L", CODES, 0, 0)] * 2
    )
