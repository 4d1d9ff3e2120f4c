"""Tests that evaluate the models on held-out data."""

import math
from datetime import date

import pytest

from stockloom.plans.models.lines import line_classifier
from stockloom.plans.models.outlook import stock_forecast, stockout_risk
from stockloom.plans.models.segments import stock_pattern_clusters
from stockloom.sql import load_sql
from tests.comparison import assert_same_rows, query_tables, collect_sorted_rows
from tests.samples import (
    SHOP,
    make_edge_case_tables,
    with_positions,
    snapshots,
    write_tables,
)

REFERENCE_SQL_NAMES = {
    stock_forecast: "forecast_targets",
    stockout_risk: "stockout_outcomes",
    stock_pattern_clusters: "stock_patterns",
    line_classifier: "line_splits",
}
SMALL_TABLES = {
    "awkward": make_edge_case_tables(),
    "seven dates": SHOP,
    "eight dates": {
        "stock_snapshots": snapshots({day: {"A": 9 - day} for day in range(1, 9)})
    },
    "never moving": {
        "stock_snapshots": snapshots({day: {"A": 5, "B": 5} for day in range(1, 31)})
    },
}


def run_and_check_against_sql(spark, job, source):
    """Run a model, check its non-prediction columns against SQL and return a pandas DataFrame."""
    result_df = job(spark, source)
    columns, expected = query_tables(source, load_sql(job, REFERENCE_SQL_NAMES[job]))
    assert result_df.columns[:-1] == columns
    assert_same_rows(result_df.select(columns).collect(), expected)
    return result_df.toPandas()


def test_forecast_outperforms_naive_baseline(spark, data_dir):
    pdf = run_and_check_against_sql(spark, stock_forecast, data_dir / "sf0.01").dropna(
        subset="actual"
    )
    error, baseline_error = (
        (pdf[c] - pdf.actual).abs().sum() for c in ("forecast", "baseline")
    )
    assert error <= 0.6 * baseline_error


def test_stockout_risk_has_high_auc_and_is_calibrated(spark, data_dir):
    pdf = run_and_check_against_sql(spark, stockout_risk, data_dir / "sf0.01")
    num_stockouts = pdf.sold_out.sum()
    mann_whitney_u = (
        pdf.risk.rank()[pdf.sold_out].sum() - num_stockouts * (num_stockouts + 1) / 2
    )
    assert mann_whitney_u / (num_stockouts * (len(pdf) - num_stockouts)) >= 0.9
    assert pdf.risk.mean() == pytest.approx(pdf.sold_out.mean(), abs=0.04)


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    pdf = run_and_check_against_sql(spark, stock_pattern_clusters, data_dir / "sf0.01")
    features = pdf[["out_share", "fall_share", "rise_share"]]
    within_cluster_sse = (
        ((features - features.groupby(pdf.cluster_id).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.15 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert set(pdf.cluster_id) <= set(range(5))


def test_line_classifier_is_accurate_on_test_split(spark, data_dir):
    pdf = run_and_check_against_sql(spark, line_classifier, data_dir / "sf0.01")
    test_pdf = pdf[pdf.split == "test"]
    assert (test_pdf.line == test_pdf.suggested_line).mean() >= 0.8
    assert set(pdf.suggested_line) <= set(pdf[pdf.split == "train"].line)


@pytest.mark.parametrize("tables", SMALL_TABLES)
def test_models_handle_small_and_edge_case_datasets(spark, tmp_path, tables):
    source = write_tables(tmp_path, SMALL_TABLES[tables])
    assert (
        run_and_check_against_sql(spark, stock_forecast, source)
        .forecast.map(math.isfinite)
        .all()
    )
    assert (
        run_and_check_against_sql(spark, stockout_risk, source).risk.between(0, 1).all()
    )
    assert (
        run_and_check_against_sql(spark, stock_pattern_clusters, source)
        .cluster_id.between(0, 4)
        .all()
    )
    assert (
        run_and_check_against_sql(spark, line_classifier, source)
        .suggested_line.notna()
        .all()
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (stock_forecast, ["sku", "snapshot_date", "forecast"]),
        (stockout_risk, ["sku", "risk"]),
    ],
)
def test_stock_after_cutoff_does_not_leak_into_predictions(
    spark, tmp_path, job, columns
):
    history = make_edge_case_tables()["stock_snapshots"]
    cutoff = date(2024, 3, 5)
    altered_history = [
        (*row[:3], row[3] if row[0] <= cutoff else row[1] - 30) for row in history
    ]
    original_predictions, altered_predictions = (
        collect_sorted_rows(
            job(spark, write_tables(tmp_path / name, {"stock_snapshots": rows})),
            *columns
        )
        for name, rows in (("real", history), ("altered", altered_history))
    )
    assert original_predictions and original_predictions == altered_predictions


def test_line_classifier_uses_only_name_tokens_from_training_split(spark, tmp_path):
    master_rows = with_positions(
        ("1", "olla roja", "COCINA"),
        ("2", "olla azul", "COCINA"),
        ("3", "pala roja", "JARDÍN"),
        ("4", "ROJA  Pala pala", None),
        ("5", "pala roja", "SECRETA"),
        ("6", None, ""),
    )
    predictions_df = line_classifier(
        spark, write_tables(tmp_path, {"product_master": master_rows})
    )
    expected = ["COCINA", "COCINA", "JARDÍN", "JARDÍN", "JARDÍN", "COCINA"]
    assert [
        line for _, line in collect_sorted_rows(predictions_df, "sku", "suggested_line")
    ] == expected
