"""Tests that compare approximate distinct counts and quantiles with exact results."""

import pytest

from stockloom.plans.analysis.estimates import (
    approx_distinct_products,
    approx_stock_quantiles,
)
from stockloom.sql import load_sql
from tests.comparison import query_tables
from tests.samples import make_edge_case_tables, write_tables


@pytest.fixture(params=["sample", "awkward"])
def source(request, data_dir, tmp_path):
    return (
        data_dir / "sf0.1"
        if request.param == "sample"
        else write_tables(tmp_path, make_edge_case_tables())
    )


def test_approx_distinct_counts_are_within_tolerance(spark, source):
    _, rows = query_tables(
        source, load_sql(approx_distinct_products, "exact_distinct_products")
    )
    exact = {tuple(key): count for *key, count in rows}
    approx = {
        tuple(key): count
        for *key, count in approx_distinct_products(spark, source).collect()
    }
    assert approx.keys() == exact.keys()
    errors = [
        abs(approx[key] - count) / max(2, 0.05 * count) for key, count in exact.items()
    ]
    assert (
        sum(error <= 1 for error in errors) >= 0.95 * len(errors) and max(errors) <= 2
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, source):
    _, rows = query_tables(
        source, load_sql(approx_stock_quantiles, "sorted_availability")
    )
    exact = {(line, warehouse): values for line, warehouse, values in rows}
    approx = approx_stock_quantiles(spark, source).collect()
    assert len(approx) == len(exact)
    for line, warehouse, count, *estimates in approx:
        values = exact[line, warehouse]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )
