"""Test trend endpoints, report order, axes and lookbacks on synthetic rows.

Expected values are computed by hand. Each step is also checked against the corresponding
published output.
"""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from stockloom.functions.trend import TREND_LABELS
from stockloom.plans.daily.preparation import prepare_stock
from stockloom.plans.daily.reports import consolidate_stock, line_report, trend_report
from stockloom.plans.history.calendar import lookback_coverage
from stockloom.plans.history.trends import trend_gaps
from stockloom.plans.quality.products import spelling_variants
from stockloom.plans.steps.rows import distinct_values, lookback_dates
from stockloom.plans.steps.shaping import (
    sort_report,
    sorted_axis,
    trend_endpoints,
    trend_label,
)
from tests.comparison import current_version, collect_sorted_rows
from tests.samples import (
    MORNING,
    NO_BREAK,
    held,
    history,
    jan,
    listing,
    with_positions,
    product,
    products,
    report,
    write_tables,
)

RISING, FALLING, STEADY, NO_HISTORY = TREND_LABELS


def assert_trends(spark, input_dir, expected):
    assert collect_sorted_rows(trend_endpoints(spark, input_dir)) == [
        row[:3] for row in expected
    ]
    assert collect_sorted_rows(trend_label(spark, input_dir)) == expected
    assert collect_sorted_rows(trend_report(spark, input_dir), "sku", "trend") == [
        row[::3] for row in expected
    ]


def test_trend_baseline_requires_seven_dates_from_catalog_skus(spark, tmp_path):
    snapshot_rows = history(A=dict.fromkeys(range(2, 8), 4), B={2: 9}, X={1: 1})
    input_dir = write_tables(
        tmp_path, {"stock_snapshots": snapshot_rows, "general_catalog": listing(*"AB")}
    )
    assert_trends(
        spark, input_dir, [("A", 4, None, NO_HISTORY), ("B", 0, None, NO_HISTORY)]
    )
    assert collect_sorted_rows(trend_gaps(spark, input_dir)) == []


def test_latest_report_counts_as_seventh_date_regardless_of_gaps(spark, tmp_path):
    tables = {
        "stock_rows": report(
            datetime(2024, 1, 30, 8), held("A", 5), held("B", 3), held("C", 2)
        ),
        "product_master": products(*"ABC"),
        "general_catalog": listing(*"ABC"),
        "stock_snapshots": history(
            A={1: 5, 3: 0, 6: 0, 10: 0, 15: 0, 21: 99}, B={1: 2}, C={1: 1}
        )
        + [(jan(1), 9, " C", 4)],
    }
    expected = [("A", 5, 5, STEADY), ("B", 3, 2, RISING), ("C", 2, 2.5, FALLING)]
    assert_trends(spark, write_tables(tmp_path, tables), expected)


def test_missing_endpoint_defaults_to_zero_stock_and_is_reported(spark, tmp_path):
    snapshot_rows = history(
        FULL=dict(zip(range(1, 9), [1, 9, 0, 0, 0, 0, 0, 5])),
        NOBASE={1: 7, 2: None, 8: 6},
        NOLAST={2: 3, 7: 3},
        NEITHER={1: 2, 5: 4},
        NEW={6: 1, 8: 1},
        RETIRED={1: 4},
        SINKING={2: 8, 6: 1},
    )
    catalog_rows = listing(*{sku for _, _, sku, _ in snapshot_rows}, "NEVER")
    input_dir = write_tables(
        tmp_path, {"stock_snapshots": snapshot_rows, "general_catalog": catalog_rows}
    )
    expected = [
        ("FULL", 5, 9, FALLING),
        ("NEITHER", 0, 0, STEADY),
        ("NEW", 1, 0, RISING),
        ("NOBASE", 6, 0, RISING),
        ("NOLAST", 0, 3, FALLING),
        ("RETIRED", 0, 0, STEADY),
        ("SINKING", 0, 8, FALLING),
    ]
    assert_trends(spark, input_dir, expected)
    assert collect_sorted_rows(trend_gaps(spark, input_dir)) == [
        ("NEITHER", jan(2), jan(8), STEADY, 2, 4, RISING, True),
        ("NEW", jan(2), jan(8), RISING, None, 1, None, True),
        ("NOBASE", jan(2), jan(8), RISING, 7, 6, FALLING, True),
        ("NOLAST", jan(2), jan(8), FALLING, 3, 3, STEADY, True),
        ("RETIRED", jan(2), jan(8), STEADY, 4, 4, STEADY, False),
        ("SINKING", jan(2), jan(8), FALLING, 8, 1, FALLING, False),
    ]


def test_report_sorts_by_line_position_then_catalog_order_then_sku(
    spark, tmp_path, as_on_a_cluster
):
    # (sku, product line, catalog order), listed in the expected report order.
    expected = [
        ("z", "ZETA", "-1"),
        ("junk", "ZETA", "N/D"),
        ("none", "ZETA", None),
        ("B", "ZETA", "2.9"),
        ("a", "ZETA", "2"),
        ("A", "ZETA", "10"),
        ("10", "ALFA", "1"),
        ("9", "ALFA", "1"),
        ("m", "MEDIO", "0"),
    ]
    rows = sorted([*expected, ("off", "alfa", "1")])
    tables = {
        "product_master": with_positions(
            *[product(sku, line=line) for sku, line, _ in rows]
        ),
        "general_catalog": with_positions(*[row[::2] for row in rows], ("A", "-5")),
        "report_lines": listing(
            "ZETA", "ESPECIALES", "EMPTY", " ALFA", "MEDIO", "ZETA"
        ),
    }
    input_dir = write_tables(tmp_path / "in", tables)
    expected_ranks = [
        (rank, sku, line) for rank, (sku, line, _) in enumerate(expected, 1)
    ]
    assert (
        collect_sorted_rows(sort_report(spark, input_dir), "place", "sku", "line")
        == expected_ranks
    )

    line_report(spark, input_dir, tmp_path)
    files = sorted(current_version(tmp_path / "line_report").glob("*/*.parquet"))
    written_skus = [
        sku for file in files for sku in pq.read_table(file)["Código"].to_pylist()
    ]
    assert written_skus == [sku for sku, *_ in expected]


def test_axes_sort_by_code_point_and_match_pivot_column_order(spark, tmp_path):
    padded = f"{NO_BREAK}SUR "
    names = [
        "ÑAÑA",
        "norte",
        padded,
        "SUR",
        "ZONA",
        "NORTE 2",
        "NORTE 10",
        "😀",
        "ｚ",
        " ",
    ]
    tables = {
        "stock_rows": report(
            MORNING, *[held("A", 1, name) for name in names], held(None, 1, "X")
        ),
        "stock_snapshots": history(A={10: 1, 9: 1, 2: None})
        + [(date(2023, 12, 31), 1, "A", 0)],
    }
    input_dir = write_tables(tmp_path / "in", tables)
    warehouses = ["NORTE 10", "NORTE 2", "SUR", "ZONA", "norte", "ÑAÑA", "ｚ", "😀"]
    axes = {
        "snapshot_date": ["2023-12-31", "2024-01-09", "2024-01-10"],
        "warehouse": warehouses,
    }
    assert collect_sorted_rows(
        sorted_axis(spark, input_dir), "axis", "place", "value"
    ) == [
        (axis, *entry)
        for axis, values in axes.items()
        for entry in enumerate(values, 1)
    ]

    prepare_stock(spark, input_dir, tmp_path)
    columns = pq.read_table(current_version(tmp_path / "prepared_stock")).column_names
    assert [
        name.removesuffix("_total") for name in columns if "_total" in name
    ] == warehouses


def test_deduplicates_cleaned_values_and_detects_spelling_variants(spark, tmp_path):
    lines = ["BAÑO", " BAÑO\t", "Baño", "BAN\N{COMBINING TILDE}O", " ", None]
    master_rows = [
        product(sku, line=line) for sku, line in zip(["007", *"BCDEF"], lines)
    ]
    warehouses = ["VES", " VES", "CD_LIMA", "CD LIMA", "", None]
    tables = {
        "general_catalog": listing("007", " 0 07 ", "7", None, " "),
        "special_catalog": listing("007", "b"),
        "product_master": with_positions(*master_rows, product("B", line="REPEAT")),
        "stock_rows": report(
            MORNING, *[held("A", 1, name) for name in warehouses], held("", 1, "X")
        ),
    }
    input_dir = write_tables(tmp_path, tables)
    assert collect_sorted_rows(distinct_values(spark, input_dir)) == [
        *[("line", line) for line in ("", lines[3], "BAÑO", "Baño")],
        *[("sku", sku) for sku in ("007", "7", "b")],
        *[("warehouse", name) for name in ("CD LIMA", "CD_LIMA", "VES")],
    ]
    assert collect_sorted_rows(spelling_variants(spark, input_dir)) == [
        ("line", lines[3], 1, "BAÑO", 2),
        ("line", "Baño", 1, "BAÑO", 2),
        ("sku", "7", 1, "007", 4),
        ("sku", "b", 1, "B", 1),
        ("warehouse", "CD_LIMA", 1, "CD LIMA", 1),
    ]


@pytest.fixture
def calendar_edges(tmp_path):
    report_times = [
        datetime(2023, 3, 1),
        datetime(2024, 1, 1, 0, 0, 1),
        datetime(2024, 3, 1, 23, 59, 59),
    ]
    skus_by_date = {
        date(2023, 12, 30): "AB",
        date(2024, 2, 23): "AB",
        date(2024, 2, 29): "AX",
    }
    tables = {
        "stock_rows": [
            row
            for report_time in report_times
            for row in report(report_time, held("A", 1))
        ],
        "product_master": products(*"AB"),
        "stock_snapshots": [
            (day, pos, sku, day.day)
            for day, skus in skus_by_date.items()
            for pos, sku in enumerate(skus)
        ],
    }
    return write_tables(tmp_path, tables)


def test_lookbacks_handle_month_year_and_leap_day_boundaries(spark, calendar_edges):
    assert collect_sorted_rows(
        lookback_dates(spark, calendar_edges), "date_1d", "date_7d"
    ) == [
        (date(2023, 2, 28), date(2023, 2, 22)),
        (date(2023, 12, 31), date(2023, 12, 25)),
        (date(2024, 2, 29), date(2024, 2, 23)),
    ]
    consolidated_df = consolidate_stock(spark, calendar_edges)
    assert collect_sorted_rows(consolidated_df, "sku", "stock_1d", "stock_7d") == [
        ("A", 29, 23),
        ("B", 0, 23),
    ]


def test_coverage_counts_only_known_products_and_reports_nearest_snapshot_date(
    spark, calendar_edges
):
    assert collect_sorted_rows(lookback_coverage(spark, calendar_edges)) == [
        (date(2023, 3, 1), "stock_1d", date(2023, 2, 28), None, 0),
        (date(2023, 3, 1), "stock_7d", date(2023, 2, 22), None, 0),
        (date(2024, 1, 1), "stock_1d", date(2023, 12, 31), date(2023, 12, 30), 0),
        (date(2024, 1, 1), "stock_7d", date(2023, 12, 25), None, 0),
        (date(2024, 3, 1), "stock_1d", date(2024, 2, 29), date(2024, 2, 29), 1),
        (date(2024, 3, 1), "stock_7d", date(2024, 2, 23), date(2024, 2, 23), 2),
    ]
