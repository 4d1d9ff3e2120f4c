"""Small edge-case tests for each job, with manually calculated expected results.

All data is synthetic. Each case provides only the input tables its job requires.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import accumulate

import pytest

from stockloom.jobs import all_jobs
from tests.comparison import assert_same_rows, current_version
from tests.samples import (
    NO_BREAK,
    SHOP,
    held,
    history,
    jan,
    listing,
    with_positions,
    product,
    products,
    report,
    make_site_tables,
    write_table,
)

T1, T2, T3 = (datetime(2024, 1, 8, hour) for hour in (8, 12, 17))
T4 = datetime(2024, 1, 9, 8)
CASES: dict[str, tuple[list[tuple], dict]] = {}
JOB_OPTIONS = {"snapshot_on_date": {"day": date(2024, 1, 9)}}


def register_case(job: str, gives: list[tuple], **tables: list[tuple]) -> None:
    CASES[job] = gives, tables


def duplicate_first_two_rows(rows: list[tuple]) -> list[tuple]:
    return rows + rows[:2]


# Late-arriving data: the morning report arrives after the noon report.
SUPERSEDED_REPORT_ROWS = [
    *report(T1 - timedelta(days=1), held("A", 77)),
    *report(T1, held("A", 9), held("B", 2), delay=timedelta(hours=9)),
    *report(T2, held("A", 6), held("X", 1)),
]

register_case(
    "abc_classes",
    stock_rows=report(
        T1,
        *map(held, "ABCDEF", [50, 15, 1, 2, 5, 9]),
        held("A", 30, "SUR"),
        held("E", -5, "SUR"),
    ),
    product_master=with_positions(
        *[
            product(c, price=p)
            for c, p in zip("ABCDEF", ["1", "1", "2.5", "1.25", "1", "0.004"])
        ]
    ),
    gives=[
        ("A", 8000, 1, 0.0, "A"),
        ("B", 1500, 2, 0.8, "B"),
        ("C", 250, 3, 0.95, "C"),
        ("D", 250, 4, 0.975, "C"),
    ],
)
register_case(
    "active_lines",
    report_lines=listing(" B ", "ESPECIALES", None, "A", "B", "a"),
    product_master=with_positions(
        ("P", "n", "A"), ("Q", "n", " A"), ("P", "n", "B"), ("R", "n", "B")
    ),
    general_catalog=listing("Q", "Q", "X"),
    gives=[("B", 1, 1, 0), ("A", 2, 2, 1), ("a", 3, 0, 0)],
)
register_case(
    "approx_heavy_codes",
    stock_rows=report(
        T1,
        *[held("HOT", 1, None)] * 300,
        *[held("EDGE", 1)] * 10,
        *[held("RARE", 1)] * 4,
        *[held(f"P{n}", 1) for n in range(686)],
        *[held(None, 1)] * 50,
    ),
    gives=[("HOT", 300, 1000), ("EDGE", 10, 1000)],
)
register_case(
    "availability_mismatch",
    stock_rows=report(
        T1,
        ("A", "VES", "10", "2", "8"),
        ("A", "VES", "10", "2", "-9"),
        ("B", "VES", "10.9", "2.9", "5"),
        ("C", "VES", "1", "4", "-1"),
        ("D", "VES", "junk", "0", "-5"),
        ("E", "SUR", "1", None, "1"),
    ),
    gives=[(T1, "VES", 4, 3, 2, 5, 2), (T1, "SUR", 1, 0, 0, 0, 0)],
)
register_case(
    "barcode_identity_groups",
    stock_rows=report(T1, held("A", 5), held("B", -2)),
    product_master=with_positions(
        product("C", ean="1" * 13 + ".0"),
        product("B", ean="1" * 13, ean_14="2" * 14),
        product("A", ean="2" * 14),
        *[product(sku, ean="0" * 13, ean_14="3" * 12) for sku in "DE"],
    ),
    gives=[*[(sku, "A", 3, 3) for sku in "ABC"], ("D", "D", 1, 0), ("E", "E", 1, 0)],
)
register_case(
    "catalog_conflicts",
    general_catalog=with_positions(
        ("B", None, "junk"), ("A", None, "12"), ("A", None, "6")
    ),
    special_catalog=with_positions(
        ("A", None, "24.9"), ("B", None, "1.5"), ("C", None, "5"), ("C",)
    ),
    gives=[("A", 2, 1, [6, 12, 24], 12), ("C", 0, 2, [1, 5], 5)],
)
register_case(
    "combine_catalogs",
    general_catalog=with_positions(
        ("A 1", "2.9", "junk"), (" ", "1", "1"), ("A1", None, "0")
    ),
    special_catalog=with_positions(
        ("A1", "-3", "-1", None), ("b", None, None, " why ")
    ),
    gives=[
        ("general", 1, "A1", 2, 1, ""),
        ("general", 3, "A1", 0, 0, ""),
        ("special", 1, "A1", -3, -1, ""),
        ("special", 2, "b", 0, 1, " why "),
    ],
)
register_case(
    "conflicting_readings",
    stock_rows=duplicate_first_two_rows(
        report(T1, *map(held, "AAABB", ["junk", 7, -2, 3, 3.9]))
    ),
    gives=[(T1, "A", "VES", 3, 0, -2, 7, 5)],
)
register_case(
    "days_of_cover",
    stock_snapshots=history(
        A={1: 10, 3: 4, 4: 20, 11: 16}, B={1: 1, 11: 5}, C={9: 3, 11: -1}, D={1: 5}
    ),
    gives=[("A", 16, 10, 10, 16.0), ("B", 5, 0, 10, None), ("C", -1, 4, 2, 0.0)],
)
register_case(
    "dead_stock",
    product_master=with_positions(product("A", price="2.5"), *map(product, "BCD")),
    stock_snapshots=history(
        A={1: 9, 3: 5, 20: 8, 31: 8},
        B={1: 9, 4: 5, 31: 5},
        C={2: 1, 31: 4},
        D={1: 0, 31: 0},
        X={1: 1, 31: 1},
    ),
    gives=[("A", 8, jan(3), 28, 20.0), ("C", 4, jan(2), 29, 0.0)],
)
register_case(
    "feed_schema_violations",
    product_master=with_positions(
        ("A", None, "L"),
        product("A"),
        ("B",),
        ("C", None, "OFF"),
        ("D", "", " "),
        ("E", None, "L"),
    ),
    general_catalog=listing("A", "C"),
    special_catalog=listing("B"),
    report_lines=listing("L"),
    gives=[
        ("A", "name", True),
        ("B", "name", True),
        ("B", "line", True),
        ("C", "name", False),
        ("E", "name", False),
    ],
)
register_case(
    "filter_line",
    product_master=with_positions(
        ("A", "n", " L"), ("B", "n", "l"), ("C", "n", "K"), ("B", "n", "L")
    ),
    report_lines=listing("ESPECIALES", "L", "K"),
    gives=[("A", "n", "L")],
)
register_case(
    "flagged_products_in_stock",
    stock_rows=report(
        T1, held("A", 5), held("A", -2, "SUR"), held("C", 0), held("D", 5)
    ),
    product_master=with_positions(
        product("A", price="2", flags=[" 1 "]),
        product("B", flags=["0", "1"]),
        product("C", flags=["1"]),
        product("D", flags=["1.0"]),
    ),
    general_catalog=[],
    special_catalog=listing("B"),
    gives=[("A", True, False, False, 3, 6.0), ("B", False, True, True, 0, 0.0)],
)
register_case(
    "intraday_drift",
    stock_rows=[
        *report(T1, *map(held, "ABC", [5, 3, 1])),
        *report(T2, held("A", 99)),
        *report(T3, *map(held, "ACD", [2, 1, 4]), held("E", 0, "SUR")),
        *report(T4, held("A", 7)),
    ],
    gives=[(jan(8), "VES", 4, 3, 4, 6), (jan(8), "SUR", 1, 0, 0, 0)],
)
register_case(
    "keyword_index",
    product_master=with_positions(
        product("A", f"Olla olla, olla{NO_BREAK}ROJA", ean="77.0"),
        product("B", "roja"),
        product("C", None),
        product("D", "roja", "OFF"),
    ),
    report_lines=listing("L"),
    gives=[
        *[(keyword, "A", 1) for keyword in ("olla", "olla,", "a", "77")],
        *[("roja", "A", 2), ("roja", "B", 2), ("b", "B", 1), ("c", "C", 1)],
    ],
)
register_case(
    "keyword_search",
    stock_rows=report(T1, *map(held, "ABCF", [1, 9, 9, 10])),
    product_master=with_positions(
        *map(
            product,
            "ABCDEF",
            ["Olla de acero", "olla", "OLLA", "ollas sarten", "Sartén", "olla"],
        ),
        *[product(f"L{n:02d}", "linterna") for n in range(1, 22)],
    ),
    report_lines=listing("L"),
    gives=[
        ("olla acero", 1, "A", 2, 1),
        ("olla acero", 2, "F", 1, 10),
        ("olla acero", 3, "B", 1, 9),
        ("olla acero", 4, "C", 1, 9),
        ("SARTÉN rojo grande", 1, "E", 1, 0),
        *[("linterna", n, f"L{n:02d}", 1, 0) for n in range(1, 21)],
    ],
)
register_case(
    "line_in_stock_rate",
    product_master=products(*"ABC"),
    general_catalog=listing("A", "B", "B"),
    report_lines=listing("L"),
    stock_snapshots=history(A={1: 1, 7: 0, 8: 2}, B={1: 5, 8: -1}, C={7: 9}),
    gives=[
        ("L", jan(1), 2, 2, 1.0, 1.0),
        ("L", jan(7), 1, 0, 0.0, 2 / 3),
        ("L", jan(8), 2, 1, 0.5, 1 / 3),
    ],
)
register_case(
    "lookback_history",
    stock_snapshots=history(A={1: 5, 2: -1, 6: 9, 8: 3}),
    gives=[
        (jan(1), "A", 5, 0, 0, 5),
        (jan(2), "A", -1, 5, 0, -6),
        (jan(6), "A", 9, 0, 0, 9),
        (jan(8), "A", 3, 0, 5, 3),
    ],
)
register_case(
    "master_duplicate_codes",
    product_master=with_positions(
        product("A", line=" L", ean="7.0", price="junk"),
        product("B", None, price="1"),
        product(" A", ean="7", ean_14="", price="0"),
        product("B", "", price="2"),
        product("C"),
    ),
    gives=[("A", 2, 1, []), ("B", 2, 2, ["name", "price"])],
)
register_case(
    "nested_feed_publish_gate",
    stock_rows=report(T1, *map(held, "ABC", [5, -1, 9])),
    product_master=with_positions(
        product("A"), product("B", ""), product("C", line=None)
    ),
    general_catalog=listing("A", "X"),
    special_catalog=listing("A", "B"),
    gives=[(1, 2, 0, True, 2, 4), (2, 3, 1, False, 2, 4)],
)
register_case(
    "prepare_master",
    product_master=with_positions(
        ("0 07", " n ", f"{NO_BREAK}L\t", "12.05", " 01 2.0", "12,50", "1e-1", "1"),
        product(" "),
        ("007",),
    ),
    gives=[
        (1, "007", " n ", "L", "12.05", "012", 0.0, 0.1),
        (3, "007", None, None, "", "", 0.0, 0.0),
    ],
)
register_case(
    "previous_stock_import",
    site_json_files=make_site_tables(
        {
            1: {
                "previous_stock.json": '{"A": 1, " A": 3.9, "B": "7", "C": 2, "C ": null}'
            },
            2: {"previous_stock.json": '{"A": 1'},
            3: {"previous_stock (1).json": '{"A": 1}'},
        }
    )["site_json_files"],
    gives=[(1, "A", 3), (1, "B", 7)],
)
register_case(
    "report_column_widths",
    stock_rows=report(T1, held("LONG-CODE-Ñ", -1234567890)),
    product_master=with_positions(
        product("LONG-CODE-Ñ", "n" * 99, ean="1" * 13), product("U" * 30)
    ),
    general_catalog=listing("LONG-CODE-Ñ"),
    report_lines=listing("L", "EMPTY"),
    gives=[
        *[("L", "Orden", 7), ("L", "Código", 13), ("L", "EAN", 15)],
        *[("L", "Nombre", 50), ("L", "U. x Caja", 11), ("L", "Stock VES", 13)],
    ],
)
register_case(
    "report_quality_profile",
    stock_rows=duplicate_first_two_rows(
        report(
            T1,
            *map(held, ["A", "A", None, "B"], [1, "x", 1, "x"]),
            delay=timedelta(hours=9),
        )
        + report(T2, held("A", 1), delay=timedelta())
    ),
    gives=[(T1, T3, 6, 4, 1, 2, 1, None, True), (T2, T2, 1, 1, 0, 1, 0, -1, False)],
)
register_case(
    "run_state_carry_over",
    stock_rows=SUPERSEDED_REPORT_ROWS,
    product_master=products("A", "B"),
    previous_stock=with_positions(("A", None), ("A", 4)),
    gives=[
        (T2, "A", 6, 4, 2),
        (T2, "B", 0, 0, 0),
        (T1, "A", 9, 6, 3),
        (T1, "B", 2, 0, 2),
    ],
)
register_case(
    "same_day_rerun",
    stock_rows=SUPERSEDED_REPORT_ROWS,
    product_master=products("A", "B"),
    gives=[("A", jan(8), 6, 9), ("B", jan(8), 0, 2)],
)
register_case(
    "snapshot_calendar",
    stock_snapshots=history(A={1: 5, 2: 1, 9: 2}, B={1: -1, 3: None}),
    gives=[
        (jan(1), 2, 4, 1, False, False),
        (jan(2), 1, 1, 2, True, False),
        *[(jan(day), 0, 0, None, day == 3, day == 8) for day in range(3, 9)],
        (jan(9), 1, 2, 3, False, True),
    ],
)
register_case(
    "snapshot_on_date",
    stock_snapshots=history(A={1: 1, 2: -4, 7: 5, 9: 6}),
    gives=[(7, "A", jan(2), -4)],
)
register_case(
    "snapshot_reconciliation",
    stock_rows=SUPERSEDED_REPORT_ROWS,
    product_master=products(*"ABC"),
    stock_snapshots=history(A={6: 1, 8: 6}, B={8: 2}, X={8: 1}),
    gives=[
        (jan(8), "B", T2, 2, 0, "differs"),
        (jan(8), "C", T2, None, 0, "missing"),
        (jan(8), "X", T2, 1, None, "no_product"),
    ],
)
register_case(
    "stage_counts",
    **SHOP,
    previous_stock=with_positions(("B", None), ("A", 1), (" A", 2), (" ", 3)),
    gives=[
        *[("stock", 9, 5), ("master", 6, 6), ("general", 3, 3), ("special", 3, 3)],
        *[
            ("catalog", 6, 5),
            ("lines", 4, 3),
            ("snapshots", 12, 12),
            ("previous", 4, 1),
        ],
    ],
)
register_case(
    "stock_as_of_every_day",
    stock_snapshots=history(A={1: 5, 4: 2}, B={6: 1}),
    gives=[
        *[("A", jan(1 + age), 5, jan(1), age) for age in range(3)],
        ("A", jan(4), 2, jan(4), 0),
        ("B", jan(6), 1, jan(6), 0),
    ],
)
register_case(
    "stock_readings",
    stock_rows=duplicate_first_two_rows(
        report(
            T1,
            ("A", "VES", "NaN", "12.9", "-3.7"),
            held("A ", 9, " VES"),
            held("A", 1, "ves"),
        )
        + report(T4, held("A", 2))
    ),
    gives=[
        (T1, "A", "VES", 1, 0, 12, -3, 2),
        (T1, "A", "ves", 3, 1, 0, 1, 1),
        (T4, "A", "VES", 1, 2, 0, 2, 1),
    ],
)
register_case(
    "stock_row_quarantine",
    stock_rows=duplicate_first_two_rows(
        report(
            T1,
            held("A", 1),
            (" A", "VES ", "x", "0", "1"),
            *[(None, " ", "1", "1,2")] * 2,
        )
    ),
    gives=[
        (T1, 2, " A", "VES ", "x", "0", "1", ["repeat", "junk_total"]),
        *[
            (T1, pos, None, " ", "1", "1,2", None)
            + (["no_code", "no_warehouse", "junk_reserved", "junk_available"],)
            for pos in (3, 4)
        ],
    ],
)
register_case(
    "stock_trend_slopes",
    stock_snapshots=history(
        A={day: 100 - 2 * day for day in (1, 2, 3, 5, 8, 9, 20)},
        B=dict.fromkeys(range(1, 8), 4),
        C={day: day for day in range(1, 7)},
        D={day: int(day == 4) for day in range(1, 8)},
    ),
    gives=[("A", 7, -2.0, 1.0), ("B", 7, 0.0, None), ("D", 7, 0.0, 0.0)],
)
register_case(
    "stock_valuation_rollup",
    stock_rows=report(T1, *map(held, "ABCX", [3, 2, -1, 8]), held("A", 1, "SUR")),
    product_master=with_positions(
        product("A", price="2", kg=".5"),
        product("B", line=None, price="x", kg="1"),
        product("C"),
    ),
    gives=[
        ("line_warehouse", "L", "VES", 1, 3, 6.0, 1.5),
        ("line_warehouse", "L", "SUR", 1, 1, 2.0, 0.5),
        ("line_warehouse", "", "VES", 1, 2, 0.0, 2.0),
        ("line", "L", "*", 1, 4, 8.0, 2.0),
        ("line", "", "*", 1, 2, 0.0, 2.0),
        ("warehouse", "*", "VES", 2, 5, 6.0, 3.5),
        ("warehouse", "*", "SUR", 1, 1, 2.0, 0.5),
        ("all", "*", "*", 2, 6, 8.0, 4.0),
    ],
)
register_case(
    "stockout_spells",
    stock_snapshots=history(A={1: 0, 2: -1, 5: 0, 7: 3, 8: 0}),
    gives=[("A", jan(1), jan(5), 3, 5, jan(7)), ("A", jan(8), jan(8), 1, 1, None)],
)
register_case(
    "top_movers_per_line",
    stock_rows=report(
        T1, *[held(f"P{n}", max(20 - n, 10)) for n in range(1, 12)], held("S", 4)
    ),
    product_master=products(*[f"P{n}" for n in range(1, 12)], "D", "S", "O"),
    report_lines=listing("L"),
    stock_snapshots=history(D={7: 3}, S={7: 4}, O={6: 50}),
    gives=[
        *[("L", "up", n, f"P{n}", 20 - n, 0, 20 - n) for n in range(1, 11)],
        ("L", "down", 1, "D", 0, 3, -3),
    ],
)
register_case(
    "transfer_candidates",
    stock_rows=report(
        T1,
        *map(held, "AAAA", [-1, 14, 14, -5], ["VES", "SUR", "NORTE", "ESTE"]),
        *map(held, "BCCX", [3, 1, 9, 9], ["SUR", "VES", "SUR", "SUR"]),
    ),
    product_master=products(*"ABC"),
    general_catalog=with_positions(("A", None, "4")),
    special_catalog=with_positions(("A", None, "7"), ("B", None, "0")),
    gives=[("A", -1, "NORTE", 14, 4, 3, 2, 28), ("B", 0, "SUR", 3, 1, 3, 0, 3)],
)
register_case(
    "trend_history_by_line",
    product_master=products(*"ABU"),
    general_catalog=listing(*"ABX"),
    stock_snapshots=history(
        A=dict.fromkeys([1, 2, 3, 4, 5, 6, 10], 5) | {11: 6},
        B={1: 3},
        X={11: 1},
        U={7: 1},
    ),
    gives=[
        (jan(10), "L", jan(1), 0, 1, 1),
        (jan(11), "L", jan(2), 1, 0, 1),
        (jan(11), "", jan(2), 1, 0, 0),
    ],
)
register_case(
    "unknown_codes",
    stock_rows=report(T1, held("OLD", 3))
    + report(
        T2,
        held("007", 5),
        held("007", -7, "SUR"),
        held("7", 1),
        held("NOWHERE", 1, " "),
    ),
    product_master=products("7"),
    general_catalog=listing("007"),
    special_catalog=listing("S"),
    stock_snapshots=history(H={1: 0}, N={1: None}),
    gives=[
        ("007", True, True, False, False, -2),
        ("OLD", True, False, False, False, 0),
        ("S", False, False, True, False, 0),
        ("H", False, False, False, True, 0),
    ],
)
register_case(
    "unusual_stock_drops",
    stock_snapshots=history(
        A=dict(enumerate(accumulate([99, -1, -1, -1, -1, -3, -3, -9, -10]), 1))
        | {11: 0},
        B=dict(enumerate(accumulate([99, -1, -1, -1, -1, -1, 0, -50]), 1)),
    ),
    gives=[("A", jan(9), 10, 2.0)],
)
register_case(
    "warehouse_axis",
    stock_rows=report(
        T1, *map(held, ["A", "A", "B", None], "1111", ["ves", "VES", " VES", "NO"])
    )
    + report(T2, held("A", 1), held("A", 1, "Ñ")),
    gives=[("VES", 1, T1, T2, 2, 2), ("ves", 2, T1, T1, 1, 1), ("Ñ", 3, T2, T2, 1, 1)],
)
register_case(
    "watchlist_replay",
    stock_rows=report(T1, held("A", 5)) + report(T4, held("B", 2), held("X", 1)),
    product_master=products(*"ABC"),
    special_catalog=listing(*"AABX"),
    stock_snapshots=history(A={7: 0}, B={6: 4, 8: 3}),
    gives=[
        (T1, "A", 5, 0, True, 5),
        (T1, "B", 0, 0, False, 0),
        (T4, "A", 0, 0, False, 0),
        (T4, "B", 2, 3, True, -1),
    ],
)
register_case(
    "weekly_stock_summary",
    stock_snapshots=history(A={2: 4, 5: -2, 7: 1, 8: 9}),
    gives=[("A", jan(1), 3, 4, 1, -2, 4, 1.0), ("A", jan(8), 1, 9, 9, 9, 9, 9.0)],
)


def run(spark, job_name, input_dir, **options):
    for table, rows in CASES[job_name][1].items():
        write_table(input_dir / f"{table}.parquet", table, rows)
    return all_jobs()[job_name](
        spark, str(input_dir), **JOB_OPTIONS.get(job_name, {}), **options
    )


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda n: run(spark, n, base_dir / n).collect(), name)
            for name in CASES
        }


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(outcomes, name):
    assert_same_rows(outcomes[name].result(), CASES[name][0])


@pytest.mark.parametrize(
    ("name", "table", "part", "rows"),
    [
        ("keyword_index", "keyword_index", "", slice(None)),
        ("stock_row_quarantine", "quarantine", "", slice(None)),
        ("stock_readings", "stock_readings", "report_date=2024-01-08", slice(2)),
    ],
)
def test_output_table_contains_expected_rows(spark, tmp_path, name, table, part, rows):
    run(spark, name, tmp_path, output_dir=tmp_path / "out")
    output_df = spark.read.parquet(
        str(current_version(tmp_path / "out" / table) / part)
    )
    assert_same_rows(output_df.collect(), CASES[name][0][rows])
