"""Tests for the daily job against hand-computed outputs for a sample shop."""

import json
from datetime import date, timedelta
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockloom import Inventory
from stockloom.errors import MissingInputError, OutputsFailedError
from stockloom.folders import Folder
from stockloom.functions.trend import TREND_LABELS
from stockloom.plans.daily import preparation, reports
from stockloom.plans.daily.run import OUTPUTS, daily_run
from stockloom.plans.daily.snapshots import snapshot_backfill
from stockloom.plans.history.versions import stock_change_history
from stockloom.plans.steps import shaping
from stockloom.sinks.snapshots import SnapshotStore
from tests.comparison import assert_matches_sql, current_version, collect_sorted_rows
from tests.samples import (
    MORNING,
    SHOP,
    SHOP_HISTORY,
    SHOP_STOCK,
    make_edge_case_tables,
    with_positions,
    report,
    snapshots,
    write_tables,
)

SHOP_TOTALS = [
    ("consolidated", 5, 17),
    ("line_report", 3, 17),
    ("nested_feed", 4, 17),
    ("search_feed", 4, 17),
    ("snapshot", 5, 17),
    ("trend_report", 3, 17),
    ("watchlist_report", 3, 8),
]


def shop(tmp_path: Path, name: str = "in", **overrides: list[tuple]) -> str:
    return write_tables(tmp_path / name, SHOP | overrides)


def published(output: Path, name: str) -> list[dict]:
    """Read the rows of an output's current version in file order, without Spark."""
    files = sorted(current_version(output / name).rglob("part-*"))
    if files[0].suffix == ".json":
        return [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def values(rows: list[dict], *columns: str) -> list[tuple]:
    return [tuple(row[column] for column in columns or row) for row in rows]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("shop")
    assert (
        collect_sorted_rows(daily_run(spark, shop(root), root / "out")) == SHOP_TOTALS
    )
    return root / "out"


def test_consolidated_table(output):
    rows = published(output, "consolidated")
    columns = [
        "sku",
        "line",
        "units_per_box",
        "sort_order",
        "price",
        "ref_stock",
        "stock_1d",
        "stock_7d",
    ]
    assert sorted(values(rows, *columns, "SUR_total", "VES_reserved")) == [
        ("007", "ESCRITURA", 1, 0, 1.0, -3, 0, 0, 0, 3),
        ("A1", "ESCRITURA", 12, 2, 2.5, 8, 10, 20, 5, 2),
        ("B2", "PELOTAS", 6, 1, 0.0, 12, 9, 1, 0, 0),
        ("C3", "PINTURA", 24, 0, 4.0, 0, 1, 2, 7, 0),
        ("D4", "ESCRITURA", 1, 0, 3.0, 0, 0, 0, 0, 0),
    ]
    assert not {"reason", "inactive", "in_general"} & set(rows[0])


def test_trend_compares_today_with_seventh_most_recent_date(output):
    rows = published(output, "trend_report")
    assert list(rows[0]) == [
        "codigo",
        "nombre",
        *[f"2024-01-0{n}" for n in range(1, 9)],
        "Tendencia",
    ]
    assert values(rows, "codigo", "2024-01-02", "2024-01-08", "Tendencia") == [
        ("007", 0, -3, TREND_LABELS.falling),
        ("A1", 5, 8, TREND_LABELS.rising),
        ("B2", 12, 12, TREND_LABELS.steady),
    ]


def test_line_report_is_partitioned_by_line_and_sorted_by_rank(output):
    partitions = sorted(
        path.name for path in current_version(output / "line_report").glob("*=*")
    )
    assert partitions == ["line_order=1", "line_order=2"]
    rows = published(output, "line_report")
    assert list(rows[0]) == [
        "line",
        "Orden",
        "Código",
        "EAN",
        "Nombre",
        "U. x Caja",
        "Stock VES",
    ]
    assert values(rows, "line", "Orden", "Código", "U. x Caja", "Stock VES") == [
        ("ESCRITURA", 1, "007", 1, -3),
        ("ESCRITURA", 2, "A1", 12, 8),
        ("PELOTAS", 1, "B2", 6, 12),
    ]


def test_watchlist_preserves_catalog_order_and_unknown_skus(output):
    rows = published(output, "watchlist_report")
    assert list(rows[0])[-4:] == [
        "motivo",
        "SUR_disponible",
        "VES_disponible",
        "Diferencia_Hoy_Ayer",
    ]
    assert values(rows) == [
        (1, "C3", "Témpera", 24, 1, 2, "promo", 6, 0, -1),
        (2, "A1", "Lápiz Azul azul", 12, 10, 20, "liquidación", 5, 8, -2),
        (3, "X0", None, 0, 0, 0, "nuevo", 0, 0, 0),
    ]


def test_search_and_nested_feed_contents(output):
    assert sorted(values(published(output, "search_feed"), "codigo", "keywords")) == [
        ("007", "007 borrador"),
        ("A1", "17750000000014 7750000000017 a1 azul lápiz"),
        ("B2", "b2 pelota roja"),
        ("D4", "d4 regla"),
    ]
    records_by_sku = {
        record["codigo"]: record for record in published(output, "nested_feed")
    }
    assert sorted(records_by_sku) == ["007", "A1", "B2", "C3"]
    assert records_by_sku["C3"] == {
        "codigo": "C3",
        "nombre": "Témpera",
        "linea": "PINTURA",
        "ean": "7750000000031",
        "ean_14": "",
        "precio": 4.0,
        "can_kg_um": 0.25,
        "u_por_caja": 24,
        "stock_referencial": 0,
        "almacenes": {
            "SUR": {"total": 7, "disponible": 6},
            "VES": {"total": 0, "disponible": 0},
        },
    }
    files = current_version(output / "nested_feed").glob("part-*")
    assert any("Témpera".encode() in file.read_bytes() for file in files)


def test_later_runs_preserve_first_snapshot_and_read_previous_run_stock(
    spark, tmp_path
):
    output = tmp_path / "out"
    morning_source = shop(tmp_path, "first", previous_stock=with_positions(("A1", 3)))
    noon_source = shop(
        tmp_path,
        "noon",
        stock_rows=report(MORNING.replace(hour=12), ("A1", "VES", "2", "0", "2")),
    )
    next_day_source = shop(
        tmp_path,
        "next",
        stock_rows=report(MORNING + timedelta(1), ("A1", "VES", "1", "0", "1")),
    )
    stock_per_run = []
    for source in (morning_source, noon_source, next_day_source):
        daily_run(spark, source, output)
        a1_rows = [
            row for row in published(output, "consolidated") if row["sku"] == "A1"
        ]
        stock_per_run += values(a1_rows, "ref_stock", "stock_prev_run", "stock_1d")
        assert ("A1", 8) in values(
            published(output, "trend_report"), "codigo", "2024-01-08"
        )
    assert stock_per_run == [(8, 3, 10), (2, 8, 10), (1, 2, 8)]


def test_run_recovers_from_crash_during_snapshot_write(spark, tmp_path, monkeypatch):
    def write_partial_and_exit(_store, df, staging_folder):
        df.filter("stock > 0").write.parquet(staging_folder.path)
        raise SystemExit

    source, output = shop(tmp_path), tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(SnapshotStore, "_write_day", write_partial_and_exit)
        daily_run(spark, source, output)
    assert list(output.glob("snapshots/_staging-*/part-*"))
    committed_df = spark.read.parquet(str(output / "snapshots"))
    assert committed_df.filter("snapshot_date = '2024-01-08'").isEmpty()
    assert collect_sorted_rows(daily_run(spark, source, output)) == SHOP_TOTALS


@pytest.mark.parametrize(
    ("blocked", "failed"),
    [
        ("line_report", {"line_report"}),
        ("snapshots", {"history", "snapshot", "trend_report"}),
    ],
)
def test_failed_output_does_not_block_independent_outputs(
    spark, tmp_path, blocked, failed
):
    output = tmp_path / "out"
    output.mkdir()
    (output / blocked).write_text("a file where a folder should be")
    with pytest.raises(OutputsFailedError) as exc_info:
        daily_run(spark, shop(tmp_path), output)
    assert set(exc_info.value.failures) == failed
    assert all(published(output, name) for name in set(OUTPUTS) - failed - {"snapshot"})


def test_missing_input_or_column_fails_before_writing(spark, tmp_path):
    tables = {name: Inventory(spark, shop(tmp_path)).table(name) for name in SHOP}
    tables_without_line = tables | {
        "product_master": tables["product_master"].drop("line")
    }
    del tables["special_catalog"]
    for inputs, error_pattern in (
        (tables_without_line, "line"),
        (tables, "special_catalog"),
    ):
        with pytest.raises(MissingInputError, match=error_pattern):
            daily_run(spark, Inventory(spark, inputs), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_writes_nothing_without_active_lines(spark, tmp_path):
    source = shop(tmp_path, report_lines=with_positions(("ESPECIALES",), (" ",)))
    assert collect_sorted_rows(daily_run(spark, source, tmp_path / "out")) == sorted(
        (n, 0, 0) for n in OUTPUTS
    )
    assert not (tmp_path / "out").exists()


def test_existing_snapshot_for_run_date_is_not_overwritten(spark, tmp_path):
    source = shop(
        tmp_path, stock_snapshots=snapshots(SHOP_HISTORY | {8: {"A1": 1, " A1": 4}})
    )
    assert_matches_sql(daily_run(spark, source, tmp_path / "out"), daily_run, source)
    trend_rows = values(
        published(tmp_path / "out", "trend_report"), "codigo", "2024-01-08"
    )
    assert trend_rows == [("A1", 2.5), ("B2", 0)]
    assert_matches_sql(
        reports.trend_report(spark, source), reports.trend_report, source
    )


def test_custom_run_date_and_reference_warehouse(spark, tmp_path):
    earlier_report = report(MORNING - timedelta(6), ("A1", "SUR", "4", "0", "4"))
    source = shop(tmp_path, stock_rows=SHOP["stock_rows"] + earlier_report)
    inventory = Inventory(
        spark, source, run_date=date(2024, 1, 2), reference_warehouse="SUR"
    )
    rows = collect_sorted_rows(
        reports.consolidate_stock(spark, inventory), "sku", "ref_stock", "stock_1d"
    )
    assert ("A1", 4, 20) in rows


def test_trend_is_labeled_no_history_with_only_six_dates(spark, tmp_path):
    history = {day: stock for day, stock in SHOP_HISTORY.items() if day > 2}
    trend_df = reports.trend_report(
        spark, shop(tmp_path, stock_snapshots=snapshots(history))
    )
    assert collect_sorted_rows(trend_df, "trend") == [(TREND_LABELS.no_history,)] * 3


def test_no_trend_is_written_without_history(spark, tmp_path):
    source = shop(tmp_path, general_catalog=with_positions(("UNKNOWN",)))
    assert reports.trend_report(spark, source, tmp_path / "out").isEmpty()
    assert not list(tmp_path.glob("out/trend_report/*"))


def test_warehouse_names_are_case_sensitive(spark, tmp_path):
    extra_rows = [("A1", name, "1", "0", "1") for name in ("ves", "AVES", "CD_LIMA")]
    source = shop(tmp_path, stock_rows=report(MORNING, *SHOP_STOCK, *extra_rows))
    for job in (
        preparation.prepare_stock,
        reports.consolidate_stock,
        reports.watchlist_report,
    ):
        assert_matches_sql(job(spark, source), job, source)


def test_warns_on_empty_lines_and_missing_reference_warehouse(spark, tmp_path, caplog):
    source = shop(tmp_path, stock_rows=report(MORNING, ("A1", "SUR", "1", "0", "1")))
    reports.line_report(spark, source)
    preparation.prepare_stock(spark, source)
    preparation.reference_warehouse_by_name(spark, source)
    for expected in (
        "'FORROS' has no listed products",
        "no warehouse VES",
        "no warehouse *VES*",
    ):
        assert expected in caplog.text

    caplog.clear()
    daily_run(spark, source)
    assert "no warehouse VES" in caplog.text


def test_warehouse_and_history_pivots(spark, tmp_path):
    inventory = Inventory(spark, shop(tmp_path))
    assert collect_sorted_rows(shaping.pivot_warehouses(spark, inventory))[:2] == [
        ("007", 0, 0, 0, 0, 3, -3),
        ("A1", 5, 0, 5, 10, 2, 8),
    ]
    selected_df = shaping.select_by_pattern(spark, inventory)
    assert selected_df.columns == ["sku", "SUR_available", "VES_available"]
    assert collect_sorted_rows(selected_df) == [
        ("007", 0, -3),
        ("A1", 5, 8),
        ("B2", 0, 12),
        ("C3", 6, 0),
        ("Z9", 0, 4),
    ]
    assert collect_sorted_rows(shaping.pivot_history(spark, inventory)) == [
        ("007", 0, 0, 0, 0, 0, 0, 0, -3),
        ("A1", 20, 5, 6, 6, 6, 6, 10, 8),
        ("B2", 1, 12, 0, 0, 0, 0, 9, 12),
    ]


def test_backfill_resumes_after_interruption(spark, tmp_path, monkeypatch):
    days = [MORNING + timedelta(n) for n in (-1, 0, 1, 2)]
    source = shop(
        tmp_path, stock_rows=[row for day in days for row in report(day, *SHOP_STOCK)]
    )
    original_move_to = Folder.move_to

    def exit_on_january_9(staging_folder, target):
        if target.path.endswith("2024-01-09"):
            raise SystemExit
        original_move_to(staging_folder, target)

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(Folder, "move_to", exit_on_january_9)
        snapshot_backfill(spark, source, tmp_path / "out")
    files_before = set(tmp_path.glob("out/snapshots/snapshot_date=*/part-*"))
    assert_matches_sql(
        snapshot_backfill(spark, source, tmp_path / "out"), snapshot_backfill, source
    )
    assert files_before < set(tmp_path.glob("out/snapshots/snapshot_date=*/part-*"))


def test_incremental_version_merge_matches_full_rebuild(spark, tmp_path):
    rows = make_edge_case_tables()["stock_rows"]
    for name, days in (
        ("early", range(11)),
        ("middle", range(11, 16)),
        ("late", [16]),
        ("again", [16]),
    ):
        batch_source = write_tables(
            tmp_path / name, {"stock_rows": [r for r in rows if r[2].day in days]}
        )
        merged_df = stock_change_history(spark, batch_source, tmp_path / "out")
    assert_matches_sql(
        merged_df,
        stock_change_history,
        write_tables(tmp_path / "all", {"stock_rows": rows}),
    )
    assert len(list(tmp_path.glob("out/stock_versions/batch=*"))) == 3


def test_sections_preserve_rank_order_across_files(
    spark, data_dir, tmp_path, as_on_a_cluster
):
    reports.line_report(spark, data_dir / "sf0.01", tmp_path)
    files = list(tmp_path.glob("line_report/version=*/*/part-*"))
    assert len(files) > len({file.parent for file in files})
    for _, section in groupby(
        published(tmp_path, "line_report"), lambda row: row["line"]
    ):
        ranks = [row["Orden"] for row in section]
        assert ranks == list(range(1, len(ranks) + 1))


def test_extra_columns_pass_through_to_consolidated_table(spark, tmp_path):
    tables = {name: Inventory(spark, shop(tmp_path)).table(name) for name in SHOP}
    extra_columns = {
        "product_master": [
            "'Sol' AS `brand.name`",
            "'master' AS note",
            "'9' AS units_per_box",
        ],
        "general_catalog": [
            "'shelf ' || pos AS place",
            "'catalog' AS note",
            "'stale' AS name",
        ],
    }
    tables |= {
        name: tables[name].selectExpr("*", *exprs)
        for name, exprs in extra_columns.items()
    }
    daily_run(spark, Inventory(spark, tables), tmp_path / "out")
    columns = ["sku", "name", "brand.name", "note", "place", "units_per_box"]
    rows = values(published(tmp_path / "out", "consolidated"), *columns)
    assert ("B2", "Pelota Roja", "Sol", "master", "shelf 3", 6) in rows
