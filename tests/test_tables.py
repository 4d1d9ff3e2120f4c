"""Tests that writes to output tables are atomic."""

import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from stockloom.errors import StockloomError
from stockloom.folders import Folder
from stockloom.runtime import create_local_df, shared_folder
from stockloom.sinks.snapshots import RunState, SnapshotStore
from stockloom.sinks.tables import AppendedTable, UpsertTable, VersionedTable
from tests.comparison import collect_sorted_rows

STOCK = "sku string, ref_stock bigint"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "a table")


def build_partially_failing_df(spark):
    stock_expr = "if(id < 50, id, raise_error('disk full')) AS ref_stock"
    return spark.range(0, 100, 1, 4).selectExpr("string(id) AS sku", stock_expr)


def test_failed_replace_keeps_previous_version(spark, folder):
    table = VersionedTable(folder)
    assert collect_sorted_rows(table.read(STOCK)) == []
    table.replace(create_local_df(spark, [("A", 1)], STOCK))
    table.replace(table.read(STOCK).selectExpr("sku", "ref_stock + 1 AS ref_stock"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(build_partially_failing_df(spark))
    assert collect_sorted_rows(table.read(STOCK)) == [("A", 2)]


def test_replayed_batch_is_appended_once(spark, folder):
    table = AppendedTable(folder)
    for batch_id, sku in [(0, "A"), (1, "B"), (1, "B")]:
        table.append(create_local_df(spark, [(sku, batch_id)], STOCK), batch=batch_id)
    assert collect_sorted_rows(table.read(STOCK)) == [("A", 0), ("B", 1)]


def test_upserts_survive_compaction_and_expiry(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "fold_every", 3)
    table = UpsertTable(folder, STOCK, ["sku"])
    expected = {}
    for upsert_no in range(8):
        changes = {f"K{upsert_no % 5}": upsert_no, "always": -upsert_no}
        table.upsert(create_local_df(spark, list(changes.items()), STOCK))
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())

    shutil.copytree(
        folder.path,
        tmp_path / "expired",
        ignore=shutil.ignore_patterns("upsert=*[0-5]"),
    )
    vacuumed_table = UpsertTable(Folder(spark, tmp_path / "expired"), STOCK, ["sku"])
    vacuumed_table.upsert(create_local_df(spark, [("always", 1)], STOCK))
    assert collect_sorted_rows(vacuumed_table.read()) == sorted(
        (expected | {"always": 1}).items()
    )


def test_snapshot_is_saved_atomically_once_per_day(spark, folder):
    store = SnapshotStore(folder)
    report_ts = datetime(2024, 1, 8, 8)
    with pytest.raises(Exception, match="disk full"):
        store.save(build_partially_failing_df(spark), report_ts)
    assert store.save(create_local_df(spark, [], STOCK), report_ts) == (0, 0)
    assert store.days() == [] and collect_sorted_rows(store.read()) == []

    assert store.save(create_local_df(spark, [("A", 1)], STOCK), report_ts) == (1, 1)
    restocked_df = create_local_df(spark, [("A", 5), ("B", 5)], STOCK)
    assert store.save(restocked_df, report_ts.replace(hour=9)) == (1, 1)
    parquet_df = spark.read.parquet(folder.path)
    assert collect_sorted_rows(parquet_df, "snapshot_date", "sku", "stock") == [
        (date(2024, 1, 8), "A", 1)
    ]


def test_missing_or_corrupt_state_loads_as_empty(spark, folder):
    state = RunState(folder)
    assert collect_sorted_rows(state.load()) == []
    state.replace(create_local_df(spark, [("A", 1), ("B", 2)], STOCK))
    assert collect_sorted_rows(state.load()) == [("A", 1), ("B", 2)]
    # Simulate a corrupt part file.
    next(Path(state.table.current().path).glob("part-*")).write_bytes(b"not parquet")
    assert collect_sorted_rows(state.load()) == []


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StockloomError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=fake_sc, conf={}))


def test_ledger_read_starts_at_latest_compaction(spark, folder, monkeypatch):
    monkeypatch.setattr(AppendedTable, "fold_every", 3)
    table = AppendedTable(folder)
    empty_df = create_local_df(spark, [], STOCK)
    for i in range(7):
        table.append(
            empty_df, ledger=spark.range(1).selectExpr(f"{i} AS {'ab'[i % 2]}")
        )
    ledger_df = table.ledger("a int, b int")
    assert collect_sorted_rows(ledger_df.selectExpr("coalesce(a, b)")) == list(
        zip(range(7))
    )
    scanned_batches = {Path(file).parts[-4] for file in ledger_df.inputFiles()}
    assert scanned_batches == {"batch=000006", "batch=000007"}
