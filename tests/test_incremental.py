"""Tests that streams and incremental merges read only new files and clean up scratch data."""

import os
import threading
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from stockloom import Inventory, runtime
from stockloom.folders import Folder
from stockloom.plans.daily.snapshots import snapshot_backfill
from stockloom.plans.history.versions import stock_change_history
from stockloom.runtime import (
    run_concurrently,
    materialize,
    materialize_as_table,
    scratch_scope,
)
from stockloom.sources.ledger import ReportLedger, load_reports
from stockloom.sources.tables import TableFiles
from stockloom.streaming.inbox import Inbox
from stockloom.streaming.reports import (
    stream_daily_snapshot,
    stream_snapshot_ledger,
    stream_watchlist_alerts,
)
from tests.comparison import collect_sorted_rows
from tests.samples import MORNING, report, write_table


def at(hours):
    return MORNING + timedelta(hours=hours)


def make_stock_report(hours, units, delay=0):
    """Build a stock report for two SKUs, timestamped `hours` after MORNING."""
    rows = [(sku, "VES", "9", "0", str(units)) for sku in "AB"]
    return report(at(hours), *rows, delay=timedelta(hours=delay))


class LandingFolder:
    """An input folder that simulates stock files arriving in sequence."""

    def __init__(self, folder):
        self.folder, self.files = folder, []
        for table in ("product_master", "special_catalog"):
            write_table(folder / f"{table}.parquet", table, [(1, "A"), (2, "B")])

    def land(self, **files):
        for name, rows in files.items():
            self.files.append(self.folder / "stock_rows.parquet" / name)
            write_table(self.files[-1], "stock_rows", rows)
            os.utime(self.files[-1], (len(self.files), len(self.files)))

    def spoil(self):
        """Corrupt every landed file so that reads fail, preserving its size and mtime."""
        for mtime, path in enumerate(self.files, 1):
            path.write_bytes(b"?" * path.stat().st_size)
            os.utime(path, (mtime, mtime))


@pytest.fixture
def landing(tmp_path):
    return LandingFolder(tmp_path / "in")


@pytest.fixture
def visits(monkeypatch):
    """Record each inbox listing and the file names opened by each read, in call order."""
    calls = []
    original_read = TableFiles.read
    original_listing = TableFiles.listing

    def spy_read(table_files, selected_files):
        df = original_read(table_files, selected_files)
        calls.append("".join(sorted(Path(file).name for file in df.inputFiles())))
        return df

    def spy_listing(table_files):
        calls.append("listing")
        return original_listing(table_files)

    monkeypatch.setattr(TableFiles, "read", spy_read)
    monkeypatch.setattr(TableFiles, "listing", spy_listing)
    return calls


@pytest.fixture
def working_files(spark, tmp_path, monkeypatch):
    """Return a function that lists directories holding scratch data for this application only."""
    runtime.shared_folder(spark)
    roots = tmp_path / "shared", urlparse(spark.sparkContext.getCheckpointDir()).path
    monkeypatch.setattr(
        runtime, "shared_folder", lambda session: Folder(session, roots[0])
    )
    return lambda: {
        folder for root in roots for folder, _, files in os.walk(root) if files
    }


@pytest.mark.parametrize(
    ("job", "opened"),
    [
        (stream_daily_snapshot, ["ab", "d", "e"]),
        (stream_watchlist_alerts, ["ab", "c", "d"]),
    ],
)
def test_backlog_is_listed_once_and_each_batch_reads_only_its_reports(
    spark, landing, visits, working_files, tmp_path, job, opened
):
    first_report = make_stock_report(0, 5)
    same_day_report = make_stock_report(4, 0)
    late_report = make_stock_report(24, 1, delay=40)
    landing.land(
        a=first_report[:1],
        b=first_report[1:],
        c=same_day_report,
        d=make_stock_report(48, 3),
        e=late_report,
    )
    scratch_before = working_files()
    job(spark, landing.folder, tmp_path / "out", Inbox(files_per_batch=1))
    assert visits == ["listing", "abcde", *opened]
    assert working_files() <= scratch_before


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (stream_daily_snapshot, ("report_ts", "stock"), [(at(0), 5), (at(24), 0)]),
        (snapshot_backfill, ("report_ts", "stock"), [(at(0), 5), (at(24), 0)]),
        (stream_watchlist_alerts, ("report_ts", "alert"), [(at(24), "sold_out")]),
        (stock_change_history, ("valid_to", "available"), [(None, 0), (at(24), 5)]),
    ],
)
def test_incremental_run_skips_processed_files(
    spark, landing, tmp_path, job, columns, expected
):
    landing.land(a=make_stock_report(0, 5), empty=[])
    job(spark, landing.folder, tmp_path / "out")
    landing.spoil()
    landing.land(b=make_stock_report(24, 0))
    for _ in range(2):
        result_df = job(spark, landing.folder, tmp_path / "out")
        assert collect_sorted_rows(result_df.filter("sku = 'A'"), *columns) == expected
        landing.spoil()


def test_ledger_retains_status_of_deleted_reports(spark, landing, tmp_path):
    landing.land(a=make_stock_report(4, 1), b=make_stock_report(0, 2, delay=6))
    stream_daily_snapshot(spark, landing.folder, tmp_path / "out")
    for path in landing.files:
        path.unlink()
    landing.land(
        c=make_stock_report(8, 3),
        again=make_stock_report(4, 1)[:1],
        d=make_stock_report(24, 4),
    )
    ledger_df = stream_snapshot_ledger(spark, landing.folder, tmp_path / "out")
    assert collect_sorted_rows(ledger_df.drop("snapshot_date")) == [
        (at(0), at(6), 2, at(4), "overtaken"),
        (at(4), at(4), 3, at(4), "saved"),
        (at(8), at(8), 2, at(4), "skipped"),
        (at(24), at(24), 2, at(24), "saved"),
    ]


def test_reports_are_batched_in_arrival_order_and_replay_is_idempotent(
    spark, landing, tmp_path
):
    landing.land(
        a=make_stock_report(2, 1), b=make_stock_report(1, 1), c=make_stock_report(3, 1)
    )
    table_files = TableFiles(
        Folder(spark, landing.folder / "stock_rows.parquet"), "stock_rows"
    )
    ledger = ReportLedger(Folder(spark, tmp_path / "ledger"), table_files)

    def take_batch(name, batch_id):
        new_files_df = (
            table_files.listing().filter(f"endswith(file, '/{name}')").select("file")
        )
        return [
            ts
            for (ts,) in collect_sorted_rows(
                ledger.take(new_files_df, batch_id).landings(), "report_ts"
            )
        ]

    assert take_batch("a", 0) == take_batch("a", 0) == [at(1), at(2)]
    assert (take_batch("b", 1), take_batch("c", 2)) == ([], [at(3)])


def test_overwritten_file_with_special_characters_in_name_is_reprocessed(
    spark, landing, tmp_path
):
    for hours in (0, 24):
        landing.land(**{"stock [1] {a,b} 100%25 ñ+?": make_stock_report(hours, hours)})
        versions_df = stock_change_history(spark, landing.folder, tmp_path / "out")
    assert collect_sorted_rows(versions_df.filter("sku = 'A'"), "valid_from") == [
        (at(0),),
        (at(24),),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
@pytest.mark.parametrize("job", [stream_daily_snapshot, snapshot_backfill])
def test_ledger_supports_partitioned_text_files(
    spark, landing, tmp_path, job, file_format
):
    landing.land(a=make_stock_report(0, 5), b=make_stock_report(24, 6))
    inventory = Inventory(spark, landing.folder)
    stock_df = inventory.table("stock_rows").selectExpr(
        "*", "to_date(report_ts) AS report_date"
    )
    for name, writer in [
        ("stock_rows", stock_df.write.partitionBy("report_date")),
        ("product_master", inventory.table("product_master").fillna("x").write),
    ]:
        writer.save(f"{tmp_path}/text/{name}.{file_format}", file_format, header=True)
    snapshots_df = job(
        spark, Inventory(spark, tmp_path / "text", file_format=file_format)
    )
    assert collect_sorted_rows(
        snapshots_df.filter("sku = 'B'"), "report_ts", "stock"
    ) == [(at(0), 5), (at(24), 6)]


def test_dataframe_input_is_partition_pruned_to_requested_report_dates(
    spark, landing, tmp_path
):
    landing.land(**{"report_date=2024-01-09/a": make_stock_report(24, 5)})
    landing.spoil()
    landing.land(**{"report_date=2024-01-08/b": make_stock_report(0, 6)})
    stock_df = spark.read.parquet(f"{landing.folder}/stock_rows.parquet")
    reports = load_reports(
        Inventory(spark, {"stock_rows": stock_df}), Folder(spark, tmp_path)
    )
    requested_df = spark.sql(f"SELECT timestamp_ntz'{MORNING}' AS report_ts")
    assert collect_sorted_rows(reports.open(requested_df), "sku", "available") == [
        ("A", "6"),
        ("B", "6"),
    ]


def test_scratch_scope_cleans_up_only_its_own_data(spark, working_files):
    df = spark.range(5)
    unscoped_dfs = [materialize(spark.range(5))]
    other_thread = threading.Thread(
        target=lambda: unscoped_dfs.append(materialize_as_table(df))
    )
    with pytest.raises(RuntimeError), scratch_scope():
        other_thread.start()
        other_thread.join()
        scratch_before = working_files()
        run_concurrently(
            spark,
            lambda: materialize(df),
            lambda: materialize_as_table(unscoped_dfs[0]),
        )
        assert working_files() - scratch_before
        raise RuntimeError("stopped on purpose")
    assert working_files() <= scratch_before
    assert [unscoped_df.count() for unscoped_df in unscoped_dfs] == [5, 5]
