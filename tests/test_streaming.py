"""Tests that streaming results match batch results across micro-batch splits and restarts."""

import os
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from stockloom.streaming.inbox import Inbox
from stockloom.streaming.reports import stream_daily_snapshot, stream_watchlist_alerts
from stockloom.streaming.rows import stream_current_stock, stream_warehouse_totals
from stockloom.streaming.workbooks import stream_workbook_ingest
from tests import by_hand
from tests.comparison import assert_matches_sql, assert_same_rows, collect_sorted_rows
from tests.samples import (
    MORNING,
    make_edge_case_tables,
    report,
    write_table,
    write_tables,
)
from tests.stops import stopping_after

TABLES = make_edge_case_tables()


def whole_reports():
    """Split the stock rows into files of one to three complete reports, in arrival order."""
    arrivals = sorted(
        {
            (arrival_ts, report_ts)
            for report_ts, _, arrival_ts, *_ in TABLES["stock_rows"]
        }
    )
    files = [arrivals[:2], arrivals[2:3], arrivals[3:6], arrivals[6:8], arrivals[8:]]
    return [
        [row for row in TABLES["stock_rows"] if (row[2], row[0]) in file]
        for file in files
    ]


def scattered_rows():
    """Split the stock rows randomly into files, including one duplicate and one empty file."""
    rows = random.Random(5).sample(TABLES["stock_rows"], len(TABLES["stock_rows"]))
    return [rows[::3], rows[1::3], [], rows[2::3], rows[::3]]


def run_with_restart(spark, job, table, files, commits, tmp_path, monkeypatch):
    source = write_tables(tmp_path / "in", TABLES)
    inbox = Inbox(str(tmp_path / "inbox"), files_per_batch=1)

    def write_inbox_file(file_no):
        path = tmp_path / "inbox" / f"{file_no}.parquet"
        write_table(path, table, files[file_no])
        os.utime(path, (file_no + 1, file_no + 1))

    for file_no in range(len(files) - 1):
        write_inbox_file(file_no)
    with stopping_after(monkeypatch, commits):
        job(spark, source, tmp_path / "out", inbox)
    write_inbox_file(len(files) - 1)
    return job(spark, source, tmp_path / "out", inbox), source


@pytest.mark.parametrize(
    ("job", "files", "commits"),
    [
        (stream_daily_snapshot, whole_reports, 1),
        (stream_watchlist_alerts, whole_reports, 3),
        (stream_watchlist_alerts, whole_reports, 4),
        (stream_current_stock, scattered_rows, 2),
        (stream_warehouse_totals, scattered_rows, 3),
    ],
)
def test_stock_streams_resume(spark, job, files, commits, tmp_path, monkeypatch):
    result_df, source = run_with_restart(
        spark, job, "stock_rows", files(), commits, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, job, source)


def test_workbooks_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    workbooks = TABLES["site_workbooks"]
    files = [workbooks[:10] + workbooks[:2], workbooks[5:25], workbooks[25:]]
    ledger_df, source = run_with_restart(
        spark, stream_workbook_ingest, "site_workbooks", files, 1, tmp_path, monkeypatch
    )
    expected = list(by_hand.Sites(source).stream_workbook_ingest())
    assert_same_rows(ledger_df.collect(), expected)
    readings_df = spark.read.parquet(str(tmp_path / "out" / "site_readings"))
    assert readings_df.count() == sum(count for *_, count, _ in expected)


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = write_tables(tmp_path / "in", TABLES)
    inbox = Inbox(str(tmp_path / "inbox"))
    for part, mtime in enumerate([1_700_000_000, 1_000_000_000]):
        path = tmp_path / "inbox" / f"{part}.parquet"
        write_table(path, "stock_rows", TABLES["stock_rows"][part::2])
        os.utime(path, (mtime, mtime))
        result_df = stream_current_stock(spark, source, tmp_path / "out", inbox)
    assert_matches_sql(result_df, stream_current_stock, source)


def test_reads_reports_from_multi_file_folders(spark, tmp_path):
    source = write_tables(tmp_path / "in", TABLES)
    inbox = Inbox(f"{tmp_path}/inbox/*")
    for folder_no, rows in enumerate(whole_reports()):
        for part in range(2):
            write_table(
                tmp_path / f"inbox/{folder_no}/{part}.parquet",
                "stock_rows",
                rows[part::2],
            )
    result_df = stream_daily_snapshot(spark, source, inbox=inbox)
    assert_matches_sql(result_df, stream_daily_snapshot, source)


@pytest.mark.parametrize("job", [stream_daily_snapshot, stream_watchlist_alerts])
def test_report_split_across_micro_batches_is_fully_processed(spark, tmp_path, job):
    source = write_tables(tmp_path / "in", TABLES)
    partial_reports = [rows[part::2] for rows in whole_reports() for part in range(2)]
    for file_no, rows in enumerate(partial_reports, 1):
        path = tmp_path / f"inbox/{file_no}.parquet"
        write_table(path, "stock_rows", rows)
        os.utime(path, (file_no, file_no))
    result_df = job(spark, source, inbox=Inbox(f"{tmp_path}/inbox", files_per_batch=3))
    assert_matches_sql(result_df, job, source)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            stream_daily_snapshot,
            "product_master",
            [(0, "A"), (1, "A"), (1, "B"), (2, "A"), (2, "B")],
        ),
        (stream_watchlist_alerts, "special_catalog", [(2, "A"), (2, "B")]),
    ],
)
def test_running_stream_picks_up_new_products(
    spark, tmp_path, monkeypatch, job, table, expected
):
    def write_inputs(file_no, days, sku):
        write_table(
            tmp_path / f"{table}.parquet/{file_no}.parquet", table, [(file_no, sku)]
        )
        stock_by_day = {
            day: [(code, "VES", "9", "0", str(2 - day)) for code in "AB"]
            for day in days
        }
        rows = [
            row
            for day in days
            for row in report(MORNING + timedelta(day), *stock_by_day[day])
        ]
        write_table(tmp_path / "stock_rows.parquet/_landing", "stock_rows", rows)
        (tmp_path / "stock_rows.parquet/_landing").rename(
            tmp_path / f"stock_rows.parquet/{file_no}"
        )

    original_drain = Inbox.drain

    def drain_two_batches(*args):
        def process_batch(batch_df, batch_id):
            args[-1](batch_df, batch_id)
            if batch_id:
                raise RuntimeError("stopped on purpose")
            write_inputs(2, [1, 2], "B")

        original_drain(*args[:-1], process_batch)

    write_inputs(1, [0], "A")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="purpose"
    ):
        patch.setattr(Inbox, "drain", drain_two_batches)
        job(spark, tmp_path, tmp_path / "out", Inbox(interval="100 milliseconds"))
    actual = collect_sorted_rows(
        job(spark, tmp_path, tmp_path / "out"), "report_ts", "sku"
    )
    assert actual == [(MORNING + timedelta(day), sku) for day, sku in expected]


def test_micro_batch_reads_only_affected_date_partitions(spark, tmp_path):
    for day in range(2):
        rows = report(MORNING + timedelta(day), ("A", "VES", "1", "0", "1"))
        write_table(tmp_path / f"stock_rows.parquet/{day}.parquet", "stock_rows", rows)
        totals_df = stream_warehouse_totals(spark, tmp_path, tmp_path / "out")
        # Add a conflicting directory that would break partition discovery over the whole log.
        conflicting_path = (
            tmp_path
            / "out/candidate_readings/report_date=2024-01-08/stray=1/file.parquet"
        )
        write_table(conflicting_path, "stock_rows", [])
    assert totals_df.count() == 2
