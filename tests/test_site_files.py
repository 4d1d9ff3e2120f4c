"""Tests for the format of published site files and which versions stay live across runs."""

import json
import os
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import struct

from stockloom import Inventory
from stockloom.folders import Folder
from stockloom.plans import outputs
from stockloom.plans.sites.exports import site_watchlist_workbooks
from stockloom.plans.sites.feeds import (
    NESTED_FEED_NAME,
    SEARCH_FEED_NAME,
    site_feed_files,
)
from stockloom.runtime import create_local_df
from stockloom.sinks.json_arrays import to_indented_json
from stockloom.sinks.site_files import SiteFiles
from stockloom.sources import files as file_tables
from stockloom.streaming.inbox import Inbox
from stockloom.streaming.sites import SiteRuns, stream_site_runs
from tests import by_hand
from tests.comparison import assert_same_rows, current_version, collect_sorted_rows
from tests.samples import (
    MORNING,
    site_files,
    make_site_tables,
    write_table,
    write_tables,
)
from tests.spreadsheets import make_workbook, read_workbook, stock_workbook
from tests.stops import stopping_after

UNREADABLE_PAYLOAD = b"made up and unreadable"


def read_live_files(spark, folder):
    """Return the contents of every live file, keyed by site ID and file name."""
    return {
        (site_id, name): (
            folder / f"version={version:06d}/site_id={site_id}/{name}"
        ).read_bytes()
        for site_id, name, version in SiteFiles(Folder(spark, folder)).live().collect()
    }


def master(*rows):
    return {
        "base_total.xlsx": make_workbook(
            [["CODIGO", "NOMBRE", "LINEA", "PRECIO"], *rows]
        )
    }


def test_indented_json_matches_json_dumps(spark):
    records = [
        {
            "text": 'ñ 😀 "[q]" \\ \n\t\x01  ',
            "n": -3,
            "x": 2.5,
            "map": {'a"': {"n": 1}},
        },
        {"text": None, "n": None, "x": 0.0, "map": {}},
        {"text": "", "n": 0, "x": None, "map": None},
        {"text": "]", "n": 2**62, "x": 12.0, "map": {"b": None, "": {"n": None}}},
    ]
    schema = "text string, n bigint, x double, map map<string, struct<n: bigint>>"
    df = create_local_df(spark, [tuple(record.values()) for record in records], schema)
    actual = [
        text
        for (text,) in df.select(to_indented_json(struct("*"), df.schema)).collect()
    ]
    assert actual == [
        json.dumps(record, indent=4, ensure_ascii=False) for record in records
    ]


def test_feeds_are_ordered_arrays_and_stay_live_until_replaced(
    spark, tmp_path, caplog, as_on_a_cluster
):
    valid_files = site_files()[1] | master(
        ["C3", "Témpera", "PINTURA", 4],
        ["B2", "Pelota 😀", "PELOTAS"],
        ["N1", None, "PELOTAS"],
        ["A1", "Lápiz", "ESCRITURA", 2.5],
    )
    source = write_tables(
        tmp_path / "1", make_site_tables(dict.fromkeys([1, 2, 3, 4], valid_files))
    )
    site_feed_files(spark, source, tmp_path)
    before = read_live_files(spark, tmp_path / "site_feed_files")
    expected = next(by_hand.Sites(source).running()).feeds()
    for name, skus in {
        SEARCH_FEED_NAME: "B2 N1 A1",
        NESTED_FEED_NAME: "B2 A1 C3",
    }.items():
        records = json.loads(before[1, name])
        assert [record["codigo"] for record in records] == skus.split()
        assert records == expected[name]
        assert before[1, name].decode() == json.dumps(
            records, indent=4, ensure_ascii=False
        )

    updated_sites = {
        1: valid_files | master(["A1", "Otro", "ESCRITURA"]),
        2: valid_files | master(["A1", None, "ESCRITURA"], ["C3", "Sin línea"]),
        3: valid_files | master(["C3", "Témpera", "PINTURA"]),
        4: valid_files | {"REPT_STOCK_20240109.xlsx": UNREADABLE_PAYLOAD},
    }
    written_df = site_feed_files(
        spark, write_tables(tmp_path / "2", make_site_tables(updated_sites)), tmp_path
    )
    after = read_live_files(spark, tmp_path / "site_feed_files")
    replaced = {(n, SEARCH_FEED_NAME) for n in (1, 2)} | {
        (n, NESTED_FEED_NAME) for n in (1, 3)
    }
    assert {file for file in before if before[file] != after[file]} == replaced
    assert set(collect_sorted_rows(written_df, "site_id", "file_name")) == replaced
    rejections_df = spark.read.parquet(
        str(current_version(tmp_path / "site_feed_rejections"))
    )
    assert collect_sorted_rows(rejections_df) == [
        (2, "A1", ("name",)),
        (2, "C3", ("line",)),
    ]
    assert "Site 2 keeps its last nested feed: code 'C3'" in caplog.text


def test_files_and_ledger_survive_compaction_and_failed_publish(
    spark, tmp_path, monkeypatch
):
    def make_file_builder(site_id, payload_sql):
        columns = (
            f"{site_id}L AS site_id",
            "'a' AS file_name",
            f"binary({payload_sql}) AS payload",
        )
        return lambda: spark.range(1).selectExpr(*columns)

    monkeypatch.setattr(SiteFiles, "fold_every", 2)
    sink = SiteFiles(Folder(spark, tmp_path))
    for run, site_id in enumerate([-1, 2, 2]):
        sink.publish(
            make_file_builder(site_id, f"'run {run}'"), ledger=spark.range(run, run + 1)
        )
    with pytest.raises(Exception, match="disk full"):
        failing_builder = make_file_builder(2, "string(raise_error('disk full'))")
        sink.publish(
            make_file_builder(-1, "'lost'"), failing_builder, ledger=spark.range(3, 4)
        )
    assert read_live_files(spark, tmp_path) == {(-1, "a"): b"run 0", (2, "a"): b"run 2"}
    assert collect_sorted_rows(sink.ledger("id bigint")) == [(0,), (1,), (2,)]


def test_skipped_site_keeps_previous_workbook(spark, tmp_path):
    sites = {site_id: site_files()[1] for site_id in (1, 2)}
    for run in "12":
        source = write_tables(tmp_path / run, make_site_tables(sites))
        site_watchlist_workbooks(spark, source, tmp_path)
        sites[2]["base_total.xlsx"] = UNREADABLE_PAYLOAD
    sink = SiteFiles(Folder(spark, tmp_path / "site_watchlist_workbooks"))
    assert collect_sorted_rows(sink.live(), "site_id", "version") == [(1, 2), (2, 1)]
    first, second = (
        row.payload for row in sink.read("reporte_especiales.xlsx").collect()
    )
    assert read_workbook(first) == read_workbook(second)


def make_landed_workbook(file_id, site_id, name, hours, units):
    """Build a site_workbooks row with stock for one SKU. Zero units gives an unreadable payload."""
    rows = [("A1", "Almacén Ves", 9, 0, 100 + units), ("A1", "VES", 9, 0, units)]
    payload = stock_workbook(*rows) if units else UNREADABLE_PAYLOAD
    return (
        file_id,
        site_id,
        f"REPT_STOCK_{name}.xlsx",
        MORNING + timedelta(hours=hours),
        payload,
    )


# Batches in arrival order. Site 2 has a product without a name, and site 5 lacks a catalog.
LANDINGS = [
    [
        make_landed_workbook(101, 1, "b", 0, 1),
        make_landed_workbook(102, 1, "c", 2, 2),
        make_landed_workbook(103, 2, "a", 3, 3),
    ],
    [
        make_landed_workbook(104, 5, "a", 20, 4),
        make_landed_workbook(105, 1, "a", 21, 5),
        make_landed_workbook(101, 1, "b", 0, 1),
    ],
    [
        make_landed_workbook(106, 1, "z", 22, 0),
        make_landed_workbook(107, 1, "d", 23, 7),
        make_landed_workbook(108, 1, "e", 24, 8),
    ],
]


@pytest.fixture
def source(tmp_path):
    tables = make_site_tables()
    reference_files = [row for row in tables["site_workbooks"] if "REPT" not in row[2]]
    stock_files = {row[0]: row for batch in LANDINGS for row in batch}.values()
    return write_tables(
        tmp_path / "in", tables | {"site_workbooks": [*reference_files, *stock_files]}
    )


def test_site_runs_resume_after_failures_and_update_only_affected_sites(
    spark, source, tmp_path, monkeypatch
):
    for batch_no, batch in enumerate(LANDINGS, 1):
        write_table(tmp_path / f"inbox/{batch_no}.parquet", "site_workbooks", batch)
        os.utime(tmp_path / f"inbox/{batch_no}.parquet", (batch_no, batch_no))
    output = tmp_path / "out"
    inbox = Inbox(str(tmp_path / "inbox"), files_per_batch=1)
    # Fail first between the snapshot and file commits, then just after the file commit.
    for commits, expected_versions in [(3, 0), (2, 1)]:
        with stopping_after(monkeypatch, commits):
            stream_site_runs(spark, source, output, inbox)
        assert len(list(output.glob("site_files/version=*"))) == expected_versions
    result_df = stream_site_runs(spark, source, output, inbox)

    assert_same_rows(result_df.collect(), by_hand.Sites(source).stream_site_runs())
    assert collect_sorted_rows(result_df.filter("sku = 'A1'").drop("sku")) == [
        (1, 108, date(2024, 1, 9), 8, 7, 1, 0, True),
        (2, 103, date(2024, 1, 8), 3, 77, 0, 0, False),
    ]
    log_df = SiteRuns(Folder(spark, output)).log()
    assert collect_sorted_rows(log_df, "file_id", "version") == list(
        zip(range(101, 109), map(int, "11122333"))
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/unpublished_runs"), "file_id", "causes"
    ) == [
        (104, ("special: No such file",)),
        (105, ("stock: REPT_STOCK_c.xlsx is published already",)),
        (106, ("stock: BadZipFile: File is not a zip file",)),
    ]

    live_df = SiteFiles(Folder(spark, output / "site_files")).live()
    assert collect_sorted_rows(live_df.groupBy("site_id", "version").count()) == [
        (1, 3, 6),
        (2, 1, 5),
    ]
    files = read_live_files(spark, output / "site_files")
    assert (2, NESTED_FEED_NAME) not in files
    assert json.loads(files[1, NESTED_FEED_NAME])[0]["stock_referencial"] == 8
    _, trend = read_workbook(files[1, "reporte_historico_general_VES.xlsx"])
    assert trend[1][-3:-1] == ["2024-01-08", "2024-01-09"] and trend[3][-3:-1] == [
        "1",
        "7",
    ]


def test_site_runs_match_warehouse_by_name_in_single_batch(spark, source, monkeypatch):
    monkeypatch.setattr(file_tables, "_MAX_SITES_IN_FILTER", 1)
    result_df = stream_site_runs(spark, Inventory(spark, source, match_by_name=True))
    product_df = result_df.filter("site_id = 1 AND sku = 'A1'")
    assert collect_sorted_rows(
        product_df, "file_id", "ref_stock", "snapshot_stock", "stock_1d"
    ) == [(108, 108, 107, 101)]


def test_warnings_are_capped_in_log_and_written_to_table(spark, tmp_path, caplog):
    outputs.log_row_warnings(spark.range(500), "Case %d", Folder(spark, tmp_path))
    assert (
        caplog.text.count("Case ") == outputs.MAX_WARNINGS
        and "500 such cases" in caplog.text
    )
    assert spark.read.parquet(str(current_version(tmp_path))).count() == 500


def test_publish_and_read_avoid_one_task_per_site(spark, tmp_path):
    num_sites, sc = 300, spark.sparkContext
    files_df = spark.range(-1, num_sites - 1, numPartitions=2).selectExpr(
        "id AS site_id", "'note.txt' AS file_name", "binary('site ' || id) AS payload"
    )
    sink = SiteFiles(Folder(spark, tmp_path / "out put"))
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        sink.publish(lambda: files_df)
        actual = sink.read("note.txt").collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    expected = [
        (site_id, f"site {site_id}".encode()) for site_id in range(-1, num_sites - 1)
    ]
    assert sorted((row.site_id, bytes(row.payload)) for row in actual) == expected

    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    stages = filter(
        None, [tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds]
    )
    assert max(stage.numTasks for stage in stages) < num_sites


def test_file_payloads_are_not_broadcast(spark, tmp_path, capsys):
    sites_df = spark.range(100_000).toDF("site_id")
    sink = SiteFiles(Folder(spark, tmp_path))
    files_df = sites_df.limit(2).selectExpr("*", "'a' AS file_name", "X'00' AS payload")
    sink.publish(lambda: files_df)
    sink.read("a").join(sites_df, "site_id").explain()
    assert "Broadcast" not in capsys.readouterr().out
