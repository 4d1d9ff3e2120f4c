"""Tests for the published feeds when input data changes, is invalid or is empty."""

import json

from stockloom.folders import Folder
from stockloom.plans.daily.feeds import nested_feed, nested_feed_sync, search_feed
from stockloom.plans.steps.publishing import typed_record
from stockloom.sinks.tables import UpsertTable
from tests.comparison import current_version, collect_sorted_rows
from tests.samples import MORNING, SHOP, with_positions, report, write_tables

NAMELESS_A1 = {
    "product_master": [(0, "A1", None, "ESCRITURA"), *SHOP["product_master"]]
}


def read_feed_records(feed_dir):
    lines = [
        line
        for f in current_version(feed_dir).glob("part-*")
        for line in f.read_bytes().splitlines()
    ]
    return {record["codigo"]: record for record in map(json.loads, lines)}


def test_invalid_or_empty_input_does_not_overwrite_nested_feed(spark, tmp_path):
    output = tmp_path / "out"
    valid_source = write_tables(tmp_path / "sound", SHOP)
    assert set(
        collect_sorted_rows(nested_feed(spark, valid_source, output), "published")
    ) == {(True,)}
    initial_records = read_feed_records(output / "nested_feed")
    assert initial_records == {
        sku: json.loads(text)
        for sku, text in typed_record(spark, valid_source).collect()
    }

    unpublished_df = nested_feed(
        spark, write_tables(tmp_path / "bad", SHOP | NAMELESS_A1), output
    )
    assert collect_sorted_rows(unpublished_df, "published") == [(False,)] * 4
    rejections_df = spark.read.parquet(
        str(current_version(output / "nested_feed_rejections"))
    )
    assert collect_sorted_rows(rejections_df) == [("A1", ("name",))]

    nested_feed(spark, write_tables(tmp_path / "empty", {}), output)
    assert read_feed_records(output / "nested_feed") == initial_records


def test_search_feed_preserves_null_fields_and_skips_empty_overwrite(spark, tmp_path):
    output = tmp_path / "out"
    search_feed(spark, write_tables(tmp_path / "in", SHOP | NAMELESS_A1), output)
    no_products_source = write_tables(
        tmp_path / "none", SHOP | {"report_lines": with_positions(("FORROS",))}
    )
    assert search_feed(spark, no_products_source, output).isEmpty()
    assert list(read_feed_records(output / "search_feed")["A1"].items()) == [
        ("codigo", "A1"),
        ("nombre", None),
        ("ean", ""),
        ("ean_14", ""),
        ("u_por_caja", 12),
        ("stock_referencial", 8),
        ("linea", "ESCRITURA"),
        ("keywords", "a1"),
        ("precio", 0.0),
        ("can_kg_um", 0.0),
    ]


def test_sync_upserts_only_changes_and_is_idempotent(spark, tmp_path):
    noon_report = report(
        MORNING.replace(hour=12),
        ("A1", "VES", "10", "9", "8"),
        ("A1", "SUR", "5", "0", "5"),
        ("B2", "VES", "12", "0", "11"),
        ("007", "VES", "0", "0", "-3"),
    )
    source = write_tables(
        tmp_path / "in", SHOP | {"stock_rows": SHOP["stock_rows"] + noon_report}
    )
    target = tmp_path / "out" / "nested_feed_copy"
    changes_df = nested_feed_sync(spark, source, tmp_path / "out")
    assert collect_sorted_rows(changes_df) == [
        ("B2", 12, 11, ("VES",)),
        ("C3", 0, 0, ("SUR",)),
    ]
    assert collect_sorted_rows(nested_feed_sync(spark, source, tmp_path / "out")) == []
    assert collect_sorted_rows(
        spark.read.parquet(str(target)).groupBy("upsert").count()
    ) == [(0, 4), (1, 2)]

    latest_df = nested_feed(spark, source).drop("published")
    synced_df = UpsertTable(Folder(spark, target), latest_df.schema, ["sku"]).read()
    assert collect_sorted_rows(synced_df) == collect_sorted_rows(latest_df)
