"""Tests for reading and writing workbooks. The corrupt files are synthetic."""

import io
import zipfile

import pytest

from stockloom import Inventory, xlsx
from stockloom.folders import Folder
from stockloom.plans.daily.reports import line_report, line_workbook_export
from stockloom.plans.daily.run import daily_run
from stockloom.plans.sites.workbooks import workbook_scan
from stockloom.runtime import create_local_df
from stockloom.sinks import layouts
from stockloom.sinks import workbooks as workbook_sink
from stockloom.sinks.workbooks import build_section_workbooks, write_workbooks
from stockloom.sources.files import read_site_files
from stockloom.sources.workbooks import open_workbooks
from stockloom.sql import load_sql
from tests.comparison import (
    assert_same_rows,
    current_version,
    query_tables,
    collect_sorted_rows,
)
from tests.samples import SHOP, make_edge_case_tables, write_site_folders, write_tables
from tests.spreadsheets import make_workbook, pack_workbook, read_workbook

HEADERS = ["Orden", "Código", "EAN", "Nombre", "U. x Caja", "Stock VES"]


def read_workbook_payloads(spark, *payloads, **options):
    files_df = create_local_df(
        spark, list(enumerate(payloads)), "file_id bigint, payload binary"
    )
    return open_workbooks(files_df, **options)


def test_parses_all_cell_encodings(spark):
    shared_strings = [
        "<r><t>ri</t></r><r><rPr><b/></rPr><t>ch</t></r><rPh><t>hint</t></rPh>",
        "<t/>",
    ]
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2" s="1"/></row>'
        '<row><c><v>1.50E+3</v></c><c t="str"><f>A1</f><v> x </v></c><c t="e"><v>#N/A</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>1</v></c></row>'
        '<row r="9"><c r="AB9" t="inlineStr">'
        "<is><r><t>a_x000D_</t></r><r><t>b</t></r></is></c></row>"
    )
    assert collect_sorted_rows(
        read_workbook_payloads(
            spark, pack_workbook(rows_xml, shared_strings)
        ).selectExpr("inline(rows)")
    ) == [
        (2, (None, "rich")),
        (3, ("1.50E+3", " x ", "#N/A")),
        (9, (*[None] * 27, "a\rb")),
    ]


def test_every_chunk_includes_sheet_metadata(spark):
    sheets_df = read_workbook_payloads(
        spark,
        make_workbook([["h"], *[[n] for n in range(5)], [1, 2, 3]]),
        rows_per_chunk=3,
    )
    chunks_df = sheets_df.selectExpr(
        "chunk", "size(rows)", "row_count", "width", "header"
    )
    assert collect_sorted_rows(chunks_df) == [
        (chunk_no, size, 7, 3, ("h",)) for chunk_no, size in enumerate([3, 3, 1])
    ]


def test_corrupt_workbook_returns_error_and_no_rows(spark):
    valid_row = '<row r="1"><c r="A1"><v>1</v></c></row>'
    non_workbook_zip = io.BytesIO()
    with zipfile.ZipFile(non_workbook_zip, "w") as archive:
        archive.writestr("readme.txt", "no workbook")
    corrupt_payloads = [
        pack_workbook(valid_row + "<row><c>", []),
        pack_workbook(valid_row + '<row><c t="s"><v>5</v></c></row>', []),
        pack_workbook(valid_row + '<row><c r="ZZZZZZZ2"><v>5</v></c></row>', []),
        pack_workbook(valid_row, [])[:-30],
        non_workbook_zip.getvalue(),
        b"",
    ]
    sheets_df = read_workbook_payloads(spark, *corrupt_payloads, rows_per_chunk=1)
    outcomes_df = sheets_df.selectExpr("error IS NOT NULL", "size(rows)")
    assert collect_sorted_rows(outcomes_df) == [(True, 0)] * len(corrupt_payloads)


def test_workbook_scan_reads_folder_and_lists_unreadable_files(spark, tmp_path):
    files = {
        7: {
            "any name.xlsx": make_workbook([["a", 1]]),
            "bad.xlsx": b"<html>",
            "x.txt": b"x",
        }
    }
    inventory = Inventory(
        spark, read_site_files(spark, write_site_folders(tmp_path / "in", files))
    )
    rows_df = workbook_scan(spark, inventory, tmp_path / "out")
    assert collect_sorted_rows(rows_df, "row_no", "cells") == [(1, ("a", "1"))]
    unreadable_df = spark.read.parquet(str(tmp_path / "out" / "unreadable_workbooks"))
    assert collect_sorted_rows(unreadable_df, "site_id", "file_name") == [
        (7, "bad.xlsx")
    ]


@pytest.mark.parametrize(
    ("tables", "page_size"), [("sample", 1_048_575), ("awkward", 3)]
)
def test_exported_workbooks_match_line_report(
    spark, data_dir, tmp_path, tables, page_size
):
    source = (
        data_dir / "sf0.01"
        if tables == "sample"
        else write_tables(tmp_path, make_edge_case_tables())
    )
    workbooks = line_workbook_export(
        spark, source, tmp_path / "out put", page_size
    ).collect()

    actual = []
    for line, workbook_no, sheet_name, row_count, payload in workbooks:
        name, rows = read_workbook(payload)
        assert (
            name
            == sheet_name
            == "".join("_" if c in "[]:*?/\\" else c for c in line[:31])
        )
        assert rows.pop(1) == HEADERS and len(rows) == row_count
        actual += [(line, workbook_no, row_no, cells) for row_no, cells in rows.items()]
    expected = []
    for line, _, *cells in query_tables(source, load_sql(line_report))[1]:
        page, offset = divmod(cells[0] - 1, page_size)
        expected.append(
            (
                line,
                page + 1,
                offset + 2,
                [None if c in (None, "") else str(c) for c in cells],
            )
        )
    assert_same_rows(actual, expected)

    files = current_version(tmp_path / "out put" / "line_workbooks").iterdir()
    assert sorted(f.read_bytes() for f in files) == sorted(
        bytes(w.payload) for w in workbooks
    )


def test_export_preserves_markup_and_escape_sequences(spark):
    names = [" a & <b>\r\n", "_x0041_", "😀\t", "bell\x07"]
    rows = [("L", 1, rank, name) for rank, name in enumerate(names, 1)]
    sections_df = create_local_df(
        spark, rows, "line string, line_order int, rank bigint, name string"
    )
    payload = bytes(
        build_section_workbooks(sections_df, layouts.LINE_REPORT).first().payload
    )
    actual = [
        cells[1]
        for _, cells in collect_sorted_rows(
            read_workbook_payloads(spark, payload).selectExpr("inline(rows)")
        )
    ]
    assert actual == ["Nombre", *names[:3], "bell "]
    sheet_xml = zipfile.ZipFile(io.BytesIO(payload)).read("xl/worksheets/sheet1.xml")
    assert (
        b'<c r="A2"><v>1</v></c>' in sheet_xml
        and b'width="7"' in sheet_xml
        and b'width="50"' in sheet_xml
    )


def test_daily_run_publishes_all_tables_as_workbooks(spark, tmp_path):
    totals_df = daily_run(
        spark, write_tables(tmp_path / "in", SHOP), tmp_path / "out", "xlsx"
    )
    assert {("trend_report", 3, 17), ("watchlist_report", 3, 8)} < set(
        collect_sorted_rows(totals_df)
    )
    sheets = dict(
        read_workbook(file.read_bytes())
        for file in tmp_path.glob("out/*/version=*/*.xlsx")
    )
    assert sorted(sheets) == [
        "Consolidado",
        "ESCRITURA",
        "Especiales",
        "Historico VES",
        "PELOTAS",
    ]
    assert sheets["Especiales"][2] == [
        "1",
        "C3",
        "Témpera",
        "24",
        "1",
        "2",
        "promo",
        "6",
        "0",
        "-1",
    ]
    assert [row[-2:] for row in sheets["Historico VES"].values()][:3] == [
        ["2024-01-08", "Tendencia"],
        ["-3.0", "📉 Disminución"],
        ["8.0", "📈 Aumento"],
    ]


def test_incremental_parse_reads_all_rows_of_large_sheet(spark):
    payload = make_workbook([[f"text {n}", n] for n in range(25_000)])
    rows = collect_sorted_rows(
        read_workbook_payloads(spark, payload).selectExpr("inline(rows)")
    )
    assert rows == [(n + 1, (f"text {n}", str(n))) for n in range(25_000)]


def test_long_section_preserves_row_order_and_fits_column_width(spark, as_on_a_cluster):
    columns = [
        "'L' AS line",
        "1 AS line_order",
        "id AS rank",
        "repeat('x', id DIV 100) || id AS sku",
    ]
    sections_df = spark.range(1, 1201).repartition(5).selectExpr(*columns)
    payload = build_section_workbooks(sections_df, layouts.LINE_REPORT).first().payload
    rows = list(read_workbook(payload)[1].items())[1:]
    assert rows == [
        (n + 1, [str(n), "x" * (n // 100) + str(n)]) for n in range(1, 1201)
    ]
    sheet_xml = zipfile.ZipFile(io.BytesIO(payload)).read("xl/worksheets/sheet1.xml")
    assert b'width="18"' in sheet_xml and b'<autoFilter ref="A1:B1201"/>' in sheet_xml


def test_large_report_is_streamed_into_one_workbook(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(xlsx, "ZIP64_FROM_BYTES", 1 << 20)
    columns = [
        "'L' AS line",
        "1 AS line_order",
        "id AS rank",
        *[f"1 AS c{n}" for n in range(57)],
    ]
    sections_df = spark.range(1, 140_001).selectExpr(*columns)
    write_workbooks(sections_df, layouts.LINE_REPORT, None, Folder(spark, tmp_path))
    (file,) = tmp_path.iterdir()
    with zipfile.ZipFile(file).open("xl/worksheets/sheet1.xml") as sheet:
        sheet.seek(-200, io.SEEK_END)
        assert b'<c r="BF140001"><v>1</v></c></row></sheetData>' in sheet.read()


def test_workbook_task_input_is_smaller_than_uncompressed_xml(spark, monkeypatch):
    original_pack = workbook_sink._pack
    input_sizes = []

    def pack_spy(blocks_df, *args):
        input_sizes.append(blocks_df.selectExpr("sum(octet_length(xml))").first()[0])
        return original_pack(blocks_df, *args)

    monkeypatch.setattr(workbook_sink, "_pack", pack_spy)
    numeric_columns = [f"pmod(hash(id, {n}), 100) AS c{n}" for n in range(30)]
    sections_df = spark.range(1, 2001).selectExpr(
        "'L' AS line", "1 AS line_order", "id AS rank", *numeric_columns
    )
    payload = build_section_workbooks(sections_df, layouts.LINE_REPORT).first().payload
    sheet_info = zipfile.ZipFile(io.BytesIO(payload)).getinfo(
        "xl/worksheets/sheet1.xml"
    )
    assert input_sizes[0] < sheet_info.file_size / 3
    assert list(read_workbook(payload)[1]) == list(range(1, 2002))
