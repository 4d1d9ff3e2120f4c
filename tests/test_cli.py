"""Tests for running jobs from the command line."""

import csv
import json

import pytest

from stockloom.cli import main
from stockloom.jobs import all_jobs
from stockloom.sources.tables import TABLES
from tests.comparison import current_version, collect_sorted_rows
from tests.samples import (
    MORNING,
    SHOP,
    with_positions,
    report,
    site_files,
    write_site_folders,
    write_tables,
)
from tests.spreadsheets import read_workbook


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr("stockloom.cli.build_session", lambda _name: spark)


def run(job, source, output, *options):
    return main([job, "--input", str(source), "--output", str(output), *options])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) < set(capsys.readouterr().out.split())


def test_result_is_published_under_job_name(spark, tmp_path):
    source = write_tables(tmp_path / "in", SHOP)
    assert (
        run(
            "keyword_search",
            source,
            tmp_path,
            "--searches",
            "AZUL regla",
            "--limit",
            "1",
        )
        == 0
    )
    result_df = spark.read.parquet(str(current_version(tmp_path / "keyword_search")))
    assert collect_sorted_rows(result_df) == [("AZUL regla", 1, "A1", 1, 8)]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_inputs_preserve_leading_zeros(tmp_path, file_format):
    for name, rows in SHOP.items():
        columns = TABLES[name].schema.names
        records = [dict(zip(columns, row, strict=False)) for row in rows]
        with open(
            tmp_path / f"{name}.{file_format}", "w", newline="", encoding="utf-8"
        ) as file:
            if file_format == "csv":
                csv.writer(file).writerows([columns, *rows])
            else:
                file.writelines(
                    json.dumps(record, default=str) + "\n" for record in records
                )
    options = ["--input-format", file_format, "--report-format", "csv"]
    assert run("line_report", tmp_path, tmp_path / "out", *options) == 0
    (section_file,) = tmp_path.glob("out/line_report/version=*/line_order=1/*.csv")
    assert section_file.read_text(encoding="utf-8").splitlines() == [
        "line,Orden,Código,EAN,Nombre,U. x Caja,Stock VES",
        'ESCRITURA,1,007,"",Borrador,1,-3',
        "ESCRITURA,2,A1,7750000000017,Lápiz Azul azul,12,8",
    ]


def test_daily_run_writes_workbooks_from_raw_site_files(tmp_path):
    source = write_site_folders(tmp_path / "in", site_files())
    options = ["--input-format", "files", "--site", "1", "--report-format", "xlsx"]
    assert run("daily_run", source, tmp_path / "out", *options) == 0
    section_file = (
        current_version(tmp_path / "out" / "line_report") / "001_ESCRITURA_1.xlsx"
    )
    assert read_workbook(section_file.read_bytes())[1][3] == [
        "2",
        "A1",
        None,
        "Lápiz & <Co>",
        "1",
        "8",
    ]


def test_missing_input_returns_error_exit_code(tmp_path, caplog):
    assert run("daily_run", tmp_path, tmp_path / "out") == 1
    assert "stock_rows is missing" in caplog.text


def test_rejected_feed_returns_error_exit_code(tmp_path):
    invalid = {"product_master": with_positions(("A1", None, "ESCRITURA"))}
    assert (
        run(
            "nested_feed",
            write_tables(tmp_path / "in", SHOP | invalid),
            tmp_path / "out",
        )
        == 1
    )


def test_reference_warehouse_matches_by_partial_name(spark, tmp_path):
    rows = report(
        MORNING, ("A1", "Almacén Ves", "3", "0", "3"), ("A1", "VES 2", "9", "0", "9")
    )
    source = write_tables(tmp_path / "in", SHOP | {"stock_rows": rows})
    assert run("line_report", source, tmp_path, "--match-by-name") == 0
    report_df = spark.read.parquet(str(current_version(tmp_path / "line_report")))
    assert ("A1", 3) in collect_sorted_rows(report_df, "Código", "Stock Almacén Ves")
