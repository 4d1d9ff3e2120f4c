"""Tests for the outputs and rerun behavior of the jobs that process raw site files."""

import pytest

from stockloom import Inventory
from stockloom.errors import MissingInputError
from stockloom.folders import Folder
from stockloom.plans.daily.reports import (
    consolidate_stock,
    trend_report,
    watchlist_report,
)
from stockloom.plans.sites.exports import (
    site_consolidated_workbooks,
    site_line_workbooks,
    site_trend_workbooks,
    site_watchlist_workbooks,
    snapshot_json_export,
)
from stockloom.plans.sites.inputs import get_site_tables
from stockloom.plans.sites.run import site_run_from_files
from stockloom.plans.sites.state import SiteHistory, snapshot_json_import
from stockloom.plans.sites.workbooks import master_upsert, stock_report_ingest
from stockloom.sinks.tables import AppendedTable
from stockloom.sources.files import read_site_files
from tests import by_hand
from tests.comparison import assert_same_rows, current_version, collect_sorted_rows
from tests.samples import (
    SHOP,
    site_files,
    make_site_tables,
    write_site_folders,
    write_tables,
)
from tests.spreadsheets import make_workbook, read_workbook, stock_workbook

SITE_OUTPUTS = (
    "consolidated",
    "line_report",
    "watchlist",
    "trend_report",
    "search_feed",
    "nested_feed",
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sites"), SHOP | make_site_tables())


@pytest.fixture(scope="module")
def output(spark, source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("site_outputs")
    site_run_from_files(spark, source, output_dir)
    return output_dir


def published(spark, output_dir, table_name):
    file_format = "json" if table_name.endswith("feed") else "parquet"
    return spark.read.load(str(current_version(output_dir / table_name)), file_format)


def test_skipped_sites_are_listed_with_cause(spark, output):
    assert collect_sorted_rows(published(spark, output, "skipped_sites")) == [
        (3, ("stock: BadZipFile: File is not a zip file",)),
        (4, ("master: No column for line",)),
        (5, ("special: No such file",)),
        (6, ("lines: No active line",)),
    ]


def test_existing_snapshot_for_run_date_is_not_overwritten(spark, output):
    snapshot_df = (
        SiteHistory(Folder(spark, output)).read().filter("snapshot_date = '2024-01-08'")
    )
    expected = [
        (1, "007", -3),
        (1, "A1", 8),
        (1, "B2", 12),
        (1, "C3", 0),
        (2, "A1", 77),
    ]
    assert collect_sorted_rows(snapshot_df, "site_id", "sku", "stock") == expected


def test_invalid_record_blocks_feed_for_its_site_only(spark, output):
    assert set(
        collect_sorted_rows(published(spark, output, "site_nested_feed"), "site_id")
    ) == {(1,)}
    assert set(
        collect_sorted_rows(published(spark, output, "site_search_feed"), "site_id")
    ) == {(1,), (2,)}
    rejections_df = published(spark, output, "site_nested_feed_rejections")
    assert collect_sorted_rows(rejections_df) == [(2, "A1", ("name",))]


@pytest.mark.parametrize("site_id", [1, 2])
def test_multi_site_outputs_match_single_site_run(spark, source, output, site_id):
    site_inventory = Inventory(
        spark, get_site_tables(Inventory(spark, source), site_id)
    )
    jobs = {
        "consolidated": consolidate_stock,
        "watchlist": watchlist_report,
        "trend_report": trend_report,
    }
    for name, job in jobs.items():
        multi_site_df = published(spark, output, f"site_{name}").filter(
            f"site_id = {site_id}"
        )
        single_site_df = job(spark, site_inventory)
        extras = {" UNID_MASTER": "12", "MARCA": "Sol"}
        assert collect_sorted_rows(
            multi_site_df.drop("site_id", "extras")
        ) == collect_sorted_rows(single_site_df.drop(*extras))
        if (site_id, name) == (1, "consolidated"):
            assert dict(multi_site_df.filter("sku = 'A1'").first().extras) == extras
            assert (
                single_site_df.filter("sku = 'A1'").select(*extras).first().asDict()
                == extras
            )


def test_get_site_tables_raises_for_skipped_site(spark, source):
    with pytest.raises(MissingInputError, match="No column for line"):
        get_site_tables(Inventory(spark, source), 4)


def test_skipped_site_keeps_previous_outputs(spark, source, tmp_path):
    def collect_site_rows(site_id):
        tables = [
            published(spark, tmp_path / "out", f"site_{name}") for name in SITE_OUTPUTS
        ]
        return [
            collect_sorted_rows(table.filter(f"site_id = {site_id}"))
            for table in tables
        ]

    site_run_from_files(spark, source, tmp_path / "out")
    site_1_before = collect_site_rows(1)
    site_2_before = collect_site_rows(2)
    files = site_files()
    files[1]["REPT_STOCK_20240109.xlsx"] = b"made up and unreadable"
    files[2]["REPT_STOCK_20240109.xlsx"] = stock_workbook(("A1", "VES", 9, 0, 9))
    updated_source = write_tables(
        tmp_path / "later", make_site_tables(files, first_id=1000)
    )
    assert set(
        collect_sorted_rows(
            site_run_from_files(spark, updated_source, tmp_path / "out"), "site_id"
        )
    ) == {(2,)}
    assert (
        collect_site_rows(1) == site_1_before and collect_site_rows(2) != site_2_before
    )


def test_stock_workbooks_are_loaded_once(spark, source, tmp_path):
    partial_source = write_tables(
        tmp_path / "early", {"site_workbooks": make_site_tables()["site_workbooks"][:9]}
    )
    for source_dir in (partial_source, source, source):
        loaded_df = stock_report_ingest(spark, source_dir, tmp_path / "out")
    assert_same_rows(loaded_df.collect(), by_hand.Sites(source).stock_report_ingest())

    table = AppendedTable(Folder(spark, tmp_path / "out" / "site_stock_rows"))
    assert table.numbers() == [1, 2]
    ledger_df = table.ledger("site_id bigint, status string, cause string")
    rejected_df = ledger_df.filter("cause IS NOT NULL")
    expected = [(2, "unreadable"), (3, "unreadable"), (4, "missing_columns")]
    assert collect_sorted_rows(rejected_df, "site_id", "status") == expected


def test_snapshot_import_is_idempotent_from_table_or_folder(spark, source, tmp_path):
    folder_inventory = Inventory(
        spark, read_site_files(spark, write_site_folders(tmp_path / "in", site_files()))
    )
    output = tmp_path / "out"
    imported_rows = collect_sorted_rows(snapshot_json_import(spark, source, output))
    history = SiteHistory(Folder(spark, output))
    assert history.ledger().filter("cause IS NOT NULL").count() == 7
    assert (
        collect_sorted_rows(snapshot_json_import(spark, source, output))
        == imported_rows
    )
    assert history.table.numbers() == [1]
    assert (
        collect_sorted_rows(snapshot_json_import(spark, folder_inventory, output))
        == imported_rows
    )
    assert (
        collect_sorted_rows(snapshot_json_import(spark, folder_inventory))
        == imported_rows
    )


def test_master_upsert_is_idempotent(spark, source, tmp_path):
    first_df, second_df = (master_upsert(spark, source, tmp_path) for _ in range(2))
    assert set(collect_sorted_rows(first_df, "outcome")) == {
        ("inserted",),
        ("updated",),
        ("unchanged",),
    }
    assert set(collect_sorted_rows(second_df, "outcome")) == {("unchanged",)}
    assert collect_sorted_rows(second_df.drop("outcome")) == collect_sorted_rows(
        first_df.drop("outcome")
    )
    assert len(list(tmp_path.glob("products/upsert=*"))) == 1
    assert collect_sorted_rows(
        published(spark, tmp_path, "rejected_masters"), "site_id"
    ) == [(4,)]


def test_site_workbook_has_one_sheet_per_product_line(spark, data_dir, tmp_path):
    actual = []
    exported_df = site_line_workbooks(spark, data_dir / "sf0.01", tmp_path)
    for site_id, sheet_names, row_count, payload in exported_df.collect():
        (file,) = tmp_path.glob(f"site_reports/version=*/site_id={site_id}/*.xlsx")
        assert file.read_bytes() == payload
        sheets = dict(
            read_workbook(payload, sheet_no) for sheet_no in range(len(sheet_names))
        )
        rows = [
            cells
            for sheet in sheets.values()
            for row_no, cells in sheet.items()
            if row_no > 1
        ]
        assert list(sheets) == sheet_names and len(rows) == row_count
        actual += [
            (site_id, sku, name, int(stock), int(rank))
            for rank, sku, _, name, _, stock in rows
        ]
    products = by_hand.Sites(data_dir / "sf0.01").site_run_from_files()
    assert_same_rows(
        actual, [(*row[:3], row[5], row[-1]) for row in products if row[-1]]
    )


def test_sheets_follow_line_order_and_have_unique_names(spark, tmp_path):
    lines = ["X" * 31 + " TWO", "x" * 31 + " one", "A/B"]
    files = site_files()[1] | {
        "base_total.xlsx": make_workbook(
            [
                ["CODIGO", "NOMBRE", "LINEA"],
                *zip(["A1", "B2", "007"], "abc", lines, strict=True),
            ]
        ),
        "lineas_a_procesar.xlsx": make_workbook([["LINEA"], *zip(lines)]),
    }
    workbook = site_line_workbooks(
        spark, write_tables(tmp_path, make_site_tables({1: files}))
    ).first()
    assert workbook.sheet_names == ["X" * 31, "x" * 29 + "~2", "A_B"]


def test_snapshot_export_import_round_trip(spark, source, tmp_path):
    files_df = snapshot_json_export(spark, source, tmp_path)
    assert (
        1,
        "stock_snapshot_2024-01-07.json",
        '{"A1":10,"Ñ1":-2}',
    ) in collect_sorted_rows(files_df)
    exported_tables = read_site_files(
        spark, current_version(tmp_path / "site_snapshot_files")
    )
    reimported_df = snapshot_json_import(spark, Inventory(spark, exported_tables))
    assert collect_sorted_rows(reimported_df) == collect_sorted_rows(
        snapshot_json_import(spark, source)
    )


def test_rerun_saves_snapshot_for_site_that_had_no_products(spark, tmp_path):
    valid_files = site_files()[1] | {"stock_snapshot_2024-01-08.json": "{}"}
    empty_master_files = valid_files | {
        "base_total.xlsx": make_workbook([["CODIGO", "NOMBRE", "LINEA"]])
    }
    for run, files in enumerate([empty_master_files, valid_files]):
        source = write_tables(tmp_path / str(run), make_site_tables({1: files}))
        site_run_from_files(spark, source, tmp_path / "out")
    history_df = SiteHistory(Folder(spark, tmp_path / "out")).read()
    assert history_df.filter("snapshot_date = '2024-01-08'").count() == 4


def test_reference_warehouse_is_matched_per_site(spark, tmp_path, caplog):
    stock_by_site = {
        1: [("A1", "Almacén Ves", 5, 0, 5), ("A1", "NAVES", 6, 0, 6)],
        2: [("A1", "VES", 7, 0, 7)],
        3: [("A1", "SUR", 8, 0, 8)],
    }
    lines = {
        "lineas_a_procesar.xlsx": make_workbook([["LINEA"], ["ESCRITURA"], ["FORROS"]])
    }
    sites = {
        site_id: site_files()[1]
        | lines
        | {"REPT_STOCK_20240108.xlsx": stock_workbook(*rows)}
        for site_id, rows in stock_by_site.items()
    }
    files = read_site_files(spark, write_site_folders(tmp_path / "in", sites))
    result_df = site_run_from_files(
        spark, Inventory(spark, files, match_by_name=True), tmp_path / "out"
    )
    assert collect_sorted_rows(
        result_df.filter("sku = 'A1'"), "site_id", "ref_stock"
    ) == [(1, 5), (2, 7), (3, 0)]
    warnings_df = published(spark, tmp_path / "out", "site_warnings")
    assert collect_sorted_rows(
        warnings_df, "site_id", "lacks_ves", "matched_warehouse", "empty_lines"
    ) == [
        (1, True, "Almacén Ves", ("FORROS",)),
        (2, False, "VES", ("FORROS",)),
        (3, True, None, ("FORROS",)),
    ]
    for expected in (
        "1 sites have no warehouse VES",
        "3 sites have an active line",
        "no snapshot",
    ):
        assert expected in caplog.text


def test_workbooks_have_site_specific_columns(spark, tmp_path, caplog):
    warehouses = [f"W{n:03d}" for n in range(240)]
    site_1_files = site_files()[1]
    site_2_files = {
        name: content
        for name, content in site_1_files.items()
        if name.endswith(".xlsx")
    } | {
        "REPT_STOCK_20240108.xlsx": stock_workbook(
            *[("A1", name, 3, 2, 1) for name in warehouses]
        ),
        "codigos_generales.xlsx": make_workbook([["codigo"]]),
        "codigos_especiales.xlsx": make_workbook([["codigo"]]),
    }
    site_1_files["codigos_generales.xlsx"] = make_workbook(
        [["CODIGO", "MARCA", " OBS", " OBS"], ["A1", "Luna", None, "second"]]
    )
    source = write_tables(
        tmp_path / "in", make_site_tables({1: site_1_files, 2: site_2_files})
    )
    for job in (
        site_consolidated_workbooks,
        site_watchlist_workbooks,
        site_trend_workbooks,
    ):
        expected = getattr(by_hand.Sites(source), job.__name__)()
        assert_same_rows(job(spark, source, tmp_path / "out").collect(), expected)
    workbooks = {
        (int(path.parent.name[-1]), path.name): read_workbook(path.read_bytes())
        for path in tmp_path.glob("out/*/version=*/site_id=*/*.xlsx")
    }

    headers = """codigo nombre linea ean ean_14 precio can_kg_um orden u_por_caja stock_referencial
        stock_antes stock_ayer stock_hace_una_semana SUR_stock_total SUR_predespacho SUR_disponible
        VES_stock_total VES_predespacho VES_disponible""".split()
    _, consolidated = workbooks[1, "data_stock_completo.xlsx"]
    assert consolidated[1] == [*headers, " OBS", " OBS", "MARCA", "MARCA"]
    assert consolidated[3][-4:] == [None, "second", "Sol", "Luna"]
    headers = "codigo nombre u_por_caja stock_ayer stock_hace_1_semana motivo".split()
    headers += [*[f"{name}_disponible" for name in warehouses], "Diferencia_Hoy_Ayer"]
    assert workbooks[2, "reporte_especiales.xlsx"] == ("Especiales", {1: headers})
    sheet_name, trend = workbooks[1, "reporte_historico_general_VES.xlsx"]
    assert (sheet_name, trend[1][2:-1]) == (
        "Historico VES",
        ["2024-01-01", "2024-01-07", "2024-01-08"],
    )
    assert len(workbooks) == 5 and "No listed code of site 2" in caplog.text
