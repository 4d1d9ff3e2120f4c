"""Small synthetic input tables for the tests. Many rows are intentionally malformed."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stockloom.sources.tables import TABLES
from tests.spreadsheets import make_workbook, stock_workbook

MORNING = datetime(2024, 1, 8, 8, 0)
NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write tuples in schema column order to Parquet. Omitted trailing values become null."""
    schema = to_arrow_schema(TABLES[name].schema)
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to ``data_dir``. Tables not in ``tables`` are written empty."""
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def with_positions(*rows: tuple) -> list[tuple]:
    return [(pos, *row) for pos, row in enumerate(rows, 1)]


def report(
    report_time: datetime, *rows: tuple, delay: timedelta = timedelta(minutes=5)
) -> list[tuple]:
    """Build a stock report from ``(sku, warehouse, total, reserved, available)`` rows."""
    return [
        (report_time, pos, report_time + delay, *row) for pos, row in enumerate(rows, 1)
    ]


def snapshots(stock_by_day: dict[int, dict[str, int]]) -> list[tuple]:
    """Build stock snapshot rows for the given days of January 2024."""
    return [
        (date(2024, 1, day), *entry)
        for day, stock in stock_by_day.items()
        for entry in with_positions(*stock.items())
    ]


def jan(day: int) -> date:
    return date(2024, 1, day)


def held(sku, units, warehouse="VES") -> tuple:
    return sku, warehouse, str(units), "0", str(units)


def product(
    sku, name="n", line="L", ean=None, ean_14=None, price=None, kg=None, flags=()
) -> tuple:
    return sku, name, line, ean, ean_14, price, kg, *flags


def products(*skus: str) -> list[tuple]:
    return with_positions(*map(product, skus))


def listing(*values: str | None) -> list[tuple]:
    return with_positions(*zip(values))


def history(**series: dict[int, int | None]) -> list[tuple]:
    return [
        (jan(day), pos, sku, stock)
        for pos, (sku, stock_by_day) in enumerate(series.items())
        for day, stock in stock_by_day.items()
    ]


SHOP_STOCK = (
    (" A1 ", "VES", "10", "2", "8"),
    ("A1", "VES", "99", "0", "99"),
    ("A1", "SUR", "5", "0", "5"),
    ("B 2", "VES", "12.9", "junk", "12.9"),
    ("C3", "SUR", "7", "1", "6"),
    ("007", "VES", "0", "3.7", "-3.7"),
    (None, "VES", "1", "1", "1"),
    ("C3", None, "1", "1", "1"),
    ("Z9", "VES", "4", "0", "4"),
)
SHOP_HISTORY = {
    1: {"A1": 20, "B2": 1, "C3": 2},
    2: {"A1": 5, "B2": 12},
    **{day: {"A1": 6} for day in range(3, 7)},
    7: {"A1": 10, "B2": 9, "C3": 1},
}
# A stationery shop dataset, small enough to compute every expected output by hand.
SHOP = {
    "stock_rows": report(MORNING, *SHOP_STOCK),
    "product_master": with_positions(
        (
            "A1",
            "Lápiz Azul azul",
            "ESCRITURA",
            "7750000000017.0",
            "1775 0000000014",
            "2.5",
            "0.01",
        ),
        ("B 2", "Pelota Roja", " PELOTAS ", None, None, "junk", None),
        ("C3", "Témpera", "PINTURA", "7750000000031", None, "4", "0.25", "1"),
        ("007", "Borrador", "ESCRITURA", None, None, "1", "0.02"),
        ("D4", "Regla", "ESCRITURA", None, None, "3", "0.05"),
        ("A1", "Duplicado", "OTROS", None, None, "9", "9"),
    ),
    "general_catalog": with_positions(
        ("A1", "2", "12"), ("007", None, "junk"), ("B2", "1", "6")
    ),
    "special_catalog": with_positions(
        ("C3", None, "24", "promo"),
        ("A1", None, "48", "liquidación"),
        ("X0", None, None, "nuevo"),
    ),
    "report_lines": with_positions(
        ("ESCRITURA",), (" PELOTAS ",), ("ESPECIALES",), ("FORROS",)
    ),
    "stock_snapshots": snapshots(SHOP_HISTORY),
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables of edge-case values, skewed so that one SKU has about a third of the rows."""
    rng = random.Random(seed)
    skus = [
        "007",
        "7",
        "a1",
        "A1",
        "Ñ.1",
        "x`y'",
        "𐐀z",
        "ｚ",
        "T\tB",
        *[f"P{n}" for n in range(24)],
    ]
    valid_numbers = [
        "0",
        "3",
        "12",
        "40",
        "-2",
        "12.9",
        "-3.7",
        ".5",
        "5.",
        "1e2",
        "+4",
        f"{WIDE}6\t",
    ]
    invalid_numbers = [
        None,
        "",
        "NaN",
        "inf",
        "12d",
        "1,250",
        "１２",
        "1e15",
        "\x011",
        "0x1F",
        "1 2",
    ]
    warehouses = [
        "VES",
        "VES",
        f" VES{NO_BREAK}",
        "NAVES",
        "VES_T",
        "A.B `c`",
        "{0} ${x}",
        "Ñ",
        "",
        None,
    ]
    lines = [
        "HOGAR",
        "HOGAR",
        " HOGAR\n",
        "Hogar",
        "A/B: [c]?",
        "ESPECIALES",
        "*",
        "",
        "BAÑO",
    ]
    words = [
        "Olla",
        "ACERO",
        "acero",
        "sartén",
        "rojo",
        "grande",
        '"1/2"',
        "😀",
        "a,b\\",
        "x12",
    ]
    barcodes = [
        None,
        "0",
        "0" * 13,
        "12.05",
        *[f"20000000000{n:02d}.0" for n in range(20)],
    ]

    def random_sku() -> str | None:
        template = rng.choice(["{}", "{}", " {}", f"{{}}{NO_BREAK}", "\t {} "])
        sku = template.format("HO T" if rng.random() < 1 / 3 else rng.choice(skus))
        return sku if rng.random() > 0.05 else rng.choice([None, "", WIDE])

    def random_number() -> str | None:
        return rng.choice(valid_numbers if rng.random() > 0.15 else invalid_numbers)

    def random_name() -> str:
        return rng.choice([" ", NO_BREAK, "\n"]).join(
            rng.sample(words, rng.randint(0, 7))
        )

    def random_flag() -> str | None:
        return rng.choice(["0", "0", "1", " 1 ", "1.0", None])

    def random_stock_entries(count: int) -> list[tuple]:
        stock_levels = [None, -1, 0, 0, 5, 6, 7, 8, 9, 300]
        return with_positions(
            *[(random_sku() or "", rng.choice(stock_levels)) for _ in range(count)]
        )

    # (day, hour, arrival delay in hours): covers late data, tied arrival times and a DST change.
    schedule = [
        (8, 9, 0),
        (10, 2, 60),
        (10, 15, 0),
        (12, 8, 2),
        (12, 9, 1),
        (14, 23, 12),
    ]
    stock_rows = []
    for day, hour, delay in [*schedule, (15, 7, 20), (15, 9, 0), (15, 18, 0)]:
        rows = [
            (
                random_sku(),
                rng.choice(warehouses),
                random_number(),
                random_number(),
                random_number(),
                random_name(),
            )
            for _ in range(160)
        ]
        stock_rows += report(
            datetime(2024, 3, day, hour, 30), *rows, delay=timedelta(hours=delay)
        )
    master_rows = [
        (
            random_sku(),
            random_name(),
            rng.choice(lines),
            *rng.sample(barcodes, 2),
            random_number(),
            random_number(),
            random_flag(),
            random_flag(),
        )
        for _ in range(70)
    ]
    snapshot_dates = [
        date(2024, 3, 14) - timedelta(days_ago)
        for days_ago in range(45)
        if days_ago not in (2, 4, 20)
    ]
    tables = {
        "stock_rows": stock_rows + rng.sample(stock_rows, 100),
        "product_master": with_positions(
            *master_rows, ("NONAME", None, "HOGAR"), ("NOLINE", "n"), ("A1",)
        ),
        "general_catalog": with_positions(
            *[(random_sku(), random_number(), random_number()) for _ in range(60)]
        ),
        "special_catalog": with_positions(
            *[
                (
                    random_sku(),
                    random_number(),
                    random_number(),
                    rng.choice([None, "", random_name()]),
                )
                for _ in range(25)
            ]
        ),
        "report_lines": with_positions(
            (None,), *zip(lines[:-1]), ("UNUSED",), ("ESPECIALES ",)
        ),
        "stock_snapshots": [
            (day, *entry)
            for day in snapshot_dates
            for entry in random_stock_entries(70)
        ],
        "previous_stock": random_stock_entries(50),
    }
    return {
        table: rng.sample(rows, len(rows)) for table, rows in tables.items()
    } | make_site_tables()


def site_files() -> dict[int, dict[str, bytes | str]]:
    """Build raw files for six sites. Sites 1 and 2 can be processed; the rest each have one fatal error."""
    valid_files = {
        "REPT_STOCK_20240107.xlsx": stock_workbook(("A1", "VES", 1, 0, 1)),
        "REPT_STOCK_20240108.xlsx": stock_workbook(*SHOP_STOCK),
        "base_total.xlsx": make_workbook(
            [
                [
                    " LINEA ",
                    "codigo",
                    "MARCA",
                    "NOMBRE",
                    None,
                    "PRECIO",
                    "FLG_INACTIVO",
                    "CODIGO",
                ],
                ["ESCRITURA ", "A1", "Sol", "Lápiz & <Co>", "stray", 2.5, 1, "ignored"],
                None,
                ["PELOTAS", "B 2", None, "Pelota", None, "junk"],
                ["ESCRITURA", "007", None, "Borrador"],
                ["PINTURA", "C3", None, "Témpera", None, 4],
                ["OTROS", "A1", None, "Duplicado"],
                ["OTROS", " ", None, "Sin código"],
            ]
        ),
        "codigos_generales.xlsx": make_workbook(
            [
                ["CODIGO", "orden", " UNID_MASTER"],
                ["A1", 2, 12],
                ["007", "x"],
                ["B2", 1],
                [7, 1],
            ],
            False,
        ),
        "codigos_especiales.xlsx": make_workbook(
            [
                ["motivo", "codigo", "u_por_caja"],
                ["promo", "C3", 24],
                [None, "X0"],
                [" ", "A1", 48],
            ]
        ),
        "lineas_a_procesar.xlsx": make_workbook(
            [
                ["LINEA"],
                ["ESCRITURA"],
                ["ESPECIALES"],
                [" PELOTAS"],
                ["ESCRITURA "],
                [" "],
            ]
        ),
    }
    state_files = {
        "previous_stock.json": '{"A1": 1, " A1": 3.9, "B2": "7", "C3": 2, "C 3": null, " ": 4}',
        "stock_snapshot_2024-01-07.json": '{"A1": 10, "B2": [9], "\\u00d11": -2.5, "C3": true}',
        "stock_snapshot_2024-01-01.json": (
            ' {"A1": 2e1, "B2": {"VES": 1}, "C3": " 2 ", "007": 1e15}\n'
        ),
        "stock_snapshot_2024-01-02.json": '{"A1": 5, "B2"',
        "stock_snapshot_2024-01-03.json": '{"A1": 5} and more',
        "stock_snapshot_2024-01-04.json": '[{"A1": 5}]',
        "stock_snapshot_2024-01-05.json": '{"A1": 5}, {"B2": 1}',
        "stock_snapshot_2024-01-06.json": "",
        "stock_snapshot_2024-02-30.json": '{"A1": 5}',
        "stock_snapshot_2024-01-06 (1).json": '{"A1": 5}',
    }
    master_with_nulls = make_workbook(
        [["CODIGO", "NOMBRE", "LINEA"], ["A1", None, "PELOTAS"], ["N1", "New"]]
    )
    return {
        1: valid_files | state_files | {"~$base_total.xlsx": b"lock file"},
        2: valid_files
        | {
            "REPT_STOCK_20240107.xlsx": b"<html>Service unavailable</html>",
            "REPT_STOCK_20240108.xlsx": stock_workbook(
                ("A1", "VES", 4, 1, 3), ("A1", "N", 1, 0, 1)
            ),
            "base_total.xlsx": master_with_nulls,
            "previous_stock.json": "{'A1': 1}",
            "stock_snapshot_2024-01-08.json": '{"A1": 77}',
        },
        3: valid_files
        | {"REPT_STOCK_20240108.xlsx": valid_files["REPT_STOCK_20240108.xlsx"][:300]},
        4: valid_files
        | {
            "base_total.xlsx": make_workbook([["CODIGO", "NOMBRE"], ["A1", "Lápiz"]]),
            "REPT_STOCK_20240101.xlsx": make_workbook([["too", "narrow"]] * 13),
        },
        5: {
            name: content
            for name, content in valid_files.items()
            if "especiales" not in name
        },
        6: valid_files
        | {"lineas_a_procesar.xlsx": make_workbook([["linea"], ["ESPECIALES"]])},
    }


def make_site_tables(
    sites: dict[int, dict] | None = None, first_id: int = 1
) -> dict[str, list[tuple]]:
    """Convert raw site files to ``site_workbooks`` and ``site_json_files`` rows."""
    files = [
        (site_id, name, MORNING + timedelta(minutes=site_id % 3), content)
        for site_id, files_by_name in (sites or site_files()).items()
        for name, content in files_by_name.items()
    ]
    rows = [(file_id, *file) for file_id, file in enumerate(files, first_id)]
    return {
        "site_workbooks": [row for row in rows if isinstance(row[-1], bytes)],
        "site_json_files": [row for row in rows if isinstance(row[-1], str)],
    }


def write_site_folders(root: Path, sites: dict[int, dict]) -> str:
    """Write each site's raw files to a ``site_id=<id>`` partition directory under ``root``."""
    for site_id, files_by_name in sites.items():
        (root / f"site_id={site_id}").mkdir(parents=True)
        for name, content in files_by_name.items():
            payload = content.encode() if isinstance(content, str) else content
            (root / f"site_id={site_id}" / name).write_bytes(payload)
    return str(root)
