"""Extract raw tables from a DataFrame of binary Excel workbooks.

Python is only used to unzip each file and read its cells. Column mapping, validation and type
casting are done with Spark column expressions.
"""

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    get,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stockloom import xlsx
from stockloom.functions.base import aliased_exprs
from stockloom.functions.text import non_blank, strip
from stockloom.operators.master import PRODUCT_FIELDS, REQUIRED_FIELDS
from stockloom.runtime import parallelism

# File name regex for each workbook kind.
FILE_NAMES = {
    "stock": r"REPT_STOCK_.*\.xlsx",
    "master": r"base_total\.xlsx",
    "general": r"codigos_generales\.xlsx",
    "special": r"codigos_especiales\.xlsx",
    "lines": r"lineas_a_procesar\.xlsx",
}
KINDS = tuple(FILE_NAMES)

# A stock report has ten banner rows and a header; its columns are mapped by zero-based index.
STOCK_HEADER_ROW = 11
STOCK_COLUMNS = {
    "sku": 1,
    "item_name": 2,
    "warehouse": 9,
    "total": 13,
    "reserved": 16,
    "available": 18,
}

# The other kinds have their headers in row 1, in either of these spellings.
HEADERS = {
    "sku": ("CODIGO", "codigo"),
    "name": ("NOMBRE", "nombre"),
    "line": ("LINEA", "linea"),
    "ean": ("COD_EAN", "ean"),
    "ean_14": ("COD_EAN_14", "ean_14"),
    "price": ("PRECIO", "precio"),
    "unit_kg": ("CAN_KG_UM", "can_kg_um"),
    "sort_order": ("ORDEN", "orden"),
    "units_per_box": ("UNID_MASTER", "u_por_caja"),
    "reason": ("MOTIVO", "motivo"),
}
MASTER_FLAG_HEADERS = ("FLG_INACTIVO", "FLG_DESCONTINUADO")

_CATALOG_FIELDS = ("sku", "sort_order", "units_per_box", "reason")
FIELDS = {
    "master": PRODUCT_FIELDS,
    "general": _CATALOG_FIELDS,
    "special": _CATALOG_FIELDS,
    "lines": ("line",),
}
REQUIRED = {
    "master": REQUIRED_FIELDS,
    "general": ("sku",),
    "special": ("sku",),
    "lines": ("line",),
}

ROWS_PER_CHUNK = 2_000
_CELLS = pa.list_(pa.string())
_ROWS = pa.list_(pa.struct([("row_no", pa.int32()), ("cells", _CELLS)]))
_SHEET = pa.schema(
    [
        ("error", pa.string()),
        ("row_count", pa.int64()),
        ("width", pa.int32()),
        ("header", _CELLS),
        ("chunk", pa.int32()),
        ("rows", _ROWS),
    ]
)


def file_kind(kinds: Sequence[str] = KINDS) -> Column:
    """Classify a workbook as one of ``kinds`` by its ``file_name``; null if none match."""
    cases = " ".join(
        rf"WHEN file_name RLIKE r'(?s)^{FILE_NAMES[k]}\z' THEN '{k}'" for k in kinds
    )
    return expr(f"CASE {cases} END")


def filter_by_kinds(files: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Filter to files matching one of ``kinds`` and add a ``kind`` column."""
    return files.withColumn("kind", file_kind(kinds)).where("kind IS NOT NULL")


def open_workbooks(files: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Replace each file's ``payload`` with its first sheet's ``rows``, in chunks numbered from 0.

    Every chunk carries the sheet metadata (``row_count``, ``width``, and row 1 as ``header``), so
    downstream steps never join rows back to their file. A file that cannot be fully parsed yields
    one chunk with an ``error`` and no rows. Files are repartitioned evenly first, as parsing them
    costs far more than shuffling them.
    """

    def parse_sheet(payload: bytes) -> tuple[dict, list[pa.Array]]:
        metadata = {"error": None, "row_count": 0, "width": 0, "header": []}
        chunks = []
        try:
            rows = xlsx.iter_first_sheet_rows(payload)
            while chunk := list(itertools.islice(rows, rows_per_chunk)):
                metadata["row_count"] += len(chunk)
                metadata["width"] = max(
                    metadata["width"], *(len(cells) for _, cells in chunk)
                )
                metadata["header"] = dict(chunk).get(1, metadata["header"])
                chunks.append(pa.array([chunk], _ROWS))
        except xlsx.READ_ERRORS as error:
            metadata, chunks = {"error": f"{type(error).__name__}: {error}"}, []
        return metadata, chunks or [pa.array([[]], _ROWS)]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_info = batch.drop_columns("payload")
            for index, payload in enumerate(batch["payload"]):
                metadata, chunks = parse_sheet(payload.as_py())
                for chunk_id, rows in enumerate(chunks):
                    sheet = pa.RecordBatch.from_pylist(
                        [metadata | {"chunk": chunk_id}], _SHEET
                    )
                    columns = [
                        *file_info.take([index]).columns,
                        *sheet.columns[:-1],
                        rows,
                    ]
                    yield pa.record_batch(
                        columns, names=file_info.schema.names + _SHEET.names
                    )

    schema = StructType([*files.drop("payload").schema, *from_arrow_schema(_SHEET)])
    # Spark sizes partitions by bytes, which would pack the compressed files into very few tasks.
    # Rehashing the ID prevents it from reusing an earlier shuffle that was sized that way.
    repartitioned = files.repartition(
        parallelism(files.sparkSession), xxhash64("file_id")
    )
    return repartitioned.mapInArrow(parse_batches, schema)


def check_workbooks(sheets: DataFrame) -> DataFrame:
    """Validate parsed workbooks of a known kind, adding ``status`` and, on failure, a ``cause``.

    ``fields`` holds the field name that each column header maps to, or null if it is unmapped.
    """
    is_master = col("kind") == "master"
    header = when(is_master, transform("header", lambda h: strip(h))).otherwise(
        col("header")
    )
    field_cases = " ".join(
        f"WHEN h IN {aliases} THEN '{f}'" for f, aliases in HEADERS.items()
    )
    required = " ".join(
        f"WHEN '{kind}' THEN {_sql_array(fields)}" for kind, fields in REQUIRED.items()
    )
    missing = f"array_join(array_except(CASE kind {required} END, fields), ', ')"
    min_stock_width = max(STOCK_COLUMNS.values()) + 1
    return (
        sheets.withColumn("header", header)
        .selectExpr("*", f"transform(header, h -> CASE {field_cases} END) AS fields")
        .selectExpr(
            "*",
            f"""CASE WHEN error IS NOT NULL THEN error
                     WHEN kind != 'stock' THEN 'No column for ' || nullif({missing}, '')
                     WHEN width < {min_stock_width} THEN 'Fewer than {min_stock_width} columns'
                END AS cause""",
        )
        .selectExpr(
            "* EXCEPT (error)",
            """CASE WHEN error IS NOT NULL THEN 'unreadable'
                    WHEN cause IS NOT NULL THEN 'missing_columns'
                    ELSE 'ok' END AS status""",
        )
    )


def read_sheets(files: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Parse and validate the workbooks of the given kinds."""
    return check_workbooks(open_workbooks(filter_by_kinds(files, kinds)))


def get_file_statuses(sheets: DataFrame) -> DataFrame:
    """Return one status row per workbook. ``data_rows`` counts rows below a valid file's header."""
    header_row = f"if(kind = 'stock', {STOCK_HEADER_ROW}, 1)"
    data_row_count = f"row_count - size(filter(rows, r -> r.row_no <= {header_row}))"
    return sheets.where("chunk = 0").selectExpr(
        "file_id",
        "site_id",
        "kind",
        "file_name",
        "landed_ts",
        "status",
        "cause",
        f"if(status = 'ok', {data_row_count}, NULL) AS data_rows",
    )


def find_missing_files(files: DataFrame) -> DataFrame:
    """Return a ``missing`` status row for each workbook kind that a site in ``files`` lacks."""
    kinds_by_site = files.groupBy("site_id").agg(
        collect_set(file_kind()).alias("kinds")
    )
    return kinds_by_site.selectExpr(
        "site_id",
        f"explode(array_except({_sql_array(KINDS)}, kinds)) AS kind",
        "'' AS file_name",
        "'missing' AS status",
        "'No such file' AS cause",
    )


def data_rows(sheets: DataFrame, kind: str) -> DataFrame:
    """Explode valid workbooks of one kind into ``row_no`` and ``cells`` below the header row."""
    valid_sheets = sheets.where(f"kind = '{kind}' AND status = 'ok'")
    rows = valid_sheets.selectExpr("* EXCEPT (rows)", "inline(rows)")
    return rows.where(f"row_no > {STOCK_HEADER_ROW if kind == 'stock' else 1}")


def extract_sheet_table(sheets: DataFrame, kind: str, *extra_cols: Column) -> DataFrame:
    """Extract one workbook kind's fields as raw strings, with the row number as ``pos``."""
    if kind == "stock":
        indices = STOCK_COLUMNS
    else:
        # If several columns map to the same field, the leftmost is used.
        indices = {
            field: f"int(array_position(fields, '{field}')) - 1"
            for field in FIELDS[kind]
        }
    values = aliased_exprs(
        pos="row_no", **{field: f"get(cells, {i})" for field, i in indices.items()}
    )
    return data_rows(sheets, kind).select(
        "file_id", "site_id", "landed_ts", *values, *extra_cols
    )


def master_extras() -> Column:
    """Return the header and cell of each master column that is neither a field nor a flag.

    Intended as an extra column for :func:`extract_sheet_table`.
    """
    positions = f"transform({_sql_array(FIELDS['master'])}, field -> array_position(fields, field))"
    return expr(f"""filter(
            transform(header, (h, i) -> named_struct('header', h, 'cell', get(cells, i))),
            (extra, i) -> extra.header NOT IN {('', *MASTER_FLAG_HEADERS)}
                AND NOT array_contains({positions}, i + 1)
        ) AS extras""")


def extra_columns() -> Column:
    """Return a key per column of a validated master or catalog, identifying its extra columns.

    The key is null for mapped fields, flags and blank headers. The two catalogs share their keys.
    ``copy`` disambiguates duplicate headers within a sheet.
    """

    def build_column_key(header: Column, index: Column) -> Column:
        is_unmapped = get("fields", index).isNull() & ~header.isin(*MASTER_FLAG_HEADERS)
        occurrence = size(F.filter(F.slice("header", 1, index), lambda h: h == header))
        in_catalog = col("kind") != "master"
        column_key = struct(
            header.alias("header"),
            in_catalog.alias("in_catalog"),
            occurrence.alias("copy"),
        )
        return when(is_unmapped & non_blank(header).isNotNull(), column_key)

    return transform("header", build_column_key)


def _sql_array(names: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, names))})"
