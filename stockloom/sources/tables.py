"""Input table schemas and readers.

Manually entered values are ingested as strings and cleaned downstream. ``pos`` is a row's position
in its source. It breaks ties between duplicate keys, since storage does not guarantee row order.
"""

import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stockloom.folders import Folder
from stockloom.operators.columns import conform_to_schema, require_columns
from stockloom.runtime import create_local_df

SOURCE_FILE_EXPR = "_metadata.file_path AS file"

_TEXT = StringType()
_WHOLE = LongType()
_TIME = TimestampNTZType()

# Types are not inferred for text formats, as that would strip leading zeros from codes.
_READ_OPTIONS = {
    "parquet": {},
    "orc": {},
    "csv": {"header": True, "escape": '"', "multiLine": True},
    "json": {"primitivesAsString": True},
}
TABLE_FORMATS = tuple(_READ_OPTIONS)


@dataclass(frozen=True)
class TableSpec:
    """The required and optional columns of an input table."""

    required: dict[str, DataType]
    optional_text: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        types = self.required | dict.fromkeys(self.optional_text, _TEXT)
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )


_FILE_COLUMNS = {
    "file_id": _WHOLE,
    "site_id": _WHOLE,
    "file_name": _TEXT,
    "landed_ts": _TIME,
}
_ENTRY_COLUMNS = {"pos": _WHOLE, "sku": _TEXT, "stock": _WHOLE}

TABLES = {
    "stock_rows": TableSpec(
        {"report_ts": _TIME, "pos": _WHOLE, "landed_ts": _TIME}
        | dict.fromkeys(("sku", "warehouse", "total", "reserved", "available"), _TEXT),
        ("item_name",),
    ),
    "product_master": TableSpec(
        {"pos": _WHOLE, "sku": _TEXT, "name": _TEXT, "line": _TEXT},
        ("ean", "ean_14", "price", "unit_kg", "inactive", "discontinued"),
    ),
    "general_catalog": TableSpec(
        {"pos": _WHOLE, "sku": _TEXT}, ("sort_order", "units_per_box")
    ),
    "special_catalog": TableSpec(
        {"pos": _WHOLE, "sku": _TEXT}, ("sort_order", "units_per_box", "reason")
    ),
    "report_lines": TableSpec({"pos": _WHOLE, "line": _TEXT}),
    "stock_snapshots": TableSpec({"snapshot_date": DateType()} | _ENTRY_COLUMNS),
    "previous_stock": TableSpec(_ENTRY_COLUMNS),
    "site_workbooks": TableSpec(_FILE_COLUMNS | {"payload": BinaryType()}),
    "site_json_files": TableSpec(_FILE_COLUMNS | {"body": _TEXT}),
}
DAILY_INPUTS = tuple(name for name in TABLES if not name.startswith("site_"))
# History and state do not exist yet on the first run.
OPTIONAL_TABLES = frozenset({"stock_snapshots", "previous_stock", "site_json_files"})


def table_location(
    data_folder: Folder, table_name: str, file_format: str = "parquet"
) -> Folder:
    """Return a table's location in a data folder, either a single file or a directory."""
    return data_folder / f"{table_name}.{file_format}"


def enforce_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate required columns and conform ``df`` to the declared schema of ``table_name``.

    Validation comes first because a reader given an explicit schema silently fills missing columns
    with nulls, which would make a run publish all zeros.
    """
    spec = TABLES[table_name]
    return conform_to_schema(
        require_columns(df, spec.required, table_name), spec.schema
    )


def read_table(
    location: Folder, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table and enforce its declared schema."""
    reader = location.spark.read.format(file_format).options(
        **_READ_OPTIONS[file_format]
    )
    return enforce_schema(reader.load(location.path), table_name)


@dataclass(frozen=True)
class TableFiles:
    """File-level access to the table ``name``, for jobs that prune files before reading them.

    ``location`` is a directory, a single file or a glob pattern. If ``as_streamed``, the declared
    schema is applied on read, as in :func:`stream_table`; otherwise reads match :func:`read_table`.
    """

    location: Folder
    name: str
    file_format: str = "parquet"
    as_streamed: bool = False

    def listing(self) -> DataFrame:
        """List each current ``file`` with a ``stamp``, a hash of its size and modification time."""
        stamp_expr = "xxhash64(length, modificationTime) AS stamp"
        files = self.location.spark.read.load(self.location.path, "binaryFile")
        return files.selectExpr(SOURCE_FILE_EXPR, stamp_expr)

    def read(self, selected_files: DataFrame) -> DataFrame:
        """Read ``selected_files`` without listing any others, adding the source ``file`` column."""
        spark = self.location.spark
        schema = TABLES[self.name].schema
        # Collecting is safe, as Spark holds the input file paths on the driver anyway.
        file_uris = selected_files.select("file").toArrow()["file"].to_pylist()
        if not file_uris:
            return create_local_df(
                spark, [], StructType([*schema, StructField("file", _TEXT)])
            )
        options = dict(_READ_OPTIONS[self.file_format])
        if self.as_streamed:
            options |= {"schema": schema, "enforceSchema": False}
        if "*" not in self.location.path and not self.location.is_file():
            options["basePath"] = self.location.path
        paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri)) for uri in file_uris]
        df = spark.read.load(paths, self.file_format, **options)
        return enforce_schema(
            df.drop("file").selectExpr("*", SOURCE_FILE_EXPR), self.name
        )


def stream_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's files as they arrive, oldest first.

    ``path`` is a directory, a single file, or a glob such as ``inbox/*`` for landing directories.
    """
    location = Folder(spark, path)
    if "*" not in location.path and location.is_file():
        # The file stream source accepts a directory or a glob, but not a plain file path.
        parent, separator, file_name = location.path.rpartition("/")
        path = f"{parent}{separator}{{{file_name}}}"
    # By default Spark ignores files a week older than the latest, but late files must be processed.
    options = {
        "maxFileAge": "36500d",
        "enforceSchema": False,
        **_READ_OPTIONS[file_format],
    }
    if files_per_batch:
        options["maxFilesPerTrigger"] = files_per_batch
    return spark.readStream.load(
        str(path), file_format, TABLES[table_name].schema, **options
    )
