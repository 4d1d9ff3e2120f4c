"""Parse daily snapshot and previous-run state files, each a JSON object mapping SKU to stock."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stockloom.functions.dates import snapshot_date_from_name
from stockloom.functions.numbers import to_quantity
from stockloom.functions.text import clean_code
from stockloom.sources.files import fetch_selected_files, get_latest_files

PREVIOUS_RUN_FILE = "previous_stock.json"


def parse_json_objects(files: DataFrame) -> DataFrame:
    """Replace ``body`` with its key-value ``pairs``, or null if not exactly one JSON object."""
    # from_json ignores anything after the first value. Wrap the body in an array ending with a
    # sentinel, so trailing content either causes a syntax error or displaces the sentinel.
    parse_expr = """from_json(
        concat('[', body, ', {"end of file": ""}]'),
        'array<map<string, string>>',
        map('allowSingleQuotes', 'false')
    )"""
    is_valid_expr = "size(parsed) = 2 AND get(parsed, 1)['end of file'] = ''"
    return files.selectExpr("* EXCEPT (body)", f"{parse_expr} AS parsed").selectExpr(
        "* EXCEPT (parsed)",
        f"if({is_valid_expr}, map_entries(get(parsed, 0)), NULL) AS pairs",
    )


def extract_stock_entries(parsed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract ``sku`` and ``stock`` from each parsed file, identified by ``keys``.

    Duplicate SKUs keep their last value. If that value is not numeric, only that SKU is dropped.
    """
    pairs_df = parsed_df.selectExpr(*keys, "posexplode_outer(pairs) AS (pos, pair)")
    typed_df = pairs_df.select(
        *keys,
        "pos",
        clean_code("pair.key").alias("sku"),
        to_quantity("pair.value").alias("stock"),
    )
    deduplicated_df = typed_df.groupBy(*keys, "sku").agg(
        expr("max_by(stock, pos) AS stock")
    )
    return deduplicated_df.filter("sku IS NOT NULL AND stock IS NOT NULL")


def previous_run_entries(files: DataFrame) -> DataFrame:
    """Return each site's stock from its previous run. A missing or corrupt file yields no rows."""
    state_files_df = files.filter(col("file_name") == PREVIOUS_RUN_FILE)
    latest_df = fetch_selected_files(
        state_files_df, get_latest_files(state_files_df, ["site_id"])
    )
    return extract_stock_entries(parse_json_objects(latest_df), ["site_id"])


def find_snapshot_files(files: DataFrame) -> DataFrame:
    """Return metadata for candidate snapshot files, deduplicated by site and file name.

    Every file except the previous-run state is a candidate.
    """
    candidates_df = files.filter(col("file_name") != PREVIOUS_RUN_FILE)
    return get_latest_files(candidates_df, ["site_id", "file_name"])


def parse_snapshot_files(files: DataFrame) -> DataFrame:
    """Parse files and derive ``snapshot_date`` from their names. Invalid ones get a ``cause``."""
    dated_df = files.withColumn("snapshot_date", snapshot_date_from_name("file_name"))
    return parse_json_objects(dated_df).selectExpr(
        "*",
        """CASE WHEN snapshot_date IS NULL THEN 'The name is not that of a snapshot of a real date'
                WHEN pairs IS NULL THEN 'The content is not one whole JSON object'
           END AS cause""",
    )


def extract_snapshot_entries(parsed_df: DataFrame) -> DataFrame:
    """Extract ``site_id``, ``snapshot_date``, ``sku`` and ``stock`` from parsed snapshot files."""
    dated_df = parsed_df.filter("snapshot_date IS NOT NULL")
    return extract_stock_entries(
        dated_df, ["site_id", "file_name", "snapshot_date"]
    ).drop("file_name")
