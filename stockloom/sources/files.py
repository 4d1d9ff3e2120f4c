"""Load folders of raw files as DataFrames with one row per file."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockloom.operators.dedupe import last_per_key
from stockloom.operators.skew import MAX_BROADCAST_BYTES, broadcast_if_small

_ID_BYTES = 8
_MAX_SITES_IN_FILTER = 1_000


def read_site_files(
    spark: SparkSession, folder: str | PathLike
) -> dict[str, DataFrame]:
    """Read the ``.xlsx`` and ``.json`` files under ``folder`` as ``Inventory`` tables.

    The site ID comes from a ``site_id=N`` folder in the path and defaults to 0. The modification
    time is used as ``landed_ts``, and a modified file is treated as a new file. Spark does not
    list zero-byte files, so they are treated as missing.
    """
    json_df = load_site_files(spark, str(folder), "*.json")
    return {
        "site_workbooks": load_site_files(spark, str(folder), "*.xlsx"),
        "site_json_files": json_df.selectExpr(
            "* EXCEPT (payload)", "string(payload) AS body"
        ),
    }


def load_site_files(
    spark: SparkSession, paths: str | list[str], pattern: str = "*"
) -> DataFrame:
    """Load ``paths`` recursively, returning one row per file whose name matches ``pattern``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(paths).selectExpr(
        "xxhash64(path, modificationTime) AS file_id",
        "coalesce(try_cast(regexp_extract(path, '/site_id=(-?[0-9]+)/') AS bigint), 0) AS site_id",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS landed_ts",
        "content AS payload",
    )


def filter_by_sites(rows: DataFrame, sites: DataFrame) -> DataFrame:
    """Filter ``rows`` to ``sites``. A small set uses an IN predicate to allow pruning by site."""
    site_ids_df = sites.select("site_id").distinct()
    site_ids = [site_id for (site_id,) in site_ids_df.take(_MAX_SITES_IN_FILTER + 1)]
    if len(site_ids) <= _MAX_SITES_IN_FILTER:
        return rows.filter(col("site_id").isin(site_ids))
    site_ids_df = broadcast_if_small(site_ids_df, MAX_BROADCAST_BYTES // _ID_BYTES)
    return rows.join(site_ids_df, "site_id", "left_semi")


def get_latest_files(files_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return metadata for the last file by name in each group, breaking ties by latest arrival."""
    return last_per_key(
        files_df.drop("payload", "body"), by, ["file_name", "landed_ts", "file_id"]
    )


def fetch_selected_files(files_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Filter to the files in ``selected_df``, broadcasting their IDs to avoid shuffling content.

    Millions of IDs are too many to broadcast, so the join then needs a shuffle. In that case,
    files older than the oldest selected file are filtered out first.
    """
    ids_df = selected_df.select("file_id")
    hinted_ids_df = broadcast_if_small(ids_df, MAX_BROADCAST_BYTES // _ID_BYTES)
    if hinted_ids_df is ids_df:
        files_df = files_df.filter(
            col("landed_ts") >= selected_df.agg(F.min("landed_ts")).scalar()
        )
    return files_df.join(hinted_ids_df, "file_id", "left_semi")
