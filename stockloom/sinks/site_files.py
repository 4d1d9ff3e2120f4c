"""Versioned per-site output files. Each file stays live until a later run replaces it."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockloom.folders import Folder
from stockloom.runtime import run_concurrently, create_local_df, materialize_as_table
from stockloom.sinks.files import read_payloads, write_staged_files
from stockloom.sinks.tables import LEDGER, LedgeredParts

_INDEX = "_live/files"
_INDEX_SCHEMA = "site_id bigint, file_name string, version int"
_FILE_KEY = ["site_id", "file_name"]
_PATH = "concat('site_id=', site_id, '/', file_name)"


class SiteFiles(LedgeredParts):
    """Files stored under ``version=N/site_id=S``. The latest per site and file name is live.

    A version contains only the files written by its run, so unchanged sites add no file writes.
    An index of all live files is committed atomically with each version. The index is built from
    the output of the write tasks, because listing one folder per site on the driver is slow.
    """

    label = "version"

    def publish(
        self, *builders: Callable[[], DataFrame], ledger: DataFrame | None = None
    ) -> Folder:
        """Write the files from all ``builders`` concurrently and return the new version's folder.

        Each builder returns ``site_id``, ``file_name`` and ``payload``. The chunks of a file must
        be in consecutive rows.
        """
        spark = self.folder.spark
        version = self.next_number()
        with self.folder.staging() as staging_dir:
            draft = staging_dir / "draft"
            draft.create()
            writers = [
                partial(_write_files, builder, draft, version) for builder in builders
            ]
            index_dfs = (
                run_concurrently(spark, *writers)
                if writers
                else [create_local_df(spark, [], _INDEX_SCHEMA)]
            )
            written_df = reduce(DataFrame.union, index_dfs)
            unchanged_df = self.live().join(written_df, _FILE_KEY, "left_anti")
            written_df.unionByName(unchanged_df).hint("rebalance").write.parquet(
                (draft / _INDEX).path
            )
            if ledger is not None:
                self._folded(ledger, version).write.parquet((draft / LEDGER).path)
            draft.move_to(self._part(version))
        return self._part(version)

    def live(self) -> DataFrame:
        """Return the live ``version`` for each site and file name."""
        latest_index = [self._part(version) / _INDEX for version in self.numbers()[-1:]]
        return self._read(latest_index, _INDEX_SCHEMA)

    def read(self, file_name: str, since: int = 0) -> DataFrame:
        """Read the ``payload`` of each site's live ``file_name`` without opening older versions.

        Files written before version ``since`` are excluded.
        """
        live_df = self.live().filter(
            (col("file_name") == file_name) & (col("version") >= since)
        )
        path = f"printf('{self._part_name}/%s', version, {_PATH})"
        files_df = live_df.selectExpr(
            f"xxhash64({path}) AS file_id", "site_id", f"{path} AS path"
        )
        return read_payloads(files_df, self.folder)


def _write_files(
    make: Callable[[], DataFrame], draft: Folder, version: int
) -> DataFrame:
    """Write the files returned by ``make`` and return their index entries."""
    paths_df = write_staged_files(
        make().selectExpr(f"{_PATH} AS path", "payload"), draft
    )
    return materialize_as_table(paths_df).selectExpr(
        "bigint(regexp_extract(path, '^site_id=([^/]+)/')) AS site_id",
        "substring_index(path, '/', -1) AS file_name",
        f"{version} AS version",
    )
