"""Tables with atomic replace, append and upsert operations."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.operators.dedupe import last_per_key
from stockloom.runtime import Schema, as_struct, create_local_df

# The ledger of a partition's inputs is stored inside that partition, so both commit atomically.
LEDGER = "_ledger/entries"


class Totals(NamedTuple):
    """The row count and total reference stock of an output."""

    row_count: int = 0
    stock_sum: int = 0


def compute_totals(df: DataFrame, stock_expr: str) -> Totals:
    """Count the rows of ``df`` and sum the SQL expression ``stock_expr`` in a separate pass."""
    return Totals(*df.agg(*_metrics(stock_expr)).collect()[0])


def observe_totals(
    df: DataFrame, stock_expr: str
) -> tuple[DataFrame, Callable[[], Totals]]:
    """Collect totals while ``df`` is written directly to files. Call the getter after the write."""
    observation = Observation()
    return df.observe(observation, *_metrics(stock_expr)), lambda: Totals(
        **observation.get
    )


def _metrics(stock_expr: str) -> list[Column]:
    return aliased_exprs(
        row_count="count(1)", stock_sum=f"coalesce(sum({stock_expr}), 0)"
    )


class _NumberedParts:
    """Base class for tables stored as partition folders named ``<label>=<number>``."""

    label: str
    # Compaction interval: compacted data is written in full to every partition whose number is a
    # multiple of this value.
    fold_every = 8

    def __init__(self, folder: Folder):
        self.folder = folder

    def numbers(self) -> list[int]:
        return sorted(map(int, self.folder.partition_values(self.label)))

    def exists(self) -> bool:
        return bool(self.numbers())

    @property
    def _part_name(self) -> str:
        return f"{self.label}=%06d"

    def _part(self, number: int) -> Folder:
        return self.folder / (self._part_name % number)

    def next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def _next_part(self) -> Folder:
        return self._part(self.next_number())

    def _parts_since_fold(self) -> list[Folder]:
        numbers = self.numbers()
        last_compacted = max(
            (n for n in numbers if n % self.fold_every == 0), default=0
        )
        return [self._part(number) for number in numbers if number >= last_compacted]

    def _add(
        self,
        part: Folder,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        ledger: DataFrame | None = None,
    ) -> None:
        with self.folder.staging() as staging_dir:
            df.write.parquet(staging_dir.path, partitionBy=list(partition_by))
            if ledger is not None:
                ledger.write.parquet((staging_dir / LEDGER).path)
            staging_dir.move_to(part)

    def _read(
        self, folders: Sequence[Folder], schema: Schema, **options: str
    ) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            return create_local_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .options(**options)
            .parquet(*[f.path for f in folders])
        )


class VersionedTable(_NumberedParts):
    """A table that is fully replaced on each run. The highest ``version=N`` folder is current.

    Unlike an in-place overwrite, a failed run leaves the last good version intact, readers never
    see a partial write, and the new version can be computed from the previous one.
    """

    label = "version"

    def current(self) -> Folder | None:
        """Return the current version's folder, or ``None`` if there is none."""
        return next(iter(self._current()), None)

    def _current(self) -> list[Folder]:
        return [self._part(version) for version in self.numbers()[-1:]]

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        ledger: DataFrame | None = None,
    ) -> DataFrame:
        """Publish ``df`` as a new Parquet version and read it back."""
        part = self._next_part()
        self._add(part, df, partition_by, ledger)
        return self._read([part], df.schema)

    @contextmanager
    def draft(self) -> Iterator[tuple[Folder, Callable[[], None]]]:
        """Yield a staging folder for any format and a callback that commits it as a new version."""
        with self.folder.staging() as staging_dir:
            yield staging_dir, lambda: staging_dir.move_to(self._next_part())

    def read(self, schema: Schema) -> DataFrame:
        """Read the current Parquet version, or return an empty DataFrame if there is none."""
        return self._read(self._current(), schema)

    def ledger(self, schema: Schema) -> DataFrame:
        return self._read([part / LEDGER for part in self._current()], schema)


class LedgeredParts(_NumberedParts):
    """A table in which either every partition has a ledger or none does.

    Ledgers are compacted periodically, so only a few need to be read.
    """

    def ledger(self, schema: Schema) -> DataFrame:
        return self._read(self._ledgers(), schema)

    def not_in_ledger(self, df: DataFrame, key: str) -> DataFrame | None:
        """Return rows whose ``key`` is not in the ledger, or ``None`` if there is nothing to add."""
        if not self.exists():
            return df
        new_df = df.join(self.ledger(df.select(key).schema), key, "left_anti")
        return None if new_df.isEmpty() else new_df

    def _ledgers(self) -> list[Folder]:
        return [part / LEDGER for part in self._parts_since_fold()]

    def _folded(self, ledger: DataFrame, number: int) -> DataFrame:
        """Return the ledger for partition ``number``, with earlier entries if compaction is due."""
        if number % self.fold_every or not self.exists():
            return ledger
        ledger_paths = [folder.path for folder in self._ledgers()]
        existing_df = self.folder.spark.read.parquet(*ledger_paths, mergeSchema=True)
        return existing_df.unionByName(ledger, allowMissingColumns=True)


class AppendedTable(LedgeredParts):
    """An append-only Parquet table, written in whole batches and partitioned by ``batch``."""

    label = "batch"

    def append(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        ledger: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Append a batch. An existing ``batch`` is skipped, which makes replays idempotent."""
        batch_id = self.next_number() if batch is None else batch
        if not self._part(batch_id).exists():
            batch_ledger = None if ledger is None else self._folded(ledger, batch_id)
            self._add(self._part(batch_id), df, partition_by, batch_ledger)

    def read(self, schema: Schema) -> DataFrame:
        struct = as_struct(schema)
        return self._read([self.folder] if self.exists() else [], struct).select(
            *struct.names
        )


class UpsertTable(_NumberedParts):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Rows are deduplicated by key, keeping the last one by the SQL expressions in ``order_by``
    (the upsert number by default). The first upsert and every ``fold_every``-th after it write
    the full table, so a read merges at most that many partitions and older ones can be expired.
    """

    label = "upsert"

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        keys: Sequence[str],
        order_by: Sequence[str] = (label,),
    ):
        super().__init__(folder)
        self.schema = as_struct(schema)
        self.keys = keys
        self.newest = order_by

    def upsert(self, changes_df: DataFrame) -> None:
        """Insert or update the rows of ``changes_df``, which must have unique keys."""
        upsert_id = max(self.numbers(), default=-1) + 1
        df = changes_df.select(*self.schema.names)
        if upsert_id and upsert_id % self.fold_every == 0:
            incoming_df = df.selectExpr("*", f"{upsert_id} AS {self.label}")
            df = self._resolve(
                self._read_parts(self._parts_since_fold()).unionByName(incoming_df)
            )
        self._add(self._part(upsert_id), df)

    def read(self) -> DataFrame:
        parts = self._parts_since_fold()
        if len(parts) <= 1:
            return self._read(parts, self.schema)
        return self._resolve(self._read_parts(parts))

    def _read_parts(self, parts: Sequence[Folder]) -> DataFrame:
        return self._read(parts, self.schema, basePath=self.folder.path)

    def _resolve(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, self.newest).select(*self.schema.names)
