"""Spark runtime utilities for shared storage and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from os import PathLike

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stockloom.errors import StockloomError
from stockloom.folders import Folder, ScratchSpace

OutputDir = str | PathLike | None
Schema = StructType | str

_SCOPE_SCRATCH: ContextVar[list[ScratchSpace]] = ContextVar(
    "scratch of the current scope"
)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder that
    lasts as long as the application.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not _is_local_mode(spark):
            raise StockloomError(
                "Set spark.checkpoint.dir to a folder shared by all executors"
            )
        path = Folder(spark, tempfile.gettempdir()).throwaway().path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def output_folder(spark: SparkSession, output_dir: OutputDir) -> Folder:
    """Return the job's output folder: ``output_dir``, or a temporary shared one for a trial run."""
    return (
        shared_folder(spark).throwaway()
        if output_dir is None
        else Folder(spark, output_dir)
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch data written in this scope, including by :func:`run_concurrently`.

    Without a scope, scratch data is kept until the application ends, so a streaming job never frees
    it. DataFrames materialized in the scope must not be used after it exits. Other threads are not
    affected.
    """
    scratch_dirs: list[ScratchSpace] = []
    token = _SCOPE_SCRATCH.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPE_SCRATCH.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a new shared folder for intermediate data."""
    scratch_dir = shared_folder(spark).throwaway()
    _SCOPE_SCRATCH.get([]).append(scratch_dir)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scratch_dirs := _SCOPE_SCRATCH.get(None)) is not None:
        checkpoint_path = (
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        scratch_dirs.append(ScratchSpace(rows.sparkSession, checkpoint_path))
    return checkpointed_df


def materialize_as_table(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to give Spark size statistics and pruning."""
    path = (scratch_folder(rows.sparkSession) / "rows").path
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses all cores, allowing for a cluster still scaling up."""
    cores = spark.sparkContext.defaultParallelism
    if _is_local_mode(spark):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results once all finish."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def as_struct(schema: Schema) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: Schema
) -> DataFrame:
    """Create a small or empty DataFrame that Spark can optimize and scan without Python workers."""
    struct = as_struct(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
