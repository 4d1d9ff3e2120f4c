"""Run pipeline stages with checkpoints, so an interrupted run loses only the stage in progress."""

import hashlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, struct

from stockloom.llm.corpus import freeing_shuffles, read_table, table_path
from stockloom.runtime import OutputDir, output_folder, scratch_scope

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    input_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: OutputDir = None,
    *,
    ordered: str | None = None,
) -> DataFrame:
    """Run named stages in order on ``documents`` in ``input_dir`` and return the final result.

    Each result is committed atomically as a Parquet checkpoint in ``output_dir`` and read back by
    the next stage. The checkpoint name includes a hash of the input files' metadata and the stage
    names so far, so a rerun resumes after the last completed stage, while a changed input or stage
    list is recomputed. If a stage's code or settings change, rename it or use a new ``output_dir``.

    The output of the stage named by ``ordered`` gets a ``position`` column with its write order,
    so later stages need not preserve or restore that order. A stage's scratch data is released
    once its result is committed. Without ``output_dir``, results last until the application ends.
    """
    output = output_folder(spark, output_dir)
    docs = read_table(spark, input_dir, "documents")
    lineage = hashlib.sha256(
        _get_table_signature(spark, table_path(input_dir, "documents")).encode()
    )
    for stage_number, (name, stage) in enumerate(stages, 1):
        lineage.update(f"\n{name}".encode())
        checkpoint = output / f"{stage_number}_{name}-{lineage.hexdigest()[:12]}"
        if not checkpoint.exists():
            with scratch_scope(), output.staging() as staging_dir:
                result_df = stage(spark, docs, input_dir)
                with freeing_shuffles(spark):
                    result_df.write.parquet(staging_dir.path)
                staging_dir.move_to(checkpoint)
        docs = spark.read.parquet(checkpoint.path)
        log.info("Stage %s: %d rows in %s", name, docs.count(), checkpoint)
        if name == ordered:
            docs = _with_position(docs)
    return docs


def _with_position(df: DataFrame) -> DataFrame:
    """Add a ``position`` column that sorts rows in the order they were written.

    Spark reads the largest files first, but the part-file numbers reflect the write order.
    """
    metadata = df.metadataColumn("_metadata")
    task, part = (
        regexp_extract(metadata["file_name"], r"^part-(\d+)-.*c(\d+)\.", group).cast(
            "int"
        )
        for group in (1, 2)
    )
    position = struct(
        task.alias("task"), part.alias("file"), metadata["row_index"].alias("row")
    )
    return df.withColumn("position", position)


def _get_table_signature(spark: SparkSession, path: str) -> str:
    """Hash the path, size and modification time of a table's files without opening them."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )
