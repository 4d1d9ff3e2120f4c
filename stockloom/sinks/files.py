"""Write binary files, such as workbooks, with explicit file names, and read them back."""

import posixpath
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from stockloom.folders import Folder
from stockloom.runtime import parallelism
from stockloom.sinks.tables import VersionedTable

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def publish_files(files_df: DataFrame, folder: Folder) -> None:
    """Replace the set of files in a versioned folder."""
    with VersionedTable(folder).draft() as (staging_dir, commit):
        force_evaluation(write_staged_files(files_df, staging_dir))
        commit()


def write_staged_files(files_df: DataFrame, staging_dir: Folder) -> DataFrame:
    """Write each ``payload`` to ``staging_dir`` and return each file's relative ``path``.

    Consecutive rows in a partition with the same path are chunks of one file. The write is lazy
    and runs on executors each time the result is evaluated.
    """
    staging_dir.create()
    uri = staging_dir.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["payload"])
        )
        for path, chunks in groupby(rows, itemgetter(0)):
            with new_file(uri, path) as stream:
                for _, payload in chunks:
                    stream.write(payload.as_buffer())
            yield pa.record_batch({"path": [path]})

    return files_df.select("path", "payload").mapInArrow(write_partition, "path string")


def read_payloads(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Replace each relative ``path`` with that file's ``payload``, without listing ``folder``."""
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            metadata = batch.drop_columns("path")
            for index, path in enumerate(batch["path"].to_pylist()):
                with file_system.open_input_file(f"{root}/{path}") as stream:
                    payload = pa.array([stream.read()], pa.binary())
                yield metadata.take([index]).append_column("payload", payload)

    schema = StructType(
        [*files_df.drop("path").schema, StructField("payload", BinaryType())]
    )
    df = files_df.repartition(parallelism(folder.spark), "path").mapInArrow(
        read_partition, schema
    )
    # Hint a sort-merge join: Spark estimates size from the paths and would broadcast the payloads.
    return df.hint("merge")


@contextmanager
def new_file(folder_uri: str, path: str) -> Iterator[BinaryIO]:
    """Open a temporary file and rename it on success, so a failed task leaves no partial target."""
    file_system, root = FileSystem.from_uri(folder_uri)
    temp_path = f"{root}/_{uuid.uuid4().hex}"
    target_path = f"{root}/{path}"
    with file_system.open_output_stream(temp_path) as stream:
        yield stream
    file_system.create_dir(posixpath.dirname(target_path))
    file_system.move(temp_path, target_path)


def force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` with the no-op sink to trigger the file writes in its tasks."""
    df.write.format("noop").mode("append").save()
