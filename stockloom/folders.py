"""Directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from os import PathLike

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with the operations needed to publish output."""

    def __init__(
        self, spark: SparkSession, path: str | PathLike, parent: Folder | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._parent = parent

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent is not None:
            return self._parent._file_system
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._hadoop_path.getFileSystem(hadoop_conf)

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, which resolves the same on every node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def partition_values(self, column: str) -> list[str]:
        """Return the sorted partition values of the immediate ``column=value`` subdirectories."""
        if not self.exists():
            return []
        prefix = f"{column}="
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def move_to(self, target: Folder) -> None:
        """Publish this directory atomically by renaming it to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(
                f"{target} exists already; is another run writing there?"
            )
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not rename {self} to {target}")

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a hidden staging directory to write to before publishing, and clean it up on exit.

        An interrupted or killed run leaves the directory behind, because its tasks may still be
        writing. Spark ignores paths that start with an underscore, so leftovers are never read and
        do not affect later runs.
        """
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        except Exception:
            self._file_system.delete(staging_dir._hadoop_path, True)
            raise
        self._file_system.delete(staging_dir._hadoop_path, True)

    def throwaway(self) -> ScratchSpace:
        """Create a temporary subdirectory that is deleted when the Spark application exits."""
        temp_dir = ScratchSpace(
            self.spark, f"{self.path}/stockloom-{uuid.uuid4().hex}", self
        )
        temp_dir.create()
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir


class ScratchSpace(Folder):
    """A temporary directory owned by this application, and therefore safe to delete early."""

    def discard(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
