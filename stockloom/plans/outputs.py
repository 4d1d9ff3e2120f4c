"""Write a run's outputs concurrently, so that one failure does not stop the others."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockloom.errors import OutputsFailedError
from stockloom.folders import Folder
from stockloom.runtime import run_concurrently
from stockloom.sinks.tables import Totals, VersionedTable

log = logging.getLogger(__name__)

MAX_WARNINGS = 20


def log_row_warnings(df: DataFrame, message: str, table: Folder | None = None) -> None:
    """Log ``message`` as a warning with each row's values, up to ``MAX_WARNINGS`` rows.

    If there are more, also log the total count and write all rows to ``table``, if given.
    """
    sample_rows = df.take(MAX_WARNINGS + 1)
    for row in sample_rows[:MAX_WARNINGS]:
        log.warning(message, *row)
    if len(sample_rows) > MAX_WARNINGS:
        all_rows = df if table is None else VersionedTable(table).replace(df)
        log.warning(
            "There are %d such cases; see %s", all_rows.count(), table or "the output"
        )


class OutputCollector:
    """Collects the totals and the failures of a run's outputs."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.totals: dict[str, Totals] = {}
        self.failures: dict[str, Exception] = {}

    def write(self, **writers: Callable[[], Totals]) -> None:
        run_concurrently(
            self.spark,
            *[partial(self._try, name, writer) for name, writer in writers.items()]
        )

    def _try(self, name: str, writer: Callable[[], Totals]) -> None:
        try:
            self.totals[name] = writer()
        except Exception as error:
            log.exception("Output %s failed", name)
            self.failures[name] = error
        else:
            log.info("Output %s: %d rows", name, self.totals[name].row_count)

    def after(
        self, dependency: str, writer: Callable[[], Totals]
    ) -> Callable[[], Totals]:
        """Wrap ``writer`` to raise without running if the ``dependency`` output has failed."""

        def check_and_write() -> Totals:
            if dependency in self.failures:
                raise OutputsFailedError({dependency: self.failures[dependency]})
            return writer()

        return check_and_write

    def raise_failures(self) -> None:
        if self.failures:
            raise OutputsFailedError(self.failures) from next(
                iter(self.failures.values())
            )
