"""File source configuration and micro-batch execution for streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stockloom.folders import Folder
from stockloom.inventory import Inventory
from stockloom.runtime import scratch_scope
from stockloom.sources.tables import TableFiles, stream_table


@dataclass(frozen=True)
class Inbox:
    """File source and trigger settings for a streaming job.

    ``path`` defaults to the table's location in the inventory's folder. ``files_per_batch`` limits
    the micro-batch size. With a trigger ``interval`` such as ``"5 minutes"`` the job keeps polling
    the inbox; without one it stops after processing all available files.
    """

    path: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None

    def drain(
        self,
        inventory: Inventory,
        table_name: str,
        columns: Sequence[str],
        checkpoint: Folder,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``batch_handler`` with each new micro-batch of ``columns`` and its batch ID.

        The last batch may be replayed after a restart, so the handler must be idempotent.
        Anything it materializes is released as soon as it returns.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                batch_handler(batch_df, batch_id)

        path = self._path(inventory, table_name)
        df = stream_table(
            inventory.spark,
            path,
            table_name,
            inventory.file_format,
            self.files_per_batch,
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.selectExpr(*columns)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=checkpoint.path)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def files(self, inventory: Inventory, table_name: str) -> TableFiles:
        """Return all files in the inbox, whether or not they have been processed."""
        location = Folder(inventory.spark, self._path(inventory, table_name))
        return TableFiles(location, table_name, inventory.file_format, as_streamed=True)

    def _path(self, inventory: Inventory, table_name: str) -> str:
        return self.path or inventory.location(table_name).path


CATCH_UP = Inbox()


def checkpoint_location(output: Folder, job_name: str) -> Folder:
    """Return a job's checkpoint folder, stored with its output because neither is valid alone."""
    return output / "checkpoints" / job_name
