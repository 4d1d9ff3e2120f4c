"""Sink that publishes tables and reports in wide format with display headers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stockloom.folders import Folder
from stockloom.operators.axes import Axis, WideFormat
from stockloom.runtime import create_local_df, materialize
from stockloom.sinks import workbooks
from stockloom.sinks.layouts import Layout
from stockloom.sinks.tables import (
    Totals,
    VersionedTable,
    observe_totals,
    compute_totals,
)

REPORT_FORMATS = ("parquet", "csv", "xlsx")
_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


class Report:
    """An output table that is replaced on every run.

    If ``axis`` is given, its array column is pivoted to one column per value. Otherwise it stays
    nested, which is required when multiple sites, each with its own axis, share a ``scope``.
    """

    def __init__(
        self,
        folder: Folder,
        layout: Layout,
        axis: Axis | None = None,
        file_format: str = "parquet",
        scope: Sequence[str] = (),
    ):
        if file_format not in REPORT_FORMATS:
            raise ValueError(
                f"Reports are written as one of {REPORT_FORMATS}, not {file_format!r}"
            )
        self.table = VersionedTable(folder)
        self.layout = layout
        self.axis = axis
        self.file_format = file_format
        self.scope = scope

    def publish(self, df: DataFrame, stock: str = "ref_stock") -> Totals:
        """Replace the report and return its row count and the sum of the ``stock`` expression."""
        write = (
            self._write_workbooks if self.file_format == "xlsx" else self._write_files
        )
        with self.table.draft() as (staging_dir, commit):
            totals = write(df, stock, staging_dir)
            if totals.row_count or self.layout.publish_empty:
                commit()
        return totals

    def publish_and_read(self, df: DataFrame) -> DataFrame:
        """Replace the report and return its rows in the input schema, without hidden columns.

        Parquet output is read back to avoid recomputation. Other formats lose type information,
        so the input is checkpointed before it is written.
        """
        df = df if self.file_format == "parquet" else materialize(df)
        totals = self.publish(df, stock="0")
        visible_df = df.drop(*self.layout.hidden)
        if self.file_format != "parquet" or not totals.row_count:
            return visible_df
        return self.read(visible_df.schema)

    def read(self, schema: StructType) -> DataFrame:
        """Read the current Parquet or CSV version, restoring internal column names and nesting."""
        spark = self.table.folder.spark
        current_version = self.table.current()
        if current_version is None:
            return create_local_df(spark, [], schema)
        fmt = WideFormat(schema, self.axis, self.layout.labels)
        reader = spark.read.options(**_OPTIONS[self.file_format])
        return fmt.nest(reader.load(current_version.path, self.file_format, fmt.schema))

    def _write_files(self, df: DataFrame, stock: str, staging_dir: Folder) -> Totals:
        section_cols = ["line_order"] if self.layout.by_line else []
        sort_cols = [*self.scope, *section_cols, *self.layout.order]
        if self.layout.by_line:
            # Ranking already sorted the rows. An explicit sort stops the writer reordering them.
            df = df.sortWithinPartitions(*sort_cols)
        elif self.layout.for_people or self.scope:
            df = df.orderBy(*sort_cols)
        df, get_totals = observe_totals(df, stock)
        visible_df = df.drop(*self.layout.hidden)
        writer = (
            WideFormat(visible_df.schema, self.axis, self.layout.labels)
            .widen(visible_df)
            .write
        )
        if not self.scope:
            writer = writer.partitionBy(*section_cols)
        writer.save(staging_dir.path, self.file_format, **_OPTIONS[self.file_format])
        return get_totals()

    def _write_workbooks(
        self, df: DataFrame, stock: str, staging_dir: Folder
    ) -> Totals:
        ranked_df = workbooks.with_section_columns(df, self.layout)
        visible_df = ranked_df.drop(*self.layout.hidden)
        workbooks.write_workbooks(visible_df, self.layout, self.axis, staging_dir)
        return compute_totals(ranked_df, stock)
