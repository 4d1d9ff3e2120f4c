"""Ingest the sites' stock report workbooks as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.stock import clean_stock_rows, deduplicate_readings
from stockloom.runtime import OutputDir, materialize, output_folder
from stockloom.sinks.tables import AppendedTable
from stockloom.sources import workbooks
from stockloom.streaming.inbox import CATCH_UP, Inbox, checkpoint_location

_LEDGER_SCHEMA = (
    "file_id bigint, site_id bigint, status string, readings bigint, ref_units bigint"
)


@job
def stream_workbook_ingest(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    inbox: Inbox = CATCH_UP,
) -> DataFrame:
    """Append each new workbook's readings to a table and return the ledger of processed files.

    A batch's readings and ledger entries are committed atomically, and files already in the ledger
    are skipped. Each file is loaded exactly once, even if it is redelivered or a batch is replayed.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    table = AppendedTable(output / "site_readings")

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_files = table.not_in_ledger(
            workbooks.filter_by_kinds(batch_df, ["stock"]), "file_id"
        )
        if new_files is None:
            return
        sheets = materialize(
            workbooks.read_sheets(new_files.dropDuplicates(["file_id"]), ["stock"])
        )
        stock_rows = clean_stock_rows(workbooks.extract_sheet_table(sheets, "stock"))
        readings = deduplicate_readings(stock_rows, ["file_id", "site_id"])
        table.append(
            readings,
            ledger=_build_ledger_entries(
                sheets, readings, inventory.reference_warehouse
            ),
        )

    inbox.drain(
        inventory,
        "site_workbooks",
        ["*"],
        checkpoint_location(output, "workbook_ingest"),
        load_batch,
    )
    return table.ledger(_LEDGER_SCHEMA)


def _build_ledger_entries(
    sheets: DataFrame, readings: DataFrame, warehouse: str
) -> DataFrame:
    ref_units = F.sum(when(col("warehouse") == warehouse, col("available")))
    file_metrics = readings.groupBy("file_id").agg(
        count("*").alias("readings"), ref_units.alias("ref_units")
    )
    statuses = workbooks.get_file_statuses(sheets).replace(
        "ok", "loaded", subset=["status"]
    )
    return statuses.join(file_metrics, "file_id", "left").fillna(
        0, ["readings", "ref_units"]
    )
