"""Streaming jobs on stock rows that tolerate out-of-order, partial and duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators import stock
from stockloom.operators.dedupe import last_per_key
from stockloom.runtime import OutputDir, output_folder
from stockloom.sinks.tables import UpsertTable
from stockloom.streaming.inbox import CATCH_UP, Inbox, checkpoint_location

_COLUMNS = ("report_ts", "pos", "sku", "warehouse", *stock.QUANTITIES)
_QUANTITIES_SCHEMA = "total bigint, reserved bigint, available bigint"
_READINGS_SCHEMA = f"sku string, warehouse string, report_ts timestamp_ntz, pos bigint, {_QUANTITIES_SCHEMA}"
_TOTALS_SCHEMA = (
    "report_ts timestamp_ntz, warehouse string, codes bigint, sold_out bigint, "
    + _QUANTITIES_SCHEMA
)


@job
def stream_current_stock(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    inbox: Inbox = CATCH_UP,
) -> DataFrame:
    """Maintain a table of the latest reading per SKU and warehouse.

    Precedence depends only on row values, not on arrival order. Batches are therefore upserted
    without reading the table, and neither a late report nor a replay can overwrite a newer reading.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    keys = ["sku", "warehouse"]
    order_by = ["report_ts", "-pos"]
    table = UpsertTable(output / "current_stock", _READINGS_SCHEMA, keys, order_by)

    def upsert_latest(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(last_per_key(stock.clean_stock_rows(batch_df), keys, order_by))

    checkpoint = checkpoint_location(output, "current_stock")
    inbox.drain(inventory, "stock_rows", _COLUMNS, checkpoint, upsert_latest)
    return table.read().drop("pos")


@job
def stream_warehouse_totals(
    spark: SparkSession,
    source: Source,
    output_dir: OutputDir = None,
    inbox: Inbox = CATCH_UP,
) -> DataFrame:
    """Maintain running totals per report and warehouse.

    A late row can supersede a reading that was already counted, so totals cannot simply be
    incremented. Each batch's candidate readings are appended to a log partitioned by report date,
    and totals for the affected reports are recomputed from only their date partitions.
    """
    inventory = Inventory.of(spark, source)
    output = output_folder(spark, output_dir)
    totals = UpsertTable(
        output / "warehouse_totals", _TOTALS_SCHEMA, ["report_ts", "warehouse"]
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        candidates = stock.deduplicate_readings(stock.clean_stock_rows(batch_df))
        readings = _append_readings_by_date(
            candidates, output / "candidate_readings", batch_id
        )
        if readings is None:
            return
        if not readings.filter(col("batch") != batch_id).isEmpty():
            affected = (
                readings.filter(col("batch") == batch_id).select("report_ts").distinct()
            )
            readings = stock.deduplicate_readings(
                stock.filter_by_reports(readings, affected)
            )
        totals.upsert(_compute_warehouse_totals(readings))

    checkpoint = checkpoint_location(output, "warehouse_totals")
    inbox.drain(inventory, "stock_rows", _COLUMNS, checkpoint, update_totals)
    return totals.read()


def _append_readings_by_date(
    readings: DataFrame, log: Folder, batch_id: int
) -> DataFrame | None:
    """Write readings to ``report_date=D/batch=N`` and return all logged rows for those dates.

    A replay adds only the partitions that the interrupted attempt did not commit.
    """
    dated_readings = readings.withColumn("report_date", to_date("report_ts"))
    with log.staging() as staging_dir:
        dated_readings.write.parquet(staging_dir.path, partitionBy="report_date")
        date_dirs = [
            f"report_date={day}" for day in staging_dir.partition_values("report_date")
        ]
        for date_dir in date_dirs:
            (log / date_dir).create()
            if not (batch_dir := log / date_dir / f"batch={batch_id}").exists():
                (staging_dir / date_dir).move_to(batch_dir)
    reader = log.spark.read.schema(_READINGS_SCHEMA).option("basePath", log.path)
    return (
        reader.parquet(*[(log / date_dir).path for date_dir in date_dirs])
        if date_dirs
        else None
    )


def _compute_warehouse_totals(readings: DataFrame) -> DataFrame:
    sum_exprs = {quantity: f"sum({quantity})" for quantity in stock.QUANTITIES}
    return readings.groupBy("report_ts", "warehouse").agg(
        *aliased_exprs(
            codes="count(1)", sold_out="count_if(available <= 0)", **sum_exprs
        )
    )
