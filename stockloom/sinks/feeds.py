"""Sinks that publish feeds as UTF-8 JSON Lines."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from stockloom.folders import Folder
from stockloom.functions.base import aliased_exprs
from stockloom.operators.feeds import schema_violations
from stockloom.runtime import Schema, create_local_df
from stockloom.sinks.tables import Totals, VersionedTable, observe_totals

log = logging.getLogger(__name__)

# Maps internal column names to the field names expected by downstream consumers.
FEED_FIELDS = {
    "sku": "codigo",
    "name": "nombre",
    "line": "linea",
    "price": "precio",
    "unit_kg": "can_kg_um",
    "units_per_box": "u_por_caja",
    "ref_stock": "stock_referencial",
    "warehouses": "almacenes",
}
_WAREHOUSES_AS_OBJECT = """map_from_entries(transform(
    warehouses, w -> struct(w.warehouse, named_struct('total', w.total, 'disponible', w.available))
))"""
_WAREHOUSES_AS_ARRAY = """transform(
    map_entries(warehouses),
    w -> named_struct('warehouse', w.key, 'total', w.value.total, 'available', w.value.disponible)
)"""


def to_feed_format(df: DataFrame) -> DataFrame:
    """Rename columns to their feed field names and convert warehouses to a map keyed by name."""
    if "warehouses" in df.columns:
        df = df.withColumn("warehouses", expr(_WAREHOUSES_AS_OBJECT))
    return df.withColumnsRenamed(FEED_FIELDS)


def warehouses_as_array() -> Column:
    """Convert a feed's ``warehouses`` map back to the array of structs used by jobs."""
    return expr(_WAREHOUSES_AS_ARRAY).alias("warehouses")


class Feed:
    """A feed that is replaced on every run, unless the run produces no records."""

    def __init__(self, folder: Folder):
        self.table = VersionedTable(folder)

    def publish(self, df: DataFrame, partition_by: Sequence[str] = ()) -> Totals:
        """Replace the feed, preserving null fields and leaving non-ASCII text unescaped."""
        feed_df, get_totals = observe_totals(
            to_feed_format(df), FEED_FIELDS["ref_stock"]
        )
        with self.table.draft() as (staging_dir, commit):
            writer = feed_df.write.partitionBy(*partition_by)
            writer.json(staging_dir.path, encoding="UTF-8", ignoreNullFields=False)
            totals = get_totals()
            if totals.row_count:
                commit()
            else:
                log.warning(
                    "No records for %s; the feed stays as it is", self.table.folder
                )
        return totals

    def read(self, schema: Schema) -> DataFrame:
        """Read the ``schema`` fields from the current version; empty if none has been published."""
        spark = self.table.folder.spark
        current_version = self.table.current()
        empty_df = create_local_df(spark, [], schema)
        if current_version is None:
            return empty_df
        feed_schema = to_feed_format(empty_df).schema
        feed_df = spark.read.json(
            current_version.path, feed_schema, mode="FAILFAST"
        ).select(*feed_schema.names)
        df = feed_df.toDF(*empty_df.columns)
        if "warehouses" in df.columns:
            df = df.withColumn("warehouses", warehouses_as_array())
        return df


class PublishResult(NamedTuple):
    """The outcome of validating and publishing a batch of feed records."""

    offered: int
    invalid: int
    written: Totals

    @property
    def published(self) -> bool:
        return self.written.row_count > 0


class ValidatedFeed(Feed):
    """A feed that publishes a batch only if every record passes schema validation.

    The invalid SKUs from the latest rejected batch are stored in a table next to the feed.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.rejections = VersionedTable(Folder(folder.spark, f"{folder}_rejections"))

    def offer(self, df: DataFrame) -> PublishResult:
        """Validate and publish ``df``. It is evaluated twice, so it should be cheap to compute."""
        validation_df = df.select("sku", schema_violations().alias("null_fields"))
        count_exprs = aliased_exprs(
            offered="count(1)", invalid="count_if(size(null_fields) > 0)"
        )
        total_count, invalid_count = validation_df.agg(*count_exprs).first()
        if not invalid_count:
            return PublishResult(total_count, invalid_count, self.publish(df))
        self.rejections.replace(validation_df.filter("size(null_fields) > 0"))
        log.error(
            "%s was not replaced: %d of %d records are invalid; their codes are in %s",
            self.table.folder,
            invalid_count,
            total_count,
            self.rejections.current(),
        )
        return PublishResult(total_count, invalid_count, Totals())
