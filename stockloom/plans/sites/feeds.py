"""The search and nested JSON feeds consumed by each site's applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stockloom.inventory import Source
from stockloom.jobs import job
from stockloom.operators import feeds
from stockloom.operators.catalogs import join_lines
from stockloom.plans.outputs import log_row_warnings
from stockloom.plans.sites.day import SiteDay
from stockloom.plans.sites.inputs import SITE_KEY
from stockloom.runtime import OutputDir, materialize
from stockloom.sinks.feeds import FEED_FIELDS, to_feed_format, warehouses_as_array
from stockloom.sinks.json_arrays import to_json_array_chunks
from stockloom.sinks.site_files import SiteFiles
from stockloom.sinks.tables import VersionedTable

# Downstream applications expect their feeds under these file names.
SEARCH_FEED_NAME = "productos_local.json"
NESTED_FEED_NAME = "stock_generales.json"


@job
def site_feed_files(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Publish the search and nested feeds of every runnable site, each as one JSON array.

    An invalid record blocks the nested feed for its own site, and its SKU is recorded as rejected.
    If a feed is blocked or empty, the site's previous version stays live. Returns the records as
    read back from the written files.
    """
    day = SiteDay.of(spark, source, output_dir, with_history=False)
    site_feeds = SiteFeeds(day)
    VersionedTable(day.output / "site_feed_rejections").replace(site_feeds.invalid)
    sink = SiteFiles(day.output / "site_feed_files")
    version = sink.publish(site_feeds.search_files, site_feeds.nested_files)

    nested_fields = site_feeds.nested.select(
        "site_id", *feeds.NESTED_SCALARS, "warehouses"
    )
    schema = to_feed_format(nested_fields.withColumn("keywords", lit(""))).schema
    written = spark.read.json(
        version.path, schema, multiLine=True, encoding="UTF-8", mode="FAILFAST"
    )
    records = written.select("_metadata.file_name", "*")
    return records.withColumnsRenamed(
        {public: internal for internal, public in FEED_FIELDS.items()}
    ).select(
        "site_id", "file_name", *feeds.NESTED_SCALARS, "keywords", warehouses_as_array()
    )


class SiteFeeds:
    """Builds feeds for all runnable sites. ``invalid`` holds the SKUs that block a nested feed."""

    def __init__(self, day: SiteDay):
        self.day, lines = day, day.inputs.lines
        products = feeds.select_feed_products(day.today, lines, SITE_KEY)
        only_watched_expr = (
            "NOT (in_general AND line_order IS NOT NULL) AS only_watched"
        )
        products = join_lines(products, lines, SITE_KEY, "left").selectExpr(
            "*", only_watched_expr
        )
        keys = [*SITE_KEY, "only_watched", "master_pos"]
        self.nested = feeds.build_nested_records(
            products.join(day.axes, SITE_KEY), col("axis"), keys
        )

        # The warehouses field is never null, so validation can run before it is built.
        null_fields = feeds.schema_violations(feeds.NESTED_SCALARS).alias("null_fields")
        validation_results = products.select("site_id", "sku", null_fields)
        self.invalid = materialize(validation_results.filter("size(null_fields) > 0"))
        log_row_warnings(
            self.invalid, "Site %d keeps its last nested feed: code %r has no %s"
        )

    def search_files(self) -> DataFrame:
        """Build the search feed files: all products on active lines, in product master order."""
        records = feeds.build_search_records(
            self.day.today, self.day.inputs.lines, SITE_KEY, ["master_pos"]
        )
        return _to_feed_files(records, SEARCH_FEED_NAME, ["master_pos"])

    def nested_files(self) -> DataFrame:
        """Build the nested feed files for sites with no invalid records.

        General catalog products on active lines come first, then the remaining watchlist products.
        Each group is in product master order.
        """
        valid_records = self.nested.join(
            self.invalid.select(SITE_KEY).distinct(), SITE_KEY, "left_anti"
        )
        return _to_feed_files(
            valid_records, NESTED_FEED_NAME, ["only_watched", "master_pos"]
        )


def _to_feed_files(
    records: DataFrame, file_name: str, order_by: Sequence[str]
) -> DataFrame:
    """Serialize records as one JSON array per site.

    A site's product master is a single sheet, so its records fit in one file.
    """
    chunks = to_json_array_chunks(to_feed_format(records), SITE_KEY, order_by)
    return chunks.withColumn("file_name", lit(file_name))
