"""Run the daily job for all branch sites at once, directly from their raw files.

There is no loop over sites: the daily job's operators run once, with ``site_id`` as part of
every key. Tables contain all sites, sorted by site; feeds are partitioned by site.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stockloom.inventory import Source
from stockloom.jobs import job
from stockloom.operators import consolidation, feeds, reports
from stockloom.plans.outputs import OutputCollector
from stockloom.plans.sites.day import SiteDay
from stockloom.plans.sites.inputs import SITE_KEY
from stockloom.runtime import OutputDir, run_concurrently, parallelism
from stockloom.sinks import layouts
from stockloom.sinks.feeds import Feed
from stockloom.sinks.reports import Report
from stockloom.sinks.tables import Totals, VersionedTable


@job
def site_run_from_files(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Run the daily job for every site that has all five workbooks and an active product line.

    Other sites are recorded as skipped, with the cause, and retain their last published outputs.
    Returns each runnable site's products with their stock and their ``rank`` in the line report.
    """
    return SiteRun(SiteDay.of(spark, source, output_dir)).run()


@job
def site_run_warnings(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Report each site's data quality warnings and the warehouse that name matching selects.

    Warnings cover a missing reference warehouse, active lines with no general catalog product, and
    missing lookback snapshots. ``matched_units`` is the stock that matching by name would report.
    """
    return SiteDay.of(spark, source, output_dir).publish_warnings()


class SiteRun:
    """Writes all daily outputs for a ``SiteDay``."""

    def __init__(self, day: SiteDay):
        self.day = day
        self.spark = day.spark
        self.output = day.output
        self.inputs = day.inputs

    def run(self) -> DataFrame:
        day = self.day
        today = self.day.today
        outputs = OutputCollector(self.spark)
        sections = reports.build_line_sections(
            today.filter("in_general"), self.inputs.lines, SITE_KEY
        )

        def write_snapshot() -> None:
            # Publish warnings first, because a snapshot is immutable once saved.
            day.publish_warnings()
            outputs.write(
                snapshot=partial(day.history.save, today, self.inputs.running)
            )

        def write_line_report() -> DataFrame:
            rows = reports.rank_sections(sections, SITE_KEY)
            publish = partial(
                self._publish, "site_line_report", layouts.LINE_REPORT, rows
            )
            outputs.write(line_report=publish)
            return rows

        write_other_outputs = partial(
            outputs.write,
            consolidated=self._publish_consolidated,
            trend_report=partial(self._publish_trends, day.history_with_today()),
            watchlist_report=self._publish_watchlists,
            search_feed=partial(self._publish_search_feeds, today),
            nested_feed=partial(self._publish_nested_feeds, today, day.axes),
        )
        ranked, *_ = run_concurrently(
            self.spark, write_line_report, write_snapshot, write_other_outputs
        )
        outputs.raise_failures()

        output_columns = [
            "name",
            "line",
            "units_per_box",
            "ref_stock",
            "stock_prev_run",
        ]
        products = today.select(
            "site_id", "sku", *output_columns, *consolidation.LOOKBACK_DAYS
        )
        return products.join(
            ranked.select("site_id", "sku", "rank"), ["site_id", "sku"], "left"
        )

    def _publish_consolidated(self) -> Totals:
        extras = expr("sort_array(arrays_zip(extras.column.header, extras.cell))")
        rows = self.day.consolidated_rows().withColumn("extras", extras)
        return self._publish("site_consolidated", layouts.CONSOLIDATED, rows)

    def _publish_trends(self, history: DataFrame) -> Totals:
        rows, _ = self.day.trend_rows(history, "double(stock)")
        return self._publish("site_trend_report", layouts.TREND_REPORT, rows)

    def _publish_watchlists(self) -> Totals:
        return self._publish(
            "site_watchlist", layouts.WATCHLIST_REPORT, self.day.watchlist_rows()
        )

    def _publish_search_feeds(self, today: DataFrame) -> Totals:
        records = feeds.build_search_records(today, self.inputs.lines, SITE_KEY)
        return self._publish_feed("site_search_feed", records)

    def _publish_nested_feeds(self, today: DataFrame, axes: DataFrame) -> Totals:
        """Publish the nested feeds. An invalid record blocks only its own site's feed."""
        products = feeds.select_feed_products(today, self.inputs.lines, SITE_KEY).join(
            axes, SITE_KEY
        )
        records = feeds.build_nested_records(products, col("axis"), SITE_KEY)
        validation_results = records.select(
            "site_id", "sku", feeds.schema_violations().alias("null_fields")
        )
        rejections = VersionedTable(self.output / "site_nested_feed_rejections")
        invalid_records = rejections.replace(
            validation_results.filter("size(null_fields) > 0")
        )
        blocked_sites = invalid_records.select("site_id").distinct()
        return self._publish_feed(
            "site_nested_feed", records.join(blocked_sites, SITE_KEY, "left_anti")
        )

    def _publish(self, name: str, layout: layouts.Layout, rows: DataFrame) -> Totals:
        report = Report(
            self.output / name, layout.naming(self.day.warehouse), scope=SITE_KEY
        )
        sites_to_overwrite = self.inputs.running if layout.publish_empty else rows
        return report.publish(
            _union_other_sites(rows, report, sites_to_overwrite), stock="0"
        )

    def _publish_feed(self, name: str, records: DataFrame) -> Totals:
        feed = Feed(self.output / name)
        all_records = _union_other_sites(records, feed, sites=records)
        repartitioned = all_records.repartition(parallelism(self.spark), *SITE_KEY)
        return feed.publish(repartitioned, partition_by=SITE_KEY)


def _union_other_sites(
    rows: DataFrame, sink: Report | Feed, sites: DataFrame
) -> DataFrame:
    """Union ``rows`` with the existing rows in ``sink`` for any site not in ``sites``."""
    if not sink.table.exists():
        return rows
    sites_to_overwrite = sites.select("site_id").distinct()
    return rows.unionByName(
        sink.read(rows.schema).join(sites_to_overwrite, SITE_KEY, "left_anti")
    )
