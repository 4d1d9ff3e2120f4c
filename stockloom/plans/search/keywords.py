"""Keyword search over the products in the search feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, explode

from stockloom.functions.base import aliased_exprs
from stockloom.functions.text import word_set
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.catalogs import filter_by_active_lines
from stockloom.operators.consolidation import with_stock
from stockloom.operators.feeds import product_keywords
from stockloom.operators.ranking import top_rows
from stockloom.operators.skew import lookup_join, with_group_aggregates
from stockloom.runtime import OutputDir, create_local_df, output_folder
from stockloom.sinks.tables import VersionedTable

EXAMPLE_SEARCHES = (
    "olla acero",
    "SARTÉN rojo grande",
    "linterna",
    "cinta azul x12",
    "varios",
)


@job
def keyword_index(
    spark: SparkSession, source: Source, output_dir: OutputDir = None
) -> DataFrame:
    """Build the search feed's inverted index, including the product count for each keyword.

    The index has one row per keyword and product, because the posting list of a common word would
    be too large for a single row.
    """
    postings = _build_postings(Inventory.of(spark, source))
    index = with_group_aggregates(postings, ["keyword"], "sku", products=("sum", "1"))
    return VersionedTable(output_folder(spark, output_dir) / "keyword_index").replace(
        index
    )


@job
def keyword_search(
    spark: SparkSession,
    source: Source,
    searches: Sequence[str] = EXAMPLE_SEARCHES,
    limit: int = 20,
) -> DataFrame:
    """Run a batch of search queries, ranking results by most matched words, then highest stock."""
    inventory = Inventory.of(spark, source).prefetch(
        "products", "active_lines", "ref_stock"
    )
    queries = create_local_df(
        spark, list(zip(dict.fromkeys(searches))), "search_text string"
    )
    terms = queries.select(
        "search_text", explode(word_set("search_text")).alias("keyword")
    )
    matches = (
        lookup_join(_build_postings(inventory), terms, ["keyword"], "sku")
        .groupBy("search_text", "sku")
        .agg(*aliased_exprs(matched_words="int(count(1))"))
    )
    order = [desc("matched_words"), desc("ref_stock"), "sku"]
    top_matches = top_rows(
        with_stock(matches, inventory.ref_stock), ["search_text"], order, limit
    )
    return top_matches.select(
        "search_text", "rank", "sku", "matched_words", "ref_stock"
    )


def _build_postings(inventory: Inventory) -> DataFrame:
    products = filter_by_active_lines(inventory.products, inventory.active_lines)
    return products.select(explode(product_keywords()).alias("keyword"), "sku")
