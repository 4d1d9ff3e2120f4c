"""Entity resolution for products that appear under multiple SKUs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockloom.functions.barcodes import identifies_article
from stockloom.functions.text import word_set
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.components import connected_components
from stockloom.operators.dedupe import last_per_key
from stockloom.operators.similarity import find_similar_pairs
from stockloom.operators.skew import with_group_aggregates
from stockloom.runtime import run_concurrently, materialize


@job
def unknown_code_matches(
    spark: SparkSession, source: Source, threshold: float = 0.8
) -> DataFrame:
    """Fuzzy-match unknown SKUs in stock reports to products by description.

    ``similarity`` is the Jaccard similarity between the word sets of the description and the
    product name. Every pair at or above ``threshold`` is returned.
    """
    inventory = Inventory.of(spark, source)
    rows = inventory.stock_rows.select("sku", "item_name", "report_ts", "pos")
    latest_rows = last_per_key(rows, ["sku"], ["report_ts", "-pos"])
    unknown_skus = latest_rows.join(inventory.products, "sku", "left_anti")

    def tokenize(df: DataFrame, text_col: str) -> DataFrame:
        return materialize(
            df.select(col("sku").alias("id"), word_set(text_col).alias("words"))
        )

    descriptions, names = run_concurrently(
        spark,
        lambda: tokenize(unknown_skus, "item_name"),
        lambda: tokenize(inventory.products, "name"),
    )
    return find_similar_pairs(descriptions, names, threshold).toDF(
        "unknown_sku", "sku", "similarity"
    )


@job
def barcode_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group products into connected components by shared barcode and sum each group's stock."""
    inventory = Inventory.of(spark, source)
    barcodes = inventory.products.selectExpr(
        "sku", "explode(array(ean, ean_14)) AS barcode"
    )
    identifying_barcodes = barcodes.filter(identifies_article("barcode"))
    # Link each SKU to the minimum SKU with the same barcode to avoid generating all pairs.
    edges = with_group_aggregates(
        identifying_barcodes, ["barcode"], "sku", root=("min", "sku")
    ).filter("sku != root")
    roots = connected_components(edges.selectExpr("sku AS node", "root")).toDF(
        "sku", "root"
    )

    members = inventory.stocked_products.join(roots, "sku", "left").selectExpr(
        "sku", "coalesce(root, sku) AS group_sku", "ref_stock"
    )
    aggregates = {"group_size": ("sum", "1"), "group_ref_stock": ("sum", "ref_stock")}
    return with_group_aggregates(members, ["group_sku"], "sku", **aggregates).drop(
        "ref_stock"
    )
