"""SKU segmentation by stock movement pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from stockloom.functions.base import aliased_exprs
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.history import with_stock_movements
from stockloom.runtime import materialize

_SHARES = {
    "out_share": "avg(int(stock <= 0))",
    "fall_share": "avg(int(move < 0))",
    "rise_share": "avg(int(move > 0))",
}


@job
def stock_pattern_clusters(
    spark: SparkSession, source: Source, clusters: int = 5, min_points: int = 7
) -> DataFrame:
    """Cluster SKUs with k-means by their frequency of stockouts, stock decreases and restocks.

    Many SKUs have identical feature vectors, so the model is fitted on the distinct vectors,
    weighted by SKU count.
    """
    movements_by_sku = with_stock_movements(Inventory.of(spark, source).points).groupBy(
        "sku"
    )
    sku_stats = movements_by_sku.agg(*aliased_exprs(points="count(1)", **_SHARES))
    sku_features = materialize(
        sku_stats.filter(col("points") >= max(min_points, 2)).drop("points")
    )
    patterns = sku_features.groupBy(*_SHARES).count()
    if patterns.limit(2).count() < 2:
        return sku_features.withColumn("cluster_id", lit(0))

    features = array_to_vector(array(*_SHARES))
    k_means = KMeans(
        k=clusters, weightCol="count", predictionCol="cluster_id", tol=1e-3, seed=1
    )
    model = k_means.fit(patterns.withColumn("features", features))
    return model.transform(sku_features.withColumn("features", features)).drop(
        "features"
    )
