"""Product line classification from product names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from stockloom.functions.base import aliased_exprs
from stockloom.functions.text import word_set
from stockloom.inventory import Inventory, Source
from stockloom.jobs import job
from stockloom.operators.skew import salted_join
from stockloom.runtime import materialize

# Hold out every fifth labelled product as a test set to measure accuracy on unseen names.
_SPLIT = """CASE WHEN coalesce(line, '') = '' THEN 'unlabelled'
                 WHEN pos % 5 = 0 THEN 'test' ELSE 'train' END"""


@job
def line_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict product lines from names, as suggestions for unlabelled or mislabelled products.

    Each line is scored by summing its weights for the words in a name, and the top-scoring line is
    chosen. Names with no known words fall back to the most common line. The model is a joined
    weight table, so the vocabulary can scale with the product master.
    """
    products = Inventory.of(spark, source).products
    products = materialize(
        products.select(
            "sku", "line", *aliased_exprs(split=_SPLIT), word_set("name").alias("words")
        )
    )
    train = products.filter("split = 'train'")
    words = products.selectExpr("sku", "explode(words) AS word")
    predictions = (
        salted_join(words, compute_word_weights(train), ["word"], "sku")
        .groupBy("sku", "line")
        .agg(*aliased_exprs(weight="sum(weight)"))
        .groupBy("sku")
        .agg(*aliased_exprs(winner="min(struct(-weight, line)).line"))
    )
    most_common_line = (
        train.groupBy("line")
        .count()
        .agg(expr("min(struct(-count, line)).line"))
        .scalar()
    )
    suggested_line = coalesce("winner", most_common_line).alias("suggested_line")
    return products.join(predictions, "sku", "left").select(
        "sku", "line", "split", suggested_line
    )


def compute_word_weights(train: DataFrame) -> DataFrame:
    """Compute a ``weight`` for each (``word``, ``line``) pair in the training data.

    The weight is the cube of the line's share of the word's occurrences, so a distinctive noun
    outweighs common words such as colours and sizes. Adding one to the denominator down-weights
    words seen only once. Weights are scaled to integers so that sums do not depend on row order.
    """
    word_counts = (
        train.selectExpr("line", "explode(words) AS word")
        .groupBy("word", "line")
        .count()
    )
    share = "count / (1 + sum(count) OVER (PARTITION BY word))"
    return word_counts.selectExpr(
        "word", "line", f"bigint(1e9 * pow({share}, 3)) AS weight"
    )
