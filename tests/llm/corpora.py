"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stockloom.runtime import create_local_df

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "record",
    "removed",
    "row",
    "chars",
    "copy",
    "cut",
    "rank",
    "_input0",
    "a.b",
)


def random_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


# (doc_id, text, source) rows covering nulls, blanks, duplicate rows and IDs, and a very long text.
EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", "a"),
    (9003, " \t\r\n\x0b\x0c\n", None),
    (None, random_text(9004, 70), None),
    (None, None, None),
    (9005, random_text(9005, 90), "b"),
    (9005, random_text(9005, 90), "b"),
    (9005, random_text(9006, 60), "a"),
    (-9007, "Ünï cödé 漢字 🙂\x00 #*$ <b>\r\nÉ É\n\n", ""),
    (9008, "\n".join(random_text(10_000 + line, 20) for line in range(2500)), "b"),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition documents DataFrame with passthrough columns set to "mine"."""
    df = create_local_df(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(3)
    return df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def results(df: DataFrame, *columns: str) -> Counter:
    """Assert that passthrough columns are preserved and return ``columns`` as a multiset of rows."""
    rows = df.collect()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return to_multiset([row[name] for name in columns] for row in rows)


def to_multiset(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))
