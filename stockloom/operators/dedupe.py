"""Deduplicate rows by key.

Both functions reduce rows map-side before the shuffle, so a heavily skewed key costs no more than
any other. Rows that tie on the ordering must be exact duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloom.functions.base import aliased_exprs, quote_identifier
from stockloom.operators.ranking import top_rows


def first_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the row with the lowest ``pos`` per key. Avoids a sort if all values are numeric."""
    agg_exprs = {
        c: f"min_by({quote_identifier(c)}, pos)" for c in df.columns if c not in keys
    }
    return df.groupBy(*keys).agg(*aliased_exprs(**agg_exprs))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key, ordered by the SQL expressions in ``order_by``."""
    return top_rows(df, keys, [F.expr(expr).desc() for expr in order_by], 1).drop(
        "rank"
    )
