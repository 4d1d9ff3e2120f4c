"""Generalized suffix array construction on DataFrames by prefix doubling (Manber and Myers, 1993).

Level ``k`` ranks every suffix by its first ``2**k`` symbols. The next level ranks pairs made of a
suffix's own rank and the rank ``2**k`` symbols later. A sequence is dropped once a level covers its
full length, so later rounds process only the few long sequences.

Ranks are computed for distinct pairs and joined back with a plain shuffle join. A very frequent
pair is therefore a single row in the sort, and adaptive query execution handles its join skew.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from stockloom.llm.corpus import save
from stockloom.operators.ranking import rank_rows

_END_SENTINEL = -1


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of a materialized table of ``sequence`` (id) and ``symbols`` (longs >= 0).

    Returns ``rank`` (1-based), ``sequence``, ``offset`` (0-based) and ``lcp``, the length of the
    longest common prefix with the previous suffix. Suffixes never cross sequence boundaries.
    """
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 1
    levels = [sequences.select("sequence", col("symbols").alias("ranks"))]
    for level in range((max_length - 1).bit_length()):
        levels.append(save(_double_prefix_length(levels[-1], 1 << level)))
    levels = [
        level_df.selectExpr("sequence", "posexplode(ranks) AS (offset, name)")
        for level_df in levels
    ]
    return _compute_lcp(_pair_adjacent_suffixes(levels), levels)


def assign_lexicographic_names(keys: DataFrame) -> DataFrame:
    """Assign distinct rows an order-preserving long ``name``. Names need not be consecutive."""
    return keys.orderBy(*keys.columns).withColumn("name", monotonically_increasing_id())


def _double_prefix_length(level_df: DataFrame, prefix_len: int) -> DataFrame:
    """Rank suffixes by their first ``2 * prefix_len`` symbols, given ranks for ``prefix_len``."""
    pairs_expr = f"transform(ranks, (head, i) -> (head, nvl(get(ranks, i + {prefix_len}), {_END_SENTINEL}) AS tail))"
    pairs = (
        level_df.filter(size("ranks") > prefix_len)
        .selectExpr("sequence", f"posexplode({pairs_expr}) AS (offset, halves)")
        .select("sequence", "offset", "halves.*")
    )
    return (
        pairs.join(
            assign_lexicographic_names(pairs.select("head", "tail").distinct()),
            ["head", "tail"],
        )
        .groupBy("sequence")
        .agg(sort_array(collect_list(struct("offset", "name")))["name"].alias("ranks"))
    )


def _pair_adjacent_suffixes(levels: list[DataFrame]) -> DataFrame:
    """Rank the suffixes, pair each with its predecessor, and count the levels where they match.

    Each level refines the previous one, so a suffix's list of names is a valid global sort key
    even if its sequence was dropped at an early level.
    """
    names = [
        level_df.withColumn("level", lit(level))
        for level, level_df in enumerate(levels)
    ]
    lengths = levels[0].groupBy("sequence").agg(count("*").alias("length"))
    sort_keys = (
        reduce(DataFrame.union, names)
        .join(lengths, "sequence")
        .groupBy("sequence", "offset", (col("length") - col("offset")).alias("rest"))
        .agg(sort_array(collect_list(struct("level", "name")))["name"].alias("path"))
    )
    ranked = rank_rows(save(sort_keys), [], ["path", "sequence", "offset"])
    previous = ranked.selectExpr(
        "rank + 1 AS rank", "struct(sequence, offset, rest, path) AS before"
    )
    first_mismatch = (
        "array_position(zip_with(path, before.path, (a, b) -> a != b), true)"
    )
    return save(
        ranked.join(previous, "rank", "left")
        .withColumn("agreed", expr(f"nvl({first_mismatch}, 1) - 1").cast("int"))
        .selectExpr(
            "rank",
            "sequence",
            "offset",
            "before.sequence AS other_sequence",
            "before.offset AS other_offset",
            "agreed",
            # With no mismatch (agreed = -1), one suffix is a prefix of the other.
            "if(agreed < 0, least(rest, before.rest), shiftleft(1L, agreed) div 2) AS lcp",
        )
    )


def _compute_lcp(adjacent_pairs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Compute each exact ``lcp`` from its known highest bit, with one comparison per lower bit."""

    def join_name_after_lcp(
        pairs: DataFrame, names: DataFrame, col_prefix: str
    ) -> DataFrame:
        join_keys = [f"{col_prefix}sequence", "ahead"]
        shifted = pairs.withColumn("ahead", expr(f"int({col_prefix}offset + lcp)"))
        return shifted.join(
            names.toDF(*join_keys, f"{col_prefix}name"), join_keys, "left"
        )

    max_matched_levels = adjacent_pairs.agg(F.max("agreed")).first()[0] or 0
    pending = adjacent_pairs.limit(0)
    for level in reversed(range(max_matched_levels - 1)):
        pairs = pending.union(adjacent_pairs.filter(col("agreed") == level + 2))
        pairs = join_name_after_lcp(
            join_name_after_lcp(pairs, levels[level], ""), levels[level], "other_"
        )
        extended_lcp = expr(f"lcp + if(name = other_name, {1 << level}, 0)")
        pending = pairs.withColumn("lcp", extended_lcp).select(*adjacent_pairs.columns)
    resolved = adjacent_pairs.filter("agreed < 2").union(pending)
    return resolved.select("rank", "sequence", "offset", "lcp")
