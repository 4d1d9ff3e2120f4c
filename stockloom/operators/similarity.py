"""Exact Jaccard similarity join between two tables of token sets, without a cross join."""

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from stockloom.functions.base import aliased_exprs
from stockloom.operators.skew import salted_join, with_group_aggregates
from stockloom.runtime import create_local_df

# A set is short if at most this many of its subsets could be its intersection with a matching set.
MAX_SUBSETS = 128
MAX_SHORT_SIZE = 24


def find_similar_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return all ``left_id``, ``right_id`` pairs with a ``similarity`` of at least ``threshold``.

    Both inputs need a unique ``id`` and ``words``, a sorted array of distinct tokens, and are read
    more than once. Empty sets never match. ``right`` should be the larger table; its sets are
    deduplicated before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    short_set_limit = _get_short_set_limit(min_jaccard)
    distinct_right = right.groupBy("words").agg(*aliased_exprs(id="min(id)"))
    candidates = _find_subset_candidates(
        left, distinct_right, min_jaccard, short_set_limit
    ).unionByName(
        _find_prefix_filter_candidates(
            left, distinct_right, min_jaccard, short_set_limit
        )
    )
    overlap = "size(array_intersect(left_words, right_words))"
    similarity = f"{overlap} / size(array_union(left_words, right_words))"
    scored = candidates.selectExpr(
        "left_id", "right_words AS words", f"{similarity} AS similarity"
    )
    matches = scored.filter(col("similarity") >= threshold).distinct()
    return salted_join(right, matches, ["words"], "id").selectExpr(
        "left_id", "id AS right_id", "similarity"
    )


def _iter_omitted_positions(
    size: int, min_jaccard: Fraction
) -> Iterator[tuple[int, ...]]:
    """Yield each combination of positions that a set of ``size`` tokens can omit and still match."""
    for num_omitted in range(size - math.ceil(min_jaccard * size) + 1):
        yield from itertools.combinations(range(size), num_omitted)


def _get_short_set_limit(min_jaccard: Fraction) -> int:
    def is_short(size: int) -> bool:
        return (
            len(
                list(
                    itertools.islice(
                        _iter_omitted_positions(size, min_jaccard), MAX_SUBSETS + 1
                    )
                )
            )
            <= MAX_SUBSETS
        )

    return max(itertools.takewhile(is_short, range(1, MAX_SHORT_SIZE + 1)))


def _find_subset_candidates(
    left: DataFrame, right: DataFrame, min_jaccard: Fraction, short_set_limit: int
) -> DataFrame:
    """Find candidate pairs among short sets, which cover nearly all product names.

    Each set gets a join key for every subset that could be its intersection with a match, paired
    with the required size of the right set. Every pair that shares a key is a true match, so the
    cost scales with the output size, regardless of token frequency.
    """
    right_specs = [
        (n, list(omitted), n)
        for n in range(1, short_set_limit + 1)
        for omitted in _iter_omitted_positions(n, min_jaccard)
    ]
    left_specs = [
        (n, omitted, right_size)
        for n, omitted, _ in right_specs
        for right_size in range(n - len(omitted), short_set_limit + 1)
        if n - len(omitted) >= min_jaccard * (right_size + len(omitted))
    ]

    def build_signatures(
        token_sets: DataFrame, side: str, specs: list[tuple]
    ) -> DataFrame:
        specs_df = create_local_df(
            token_sets.sparkSession, specs, "size int, gone array<int>, right_size int"
        )
        return token_sets.join(
            broadcast(specs_df), F.size("words") == col("size")
        ).selectExpr(
            f"id AS {side}_id",
            f"words AS {side}_words",
            "xxhash64(filter(words, (word, place) -> NOT array_contains(gone, place))) AS subset",
            "right_size",
        )

    keys = ["subset", "right_size"]
    left_signatures = build_signatures(left, "left", left_specs)
    right_signatures = build_signatures(right, "right", right_specs)
    return salted_join(right_signatures, left_signatures, keys, "right_id").drop(*keys)


def _find_prefix_filter_candidates(
    left: DataFrame, right: DataFrame, min_jaccard: Fraction, short_set_limit: int
) -> DataFrame:
    """Find candidate pairs in which a set is too long to enumerate its subsets.

    Prefix filter: with tokens sorted by ascending frequency, matching sets share a token among the
    first ``size - ceil(min_jaccard * size) + 1`` of each (Chaudhuri, Ganti and Kaushik, ICDE 2006).
    Positional filter: from the first shared token on, both sets must have enough tokens left to
    match, which also prunes sets of very different sizes (Xiao et al., WWW 2008). The remaining
    pairs are deduplicated so that each is scored once.
    """
    all_sets = left.selectExpr("'left' AS side", "id", "words").union(
        right.selectExpr("'right'", "id", "words")
    )
    long_sets = all_sets.filter(
        f"size(words) >= {math.ceil(min_jaccard * (short_set_limit + 1))}"
    )
    tokens = long_sets.selectExpr("side", "id", "explode(words) AS word")
    max_omitted = f"int(count(1) * {(1 - min_jaccard).numerator} DIV {(1 - min_jaccard).denominator})"
    tokens_by_frequency = "sort_array(collect_list(struct(uses, word))).word"
    prefixes = (
        with_group_aggregates(tokens, ["word"], "id", uses=("sum", "1"))
        .groupBy("side", "id")
        .agg(
            *aliased_exprs(
                size="count(1)",
                rare=f"slice({tokens_by_frequency}, 1, {max_omitted} + 1)",
            )
        )
    )

    def explode_prefixes(side: str) -> DataFrame:
        return prefixes.filter(col("side") == side).selectExpr(
            f"id AS {side}_id",
            f"size AS {side}_size",
            f"posexplode(rare) AS ({side}_place, word)",
        )

    def get_token_sets(side: str) -> DataFrame:
        side_sets = long_sets.filter(col("side") == side)
        return side_sets.selectExpr(f"id AS {side}_id", f"words AS {side}_words")

    max_overlap = expr("least(left_size - left_place, right_size - right_place)")
    min_union_size = expr("left_size + right_size") - max_overlap
    pairs = (
        salted_join(
            explode_prefixes("right"), explode_prefixes("left"), ["word"], "right_id"
        )
        .filter(
            max_overlap * min_jaccard.denominator
            >= min_union_size * min_jaccard.numerator
        )
        .select("left_id", "right_id")
        .distinct()
    )
    return pairs.join(get_token_sets("left"), "left_id").join(
        get_token_sets("right"), "right_id"
    )
