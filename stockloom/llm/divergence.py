"""Measure vocabulary divergence between sources in the same language.

A *group* is a source within a language. A term's *share* is its smoothed probability in a group, in
parts per billion. It depends only on the term's count in that group, its *level*. The L1 distance
between two groups can therefore be computed from their contingency table, which counts the terms
for each pair of levels. Given an indicator matrix over groups and levels, multiplying it by its
transpose produces the tables for all pairs.

The product is partitioned into tiles, each covering a block of terms and two panels of groups.
Terms are assigned to blocks by frequency, so most blocks have only a few levels per group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

from stockloom.functions.base import aliased_exprs
from stockloom.llm.batches import to_utf8
from stockloom.llm.corpus import save
from stockloom.llm.splitting import END, rebatch_by_bytes, split_words
from stockloom.operators.ranking import rank_rows, top_rows
from stockloom.operators.skew import lookup_join

PROBABILITY_SCALE = 1_000_000_000
# Tile dimensions. They bound per-task memory and do not affect results.
BLOCK_TERMS, PANEL_GROUPS = 512, 32

_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_GROUP_KEYS = ["lang", "source"]
_TERM_COUNTS_SCHEMA = (
    "lang binary, source binary, term binary, count long, documents long"
)


def audit_sources(
    docs: DataFrame, *, min_documents: int = 30, smoothing: int = 5, top_terms: int = 50
) -> DataFrame:
    """Compute distances to other sources and distinctive terms for each ``lang`` and ``source``.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary
    is the V terms that occur in at least ``min_documents`` of its documents. Given N occurrences of
    vocabulary terms in total, a term's share (its smoothed probability) is
    ``1 + PROBABILITY_SCALE * (count + smoothing) // (N + smoothing * V)``.

    Each row has a ``part``, an ``item``, a ``value`` and a ``rank`` by descending value, with ties
    broken by item. For part ``pair``, the item is another source and the value is the L1 distance
    between their shares. For part ``term``, the item is one of the source's ``top_terms`` terms
    whose share most exceeds its language-wide share. All arithmetic is exact.

    A null text, language or source is treated as empty. Duplicate rows count as separate documents,
    and texts are never truncated. A source with no vocabulary terms still gets ``pair`` rows. IDs
    and other columns are ignored. Empty input produces empty output.
    """
    if min(min_documents, smoothing, top_terms) < 1:
        raise ValueError("min_documents, smoothing and top_terms must be at least 1")
    counts_df = _count_terms(docs)
    is_end = col("term") == END
    terms = _build_vocabulary(counts_df.filter(~is_end), min_documents)
    cells = save(
        counts_df.drop("documents").join(terms.hint("shuffle_hash"), ["lang", "term"])
    )
    # Every text has an END token, so these rows cover all groups.
    groups_df = _compute_group_stats(counts_df.filter(is_end), terms, cells)

    probs_df = lookup_join(cells, groups_df, _GROUP_KEYS, "term")
    probs_df = probs_df.withColumn(
        "share", _smoothed_probability("count", "total", smoothing)
    )
    unseen_probs_df = groups_df.withColumn(
        "share", _smoothed_probability("0", "total", smoothing)
    )
    excess = col("share") - _smoothed_probability("lang_count", "lang_total", smoothing)
    scores_df = probs_df.select(
        *_GROUP_KEYS, col("term").alias("item"), excess.alias("value")
    )

    order = [desc("value"), "item"]
    rank = row_number().over(Window.partitionBy(*_GROUP_KEYS).orderBy(*order))
    pairs_df = _compute_pairwise_distances(probs_df, unseen_probs_df).withColumns(
        {"rank": rank, "part": lit("pair")}
    )
    top_terms_df = top_rows(
        scores_df.filter("value > 0"), _GROUP_KEYS, order, top_terms
    )
    return pairs_df.unionByName(top_terms_df.withColumn("part", lit("term"))).select(
        *[col(name).cast("string") for name in (*_GROUP_KEYS, "part", "item")],
        "value",
        "rank",
    )


def iter_contingency_tables(
    levels: np.ndarray, firsts: int, right_start: int
) -> Iterator[tuple]:
    """Yield pairwise contingency tables from a group-by-term matrix of levels.

    Each of the first ``firsts`` groups is compared with all later groups from ``right_start`` on.
    Its nonzero cells are yielded as arrays of the other group, the two levels and the term count.
    """
    factorized = [np.unique(row, return_inverse=True) for row in levels]
    sizes = [len(uniques) for uniques, _ in factorized]
    offsets = np.cumsum([0, *sizes])
    group_ids = np.arange(len(levels)).repeat(sizes)
    values = np.concatenate([uniques for uniques, _ in factorized])
    # Single precision is exact here, as no sum exceeds the number of terms in a block.
    indicators = np.zeros((offsets[-1], levels.shape[1]), np.float32)
    for start, (_, codes) in zip(offsets, factorized):
        indicators[start + codes, np.arange(len(codes))] = 1

    for group in range(firsts):
        left = offsets[group]
        right = offsets[max(group + 1, right_start)]
        tables = indicators[left : offsets[group + 1]] @ indicators[right:].T
        row, column = nonzero_cells = tables.nonzero()
        n_terms = tables[nonzero_cells].astype(np.int64)
        yield group_ids[right + column], values[left + row], values[
            right + column
        ], n_terms


def _smoothed_probability(count: str, total: str, smoothing: int) -> Column:
    smoothed = f"CAST({count} + {smoothing} AS decimal(20, 0))"
    return expr(
        f"1 + ({smoothed} * {PROBABILITY_SCALE}) div greatest({total} + {smoothing} * terms, 1)"
    )


def _count_terms(docs: DataFrame) -> DataFrame:
    """Compute term frequency (``count``) and document frequency (``documents``) per group."""
    texts_df = docs.select(
        *[to_utf8(name).alias(name) for name in (*_GROUP_KEYS, "text")]
    )
    grouped = texts_df.mapInArrow(_count_terms_in_batches, _TERM_COUNTS_SCHEMA).groupBy(
        *_GROUP_KEYS, "term"
    )
    return save(
        grouped.agg(*aliased_exprs(count="sum(count)", documents="sum(documents)"))
    )


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in rebatch_by_bytes(batches, "text"):
        chunk = chunk.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        terms, codes, lengths = split_words(chunk["text"], _NON_LETTER_BYTES)
        key_codes = [
            chunk[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
        ]
        group_ids = _group_start_mask(*key_codes).cumsum()

        # Sorting by term and document makes a term's occurrences within a group contiguous.
        occurrences = codes.astype(np.int64) << 32
        occurrences |= np.arange(len(lengths), dtype=np.int32).repeat(lengths)
        occurrences.sort()
        doc_starts = np.flatnonzero(_group_start_mask(occurrences))
        term_ids, doc_ids = occurrences[doc_starts] >> 32, occurrences[
            doc_starts
        ].astype(np.int32)
        group_starts = np.flatnonzero(_group_start_mask(term_ids, group_ids[doc_ids]))
        columns = {
            name: chunk[name].take(doc_ids[group_starts]) for name in _GROUP_KEYS
        } | {
            "term": terms.take(term_ids[group_starts]),
            "count": np.diff(doc_starts[group_starts], append=len(occurrences)),
            "documents": np.diff(group_starts, append=len(doc_starts)),
        }
        yield pa.record_batch(columns)


def _group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    return np.append(
        True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
    )


def _build_vocabulary(counts_df: DataFrame, min_documents: int) -> DataFrame:
    """Build per-language vocabularies with ``lang_count`` and its zero-based rank, ``place``."""
    agg_exprs = aliased_exprs(lang_count="sum(count)", documents="sum(documents)")
    terms_df = counts_df.groupBy("lang", "term").agg(*agg_exprs)
    vocab_df = save(
        terms_df.filter(col("documents") >= min_documents).drop("documents")
    )
    ranked_df = rank_rows(vocab_df, ["lang"], [desc("lang_count"), "term"])
    return save(ranked_df.selectExpr("* EXCEPT (rank)", "rank - 1 AS place"))


def _compute_group_stats(
    groups_df: DataFrame, terms: DataFrame, cells: DataFrame
) -> DataFrame:
    """Compute each group's in-vocabulary ``total``, zero-based ``number`` and language totals."""
    counts_df = cells.select(*_GROUP_KEYS, "count").union(
        groups_df.select(*_GROUP_KEYS, lit(0))
    )
    totals_df = save(
        counts_df.groupBy(*_GROUP_KEYS).agg(*aliased_exprs(total="sum(count)"))
    )
    combined_df = totals_df.unionByName(
        terms.select("lang", "term"), allowMissingColumns=True
    )
    lang_stats_df = combined_df.groupBy("lang").agg(
        *aliased_exprs(
            terms="count(term)", groups="count(source)", lang_total="sum(total)"
        )
    )
    ranked_df = rank_rows(totals_df, ["lang"], ["source"])
    numbered_df = ranked_df.selectExpr("* EXCEPT (rank)", "rank - 1 AS number")
    return save(lookup_join(numbered_df, lang_stats_df, ["lang"], "source"))


def _compute_pairwise_distances(probs_df: DataFrame, absent: DataFrame) -> DataFrame:
    """Compute the L1 distance (``value``) from each group to every other source (``item``).

    ``absent`` holds each group's share for unseen terms, and is replicated to every block of the
    group's language.
    """
    common_cols = [*_GROUP_KEYS, "number", "groups", "share"]
    block_expr = (
        f"explode(sequence(0, greatest(terms - 1, 0) div {BLOCK_TERMS})) AS block"
    )
    size_expr = f"least(terms - block * {BLOCK_TERMS}, {BLOCK_TERMS}) AS size"
    observed_df = probs_df.selectExpr(
        *common_cols,
        f"place div {BLOCK_TERMS} AS block",
        f"place % {BLOCK_TERMS} AS place",
        "count",
    )
    panel = f"number div {PANEL_GROUPS}"
    last_panel = f"(groups - 1) div {PANEL_GROUPS}"
    return (
        absent.selectExpr("*", block_expr)
        .selectExpr(*common_cols, "block", size_expr)
        .unionByName(observed_df.drop("source"), allowMissingColumns=True)
        .selectExpr(
            "* EXCEPT (groups)", f"explode(sequence(0, {last_panel})) AS partner"
        )
        .selectExpr(
            "*",
            f"least({panel}, partner) AS low",
            f"greatest({panel}, partner) AS high",
        )
        .groupBy("lang", "block", "low", "high")
        .applyInArrow(
            _compute_tile_distances,
            "lang binary, first binary, second binary, value long",
        )
        .groupBy("lang", "first", "second")
        .agg(*aliased_exprs(value="sum(value)"))
        .selectExpr(
            "lang", "stack(2, first, second, second, first) AS (source, item)", "value"
        )
    )


def _compute_tile_distances(tile: pa.Table) -> pa.Table:
    """Compute one term block's partial distances between groups across two panels or within one."""
    groups = tile.filter(tile["size"].is_valid()).sort_by("number")
    cells = tile.filter(tile["size"].is_null())
    group_ids = groups["number"].to_numpy()
    group_indices = group_ids.searchsorted(cells["number"].to_numpy())
    # Encode levels as tile-wide codes starting at 1, so that they can index into shares.
    counts, codes = np.unique(cells["count"].to_numpy(), return_inverse=True)
    levels = np.zeros((len(group_ids), groups["size"][0].as_py()), np.intp)
    levels[group_indices, cells["place"].to_numpy()] = codes + 1
    shares = groups["share"].to_numpy()[:, None].repeat(len(counts) + 1, axis=1)
    shares[group_indices, codes + 1] = cells["share"].to_numpy()

    n_left = np.count_nonzero(groups["partner"].to_numpy() == groups["high"].to_numpy())
    right_start = n_left % len(group_ids)
    distances = np.zeros((n_left, len(group_ids)), np.int64)
    for group, (other, level, other_level, n_terms) in enumerate(
        iter_contingency_tables(levels, n_left, right_start)
    ):
        np.add.at(
            distances[group],
            other,
            n_terms * np.abs(shares[group, level] - shares[other, other_level]),
        )

    left, right = np.triu_indices(n_left, 1, len(group_ids))
    left = left[right >= right_start]
    right = right[right >= right_start]
    key_cols = [groups["lang"].take(left), *map(groups["source"].take, (left, right))]
    return pa.table(
        [*key_cols, distances[left, right]], ["lang", "first", "second", "value"]
    )
