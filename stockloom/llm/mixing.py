"""Weighted source mixing on a low-discrepancy schedule.

Each source's documents are shuffled into a word stream, which repeats every epoch and is split into
fixed-size blocks. Each slot in the training order is assigned a point of the van der Corput
sequence, and the cumulative targets map that point to a source. A source's n-th slot receives its
n-th shuffled block. Unassigned blocks are dropped, and a source's last slot is truncated to its
remaining target. As a result, every source meets its target word count exactly, and any contiguous
range of slots matches the target mix to within a few blocks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, size, struct, when, xxhash64

from stockloom.functions.base import aliased_exprs
from stockloom.llm.corpus import (
    document_key,
    restore_input_columns,
    stash_and_deduplicate,
    save,
)
from stockloom.llm.text import words
from stockloom.operators.ranking import rank_rows, running_totals
from stockloom.operators.skew import lookup_join
from stockloom.runtime import create_local_df

Weights = Mapping[str | None, float] | Sequence[float]

# Bin size used to turn the range join between points and source ranges into an equi-join.
_CELL_POINTS = 256
_USAGE_AGGREGATES = {"taken": "sum(n_words)", "first_slot": "min(slot)"}


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for mixing the sources in ``docs``.

    Sorting ``pieces`` by ``slot`` and ``position`` gives the training order. Each row selects
    ``n_words`` words of a ``doc``, starting at the 0-based ``first_word``, in a given ``epoch``.
    """

    docs: DataFrame
    placed: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and words ``taken``.

        ``first_slot`` is the first slot that samples from the row, or null if none does.
        """
        # Exclude zero-word rows from the join, since any number of them can share a start offset.
        join_keys = ["source_no", "start"]
        usage_stats = self.pieces.groupBy(*join_keys).agg(
            *aliased_exprs(**_USAGE_AGGREGATES)
        )
        non_empty = self.placed.filter("size > 0").join(usage_stats, join_keys, "left")
        all_docs = non_empty.unionByName(
            self.placed.filter("size = 0"), allowMissingColumns=True
        )
        size_columns = ["size", "source_size", "target", "nvl(taken, 0) AS taken"]
        return all_docs.selectExpr(
            "doc.doc_id", *size_columns, "origin.source", "first_slot"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled, with that sample's ``first_slot``.

        Rows are in training order: by that slot, then by position in the source's stream. Texts are
        never truncated. The document that crosses a source's target is included that last time only
        if at least half of it fits, so the source misses its target by at most half of that text.
        """
        samples = self.pieces.groupBy("doc", "start", "size", "epoch").agg(
            *aliased_exprs(**_USAGE_AGGREGATES)
        )
        samples = samples.filter("2 * taken >= size")
        sampled_docs = stash_and_deduplicate(self.docs, document_key("source")).join(
            samples, "doc"
        )
        sampled_docs = sampled_docs.orderBy("first_slot", "epoch", "start")
        return restore_input_columns(
            sampled_docs, self.docs, first_slot=col("first_slot")
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix weighted by ``source``, with a budget of ``budget_share`` times the total words.

    ``weights`` is either a mapping from source to weight (0 if missing) or a sequence cycled over
    the sources in name order. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed by weight. The mix is deterministic for the same rows and ``seed``.

    Null sources are grouped into one source that sorts last. Null and empty texts have size 0 and
    are never sampled; long texts span multiple blocks. All rows count, including duplicate rows and
    those with null or duplicate ids. Other columns are passed through with the documents, except
    one named ``first_slot``. Empty input produces an empty mix.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or min(values) < 0
        or budget_share < 0
        or min(max_epochs, block_words) < 1
    ):
        raise ValueError(
            "Weights and budget must be 0 or more, epochs and block size 1 or more"
        )
    doc_sizes = save(
        docs.select(
            document_key("source").alias("doc"),
            # Wrap the source in a struct to make the join key null-safe.
            struct(col("source").alias("source")).alias("origin"),
            size(words(col("text"))).cast("long").alias("size"),
        )
    )
    sources = _with_weights(
        doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size")), weights
    )
    sources = save(
        _with_blocks(_with_targets(sources, budget_share, max_epochs), block_words)
    )

    enriched = lookup_join(doc_sizes, sources, ["origin"], "doc")
    sort_keys = [xxhash64(lit(seed), "doc"), "doc"]
    streams = running_totals(enriched, ["source_no"], sort_keys, stop="size")
    doc_offsets = save(streams.withColumn("start", expr("stop - size")))
    blocks = _shuffle_blocks(doc_offsets, block_words, seed)
    assignments = _schedule(sources, block_words).join(blocks, ["source_no", "rank"])
    segments = (
        _split_at_block_boundaries(doc_offsets, block_words)
        .join(assignments, ["source_no", "block"])
        .filter("position < room")
        .withColumn("n_words", expr("least(n_words, room - position)"))
        .drop("rank", "room")
    )
    return MixPlan(docs, doc_offsets, segments)


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Number the sources in name order and add their ``weight``."""
    source_name = col("origin.source")
    ranked = rank_rows(sources, [], [source_name.asc_nulls_last()]).withColumnRenamed(
        "rank", "source_no"
    )
    if isinstance(weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_df(
            sources.sparkSession, pairs, "name string, weight double"
        )
        return ranked.join(
            weights_df, source_name.eqNullSafe(col("name")), "left"
        ).fillna({"weight": 0.0})
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(col("source_no") - 1) % len(weights)]
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, up to each source's cap, using closed-form water-filling.

    Sources saturate in order of cap / weight. For each source, assuming that all earlier ones are
    saturated gives a candidate number of words per unit weight. The true value is the maximum.
    """
    capped = sources.withColumn("cap", max_epochs * col("source_size"))
    budget = budget_share * (capped.agg(F.sum("source_size")).first()[0] or 0)
    sort_keys = [expr("cap / weight"), "source_no"]
    cumulative = running_totals(
        capped.filter("weight > 0"), [], sort_keys, caps="cap", weights="weight"
    )
    remaining = lit(budget) - expr("caps - cap")
    words_per_weight = (
        cumulative.agg(
            F.max(remaining / expr("whole_weights - weights + weight"))
        ).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), words_per_weight * col("weight"))
    return capped.select("origin", "source_no", "source_size", target.alias("target"))


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's integer word ``quota`` and its cumulative block range."""
    sources = sources.withColumn("quota", F.round("target").cast("long"))
    n_blocks_sql = f"(quota + {block_words - 1}) div {block_words}"
    ranges = running_totals(sources, [], ["source_no"], end_block=n_blocks_sql)
    return ranges.withColumn("first_block", expr(f"end_block - {n_blocks_sql}")).drop(
        "whole_end_block"
    )


def _schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Assign each ``slot`` a source, a ``rank`` within that source and a word capacity (``room``).

    The first ``2**n_bits`` van der Corput points, scaled to integers, are a permutation of
    ``range(2**n_bits)``. Points past the last source's range are dropped, so slot numbers have gaps.
    """
    n_blocks = sources.agg(F.max("end_block")).first()[0] or 0
    n_bits = max(n_blocks - 1, 1).bit_length()
    bit_reversal_sql = f"bigint(conv(reverse(lpad(bin(id), {n_bits}, '0')), 2, 10))"
    points = sources.sparkSession.range(1 << n_bits).selectExpr(
        "id AS slot", f"{bit_reversal_sql} AS point"
    )
    ranges = sources.filter("quota > 0").withColumn(
        "cell",
        expr(
            f"explode(sequence(first_block div {_CELL_POINTS}, end_block div {_CELL_POINTS}))"
        ),
    )
    slots = save(
        points.withColumn("cell", expr(f"point div {_CELL_POINTS}"))
        .join(ranges, "cell")
        .filter("point >= first_block AND point < end_block")
        .select("source_no", "slot", "quota")
    )
    capacity_sql = f"least({block_words}, quota - (rank - 1) * {block_words}) AS room"
    return rank_rows(slots, ["source_no"], ["slot"]).selectExpr(
        "source_no", "rank", "slot", capacity_sql
    )


def _shuffle_blocks(doc_offsets: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign each ``block`` a sampling ``rank`` within its source.

    Blocks are reshuffled in every full epoch. A final partial epoch keeps the shuffled document
    order, so that only one document is truncated when the source's slots run out.
    """
    blocks = (
        _split_at_block_boundaries(doc_offsets, block_words, "quota", "source_size")
        .filter("position = 0")
        .selectExpr(
            "source_no",
            "epoch",
            "block",
            f"(block + 1) * {block_words} <= quota - quota % source_size AS in_full_epoch",
        )
    )
    random_key = when(col("in_full_epoch"), xxhash64(lit(seed), "source_no", "block"))
    ranked = rank_rows(
        blocks, ["source_no"], ["epoch", random_key.asc_nulls_last(), "block"]
    )
    return ranked.select("source_no", "block", "rank")


def _split_at_block_boundaries(
    doc_offsets: DataFrame, block_words: int, *extra_columns: str
) -> DataFrame:
    """Split each document into one row per block it overlaps, for every full or partial epoch."""
    first_block_sql = f"begins div {block_words}"
    last_block_sql = f"(begins + size - 1) div {block_words}"
    return (
        doc_offsets.filter("size > 0 AND quota > 0")
        .selectExpr("*", "explode(sequence(0, (quota - 1) div source_size)) AS epoch")
        .withColumn("begins", expr("start + epoch * source_size"))
        .selectExpr(
            "*", f"explode(sequence({first_block_sql}, {last_block_sql})) AS block"
        )
        .withColumn("enters", expr(f"greatest(begins, block * {block_words})"))
        .selectExpr(
            "block",
            f"enters - block * {block_words} AS position",
            "doc",
            "source_no",
            "start",
            "size",
            "epoch",
            "enters - begins AS first_word",
            f"least(begins + size, (block + 1) * {block_words}) - enters AS n_words",
            *extra_columns,
        )
    )
