"""Ranking of rows by id within each group, using compressed bitmaps instead of a sort.

Ids are bucketed into containers of 64 words of 64 bits. A container stores only its non-zero words,
a mask of which words are present, and a directory of the number of bits set before each word. An
id's position is then the sum of three counts, so only the container totals need to be sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockloom.functions.base import aliased_exprs
from stockloom.llm.corpus import save
from stockloom.operators.ranking import Order, rank_rows, running_totals
from stockloom.operators.skew import lookup_join

# Null ids go in a dedicated container that sorts before all others.
_BITMAP_ADDRESS_EXPRS = {
    "_container": "nvl(doc_id >> 12, -1L << 62)",
    "_word": "int(nvl(doc_id, 0) >> 6 & 63)",
    "_bit": "int(nvl(doc_id, 0) & 63)",
}


def with_group_positions(
    df: DataFrame, group_col: str, tiebreakers: Order
) -> DataFrame:
    """Add ``place`` (0-based position by ``doc_id`` within the group) and ``width`` (group size).

    Null ids sort first. A bitmap cannot represent duplicate ids, so containers with duplicates fall
    back to sorting by id and ``tiebreakers``. ``df`` is scanned several times, and ``group_col``
    must not contain nulls.
    """
    addressed_df = df.select("*", *aliased_exprs(**_BITMAP_ADDRESS_EXPRS))
    join_keys = [group_col, "_container"]
    index_df = _build_containers(addressed_df, group_col)
    slot_sql = _popcount_below_sql("_mask", "_word")
    rank_sql = f"_start + _directory[{slot_sql}] + {_popcount_below_sql(f'_words[{slot_sql}]', '_bit')}"
    ranked_df = addressed_df.join(
        index_df.filter("_repeats = 0").hint("shuffle_hash"), join_keys
    )
    ranked_df = ranked_df.select(*df.columns, *aliased_exprs(place=rank_sql), "width")

    dup_containers_df = index_df.filter("_repeats > 0").select(
        *join_keys, "_start", "width"
    )
    if dup_containers_df.isEmpty():
        return ranked_df
    row_id_sql = "monotonically_increasing_id() AS _row"
    fallback_df = save(
        addressed_df.join(dup_containers_df, join_keys, "left_semi").selectExpr(
            "*", row_id_sql
        )
    )
    fallback_df = rank_rows(
        lookup_join(fallback_df, dup_containers_df, join_keys, "_row"),
        join_keys,
        ["doc_id", *tiebreakers, "_row"],
    )
    return ranked_df.union(
        fallback_df.select(*df.columns, expr("_start + rank - 1"), "width")
    )


def _build_containers(addressed_df: DataFrame, group_col: str) -> DataFrame:
    """Merge the per-task bitmaps and compute each container's start position within its group."""
    words_df = addressed_df.groupBy(group_col, "_container", "_word").agg(
        *aliased_exprs(bits="bit_or(1L << _bit)", ids="count(1)")
    )
    merged_df = words_df.groupBy(group_col, "_container").agg(
        *aliased_exprs(
            _mask="bit_or(1L << _word)",
            found="map_from_entries(collect_list(struct(_word, bits)))",
            _repeats="sum(ids - bit_count(bits))",
        )
    )
    words_sql = (
        "transform(filter(sequence(0, 63), n -> getbit(_mask, n) = 1), n -> found[n])"
    )
    prefix_sum_sql = "(counts, word) -> array_append(counts, element_at(counts, -1) + bit_count(word))"
    containers_df = save(
        merged_df.selectExpr("* EXCEPT (found)", f"{words_sql} AS _words")
        .selectExpr("*", f"aggregate(_words, array(0), {prefix_sum_sql}) AS _directory")
        .selectExpr("*", "element_at(_directory, -1) + _repeats AS _size")
    )
    totals_df = running_totals(containers_df, [group_col], ["_container"], stop="_size")
    return save(
        totals_df.select(
            *containers_df.columns,
            *aliased_exprs(_start="stop - _size", width="whole_stop"),
        )
    )


def _popcount_below_sql(word: str, bit: str) -> str:
    return f"bit_count({word} & ~(-1L << {bit}))"
