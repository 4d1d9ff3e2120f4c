"""Line-level deduplication: remove repeated runs of lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so it ends a candidate span just as a document boundary
does. The suffix array is built over the remaining spans of repeated lines. All occurrences of a run
are adjacent in it, forming a longest common prefix (LCP) interval; only the earliest is kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    dense_rank,
    expr,
    get,
    length,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from stockloom.llm.corpus import (
    document_key,
    restore_input_columns,
    join_document_results,
    save,
    stash_input_columns,
)
from stockloom.llm.suffix_array import assign_lexicographic_names, build_suffix_array
from stockloom.llm.text import WHITE_SPACE, explode_lines, remove_lines
from stockloom.operators.ranking import running_totals
from stockloom.operators.skew import with_group_aggregates

# Split only before non-blank lines, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[\x20\x09\x0B-\x0D]*+\S)"


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 2,
    long_line_chars: int = 200,
    common_line_count: int = 10,
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines from ``text``, keeping the first.

    A single line counts as a run if it has at least ``long_line_chars`` characters or occurs at
    least ``common_line_count`` times in the corpus, since neither repeats by chance. Single-line
    documents are also deduplicated against each other. Occurrences are ordered by ``doc_id``, then
    by line number. Lines are trimmed before comparison. Blank lines are not counted and are kept or
    removed with the preceding line.

    Adds ``n_removed_lines`` and ``removed_runs`` (the 0-based ``first`` and ``last`` line of each
    maximal removed run), replacing any columns with the same name.

    All rows are returned: fully duplicated texts become empty, and null or empty texts are
    unchanged. Rows with the same ``doc_id`` and ``text`` count as one document and get the same
    result. Null ids sort first, and different texts with the same id are ordered by hash. There is
    no limit on text or run length. Empty input returns an empty DataFrame.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    spans = _find_candidate_spans(docs, min_lines, long_line_chars, common_line_count)
    duplicates = _find_duplicate_lines(spans, min_lines)
    text, removed = col("text"), col("removed")
    joined = join_document_results(
        stash_input_columns(docs, doc=document_key(), text=text), duplicates
    )
    joined = joined.withColumn("removed", coalesce(removed, array().cast("array<int>")))
    deduplicated_text = remove_lines(split(text, _LINE_BREAK), removed)
    return restore_input_columns(
        joined,
        docs,
        text=when(size(removed) > 0, deduplicated_text).otherwise(text),
        n_removed_lines=size(removed).cast("long"),
        removed_runs=_find_consecutive_runs(removed),
    )


def _find_candidate_spans(
    docs: DataFrame, min_lines: int, long_line_chars: int, common_line_count: int
) -> DataFrame:
    """Find maximal spans of repeated lines that are long enough to contain a duplicate run.

    Each element of ``lines`` holds the line ``number``, the line id (``name``) and the minimum
    length of a run starting at that line (``needed``).
    """
    content = btrim("content", lit(WHITE_SPACE))
    is_single_line = col("text").rlike(r"\A\s*+[^\n]*+\s*+\z")
    is_standalone_run = col("one_line") | (length(content) >= long_line_chars)
    lines = save(
        explode_lines(docs, _LINE_BREAK, doc=document_key(), one_line=is_single_line)
        .filter(col("content").rlike(r"\S"))
        .select(
            "doc",
            "number",
            # Use two hashes because a single 64-bit hash would collide across billions of lines.
            xxhash64(content).alias("high"),
            xxhash64(lit(1), content).alias("low"),
            when(is_standalone_run, 1).otherwise(min_lines).alias("needed"),
        )
    )
    occurrence_id = xxhash64("doc", "number")
    line_counts = lines.groupBy("high", "low").agg(
        count_distinct(occurrence_id).alias("places")
    )
    line_ids = assign_lexicographic_names(line_counts.filter("places > 1"))

    gaps_before = col("number") - dense_rank().over(
        Window.partitionBy("doc").orderBy("number")
    )
    return save(
        lines.join(line_ids, ["high", "low"])
        .withColumn("needed", expr(f"if(places >= {common_line_count}, 1, needed)"))
        .withColumn("gaps_before", gaps_before)
        .groupBy("doc", "gaps_before")
        .agg(sort_array(collect_set(struct("number", "name", "needed"))).alias("lines"))
        .filter(size("lines") >= array_min("lines.needed"))
        .select(monotonically_increasing_id().alias("sequence"), "doc", "lines")
    )


def _find_duplicate_lines(spans: DataFrame, min_lines: int) -> DataFrame:
    """Return the sorted line numbers to drop (``removed``) for each ``doc`` with duplicates.

    A longer run is the union of its windows of ``min_lines`` lines, so each start position is
    checked at that length. Lines that count as a run on their own are also checked at length 1,
    using the line id as the interval key.
    """
    suffixes = build_suffix_array(
        spans.select("sequence", col("lines.name").alias("symbols"))
    )
    start_lines = spans.selectExpr(
        "sequence", "doc", "posexplode(lines) AS (offset, line)"
    )
    ranked_lines = suffixes.join(start_lines, ["sequence", "offset"]).selectExpr(
        "rank", "doc", "line.*", f"int(lcp < {min_lines}) AS opens"
    )
    intervals = running_totals(ranked_lines, [], ["rank"], run="opens")
    stack_sql = f"stack(2, {min_lines}, run, 1, if(needed < {min_lines}, name, NULL))"
    runs = intervals.selectExpr(
        "rank", "doc", "number", f"{stack_sql} AS (length, interval)"
    )
    runs = runs.filter(col("interval").isNotNull())
    earliest_agg = ("min", "(doc, number)")
    return save(
        with_group_aggregates(
            runs, ["length", "interval"], "rank div 64", earliest=earliest_agg
        )
        .filter("(doc, number) > earliest")
        .selectExpr("doc", "explode(sequence(number, number + length - 1)) AS number")
        .groupBy("doc")
        .agg(sort_array(collect_set("number")).alias("removed"))
    )


def _find_consecutive_runs(numbers: Column) -> Column:
    """Return the ``first`` and ``last`` of each run of consecutive numbers in a sorted array."""

    def find_bounds(step: int) -> Column:
        return F.filter(
            numbers, lambda n, i: ~get(numbers, i + step).eqNullSafe(n + step)
        )

    return zip_with(
        find_bounds(-1),
        find_bounds(1),
        lambda a, b: struct(a.alias("first"), b.alias("last")),
    )
