"""Quality rules: remove per-host boilerplate lines and flag low-quality documents.

Boilerplate such as menus, footers and cookie notices is detected by its document frequency within a
host. Documents that are mostly boilerplate, very short or highly repetitive are rejected.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stockloom.llm.corpus import (
    document_key,
    restore_input_columns,
    join_document_results,
    save,
    stash_input_columns,
)
from stockloom.llm.text import WORD_PATTERN, let, explode_lines, remove_lines, words
from stockloom.operators.skew import lookup_join

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    *,
    max_documents: int = 5,
    max_host_share: float = 0.01,
    max_removed_share: float = 0.5,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality metrics and pass/fail flags.

    A line is boilerplate if it appears in more than ``max_documents`` distinct documents of its
    host and in more than ``max_host_share`` of them. Lines are normalised to lowercase letters for
    comparison; lines without letters are always kept. These columns are added to every row,
    replacing any with the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
      duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than
      once in the text), all computed on the original text;
    - ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent`` repeated;
    - ``n_removed_lines``: the number of boilerplate lines removed;
    - ``depleted``: more than ``max_removed_share`` of the characters were removed;
    - ``kept``: neither ``base_failed`` nor ``depleted``.

    Identical texts count as one document, so duplicates never turn their own lines into boilerplate
    and all get the same result. Null hosts are grouped as one host. Null text stays null and, like
    empty text, has zero metrics and fails. Long texts are not truncated. ``doc_id`` may be null or
    duplicated. A count equal to its threshold passes. Empty input returns an empty result.
    """
    text = col("text")
    boilerplate = _find_boilerplate(docs, host, max_documents, max_host_share)
    # Use a generator so a downstream filter on the flags cannot make Spark recompute the metrics.
    with_metrics = stash_input_columns(docs, doc=document_key(host), text=text).select(
        "*", inline(array(compute_text_metrics(text)))
    )
    joined = join_document_results(
        with_metrics.withColumn("chars", length(text)), boilerplate
    )

    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    too_much_removed = zeroifnull("removed_chars") > max_removed_share * zeroifnull(
        "chars"
    )
    cleaned_text = remove_lines(split(text, "\n"), col("removed"))
    return restore_input_columns(
        joined,
        docs,
        text=when(isnull("removed"), text).otherwise(cleaned_text),
        **{name: col(name) for name in METRICS},
        base_failed=base_failed,
        n_removed_lines=zeroifnull(array_size("removed")).cast("long"),
        depleted=too_much_removed,
        kept=~base_failed & ~too_much_removed,
    )


def _find_boilerplate(
    docs: DataFrame, host: str, max_documents: int, max_share: float
) -> DataFrame:
    """Return boilerplate line numbers and their total character count for each affected ``doc``."""
    numbered_lines = explode_lines(
        docs, "\n", doc=document_key(host), host=xxhash64(host)
    )
    normalised_line = lower(regexp_replace("content", r"[^\p{L}\p{M}]+", ""))
    lines = save(
        numbered_lines.filter(col("content").rlike(r"\p{L}")).select(
            "doc",
            "host",
            "number",
            xxhash64(normalised_line).alias("line"),
            length("content").alias("chars"),
        )
    )

    doc_count = count_distinct("doc.content")
    frequent_lines = lines.groupBy("host", "line").agg(doc_count.alias("documents"))
    frequent_lines = frequent_lines.filter(col("documents") > max_documents)
    host_doc_counts = lines.groupBy("host").agg(doc_count.alias("host_documents"))
    boilerplate_lines = save(
        lookup_join(frequent_lines, host_doc_counts, ["host"], "line")
        .filter(col("documents") > max_share * col("host_documents"))
        .select("host", "line")
    )
    return (
        lookup_join(lines, boilerplate_lines, ["host", "line"], "doc")
        .groupBy("doc")
        .agg(collect_set(struct("number", "chars")).alias("found"))
        .selectExpr(
            "doc",
            "found.number AS removed",
            "aggregate(found.chars, 0L, (total, chars) -> total + chars) AS removed_chars",
        )
    )


def compute_text_metrics(text: Column) -> Column:
    """Return the ``METRICS`` of a text column as a struct."""
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_metrics(tokens: Column) -> Column:
        values = (
            size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            let(
                lines,
                lambda word_lines: size(word_lines) - size(array_distinct(word_lines)),
            ),
            _count_repeated_words(tokens),
        )
        return struct(
            *[value.cast("long").alias(name) for name, value in zip(METRICS, values)]
        )

    return let(words(text), build_metrics)


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once, in O(n log n).

    Sorting longs is much cheaper than sorting n-grams, so each n-gram is first packed into a long,
    with its hash in the upper 32 bits and its start index in the lower 32. Only n-grams that share
    a hash are compared by content.
    """

    def pack_ngram(_: Column, start: Column) -> Column:
        ngram_hash = xxhash64(
            *[tokens[start + offset] for offset in range(WINDOW_WORDS)]
        )
        return shiftleft(ngram_hash, 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        content = concat_ws(" ", F.slice(tokens, start + 1, WINDOW_WORDS))
        return struct(content.alias("content"), start.alias("start"))

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (WINDOW_WORDS - 1), lit(0))
    )
    candidates = _items_with_duplicate_keys(
        transform(start_tokens, pack_ngram), lambda packed: shiftright(packed, 32)
    )
    duplicates = _items_with_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["content"]
    )
    covered_positions = transform(
        duplicates["start"], lambda start: sequence(start, start + (WINDOW_WORDS - 1))
    )
    return size(array_distinct(flatten(covered_positions)))


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting them must order them by key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_adjacent_duplicate(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(get(sorted_items, index - 1)), key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_adjacent_duplicate)

    return let(sort_array(items), keep_duplicates)
