"""Column expressions for splitting text into words and lines. Null text has no words or lines."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element in an array function that references it.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def explode_lines(docs: DataFrame, line_break: str, **doc_columns: Column) -> DataFrame:
    """Explode ``text`` into one row per line, with its 0-based ``number`` and its ``content``."""
    # Select in two steps, or Spark would recompute the document-level columns for every line.
    projected = docs.select(
        "text", *[column.alias(name) for name, column in doc_columns.items()]
    )
    lines = posexplode(split("text", line_break)).alias("number", "content")
    return projected.select(*doc_columns, lines)


def remove_lines(lines: Column, removed_indices: Column) -> Column:
    """Drop the lines at the 0-based ``removed_indices`` and join the rest with newlines."""

    def join_remaining(all_lines: Column) -> Column:
        kept_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), removed_indices
        )
        return array_join(transform(kept_indices, lambda index: all_lines[index]), "\n")

    return let(lines, join_remaining)
