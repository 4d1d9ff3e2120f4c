"""Corpus pipeline that cleans, deduplicates, mixes and tokenizes raw documents.

Each stage consumes the full output of the previous stage. All stages except the last preserve the
input schema and recompute ``n_chars``. Extra columns pass through unchanged, even if their names
collide with an operator's output columns. Texts are never truncated, and empty input produces empty
output.

Usage: ``python corpus_pipeline.py run --input FOLDER --output FOLDER``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from stockloom.llm.cli import main
from stockloom.llm.line_dedup import remove_repeated_lines
from stockloom.llm.mixing import mix_sources
from stockloom.llm.quality import MIN_WORDS, apply_quality_rules
from stockloom.llm.queries import SOURCE_WEIGHTS, load_default_piece_model
from stockloom.llm.simhash import drop_near_duplicates
from stockloom.llm.stages import run_stages
from stockloom.llm.text import words
from stockloom.llm.tokenization import encode
from stockloom.runtime import OutputDir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate lines and drop documents that are rejected, too short, null or empty.

    Null sources are treated as a single host, and ids are ignored. Duplicate rows are either all
    kept or all dropped.
    """
    return _unwrap_rows(
        _drop_short_remnants(apply_quality_rules(_wrap_rows(docs)).filter("kept"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate sequences of lines, keeping the first occurrence.

    A document is dropped only if removing lines leaves it too short. Null and empty texts are kept.
    Null ids sort first, and texts that share an id are ordered by hash. Rows with the same id and
    text are treated as one document and get the same result.
    """
    return _unwrap_rows(_drop_short_remnants(remove_repeated_lines(_wrap_rows(docs))))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates: the document with the smallest id.

    Null texts and texts with no words form one group. Null ids sort last, and ties are broken by a
    hash of the text.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the words.

    Upsampled copies keep their id. Texts are never split, so each share is met to the nearest
    document. Null and empty texts are never sampled. Null sources are treated as one source, and
    duplicate rows count separately. Rows are returned in training order, with sources interleaved.
    """
    return _unwrap_rows(mix_sources(_wrap_rows(docs), SOURCE_WEIGHTS).documents())


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and check that they round-trip.

    No rows are dropped. A null text yields null ids, and an empty text yields an empty array.
    Existing ``token_ids``, ``n_tokens`` and ``round_trip`` columns are overwritten.
    """
    return encode(docs, load_default_piece_model()).drop("text")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("sentencepiece", tokenization),
]


def run(spark: SparkSession, sf_dir: str, output_dir: OutputDir = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, saving each result as Parquet.

    If ``output_dir`` is given, the results are kept there and an interrupted run can be resumed.
    Sort the rows by ``position`` to get the training order.
    """
    return run_stages(spark, sf_dir, STAGES, output_dir, ordered="source_mixing")


def _drop_short_remnants(df: DataFrame) -> DataFrame:
    """Drop documents left too short by line removal, e.g. a near-duplicate's one edited line."""
    return df.filter(
        (col("n_removed_lines") == 0) | (size(words(col("text"))) >= MIN_WORDS)
    )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, and nest the original columns in ``row`` to avoid collisions."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", "source", row.alias("row"))


def _unwrap_rows(df: DataFrame) -> DataFrame:
    docs = df.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    sys.exit(main(jobs=[run]))
