"""Queries that run each corpus operator with default settings on a full input table."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from stockloom.errors import MissingInputError
from stockloom.folders import Folder
from stockloom.llm.corpus import read_table
from stockloom.llm.divergence import audit_sources
from stockloom.llm.language import fit_language_identifier, identify_languages
from stockloom.llm.licenses import scan_licenses
from stockloom.llm.line_dedup import remove_repeated_lines
from stockloom.llm.lm_scoring import fit_language_model, score_documents
from stockloom.llm.manifest import build_manifest
from stockloom.llm.mixing import mix_sources
from stockloom.llm.neighbours import nearest_neighbours
from stockloom.llm.piece_model import PieceModel, load_piece_model
from stockloom.llm.quality import METRICS, apply_quality_rules
from stockloom.llm.simhash import near_duplicate_groups
from stockloom.llm.substring_dedup import remove_repeated_bytes
from stockloom.llm.tokenization import encode
from stockloom.llm.warc import (
    read_archive_files,
    convert_arc,
    list_captures,
    write_warc,
)
from stockloom.runtime import OutputDir

# Weights are assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mix."""
    return mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS).usage()


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report the removed runs."""
    deduplicated = remove_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "text", "n_removed_lines", "removed_runs")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and pass/fail flags."""
    results = apply_quality_rules(read_table(spark, folder, "documents"))
    return results.select(
        "doc_id", *METRICS, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences mentioned in each document and how much they restrict reuse."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report removed spans per document."""
    return remove_repeated_bytes(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "text",
        "removed_spans",
    )


def token_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode(docs, load_default_piece_model(tokenizer_dir)).drop("text")


def converted_archives(
    spark: SparkSession, folder: str, output_dir: OutputDir = None
) -> DataFrame:
    """Convert a folder of ARC files to WARC and return the captures read back from the output."""
    records = convert_arc(read_archive_files(Folder(spark, folder)))
    return list_captures(write_warc(records, output_dir))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _is_held_out(folds=4)
    )
    identifier = fit_language_identifier(docs.filter(~col("held_out")))
    return identify_languages(
        docs.select("doc_id", "held_out", "text"), identifier
    ).drop("text")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's log probability, with one of seven folds ``held_out`` from training."""
    held_out = _is_held_out(folds=7).alias("held_out")
    docs = read_table(spark, folder, "documents").select("doc_id", held_out, "text")
    model = fit_language_model(docs, learn_from=~col("held_out"))
    return score_documents(docs, model).drop("text")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's divergence from same-language sources and top 50 distinctive terms."""
    return audit_sources(read_table(spark, folder, "documents"))


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's digest and its inclusion proof against the corpus root hash."""
    return build_manifest(read_table(spark, folder, "documents")).proofs()


def load_default_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {PIECE_MODEL_FILE}"
        )
    return load_piece_model(Path(folder) / PIECE_MODEL_FILE)


def _is_held_out(folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the one fold out of ``folds`` excluded from training."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(2)
