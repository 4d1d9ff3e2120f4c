"""Shared helpers for corpus operators: table I/O, document keys and pass-through columns."""

from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnull, row_number, struct, to_json, xxhash64

from stockloom.runtime import materialize_as_table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the reference count for the cleanup setting, and its original value.
_SHUFFLE_CLEANUP_STATE: dict[SparkSession, tuple[int, str]] = {}
_SHUFFLE_CLEANUP_LOCK = Lock()


def table_path(folder: str | PathLike, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str | PathLike, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def save(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a step's output to shared storage and let Spark clean up its shuffle files.

    Later steps read from the table, so losing an executor recomputes at most the current step.
    """
    with freeing_shuffles(rows.sparkSession):
        return materialize_as_table(rows, *partition_by)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each query's shuffle files as soon as the query finishes.

    The setting is session-wide, so only the last thread to exit restores its original value.
    """
    with _SHUFFLE_CLEANUP_LOCK:
        ref_count, original = _SHUFFLE_CLEANUP_STATE.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _SHUFFLE_CLEANUP_STATE[spark] = ref_count + 1, original
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            ref_count, _ = _SHUFFLE_CLEANUP_STATE.pop(spark)
            if ref_count > 1:
                _SHUFFLE_CLEANUP_STATE[spark] = ref_count - 1, original
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original)


def document_key(*extra_cols: str) -> Column:
    """Build a key that identifies documents even when ``doc_id`` is null or duplicated.

    Keys sort by ``doc_id``. Rows with equal ``doc_id``, ``text`` and ``extra_cols`` share a key.
    """
    hash_inputs = [
        expr for name in ("text", *extra_cols) for expr in (isnull(name), col(name))
    ]
    return struct("doc_id", xxhash64(*hash_inputs)).cast(
        "struct<doc_id: long, content: long>"
    )


def join_document_results(
    rows: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join per-document results to the rows containing the text, using ``doc`` as the join key.

    Results grow with the corpus, so they are never broadcast. They are much smaller than the texts,
    so a shuffle hash join builds on them and avoids sorting the texts.
    """
    return rows.join(results_df.hint("shuffle_hash"), "doc", how)


def stash_input_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns and give the input columns temporary names to avoid collisions."""
    stashed_names = [f"_input{i}" for i in range(len(docs.columns))]
    return docs.select("*", *working_cols.values()).toDF(*stashed_names, *working_cols)


def restore_input_columns(
    rows: DataFrame, docs: DataFrame, **results: Column
) -> DataFrame:
    """Undo :func:`stash_input_columns` and add results, replacing same-named input columns."""
    inputs = [
        results.pop(name.lower(), col(f"_input{i}"))
        for i, name in enumerate(docs.columns)
    ]
    # Apply the final names last: within a select, Spark could resolve a reference to a working
    # column to an output alias of the same name.
    columns = [
        column.alias(f"_output{i}")
        for i, column in enumerate([*inputs, *results.values()])
    ]
    return rows.select(*columns).toDF(*docs.columns, *results)


def with_struct_fields(docs: DataFrame, record: Column) -> DataFrame:
    """Add every field of a struct as a column, replacing same-named input columns."""
    stashed_df = stash_input_columns(docs, record=record)
    names = stashed_df.schema["record"].dataType.names
    return restore_input_columns(
        stashed_df, docs, **{name: col("record")[name] for name in names}
    )


def stash_and_deduplicate(
    docs: DataFrame, key: Column, **working_cols: Column
) -> DataFrame:
    """Apply :func:`stash_input_columns`, add ``key`` as ``doc``, and keep one row per key."""
    stashed_df = stash_input_columns(docs, doc=key, **working_cols)
    sort_cols = [
        alias for alias, name in zip(stashed_df.columns, docs.columns) if name != "text"
    ]
    row_num = row_number().over(
        Window.partitionBy("doc").orderBy(to_json(struct(*sort_cols)))
    )
    return stashed_df.withColumn("copy", row_num).filter("copy = 1").drop("copy")
