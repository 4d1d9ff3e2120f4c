from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit, raise_error

from stockloom.llm.corpus import freeing_shuffles, save
from stockloom.llm.stages import run_stages
from stockloom.runtime import create_local_df


class RecordingStages:
    """Test pipeline whose stages append their name to the text column and record each call."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.called = []

    def add_document(self, text):
        df = create_local_df(self.spark, [(text,)], "text string")
        df.write.parquet(f"{self.folder}/documents.parquet", mode="append")

    def run(self, stage_names, failing=None):
        self.called.clear()
        stages = [(name, self._stage(name, name == failing)) for name in stage_names]
        result_df = run_stages(
            self.spark, str(self.folder), stages, self.folder / "output"
        )
        return sorted(row.text for row in result_df.collect())

    def _stage(self, name, should_fail):
        def stage(spark, docs_df, folder):
            self.called.append(name)
            suffix = raise_error("lost").cast("string") if should_fail else lit(name)
            return docs_df.withColumn("text", concat("text", suffix))

        return stage


@pytest.fixture
def chain(spark, tmp_path):
    pipeline = RecordingStages(spark, tmp_path)
    pipeline.add_document("1")
    return pipeline


def test_rerun_resumes_from_failed_stage(chain):
    with pytest.raises(PySparkException, match="lost"):
        chain.run("abc", failing="b")
    assert (chain.run("abc"), chain.called) == (["1abc"], ["b", "c"])
    assert (chain.run("abc"), chain.called) == (["1abc"], [])


def test_changing_stages_or_input_invalidates_checkpoints(chain):
    chain.run("abc")
    assert (chain.run("axc"), chain.called) == (["1axc"], ["x", "c"])
    chain.add_document("2")
    assert (chain.run("axc"), chain.called) == (["1axc", "2axc"], ["a", "x", "c"])


def test_ordered_stages_preserve_row_order_with_uneven_file_sizes(spark, tmp_path):
    def make_uneven_partitions(spark, docs_df, folder):
        return spark.range(0, 4000, 1, 4).filter("id % 1000 < 10 + 300 * (id div 1000)")

    spark.range(1).write.parquet(f"{tmp_path}/documents.parquet")
    stages = [
        ("make", make_uneven_partitions),
        ("copy", lambda spark, docs_df, folder: docs_df),
    ]
    result_df = run_stages(spark, str(tmp_path), stages, ordered="make")
    sorted_df = result_df.orderBy("position").drop("position")
    assert sorted_df.collect() == make_uneven_partitions(spark, None, None).collect()


def test_stage_cleans_up_intermediate_files(chain):
    intermediate_files = []

    def save_intermediate(spark, docs_df, folder):
        saved_df = save(docs_df)
        intermediate_files.extend(
            Path(urlparse(file).path) for file in saved_df.inputFiles()
        )
        return saved_df

    assert (
        run_stages(chain.spark, str(chain.folder), [("a", save_intermediate)]).count()
        == 1
    )
    assert intermediate_files and not any(map(Path.exists, intermediate_files))


def test_overlapping_contexts_restore_shuffle_cleanup_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    first_context = ExitStack()
    first_context.enter_context(freeing_shuffles(spark))
    with freeing_shuffles(spark):
        first_context.close()
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == original_value == "false"
