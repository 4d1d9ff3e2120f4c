import pytest

from stockloom.llm.cli import JOBS, main
from tests.llm.corpora import to_multiset, documents


def run(job, base_dir):
    return main([job, "--input", f"{base_dir}/in", "--output", f"{base_dir}/out"])


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(job.__name__ in stdout for job in JOBS)


def test_publishes_result_under_job_name(spark, tmp_path):
    rows = [(1, "All rights reserved.", "a"), (2, "No notice.", "a")]
    documents(spark, rows).write.parquet(f"{tmp_path}/in/documents.parquet")
    assert run("license_findings", tmp_path) == 0
    published_df = spark.read.parquet(f"{tmp_path}/out/license_findings")
    actual = published_df.select("version", "doc_id", "labels").collect()
    assert to_multiset(actual) == to_multiset([(1, 1, "reserved"), (1, 2, "")])


def test_converts_arc_directory_to_warc(spark, tmp_path, capsys):
    def build_arc_record(url, block):
        return f"{url} 192.0.2.1 20010203040506 text/plain {len(block)}\n{block}\n"

    # Synthetic crawl with the same page at two URLs.
    page = "HTTP/1.0 200 OK\r\n\r\n" + "same " * 30
    records = [build_arc_record("filedesc://old.arc", "1 0 test\n")]
    records += [build_arc_record(f"http://example.org/{name}", page) for name in "ab"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "old.arc").write_bytes("".join(records).encode())

    assert run("converted_archives", tmp_path) == 0
    assert len(list((tmp_path / "out" / "warc").glob("*.warc.gz"))) == 1
    stdout = capsys.readouterr().out
    assert stdout.count("response|") == stdout.count("revisit|") == 1


def test_missing_vocabulary_fails_without_writing_output(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    documents(spark, []).write.parquet(f"{tmp_path}/in/documents.parquet")
    assert run("token_ids", tmp_path) == 1
    assert not (tmp_path / "out").exists()
