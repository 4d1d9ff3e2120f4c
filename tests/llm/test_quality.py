from collections import Counter, defaultdict

import duckdb
import pytest
import regex

from stockloom.llm.quality import METRICS, apply_quality_rules
from stockloom.llm.queries import quality_verdicts
from stockloom.sql import sql_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    results,
)

pytestmark = pytest.mark.usefixtures("only_in_the_jvm")


def run_reference_sql(df):
    conn = duckdb.connect()
    conn.register("documents", df.select("doc_id", "text", "source").toArrow())
    relation = conn.sql(sql_file(quality_verdicts).read_text())
    return relation.columns, to_multiset(relation.fetchall())


def brute_force_quality(rows):
    """Yield ``(doc_id, *metrics, base_failed, kept, cleaned text)`` per (id, text, source) row."""

    def normalize_line(line):
        has_letter = regex.search(r"\p{L}", line)
        return has_letter and "".join(regex.findall(r"[\p{L}\p{M}]", line)).lower()

    docs_by_line = defaultdict(set)
    docs_by_source = defaultdict(set)
    for _, text, source in rows:
        for line in filter(None, map(normalize_line, (text or "").split("\n"))):
            docs_by_line[source, line].add(text)
            docs_by_source[source].add(text)
    for doc_id, raw_text, source in rows:
        text = raw_text or ""
        tokens, lines = [word.decode() for word in text.encode().split()], text.split(
            "\n"
        )
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        counts, nonblank_lines = Counter(trigrams), [
            line for line in lines if line.encode().split()
        ]
        repeated = {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        metrics = len(tokens), len("".join(tokens)), sum(map(text.count, "#*$%&|<>"))
        metrics += len(nonblank_lines) - len(set(nonblank_lines)), len(repeated)
        base_failed = len(tokens) < 50 or 2 * len(repeated) > len(tokens)
        max_doc_freq = max(5, len(docs_by_source[source]) / 100)
        clean_lines = [
            line
            for line in lines
            if len(docs_by_line[source, normalize_line(line)]) <= max_doc_freq
        ]
        mostly_boilerplate = 2 * (
            len("".join(lines)) - len("".join(clean_lines))
        ) > len(text)
        yield doc_id, *metrics, base_failed, not (
            base_failed or mostly_boilerplate
        ), raw_text and "\n".join(clean_lines)


def test_sample_and_edge_case_rows_match_brute_force(spark, data_dir):
    sample_df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = [
        *map(tuple, sample_df.select("doc_id", "text", "source").collect()),
        *EDGE_CASE_ROWS,
    ]
    quality_df = apply_quality_rules(documents(spark, rows))
    actual = results(quality_df, "doc_id", *METRICS, "base_failed", "kept", "text")
    assert actual == to_multiset(brute_force_quality(rows))
    assert {row[-1] for row in actual} != {text for _, text, _ in rows}


def test_sample_documents_match_reference_sql(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    columns, expected = run_reference_sql(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    verdicts_df = quality_verdicts(spark, str(sample_dir))
    assert verdicts_df.columns == columns
    assert to_multiset(verdicts_df.collect()) == expected


def test_edge_case_rows_match_reference_sql(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, "to and fro\n" * 50_000, "a")], "kept", "n_words"
    )
    columns, expected = run_reference_sql(docs_df)
    assert results(apply_quality_rules(docs_df), *columns) == expected


def test_metrics_and_thresholds(spark):
    half_repeated = f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}"
    texts = ["a b c x a b c", "a a a a", "x #\n\n\nx #\nx # \né|", "a b", None]
    texts += [
        random_text(3, 49),
        random_text(4, 50),
        half_repeated,
        half_repeated.replace(random_text(2, 1), "", 1),
    ]
    quality_df = apply_quality_rules(
        documents(spark, [(n, t, "a") for n, t in enumerate(texts)])
    )
    rows = quality_df.orderBy("doc_id").collect()
    assert [tuple(row[name] for name in METRICS) for row in rows[:5]] == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (7, 8, 4, 1, 6),
        (2, 2, 0, 0, 0),
        (0, 0, 0, 0, 0),
    ]
    assert [row.kept for row in rows[4:]] == [False, False, True, True, False]
    assert [row.text for row in rows] == texts


def test_boilerplate_frequency_counts_distinct_documents_per_host(
    spark, without_broadcasts
):
    banner = random_text(99, 80)
    with_footer = [
        (n, f"Page {n}: HOME\n{random_text(n, 60)}\n---\npage, home", None)
        for n in range(6)
    ]
    below_threshold = [
        (n, f"Page home\n{random_text(n, 60)}", "few") for n in range(10, 15)
    ]
    duplicates = [
        (n, f"Page home\n{random_text(20, 60)}", "copied") for n in range(20, 40)
    ]
    mostly_banner = [
        (n, f"{banner}\n{random_text(n, 55)}", "thin") for n in range(40, 46)
    ]
    rows = with_footer + with_footer[:1] + below_threshold + duplicates + mostly_banner

    quality_df = apply_quality_rules(documents(spark, rows))
    assert results(
        quality_df, "doc_id", "text", "n_removed_lines", "kept"
    ) == to_multiset(
        [
            (n, f"{random_text(n, 60)}\n---", 2, True)
            for n, _, _ in with_footer + with_footer[:1]
        ]
        + [(n, text, 0, True) for n, text, _ in below_threshold + duplicates]
        + [(n, random_text(n, 55), 1, False) for n, _, _ in mostly_banner]
    )


def test_boilerplate_threshold_scales_with_host_size(spark):
    rows = [
        (n, random_text(n, 5) + "\nhome" * (n < 6) + "\nmenu" * (n < 7), "a")
        for n in range(600)
    ]
    quality_df = apply_quality_rules(documents(spark, rows)).filter("doc_id = 0")
    assert quality_df.first().text == f"{random_text(0, 5)}\nhome"


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()
