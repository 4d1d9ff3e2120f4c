import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from stockloom.llm import divergence, splitting
from stockloom.llm.divergence import audit_sources, iter_contingency_tables
from stockloom.llm.queries import source_divergence
from stockloom.runtime import create_local_df
from stockloom.sql import sql_file
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    to_multiset,
    random_text,
)


def brute_force_divergence(rows, min_documents=30, smoothing=5, top_terms=50):
    """Compute the expected source audit for (text, lang, source) rows by brute force."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_probs(counts, vocab):
        total = sum(counts[term] for term in vocab) + smoothing * len(vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    def rank_scores(scores):
        sorted_entries = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
        )
        return [(*entry, rank) for rank, entry in enumerate(sorted_entries, 1)]

    for lang, sources in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]
        source_probs = {
            source: compute_smoothed_probs(counts, vocab)
            for source, counts in sources.items()
        }
        lang_probs = compute_smoothed_probs(sum(sources.values(), Counter()), vocab)
        for source, p in source_probs.items():
            l1_distances = {
                o: sum(abs(p[t] - q[t]) for t in vocab)
                for o, q in source_probs.items()
                if o != source
            }
            excess_probs = {
                t: p[t] - lang_probs[t] for t in vocab if sources[source][t]
            }
            excess_probs = {
                term.decode(): value
                for term, value in excess_probs.items()
                if value > 0
            }
            yield from (
                (lang, source, "pair", *row) for row in rank_scores(l1_distances)
            )
            yield from (
                (lang, source, "term", *row)
                for row in rank_scores(excess_probs)[:top_terms]
            )


def table(spark, rows):
    docs_df = create_local_df(
        spark, rows, "text string, lang string, source string"
    ).repartition(3)
    return docs_df.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "term", "count", "value")}
    )


def run_reference_sql(docs):
    connection = duckdb.connect()
    connection.register("documents", docs)
    return connection.sql(sql_file(source_divergence).read_text()).fetchall()


def test_sample_documents_match_brute_force_and_reference_sql(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet")
    audit_df = source_divergence(spark, str(data_dir / "sf0.01"))
    assert audit_df.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    expected = brute_force_divergence(
        (doc["text"], doc["lang"], doc["source"]) for doc in docs.to_pylist()
    )
    assert (
        to_multiset(audit_df.collect())
        == to_multiset(expected)
        == to_multiset(run_reference_sql(docs))
    )


def test_matches_hand_computed_example(spark):
    rows = [("A a, a-b", "x", "one"), ("b2b a b rare", "x", "two")]
    # Smoothed probabilities of a and b: 4/6 and 2/6 in "one", 2/6 and 4/6 in "two", 5/10 each overall.
    assert to_multiset(
        audit_sources(table(spark, rows), min_documents=2, smoothing=1).collect()
    ) == to_multiset(
        [
            ("x", "one", "pair", "two", 666_666_666, 1),
            ("x", "two", "pair", "one", 666_666_666, 1),
            ("x", "one", "term", "a", 166_666_666, 1),
            ("x", "two", "term", "b", 166_666_666, 1),
        ]
    )


def test_edge_cases_match_brute_force_with_small_tiles(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 16)
    monkeypatch.setattr(divergence, "PANEL_GROUPS", 3)
    monkeypatch.setattr(splitting, "CHUNK_BYTES", 2000)
    sources = ["b", "B", "é", "￿", "🙂", "", None, "z", "b"]
    rows = [
        (random_text(n, 60, "aBé"), ("x", None, "")[n % 3], sources[n % 8])
        for n in range(90)
    ]
    rows += [(text, "x", source) for _, text, source in EDGE_CASE_ROWS]
    rows += [("End END end", "x", "ends")] * 4 + [
        ("12 34", "x", "digits"),
        (None, "x", "blank"),
    ]
    rows += [("too rare", "no terms", source) for source in "pq"] + [
        ("a a", "lone", "p")
    ] * 3
    audit_df = audit_sources(table(spark, rows), min_documents=3, top_terms=7)
    assert to_multiset(audit_df.collect()) == to_multiset(
        brute_force_divergence(rows, min_documents=3, top_terms=7)
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(table(spark, [])).collect() == []


def test_smoothed_probability_is_exact_when_product_exceeds_long_range(spark):
    just_under_a_third = 3 * 10**15 - 6, 9 * 10**15 - 10, 2
    counts_df = create_local_df(
        spark, [just_under_a_third], "n long, sum long, terms long"
    )
    assert (
        counts_df.select(divergence._smoothed_probability("n", "sum", 5)).first()[0]
        == 333_333_334
    )


@pytest.mark.parametrize(("firsts", "seconds_from"), [(5, 0), (2, 2)])
def test_contingency_tables_match_pairwise_counts(firsts, seconds_from):
    levels = np.random.default_rng(0).integers(0, 4, (5, 200)) ** 3
    for group, cells in enumerate(
        iter_contingency_tables(levels, firsts, seconds_from)
    ):
        other_groups = range(max(group + 1, seconds_from), 5)
        expected = Counter(
            (o, *pair) for o in other_groups for pair in zip(levels[group], levels[o])
        )
        assert dict(zip(zip(*cells[:3]), cells[3])) == expected
