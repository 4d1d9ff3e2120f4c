import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockloom.llm.collection_bwt import START_SYMBOL, longest_matches, build_transforms
from stockloom.llm.queries import substring_dedup
from stockloom.llm.substring_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    results,
)


def brute_force_substring_dedup(rows, min_bytes):
    """Yield each row's id, byte length, removed byte count, maximal span count and kept bytes."""
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    window_counts = Counter(
        data[i : i + min_bytes]
        for _, data in texts
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in texts:
        is_removed = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            if window_counts[data[i : i + min_bytes]] > 1:
                is_removed[i : i + min_bytes] = True
        n_spans = np.diff(is_removed, prepend=False, append=False).sum() // 2
        yield doc_id, len(data), is_removed.sum(), n_spans, np.frombuffer(
            data, np.uint8
        )[~is_removed].tobytes()


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    docs_df = documents(spark, rows, "n_bytes", "starts")
    deduped_df = remove_repeated_bytes(docs_df, min_bytes=min_bytes, **options)
    deduped_df = deduped_df.selectExpr("*", "size(removed_spans) AS n_spans")
    columns = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes", "text")
    assert results(deduped_df, *columns) == to_multiset(
        (*expected, text and expected[-1].decode(errors="replace"))
        for expected, (_, text, _) in zip(
            brute_force_substring_dedup(rows, min_bytes), rows
        )
    )


CORPUS_STRATEGY = st.lists(
    st.text("ab\x00é", max_size=12).map(str.encode), min_size=1, max_size=6
)


@settings(max_examples=100, deadline=None)
@given(st.lists(CORPUS_STRATEGY, max_size=4))
def test_bwt_and_lcp_match_naive_suffix_array(tmp_path_factory, collections):
    work_dir = tmp_path_factory.mktemp("rounds")
    transforms = build_transforms(collections, work_dir.as_uri())
    assert len(list(work_dir.iterdir())) == 1
    all_matches = longest_matches(collections, work_dir.as_uri())

    for strings, (bwt, lcp), matches in zip(
        collections, transforms, all_matches, strict=True
    ):
        suffix_array = [
            (n, offset)
            for n, data in enumerate(strings)
            for offset in range(len(data) + 1)
        ]
        suffix_array.sort(key=lambda position: strings[position[0]][position[1] :])
        suffixes = [strings[n][offset:] for n, offset in suffix_array]
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([b"", *suffixes], [*suffixes, b""])
        ]
        assert bwt.tolist() == [
            strings[n][offset - 1] if offset else START_SYMBOL
            for n, offset in suffix_array
        ]
        assert lcp.tolist() == expected_lcp
        for rank, position in enumerate(suffix_array):
            assert not suffixes[rank] or matches[position] == max(
                expected_lcp[rank : rank + 2]
            )
    assert not list(work_dir.iterdir())


def test_sample_documents_match_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            *row[:-1],
            hashlib.sha256(row[-1]).hexdigest(),
            row[-1].decode(errors="replace"),
        )
        for row in brute_force_substring_dedup(rows, 400)
    ]
    assert to_multiset(
        substring_dedup(spark, str(sample_dir)).drop("removed_spans").collect()
    ) == to_multiset(expected)


def test_removal_depends_only_on_lcp_matches(spark, monkeypatch):
    def stub_no_matches(collections, _work_uri):
        return (
            np.zeros((len(strings), max(map(len, strings))), np.uint8)
            for strings in collections
        )

    monkeypatch.setattr(
        "stockloom.llm.substring_dedup.longest_matches", stub_no_matches
    )
    duplicates_df = documents(spark, [(n, random_text(0, 300), "a") for n in range(3)])
    assert results(remove_repeated_bytes(duplicates_df), "n_removed") == {(0,): 3}


def test_edge_case_rows_and_duplicate_span_boundaries(spark):
    passage = random_text(1, 400)
    long_text = EDGE_CASE_ROWS[-1][1]
    texts = [
        f"1{passage[:400]}2{passage[500:899]}3",
        f"4{passage[:400]}5{passage[500:899]}6",
        passage[1000:1200],
        passage[1200:1400],
        passage[1000:1400],
        f"é{passage[1500:1950]}é",
        f"ĩ{passage[1500:1950]}è",
        "a" * 400,
        "b" * 401,
        "xy" * 3000,
        long_text[65_200:66_100],
    ]
    assert_matches_brute_force(
        spark, EDGE_CASE_ROWS + [(n, t, None) for n, t in enumerate(texts)], 400
    )


def test_splitting_oversized_groups_preserves_matches(spark, without_broadcasts):
    rng = random.Random(3)
    passage = random_text(2, 110)
    excerpts = [passage[rng.randint(0, 150) : -rng.randint(1, 150)] for _ in range(60)]
    rows = [
        (n, random_text(n % 40, 30, "ab") + excerpt + random_text(n, 30, "ab"), None)
        for n, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(spark, rows, 400, max_group=2)


def test_passage_common_to_all_documents_is_sharded_across_tasks(spark, most_shards):
    rows = [
        (
            n,
            f"{random_text(n, 3)} {random_text(-1, 30)} {random_text(1000 + n, 3)}",
            None,
        )
        for n in range(320)
    ]
    assert_matches_brute_force(spark, rows, 40)
    assert len(most_shards) == 2 and min(most_shards) > 1


def test_task_with_multiple_collection_batches(spark, monkeypatch):
    monkeypatch.setattr("stockloom.llm.substring_dedup.STRINGS_PER_COLLECTION", 2)
    monkeypatch.setattr("stockloom.llm.substring_dedup.COLLECTIONS_IN_STEP", 3)
    rows = [
        (
            n,
            random_text(n, 9) + random_text(100 + n % 20, 30) + random_text(200 + n, 9),
            None,
        )
        for n in range(50)
    ]
    assert_matches_brute_force(spark, rows, 40)


@pytest.mark.parametrize("min_bytes", [1, 14])
def test_short_windows_over_binary_alphabet(spark, min_bytes):
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices("ab", k=n * 3)) + chr(65 + n), None) for n in range(30)
    ]
    assert_matches_brute_force(spark, rows, min_bytes, max_group=3)


def test_empty_input(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
