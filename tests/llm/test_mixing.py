from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import spark_partition_id

from stockloom.llm import mixing
from stockloom.llm.mixing import mix_sources
from stockloom.llm.queries import source_mix
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    results,
)

pytestmark = pytest.mark.usefixtures("only_in_the_jvm")


def size(text):
    return len((text or "").encode().split())


def compute_capped_targets(sizes):
    """Compute word targets, iteratively capping sources at 3 epochs and reallocating the excess."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while weights:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name in weights if scale * weights[name] > 3 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: scale * weight for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            del weights[name]
    return targets


def assert_meets_targets(usage, rows):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += size(text)
    targets = compute_capped_targets(sizes)
    assert to_multiset(
        (row.doc_id, row.size, row.source) for row in usage
    ) == to_multiset((doc_id, size(text), source) for doc_id, text, source in rows)
    for row in usage:
        sampled_words[row.source] += row.taken
        assert 0 <= row.taken <= 3 * row.size
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.501
        for source, target in targets.items()
    )


def test_sample_documents_meet_source_targets(spark, data_dir):
    sample_dir = data_dir / "sf0.001"
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text", "source"
    )
    assert_meets_targets(source_mix(spark, str(sample_dir)).collect(), docs.collect())


def test_edge_case_rows_and_capped_sources(spark, without_broadcasts):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "", "empty"),
        (2, random_text(2, 9000), "é"),
        (3, random_text(3, 4000), "Z"),
    ]
    mix = mix_sources(documents(spark, rows, "size", "taken", "first_slot"), (5, 2, 1))
    usage = mix.usage().collect()
    assert_meets_targets(usage, rows)

    actual_words, planned_words = Counter(), Counter()
    for doc_id, text in results(mix.documents(), "doc_id", "text").elements():
        assert any(
            input_id == doc_id and input_text == text
            for input_id, input_text, _ in rows
        )
        actual_words[doc_id] += size(text)
    for row in usage:
        if row.size:
            planned_words[row.doc_id] += int(row.taken / row.size + 0.5) * row.size
    assert actual_words == planned_words


def test_partial_last_document_is_rounded_to_whole_or_dropped(spark):
    rows = [(n, random_text(n, 10), "abc"[n % 3]) for n in range(12)]
    mix = mix_sources(documents(spark, rows), {"a": 21, "b": 35, "c": 64})
    sampled_rows = list(results(mix.documents(), "doc_id", "text", "source").elements())
    assert set(sampled_rows) <= set(rows)
    assert Counter(source for _, _, source in sampled_rows) == {"a": 2, "b": 4, "c": 6}


def test_schedule_is_deterministic_and_every_prefix_tracks_source_weights(spark):
    rows = [(n, random_text(n, 10 + n % 21), "abcd"[n % 4]) for n in range(420)]
    weights = {"a": 0.6, "b": 0.3, "c": 0.1, "absent": 4}

    def collect_pieces(docs):
        pieces = mix_sources(docs, weights, block_words=12).pieces
        return pieces.orderBy("slot", "position").collect()

    pieces = collect_pieces(documents(spark, rows))
    assert pieces == collect_pieces(documents(spark, rows[::-1]).repartition(5))

    words_per_slot = Counter()
    slots_per_source = Counter()
    for piece in pieces:
        assert piece.position == words_per_slot[piece.slot, piece.source_no]
        words_per_slot[piece.slot, piece.source_no] += piece.n_words
    assert set(words_per_slot.values()) == {12}
    for n_slots, (_, source_no) in enumerate(words_per_slot, 1):
        slots_per_source[source_no] += 1
        for source_index, share in enumerate([0.6, 0.3, 0.1, 0], 1):
            assert abs(slots_per_source[source_index] - share * n_slots) < 4


def van_der_corput(n):
    return (n % 2 + van_der_corput(n // 2)) / 2 if n else 0


@pytest.mark.parametrize("slots", [64, 20])
def test_sampling_follows_van_der_corput_schedule(spark, monkeypatch, slots):
    schedule = mixing._schedule
    monkeypatch.setattr(
        mixing, "_schedule", lambda *args: schedule(*args).filter(f"slot < {slots}")
    )
    # Each document is one block. The targets are 305, 150 and 45 words, or 31, 15 and 5 slots.
    rows = [(n, random_text(n, 10), "aabbc"[n % 5]) for n in range(50)]
    mix = mix_sources(
        documents(spark, rows), {"a": 61, "b": 30, "c": 9}, block_words=10
    )
    remaining_words = {"a": 305, "b": 150, "c": 45}
    expected = {}
    for slot in range(slots):
        source = ("a" * 31 + "b" * 15 + "c" * 5).ljust(64)[
            int(64 * van_der_corput(slot))
        ]
        if source in remaining_words:
            expected[slot] = source, min(10, remaining_words[source])
            remaining_words[source] -= 10

    pieces = sorted(mix.pieces.select("slot", "doc.doc_id", "n_words").collect())
    assert [(slot, (rows[n][2], n_words)) for slot, n, n_words in pieces] == list(
        expected.items()
    )
    for row in mix.usage().collect():
        doc_slots = [slot for slot, n, _ in pieces if n == row.doc_id]
        assert row.taken == sum(expected[slot][1] for slot in doc_slots)
        assert row.first_slot == min(doc_slots, default=None)
    first_epoch = [n for _, n, _ in pieces if rows[n][2] == "a"][:20]
    assert len(set(first_epoch)) == len(first_epoch)


def test_large_source_of_empty_texts_does_not_cause_partition_skew(
    spark, as_on_a_cluster
):
    rows = [
        (n, "", "blank") if n % 10 else (n, random_text(n, 5), "a") for n in range(3000)
    ]
    usage_df = mix_sources(documents(spark, rows), (5, 2, 1)).usage()
    usage_rows = usage_df.withColumn("task", spark_partition_id()).collect()
    assert_meets_targets(usage_rows, rows)
    assert max(Counter(row.task for row in usage_rows).values()) < len(rows) * 0.8


def test_empty_input(spark):
    mix = mix_sources(documents(spark, []), (5, 2, 1))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"a": -1})
