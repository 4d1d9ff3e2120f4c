import math
import re
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockloom.llm import lm_scoring, recurrent, splitting
from stockloom.llm.lm_scoring import fit_language_model, score_documents
from stockloom.llm.queries import document_likelihoods
from stockloom.llm.recurrent import Network
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, results

METRIC_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def tokenize(text):
    return [
        *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
        splitting.END,
    ]


def expected_base_metrics(text, counts):
    freqs = [counts[token] for token in tokenize(text)]
    total = counts.total()
    score = math.fsum(
        math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
    )
    return (
        len(freqs),
        sum(map(bool, freqs)),
        total,
        pytest.approx(score, rel=1e-11, abs=1e-11),
    )


def reference_log_probs(network, units):
    """Yield the log probability of each unit in a text, using the GRU equations directly."""
    layers = replace(network, weights=network.weights.astype(float)).layers()
    state = np.zeros(network.hidden)
    previous = network.end
    for unit in units:
        x_proj = np.split(layers.input_gates @ layers.embedding[previous], 3)
        h_proj = np.split(layers.state_gates @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-x_proj[gate] - h_proj[gate])) for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(x_proj[2] + reset * h_proj[2])
        class_scores = np.exp(layers.class_output @ [*state, 1])
        unit_scores = np.exp(layers.unit_output @ [*state, 1])
        class_id, previous = network.classes[unit], unit
        prob_in_class = (
            unit_scores[unit] / unit_scores[network.classes == class_id].sum()
        )
        yield math.log(class_scores[class_id] / class_scores.sum() * prob_in_class)


def random_network():
    network = Network.untrained(np.arange(12.0, 0, -1), end=3, hidden=4, seed=1)
    return replace(
        network, weights=np.random.default_rng(2).normal(size=len(network.weights))
    )


def random_texts(lengths):
    rng = np.random.default_rng(3)
    return [np.append(rng.integers(4, 12, n), 3).astype(np.uint16) for n in lengths]


def test_sample_base_metrics_match_reference_and_network_outperforms_baseline(
    spark, data_dir
):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        t for doc_id in texts.keys() - held_out for t in tokenize(texts[doc_id])
    )

    scored_df = document_likelihoods(spark, str(data_dir / "sf0.01"))
    assert scored_df.columns == ["doc_id", "held_out", *METRIC_COLUMNS, "score"]
    rows = scored_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert row[1:-1] == (
            row.doc_id in held_out,
            *expected_base_metrics(texts[row.doc_id], counts),
        )
    eval_rows = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in eval_rows) / sum(
        row.n_tokens for row in eval_rows
    )
    assert 10**gain > 2


def test_edge_case_row_scores_match_reference(spark, monkeypatch, as_on_a_cluster):
    monkeypatch.setattr(lm_scoring, "SHARD_TOKENS", 200)
    monkeypatch.setattr(lm_scoring, "LISTED_TOKENS", 30)
    monkeypatch.setattr(splitting, "CHUNK_BYTES", 1000)
    long_word = "Long" * 50
    train_rows = [
        (n, f"{random_text(n, 40, 'abC')} {long_word} END", "a") for n in range(60)
    ]
    rows = [*train_rows, *EDGE_CASE_ROWS]
    train_rows += EDGE_CASE_ROWS[:-1]
    model = fit_language_model(
        documents(spark, train_rows), hidden=4, own_units=20, endings=8
    )

    counts = Counter(token for _, text, _ in train_rows for token in tokenize(text))
    unit_totals = np.zeros(len(model.network.classes))
    unit_totals[model.lexicon.ending_units] = 1
    np.add.at(
        unit_totals,
        model.lexicon.look_up(pa.array(list(counts)))[0],
        [*counts.values()],
    )
    np.add.at(unit_totals, model.lexicon.look_up(pa.array(list(counts)))[0], 1)

    scored_df = score_documents(
        documents(spark, rows, "score", "n_tokens", "unlisted"), model
    )
    actual = results(scored_df, "doc_id", "text", "source", *METRIC_COLUMNS, "score")
    assert Counter(row[:3] for row in actual.elements()) == Counter(rows)
    for _, text, _, *metrics, score in actual:
        assert tuple(metrics) == expected_base_metrics(text, counts)
        tokens = tokenize(text)
        units = model.lexicon.look_up(pa.array(tokens))[0]
        log_probs_in_unit = [
            math.log((counts[t] + 1) / unit_totals[unit])
            for t, unit in zip(tokens, units)
        ]
        expected = (
            sum(reference_log_probs(model.network, units)) + sum(log_probs_in_unit)
        ) / math.log(10)
        assert score == pytest.approx(expected, rel=1e-5)


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "SHARD_TOKENS", 1000)
    docs = documents(spark, [(n, random_text(n, 50, "ab"), "a") for n in range(80)])
    first, second = (fit_language_model(docs.repartition(n), hidden=4) for n in (1, 5))
    assert first.network.weights == pytest.approx(second.network.weights, abs=1e-5)


def test_empty_training_set_gives_uniform_unit_probabilities(spark):
    model = fit_language_model(documents(spark, []), endings=9)
    assert score_documents(documents(spark, []), model).isEmpty()
    row = score_documents(documents(spark, [(1, "two words", "a")]), model).first()
    assert [row[name] for name in (*METRIC_COLUMNS, "score")] == [
        3,
        0,
        0,
        0,
        pytest.approx(-3),
    ]


@pytest.mark.parametrize("window_units", [1, 7, 10_000])
def test_hidden_state_persists_across_windows_and_resets_between_texts(
    monkeypatch, window_units
):
    monkeypatch.setattr(recurrent, "SCORING_WINDOW_UNITS", window_units)
    network = random_network()
    texts = random_texts([5, 0, 40, 17, 40, 1, 0, 33])
    actual = network.log_chances(np.concatenate(texts), np.array(list(map(len, texts))))
    assert actual == pytest.approx(
        [log_prob for text in texts for log_prob in reference_log_probs(network, text)]
    )


@pytest.mark.parametrize("scale", [1, 1000])
def test_next_unit_probabilities_sum_to_one(scale):
    texts = np.array([[5, 9, unit, 3] for unit in range(12)], np.uint16)
    network = replace(random_network(), weights=scale * random_network().weights)
    log_probs = network.log_chances(texts.ravel(), np.full(12, 4))
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    network = random_network()
    texts = random_texts([3, 5, 9])
    targets = np.concatenate(texts).reshape(2, -1).T
    inputs = np.roll(targets, 1, axis=0)
    gradient, _ = network.gradient(inputs, targets, np.zeros((network.hidden, 2)))

    def compute_loss(delta):
        perturbed = replace(network, weights=network.weights + delta)
        return -sum(sum(reference_log_probs(perturbed, text)) for text in texts)

    deltas = 1e-6 * np.eye(len(gradient))
    assert gradient == pytest.approx(
        [(compute_loss(d) - compute_loss(-d)) / 2e-6 for d in deltas], abs=1e-6
    )


def test_training_learns_long_range_dependency():
    # Each text repeats its first unit after three uninformative units, so predicting the repeat
    # requires the hidden state.
    markers = np.random.default_rng(4).integers(4, 8, 40_000)
    texts = np.array([[marker, 0, 1, 2, marker, 3] for marker in markers], np.uint16)
    network = Network.untrained(np.bincount(texts.ravel()), end=3, hidden=16, seed=0)
    network = network.trained(
        texts.ravel(), 16, lm_scoring.FIRST_UPDATES, lm_scoring.FIRST_RATE
    )
    probs = np.exp(network.log_chances(texts[:50].ravel(), np.full(50, 6))).reshape(
        50, 6
    )
    assert probs[:, 0].max() < 0.4 and probs[:, 4].min() > 0.9
