import itertools
import math
from collections import Counter

import numpy as np
import pytest

from stockloom.llm.language import (
    LanguageIdentifier,
    codewords,
    fit_language_identifier,
    identify_languages,
)
from stockloom.llm.queries import language_predictions
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, results

# Synthetic languages. Each shares most of its alphabet with the next.
ALPHABETS = {f"l{n}": "abcdefghijklmnopqrstuvwxyz"[2 * n : 2 * n + 9] for n in range(7)}
LABELLED = [
    (n, random_text(n, 40, letters), lang)
    for lang, letters in ALPHABETS.items()
    for n in range(12)
]


def make_labelled_docs(spark, rows):
    return documents(spark, rows, "draw").withColumnRenamed("source", "lang")


@pytest.fixture(scope="module")
def identifier(spark):
    noise = [(1, None, "none"), (2, "123", "digits"), (3, "no label", None)] + LABELLED[
        :1
    ] * 200
    return fit_language_identifier(
        make_labelled_docs(spark, LABELLED + noise), max_examples=70
    )


def test_accuracy_on_held_out_sample_documents(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    labelled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = (
        language_predictions(spark, str(sample_dir))
        .join(labelled_df, "doc_id")
        .collect()
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == labelled_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98


def brute_force_language(identifier, text):
    """Return the expected language and score of a text, computed without vectorisation."""
    data = b" " + text.encode().lower() + b" "
    ngrams = [data[i : i + n] for n in range(1, 5) for i in range(len(data) - n + 1)]
    counts = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 17 for ngram in ngrams
    )
    margins = [
        sum(
            math.sqrt(n / len(ngrams)) * float(weights[feature])
            for feature, n in counts.items()
        )
        for weights in identifier.weights.T
    ]
    scores = {
        lang: math.prod(
            (1 + math.exp(-b * m)) ** -w for b, m, w in zip(code, margins, reliability)
        )
        for lang, code, reliability in zip(
            identifier.languages, identifier.codewords, identifier.trust
        )
    }
    return max(scores, key=scores.get), pytest.approx(
        max(scores.values()) / sum(scores.values()), 1e-4
    )


def test_features_and_decoding_match_brute_force(spark, identifier):
    texts = [random_text(n, 1 + n) for n in range(40)] + [
        "A",
        "Ünï cödé 漢字",
        random_text(40, 50_000),
    ]
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    for row in identify_languages(docs, identifier).collect():
        assert (row.lang_pred, row.score) == brute_force_language(identifier, row.text)


def test_classifies_unseen_documents_using_full_text(spark, identifier):
    rows = [
        (n, random_text(n, 30, letters), lang)
        for lang, letters in ALPHABETS.items()
        for n in range(50, 60)
    ]
    rows.append(
        (
            0,
            random_text(1, 50_000, ALPHABETS["l0"])
            + random_text(2, 200_000, ALPHABETS["l6"]),
            "l6",
        )
    )
    predictions = results(
        identify_languages(documents(spark, rows), identifier), "source", "lang_pred"
    )
    assert identifier.languages == tuple(ALPHABETS)
    assert all(label == predicted for label, predicted in predictions)


def test_model_is_independent_of_ids_row_order_and_duplicates(spark, identifier):
    rows = [(None, text, lang) for _, text, lang in reversed(LABELLED)]
    refitted = fit_language_identifier(make_labelled_docs(spark, rows), max_examples=70)
    assert np.array_equal(refitted.weights, identifier.weights)


def test_edge_case_rows(spark, identifier):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3 🙂", None)], "score")
    predictions = results(
        identify_languages(docs, identifier), "text", "lang_pred", "score"
    )
    assert predictions.total() == len(EDGE_CASE_ROWS) + 1
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in ALPHABETS and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)


@pytest.mark.parametrize(
    "rows, answer", [([], "und"), (LABELLED[:1], "l0")], ids=["none", "one"]
)
def test_zero_or_one_training_language(spark, rows, answer):
    identifier = fit_language_identifier(make_labelled_docs(spark, rows))
    predictions_df = identify_languages(
        documents(spark, [(1, "xyz", None)]), identifier
    )
    assert predictions_df.first().lang_pred == answer
    assert identify_languages(documents(spark, []), identifier).collect() == []


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17])
def test_codeword_hamming_distance_exceeds_half_the_code_length(languages):
    code = codewords(languages)
    assert all(
        2 * (left != right).sum() > code.shape[1]
        for left, right in itertools.combinations(code, 2)
    )
    assert (code.min(axis=0) < code.max(axis=0)).all()


def test_decode_corrects_single_bit_error_and_flags_ambiguity():
    code = codewords(4)
    identifier = LanguageIdentifier(
        tuple("abcd"), code, np.ones_like(code), np.empty(0)
    )
    corrupted_margins = 3 * code[2] * [-1, 1, 1, 1, 1, 1, 1]
    assert identifier.decode(corrupted_margins, 0.5)[::2] == ("c", False)
    assert identifier.decode(3 * (code[1] + code[3]), 0.5)[2]
