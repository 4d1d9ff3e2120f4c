"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit has a logistic classifier over hashed byte n-grams. A
text is assigned the language whose codeword minimizes the loss under the predicted bits, which
tolerates a few bit errors. Each bit is weighted by its accuracy for the language (loss-weighted
decoding; Escalera, Pujol and Radeva, 2010).
"""

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, when, xxhash64

from stockloom.llm.batches import map_values, to_utf8
from stockloom.llm.corpus import save, with_struct_fields
from stockloom.operators.ranking import rank_rows

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15

_NUM_FEATURES = 1 << FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_BYTES = 1 << 18
_MAX_EXHAUSTIVE_LANGUAGES = 5
_EPOCHS, _MIN_STEPS, _LEARNING_RATE = 3, 2000, 2.0
_SPARSE_DTYPE = np.dtype([("feature", np.uint16), ("value", np.float32)])


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier.

    Each matrix has one column per bit. ``codewords`` and ``trust`` (the decoding weights) have one
    row per language, and ``weights`` has one row per feature.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray, min_lead: float) -> tuple[str, float, bool]:
        """Return the nearest codeword's language, its probability, and whether it is ambiguous."""
        loss = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)
        odds = np.exp(loss.min() - loss)
        *_, second_prob, best_prob = 0.0, *np.sort(odds / odds.sum()).tolist()
        return (
            self.languages[loss.argmin()],
            best_prob,
            best_prob - second_prob < min_lead,
        )


def fit_language_identifier(
    labelled_df: DataFrame, max_examples: int = 2000
) -> LanguageIdentifier:
    """Train on ``text`` and ``lang`` from up to ``max_examples`` rows, split evenly by language.

    The sample is the distinct texts with the smallest hashes, so it is independent of IDs, row
    order and duplicates. Only their features (typically about 10 KB each, at most 192 KB) are
    collected to the driver. Rows with a null ``lang`` or no letters are skipped. If no rows remain,
    the identifier has no languages.
    """
    valid_df = labelled_df.filter(isnotnull("lang") & _has_letter()).select(
        "lang", xxhash64("text").alias("draw"), "text"
    )
    hashes_df = save(valid_df.select("lang", "draw").distinct())
    n_langs = hashes_df.select("lang").distinct().count()
    if n_langs > max_examples:
        raise ValueError(f"{max_examples} examples cannot cover {n_langs} languages")
    sampled_df = rank_rows(hashes_df, ["lang"], ["draw"]).filter(
        col("rank") * n_langs <= max_examples
    )
    packed_features = map_values(
        lambda text: features(text).tobytes(), "binary", to_utf8("text")
    )
    sample_rows = (
        valid_df.join(broadcast(sampled_df), ["lang", "draw"])
        .dropDuplicates(["lang", "rank"])
        .select("lang", "rank", packed_features.alias("features"))
        .collect()
    )

    examples: dict[str, list[np.ndarray]] = {}
    for lang, _, feature_bytes in sorted(sample_rows):
        examples.setdefault(lang, []).append(
            np.frombuffer(feature_bytes, _SPARSE_DTYPE)
        )
    return _train(examples)


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, min_lead: float = 0.5
) -> DataFrame:
    """Classify each ``text``, adding ``lang_pred``, its probability ``score``, and ``ambiguous``.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_lead``; ties
    are broken by language name. Null texts and texts with no letters are labelled ``und`` with
    score 0 and marked ambiguous, as are all texts if the identifier has no languages. Rows are
    classified independently, so IDs and duplicates have no effect. Long texts are processed in
    chunks without truncation. Same-named columns are replaced. Empty input produces empty output.
    """
    schema = "lang_pred string, score double, ambiguous boolean"
    text = when(_has_letter(), to_utf8("text"))
    return with_struct_fields(
        docs, map_values(partial(_predict_language, identifier, min_lead), schema, text)
    )


def codewords(n_langs: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 in which any two rows differ in over half their bits.

    Small language sets use an exhaustive code, with one bit per two-way split. Larger sets use the
    rows of a Hadamard matrix.
    """
    rows = np.arange(n_langs)[:, None]
    if n_langs <= _MAX_EXHAUSTIVE_LANGUAGES:
        bits = np.arange(1, (1 << n_langs) // 2) >> rows
    else:
        bits = np.bitwise_count(np.arange(1, 1 << (n_langs - 1).bit_length()) & rows)
    return np.where(bits & 1, 1.0, -1.0)


def features(text: bytes) -> np.ndarray:
    """Return the square roots of hashed n-gram relative frequencies as a sparse unit vector."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    counts = sum(
        _count_ngrams(data[start : start + _CHUNK_BYTES + MAX_NGRAM_LENGTH - 1])
        for start in range(0, len(data), _CHUNK_BYTES)
    )
    indices = np.flatnonzero(counts > 0)
    sparse = np.empty(len(indices), _SPARSE_DTYPE)
    sparse["feature"], sparse["value"] = indices, np.sqrt(
        counts[indices] / counts[indices].sum()
    )
    return sparse


def _count_ngrams(data: np.ndarray) -> np.ndarray:
    ngrams = [data.astype(np.uint32)]
    for length in range(1, MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | data[length:])
    chunk_ngrams = np.concatenate([codes[:_CHUNK_BYTES] for codes in ngrams])
    return np.bincount(
        chunk_ngrams * _HASH_MULTIPLIER >> 32 - FEATURE_BITS, minlength=_NUM_FEATURES
    )


def _train(examples: dict[str, list[np.ndarray]]) -> LanguageIdentifier:
    """Fit all bit classifiers with SGD, sampling languages round-robin to balance the classes."""
    code_matrix = codewords(len(examples))
    weights = np.zeros((_NUM_FEATURES, code_matrix.shape[1]), np.float32)
    round_robin = itertools.cycle(
        zip(code_matrix, map(itertools.cycle, examples.values()))
    )
    n_steps = max(_MIN_STEPS, _EPOCHS * sum(map(len, examples.values())))
    for codeword, lang_examples in itertools.islice(round_robin, n_steps):
        example = next(lang_examples)
        residual = codeword * np.exp(
            -np.logaddexp(0, codeword * _compute_margins(weights, example))
        )
        weights[example["feature"]] += np.outer(
            example["value"], _LEARNING_RATE * residual
        )

    decoding_weights = np.ones_like(code_matrix)
    for row, (codeword, lang_examples) in enumerate(
        zip(code_matrix, examples.values())
    ):
        n_correct = 1 + sum(
            codeword * _compute_margins(weights, x) > 0 for x in lang_examples
        )
        decoding_weights[row] = n_correct * len(codeword) / n_correct.sum()
    return LanguageIdentifier(tuple(examples), code_matrix, decoding_weights, weights)


def _compute_margins(weights: np.ndarray, sparse: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(sparse["value"]) @ weights.take(
        sparse["feature"], axis=0
    )


def _predict_language(
    identifier: LanguageIdentifier, min_lead: float, text: bytes | None
) -> tuple:
    if text is None or not identifier.languages:
        return UNDETERMINED, 0.0, True
    return identifier.decode(
        _compute_margins(identifier.weights, features(text)), min_lead
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
