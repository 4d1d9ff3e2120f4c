"""License detection: find license notices and SPDX tags in documents and derive their terms.

A single Aho-Corasick automaton matches all phrases in one pass over the normalized text. Notices
and the expressions following ``SPDX-License-Identifier:`` tags are combined into one expression.
"""

import itertools
import re
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from stockloom.llm.batches import map_values, to_utf8
from stockloom.llm.corpus import with_struct_fields
from stockloom.llm.license_expressions import (
    MalformedExpression,
    evaluate,
    extract_license_ids,
    tokenize_expression,
    to_postfix,
)

# Basic notice phrases. These are counted even when nested in a longer one, such as "cc by nc".
BASE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
SPDX_TAG_PHRASE = "spdx license identifier"

# Spelling variants of each Creative Commons license term, as found in notices and URLs.
CREATIVE_COMMONS_TERMS = {
    "by": ["cc by", "creative commons attribution", "creativecommons org licenses by"],
    "nc": ["nc", "noncommercial", "non commercial"],
    "nd": [
        "nd",
        "noderivatives",
        "no derivatives",
        "noderivs",
        "no derivs",
        "no derivative works",
    ],
    "sa": ["sa", "sharealike", "share alike"],
}


def _build_cc_phrases(*terms: str) -> list[str]:
    return [
        " ".join(words)
        for words in itertools.product(*map(CREATIVE_COMMONS_TERMS.get, terms))
    ]


# Maps each label to its restrictiveness score (0 to 1) and the phrases that identify it.
LICENSES = {
    "public-domain": (
        0.05,
        ["into the public domain", "dedicated to the public domain"],
    ),
    "cc0": (
        0.05,
        ["cc0", "creative commons zero", "creativecommons org publicdomain zero"],
    ),
    "unlicense": (0.05, ["the unlicense"]),
    "0bsd": (0.05, ["bsd zero clause license"]),
    "mit": (0.1, ["mit license", "permission is hereby granted free of charge"]),
    "isc": (0.1, ["isc license"]),
    "zlib": (0.1, ["zlib license"]),
    "bsl": (0.1, ["boost software license"]),
    "bsd": (0.1, ["bsd license", "redistribution and use in source and binary forms"]),
    "apache": (0.2, ["apache license", "apache org licenses"]),
    "cc-by": (0.3, _build_cc_phrases("by")),
    "mpl": (0.4, ["mozilla public license"]),
    "epl": (0.4, ["eclipse public license"]),
    "cddl": (0.4, ["common development and distribution license"]),
    "lgpl": (
        0.5,
        ["lesser general public license", "library general public license", "gnu lgpl"],
    ),
    "cc-by-sa": (0.6, _build_cc_phrases("by", "sa")),
    "gfdl": (0.6, ["free documentation license"]),
    "eupl": (0.6, ["european union public license"]),
    "gpl": (0.6, ["general public license", "gnu gpl", "gplv2", "gplv3"]),
    "agpl": (0.7, ["affero general public license", "gnu agpl", "agplv3"]),
    "cc-by-nd": (0.8, _build_cc_phrases("by", "nd")),
    "cc-by-nc": (0.8, _build_cc_phrases("by", "nc")),
    "cc-by-nc-sa": (0.85, _build_cc_phrases("by", "nc", "sa")),
    "cc-by-nc-nd": (0.9, _build_cc_phrases("by", "nc", "nd")),
    "reserved": (1.0, ["all rights reserved"]),
    "unknown": (1.0, []),
}

# Matches the text between two notices that marks them as alternatives (dual licensing).
_LICENSE_CHOICE_PATTERN = re.compile(
    r"(version )?(v?\d+ )*or (at your option )?(under )?(the )?(terms of the )?(gnu )?"
)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
).lower()

_RESULT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, "
    "labels string, score double, expression string"
)


class _PhraseMatch(NamedTuple):
    word: int
    start: int
    stop: int
    phrase: str
    label: str | None


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan ``text`` for licenses and add these columns, replacing any with the same name.

    - ``n_words``: number of words (runs of ASCII letters, digits and non-ASCII characters);
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of ``BASE_PHRASES``
      matches, the 0-based starting word index of the first and last (or null), and their labels;
    - ``labels``: the base labels and all other detected licenses, sorted and comma-separated;
    - ``expression``: the combined license expression. Notices are ANDed unless joined by "or";
    - ``score``: the restrictiveness of that expression, from 0 (no license stated) to 1.

    Unrecognized identifiers and malformed tags are labeled ``unknown`` and score 1. Null and empty
    texts have no words, labels or expression. Each row is scanned independently and in full,
    regardless of its id, its length or duplicate rows. Empty input returns an empty DataFrame.
    """
    automaton = ahocorasick.Automaton()
    automaton.add_word(f" {SPDX_TAG_PHRASE} ", (SPDX_TAG_PHRASE, None))
    for label, (_, phrases) in LICENSES.items():
        for phrase in phrases:
            for spelling in (phrase, phrase.replace(" license", " licence")):
                automaton.add_word(f" {spelling} ", (spelling, label))
    automaton.make_automaton()
    return with_struct_fields(
        docs,
        map_values(partial(_scan_text, automaton), _RESULT_SCHEMA, to_utf8("text")),
    )


def get_license_label(identifier: str) -> str:
    """Map a lowercase identifier to its unversioned label, e.g. ``gpl-3.0-only`` to ``gpl``."""
    candidates = [
        label
        for label in LICENSES
        if f"{identifier}-".startswith((f"{label}-", f"{label}+"))
    ]
    return max(candidates, key=len, default="unknown")


def _scan_text(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = text.translate(_NORMALIZATION_TABLE).split()
    normalized = b" ".join([b"", *words, b""]).decode("latin-1")
    matches = _find_phrase_matches(automaton, normalized)
    base_matches = [match for match in matches if match.phrase in BASE_PHRASES]
    base_labels = {BASE_PHRASES[match.phrase] for match in base_matches}
    tokens = _build_expression_tokens(text, normalized, matches)
    labels = base_labels | {
        get_license_label(name) for name in extract_license_ids(tokens)
    }
    return (
        len(words),
        len(base_matches),
        base_matches[0].word if base_matches else None,
        base_matches[-1].word if base_matches else None,
        ",".join(sorted(base_labels)),
        ",".join(sorted(labels)),
        (
            evaluate(
                to_postfix(tokens), lambda name: LICENSES[get_license_label(name)][0]
            )
            if tokens
            else 0.0
        ),
        " ".join(tokens) or None,
    )


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, normalized: str
) -> list[_PhraseMatch]:
    """Return all phrase matches in the normalized text, by start offset and then longest first."""
    raw_matches = [
        (end - len(phrase), end + 1, phrase, label)
        for end, (phrase, label) in automaton.iter(normalized)
    ]
    matches, word_index, prev_start = [], 0, 1
    for start, stop, phrase, label in sorted(
        raw_matches, key=lambda match: (match[0], -match[1])
    ):
        word_index = word_index + normalized.count(" ", prev_start, start)
        prev_start = start
        matches.append(_PhraseMatch(word_index, start, stop, phrase, label))
    return matches


def _build_expression_tokens(
    text: bytes, normalized: str, matches: list[_PhraseMatch]
) -> list[str]:
    """Build the tokens of the text's combined license expression, skipping nested matches."""
    word_ends = (
        _word_ends(text) if any(match.label is None for match in matches) else None
    )
    clauses: list[list[str]] = []
    next_word, prev_notice = 0, None
    for match in matches:
        if match.word < next_word:
            continue
        next_word = match.word + len(match.phrase.split())
        if match.label is None:
            tag_end = int(word_ends[next_word - 1])
            if text.startswith(b":", tag_end):
                tag_tokens, end = tokenize_expression(text, tag_end + 1)
                clauses.append(_discard_if_malformed(tag_tokens))
                next_word = int(word_ends.searchsorted(end, "right"))
        elif prev_notice and _LICENSE_CHOICE_PATTERN.fullmatch(
            normalized, prev_notice.stop, match.start
        ):
            clauses[-1] += ["or", match.label]
        else:
            clauses.append([match.label])
        prev_notice = match if match.label else None

    tokens: list[str] = []
    for clause in dict.fromkeys(map(tuple, clauses)):
        tokens += ["and", "(", *clause, ")"] if "or" in clause else ["and", *clause]
    return tokens[1:]


def _word_ends(text: bytes) -> np.ndarray:
    in_word = np.frombuffer(
        text.translate(_NORMALIZATION_TABLE) + b" ", np.uint8
    ) != ord(" ")
    return np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1


def _discard_if_malformed(tokens: list[str]) -> list[str]:
    try:
        to_postfix(tokens)
    except MalformedExpression:
        return ["unknown"]
    return tokens
