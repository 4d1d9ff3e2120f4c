import re

import pytest

from stockloom.llm.license_expressions import MalformedExpression, evaluate, to_postfix
from stockloom.llm.licenses import scan_licenses
from stockloom.llm.queries import license_findings
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, results

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Synthetic license notices mapped to their expected labels, expression and score.
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ("cc-by,cc-by-nc", "cc-by-nc", 0.8),
    "Creative Commons Attribution-NoDerivs 3.0": ("cc-by-nd", "cc-by-nd", 0.8),
    "Creative Commons Attribution-Share Alike": ("cc-by-sa", "cc-by-sa", 0.6),
    "Creative Commons Attribution Non-Commercial": ("cc-by-nc", "cc-by-nc", 0.8),
    "Creative Commons Attribution-NonCommercial-NoDerivatives": (
        "cc-by-nc-nd",
        "cc-by-nc-nd",
        0.9,
    ),
    "creativecommons.org/licenses/by-nc-sa/4.0/": ("cc-by-nc-sa", "cc-by-nc-sa", 0.85),
    "GPLv3 or the Boost Software License": ("bsl,gpl", "( gpl or bsl )", 0.1),
    "SPDX-License-Identifier: 0BSD AND EUPL-1.2": (
        "0bsd,eupl",
        "0bsd and eupl-1.2",
        0.6,
    ),
    "GNU Lesser General Public License": ("gpl,lgpl", "lgpl", 0.5),
    "the Apache License, Version 2.0, or the MIT licence": (
        "apache,mit",
        "( apache or mit )",
        0.1,
    ),
    "MIT License or so All rights reserved MIT License": (
        "mit,reserved",
        "mit and reserved",
        1.0,
    ),
    "é /* SPDX-License-Identifier: MIT OR GPL-3.0-only AND MPL-2.0 */": (
        "gpl,mit,mpl",
        "( mit or gpl-3.0-only and mpl-2.0 )",
        0.1,
    ),
    "SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note)\nor more": (
        "gpl",
        "( gpl-2.0+ with linux-syscall-note )",
        0.6 * 0.75,
    ),
    "SPDX-License-Identifier: CC-BY-4.0 OR ISC holds": (
        "cc-by,isc",
        "( cc-by-4.0 or isc )",
        0.1,
    ),
    "SPDX-License-Identifier: Homemade-1.0": ("unknown", "homemade-1.0", 1.0),
    "SPDX-License-Identifier: (MIT OR": ("unknown", "unknown", 1.0),
    "An SPDX license identifier helps. Submit licenses to acc byte": ("", None, 0.0),
}


def brute_force_licenses(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (i, label)
        for i in range(len(words))
        for phrase, label in PHRASES.items()
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    labels = ",".join(sorted({name for _, name in matches}))
    return doc_id, len(words), len(matches), first, last, labels


def test_sample_documents_match_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = license_findings(spark, str(sample_dir)).select(*BASE_COLUMNS).collect()
    assert to_multiset(actual) == to_multiset(
        brute_force_licenses(*row) for row in rows
    )


def test_edge_case_rows_match_brute_force(spark):
    texts = [
        *NOTICES,
        "cc by cc cc_BY",
        "ALL\nrights--reserved",
        "écc by cc by",
        "cc by " * 50_000,
    ]
    rows = EDGE_CASE_ROWS + [(n, text, None) for n, text in enumerate(texts)]
    scanned_df = scan_licenses(documents(spark, rows, "labels", "score"))
    assert results(scanned_df, *BASE_COLUMNS) == to_multiset(
        brute_force_licenses(*row[:2]) for row in rows
    )


def test_notices_and_spdx_tags_determine_labels_expression_and_score(spark):
    scanned_df = scan_licenses(documents(spark, [(0, text, None) for text in NOTICES]))
    expected = to_multiset((text, *findings) for text, findings in NOTICES.items())
    assert results(scanned_df, "text", "labels", "expression", "score") == expected


@pytest.mark.parametrize(
    "infix, postfix",
    [
        ("a or b and c with d", "a b c d with and or"),
        ("( a or b ) and c", "a b or c and"),
        ("a and b and c or d", "a b and c and d or"),
        ("( " * 5000 + "a" + " )" * 5000, "a"),
    ],
    ids=["precedence", "brackets", "left to right", "deep"],
)
def test_shunting_yard(infix, postfix):
    assert to_postfix(infix.split()) == postfix.split()


@pytest.mark.parametrize(
    "infix",
    ["", "a b", "a or", "or a", "( a", "a )", "( )", "a with ( b )", "a ) or ( b"],
)
def test_rejects_malformed_expressions(infix):
    with pytest.raises(MalformedExpression):
        to_postfix(infix.split())


def test_or_evaluates_to_min_score_while_and_evaluates_to_max():
    assert evaluate(to_postfix("( 1 or 5 ) and ( 3 or 4 )".split()), float) == 3


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
