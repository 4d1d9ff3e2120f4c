"""Tests for column functions against Python reference implementations on synthetic dirty text."""

import json
import sys
from datetime import date

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stockloom.functions import barcodes, dates, numbers, text
from stockloom.functions.trend import TrendLabels, trend_label
from stockloom.runtime import create_local_df
from stockloom.sources.state_files import extract_stock_entries, parse_json_objects
from tests import by_hand
from tests.comparison import assert_same_rows

EDGE_CASES = [
    None,
    "",
    "~",
    "~ ",
    "1e15",
    "999999999999999",
    "1" * 20,
    "12.05",
    "1.0.0",
    "7\n",
    "-0",
]
TEXTS = st.text(
    "0123456789.+-eEdfN,~Ñ😀\x01\x1f\x7f\N{ZERO WIDTH SPACE}" + text.WHITE_SPACE,
    max_size=7,
)
NUMERIC_TEXTS = st.from_regex(
    r"\s?[+-]?[0-9]{0,16}\.?[0-9]{0,2}(e-?[0-9]{1,3})?\s?", fullmatch=True
)
JSON_TEXTS = st.recursive(
    st.sampled_from([1, -2.5, "3", " 4 ", "x", None, True, 1e300]),
    lambda inner: st.lists(inner)
    | st.dictionaries(st.sampled_from(["A", " A", "Ñ", " "]), inner),
    max_leaves=6,
).map(json.dumps)
MALFORMED_JSON = st.builds(
    str.join,
    st.sampled_from(["", ",", "]", "}", "],["]),
    st.tuples(JSON_TEXTS, JSON_TEXTS),
)


def evaluate_columns(spark, values, *columns):
    df = create_local_df(spark, list(enumerate(values)), "place int, raw string")
    return [tuple(row) for row in df.orderBy("place").select(*columns).collect()]


def test_white_space_matches_unicode_property():
    all_chars = "".join(map(chr, range(sys.maxunicode)))
    assert "".join(regex.findall(r"\p{White_Space}", all_chars)) == text.WHITE_SPACE


@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(values=st.lists(TEXTS | NUMERIC_TEXTS, min_size=30, max_size=60))
def test_cleaning_matches_python_reference(spark, values):
    values = values + EDGE_CASES
    cases = [
        (text.strip("raw"), by_hand.strip),
        (text.clean_code("raw"), by_hand.code),
        (text.word_set("raw"), by_hand.words),
        (barcodes.clean_barcode("raw"), by_hand.barcode),
        (numbers.to_number("raw"), by_hand.number),
        (numbers.to_quantity("raw", 0), by_hand.quantity),
        (text.clean_code(text.clean_code("raw")), by_hand.code),
    ]
    expected = [
        tuple(reference_fn(value) for _, reference_fn in cases) for value in values
    ]
    assert evaluate_columns(spark, values, *[column for column, _ in cases]) == expected


def test_barcode_status(spark):
    status = barcodes.barcode_status(col("raw"), lit(13))
    actual = evaluate_columns(
        spark,
        ["4006381333931", "4006381333932", "400638133393", "400638133393X"],
        status,
    )
    assert actual == [("ok",), ("bad_check_digit",), ("malformed",), ("malformed",)]


def test_snapshot_date_requires_exact_file_name_and_valid_date(spark):
    suffixes = [
        "2024-02-29.json",
        "2023-02-29.json",
        "2024-2-9.json",
        "2024-02-29.json\n",
        "0000-01-01.json",
    ]
    file_names = [f"stock_snapshot_{suffix}" for suffix in suffixes]
    actual = evaluate_columns(spark, file_names, dates.snapshot_date_from_name("raw"))
    assert actual == [(date(2024, 2, 29),), *[(None,)] * 4]


def test_trend_labels_are_configurable(spark):
    label = trend_label(
        lit(5), col("raw").cast("int"), TrendLabels("up", "down", "flat", "none")
    )
    assert evaluate_columns(spark, ["4", "6", "5", None], label) == [
        ("up",),
        ("down",),
        ("flat",),
        ("none",),
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(bodies=st.lists(JSON_TEXTS | MALFORMED_JSON, min_size=20, max_size=40))
def test_state_file_parsing_matches_python_reference(spark, bodies):
    files_df = create_local_df(
        spark, list(enumerate(bodies)), "file_id int, body string"
    )
    expected = [
        (i, *e)
        for i, body in enumerate(bodies)
        for e in by_hand.parse_json_entries(body).items()
    ]
    assert_same_rows(
        extract_stock_entries(parse_json_objects(files_df), ["file_id"]).collect(),
        expected,
    )
