import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stockloom.llm import tokenization
from stockloom.llm.piece_model import load_piece_model
from stockloom.llm.queries import PIECE_MODEL_FILE, token_ids
from stockloom.llm.tokenization import Codec, decode, encode
from stockloom.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    results,
)

# Serialized protobuf fields that override a model's settings when appended to its file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
WITHOUT_EXTRA_SPACES = b"\x1a\x02\x20\x01"


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE


@pytest.fixture(scope="module")
def model(model_file):
    return load_piece_model(model_file)


@pytest.fixture(scope="module")
def codec(model):
    return Codec(model)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def test_sample_document_token_ids_match_sentencepiece(spark, data_dir, library):
    sample_dir = data_dir / "sf0.01"
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = token_ids(spark, str(sample_dir)).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\r=-.*aeth1é漢🙂", max_size=40)
        | st.text(" ", max_size=70)
        | st.text()
    )
)
def test_arbitrary_text_round_trips_and_matches_sentencepiece(codec, library, texts):
    data = pa.array(texts, pa.binary())
    ids = codec.encode(data)
    assert codec.decode(ids) == data
    assert all(
        actual == library.encode(text)
        for text, actual in zip(texts, ids.tolist())
        if "▁" not in text
    )


def test_unigram_segmentation_score_matches_sentencepiece(model_file, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(model_file.read_bytes() + AS_UNIGRAM)
    processor = SentencePieceProcessor(model_file=str(path))
    words = random_text(1, 500).split()
    ids = Codec(load_piece_model(path)).encode(pa.array(words, pa.binary())).tolist()
    for actual, expected in zip(ids, processor.encode(words)):
        assert sum(map(processor.get_score, actual)) == sum(
            map(processor.get_score, expected)
        )


def test_rejects_model_with_lossy_normalization(model_file, tmp_path):
    path = tmp_path / "lossy.model"
    path.write_bytes(model_file.read_bytes() + WITHOUT_EXTRA_SPACES)
    with pytest.raises(ValueError, match="normalises"):
        load_piece_model(path)


def test_edge_case_rows_round_trip(spark, model, monkeypatch):
    monkeypatch.setattr(tokenization, "TRIE_TEXT_BYTES", 300)
    rows = [*EDGE_CASE_ROWS, (1, "▁a ▁ <s>", None), (2, "an" * 20_000, None)]
    encoded_df = encode(documents(spark, rows, "token_ids"), model)
    decoded_df = decode(encoded_df.drop("text"), model)
    assert results(decoded_df, "doc_id", "text", "round_trip") == to_multiset(
        (n, t, True) for n, t, _ in rows
    )
    blank_rows = encoded_df.filter("doc_id IN (9001, 9002)").orderBy("doc_id").collect()
    assert [(row.token_ids, row.n_tokens) for row in blank_rows] == [(None, 0), ([], 0)]


def test_decode_handles_special_and_invalid_token_ids(spark, model):
    hello_id = model.ids[" Hello"]
    utf8_lead_byte_id = model.byte_ids[0xC3]
    ids_df = create_local_df(
        spark,
        [([1, hello_id, 0, None, -4, 10**6, utf8_lead_byte_id, 2],)],
        "token_ids array<int>",
    )
    assert decode(ids_df, model).first().text == "Hello" + " ⁇ " * 4 + "�"


def test_empty_input(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []
