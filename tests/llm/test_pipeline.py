from collections import Counter

import pytest

import corpus_pipeline
from stockloom.llm.corpus import save
from stockloom.llm.mixing import mix_sources
from stockloom.llm.queries import SOURCE_WEIGHTS, load_default_piece_model
from stockloom.llm.tokenization import decode
from stockloom.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, results

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_on_texts(spark, input_dir, texts):
    rows = [(n, text, "en", "ab"[n % 2], len(text)) for n, text in texts.items()]
    create_local_df(spark, rows, SCHEMA).write.parquet(f"{input_dir}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(input_dir)).orderBy("position")
    return decode(encoded_df, load_default_piece_model()).collect()


def planned_word_counts(spark, texts):
    """Return the mix's planned word count per ``doc_id`` and epoch, in training order."""
    docs = documents(spark, [(n, text, "ab"[n % 2]) for n, text in texts.items()])
    word_counts = Counter()
    for piece in (
        mix_sources(docs, SOURCE_WEIGHTS).pieces.orderBy("slot", "position").collect()
    ):
        word_counts[piece.doc.doc_id, piece.epoch] += piece.n_words
    return word_counts


def test_pipeline_applies_every_stage(spark, tmp_path):
    shared_passage = f"{random_text(100, 10)}\n{random_text(101, 10)}"
    clean_texts = {n: random_text(n, 200) for n in range(20)}
    clean_texts |= {
        20: f"{random_text(20, 80)}\n{shared_passage}",
        22: random_text(22, 80),
    }
    clean_texts[18] = "\n".join(random_text(200 + line, 20) for line in range(9))
    raw_texts = {n: f"Back to top\n{text}" for n, text in clean_texts.items()}
    raw_texts |= {
        22: f"{shared_passage}\n{clean_texts[22]}",
        24: "too short",
        26: clean_texts[0].upper(),
    }
    # Add a near-duplicate with one line edited, and a text that is too short without boilerplate.
    raw_texts |= {
        28: clean_texts[18].replace(random_text(204, 1), "edited"),
        30: f"Back to top\n{random_text(30, 48)}",
    }

    rows = run_pipeline_on_texts(spark, tmp_path, raw_texts)
    assert {row.doc_id for row in rows if row.source == "a"} == set(range(0, 24, 2))
    assert all(
        row.text == clean_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in rows
    )
    word_counts = planned_word_counts(spark, clean_texts)
    assert [row.doc_id for row in rows] == [
        n
        for (n, _), n_words in word_counts.items()
        if n_words >= len(clean_texts[n].split()) / 2
    ]

    words_per_source = Counter()
    total = sum(len(text.split()) for text in clean_texts.values())
    for (n, _), n_words in word_counts.items():
        words_per_source["ab"[n % 2]] += n_words
    assert words_per_source == {"a": round(total * 5 / 7), "b": round(total * 2 / 7)}


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [None, 9005, 9005, 9005, 9008]),
        ("line_dedup", [row[0] for row in EDGE_CASE_ROWS]),
        ("simhash_near_dedup", [9001, None, 9005, 9005, -9007, 9008]),
        ("source_mixing", [None, 9005, -9007, 9008]),
        ("sentencepiece", [row[0] for row in EDGE_CASE_ROWS]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, name, ids):
    extra_cols = ("kept", "n_removed_lines", "first_slot")
    docs = documents(spark, EDGE_CASE_ROWS, *extra_cols)
    result_df = save(dict(corpus_pipeline.STAGES)[name](spark, docs, "unused"))
    assert set(results(result_df, "doc_id", *extra_cols)) == {
        (n, "mine", "mine", "mine") for n in ids
    }
    assert name == "source_mixing" or result_df.count() == len(ids)
    assert name == "sentencepiece" or result_df.columns == docs.columns


def test_empty_input(spark, tmp_path):
    assert run_pipeline_on_texts(spark, tmp_path, {}) == []
