import random
from collections import Counter
from os.path import commonprefix

import pytest

from stockloom.llm.line_dedup import remove_repeated_lines
from stockloom.llm.queries import line_dedup
from stockloom.llm.suffix_array import build_suffix_array
from stockloom.llm.text import WHITE_SPACE
from stockloom.runtime import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, documents, results

pytestmark = pytest.mark.usefixtures("only_in_the_jvm")


def brute_force_line_dedup(
    rows, min_lines=2, long_line_chars=200, common_line_count=10
):
    """Deduplicate lines in document order, tracking every eligible run of any length."""
    seen, cleaned = set(), []
    counts = Counter(
        line.strip(WHITE_SPACE) for _, text in rows for line in text.split("\n")
    )
    for doc_id, text in sorted(rows):
        lines = []
        for line in text.split("\n"):
            lines.append(
                f"{lines.pop()}\n{line}"
                if lines and not line.strip(WHITE_SPACE)
                else line
            )
        keys, removed = [line.strip(WHITE_SPACE) for line in lines], set()
        for i, key in enumerate(keys):
            run_ends = set(range(i + min_lines, len(keys) + 1))
            is_single_line = sum(map(bool, keys)) == 1
            if (
                is_single_line
                or len(key) >= long_line_chars
                or counts[key] >= common_line_count
            ):
                run_ends.add(i + 1)
            for end in run_ends:
                run = tuple(keys[i:end])
                if key and run in seen:
                    removed.update(range(i, end))
                seen.add(run)
        retained_lines = [line for i, line in enumerate(lines) if i not in removed]
        cleaned.append((doc_id, "\n".join(retained_lines), len(removed)))
    return to_multiset(cleaned)


def test_suffix_array_is_sorted_with_correct_lcp_values(spark, as_on_a_cluster):
    rng = random.Random(1)
    sequences = [rng.choices([0, 5], k=rng.randint(1, 40)) for _ in range(20)]
    sequences += [
        [7] * 33,
        [7] * 32,
        [7] * 21 + [9],
        [0, 5] * 16,
        sequences[0],
        sequences[1] + [3],
    ]
    df = create_local_df(
        spark, list(enumerate(sequences)), "sequence long, symbols array<long>"
    )

    rows = sorted(build_suffix_array(df).collect())
    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert [row.rank for row in rows] == list(range(1, len(rows) + 1))
    assert suffixes == sorted(seq[i:] for seq in sequences for i in range(len(seq)))
    assert [row.lcp for row in rows] == [
        len(commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)
    ]


def test_random_lines_match_brute_force(spark, without_broadcasts):
    rng = random.Random(2)
    lines = ["a", "b", " a\r", "c", "d", "e", "f", "g", "", " ", "long enough"]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(150)]
    docs = documents(spark, [(*row, None) for row in rows])
    # Set common_line_count high enough that no line qualifies. Otherwise every line would be
    # deduplicated individually and multi-line runs would go untested.
    cleaned_df = remove_repeated_lines(
        docs, min_lines=3, long_line_chars=11, common_line_count=10_000
    )
    expected = brute_force_line_dedup(rows, 3, 11, 10_000)
    assert results(cleaned_df, "doc_id", "text", "n_removed_lines") == expected


def test_sample_documents_match_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    cleaned_rows = line_dedup(spark, str(sample_dir)).drop("removed_runs").collect()
    assert to_multiset(cleaned_rows) == brute_force_line_dedup(rows)
    assert any(row.n_removed_lines for row in cleaned_rows)


def test_edge_case_rows_and_maximal_runs(spark):
    rows = [
        (None, "a\nb\nc", None),
        (1, "x\na\n\nb\nc\ny\nb\nc", None),
        (1, "x\na\n\nb\nc\ny\nb\nc", None),
        (2, "a\nb", None),
        (3, "z\nz\nz\nz", None),
    ]
    cleaned_df = remove_repeated_lines(
        documents(spark, EDGE_CASE_ROWS + rows, "removed_runs")
    )
    cleaned_df = cleaned_df.withColumn("runs", cleaned_df.removed_runs.cast("string"))
    assert results(cleaned_df, "doc_id", "text", "runs") == to_multiset(
        [(doc_id, text, "[]") for doc_id, text, _ in EDGE_CASE_ROWS + rows[:1]]
        + [(1, "x\ny", "[{1, 3}, {5, 6}]")] * 2
        + [(2, "", "[{0, 1}]"), (3, "z", "[{1, 3}]")]
    )


def test_removes_entire_run_ending_in_a_long_then_short_line(spark):
    long_line = "w" * 200
    texts = [
        f"a\n{long_line}\nb",
        f"a\n{long_line}\nb",
        f"x\n{long_line}\nb\ny",
        f"{long_line}\na",
    ]
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    assert results(remove_repeated_lines(docs), "doc_id", "text") == to_multiset(
        enumerate([texts[0], "", "x\ny", "a"])
    )


def test_deduplicates_single_common_lines_and_counts_duplicate_rows_once(spark):
    common = [(n, f"own {n}\nmenu") for n in range(10)]
    rare = [(n, f"own {n}\nthanks") for n in range(10, 19)] * 2
    cleaned_df = remove_repeated_lines(
        documents(spark, [(*row, None) for row in common + rare])
    )
    assert results(cleaned_df, "doc_id", "text") == to_multiset(
        common[:1] + [(n, f"own {n}") for n in range(1, 10)] + rare
    )


def test_empties_later_duplicates_of_a_single_line_document(spark):
    texts = ["Thanks.", "Thanks.\n\n", "\n Thanks.", "Thanks.\nBye."]
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    assert results(remove_repeated_lines(docs), "doc_id", "text") == to_multiset(
        enumerate([texts[0], "", "", texts[3]])
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
