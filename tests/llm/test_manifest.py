import hashlib
import random
from collections import defaultdict
from itertools import batched

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from stockloom.llm.bitmap_index import with_group_positions
from stockloom.llm.manifest import (
    LEAF_FIELDS,
    build_manifest,
    proof_digest,
    verify_proofs,
)
from stockloom.llm.queries import corpus_manifest
from stockloom.runtime import create_local_df
from tests.comparison import plain
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, to_multiset, results

pytestmark = pytest.mark.usefixtures("only_in_the_jvm")

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree(nodes, fan_out):
    """Return the Merkle root and the inclusion proof for each leaf."""
    if len(nodes) == 1:
        return nodes[0], [()]
    groups = list(batched(nodes, fan_out))
    root, parent_proofs = tree([digest(*group) for group in groups], fan_out)
    return root, [
        (("".join(group[:i]), "".join(group[i + 1 :])), *steps)
        for group, steps in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def brute_force_proofs(rows, fan_out=16):
    """Sort the five-field rows and yield (row, leaf, subroot, root, proof) for each."""
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))):
        by_source[row[1]].append(row)
    sources = sorted(
        by_source, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = [tree(list(map(leaf_of, by_source[name])), fan_out) for name in sources]
    root, subroot_proofs = (
        tree([node for node, _ in subtrees], fan_out) if subtrees else (None, [])
    )
    for source, (subroot, leaf_proofs), subroot_proof in zip(
        sources, subtrees, subroot_proofs
    ):
        for row, leaf_proof in zip(by_source[source], leaf_proofs):
            yield row, leaf_of(row), subroot, root, leaf_proof + subroot_proof


def assert_matches_brute_force(proofs_df, rows, fan_out=16):
    expected = [
        (*row[:2], *fields) for row, *fields in brute_force_proofs(rows, fan_out)
    ]
    assert to_multiset(plain(row[:6]) for row in proofs_df.collect()) == to_multiset(
        expected
    )


def table(spark, rows):
    docs = create_local_df(spark, rows, SCHEMA).repartition(3)
    return docs.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "leaf", "tree", "place")}
    )


def test_sample_documents_match_brute_force(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist()
    rows = [tuple(doc[name] for name in LEAF_FIELDS) for doc in docs]
    assert_matches_brute_force(corpus_manifest(spark, str(data_dir / "sf0.01")), rows)


def test_edge_case_rows_and_varied_tree_shapes(spark, without_broadcasts):
    sizes = {"one": 1, "two": 2, "full": 3, "over": 4, "￿": 9, "🙂": 10, "Z": 28}
    rows = [
        (7 * n - 20, name, "x", n, "text")
        for name, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (doc_id, source, None, None, text) for doc_id, text, source in EDGE_CASE_ROWS
    ]
    manifest = build_manifest(
        table(spark, rows), fan_out=3, keep=[*CONFLICTING_COLUMNS, "leaf", "tree"]
    )
    assert_matches_brute_force(manifest.proofs(), rows, fan_out=3)

    expected = list(brute_force_proofs(rows, fan_out=3))
    assert manifest.root() == expected[0][3]
    assert set(manifest.subroots().collect()) == {
        (row[1], subroot) for row, _, subroot, *_ in expected
    }
    verification_df = verify_proofs(manifest.proofs(), col("leaf")).withColumn(
        "short", proof_digest()
    )
    assert results(verification_df, "verified", "short") == to_multiset(
        (True, digest(*[siblings for step in proof for siblings in step]))
        for *_, proof in expected
    )


def test_single_document_root_equals_leaf_hash(spark):
    row = (5, None, "", 2, "é")
    manifest = build_manifest(table(spark, [row]))
    assert manifest.root() == digest("1:5", "-", "0:", "1:2", "2:é")
    assert_matches_brute_force(manifest.proofs(), [row])


def test_empty_input_has_no_root(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.root() is None and manifest.proofs().collect() == []


def test_only_unmodified_rows_pass_verification(spark):
    rows = [(n, "ab"[n % 2], "x", 4, "Text") for n in range(40)]
    proofs_df = (
        build_manifest(table(spark, rows)).proofs().select("doc_id", "root", "proof")
    )
    # Tamper with a text, a language and a source, and add a document that is not in the manifest.
    tampered_rows = [
        (0, "a", "x", 4, "text"),
        (1, "b", None, 4, "Text"),
        (2, "b", "x", 4, "Text"),
    ]
    tampered_df = table(spark, [*tampered_rows, *rows[3:], (40, "a", "x", 4, "Text")])
    verification_df = verify_proofs(tampered_df.join(proofs_df, "doc_id", "left"))
    assert results(verification_df, "doc_id", "verified") == to_multiset(
        (n, 2 < n < 40) for n in range(41)
    )


@pytest.mark.parametrize("repeats", [[], [None, None, 64, 64, -(2**63)]])
def test_bitmap_rank_positions_match_sort_order(spark, repeats):
    rng = random.Random(1)
    boundary_ids = [-(2**63), -4097, -4096, -1, 0, 63, 64, 4095, 4096, 2**63 - 1]
    groups = {
        "edges": [*boundary_ids, *repeats],
        "dense": list(range(-100, 8300)),
        "sparse": list({rng.getrandbits(rng.randint(1, 63)) for _ in range(500)}),
    }
    rows = [(name, doc_id) for name, ids in groups.items() for doc_id in ids]
    ids = create_local_df(
        spark, rng.sample(rows, len(rows)), "name string, doc_id long"
    )
    assert to_multiset(with_group_positions(ids, "name", []).collect()) == to_multiset(
        (name, doc_id, position, len(doc_ids))
        for name, doc_ids in groups.items()
        for position, doc_id in enumerate(
            sorted(doc_ids, key=lambda n: (n is not None, n))
        )
    )
