import itertools

import numpy as np
import pytest
import xxhash

from stockloom.llm.pigeonhole import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_links,
)
from stockloom.llm.queries import simhash_groups
from stockloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from stockloom.runtime import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_text,
    results,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_edges(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_simhash(rows):
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, brute_force_edges(fingerprints, 4)
    )
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return to_multiset(
        (
            doc_id,
            f"{fp:016x}",
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    )


def fingerprint_table(spark, fingerprints):
    return create_local_df(spark, [(fp,) for fp in fingerprints], "fingerprint long")


ROWS = [
    *EDGE_CASE_ROWS,
    *[(n, f"{random_text(1, 300)} {random_text(n, n % 7)}", None) for n in range(40)],
    (50, "One  TWO", None),
    (51, "one\ntwo", None),
    (52, "ÉÉ a b c d", None),
    (53, "éé a b c d", None),
    (None, "éé a b c d", None),
]


def test_sample_documents_match_brute_force(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        simhash_groups(spark, str(sample_dir)).collect()
    ) == brute_force_simhash(rows)


def test_edge_case_rows_match_brute_force(spark):
    groups_df = near_duplicate_groups(documents(spark, ROWS, "fingerprint", "root"))
    assert to_multiset(groups_df.collect()) == brute_force_simhash(ROWS)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    fingerprints = [reference_fingerprint(text) for _, text, _ in ROWS]
    components = find_connected_components(
        set(fingerprints), brute_force_edges(set(fingerprints), 4)
    )
    first_rows = {}
    for row, fp in sorted(
        zip(ROWS, fingerprints), key=lambda pair: (pair[0][0] is None, pair[0][0])
    ):
        first_rows.setdefault(components[fp], row)
    deduped_df = drop_near_duplicates(documents(spark, ROWS))
    assert results(deduped_df, "doc_id", "text", "source") == to_multiset(
        first_rows.values()
    )


@pytest.mark.parametrize("distance, partitions", [(4, None), (4, 2), (3, 3), (6, 5)])
def test_skewed_buckets_preserve_connected_components(
    spark, without_broadcasts, distance, partitions
):
    rng = np.random.default_rng(distance)
    centres = rng.integers(-(2**63), 2**63, 60)[np.arange(500).clip(440) - 440]
    noise = np.bitwise_xor.reduce(1 << rng.integers(0, 64, (distance, 500)), axis=0)
    fingerprints = set(centres[441:].tolist()) | set((centres ^ noise).tolist())
    edges_df = find_hamming_links(
        fingerprint_table(spark, fingerprints), distance, partitions, tile_rows=40
    )
    assert find_connected_components(
        fingerprints, edges_df.collect()
    ) == find_connected_components(
        fingerprints, brute_force_edges(fingerprints, distance)
    )


def test_thresholds_minimize_cost_with_full_recall():
    costs = list(np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1))
    for column, thresholds in enumerate(allocate_thresholds(costs).T):
        total_costs = {
            allocation: sum(
                cost[units, column] for cost, units in zip(costs, allocation)
            )
            for allocation in itertools.product(range(6), repeat=3)
            if sum(allocation) == 5
        }
        assert tuple(thresholds + 1) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition(spark):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    correlated_mask = 1 << 3 | 1 << 30 | 1 << 60
    fingerprints = (
        fingerprints & ~correlated_mask | (fingerprints >> 3 & 1) * correlated_mask
    )
    groups = group_correlated_bits(
        fingerprint_table(spark, fingerprints.tolist()), 500, 4
    )
    assert sorted(itertools.chain(*groups)) == list(range(64))
    assert any({3, 30, 60} <= set(group) for group in groups)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
