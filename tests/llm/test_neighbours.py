import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from stockloom.llm import neighbours
from stockloom.llm.collisions import (
    WINDOW_RADIUS_FACTOR,
    CollisionIndex,
    QueryWindows,
    collision_threshold,
)
from stockloom.llm.neighbours import nearest_neighbours
from stockloom.llm.queries import embedding_neighbours
from stockloom.runtime import create_local_df


def table(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return df.withColumns(
        {name: lit("mine") for name in ("length", "score", "variant")}
    )


def recall(matches, vectors, query_ids, k=20):
    """Return recall@k against exact search, asserting that ranks and scores are correct."""
    hits = 0
    for query_id in query_ids:
        scores = {
            n: float(np.dot(vectors[query_id], vec))
            for n, vec in vectors.items()
            if n != query_id
        }
        rows = sorted(row for row in matches if row.query_id == query_id)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], 1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(sorted(scores, key=scores.get)[-k:])
        )
    assert len(matches) == k * len(query_ids)
    return hits / len(matches)


def test_recall_on_sample_embeddings(spark, data_dir):
    sample_dir = data_dir / "sf0.1"
    vectors = dict(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet")
        .select("vec_id", "embedding")
        .collect()
    )
    matches = embedding_neighbours(spark, str(sample_dir)).collect()
    assert recall(matches, vectors, [n for n in vectors if n % 20 == 0]) >= 0.95


def test_recall_across_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate((rng.normal(size=(900, 16)) * rng.lognormal(size=(900, 1))).tolist())
    )
    df = table(spark, list(vectors.items()))
    matches = nearest_neighbours(
        df, df.filter("vec_id % 3 = 0"), block_rows=200
    ).collect()
    assert recall(matches, vectors, range(0, 900, 3)) >= 0.95


def test_later_rounds_prune_candidates_outside_top_k(spark, monkeypatch):
    candidate_counts = []
    top_rows = neighbours.top_rows

    def spy_top_rows(df, *order):
        candidate_counts.append(df.count())
        return top_rows(df, *order)

    monkeypatch.setattr(neighbours, "top_rows", spy_top_rows)
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(2000, 8)).tolist()))
    df = table(spark, list(vectors.items()))
    matches = nearest_neighbours(
        df, df.filter("vec_id < 50"), k=5, block_rows=50
    ).collect()
    assert recall(matches, vectors, range(50), k=5) >= 0.95
    unpruned_count = 50 * 5 * 41
    assert len(candidate_counts) == 3 and sum(candidate_counts) < unpruned_count / 2


def test_blocks_with_fewer_than_k_vectors(spark):
    df = table(spark, [(0, [1.0, 0.0]), *[(n, [-1.0 * n, 1.0]) for n in range(1, 30)]])
    matches_df = nearest_neighbours(df, df.filter("vec_id = 0"), k=12, block_rows=2)
    assert [row.vec_id for row in sorted(matches_df.collect())] == list(range(1, 13))


def test_collision_counting_selects_only_nearby_vectors():
    vectors = np.random.default_rng(1).normal(size=(2000, 64))
    vectors[1:11] = vectors[0] + 0.3 * vectors[1:11]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(vectors, 128, seed=0)
    windows = QueryWindows(index, vectors[:1], collision_threshold(128, 0.05))
    (candidate_mask,) = windows.widen(np.array([0]), np.array([0.5]))
    assert np.flatnonzero(candidate_mask).tolist() == list(range(11))


@pytest.mark.parametrize("size", [1, 65, 128, 1000])
@pytest.mark.parametrize(
    ("projections", "threshold"), [(1, 1), (7, 0), (37, 20), (64, 64)]
)
def test_incremental_widening_matches_brute_force_collision_counts(
    size, projections, threshold
):
    vectors = np.random.default_rng(size).normal(size=(size + 5, 6))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    queries, vectors = vectors[:5], vectors[5:]
    directions = np.random.default_rng(3).normal(size=(projections, 7))[:, :-1]
    distances = np.abs((queries[:, None] - vectors) @ directions.T)

    windows = QueryWindows(
        CollisionIndex(vectors, projections, seed=3), queries, threshold
    )
    hit_counts = np.zeros((5, size), int)
    for query_ids, radius in [
        ([0, 2], 0.2),
        ([0, 1, 2], 0.6),
        ([1, 4], 0.6),
        ([0, 1, 2, 3, 4], 1.5),
    ]:
        hit_counts[query_ids] += windows.widen(
            np.array(query_ids), np.full(len(query_ids), radius)
        )
        expected = (distances[query_ids] <= WINDOW_RADIUS_FACTOR * radius).sum(
            axis=2
        ) >= threshold
        # Windows cover whole ranges, so a range with several vectors may yield extra candidates.
        compare = np.equal if size <= 128 else np.greater_equal
        assert compare(hit_counts[query_ids], expected).all() and hit_counts.max() <= 1


@pytest.fixture
def shuffled(monkeypatch):
    """Track the rows shuffled to tiles as [vector count, query count]."""
    totals, original_tiles = [0, 0], neighbours._tiles

    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        for is_query, count in tiles_df.groupBy("asks").count().collect():
            totals[is_query] += count
        return tiles_df

    monkeypatch.setattr(neighbours, "_tiles", spy_tiles)
    return totals


def test_each_vector_is_shuffled_once_across_query_blocks(spark, shuffled):
    points = np.random.default_rng(4).normal(size=(400, 8))
    vectors = dict(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    df = table(spark, list(vectors.items()))
    matches = nearest_neighbours(df, df, k=3, block_rows=50).collect()
    assert recall(matches, vectors, range(400), k=3) >= 0.95
    assert shuffled == [400, 400 * 8]


def test_queries_skip_blocks_with_norms_too_small_for_top_k(spark, shuffled):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(2000, 8)) * rng.lognormal(size=(2000, 1))
    vectors = dict(enumerate(points.tolist()))
    df = table(spark, list(vectors.items()))
    matches = nearest_neighbours(
        df, df.filter("vec_id < 40"), k=5, block_rows=25
    ).collect()
    assert recall(matches, vectors, range(40), k=5) >= 0.95
    assert shuffled[0] <= 2000 / 10 and shuffled[1] <= 40 * 80 / 10


def test_results_are_independent_of_lane_and_task_limits(spark, monkeypatch):
    rng = np.random.default_rng(6)
    df = table(spark, [(n, rng.normal(size=3 + n % 2).tolist()) for n in range(300)])
    expected = sorted(nearest_neighbours(df, df, k=3, block_rows=40).collect())
    monkeypatch.setattr(neighbours, "MAX_LANE_QUERIES", 70)
    monkeypatch.setattr(neighbours, "MAX_TASKS", 2)
    assert sorted(nearest_neighbours(df, df, k=3, block_rows=40).collect()) == expected


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = table(spark, [(n, [0.1, 0.7, 0.3]) for n in range(600)])
    matches_df = nearest_neighbours(df, df.filter("vec_id = 2"), k=4, block_rows=256)
    assert [row.vec_id for row in sorted(matches_df.collect())] == [0, 1, 3, 4]


def test_heavily_duplicated_row_fills_top_k_without_oversized_blocks(
    spark, monkeypatch
):
    class BoundedIndex(CollisionIndex):
        def __init__(self, vectors, *args):
            if len(vectors) > 200:
                raise MemoryError
            super().__init__(vectors, *args)

    monkeypatch.setattr(neighbours, "CollisionIndex", BoundedIndex)
    df = table(spark, [(0, [1.0, 0.0]), (1, [3.0, 0.0]), *[(2, [2.0, 1.0])] * 5000])
    matches_df = nearest_neighbours(df, df.filter("vec_id = 0"), k=4, block_rows=100)
    assert [row.vec_id for row in sorted(matches_df.collect())] == [1, 2, 2, 2]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (2, [-2.0, 0.0]),
        (3, [3.0, 1e200]),
        (4, [1.0]),
    ]
    df = table(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *valid_rows]
    )
    assert sorted(map(tuple, nearest_neighbours(df, df).collect())) == [
        (1, 1, 3, 3.0),
        (1, 2, 2, -2.0),
        (1, 3, 2, -2.0),
        (2, 1, 1, -2.0),
        (2, 2, 3, -6.0),
        (3, 1, 1, 3.0),
        (3, 2, 2, -6.0),
        (3, 3, 2, -6.0),
    ]


def test_empty_input(spark):
    nonempty_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    for vectors, queries in [
        (empty_df, empty_df),
        (empty_df, nonempty_df),
        (nonempty_df, empty_df),
    ]:
        assert nearest_neighbours(vectors, queries).collect() == []
