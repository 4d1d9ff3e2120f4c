"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

Vectors are sorted by descending norm and indexed in blocks of bounded size. Within a block, a query
widens its hash windows until the search radius contains enough verified candidates; see
:mod:`stockloom.llm.collisions`.

Blocks are searched in rounds of increasing size. A query's k-th best score is the lower bound
(``floor``) for the next round, which sets the initial radius and filters out lower-scoring vectors
before the shuffle. A query is routed only to blocks whose maximum norm (``ceiling``) could reach
that bound, and the search ends when all remaining blocks are pruned. If all norms are equal, every
query searches every block.

Each task indexes a block once and streams queries against it. A block is replicated across several
salt values (``lane``) only to use all cores or to limit task duration.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, isnull, lit

from stockloom.llm.collisions import (
    CollisionIndex,
    QueryWindows,
    collision_threshold,
    l2_norms,
)
from stockloom.llm.corpus import save
from stockloom.operators.ranking import rank_rows, top_rows
from stockloom.operators.skew import broadcast_if_small, lookup_join
from stockloom.runtime import create_local_df, parallelism

FIRST_RADIUS, RADIUS_GROWTH = 0.7, 1.45
# The cumulative number of blocks searched grows by this factor each round.
ROUND_GROWTH_FACTOR = 8
# Queries per lane: fewer do not justify replicating the block, and more make the task too slow.
MIN_LANE_QUERIES = 1 << 13
MAX_LANE_QUERIES = 1 << 20
MAX_TASKS = 1 << 16

# Maximum distance between two points on the unit sphere.
_UNIT_SPHERE_DIAMETER = 2.0
# Floating-point rounding can push a score slightly above the product of the two norms.
_TOLERANCE_FACTOR = 1 + 1e-9
_QUERY_BATCH_SIZE = 128
_TILE_KEYS = ["tile", "length"]
_RESULT_SCHEMA = "query_id long, variant long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    projections: int = 128,
    miss_rate: float = 0.05,
    block_rows: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output has
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. ``score`` is the exact inner product
    in double precision, with ties broken by the smaller id. The probability of missing a true
    neighbour is at most about ``miss_rate``; more ``projections`` mean fewer candidates to verify.

    A query is compared with vectors of the same dimension and a different id. If there are fewer
    than ``k``, all are returned. Rows with a null id are dropped, as are vectors that are null,
    empty, all zero or contain a null or non-finite value. Duplicate rows count as separate
    candidates but as a single query, and distinct queries that share an id are ranked separately.
    Empty input returns an empty result.
    """
    if min(k, projections, block_rows) < 1 or not 0 < miss_rate < 1:
        raise ValueError("Counts must be at least 1, and miss_rate between 0 and 1")
    vectors = _assign_blocks(_deduplicate_vectors(vectors), block_rows)
    queries = _deduplicate_vectors(queries).drop("count")
    max_norms = vectors.groupBy("length", "block").agg(F.max("norm").alias("ceiling"))
    max_norms = broadcast_if_small(max_norms)

    searcher = _TileSearcher(
        k, projections, collision_threshold(projections, miss_rate), seed
    )
    top_k = create_local_df(vectors.sparkSession, [], f"{_RESULT_SCHEMA}, rank int")
    for blocks, max_norm in _plan_rounds(max_norms):
        kth_best = top_k.filter(col("rank") == k)
        min_scores = kth_best.selectExpr(
            "query_id AS vec_id", "variant", "score AS floor"
        )
        active_queries = queries.join(min_scores, ["vec_id", "variant"], "left").filter(
            _can_reach_top_k(max_norm)
        )
        if not (n_active := active_queries.count()):
            break
        tiles = _tiles(
            vectors,
            _route_queries_to_blocks(active_queries, blocks, max_norms),
            blocks,
            n_active,
        )
        candidates = tiles.mapInArrow(searcher.answers, _RESULT_SCHEMA).unionByName(
            top_k.drop("rank")
        )
        top_k = save(
            top_rows(candidates, ["query_id", "variant"], [desc("score"), "vec_id"], k)
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate, adding ``count``, ``norm`` and a ``variant`` row hash."""
    valid_rows = rows.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    ).filter(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    return save(
        valid_rows.groupBy("vec_id", "embedding")
        .count()
        .selectExpr(
            "*",
            "size(embedding) AS length",
            "aggregate(embedding, 0D, (norm, x) -> hypot(norm, x)) AS norm",
            "xxhash64(vec_id, embedding) AS variant",
        )
    )


def _assign_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Assign vectors of each dimension to blocks by descending norm, starting at ``block`` 0."""
    ranked = rank_rows(vectors, ["length"], [desc("norm"), "variant", "vec_id"])
    return save(
        ranked.selectExpr("* EXCEPT (rank)", f"(rank - 1) div {block_rows} AS block")
    )


def _plan_rounds(max_norms: DataFrame) -> Iterator[tuple[range, float]]:
    """Yield each round's block range and the maximum norm in those blocks."""
    n_blocks = max_norms.selectExpr("nvl(max(block) + 1, 0)").first()[0]
    start, stop = 0, 1
    while start < n_blocks:
        max_norm = (
            max_norms.filter(col("block") == start).agg(F.max("ceiling")).first()[0]
        )
        yield range(start, min(stop, n_blocks)), max_norm
        start, stop = stop, stop * ROUND_GROWTH_FACTOR


def _can_reach_top_k(max_norm: Column | float) -> Column:
    """Check whether a vector of norm ``max_norm`` could reach the query's score bound, if set."""
    return isnull("floor") | (
        col("norm") * max_norm * _TOLERANCE_FACTOR >= col("floor")
    )


def _route_queries_to_blocks(
    queries: DataFrame, blocks: range, max_norms: DataFrame
) -> DataFrame:
    """Return one row per query and ``block`` that could improve the query's top k."""
    query_blocks = queries.withColumn("block", _explode_range(blocks))
    query_blocks = lookup_join(query_blocks, max_norms, ["length", "block"], "variant")
    return query_blocks.filter(_can_reach_top_k(col("ceiling"))).drop("ceiling")


def _tiles(
    vectors: DataFrame, visits: DataFrame, blocks: range, n_asking: int
) -> DataFrame:
    """Partition by ``tile``, a (block, lane) pair, with its vectors sorted before its queries."""
    lanes_for_all_cores = math.ceil(parallelism(vectors.sparkSession) / len(blocks))
    n_lanes = min(lanes_for_all_cores, n_asking // MIN_LANE_QUERIES)
    n_lanes = max(n_lanes, math.ceil(n_asking / MAX_LANE_QUERIES))
    n_tasks = min(n_lanes * len(blocks), MAX_TASKS)

    block_vectors = vectors.filter(col("block").between(blocks[0], blocks[-1]))
    block_vectors = block_vectors.select(
        "*", _explode_range(range(n_lanes)).alias("lane"), lit(0).alias("asks")
    )
    salted_queries = visits.selectExpr(
        "*", f"pmod(variant, {n_lanes}) AS lane", "1 AS asks"
    )
    return (
        block_vectors.unionByName(salted_queries, allowMissingColumns=True)
        .selectExpr("* EXCEPT (block, lane, norm)", f"block * {n_lanes} + lane AS tile")
        .repartitionById(n_tasks, expr(f"int(tile % {n_tasks})"))
        .sortWithinPartitions(*_TILE_KEYS, "asks")
    )


def _explode_range(numbers: range) -> Column:
    return explode(expr(f"sequence({numbers[0]}L, {numbers[-1]}L)"))


@dataclass(frozen=True)
class _TileSearcher:
    k: int
    projections: int
    threshold: int
    seed: int

    def answers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search sorted tiles, keeping one block and one query batch in memory at a time."""
        for _, tile_batches in groupby(_split_batches_by_tile(batches), itemgetter(0)):
            vector_batches, block_index = [], None
            for _, is_query, batch in tile_batches:
                if not is_query:
                    vector_batches.append(batch)
                elif vector_batches:
                    block_index = block_index or _BlockIndex(
                        pa.concat_batches(vector_batches), self
                    )
                    for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
                        yield block_index.answers(batch.slice(start, _QUERY_BATCH_SIZE))


class _BlockIndex:
    """Index over one block's vectors, sorted by id so that row position breaks ties."""

    def __init__(self, listed: pa.RecordBatch, searcher: _TileSearcher):
        listed = listed.sort_by("vec_id")
        self.search = searcher
        self.counts = listed["count"].to_numpy().clip(max=searcher.k)
        self.ids, self.vectors = _unpack_vectors(listed)
        self.index = CollisionIndex(self.vectors, searcher.projections, searcher.seed)

    def answers(self, query_batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return each query's top ``k`` matches that score at least its ``floor``.

        Each match is repeated by its duplicate count, capped at ``k``.
        """
        top_k = self._best(
            *_unpack_vectors(query_batch),
            query_batch["floor"].fill_null(-math.inf).to_numpy(),
        )
        query_indices = np.arange(len(top_k)).repeat([len(rows) for rows, _ in top_k])
        rows, scores = map(np.concatenate, zip(*top_k))
        matches = {
            "query_id": query_batch["vec_id"].take(query_indices),
            "variant": query_batch["variant"].take(query_indices),
            "vec_id": self.ids[rows],
            "score": scores,
        }
        return pa.record_batch(matches).take(
            np.arange(len(rows)).repeat(self.counts[rows])
        )

    def _best(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each query's top-k row indices and scores, verifying each candidate only once."""
        index, norms = self.index, l2_norms(queries)
        windows = QueryWindows(index, queries / norms[:, None], self.search.threshold)
        unseen = self.ids != query_ids[:, None]
        top_k = [(np.empty(0, np.intp), np.empty(0))] * len(queries)
        known_radii = [
            index.radius(min_score) if min_score > -math.inf else 0
            for min_score in min_scores / norms
        ]
        radii = np.maximum(known_radii, FIRST_RADIUS)
        is_active = np.ones(len(queries), bool)
        while len(active_indices := np.flatnonzero(is_active)):
            candidates = windows.widen(active_indices, radii[active_indices])
            candidates[radii[active_indices] >= _UNIT_SPHERE_DIAMETER] = True
            candidates &= unseen[active_indices]
            unseen[active_indices] ^= candidates
            for i, candidate_mask in zip(active_indices, candidates):
                rows, min_score = np.flatnonzero(candidate_mask), min_scores[i]
                top_k[i] = _, scores = self._improved(
                    top_k[i], rows, queries[i], min_score
                )
                cutoff_score = scores[-1] if len(scores) == self.search.k else min_score
                required_radius = index.radius(cutoff_score / norms[i])
                is_active[i] = required_radius > radii[i]
                radii[i] = min(required_radius, RADIUS_GROWTH * radii[i])
        return top_k

    def _improved(
        self,
        top_k: tuple[np.ndarray, np.ndarray],
        rows: np.ndarray,
        query: np.ndarray,
        min_score: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score the candidate ``rows`` and merge them into the current top k."""
        k = self.search.k
        scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
        # Keep candidates that tie with the lower bound, as they may have a smaller id.
        keep_mask = ~(scores < min_score)
        rows, scores = map(
            np.concatenate, zip(top_k, (rows[keep_mask], scores[keep_mask]))
        )
        if len(rows) > k:
            keep_mask = ~(-scores > np.partition(-scores, k - 1)[k - 1])
            rows, scores = rows[keep_mask], scores[keep_mask]
        order = np.lexsort((rows, -scores))[:k]
        return rows[order], scores[order]


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, int, pa.RecordBatch]]:
    """Split batches into single-tile slices that contain only vectors or only queries."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [batch[name].to_numpy() for name in (*_TILE_KEYS, "asks")]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
            *tile_key, is_query = keys[start].tolist()
            yield tile_key, is_query, batch[start:stop]


def _unpack_vectors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    values = rows["embedding"].flatten().to_numpy()
    return rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, -1)
