"""Distributed connected components for graphs of any size and topology."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from stockloom.functions.base import aliased_exprs
from stockloom.operators.skew import with_group_aggregates
from stockloom.runtime import materialize_as_table

# Pickle this module by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS_PER_PIECE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = LINKS_PER_PIECE
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has columns ``node`` and ``root``, both strings or both integers, with the smaller
    endpoint as ``root``. Roots have no row of their own in the output.

    Each iteration first merges edges locally within each task, then applies the large-star and
    small-star steps of Kiveris et al. (SoCC 2014), which shorten even a single long chain
    geometrically. No step collects all the edges of a node or component in one place.
    """
    # Use tables because checkpoints would retain the size estimates that every join multiplies.
    while True:
        edges = materialize_as_table(
            _merge_local_components(edges.distinct(), edges_per_chunk)
        )
        if _has_converged(edges):
            return edges.distinct()
        edges = _small_star(materialize_as_table(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = edges.selectExpr("stack(2, node, root, root, node) AS (hub, neighbour)")
    return (
        with_group_aggregates(
            adjacency, ["hub"], "neighbour", root=("min", "least(hub, neighbour)")
        )
        .filter("neighbour > hub")
        .selectExpr("neighbour AS node", "root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return with_group_aggregates(
        edges, ["node"], "root", lowest=("min", "root")
    ).selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node has exactly one root, treating each root as its own root."""
    labels = edges.selectExpr("stack(2, node, root, root, root) AS (node, root)")
    conflicts = labels.groupBy("node").agg(
        *aliased_exprs(torn="min(xxhash64(root)) != max(xxhash64(root))")
    )
    return conflicts.filter("torn").isEmpty()


def _merge_local_components(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Replace each chunk of about ``edges_per_chunk`` edges with one star per local component."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                chunk.append(batch.slice(start, edges_per_chunk))
                if sum(map(len, chunk)) >= edges_per_chunk:
                    yield build_spanning_stars(*pa.concat_batches(chunk).columns)
                    chunk = []
        if chunk:
            yield build_spanning_stars(*pa.concat_batches(chunk).columns)

    endpoints = edges.select("node", "root")
    return endpoints.mapInArrow(merge_partition, endpoints.schema)


def build_spanning_stars(src: pa.Array, dst: pa.Array) -> pa.RecordBatch:
    """Build a spanning forest linking each ``node`` to its component's smallest node, ``root``."""
    nodes = pc.unique(pa.concat_arrays([src, dst])).sort()
    left, right = (pc.index_in(endpoints, nodes).to_numpy() for endpoints in (src, dst))
    parent = np.arange(len(nodes))
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(parent[non_roots])}
    )
