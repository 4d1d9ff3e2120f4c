"""Link 64-bit fingerprints within a Hamming distance using the generalised pigeonhole principle.

The bits are split into partitions, each with a threshold of at least -1, such that
``sum(threshold + 1) == max_distance + 1``. Any two fingerprints within the distance are then within
the threshold in at least one partition (Qin et al., ICDE 2018). Every such allocation finds all
links, so thresholds are chosen per fingerprint to avoid partitions where it has many candidates.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count_if, expr

from stockloom.llm.batches import rebatch_by_key
from stockloom.llm.corpus import save
from stockloom.operators.components import build_spanning_stars
from stockloom.operators.skew import lookup_join
from stockloom.runtime import parallelism

FINGERPRINT_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 100
# Width of the key slices whose exact histograms are used to estimate candidate counts.
_SLICE_BITS = 11
_SLICE_VALUES = 1 << _SLICE_BITS
_CHUNK_SIZE = 1 << 19


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bits and the distribution of their values in the corpus.

    ``nearby[s, d, v]`` is the fraction of fingerprints whose slice ``s`` is at Hamming distance
    ``d`` from ``v``.
    """

    bits: tuple[int, ...]
    nearby: np.ndarray

    def costs(self, keys: np.ndarray, count: int) -> np.ndarray:
        """Estimate each key's candidate and probe cost at every threshold, starting from -1."""
        n_distances = self.nearby.shape[1]
        distance_pmf = np.eye(n_distances, 1)
        for neighbour_fractions, values in zip(
            self.nearby, _slice_keys(keys, self.bits)
        ):
            slice_pmf = neighbour_fractions[:, values]
            distance_pmf = np.stack(
                [
                    (distance_pmf[: d + 1] * slice_pmf[d::-1]).sum(axis=0)
                    for d in range(n_distances)
                ]
            )
        probe_counts = np.array(
            [
                [_hamming_ball_size(len(self.bits), threshold)]
                for threshold in range(n_distances)
            ],
            float,
        )
        return np.vstack(
            [
                np.zeros(len(keys)),
                count * distance_pmf.cumsum(axis=0) + PROBE_COST * probe_counts,
            ]
        )


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return edges (``node``, ``root``) that connect fingerprints within ``max_distance``.

    The edges form the same connected components as the full set of matching pairs.

    ``fingerprints`` must be materialised, with distinct longs in ``fingerprint``. The number of bit
    ``partitions`` (at least 2) is derived from the row count by default. A key with more than
    ``tile_rows`` fingerprints or probes is split into tiles and verified across multiple tasks.
    Neither setting affects the result.
    """
    count = fingerprints.count()
    partitions = partitions or _choose_partition_count(count, max_distance)
    bit_groups = group_correlated_bits(fingerprints, count, partitions)
    layout = _with_neighbour_counts(fingerprints, count, bit_groups, max_distance)
    repartitioned = fingerprints.repartition(
        parallelism(fingerprints.sparkSession), "fingerprint"
    )
    entries = repartitioned.mapInArrow(
        partial(_generate_index_and_probe_entries, layout, count),
        "cell long, probe boolean, fingerprint long",
    )
    return (
        _assign_tiles(entries, tile_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "probe")
        .mapInArrow(partial(_verify_candidates, max_distance), "node long, root long")
    )


def group_correlated_bits(
    fingerprints: DataFrame, count: int, partitions: int
) -> list[tuple[int, ...]]:
    """Split the bits into evenly sized groups, greedily adding the most correlated bit to each.

    This concentrates skew in a few partitions, which threshold allocation can then avoid.
    """

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
        return (bits.T @ bits).ravel()

    joint_probs = _sum_counters(
        fingerprints, count_cooccurrences, FINGERPRINT_BITS * FINGERPRINT_BITS
    ).reshape(FINGERPRINT_BITS, FINGERPRINT_BITS) / max(count, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal().clip(1e-12))
    abs_correlation = np.abs(covariance / np.outer(stddev, stddev))

    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in _split_evenly(FINGERPRINT_BITS, partitions):
        group: list[int] = []
        while len(group) < width:
            group.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    ``costs[p][u, f]`` is the cost for fingerprint ``f`` of allocating ``u`` units (a threshold of
    ``u - 1``) to partition ``p``. The budget equals the maximum ``u`` and must be fully allocated.
    """
    budget = len(costs[0]) - 1
    fingerprint_indices = np.arange(costs[0].shape[1])
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_costs[total::-1] for total in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])

    remaining = np.full(len(fingerprint_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, fingerprint_indices])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)]) - 1


def _choose_partition_count(count: int, max_distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    Wider partitions need more probes but produce fewer candidates, so they suit larger corpora.
    """

    def estimate_cost(partitions: int) -> float:
        allocations = zip(
            _split_evenly(FINGERPRINT_BITS, partitions),
            _split_evenly(max_distance + 1, partitions),
        )
        return sum(
            _hamming_ball_size(width, units - 1) * (PROBE_COST + count / 2**width)
            for width, units in allocations
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _with_neighbour_counts(
    fingerprints: DataFrame,
    count: int,
    bit_groups: list[tuple[int, ...]],
    max_distance: int,
) -> list[BitPartition]:
    """Build bit partitions, deriving neighbour frequencies by distance from slice histograms."""

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        key_slices = [
            key_slice
            for bits in bit_groups
            for key_slice in _slice_keys(_extract_keys(values, bits), bits)
        ]
        return np.concatenate(
            [
                np.bincount(key_slice, minlength=_SLICE_VALUES)
                for key_slice in key_slices
            ]
        )

    slices_per_group = [math.ceil(len(bits) / _SLICE_BITS) for bits in bit_groups]
    counts = _sum_counters(
        fingerprints, compute_histograms, sum(slices_per_group) * _SLICE_VALUES
    )
    neighbour_fractions = np.zeros(
        (sum(slices_per_group), max_distance + 1, _SLICE_VALUES)
    )
    neighbour_fractions[:, 0] = counts.reshape(-1, _SLICE_VALUES) / max(count, 1)
    for bit in range(_SLICE_BITS):
        neighbour_fractions[:, 1:] += neighbour_fractions[
            :, :-1, np.arange(_SLICE_VALUES) ^ (1 << bit)
        ]
    return list(
        map(
            BitPartition,
            bit_groups,
            np.split(neighbour_fractions, np.cumsum(slices_per_group)[:-1]),
        )
    )


def _sum_counters(fingerprints: DataFrame, count_fn: Callable, size: int) -> np.ndarray:
    """Sum the ``size`` counters returned by ``count_fn`` over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            np.zeros(size),
        )
        counter_ids = np.flatnonzero(total)
        yield pa.record_batch({"counter": counter_ids, "value": total[counter_ids]})

    partial_sums = fingerprints.mapInArrow(sum_partition, "counter long, value double")
    counter_ids, values = partial_sums.groupBy("counter").sum("value").toArrow().columns
    return np.bincount(counter_ids.to_numpy(), values.to_numpy(), size)


def _generate_index_and_probe_entries(
    layout: list[BitPartition], count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit index entries for each fingerprint's keys, and probes for keys within its thresholds."""

    def build_batch(
        cells: np.ndarray, is_probe: bool, values: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "cell": cells,
                "probe": np.full(len(cells), is_probe),
                "fingerprint": values,
            }
        )

    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        keys = [_extract_keys(values, partition.bits) for partition in layout]
        thresholds = allocate_thresholds(
            [
                partition.costs(partition_keys, count)
                for partition, partition_keys in zip(layout, keys)
            ]
        )
        for i, partition in enumerate(layout):
            cells = keys[i] * FINGERPRINT_BITS + i
            yield build_batch(cells, False, values)
            for threshold in np.unique(thresholds[i][thresholds[i] >= 0]):
                flip_masks = _generate_flip_masks(len(partition.bits), threshold)
                row_indices = np.flatnonzero(thresholds[i] == threshold)
                for chunk in np.array_split(
                    row_indices,
                    math.ceil(len(row_indices) * len(flip_masks) / _CHUNK_SIZE),
                ):
                    probe_cells = (
                        cells[chunk, None] ^ flip_masks * FINGERPRINT_BITS
                    ).ravel()
                    yield build_batch(
                        probe_cells, True, values[chunk].repeat(len(flip_masks))
                    )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign entries a ``tile``, pairing every probe shard and index shard in skewed cells."""
    shard_counts = entries.groupBy("cell").agg(
        ceil(count_if(~col("probe")) / tile_rows).alias("down"),
        ceil(count_if("probe") / tile_rows).alias("across"),
    )
    skewed_cells = save(shard_counts.filter("greatest(down, across) > 1"))
    return (
        lookup_join(entries, skewed_cells, ["cell"], "fingerprint", "left")
        .fillna(1, ["down", "across"])
        .filter("least(down, across) > 0")
        .withColumn("own", expr("pmod(xxhash64(fingerprint), if(probe, across, down))"))
        .withColumn("other", expr("explode(sequence(0L, if(probe, down, across) - 1))"))
        .selectExpr(
            "xxhash64(cell, if(probe, other, own), if(probe, own, other)) AS tile",
            "probe",
            "fingerprint",
        )
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe with the indexed fingerprints in its tile and emit only spanning edges."""
    for batch in rebatch_by_key(batches, "tile", 1 << 15):
        tiles = batch["tile"].to_numpy()
        values = batch["fingerprint"].to_numpy()
        is_probe = batch["probe"].to_numpy(zero_copy_only=False)
        probes = values[is_probe]
        indexed_values = values[~is_probe]
        indexed_tiles = tiles[~is_probe]
        starts = indexed_tiles.searchsorted(tiles[is_probe])
        candidate_counts = indexed_tiles.searchsorted(tiles[is_probe], "right") - starts
        boundaries = candidate_counts.cumsum().searchsorted(
            np.arange(_CHUNK_SIZE, candidate_counts.sum(), _CHUNK_SIZE)
        )
        for chunk in np.split(np.arange(len(probes)), boundaries):
            chunk_counts = candidate_counts[chunk]
            queries = probes[chunk].repeat(chunk_counts)
            offsets = starts[chunk] + chunk_counts - chunk_counts.cumsum()
            candidates = indexed_values[
                offsets.repeat(chunk_counts) + np.arange(len(queries))
            ]
            is_match = (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
            )
            is_match &= candidates < queries
            yield build_spanning_stars(
                pa.array(queries[is_match]), pa.array(candidates[is_match])
            )


def _extract_keys(values: np.ndarray, bits: tuple[int, ...]) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _slice_keys(keys: np.ndarray, bits: tuple[int, ...]) -> list[np.ndarray]:
    return [
        keys >> offset & (_SLICE_VALUES - 1)
        for offset in range(0, len(bits), _SLICE_BITS)
    ]


def _generate_flip_masks(width: int, threshold: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``threshold`` bits set."""
    single_bit_masks = [1 << bit for bit in range(width)]
    combinations = (
        itertools.combinations(single_bit_masks, size) for size in range(threshold + 1)
    )
    return np.array(
        [sum(masks) for masks in itertools.chain.from_iterable(combinations)]
    )


def _hamming_ball_size(width: int, threshold: int) -> int:
    return sum(math.comb(width, size) for size in range(threshold + 1))


def _split_evenly(total: int, parts: int) -> list[int]:
    return [(total + part) // parts for part in range(parts)]
