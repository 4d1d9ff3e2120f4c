"""Query-aware LSH collision counting within one block of vectors (Huang et al., VLDB 2015).

Vectors are lifted onto a sphere, where a larger inner product means a smaller distance. Each random
projection stores them in a sorted array, split into equal-sized ranges. A query defines a window
around its own position in every array; a vector's collision count is the number of windows that
contain it. When the radius grows, only newly covered ranges are counted ("virtual rehashing").

A prefix bitmap records the vectors preceding each range, so any span of ranges is the difference of
two bitmaps. Bit-sliced counters accumulate these differences 64 vectors at a time.
"""

import math
from collections.abc import Iterable
from statistics import NormalDist

import numpy as np

# Half-width of a query window, as a multiple of the search radius.
WINDOW_RADIUS_FACTOR = 1.4
NUM_RANGES = 128


def collision_threshold(n_projections: int, miss_rate: float) -> int:
    """Return the collision count that a vector exactly at the search radius should reach.

    Such a vector falls below the threshold with a probability of about ``miss_rate``.
    """
    collision_prob = 2 * NormalDist().cdf(WINDOW_RADIUS_FACTOR) - 1
    stddev = math.sqrt(n_projections * collision_prob * (1 - collision_prob))
    threshold = math.floor(
        NormalDist(n_projections * collision_prob, stddev).inv_cdf(miss_rate)
    )
    return min(max(threshold, 0), n_projections)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute each vector's L2 norm, scaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


class CollisionIndex:
    """Index of sorted random projections. ``before`` holds a prefix bitmap per array and range."""

    def __init__(self, vectors: np.ndarray, n_projections: int, seed: int):
        self.size = len(vectors)
        self.scale = l2_norms(vectors).max()
        scaled = vectors / self.scale
        extra_coord = np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(0))
        lifted = np.column_stack([scaled, extra_coord])
        self._directions = np.random.default_rng(seed).normal(
            size=(n_projections, lifted.shape[1])
        )

        range_size = math.ceil(self.size / NUM_RANGES)
        starts = np.arange(0, self.size, range_size)
        ends = np.minimum(starts + range_size, self.size) - 1
        next_range_ids = np.arange(self.size) // range_size + 1
        self._bounds = np.empty((n_projections, 2, len(starts)))
        self.before = np.zeros(
            (n_projections, len(starts) + 1, math.ceil(self.size / 64)), "<u8"
        )
        for values, bounds, bitmaps in zip(
            self._directions @ lifted.T, self._bounds, self.before
        ):
            order = values.argsort()
            bounds[:] = values[order[starts]], values[order[ends]]
            word_indices = next_range_ids * bitmaps.shape[1] + (order >> 6)
            np.add.at(
                bitmaps.reshape(-1), word_indices, 1 << (order & 63).astype(np.uint64)
            )
            bitmaps.cumsum(axis=0, out=bitmaps)

    def radius(self, score: float) -> float:
        """Convert an inner product to the distance between a unit query and a lifted vector."""
        return math.sqrt(2 - 2 * min(1.0, max(-1.0, score / self.scale)))

    def reached(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the start and stop range indices of each unit query's window, per projection."""
        centres = self._directions[:, :-1] @ queries.T
        half_widths = WINDOW_RADIUS_FACTOR * radii
        windows = [
            (
                highs.searchsorted(centre - half_widths),
                lows.searchsorted(centre + half_widths, "right"),
            )
            for (lows, highs), centre in zip(self._bounds, centres)
        ]
        return np.array(windows)


class QueryWindows:
    """Tracks the search windows and collision counts for a batch of unit-length queries."""

    def __init__(self, index: CollisionIndex, queries: np.ndarray, threshold: int):
        n_projections, _, n_words = index.before.shape
        self._index, self._queries = index, queries
        self._edges = np.zeros((n_projections, 2, len(queries)), np.intp)
        self._reported = np.zeros((len(queries), n_words), "<u8")
        # Offset the counters so that the top bit is set when a count reaches the threshold.
        top_bit = n_projections.bit_length()
        offset = (1 << top_bit) - threshold
        self._digits = np.zeros((top_bit + 1, len(queries), n_words), "<u8")
        self._digits[[bit for bit in range(top_bit + 1) if offset >> bit & 1]] = (
            ~np.uint64(0)
        )

    def widen(self, query_ids: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Widen the given queries' windows; return a mask of vectors newly reaching the threshold.

        A query's radius must never decrease. Each vector is reported at most once per query.
        """
        old = self._edges[:, :, query_ids]
        new = self._index.reached(self._queries[query_ids], radii)
        edges = np.concatenate([old, new], axis=1) if old.any() else new
        covered_bitmaps = map(_bitmaps_between_edges, self._index.before, edges)
        bit_slices = _add_to_bit_sliced_counters(
            list(self._digits[:, query_ids]), covered_bitmaps
        )
        new_candidates = bit_slices[-1] ^ self._reported[query_ids]
        self._edges[:, :, query_ids], self._digits[:, query_ids] = new, bit_slices
        self._reported[query_ids] = bit_slices[-1]
        mask = np.unpackbits(
            new_candidates.view(np.uint8), 1, self._index.size, bitorder="little"
        )
        return mask.view(bool)


def _bitmaps_between_edges(before: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return per-query bitmaps of the vectors in a window, or between two nested windows."""
    bitmaps = before.take(edges[0], axis=0)
    for edge in edges[1:]:
        bitmaps ^= before.take(edge, axis=0)
    return bitmaps


def _add_to_bit_sliced_counters(
    bit_slices: list[np.ndarray], bitmaps: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Add bitmaps to counters stored as one bitmap per bit position.

    Carries are buffered and added in pairs (carry-save addition), so each slice is updated half as
    often as the one below it.
    """
    pending_carries = {}
    for carry in bitmaps:
        bit = 0
        while bit in pending_carries:
            bit_slices[bit], carry = _full_adder(
                bit_slices[bit], pending_carries.pop(bit), carry
            )
            bit += 1
        pending_carries[bit] = carry
    carry = 0
    for bit, bit_slice in enumerate(bit_slices):
        bit_slices[bit], carry = _full_adder(
            bit_slice, pending_carries.get(bit, 0), carry
        )
    return bit_slices


def _full_adder(
    a: np.ndarray, b: np.ndarray | int, carry_in: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    partial_sum = a ^ b
    return partial_sum ^ carry_in, a & b | partial_sum & carry_in
