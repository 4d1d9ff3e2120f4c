"""Burrows-Wheeler transform (BWT) and longest common prefix (LCP) arrays of string collections.

Columns are processed from right to left. Each round inserts the suffixes that start in its column,
consuming one symbol per string (Bauer, Cox, Rosone and Sciortino, WABI 2012). Strings are
left-aligned, so short strings only take part in the last few rounds.

The BWT and LCP arrays are spilled to a file between rounds: each round reads one file sequentially
and writes the next sequentially. Collections are processed in lockstep and share these files,
because opening a file on shared storage is slow. Only one collection's arrays are in memory at a
time.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyarrow.fs import FileSystem

_SYMBOL_DTYPE = np.dtype(np.uint32)
# Sentinel that precedes a string's first symbol. It must not occur in any string.
START_SYMBOL = 0xFFFFFFFF
# LCP values are capped so that each fits in one byte.
MAX_LCP = 255
_ROW_BITS = 31

# Strings are bytes, or arrays of wider symbols.
Collection = Sequence[bytes] | Sequence[np.ndarray]
# For each suffix in sorted order: its preceding symbol, and its LCP with the previous suffix.
Transform = tuple[np.ndarray, np.ndarray]


def longest_matches(
    collections: Sequence[Collection], work_uri: str
) -> Iterator[np.ndarray]:
    """Yield a matrix of match lengths for each collection.

    Entry ``[s, i]`` is the length of the longest prefix of ``strings[s][i:]`` that occurs at least
    twice in the collection, capped at ``MAX_LCP``.
    """
    for strings, (bwt, lcp) in zip(
        collections, build_transforms(collections, work_uri), strict=True
    ):
        yield _compute_match_lengths(strings, bwt, lcp)


def build_transforms(
    collections: Sequence[Collection], work_uri: str
) -> Iterator[Transform]:
    """Build the BWT and LCP arrays of each collection.

    Empty suffixes come first, in string order. The LCP array has an extra trailing 0. ``work_uri``
    is the directory for spill files, which are all deleted once the result is fully consumed.
    """
    builders = list(map(_BwtBuilder, collections))
    store = _RoundFileStore(work_uri)
    transforms = store.hand_on(builder.begin() for builder in builders)
    for column in reversed(
        range(max((builder.width for builder in builders), default=0))
    ):
        pairs = zip(builders, transforms, strict=True)
        transforms = store.hand_on(
            builder.extend(*arrays, column) for builder, arrays in pairs
        )
    return transforms


class _BwtBuilder:
    """Holds a collection's symbols by column and the rows of the last inserted suffixes."""

    def __init__(self, strings: Collection):
        self._lengths = np.array([len(string) for string in strings])
        self.width = int(self._lengths.max())
        padded = np.full((len(strings), self.width + 1), START_SYMBOL, _SYMBOL_DTYPE)
        symbol_mask = np.arange(self.width) < self._lengths[:, None]
        padded[:, 1:][symbol_mask] = np.concatenate(list(map(memoryview, strings)))
        # Entry [c, s] is the symbol preceding column c of string s.
        self._before = padded.T.copy()
        self._owners = self._rows = np.empty(0, np.intp)

    def begin(self) -> Transform:
        """Return the initial arrays, which contain only the empty suffixes.

        A string's entry is ``START_SYMBOL``, which sorts last, until its last column is reached.
        """
        n_strings = len(self._lengths)
        return np.full(n_strings, START_SYMBOL, _SYMBOL_DTYPE), np.zeros(
            n_strings + 1, np.uint8
        )

    def extend(self, bwt: np.ndarray, lcp: np.ndarray, column: int) -> Transform:
        """Insert the suffixes that start in ``column``, if there are any."""
        if column >= self.width:
            return bwt, lcp
        new_ids = np.flatnonzero(self._lengths == column + 1)
        bwt = bwt.copy()
        bwt[new_ids] = self._before[column + 1][new_ids]
        string_ids, rows = (
            np.concatenate([new_ids, arr]) for arr in (self._owners, self._rows)
        )
        order = bwt[rows].argsort(kind="stable")
        self._owners = string_ids[order]
        symbols = self._before[column][self._owners]
        bwt, lcp, self._rows = _extend_suffixes(
            bwt, lcp, rows[order], symbols, len(self._lengths)
        )
        return bwt, lcp


def _compute_match_lengths(
    strings: Collection, bwt: np.ndarray, lcp: np.ndarray
) -> np.ndarray:
    """Compute each suffix's longest match, finding its row by backward LF-mapping traversal."""
    max_lcp_by_row = np.maximum(lcp[:-1], lcp[1:])
    lf_map = np.empty(len(bwt), np.intp)
    lf_map[bwt.argsort(kind="stable")] = len(strings) + np.arange(len(bwt))

    offsets = np.array([len(string) for string in strings])
    match_lengths = np.zeros((len(strings), offsets.max()), np.uint8)
    string_ids = rows = np.arange(len(strings))
    while (active := offsets > 0).any():
        string_ids = string_ids[active]
        rows = lf_map[rows[active]]
        offsets = offsets[active] - 1
        match_lengths[string_ids, offsets] = max_lcp_by_row[rows]
    return match_lengths


def _extend_suffixes(
    bwt: np.ndarray,
    lcp: np.ndarray,
    rows: np.ndarray,
    symbols: np.ndarray,
    n_strings: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes at ``rows`` by one symbol; return the new arrays and the inserted rows.

    Suffixes with the same first symbol sort by their remainders. A new suffix is therefore inserted
    at the stable rank of its symbol in the BWT, between the suffixes for that symbol's previous and
    next occurrences.
    """
    # Sorting symbol and row packed into one integer is several times faster than a stable argsort.
    sort_keys = bwt.astype(np.int64) << _ROW_BITS | np.arange(len(bwt))
    active_keys = sort_keys[rows]
    sort_keys.sort()
    ranks = sort_keys.searchsorted(active_keys)
    prev_rows, next_rows = sort_keys.take([ranks - 1, ranks + 1], mode="wrap") & (
        (1 << _ROW_BITS) - 1
    )
    new_rows = n_strings + ranks

    old_mask = np.ones(len(lcp) + len(rows), bool)
    old_mask[new_rows] = False
    new_bwt = np.empty(len(old_mask) - 1, _SYMBOL_DTYPE)
    new_lcp = np.empty(len(old_mask), np.uint8)
    new_bwt[old_mask[:-1]], new_lcp[old_mask] = bwt, lcp
    new_bwt[new_rows] = symbols
    new_lcp[new_rows + 1] = _compute_extended_lcp(bwt, lcp, rows, next_rows)
    new_lcp[new_rows] = _compute_extended_lcp(bwt, lcp, prev_rows, rows)
    return new_bwt, new_lcp, new_rows


def _compute_extended_lcp(
    bwt: np.ndarray, lcp: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the LCP of the suffixes at ``low`` and ``high`` after prepending their BWT symbols."""
    matching = np.flatnonzero((low < high) & (bwt[low] == bwt[high]))
    # reduceat also visits the gaps between ranges; descending order makes those gaps empty.
    matching = matching[low[matching].argsort()[::-1]]
    ranges = np.column_stack([low[matching], high[matching]]).ravel() + 1
    lengths = np.zeros(len(low), np.uint8)
    lengths[matching] = (
        np.minimum(np.minimum.reduceat(lcp, ranges)[::2], MAX_LCP - 1) + 1
    )
    return lengths


class _RoundFileStore:
    """Spills transforms to files between rounds. A retried task writes its own new files."""

    def __init__(self, work_uri: str):
        self._file_system, self._folder = FileSystem.from_uri(work_uri)

    def hand_on(self, transforms: Iterable[Transform]) -> Iterator[Transform]:
        """Eagerly write the transforms to a new file and return a lazy iterator over them."""
        path = f"{self._folder}/{uuid.uuid4().hex}.bwt"
        sizes = []
        with self._file_system.open_output_stream(path) as stream:
            for bwt, lcp in transforms:
                stream.write(bwt)
                stream.write(lcp)
                sizes.append(len(bwt))
        return self._read(path, sizes)

    def _read(self, path: str, sizes: list[int]) -> Iterator[Transform]:
        with self._file_system.open_input_stream(path) as stream:
            for size in sizes:
                bwt = np.frombuffer(
                    stream.read(size * _SYMBOL_DTYPE.itemsize), _SYMBOL_DTYPE
                )
                yield bwt, np.frombuffer(stream.read(size + 1), np.uint8)
        self._file_system.delete_file(path)
