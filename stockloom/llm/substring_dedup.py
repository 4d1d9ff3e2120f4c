"""Exact substring deduplication: remove every long byte sequence that repeats in the corpus.

Building a Burrows-Wheeler transform (BWT) column by column costs the size of a collection times
its longest string, so texts are first split into short strings in many independent collections:

1. Each sliding window of ``min_bytes`` bytes selects a *core*, a long content-defined substring, so
   identical windows select the same core. Adjacent windows that share a core form a *piece*.
2. A core that occurs once cannot be part of a repeat. The remaining pieces are partitioned by core,
   with the core encoded as one symbol and identical pieces capped at two copies. Skewed cores are
   extended, which splits their groups, until all groups are small.
3. Each task builds the BWT of its pieces and finds repeated windows from their common prefixes.
   Symbols are eight bytes, aligned to the core, so at the boundary of a repeat a few windows match
   on every full symbol but not on a partial one. Those are then compared byte by byte.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    length,
    make_valid_utf8,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stockloom.llm.batches import map_rows, map_values, to_utf8, rebatch_by_key
from stockloom.llm.collection_bwt import longest_matches
from stockloom.llm.corpus import (
    document_key,
    restore_input_columns,
    join_document_results,
    save,
    stash_input_columns,
)
from stockloom.operators.skew import salted_join_by_counts, lookup_join
from stockloom.runtime import parallelism, scratch_folder

# A higher limit produces fewer pieces but longer strings.
MAX_WINDOWS_PER_PIECE = 100
STRINGS_PER_COLLECTION = 1024
# Number of collections that share each round's file, which grows to about 10 MB.
COLLECTIONS_IN_STEP = 32

# Pads both sides of a piece. This byte never occurs in UTF-8.
_PADDING = b"\xff"
_SYMBOL_BYTES = 8
_ANCHOR_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_WINDOW_BATCH_SIZE = 1 << 16

_PIECE_SCHEMA = "doc_id long, content long, first int, windows int, core long, left binary, right binary"
_REMOVAL_SCHEMA = "spans array<struct<start long, stop long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, *, min_bytes: int = 400, max_group: int = 1024
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` bytes that occurs elsewhere.

    All occurrences are removed, including the first. They may overlap or be in the same text, but
    never span two texts. ``max_group`` limits the number of distinct pieces that must be
    co-located in one task, and does not affect the result.

    Adds or replaces the columns ``n_bytes`` (UTF-8 length), ``n_removed``, ``removed_spans``
    (``start`` and ``stop`` of the merged ranges) and ``kept_bytes``. The new ``text`` is
    ``kept_bytes`` decoded, with U+FFFD where a character was split.

    Each row is a separate document regardless of its id, so duplicate rows count as repeats of each
    other. Texts shorter than ``min_bytes`` are unchanged; a null text stays null and has no bytes.
    Very long texts are searched in full, in batches of windows. Empty input returns no rows.
    """
    if min(min_bytes, max_group) < 1:
        raise ValueError("min_bytes and max_group must be at least 1")
    splitter = _PieceSplitter(
        min_bytes, min(MAX_WINDOWS_PER_PIECE, (min_bytes + 3) // 4)
    )
    texts = docs.select(document_key().alias("doc"), to_utf8("text").alias("data"))
    pieces = _split_skewed_groups(
        _find_candidate_pieces(texts, splitter), splitter.stride, max_group
    )
    repeats = _repeats(
        pieces.withColumn("flanks", xxhash64("left", "right")), min_bytes
    )

    joined = join_document_results(
        stash_input_columns(docs, doc=document_key(), text=col("text")), repeats
    )
    # Only texts with spans to remove need to be sent to Python.
    affected_text = when(isnotnull("starts"), to_utf8("text"))
    removal = map_values(
        _remove_spans, _REMOVAL_SCHEMA, affected_text, col("starts"), col("stops")
    )
    joined = joined.withColumn("cut", removal)
    kept_bytes = coalesce("cut.kept", to_utf8("text"))
    size = length(to_utf8("text")).cast("long")
    return restore_input_columns(
        joined,
        docs,
        text=coalesce(make_valid_utf8(col("cut.kept").cast("string")), "text"),
        n_bytes=size,
        n_removed=size - length(kept_bytes),
        removed_spans=coalesce("cut.spans", array()),
        kept_bytes=kept_bytes,
    )


@dataclass(frozen=True)
class _PieceSplitter:
    """Splits texts into pieces of at most ``stride`` windows of ``window`` bytes.

    A window's anchor is its minimizer, the byte n-gram with the smallest hash. Its core starts a
    whole number of strides before the anchor, as far left as the window allows, and is
    ``stride - 1`` bytes shorter than the window.
    """

    window: int
    stride: int

    @property
    def core_bytes(self) -> int:
        return self.window - self.stride + 1

    def cores(self, data: bytes) -> np.ndarray:
        """Return the hash of each piece's core."""
        size = self.core_bytes
        cores = (
            data[core_start : core_start + size]
            for _, _, core_start in self._spans(data)
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, cores), np.uint64).view(
            np.int64
        )

    def pieces(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each candidate piece's location, window count, core hash and flanking bytes."""
        for doc_id, content, data, candidates in rows:
            cores = dict(candidates)
            for index, (start, num_windows, core_start) in enumerate(self._spans(data)):
                if index in cores:
                    right = data[
                        core_start
                        + self.core_bytes : start
                        + num_windows
                        - 1
                        + self.window
                    ]
                    yield doc_id, content, start, num_windows, cores[index], data[
                        start:core_start
                    ], right

    def _spans(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield each piece's start offset, window count and core offset."""
        for base in range(0, len(data) - self.window + 1, _WINDOW_BATCH_SIZE):
            anchors = self._anchors(
                data[base : base + _WINDOW_BATCH_SIZE + self.window - 1]
            )
            relative_offsets = anchors - np.arange(len(anchors), dtype=np.int32)
            core_starts = anchors - relative_offsets // self.stride * self.stride
            stops = np.append(
                np.flatnonzero(core_starts[1:] != core_starts[:-1]) + 1,
                len(core_starts),
            )
            start = 0
            for stop, core_start in zip(
                stops.tolist(), core_starts[stops - 1].tolist()
            ):
                yield base + start, stop - start, base + core_start
                start = stop

    def _anchors(self, data: bytes) -> np.ndarray:
        """Return each window's anchor offset, using a sliding minimum computed by doubling."""
        size = min(_ANCHOR_BYTES, self.window)
        num_ngrams = len(data) - size + 1
        ngrams = np.ndarray(num_ngrams, "<u8", data + bytes(8), strides=1) << np.uint64(
            64 - 8 * size
        )
        minima = (ngrams * _HASH_MULTIPLIER & ~_LOW_32_MASK) | np.arange(
            num_ngrams, dtype=np.uint64
        )
        width, target_width = 1, self.window - size + 1
        while step := min(width, target_width - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return minima.astype(np.uint32).view(np.int32)


def _find_candidate_pieces(texts: DataFrame, splitter: _PieceSplitter) -> DataFrame:
    """Return every piece whose core occurs more than once in the corpus."""
    core_hashes = map_values(splitter.cores, "array<long>", col("data"))
    cores = save(texts.select("doc", core_hashes.alias("cores")))
    cores = cores.select("doc", posexplode("cores").alias("number", "core"))
    duplicate_cores = save(cores.groupBy("core").count().filter("count > 1"))
    candidates = save(
        salted_join_by_counts(
            cores, duplicate_cores, ["core"], "doc, number", "count", "semi"
        )
        .groupBy("doc")
        .agg(map_from_entries(collect_set(struct("number", "core"))).alias("wanted"))
    )
    joined = join_document_results(texts, candidates, "inner").select(
        "doc.*", "data", "wanted"
    )
    return save(map_rows(joined, splitter.pieces, _PIECE_SCHEMA))


def _split_skewed_groups(pieces: DataFrame, stride: int, max_group: int) -> DataFrame:
    """Split skewed groups until no core has more than ``max_group`` distinct pieces.

    This always terminates: at stride 1, a core is a whole window and has one distinct piece.
    """
    completed = []
    while stride > 1:
        cardinality = count_distinct(xxhash64("left", "right")).alias("variety")
        skewed_cores = save(
            pieces.groupBy("core").agg(cardinality).filter(col("variety") > max_group)
        )
        if skewed_cores.isEmpty():
            break
        joined = lookup_join(
            pieces, skewed_cores, ["core"], "doc_id, content, first", "left"
        )
        completed.append(joined.filter("variety IS NULL").select(*pieces.columns))
        new_stride = (stride + 3) // 4
        pieces = save(
            _resplit_pieces(joined.filter("variety IS NOT NULL"), stride, new_stride)
        )
        stride = new_stride
    return reduce(DataFrame.union, completed, pieces)


def _resplit_pieces(pieces: DataFrame, stride: int, new_stride: int) -> DataFrame:
    """Split pieces at a smaller stride, extending each core by ``stride - new_stride`` bytes."""
    core_growth = stride - new_stride
    # A window is identified by its prefix length, the number of its bytes before the core.
    max_prefix = "length(left)"
    min_prefix = "length(left) - windows + 1"
    return (
        pieces.selectExpr(
            "*",
            f"explode(sequence(({min_prefix}) div {new_stride}, {max_prefix} div {new_stride})) AS part",
        )
        .selectExpr(
            "*",
            f"int(least({max_prefix}, (part + 1) * {new_stride} - 1)) AS most",
            f"int(greatest({min_prefix}, part * {new_stride})) AS fewest",
            f"int(least(part * {new_stride}, {core_growth})) AS moved",
        )
        .selectExpr(
            "doc_id",
            "content",
            f"first + {max_prefix} - most AS first",
            "most - fewest + 1 AS windows",
            f"xxhash64(core, moved, substr(left, {max_prefix} - moved + 1, moved), "
            f"substr(right, 1, {core_growth} - moved)) AS core",
            f"substr(left, {max_prefix} - most + 1, most - moved) AS left",
            f"substr(right, {core_growth} - moved + 1, {new_stride - 1} + moved - fewest) AS right",
        )
    )


def _repeats(pieces: DataFrame, window_bytes: int) -> DataFrame:
    """Return ``starts`` and ``stops`` of the sorted repeated byte ranges per affected ``doc``."""
    spark = pieces.sparkSession
    find_repeats = partial(_find_repeated_windows, scratch_folder(spark).uri)
    runs = save(
        pieces.groupBy("core", "flanks", "windows", "left", "right")
        .agg(count("*").alias("copies"))
        .repartition(parallelism(spark), "core")
        .sortWithinPartitions("core")
        .mapInArrow(
            find_repeats, "core long, flanks long, copies long, begins long, ends long"
        )
    )
    joined = salted_join_by_counts(
        pieces, runs, ["core", "flanks"], "doc_id, content, first", "copies"
    )
    ranges = joined.selectExpr(
        "(doc_id, content) AS doc",
        f"(first + begins AS start, first + ends + {window_bytes - 1} AS stop) AS range",
    )
    return save(
        ranges.groupBy("doc")
        .agg(sort_array(collect_set("range")).alias("ranges"))
        .selectExpr("doc", "ranges.start AS starts", "ranges.stop AS stops")
    )


def _find_repeated_windows(
    work_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of repeated windows for each distinct piece."""
    collections = rebatch_by_key(batches, "core", STRINGS_PER_COLLECTION)
    for collection_group in batched(collections, COLLECTIONS_IN_STEP):
        aligned = list(map(_AlignedPieces, collection_group))
        all_matches = longest_matches(
            [pieces.strings() for pieces in aligned], work_uri
        )
        for pieces, matches in zip(aligned, all_matches, strict=True):
            yield pieces.repeated_runs(matches)


class _AlignedPieces:
    """Pieces as a byte matrix, each row padded to ``side`` symbols on either side of the core."""

    def __init__(self, pieces: pa.RecordBatch):
        self.pieces = pieces
        self.groups = np.unique(pieces["core"].to_numpy(), return_inverse=True)[1]
        self.copies = pieces["copies"].to_numpy()
        self.sizes = [
            pc.binary_length(pieces[side]).to_numpy() for side in ("left", "right")
        ]
        self.side = int(np.max(self.sizes)) // _SYMBOL_BYTES + 1
        width = self.side * _SYMBOL_BYTES
        flanks = zip(pieces["left"].to_pylist(), pieces["right"].to_pylist())
        rows = [
            left.rjust(width, _PADDING) + right.ljust(width, _PADDING)
            for left, right in flanks
        ]
        self.data = np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1)

    def strings(self) -> np.ndarray:
        """Encode each piece as a row of symbols, appending a second row for duplicated pieces."""
        alphabet, symbols = np.unique(self.data.view(np.uint64), return_inverse=True)
        strings = np.insert(symbols, self.side, len(alphabet) + self.groups, axis=1)
        return np.concatenate([strings, strings[self.copies > 1]])

    def repeated_runs(self, matches: np.ndarray) -> pa.RecordBatch:
        """Return the runs of repeated windows, given the longest match length at each symbol."""
        num_windows = self.pieces["windows"].to_numpy()[:, None]
        window_idx, (left, right) = (
            np.arange(num_windows.max(), dtype=np.int32),
            self.sizes,
        )
        # Number of bytes in each window before and after the core.
        prefix_lens = np.where(window_idx < num_windows, left[:, None] - window_idx, 0)
        suffix_lens = np.where(
            window_idx < num_windows, right[:, None] - num_windows + 1 + window_idx, 0
        )

        def get_match_mask(rounding: int) -> np.ndarray:
            before = (prefix_lens + rounding) // _SYMBOL_BYTES
            after = (suffix_lens + rounding) // _SYMBOL_BYTES
            match_lens = np.take_along_axis(
                matches[: len(num_windows)], self.side - before, axis=1
            )
            return (window_idx < num_windows) & (match_lens > before + after)

        is_repeated = get_match_mask(_SYMBOL_BYTES - 1)
        is_candidate = get_match_mask(0)
        # Windows can be equal only if they have the same core at the same offset.
        alignment_keys = self.groups[:, None] * self.data.shape[1] + prefix_lens
        at_edge = is_candidate & np.isin(
            alignment_keys, alignment_keys[is_candidate & ~is_repeated]
        )
        is_repeated[at_edge] = self._have_equals(
            at_edge.nonzero()[0], prefix_lens[at_edge], suffix_lens[at_edge]
        )

        piece_idx, run_bounds = np.diff(
            is_repeated, prepend=False, append=False
        ).nonzero()
        columns = {
            name: self.pieces[name].take(piece_idx[::2])
            for name in ("core", "flanks", "copies")
        }
        return pa.record_batch(
            columns | {"begins": run_bounds[::2], "ends": run_bounds[1::2]}
        )

    def _have_equals(
        self, piece_idx: np.ndarray, prefix_lens: np.ndarray, suffix_lens: np.ndarray
    ) -> np.ndarray:
        """Flag the windows whose piece is duplicated or whose bytes match another given window."""
        data = self.data.tobytes()
        width = self.data.shape[1]
        offsets = piece_idx * width + width // 2
        spans = np.column_stack(
            [
                self.groups[piece_idx],
                prefix_lens,
                offsets - prefix_lens,
                offsets + suffix_lens,
            ]
        ).tolist()
        window_keys = [
            (group, prefix_len, data[start:stop])
            for group, prefix_len, start, stop in spans
        ]
        counts = Counter(window_keys)
        return (self.copies[piece_idx] > 1) | np.array(
            [counts[key] > 1 for key in window_keys], bool
        )


def _remove_spans(
    data: bytes | None, starts: list[int], stops: list[int]
) -> tuple | None:
    """Merge sorted ranges that overlap or touch, and return the spans and the remaining bytes."""
    if data is None:
        return None
    spans, kept_chunks, cursor = [], [], 0
    for start, stop in zip(starts, stops):
        if spans and start <= cursor:
            start = spans.pop()[0]
        else:
            kept_chunks.append(data[cursor:start])
        cursor = max(cursor, stop)
        spans.append((start, cursor))
    return spans, b"".join([*kept_chunks, data[cursor:]])
