"""SentencePiece encoding and decoding, using a Viterbi search that reuses common word prefixes.

Each task splits its texts into words with boundary markers and segments only the distinct words.
Sorting them is equivalent to a depth-first traversal of their trie, so each word reuses the forward
scores of the prefix it shares with the previous word. No shuffle is required.

A unigram model allows every path and picks the highest-scoring one. A BPE model allows two pieces
to be adjacent only if merging their characters yields exactly those two pieces. This leaves a
single valid path, which matches the result of applying BPE merges to the whole word.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stockloom.llm.corpus import with_struct_fields
from stockloom.llm.piece_model import UNKNOWN_TEXT, PieceModel

# Bytes of text per trie. Larger values deduplicate more words but use more memory.
TRIE_TEXT_BYTES = 8 << 20
# Subtracted from the lowest piece score to score an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10.0
# Few strings of this length are a piece suffix, so most nodes can skip the longer lookups.
_SUFFIX_LENGTH = 4
# Maximum prefix length for which forward scores are reused between words.
_MAX_SHARED_PREFIX = 16

# Trie node: (best score for the prefix, last piece on that path, packed ids of that piece).
_Node = tuple[float, str, bytes]


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if decoding the ids reproduces the text. The ids match the SentencePiece
    library's, except that a literal word boundary marker (U+2581) is byte-encoded to preserve it.

    Null text yields null ids and empty text an empty array; both count as 0 tokens. Each row is
    encoded in full, regardless of its other columns. Existing columns with the output names are
    overwritten. Empty input returns an empty DataFrame.
    """

    @arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(model)
        for texts in batches:
            for chunk in _split_batch(texts):
                yield codec.encode_and_check(chunk)
                pa.default_memory_pool().release_unused()

    return with_struct_fields(docs, encode_udf(make_valid_utf8("text").cast("binary")))


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``token_ids`` into ``text``.

    A null array yields null text. Control ids produce no output; unknown, null or out-of-range ids
    decode to U+2047 surrounded by spaces, and invalid UTF-8 to U+FFFD. An existing ``text`` column
    is overwritten and other columns are preserved. Each row is decoded independently and in full.
    """

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Codec(model).decode, batches)

    return rows.withColumn(
        "text", make_valid_utf8(decode_udf("token_ids").cast("string"))
    )


class Codec:
    """Converts between Arrow arrays of UTF-8 bytes and token ids within a single task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._prefix = b" " if model.marks_first_word else b""
        self._surfaces = pa.array([*model.surfaces, UNKNOWN_TEXT.encode()], pa.binary())
        self._pieces = {
            piece: (model.scores[piece], _pack_ids([idx]))
            for piece, idx in model.ids.items()
        }
        self._longest_ending = {
            piece[-_SUFFIX_LENGTH:]: len(piece) for piece in sorted(model.ids, key=len)
        }
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._may_follow = lru_cache(1 << 18)(self._stay_apart)

        # Split words between characters that no piece spans, e.g. before a marker or a line break.
        self._word_ends = np.ones((256, 256), bool)
        self._word_ends[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(map(str.encode, model.scores)), np.uint8
        )
        self._word_ends[vocab_bytes[:-1], vocab_bytes[1:]] = False

    def encode_and_check(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        token_counts = ids.value_lengths().fill_null(0).cast(pa.int64())
        round_trip_ok = pc.equal(self.decode(ids), texts).fill_null(True)
        field_names = ["token_ids", "n_tokens", "round_trip"]
        return pa.StructArray.from_arrays(
            [ids, token_counts, round_trip_ok], field_names
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words, text_offsets = self._marked_words(texts)
        words = words.dictionary_encode()
        sort_order = pc.sort_indices(words.dictionary)
        distinct_words = (
            words.dictionary.take(sort_order).cast(pa.large_string()).to_numpy(False)
        )
        packed = list(self.segment(distinct_words))
        bounds = np.cumsum([0, *map(len, packed)]) // np.int32().itemsize
        id_lists = pa.ListArray.from_arrays(
            bounds, np.frombuffer(b"".join(packed), np.int32)
        )
        ids_per_word = id_lists.take(pc.sort_indices(sort_order)).take(words.indices)
        offsets = ids_per_word.offsets.take(text_offsets)
        return pa.ListArray.from_arrays(
            offsets, ids_per_word.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        unk_idx = len(self._surfaces) - 1
        flat = ids.flatten().fill_null(unk_idx).to_numpy()
        pieces = self._surfaces.take(
            np.where((flat < 0) | (flat > unk_idx), unk_idx, flat)
        )
        offsets = np.append(0, ids.value_lengths().fill_null(0).to_numpy().cumsum())
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
        )
        without_prefix = pc.binary_replace_slice(texts, 0, len(self._prefix), b"")
        return pc.if_else(pc.starts_with(texts, self._prefix), without_prefix, texts)

    def segment(self, sorted_words: Sequence[str]) -> Iterator[bytes]:
        """Yield each word's packed ids. ``path`` holds the trie nodes from the root to the word."""
        path: list[_Node] = [(0.0, "", b"")]
        for word, prefix_length in zip(
            sorted_words, _common_prefix_lengths(sorted_words)
        ):
            del path[prefix_length + 1 :]
            for depth in range(prefix_length + 1, len(word) + 1):
                path.append(self._best_step(word, depth, path))
            ids, depth = [], len(word)
            while depth:
                _, piece, piece_ids = path[depth]
                ids.append(piece_ids)
                depth -= len(piece)
            yield b"".join(ids[::-1])

    def _best_step(self, word: str, depth: int, path: list[_Node]) -> _Node:
        max_length = depth
        if depth > _SUFFIX_LENGTH:
            suffix = word[depth - _SUFFIX_LENGTH : depth]
            max_length = min(
                self._longest_ending.get(suffix, _SUFFIX_LENGTH - 1), depth
            )
        candidates = []
        for start in range(depth - max_length, depth):
            piece = word[start:depth]
            if entry := self._pieces.get(piece) or (
                len(piece) == 1 and self._in_bytes(piece)
            ):
                prefix_score, prev_piece, _ = path[start]
                if not self._model.is_bpe:
                    candidates.append((prefix_score + entry[0], piece, entry[1]))
                elif self._may_follow(prev_piece, piece):
                    return prefix_score + entry[0], piece, entry[1]
        return max(candidates)

    def _in_bytes(self, character: str) -> tuple[float, bytes]:
        return self._unknown_score, _pack_ids(
            [self._model.byte_ids[b] for b in character.encode()]
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether greedy BPE merging yields exactly these pieces. ``left`` may be empty."""
        scores = self._model.scores
        symbols = list(left + right)
        while merges := [
            (-scores[pair], idx)
            for idx, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
            if pair in scores
        ]:
            idx = min(merges)[1]
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return symbols == ([left, right] if left else [right])

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning a flat word array and each text's offsets into it."""
        prefixed = [self._prefix + text if text else b"" for text in texts.to_pylist()]
        text_bounds = np.cumsum([0, *map(len, prefixed)])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._word_ends[data[:-1], data[1:]]
        is_boundary[text_bounds] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return words, offsets.searchsorted(text_bounds)


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, np.int32).tobytes()


def _common_prefix_lengths(sorted_words: Sequence[str]) -> list[int]:
    """Return the length of the prefix each word shares with the previous word."""
    padded = np.array(["", *sorted_words], f"U{_MAX_SHARED_PREFIX}")
    prefixes = padded.view(np.uint32).reshape(-1, _MAX_SHARED_PREFIX)
    matches = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != 0)
    return np.logical_and.accumulate(matches, axis=1).sum(axis=1).tolist()


def _split_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch at text boundaries into chunks of about ``TRIE_TEXT_BYTES``."""
    chunk_ids = (
        pc.binary_length(texts).fill_null(0).to_numpy().cumsum() // TRIE_TEXT_BYTES
    )
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(texts)]
    return (texts[start:stop] for start, stop in zip(bounds, bounds[1:]))
