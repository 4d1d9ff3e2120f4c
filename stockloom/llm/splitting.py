"""Vectorized word tokenization with Arrow, without creating a Python object per word."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# End-of-text token. It cannot collide with a word, because words are lowercased.
END = b"END"
# Bytes of text that a task tokenizes at a time. The tokens take about 20x as much memory.
CHUNK_BYTES = 12 << 20


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens for a batch of texts.

    ``codes`` indexes into ``distinct``, and ``lengths`` holds each text's token count.
    """

    distinct: pa.BinaryArray
    codes: np.ndarray
    lengths: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.add.reduceat(values, self.lengths.cumsum() - self.lengths)


def split_words(texts: pa.Array, separators: bytes = b"") -> TokenizedTexts:
    """Lowercase A-Z in binary texts, split on whitespace and ``separators``, and append ``END``."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    normalized = pa.py_buffer(data.to_pybytes().translate(translation_table))
    strings = pa.StringArray.from_buffers(
        len(texts), offsets, normalized, offset=texts.offset
    )
    terminated = pc.binary_join_element_wise(strings, END.decode(), " ")
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = tokens.flatten().view(pa.binary()).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(tokens.offsets.to_numpy()),
    )


def rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Regroup whole rows into batches holding about ``CHUNK_BYTES`` of the binary ``column``."""
    buffered, remaining_bytes = [], CHUNK_BYTES
    for batch in batches:
        while batch.num_rows:
            end_offsets = (
                pc.binary_length(batch[column]).to_numpy() + len(END) + 1
            ).cumsum()
            num_rows = min(
                end_offsets.searchsorted(remaining_bytes) + 1, batch.num_rows
            )
            buffered.append(batch.slice(0, num_rows))
            batch = batch.slice(num_rows)
            remaining_bytes = remaining_bytes - end_offsets[num_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], CHUNK_BYTES
    if buffered:
        yield pa.concat_batches(buffered)
