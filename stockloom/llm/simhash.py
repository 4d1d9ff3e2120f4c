"""SimHash near-deduplication: cluster documents by the Hamming distance between fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lower, lpad, struct

from stockloom.llm.batches import map_values, to_utf8
from stockloom.llm.corpus import (
    document_key,
    restore_input_columns,
    stash_and_deduplicate,
    save,
)
from stockloom.llm.pigeonhole import FINGERPRINT_BITS, find_hamming_links
from stockloom.operators.components import connected_components
from stockloom.operators.skew import lookup_join, with_group_aggregates

SHINGLE_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, the hex ``fingerprint`` and ``component_id`` for each input row.

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    ``component_id`` is the smallest id in the connected component. Fingerprints are deduplicated
    before the search, and clusters are never expanded into pairs.

    Null and blank texts have fingerprint 0 and are linked like any other. Duplicate rows each get
    a result, and sharing an id does not link rows. ``component_id`` ignores null ids, so it is
    null only if every id in the cluster is null. Long texts are not truncated, bits set in exactly
    half of the shingle hashes resolve to 0, and other columns are ignored. Empty input returns no
    rows.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    return with_group_aggregates(
        clustered, ["root"], "doc", component_id=("min", "doc.doc_id")
    ).select(
        "doc.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster from :func:`near_duplicate_groups`.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    min_doc = F.min(struct(isnull("doc.doc_id"), "doc"))["doc"]
    canonical = (
        _cluster_documents(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(min_doc.alias("doc"))
    )
    return restore_input_columns(
        stash_and_deduplicate(docs, document_key()).join(canonical, "doc", "semi"), docs
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the shingle hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` words is a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *[words[offset:] for offset in range(min(shingle_words, len(words)))]
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(
        -1, FINGERPRINT_BITS
    )
    return (
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2)
        .view(np.int64)
        .item()
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and ``root`` (its cluster's minimum one)."""
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"Shingles need a word, and max_distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    simhash = map_values(
        partial(fingerprint, shingle_words=shingle_words), "long", to_utf8("text")
    )
    fingerprints = save(
        docs.select(document_key().alias("doc"), simhash.alias("fingerprint"))
    )
    distinct_fingerprints = save(fingerprints.select("fingerprint").distinct())
    roots = save(
        connected_components(find_hamming_links(distinct_fingerprints, max_distance))
    )
    joined = lookup_join(
        fingerprints, roots.toDF("fingerprint", "root"), ["fingerprint"], "doc", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))
