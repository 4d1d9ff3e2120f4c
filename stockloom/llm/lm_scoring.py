"""Document scoring with a gated recurrent language model trained on the corpus.

A text's *tokens* are its ASCII-lowercased words followed by an end token. The network predicts
*units* (token classes): the most frequent tokens each have a dedicated unit, and the rest share one
per suffix hash bucket. Within a unit, a token's probability comes from its add-one smoothed
training count. This keeps the network small, while the vocabulary table grows with the corpus.

Training runs for one epoch. Texts are hashed into shards, which are processed in rounds of growing
size. All shards in a round start from the same weights, and Spark averages the results.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from stockloom.functions.base import aliased_exprs
from stockloom.llm.batches import to_utf8
from stockloom.llm.corpus import (
    document_key,
    restore_input_columns,
    join_document_results,
    save,
    stash_input_columns,
)
from stockloom.llm.recurrent import Network
from stockloom.llm.splitting import END, rebatch_by_bytes, split_words

SHARD_TOKENS = 1 << 20
# The cumulative number of shards trained on grows by this factor each round.
ROUND_GROWTH_FACTOR = 8
# The first shard trains alone from scratch, so it gets more updates and a higher learning rate.
FIRST_UPDATES, FIRST_RATE = 512, 0.03
LATER_UPDATES, LATER_RATE = 128, 0.01
# Size and token length limits for the lexicon shipped to tasks. Other counts come from a join.
LISTED_TOKENS, LISTED_TOKEN_BYTES = 1 << 18, 32

_UNIT_DTYPE = np.uint16
_ENCODED_SCHEMA = (
    "doc struct<doc_id: long, content: long>, taught boolean, n_tokens long, n_known long, "
    "log_counts double, log_units double, units binary, unlisted array<binary>"
)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``tokens``, their ``counts``, and the mapping from any token to its unit.

    ``own_units`` holds the dedicated units of the leading tokens. A unit's mass is the sum of its
    tokens' add-one smoothed counts. Each suffix unit reserves one extra count for unseen tokens.
    """

    tokens: pa.Array
    counts: np.ndarray
    own_units: np.ndarray
    ending_units: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and count. The count is 0 for tokens not in the lexicon."""
        indices = (
            pc.index_in(tokens, self.tokens).fill_null(len(self.tokens)).to_numpy()
        )
        units = self.ending_units[_hash_suffixes(tokens, len(self.ending_units))]
        has_dedicated_unit = indices < len(self.own_units)
        units[has_dedicated_unit] = self.own_units[indices[has_dedicated_unit]]
        return units, np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its ``vocabulary``, which has the ``count`` of each training ``token``.

    ``encoded`` caches the ``corpus`` used for fitting, so it can be scored without retokenizing.
    """

    network: Network
    lexicon: Lexicon
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    corpus: DataFrame
    encoded: DataFrame


def fit_language_model(
    docs: DataFrame,
    *,
    learn_from: Column | None = None,
    hidden: int = 16,
    own_units: int = 768,
    endings: int = 256,
    window: int = 16,
    seed: int = 0,
) -> LanguageModel:
    """Build a vocabulary and train a network on the rows matching ``learn_from`` (default: all).

    ``hidden`` is the hidden state size. The top ``own_units`` words get dedicated units, and the
    rest share ``endings`` suffix buckets. Backpropagation is truncated to ``window`` tokens. The
    model is deterministic for the same rows and ``seed``.

    A null or empty ``text`` yields only the end token, and long texts are not truncated. Rows with
    the same ``doc_id`` and ``text`` all contribute to token counts, but are deduplicated for
    network training. Ids may be null or duplicated, and other columns are ignored. Empty input
    gives a uniform distribution over units.
    """
    if (
        min(hidden, own_units, endings, window) < 1
        or own_units + endings >= np.iinfo(_UNIT_DTYPE).max
    ):
        raise ValueError(
            "Sizes must be at least 1, and the units fewer than 65,535 in all"
        )
    train_filter = lit(True) if learn_from is None else learn_from
    vocabulary = save(
        docs.filter(train_filter)
        .select(to_utf8("text").alias("data"))
        .mapInArrow(
            partial(_count_tokens_in_batches, endings),
            "token binary, ending int, count long",
        )
        .groupBy("token", "ending")
        .agg(*aliased_exprs(count="sum(count)"))
    )
    suffix_stats = vocabulary.groupBy("ending").agg(F.sum("count"), count("*"))
    totals = np.zeros((2, endings), np.int64)
    for bucket, *counts in suffix_stats.collect():
        totals[:, bucket] = counts
    train_tokens, distinct_tokens = totals.sum(axis=1).tolist()

    lexicon = _build_lexicon(
        *_get_top_tokens(vocabulary, own_units), own_units, totals.sum(axis=0)
    )
    network = Network.untrained(lexicon.masses, int(lexicon.own_units[0]), hidden, seed)
    n_shards = train_tokens // SHARD_TOKENS + 1
    hashed = _encode_documents(docs, lexicon, train_filter).withColumn(
        "draw", xxhash64(lit(seed), "doc")
    )
    shard = expr(f"if(taught, pmod(draw, {n_shards}), NULL)")
    # Sort by shard so that early rounds can skip most of each file.
    encoded = save(hashed.withColumn("shard", shard).sortWithinPartitions("shard"))
    network = _train_network(network, encoded, n_shards, window)
    return LanguageModel(
        network,
        lexicon,
        vocabulary.drop("ending"),
        train_tokens,
        distinct_tokens,
        docs,
        encoded,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``score``, the log10 probability of the full ``text``, and supporting metrics.

    ``n_tokens`` is the text's token count, ``n_known`` its in-vocabulary token count, and
    ``train_tokens`` the total number of training tokens. ``base_score`` is the add-one smoothed
    unigram baseline. All five replace any columns with the same name.

    All rows are returned regardless of id, and duplicate rows get the same result. A null or empty
    text yields only the end token. The hidden state is carried across the full text, however long.
    Empty input returns an empty DataFrame.
    """
    encoded = model.encoded
    if docs is not model.corpus:
        encoded = save(_encode_documents(docs, model.lexicon, taught=lit(False)))
    texts = encoded.select(
        "row", "doc", "n_tokens", "n_known", "log_counts", "log_units", "units"
    )
    scored = texts.mapInArrow(
        partial(_score_batches, model.network), texts.drop("units").schema
    )
    # Frequent tokens are in the lexicon and skip this join. AQE splits any remaining hot keys.
    unlisted_stats = save(
        encoded.select("row", explode("unlisted").alias("token"))
        .join(model.vocabulary.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(
            *aliased_exprs(also_known="count(1)", also_counted="sum(log10(count + 1))")
        )
    )
    metrics = (
        scored.join(unlisted_stats.hint("shuffle_hash"), "row", "left")
        .groupBy("doc", "n_tokens")
        .agg(
            *aliased_exprs(
                n_known="max(n_known + nvl(also_known, 0))",
                log_counts="max(log_counts + nvl(also_counted, 0))",
                log_units="max(log_units)",
            )
        )
    )
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return restore_input_columns(
        join_document_results(
            stash_input_columns(docs, doc=document_key()), save(metrics)
        ),
        docs,
        n_tokens=col("n_tokens"),
        n_known=col("n_known"),
        train_tokens=lit(model.train_tokens).cast("long"),
        base_score=col("log_counts") - col("n_tokens") * log_total,
        score=col("log_counts") + col("log_units"),
    )


def _get_top_tokens(
    vocabulary: DataFrame, min_tokens: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the end token followed by the most frequent short tokens, with their counts."""
    limit = max(LISTED_TOKENS, min_tokens)
    is_end = col("token") == END
    short_tokens = vocabulary.filter(length("token") <= LISTED_TOKEN_BYTES)
    # Apply a minimum count first; otherwise every task would return a full top-k of its own.
    histogram = short_tokens.groupBy("count").agg(*aliased_exprs(tokens="count(1)"))
    histogram = histogram.orderBy(desc("count")).limit(limit + 1).toArrow()
    cutoffs = histogram["count"].to_numpy()[
        histogram["tokens"].to_numpy().cumsum() > limit
    ]
    candidates = short_tokens.filter(
        is_end | (col("count") >= int(cutoffs.max(initial=0)))
    )
    top_tokens = (
        candidates.orderBy(~is_end, desc("count"), "token").limit(limit + 1).toArrow()
    )
    if not top_tokens.num_rows:
        return pa.array([END]), np.zeros(1, np.int64)
    return (
        top_tokens["token"].combine_chunks().cast(pa.binary()),
        top_tokens["count"].to_numpy(),
    )


def _build_lexicon(
    tokens: pa.Array, counts: np.ndarray, n_dedicated: int, suffix_masses: np.ndarray
) -> Lexicon:
    """Assign unit ids by descending mass. ``suffix_masses`` has each suffix bucket's total mass."""
    dedicated_masses = counts[: n_dedicated + 1] + 1
    n_buckets = len(suffix_masses)
    excluded_masses = np.bincount(
        _hash_suffixes(tokens[: n_dedicated + 1], n_buckets),
        dedicated_masses,
        n_buckets,
    )
    masses = np.concatenate(
        [dedicated_masses, (suffix_masses - excluded_masses).clip(0) + 1]
    )
    order = (-masses).argsort(kind="stable")
    units = order.argsort().astype(_UNIT_DTYPE)
    return Lexicon(
        tokens, counts, units[:-n_buckets], units[-n_buckets:], masses[order]
    )


def _encode_documents(docs: DataFrame, lexicon: Lexicon, taught: Column) -> DataFrame:
    """Encode each ``row`` as ``units``, with the probability terms that need only the lexicon."""
    texts = docs.select(document_key(), taught, to_utf8("text")).toDF(
        "doc", "taught", "data"
    )
    encoded = texts.mapInArrow(partial(_encode_batches, lexicon), _ENCODED_SCHEMA)
    return encoded.withColumn("row", monotonically_increasing_id())


def _train_network(
    network: Network, encoded: DataFrame, n_shards: int, window: int
) -> Network:
    """Train on every shard once, in rounds of growing size starting with a single shard."""
    start = 0
    stop = 1
    hyperparams = (FIRST_UPDATES, FIRST_RATE)
    while start < n_shards:
        texts = encoded.filter(col("shard").between(start, stop - 1))
        network = _train_and_average_shards(
            network, texts.select("shard", "draw", "units"), window, *hyperparams
        )
        start = stop
        stop = stop * ROUND_GROWTH_FACTOR
        hyperparams = (LATER_UPDATES, LATER_RATE)
    return network


def _train_and_average_shards(
    network: Network,
    texts: DataFrame,
    window: int,
    n_updates: int,
    learning_rate: float,
) -> Network:
    """Train on each shard independently and average the parameters, weighted by token count."""

    def train_shard(shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by([("draw", "ascending"), ("units", "ascending")])
        units = _flatten_units(sorted_shard["units"])
        weights = network.trained(units, window, n_updates, learning_rate).weights
        return pa.table({"tokens": [len(units)], "weights": [weights]})

    mean_weights = (
        texts.repartition("shard")
        .distinct()
        .groupBy("shard")
        .applyInArrow(train_shard, "tokens long, weights array<float>")
        .selectExpr("tokens", "posexplode(weights) AS (place, weight)")
        .groupBy("place")
        .agg(*aliased_exprs(weight="sum(double(weight) * tokens) / sum(tokens)"))
        .toArrow()
    )
    if not mean_weights.num_rows:
        return network
    return replace(
        network,
        weights=mean_weights.sort_by("place")["weight"].to_numpy().astype(np.float32),
    )


def _hash_suffixes(tokens: pa.BinaryArray, endings: int) -> np.ndarray:
    """Hash the last two bytes of each token into one of ``endings`` buckets."""
    _, offsets_buffer, data = tokens.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[tokens.offset :][
        : len(tokens) + 1
    ]
    data = np.frombuffer(data, np.uint8)
    last_indices = offsets[1:] - 1
    suffixes = (
        data[np.maximum(last_indices - 1, offsets[:-1])].astype(np.uint32) << 8
        | data[last_indices]
    )
    return ((suffixes * np.uint32(0x9E3779B1) >> 16) % endings).astype(np.int32)


def _count_tokens_in_batches(
    endings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "data"):
        tokens, codes, _ = split_words(batch["data"])
        columns = [tokens, _hash_suffixes(tokens, endings), np.bincount(codes)]
        yield pa.record_batch(columns, ["token", "ending", "count"])


def _encode_batches(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts and compute partial log terms of P(token) = P(unit) * (count + 1) / unit mass.

    Scoring later adds the ``unlisted`` tokens to ``log_counts`` and the network's log
    probabilities to ``log_units``.
    """
    for batch in rebatch_by_bytes(batches, "data"):
        tokens, codes, lengths = tokenized = split_words(batch["data"])
        units, counts = lexicon.look_up(tokens)
        is_unlisted = (counts == 0).take(codes)
        n_unlisted = tokenized.sum_per_text(is_unlisted.astype(np.int32))
        offsets = np.append(0, n_unlisted.cumsum()).astype(np.int32)
        sequences = np.split(units.take(codes), lengths.cumsum()[:-1])
        columns = {
            "doc": batch["doc"],
            "taught": batch["taught"],
            "n_tokens": lengths.astype(np.int64),
            "n_known": (lengths - n_unlisted).astype(np.int64),
            "log_counts": tokenized.sum_per_text(np.log10(counts + 1).take(codes)),
            "log_units": -tokenized.sum_per_text(
                np.log10(lexicon.masses)[units].take(codes)
            ),
            "units": [sequence.tobytes() for sequence in sequences],
            "unlisted": pa.ListArray.from_arrays(
                offsets, tokens.take(codes[is_unlisted])
            ),
        }
        yield pa.record_batch(columns)


def _score_batches(
    network: Network, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "units"):
        lengths = batch["n_tokens"].to_numpy()
        log_probs = network.log_chances(_flatten_units(batch["units"]), lengths)
        doc_log_probs = np.add.reduceat(
            log_probs, lengths.cumsum() - lengths, dtype=float
        ) / math.log(10)
        passthrough = batch.drop_columns(["log_units", "units"])
        yield passthrough.append_column(
            "log_units", pc.add(batch["log_units"], doc_log_probs)
        )


def _flatten_units(units: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), _UNIT_DTYPE)
