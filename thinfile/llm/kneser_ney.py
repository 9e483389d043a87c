"""A sharded, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1999).

An n-gram is a column of token ids, with the predicted token in row 0 and the k-th preceding token
in row k. Above the unigram level, all counts needed for a token's probability share the immediately
preceding token, called the *anchor*. Counts are therefore sharded by anchor, so a single join
co-locates an n-gram with every count it needs.

Frequent anchors would skew their shards, so their counts are broadcast instead, up to a size limit.
All other n-grams are shuffled to their shard in compressed blocks and aggregated per document and
shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.batches import Batches, run_start_offsets, iter_text_chunks
from thinfile.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
)
from thinfile.llm.vocabulary import (
    RARE,
    Vocabulary,
    count_words,
    lower_words,
    token_windows,
)
from thinfile.workspace import checkpoint_dataframe, get_shuffle_partitions

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_BROADCAST_SHARD = -1
_MIN_SHARDS = 4
_BLOCK_SCHEMA = "shard int, grams binary, counts binary"


@dataclass(frozen=True)
class Smoothing:
    """Parameters shared by all shards: `discounts[order][count]` and the unigram probabilities.

    `spelling` is the log10 probability of a specific word, given that it is out of vocabulary.
    """

    discounts: dict[int, np.ndarray]
    unigrams: np.ndarray
    spelling: float

    @property
    def order(self) -> int:
        """The number of tokens in the longest n-grams."""
        return max(self.discounts)


@dataclass(frozen=True)
class KneserNey:
    """A trained model. `counts` has the token ids, `count` and `shard` of each top-order n-gram."""

    vocabulary: Vocabulary
    smoothing: Smoothing
    counts: DataFrame
    shard_of_anchor: np.ndarray


class Shard:
    """The model for a subset of anchors, built from their top-order n-gram counts.

    Contexts are assigned integer ids at each order. A key combines a context id with a single
    token, so it fits in 64 bits without collisions regardless of order or vocabulary size.
    """

    def __init__(
        self, grams: np.ndarray, counts: np.ndarray, smoothing: Smoothing
    ) -> None:
        self._smoothing = smoothing
        context_levels, context_ids = [], 0
        for context_tokens in grams[1:]:
            context_ids, context_keys = pd.factorize(
                self._keys(context_ids, context_tokens)
            )
            context_levels.append((context_ids, context_keys))

        self._levels = {}
        distinct_indices = np.arange(len(counts))
        for order in range(smoothing.order, 1, -1):
            context_ids, context_keys = context_levels.pop()
            gram_ids, gram_keys = pd.factorize(
                self._keys(context_ids[distinct_indices], grams[0, distinct_indices])
            )
            if order < smoothing.order:
                # Lower orders use continuation counts: the number of distinct preceding tokens.
                counts = np.bincount(gram_ids)
                representatives = np.empty(len(gram_keys), np.int64)
                representatives[gram_ids] = distinct_indices
                distinct_indices = representatives
            context_ids = context_ids[distinct_indices]
            discounts = smoothing.discounts[order][np.minimum(counts, 3)]
            totals = np.bincount(context_ids, counts)
            # Append default values for missing keys, which are looked up at index -1.
            discounted_probs = np.append(
                (counts - discounts) / totals[context_ids], 0.0
            )
            backoffs = np.append(np.bincount(context_ids, discounts) / totals, 1.0)
            self._levels[order] = (
                pd.Index(gram_keys),
                discounted_probs,
                pd.Index(context_keys),
                backoffs,
            )

    def measure(self, grams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the total log10 probability and novel n-gram count for each run of n-grams.

        An n-gram is novel if it was not seen in training or its last word is out of vocabulary.
        """
        tokens, context_ids = grams[0], 0
        probs = self._smoothing.unigrams[tokens]
        for order, (gram_keys, discounted_probs, context_keys, backoffs) in sorted(
            self._levels.items()
        ):
            context_ids = context_keys.get_indexer(
                self._keys(context_ids, grams[order - 1])
            )
            gram_ids = gram_keys.get_indexer(self._keys(context_ids, tokens))
            probs = discounted_probs[gram_ids] + backoffs[context_ids] * probs
        log_probs = np.log10(probs) + (tokens == RARE) * self._smoothing.spelling
        is_novel = (gram_ids < 0) | (tokens == RARE)
        return np.add.reduceat(
            [log_probs, is_novel], run_start_offsets(lengths), axis=1
        )

    def _keys(self, context_ids: np.ndarray | int, tokens: np.ndarray) -> np.ndarray:
        """Encode (context, token) keys. Unknown contexts (-1) give negative, unmatched keys."""
        return context_ids * len(self._smoothing.unigrams) + tokens


def train_kneser_ney(
    docs: DataFrame,
    *,
    order: int = 3,
    grams_per_shard: int = 2**20,
    hot_share: float = 1e-3,
) -> KneserNey:
    """Train a model on the full, ASCII-lowercased text of every row, treating null as empty.

    The vocabulary contains every word that occurs at least twice; singletons are used to model
    out-of-vocabulary words. Anchors that account for more than `hot_share` of all tokens are
    broadcast, up to one shard's worth of n-grams.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    word_counts = checkpoint_dataframe(count_words(docs))
    vocabulary = Vocabulary.of(word_counts.where(F.col("count") > 1))
    oov_log_prob = -np.log10(word_counts.count() - len(vocabulary.words) + 1)
    token_cols = _token_columns(order)

    def count_grams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            grams = pa.table(
                list(_extract_ngrams(chunk, vocabulary, order)[0]), token_cols
            )
            chunk_counts = grams.group_by(token_cols, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from chunk_counts.select([*token_cols, "count_all"]).to_batches()

    schema = ", ".join(f"{name} bigint" for name in (*token_cols, "count_all"))
    partial_counts = docs.select(text_or_empty()).mapInArrow(count_grams, schema)
    counts = checkpoint_dataframe(
        partial_counts.groupBy(*token_cols).agg(F.sum("count_all").alias("count"))
    )
    with_anchor = counts.withColumn("anchor", F.col(token_cols[1]))
    shard_ids = _assign_shards(with_anchor, len(vocabulary), grams_per_shard, hot_share)
    shard_lookup = pa.table({"anchor": np.arange(len(shard_ids)), "shard": shard_ids})
    sharded = with_anchor.join(
        F.broadcast(docs.sparkSession.createDataFrame(shard_lookup)), "anchor"
    )
    smoothing = _estimate_smoothing(counts, order, len(vocabulary), oov_log_prob)
    return KneserNey(vocabulary, smoothing, sharded.drop("anchor"), shard_ids)


def compute_perplexities(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Compute `perplexity` per distinct `DOC_KEY_COLUMNS` key, over all words and the end token.

    `novelty` is the fraction of a document's n-grams that the model has not seen. It is close to 0
    for near-duplicates of the training text.

    Each shard is replicated enough times to fill the session's shuffle partitions. Each task handles
    one replica (`lane`) of one shard, and partitions of `docs` are assigned to lanes round-robin.
    """
    num_shards = max(int(model.shard_of_anchor.max()) + 1, 1)
    lanes = max(get_shuffle_partitions(docs.sparkSession) // num_shards, 1)
    smoothing = model.smoothing

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        count_blocks = [np.empty((smoothing.order + 1, 0), np.int64)]
        shard = None
        for block in (row for batch in batches for row in _rows(batch)):
            grams = _decompress_int64(block["grams"]).reshape(smoothing.order, -1)
            counts = _decompress_int64(block["counts"])
            if block["documents"] is None:
                count_blocks.append(np.vstack([grams, counts]))
                continue
            if grams.size:
                shard = shard or _build_shard(np.hstack(count_blocks), smoothing)
                sums = shard.measure(grams, counts)
            else:
                sums = np.frombuffer(block["sums"]).reshape(2, -1)
            doc_keys = _decompress_int64(block["documents"]).reshape(
                len(DOC_KEY_COLUMNS), -1
            )
            yield pa.record_batch(
                [*doc_keys, counts, *sums], [*DOC_KEY_COLUMNS, "tokens", "logs", "new"]
            )

    blocks = _build_count_blocks(model, lanes).unionByName(
        build_request_blocks(docs, model, lanes), allowMissingColumns=True
    )
    partitioned = blocks.repartitionById(
        num_shards * lanes, F.col("shard") * lanes + F.col("lane")
    )
    counts_first = partitioned.sortWithinPartitions(F.col("documents").isNotNull())
    sums = counts_first.mapInArrow(
        score_partition, f"{DOC_KEY_SCHEMA}, tokens bigint, logs double, new double"
    )
    return sums.groupBy(*DOC_KEY_COLUMNS).agg(
        F.pow(10.0, -F.sum("logs") / F.sum("tokens")).alias("perplexity"),
        (F.sum("new") / F.sum("tokens")).alias("novelty"),
    )


def build_request_blocks(docs: DataFrame, model: KneserNey, lanes: int) -> DataFrame:
    """Build one block per text chunk and shard, with its n-grams and their per-document `counts`.

    N-grams in the broadcast shard are scored map-side, so their block contains `sums` instead.
    """
    vocabulary = model.vocabulary
    smoothing = model.smoothing
    shard_of_anchor = model.shard_of_anchor
    token_cols = _token_columns(smoothing.order)
    broadcast_counts = (
        model.counts.where(F.col("shard") == _BROADCAST_SHARD)
        .select(*token_cols, "count")
        .toArrow()
    )
    broadcast_counts = broadcast_counts.sort_by(
        [(name, "ascending") for name in reversed(token_cols)]
    )
    compressed_counts = [
        _compress_int64(column.to_numpy()) for column in broadcast_counts.columns
    ]

    def emit_requests(batches: Batches) -> Iterator[pa.RecordBatch]:
        # A retried task may receive its rows in a different order. Lane assignment must be
        # deterministic, or completed lanes would miss some documents and double-count others.
        lane = TaskContext.get().partitionId() % lanes
        broadcast_shard = None
        for chunk in iter_text_chunks(batches):
            broadcast_shard = broadcast_shard or _build_shard(
                np.stack([*map(_decompress_int64, compressed_counts)]), smoothing
            )
            grams, row_indices = _extract_ngrams(chunk, vocabulary, smoothing.order)
            doc_keys = np.stack([chunk[name].to_numpy() for name in DOC_KEY_COLUMNS])
            shard_ids = shard_of_anchor[grams[1]]
            for shard_id in pd.unique(shard_ids):
                shard_grams = grams.compress(shard_ids == shard_id, axis=1)
                sums = np.empty(0)
                doc_indices, counts = np.unique(
                    row_indices[shard_ids == shard_id], return_counts=True
                )
                if shard_id == _BROADCAST_SHARD:
                    sums = broadcast_shard.measure(shard_grams, counts)
                    shard_grams = shard_grams[:, :0]
                request = {
                    "lane": pa.array([lane], pa.int32()),
                    "documents": [_compress_int64(doc_keys[:, doc_indices])],
                    "sums": [sums.tobytes()],
                }
                yield pa.record_batch(
                    _encode_block(shard_id, shard_grams, counts) | request
                )

    schema = f"{_BLOCK_SCHEMA}, lane int, documents binary, sums binary"
    return select_keyed_texts(docs).mapInArrow(emit_requests, schema)


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts 0 to 3 from the number of n-grams with each count up to 4."""
    discounts = np.array(FALLBACK_DISCOUNTS)
    if counts_of_counts[1:5].all():
        counts = np.arange(1, 4)
        scale = counts_of_counts[1] / (counts_of_counts[1] + 2 * counts_of_counts[2])
        estimates = (
            counts
            - (counts + 1) * scale * counts_of_counts[2:5] / counts_of_counts[1:4]
        )
        discounts = estimates if (estimates > 0).all() else discounts
    return np.append(0.0, discounts)


def _estimate_smoothing(
    counts: DataFrame, order: int, vocab_size: int, oov_log_prob: float
) -> Smoothing:
    low_counts = None
    for level in range(order, 0, -1):
        level_counts = counts.where(F.col("count") <= 4).select(
            F.lit(level).alias("order"), "count"
        )
        low_counts = (
            level_counts if low_counts is None else low_counts.union(level_counts)
        )
        if level > 1:
            counts = checkpoint_dataframe(
                counts.groupBy(*_token_columns(level - 1)).count()
            )
    counts_of_counts = np.zeros((order + 1, 5))
    for level, count, num_grams in (
        low_counts.groupBy("order", "count").agg(F.count("*")).collect()
    ):
        counts_of_counts[level, count] = num_grams
    discounts = {
        level: estimate_discounts(counts_of_counts[level])
        for level in range(1, order + 1)
    }

    continuations = np.zeros(vocab_size, np.int64)
    unigrams = counts.toArrow()
    continuations[unigrams["token_0"].to_numpy()] = unigrams["count"].to_numpy()
    discounted_counts = continuations - discounts[1][np.minimum(continuations, 3)]
    discounted_probs = discounted_counts / max(continuations.sum(), 1)
    return Smoothing(
        discounts,
        discounted_probs + (1 - discounted_probs.sum()) / vocab_size,
        oov_log_prob,
    )


def _assign_shards(
    counts: DataFrame, vocab_size: int, capacity: int, hot_share: float
) -> np.ndarray:
    """Map anchors to shards, broadcasting the most frequent and assigning the rest round-robin."""
    anchor_stats = counts.groupBy("anchor").agg(F.sum("count"), F.count("*")).toArrow()
    anchors, *aggregates = (column.to_numpy() for column in anchor_stats.columns)
    frequencies, num_grams = sizes = np.zeros((2, vocab_size), np.int64)
    sizes[:, anchors] = aggregates
    ranked = np.argsort(-frequencies, kind="stable")
    is_broadcast = (frequencies[ranked] > hot_share * frequencies.sum()) & (
        np.cumsum(num_grams[ranked]) <= capacity
    )
    num_shards = max(
        num_grams[ranked[~is_broadcast]].sum() // capacity + 1, _MIN_SHARDS
    )
    shard_ids = np.empty(vocab_size, np.int32)
    shard_ids[ranked] = np.where(
        is_broadcast, _BROADCAST_SHARD, np.arange(vocab_size) % num_shards
    )
    return shard_ids


def _build_count_blocks(model: KneserNey, lanes: int) -> DataFrame:
    """Encode the non-broadcast counts as per-shard blocks, replicated to every lane."""

    def encode_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *tokens, counts, shard_ids = (column.to_numpy() for column in batch.columns)
            grams = np.stack(tokens)
            for shard_id in pd.unique(shard_ids):
                in_shard = shard_ids == shard_id
                yield pa.record_batch(
                    _encode_block(shard_id, grams[:, in_shard], counts[in_shard])
                )

    token_cols = _token_columns(model.smoothing.order)
    sharded = model.counts.where(F.col("shard") != _BROADCAST_SHARD).select(
        *token_cols, "count", "shard"
    )
    blocks = sharded.sortWithinPartitions("shard", *token_cols[::-1]).mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )
    return blocks.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))


def _build_shard(grams_with_counts: np.ndarray, smoothing: Smoothing) -> Shard:
    """Build a shard from an n-gram matrix whose last row holds the counts."""
    return Shard(grams_with_counts[:-1], grams_with_counts[-1], smoothing)


def _encode_block(shard_id: int, grams: np.ndarray, counts: np.ndarray) -> dict:
    shard_ids = pa.array([shard_id], pa.int32())
    return {
        "shard": shard_ids,
        "grams": [_compress_int64(grams)],
        "counts": [_compress_int64(counts)],
    }


def _extract_ngrams(
    chunk: pa.RecordBatch, vocabulary: Vocabulary, order: int
) -> tuple[np.ndarray, ...]:
    """Return the n-gram ending at each token in a chunk, and the index of its source row."""
    words = lower_words(chunk)
    token_ids = vocabulary.ids(words.distinct).astype(np.int64)[words.codes]
    grams = token_windows(token_ids, words.counts, order - 1)
    return grams, np.repeat(np.arange(len(chunk)), words.counts + 1)


def _token_columns(order: int) -> list[str]:
    return [f"token_{offset}" for offset in range(order)]


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    return (batch.slice(index, 1).to_pylist()[0] for index in range(len(batch)))


def _compress_int64(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress int64 values, so unused high bytes take almost no space."""
    byte_planes = np.ascontiguousarray(values, np.int64).view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def _decompress_int64(block: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(8, -1)
    return np.frombuffer(byte_planes.T.tobytes(), np.int64)
