"""Near-duplicate detection using SimHash fingerprints joined on Golay-code fuzzy keys.

Fingerprints are deduplicated first, then bucketed by their `golay` keys. Candidate pairs in each
bucket are verified by Hamming distance, and each task emits only a spanning forest of the edges it
found. Connectivity is preserved, and no searched bucket exceeds a few thousand fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm import golay
from thinfile.llm.batches import Batches, as_bytes, iter_text_chunks, rebatch_by_key
from thinfile.llm.components import (
    EDGE_SCHEMA,
    to_edge_batch,
    connected_components,
    contract_to_stars,
)
from thinfile.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    pack_and_join,
    document_key,
    read_corpus,
    unpack_row,
    text_or_empty,
)
from thinfile.operators.lookup import Lookup
from thinfile.workspace import checkpoint_dataframe

SHINGLE_WORDS = 3
SHINGLE_SEED = 42
BUCKET_LIMIT = 4096

_ROWS_PER_SEARCH = 2**18


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, the bigint `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. `component_id`
    is the minimum id in the connected component, and is null only if all of its ids are null. Texts
    with no words, including nulls, have fingerprint zero and are matched like any other.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_id = F.coalesce("first", "doc_id").alias("component_id")
    with_min_id = _first_per_component(members, F.col("doc_id")).join(members)
    return with_min_id.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row, with the minimum id, per `find_near_duplicate_groups` group."""
    members = _assign_components(docs, shingle_words, max_distance)
    duplicates = _first_per_component(members, F.struct(*DOC_KEY_COLUMNS)).join(
        members, "inner"
    )
    key_counts = duplicates.groupBy(
        *DOC_KEY_COLUMNS, (F.struct(*DOC_KEY_COLUMNS) == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = Lookup(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)), DOC_KEY_COLUMNS
    )
    # Only rows that share a retained id need a shuffle to select one of them.
    tied_rows = pack_and_join(docs, duplicate_keys.part(F.col("stays")), "left_semi")
    selected_row = F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    deduplicated = tied_rows.groupBy(*DOC_KEY_COLUMNS).agg(selected_row).select("row")
    return unpack_row(
        pack_and_join(docs, duplicate_keys, "left_anti")
        .select("row")
        .union(deduplicated)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    A text with fewer than `shingle_words` words is treated as a single shingle.
    """
    normalized = b" ".join(text.split())
    if not normalized:
        return 0
    word_ends = np.flatnonzero(np.frombuffer(normalized + b" ", np.uint8) == ord(" "))
    spans = zip(
        [0, *(word_ends + 1).tolist()],
        word_ends[min(shingle_words, len(word_ends)) - 1 :].tolist(),
    )
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(normalized[start:end], SHINGLE_SEED) for start, end in spans]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def build_similarity_edges(
    fingerprints: DataFrame, max_distance: int, *, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Build edges that connect all `fingerprint` values within Hamming distance `max_distance`.

    A large cluster of near duplicates can push a Golay bucket over `bucket_limit`. Its members are
    then rebucketed using 560 masks, each covering three of the 16 hex digits. For any matching
    pair, some mask covers all differing bits, and at most 4,096 fingerprints can be equal under a
    given mask.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    distinct = fingerprints.select("fingerprint").distinct()
    keyed = distinct.mapInArrow(_with_fuzzy_keys, "key bigint, fingerprint bigint")
    hot_keys = Lookup(
        keyed.groupBy("key").count().filter(F.col("count") > bucket_limit), ["key"]
    )
    if not hot_keys.table.isEmpty():
        skewed = hot_keys.join(keyed, "left_semi").select("fingerprint").distinct()
        keyed = hot_keys.join(keyed, "left_anti").union(_with_masked_keys(skewed))
    buckets = keyed.repartition("key").sortWithinPartitions("key")
    return buckets.mapInArrow(
        partial(_emit_verified_edges, max_distance=max_distance), EDGE_SCHEMA
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, key, fingerprint and `root` (its component's minimum fingerprint)."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            texts = as_bytes(pc.ascii_lower(chunk["text"]))
            values = pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64()
            )
            yield chunk.drop_columns(["text"]).append_column("fingerprint", values)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), *document_key(), text_or_empty()
    )
    schema = f"doc_id bigint, {DOC_KEY_SCHEMA}, fingerprint bigint"
    fingerprints = checkpoint_dataframe(texts.mapInArrow(compute_fingerprints, schema))
    roots = connected_components(build_similarity_edges(fingerprints, max_distance))
    with_roots = Lookup(
        roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
    ).join(fingerprints)
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _first_per_component(members: DataFrame, order: Column) -> Lookup:
    """Build a lookup of the minimum `order` value, as `first`, for each multi-row component."""
    groups = members.groupBy("root").agg(
        F.min(order).alias("first"), F.count("*").alias("rows")
    )
    return Lookup(groups.filter(F.col("rows") > 1).drop("rows"), ["root"])


def _with_fuzzy_keys(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.compute_fuzzy_keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _with_masked_keys(fingerprints: DataFrame) -> DataFrame:
    digit_masks = [f"shiftleft(15L, {shift})" for shift in range(0, 64, 4)]
    masks = ", ".join(
        " | ".join(subset) for subset in combinations(digit_masks, golay.MAX_DISTANCE)
    )
    with_masks = fingerprints.withColumn("mask", F.explode(F.expr(f"array({masks})")))
    key = F.xxhash64("mask", F.col("fingerprint").bitwiseOR(F.col("mask")))
    return with_masks.select(key.alias("key"), "fingerprint")


def _emit_verified_edges(
    batches: Batches, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each sorted bucket, incrementally contracting matching pairs into star graphs."""
    for batch in rebatch_by_key(batches, "key", _ROWS_PER_SEARCH):
        keys = batch["key"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_ends = np.searchsorted(keys, keys, side="right")
        edges = [np.empty((2, 0), np.int64)]
        num_pending = 0
        rows, offset = np.arange(len(keys)), 1
        while len(rows := rows[rows + offset < bucket_ends[rows]]):
            pairs = np.stack([fingerprints[rows], fingerprints[rows + offset]])
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            edges.append(pairs[:, distances <= max_distance])
            num_pending += edges[-1].shape[1]
            if num_pending > _ROWS_PER_SEARCH:
                edges = [np.stack(contract_to_stars(*np.hstack(edges)))]
                num_pending = 0
            offset += 1
        yield to_edge_batch(*contract_to_stars(*np.hstack(edges)))
