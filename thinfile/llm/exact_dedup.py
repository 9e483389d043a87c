"""Exact deduplication with skew-safe salted aggregation, using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.llm.corpus import ascii_lower, read_corpus, unpack_row, text_or_empty
from thinfile.operators.lookup import Lookup


def mark_exact_duplicates(docs: DataFrame, *, salts: int = 256) -> DataFrame:
    """Add `keep_id`, `group_size`, `kept` and `text_sha256` to every row.

    Texts are duplicates if they match after ASCII lowercasing; null is treated as empty. Each group
    keeps its largest `doc_id`, or a null id if it has no other. Repeated rows each count towards
    `group_size` and get the same `kept` value, since they share an id.
    """
    text_sha256 = _sha256(ascii_lower(text_or_empty())).alias("text_sha256")
    hashed_df = docs.select(F.struct("*").alias("row"), "doc_id", text_sha256)
    aggregated_df = aggregate_duplicates(_find_duplicate_candidates(docs), salts)
    groups = aggregated_df.select(
        _sha256(F.col("content")).alias("text_sha256"), "keep_id", "group_size"
    )
    marked_df = (
        Lookup(groups, ["text_sha256"])
        .join_counted(hashed_df, "group_size")
        .withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    )
    return unpack_row(marked_df, "keep_id", "group_size", "kept", "text_sha256")


def aggregate_duplicates(candidates: DataFrame, salts: int) -> DataFrame:
    """Aggregate (`doc_id`, `digest`, `content`) rows to a `keep_id` and `group_size` per content.

    All three stages include the content in the grouping key, so hash collisions never merge
    different texts. The salt is constant within a partition, so the map side of the first
    aggregation emits one row per content and partition. Its reduce side merges the partitions that
    share a salt. The second aggregation then receives at most `salts` rows per content.
    """
    partial_aggregates = (
        candidates.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "salt", "content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    return partial_aggregates.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the id retained from its group of exact duplicates."""
    marked_df = mark_exact_duplicates(read_corpus(spark, data_dir))
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _find_duplicate_candidates(docs: DataFrame) -> DataFrame:
    """Return the rows that share a digest. All others are unique and need no text comparison."""
    # Unicode lowercasing is much faster than `ascii_lower`, and duplicates still share a digest.
    digest = F.xxhash64(F.lower(text_or_empty())).alias("digest")
    hashed_df = docs.select("doc_id", text_or_empty(), digest)
    duplicate_digests = hashed_df.groupBy("digest").count().filter(F.col("count") > 1)
    candidates = Lookup(duplicate_digests, ["digest"]).join_counted(
        hashed_df, "count", "left_semi"
    )
    return candidates.select(
        "doc_id", "digest", ascii_lower(F.col("text")).alias("content")
    )


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)
