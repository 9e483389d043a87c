"""Build size-balanced shards by sample-based range partitioning, using only DataFrame functions.

A size-weighted sample of keys provides quantile boundaries for many more ranges than shards. Range
sizes are then computed exactly, and oversized ranges are resampled and split until none remain.
Each shard is assigned consecutive ranges. No task ever sorts more than a range.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.functions.search import search_sorted, literal_array
from thinfile.llm.corpus import NULL_ID_SENTINEL, read_corpus, unpack_row, text_or_empty
from thinfile.workspace import checkpoint_dataframe, get_shuffle_partitions

RECORD_OVERHEAD_BYTES = 16

# A range is oversized if it exceeds this multiple of the target size.
_OVERSIZE_FACTOR = 2
_SAMPLES_PER_RANGE = 16
_RANDOM_RESOLUTION = 2**53

# Keys are [group, id, row number]. A boundary may be just [group], which sorts before its keys.
Boundary = tuple[int, ...]


class _Range(NamedTuple):
    number: int
    rows: int
    size: int
    is_one_group: bool


def assign_shards(
    records_df: DataFrame, num_shards: int, *, ranges_per_shard: int = 64
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, a consecutive zero-based index within the shard.

    `records_df` needs the bigint columns `doc_id`, `group_key` and `size`; see `with_shard_keys`.
    Shards are contiguous in (group, id) order, nulls last. A shard deviates from the mean size by at
    most `2 / ranges_per_shard` of the mean or the size of the largest record, whichever is greater.
    A group is split across shards only if it exceeds that tolerance. Duplicate rows each get a slot,
    sizes that are null or below 1 count as 1, and small inputs may leave some shards empty.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be at least 1")
    sort_columns = [
        F.coalesce(name, F.lit(NULL_ID_SENTINEL)) for name in ("group_key", "doc_id")
    ]
    keyed_df = checkpoint_dataframe(
        records_df.select(
            F.struct("*").alias("row"),
            F.array(*sort_columns, F.monotonically_increasing_id()).alias("key"),
            F.greatest("size", F.lit(1)).cast("bigint").alias("weight"),
        )
    )
    target_num_ranges = max(
        num_shards * ranges_per_shard, get_shuffle_partitions(records_df.sparkSession)
    )
    boundaries, ranges = _choose_ranges(keyed_df, target_num_ranges)

    assignment = literal_array(
        _assign_ranges_to_shards(ranges, num_shards), "array<bigint>"
    )[F.col("range")]
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded_df = keyed_df.withColumn("range", _range_number(boundaries)).withColumns(
        {"shard": assignment[0].cast("int"), "slot": assignment[1] + index_in_range}
    )
    return unpack_row(sharded_df, "shard", "slot")


def with_shard_keys(docs: DataFrame) -> DataFrame:
    """Add `size`, the record size in bytes, and `group_key`, a hash shared by identical texts."""
    size = F.octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
    return docs.withColumns({"size": size, "group_key": F.xxhash64(text_or_empty())})


def write_shards(docs: DataFrame, output_path: str, num_shards: int) -> None:
    """Write documents to a new path as Parquet, partitioned by shard and sorted by slot."""
    sharded_df = assign_shards(with_shard_keys(docs), num_shards).drop("group_key")
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of roughly equal size in bytes."""
    records_df = with_shard_keys(read_corpus(spark, data_dir)).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        "group_key",
    )
    return assign_shards(records_df, 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _choose_ranges(
    keyed_df: DataFrame, target_num_ranges: int
) -> tuple[list[Boundary], list[_Range]]:
    """Start with a single range and split until no multi-row range is oversized."""
    boundaries: list[Boundary] = []
    for attempt in count():
        ranged_df = keyed_df.select(
            "key", "weight", _range_number(boundaries).alias("range")
        )
        group_key = F.col("key")[0]
        aggregations = (
            F.count("*"),
            F.sum("weight"),
            F.min(group_key) == F.max(group_key),
        )
        ranges = sorted(
            _Range(*row)
            for row in ranged_df.groupBy("range").agg(*aggregations).collect()
        )
        target_size = sum(key_range.size for key_range in ranges) / target_num_ranges
        oversized = [
            key_range
            for key_range in ranges
            if key_range.rows > 1 and key_range.size > _OVERSIZE_FACTOR * target_size
        ]
        if not oversized:
            break
        boundaries = sorted(
            {
                *boundaries,
                *_sample_split_points(ranged_df, oversized, target_size, attempt),
            }
        )
    return boundaries, ranges


def _sample_split_points(
    ranged_df: DataFrame, oversized: Sequence[_Range], target_size: float, seed: int
) -> list[Boundary]:
    """Sample keys from oversized ranges and return weighted quantiles `target_size` bytes apart.

    One key is sampled per `stride` bytes, so the sample size depends only on the target range count.
    """
    stride = target_size / _SAMPLES_PER_RANGE
    is_one_group = {key_range.number: key_range.is_one_group for key_range in oversized}
    random_value = (
        F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(_RANDOM_RESOLUTION))
        / _RANDOM_RESOLUTION
    )
    is_oversized = F.expr(f"`range` IN ({', '.join(map(str, is_one_group))})")
    sample_df = ranged_df.filter(random_value * stride < F.col("weight")).filter(
        is_oversized
    )

    estimated_sizes: Counter[Boundary] = Counter()
    for key, weight, range_number in sample_df.collect():
        estimated_sizes[tuple(key if is_one_group[range_number] else key[:1])] += max(
            weight, stride
        )

    split_points, running_size = [], 0.0
    for key, size in sorted(estimated_sizes.items()):
        running_size += size
        if size >= target_size:
            split_points.append(key)
        if running_size >= target_size:
            split_points.append((*key[:-1], min(key[-1] + 1, NULL_ID_SENTINEL)))
            running_size = 0.0
    return split_points


def _assign_ranges_to_shards(
    ranges: Sequence[_Range], num_shards: int
) -> list[tuple[int, int] | None]:
    """Return (shard, first slot) by range number, assigning each range by its byte midpoint."""
    total_size = sum(key_range.size for key_range in ranges)
    assignments = {}
    next_slot = Counter()
    byte_offset = 0
    for key_range in ranges:
        shard = (2 * byte_offset + key_range.size) * num_shards // (2 * total_size)
        assignments[key_range.number] = shard, next_slot[shard]
        next_slot[shard] += key_range.rows
        byte_offset += key_range.size
    return [
        assignments.get(range_number)
        for range_number in range(max(assignments, default=0) + 1)
    ]


def _range_number(boundaries: Sequence[Boundary]) -> Column:
    return search_sorted(F.col("key"), boundaries, "array<bigint>")
