"""Many-to-one joins that handle skewed join keys and lookup tables of any size."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from thinfile.functions.numbers import sum_columns
from thinfile.workspace import checkpoint_dataframe, get_shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.thinfile.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_RANGE_FILTER_TYPES = (IntegralType, DateType)
_WORD_BYTES = 8

# Hash table overhead per entry: a second copy of the key, lengths, pointers and empty slots.
_ENTRY_BYTES = 96

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
_HOT_KEY_TASK_FRACTION = 0.25
_SAMPLE_FRACTION = 0.01


class Lookup:
    """A table with one row per `key`, checkpointed and sized once for reuse across joins.

    The table is broadcast if its estimated size is within `spark.thinfile.broadcastLimitBytes`.
    Otherwise the join is split: rows with hot keys are broadcast-joined to their few matching
    entries, and only the remaining, unskewed rows are shuffled.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]) -> None:
        self.table = checkpoint_dataframe(table)
        self.key = list(key)
        limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
        schema = self.table.schema
        range_cols = [
            name
            for name in key
            if isinstance(schema[name].dataType, _RANGE_FILTER_TYPES)
        ]
        range_exprs = (F.array(F.min(name), F.max(name)) for name in range_cols)
        size_bytes, *bounds = self.table.agg(
            _estimate_total_bytes(schema), *range_exprs
        ).first()
        self.is_small = (size_bytes or 0) <= int(limit)
        self._key_ranges = dict(zip(range_cols, bounds))

    def part(
        self, condition: Column, key: Sequence[str] = (), value_cols: Sequence[str] = ()
    ) -> Lookup:
        """Return a filtered lookup, selecting only `key` and `value_cols` if they are given.

        A subset of a broadcastable table is also broadcastable, so the size is re-estimated only
        for subsets of large tables.
        """
        filtered_df = self.table.filter(condition).select(
            *([*key, *value_cols] or self.table.columns)
        )
        if not self.is_small:
            return Lookup(filtered_df, key or self.key)
        subset = copy(self)
        subset.table, subset.key, subset._key_ranges = (
            filtered_df,
            list(key or self.key),
            {},
        )
        return subset

    def join(
        self, df: DataFrame, how: str = "left", *, unique: bool = False
    ) -> DataFrame:
        """Join `df` to the lookup table with a `left`, `inner`, `left_semi` or `left_anti` join.

        The columns of `df` come first, in their original order. Set `unique` if the join key is
        also unique in `df` to skip hot key detection. Streaming DataFrames always skip it.
        """
        if how in ("inner", "left_semi"):
            # Rows outside the table's key ranges cannot match, and Parquet pushdown can skip them.
            for name, (low, high) in self._key_ranges.items():
                df = df.filter(F.col(name).between(low, high))
        if self.is_small:
            joined_df = df.join(F.broadcast(self.table), self.key, how)
        elif unique or df.isStreaming:
            joined_df = df.join(self.table, self.key, how)
        else:
            joined_df = self._join_split(df, how)
        return _select_left_columns_first(joined_df, df)

    def join_counted(self, df: DataFrame, count: str, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table, detecting hot keys from precomputed row counts.

        The table must list every key that repeats in `df`, with its row count in the `count`
        column. This lets `df` be scanned only once, regardless of the table's size.
        """
        if self.is_small:
            joined_df = df.join(F.broadcast(self.table), self.key, how)
        else:
            hot_keys_df = _select_hot_keys(self.table, self.key, count)
            joined_df = _join_with_salts(df, self.table, self.key, how, hot_keys_df)
        return _select_left_columns_first(joined_df, df)

    def join_chained(self, df: DataFrame) -> DataFrame:
        """Left join a DataFrame produced by earlier lookup joins.

        A split join scans its input three times, so that input is checkpointed first.
        """
        return self.join(df if self.is_small else checkpoint_dataframe(df))

    def _join_split(self, df: DataFrame, how: str) -> DataFrame:
        hot_keys_df = F.broadcast(find_hot_keys(df, self.key))
        # Struct equality is null-safe, so skewed null keys also avoid the shuffle.
        is_hot = F.struct(*self.key) == F.col("_hot_key")
        hot_entries_df = F.broadcast(self.table.join(hot_keys_df, is_hot, "left_semi"))
        hot_df = df.join(hot_keys_df, is_hot, "left_semi").join(
            hot_entries_df, self.key, how
        )
        remaining_df = df.join(hot_keys_df, is_hot, "left_anti").join(
            self.table, self.key, how
        )
        return hot_df.unionByName(remaining_df)


def salted_join(
    df: DataFrame, table: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join `df` to a table that grows with it, using a salted shuffle join at any size.

    Each hot key is salted in proportion to its row count, and its table entries are replicated for
    every salt. Hot keys are detected from a sample, since they do not affect the join result.
    """
    hot_keys_df = find_hot_keys(df.sample(_SAMPLE_FRACTION, seed=0), key)
    return _join_with_salts(df, table, key, how, hot_keys_df)


def filter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: Sequence[str], *, unique: bool = True
) -> DataFrame:
    """Return the rows of a large table whose key is in `keys_df`. See `Lookup.join` for `unique`.

    With few keys, as in a micro-batch, only their key range is scanned and the table is not
    shuffled.
    """
    return Lookup(keys_df.select(*key).distinct(), key).join(
        table, "left_semi", unique=unique
    )


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each hot key as a `_hot_key` struct, with the number of `_salts` to remove its skew.

    The threshold allows at most four hot keys, with eight salts in total, per shuffle partition.
    """
    return _select_hot_keys(
        df.groupBy(*key).agg(F.count("*").alias("_rows")), key, "_rows"
    )


def _select_hot_keys(counts_df: DataFrame, key: Sequence[str], count: str) -> DataFrame:
    threshold_fraction = _HOT_KEY_TASK_FRACTION / get_shuffle_partitions(
        counts_df.sparkSession
    )
    num_salts = F.ceil(
        F.col(count) / counts_df.agg(F.sum(count) * threshold_fraction).scalar()
    )
    keys_df = counts_df.select(
        F.struct(*key).alias("_hot_key"), num_salts.cast("int").alias("_salts")
    )
    return checkpoint_dataframe(keys_df.filter(F.col("_salts") > 1))


def _join_with_salts(
    df: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str,
    hot_keys_df: DataFrame,
) -> DataFrame:
    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = side_df.join(
            F.broadcast(hot_keys_df), F.struct(*key) == F.col("_hot_key"), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop(*hot_keys_df.columns)

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = add_salt(df, F.spark_partition_id() % num_salts)
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def _select_left_columns_first(joined_df: DataFrame, left_df: DataFrame) -> DataFrame:
    left_cols = left_df.columns
    return joined_df.select(
        *left_cols, *(name for name in joined_df.columns if name not in left_cols)
    )


def _estimate_total_bytes(schema: StructType) -> Column:
    row_bytes = sum_columns(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in schema
    )
    return F.sum(row_bytes + _ENTRY_BYTES)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum_columns(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    else:
        return F.lit(_WORD_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)) + _WORD_BYTES
