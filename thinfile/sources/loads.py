"""Log-structured Parquet storage for small-batch lookups and appends without a full table scan.

Each write creates a new folder, called a *load*, which becomes visible once it is committed to the
table's journal. An interrupted write therefore has no effect. Loads of similar size are compacted
into one load sorted by key, so both the number of loads and the write amplification grow only
logarithmically with the row count. Lookups use per-file min/max statistics to skip files that
cannot contain the requested keys.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampType

from thinfile.functions.search import search_sorted
from thinfile.operators.lookup import filter_by_keys
from thinfile.sources import files
from thinfile.sources.journal import Journal, State

FILE_ROWS_SETTING = "spark.thinfile.rowsPerFile"
DEFAULT_FILE_ROWS = 2**20

# Compact a load with all later loads once they total at least this multiple of its row count.
_COMPACTION_RATIO = 3
_EMPTY_STATE = {"loads": [], "replaced": [], "writes": 0, "batch_id": -1}


class _DataFile(NamedTuple):
    location: str
    rows: int
    low: int
    high: int


@dataclass(frozen=True)
class LoadStore:
    """A single-writer store of loads at `location`, indexed on the first column of `key`.

    `reduce` is applied to the rows being compacted and may drop obsolete ones. Set
    `reduces_by_key` if it only groups by `key`, so that it can share a shuffle with the sort.
    """

    spark: SparkSession
    location: str
    key: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame] | None = None
    reduces_by_key: bool = False

    def state(self) -> State:
        """Return the current `loads` (oldest first), the `writes` count and the last `batch_id`."""
        return self._journal.latest()

    def read(self, state: State, load_slice: slice = slice(None)) -> DataFrame:
        """Read the loads selected by `load_slice`, or all loads by default."""
        if not state["loads"]:
            raise FileNotFoundError(f"No table has been written to {self.location}")
        return self._scan(
            state, [f"{self.location}/{load}" for load in state["loads"][load_slice]]
        )

    def near(self, keys_df: DataFrame) -> DataFrame | None:
        """Read the files that may contain a key in `keys_df`, or return None if there are none."""
        state = self._merge_if_due()
        data_files = [
            file for load in state["loads"] for file in self._files(state, load)
        ]
        if not data_files:
            return None
        bucket = search_sorted(
            F.col("position"), sorted(file.low for file in data_files), "bigint"
        )
        min_keys_df = (
            keys_df.select(self._position(keys_df))
            .dropna()
            .groupBy(bucket)
            .min("position")
        )
        min_keys = [
            *sorted(position for _, position in min_keys_df.collect()),
            math.inf,
        ]
        candidate_files = [
            file
            for file in data_files
            if min_keys[bisect_left(min_keys, file.low)] <= file.high
        ]
        return (
            self._scan(state, [file.location for file in candidate_files])
            if candidate_files
            else None
        )

    def matching(self, keys_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return the rows that match `keys_df` on `by`, which must be a prefix of the key."""
        candidates_df = self.near(keys_df)
        if candidates_df is None:
            return self.read(self.state(), slice(-1, None)).limit(0)
        return filter_by_keys(
            candidates_df, keys_df, by, unique=len(by) == len(self.key)
        )

    def add(self, df: DataFrame, **metadata: Any) -> None:
        """Write `df` as a new load and commit it to the journal together with `metadata`."""
        state = self._merge_if_due()
        loads = [*state["loads"], self._write(df, "added")]
        metadata |= {
            "schema": state.get("schema", df.schema.json()),
            "writes": state["writes"] + 1,
        }
        self._journal.advance(state, loads=loads, **metadata)

    def _merge_if_due(self) -> State:
        state = self.state()
        loads = state["loads"]
        rows_per_file = int(
            self.spark.conf.get(FILE_ROWS_SETTING, str(DEFAULT_FILE_ROWS))
        )
        row_counts = [
            sum(file.rows for file in self._files(state, load)) or 1 for load in loads
        ]

        def needs_compaction(index: int) -> bool:
            ratio_reached = _COMPACTION_RATIO * row_counts[index] <= sum(
                row_counts[index + 1 :]
            )
            return ratio_reached or (
                row_counts[index] > rows_per_file and loads[index].startswith("added")
            )

        start = next(filter(needs_compaction, range(len(loads))), None)
        if start is None:
            return state
        df = self.read(state, slice(start, None))
        num_partitions = sum(row_counts[start:]) // rows_per_file + 1
        sorted_df = self._reduce_and_sort(
            df, num_partitions, is_one_load=start == len(loads) - 1
        )
        updated_loads = [*loads[:start], self._write(sorted_df, "sorted")]
        self._journal.advance(state, loads=updated_loads, replaced=loads[start:])
        # Replaced loads are retained until the next compaction so that in-flight reads can finish.
        for load in state["replaced"]:
            files.discard(self.spark, f"{self.location}/{load}")
        return self._merge_if_due()

    def _reduce_and_sort(
        self, df: DataFrame, num_partitions: int, *, is_one_load: bool
    ) -> DataFrame:
        has_integral_key = isinstance(df.schema[self.key[0]].dataType, IntegralType)
        if self.reduces_by_key and is_one_load and has_integral_key:
            # A single load barely shrinks, so reducing it first would only add a shuffle.
            partitioned_df = df.repartitionByRange(num_partitions, *self.key)
            return self.reduce(partitioned_df).sortWithinPartitions(*self.key)
        df = self.reduce(df) if self.reduce else df
        sort_cols = [self._position(df), *self.key]
        return df.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
            *sort_cols
        )

    def _write(self, df: DataFrame, prefix: str) -> str:
        folder = files.generate_folder_path(self.location, prefix)
        df.write.parquet(folder)
        return folder.rpartition("/")[2]

    def _files(self, state: State, load: str) -> list[_DataFile]:
        """Return a load's files with row counts and key ranges, computed and saved on first use."""
        folder = f"{self.location}/{load}"
        file_index = files.read_json(self.spark, f"{folder}/_files.json")
        if file_index is None:
            df = self._scan(state, [folder])
            by_file = df.select("_metadata.file_name", self._position(df)).groupBy(
                "file_name"
            )
            stats_expr = F.array(F.count("*"), F.min("position"), F.max("position"))
            file_index = dict(by_file.agg(stats_expr).collect())
            files.write_json(self.spark, f"{folder}/_files.json", file_index)
        return [
            _DataFile(f"{folder}/{name}", *stats) for name, stats in file_index.items()
        ]

    def _scan(self, state: State, locations: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(json.loads(state["schema"]))
        return self.spark.read.schema(schema).parquet(*locations)

    def _position(self, df: DataFrame) -> Column:
        """Encode the first key column as a bigint, preserving order except for hashed strings."""
        key_col = self.key[0]
        data_type = df.schema[key_col].dataType
        if isinstance(data_type, (IntegralType, TimestampType)):
            position = F.col(key_col)
        else:
            position = (
                F.unix_date(key_col)
                if isinstance(data_type, DateType)
                else F.xxhash64(key_col)
            )
        return position.cast("bigint").alias("position")

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.location}/_journal", _EMPTY_STATE)
