"""Encode feature vectors as compact integer codes for repeated scans during tree training.

A numeric feature is encoded as its quantile bin index. Each one-hot encoded categorical column is
collapsed to a single category index, so the cost per row does not depend on its cardinality.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.models.preprocessing import FEATURES, SLOT_COLUMNS, Preprocessor

BINS = 32

# Blocks are already bytes; a serialized storage level would decompress them again on every pass.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER

# Block ID, codes with shape (columns, rows), and labels.
Block = tuple[int, np.ndarray, np.ndarray]

# Tree training packs two sums into one number; these row limits keep the sums from overflowing.
_BLOCK_ROWS, _MOST_TASK_ROWS = 2**16, 2**22
_SUMMARY_POINTS = 1024

# Below the object count of the imported libraries, but well above what a single task allocates.
_MAX_TRACKED_OBJECTS = 2**15
_REUSED_BYTES = 2**24


@dataclass(frozen=True)
class Binning:
    """Bin edges for each numeric feature and the cardinality of each categorical column.

    Histogram cells are the codes of all columns, indexed consecutively.
    """

    edges: Sequence[Sequence[float]]
    category_counts: Sequence[int]

    @classmethod
    def fit(cls, examples: DataFrame, preprocessor: Preprocessor) -> Binning:
        """Compute bins of roughly equal weight from per-partition quantile summaries."""
        num_numeric = len(preprocessor.scaling.centers)

        def summarize_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = [
                np.vstack([_numbers(indices, values, num_numeric), weights.to_numpy()])
                for indices, values, weights in (
                    batch.columns for batch in filter(len, batches)
                )
            ]
            if chunks:
                *columns, weights = np.hstack(chunks)
                ranks = np.unique(
                    np.linspace(0, len(weights) - 1, _SUMMARY_POINTS).astype(int)
                )
                for feature, values in enumerate(columns):
                    order = np.argsort(values)
                    point_weights = np.diff(weights[order].cumsum()[ranks], prepend=0)
                    points = [
                        np.full(len(ranks), feature),
                        values[order[ranks]],
                        point_weights,
                    ]
                    yield pa.record_batch(points, ["feature", "value", "weight"])

        entries_df = examples.select(*vector_entries(), "weight")
        summary_df = entries_df.mapInArrow(
            summarize_partition, "feature bigint, value double, weight double"
        )
        features, values, weights = (
            column.to_numpy() for column in summary_df.toArrow().columns
        )
        edges = [
            _compute_bin_edges(values[features == n], weights[features == n])
            for n in range(num_numeric)
        ]
        return cls(edges, [preprocessor.category_counts[name] for name in SLOT_COLUMNS])

    @property
    def width(self) -> int:
        """The length of a feature vector."""
        return len(self.edges) + sum(self.category_counts)

    @property
    def sizes(self) -> list[int]:
        """The number of histogram cells for each column."""
        return [BINS] * len(self.edges) + list(self.category_counts)

    @property
    def code_type(self) -> np.dtype:
        """The smallest dtype that can hold every code."""
        return np.min_scalar_type(max(self.sizes))

    def encode(self, indices: pa.Array, values: pa.Array) -> np.ndarray:
        """Encode the output of `vector_entries` as codes with shape (columns, rows).

        An unseen category gets the code after the column's last known category.
        """
        offset = len(self.edges)
        codes = np.empty((len(self.sizes), len(values)), self.code_type)
        for column, feature_values in enumerate(_numbers(indices, values, offset)):
            codes[column] = np.searchsorted(self.edges[column], feature_values)
        rows, slots, entries = _flatten(indices, values)
        for column, cardinality in enumerate(self.category_counts, offset):
            is_set = (slots >= offset) & (slots < offset + cardinality) & (entries != 0)
            codes[column] = cardinality
            codes[column, rows[is_set]] = slots[is_set] - offset
            offset += cardinality
        return codes


@dataclass(frozen=True)
class BinnedRows:
    """The binned training set, stored as cached blocks."""

    binning: Binning
    blocks: RDD[Block]


@contextmanager
def binned_rows(
    examples: DataFrame, preprocessor: Preprocessor, count: int
) -> Iterator[BinnedRows]:
    """Bin `count` examples and cache them as blocks partitioned evenly across cores.

    The input must be partitioned by `checkpoint_for_training`. Blocks and their IDs, which seed
    all row sampling, depend on that partitioning and not on the cluster size.
    """
    binning = Binning.fit(examples, preprocessor)
    entries_df = examples.select(*vector_entries(), "label")
    num_partitions = entries_df.rdd.getNumPartitions()

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            np.vstack(
                [binning.encode(indices, values), labels.to_numpy().astype(np.uint8)]
            )
            for indices, values, labels in (
                batch.columns for batch in filter(len, batches)
            )
        ]
        if chunks:
            combined = np.hstack(chunks)
            matrices = np.array_split(
                combined, math.ceil(combined.shape[1] / _BLOCK_ROWS), axis=1
            )
            for index, matrix in enumerate(matrices):
                block_id = index * num_partitions + TaskContext.get().partitionId()
                yield pa.record_batch(
                    {"number": [block_id], "packed": [matrix.tobytes()]}
                )

    def deserialize_block(record: tuple[int, bytes]) -> Block:
        block_id, payload = record
        matrix = np.frombuffer(payload, binning.code_type).reshape(
            len(binning.sizes) + 1, -1
        )
        return block_id, matrix[:-1], matrix[-1].astype(np.int8)

    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(count / (num_cores * _MOST_TASK_ROWS))
    num_tasks = min(num_cores * num_waves, max(num_partitions, count // _BLOCK_ROWS))
    serialized_rdd = entries_df.mapInArrow(
        serialize_blocks, "number bigint, packed binary"
    ).rdd.map(tuple)
    blocks = (
        serialized_rdd.partitionBy(num_tasks, int)
        .map(deserialize_block)
        .persist(BLOCK_STORAGE)
    )
    try:
        yield BinnedRows(binning, blocks)
    finally:
        blocks.unpersist()


def coalesce_into_blocks(
    chunks: Iterable[Sequence[np.ndarray]],
) -> Iterator[Sequence[np.ndarray]]:
    """Concatenate consecutive small chunks up to the block size to amortize fixed overhead.

    Each chunk is a sequence of arrays aligned by row along their last axis.
    """
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        if buffer and buffered_rows + chunk[0].shape[-1] > _BLOCK_ROWS:
            yield [np.hstack(arrays) for arrays in zip(*buffer)]
            buffer, buffered_rows = [], 0
        buffer.append(chunk)
        buffered_rows += chunk[0].shape[-1]
    if buffer:
        yield [np.hstack(arrays) for arrays in zip(*buffer)]


def settle_worker() -> None:
    """Reduce GC and allocation overhead in this Python worker for many short passes over blocks.

    Workers run garbage collection after every task, and scanning the imported libraries takes as
    long as the rest of a short pass. Freezing those objects once excludes them from later scans;
    garbage from subsequent tasks is still collected.
    """
    if len(gc.get_objects()) > _MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()
        # Allocating and freeing one large array makes the allocator reuse memory for smaller ones.
        np.empty(_REUSED_BYTES, np.uint8)


def draw_row_randoms(block: Block, seed: int, tree_no: int) -> np.ndarray:
    """Return a random 16-bit integer per row, deterministic for a given seed, tree and block."""
    block_id, _, labels = block
    bit_generator = np.random.SFC64([seed % 2**64, tree_no, block_id])
    return bit_generator.random_raw(len(labels) // 4 + 1).view(np.uint16)[: len(labels)]


def vector_entries() -> tuple[Column, Column]:
    """Return `indices` and `values` columns for a sparse or dense `features` vector."""
    vector = F.unwrap_udt(F.col(FEATURES))
    indices = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return indices.alias("indices"), vector["values"].alias("values")


def _flatten(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(values)), values.value_lengths().to_numpy())
    return rows, indices.flatten().to_numpy(), values.flatten().to_numpy()


def _numbers(indices: pa.Array, values: pa.Array, numeric: int) -> np.ndarray:
    rows, slots, entries = _flatten(indices, values)
    numeric_features = np.zeros((numeric, len(values)))
    is_numeric = slots < numeric
    numeric_features[slots[is_numeric], rows[is_numeric]] = entries[is_numeric]
    return numeric_features


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> list[float]:
    """Return weighted quantile bin edges at midpoints between adjacent distinct values."""
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints.tolist()
    ranks = np.bincount(inverse, weights).cumsum()
    steps = np.arange(1, BINS)
    nearest = np.searchsorted(
        (ranks[:-1] + ranks[1:]) / 2, steps * ranks[-1] / BINS, "right"
    )
    # When one value spans several quantiles, shift the duplicate edges to subsequent midpoints.
    edge_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[edge_indices[edge_indices < len(midpoints)]].tolist()
