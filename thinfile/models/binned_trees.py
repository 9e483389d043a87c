"""Decision trees on binned features: level-wise growth from histograms, scoring and persistence."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.risk import sigmoid
from thinfile.models.binning import BINS, Binning, coalesce_into_blocks, vector_entries
from thinfile.sources import files
from thinfile.sources.tables import create_local_dataframe

# Maps a learner's two aggregated statistics to (row count, total weight, weighted target sum).
NodeStatsFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Up to this depth, node ids fit in a byte and whole-column tests are faster than per-row traversal.
_SWEPT_LEVELS = 5

_TREE_SCHEMA = (
    "tree_no int, depth int, columns array<int>, lows array<int>, highs array<int>, "
    "lefts array<int>, values array<double>"
)


def take_unchecked(
    array: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Gather elements using the fastest `take` mode. The indices must be in bounds."""
    return array.take(indices, axis, mode="wrap")


def gather_split_codes(
    codes: np.ndarray, column_offsets: np.ndarray, nodes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return each row's bin code in the split column of its current node.

    `column_offsets` maps each node to the start of its split column in the flattened `codes`.
    """
    flat_indices = take_unchecked(column_offsets, nodes)
    flat_indices += rows
    return take_unchecked(codes, flat_indices)


class Tree(NamedTuple):
    """A decision tree stored as flat node arrays in level order.

    A row goes to the right child (left child + 1) if its bin code in the node's split column is
    within [low, high]. A leaf has an empty range and is its own left child.
    """

    depth: int
    columns: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    lefts: np.ndarray
    values: np.ndarray

    @classmethod
    def of_leaves(cls, values: Sequence[float], start_id: int = 0) -> Tree:
        """Create unconnected leaves with node ids starting at `start_id`."""
        columns, lows, highs = (
            np.full(len(values), fill, np.int32) for fill in (0, 1, 0)
        )
        lefts = np.arange(start_id, start_id + len(values), dtype=np.int32)
        return cls(0, columns, lows, highs, lefts, np.array(values, float))

    def leaves(self, codes: np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
        """Return the leaf id for every row in `codes`, or only for `rows` if given."""
        num_rows = codes.shape[1]
        nodes = np.broadcast_to(self._sweep(codes, range(len(self.values))), num_rows)
        nodes = (nodes if rows is None else take_unchecked(nodes, rows)).astype(np.intp)
        if self.depth > _SWEPT_LEVELS:
            rows = np.arange(num_rows) if rows is None else rows
            column_offsets = self.columns.astype(np.intp) * num_rows
            lefts = self.lefts.astype(np.min_scalar_type(len(self.lefts)))
            lows = self.lows.astype(codes.dtype)
            highs = self.highs.astype(codes.dtype)
            for _ in range(self.depth - _SWEPT_LEVELS):
                code = gather_split_codes(codes, column_offsets, nodes, rows)
                nodes[:] = take_unchecked(lefts, nodes) + (
                    (code >= take_unchecked(lows, nodes))
                    & (code <= take_unchecked(highs, nodes))
                )
        return nodes

    def outputs(self, codes: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return take_unchecked(self.values, self.leaves(codes))

    def places(self, codes: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the index of each row's leaf in `leaves`, or `len(leaves)` if it is absent."""
        leaf_indices = np.full(
            len(self.values), len(leaves), np.min_scalar_type(len(leaves))
        )
        leaf_indices[leaves] = np.arange(len(leaves))
        if self.depth > _SWEPT_LEVELS:
            return take_unchecked(leaf_indices, self.leaves(codes))
        return np.broadcast_to(self._sweep(codes, leaf_indices), codes.shape[1])

    def _sweep(
        self,
        codes: np.ndarray,
        node_labels: Sequence[int],
        node: int = 0,
        levels: int = _SWEPT_LEVELS,
    ) -> np.ndarray | np.integer:
        """Descend up to `levels` from `node` and return the uint8 label of each row's last node."""
        left_child = self.lefts.item(node)
        if left_child == node or not levels:
            return np.uint8(node_labels[node])
        left = self._sweep(codes, node_labels, left_child, levels - 1)
        right = self._sweep(codes, node_labels, left_child + 1, levels - 1)
        code = codes[self.columns.item(node)]
        low = self.lows.item(node)
        row_labels = (
            code == low if low == self.highs.item(node) else code >= low
        ).view(np.uint8)
        right ^= left
        row_labels *= right
        row_labels ^= left
        return row_labels


def add_tree_outputs(
    trees: Sequence[Tree], codes: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return `scores` plus each tree's outputs, added in order, without modifying the input."""
    for tree in trees:
        outputs = tree.outputs(codes)
        scores = np.add(outputs, scores, out=outputs)
    return scores


class SplitCandidates(NamedTuple):
    """Candidate splits: node index within the last level, histogram cell and right-child sums.

    The right child gets the higher bins of a numeric feature, or the rows where an indicator
    feature is set.
    """

    nodes: np.ndarray
    cells: np.ndarray
    right: np.ndarray


def sum_higher_bins(histograms: np.ndarray) -> np.ndarray:
    """Sum the bins above each cell, for histograms concatenated along the last axis."""
    cumulative = histograms.reshape(-1, BINS).cumsum(axis=1)
    return (cumulative[:, -1:] - cumulative).reshape(histograms.shape)


def add_level(
    tree: Tree,
    node_sums: np.ndarray,
    candidates: SplitCandidates,
    binning: Binning,
    stats_fn: NodeStatsFn,
    min_leaf_rows: int,
) -> Tree:
    """Grow the tree by splitting each node in the last level to maximize variance reduction.

    `node_sums` holds the aggregated statistics of those nodes. For 0/1 targets, this is equivalent
    to minimizing Gini impurity. Ties go to the earlier candidate. If no split has a positive gain,
    the depth is unchanged.
    """
    nodes, cells, right_sums = candidates
    child_sums = np.stack([node_sums[:, nodes] - right_sums, right_sums], axis=1)
    valid = np.flatnonzero(stats_fn(child_sums)[0].min(axis=0) >= min_leaf_rows)
    _, weights, target_sums = stats_fn(child_sums[:, :, valid])
    nodes = nodes[valid]
    cells = cells[valid]
    means = target_sums / weights
    gains = weights.prod(axis=0) / weights.sum(axis=0) * (means[0] - means[1]) ** 2
    ranked = np.lexsort((-gains, nodes))
    best = ranked[np.unique(nodes[ranked], return_index=True)[1]]
    best = best[gains[best] > 0]

    num_nodes = len(tree.values)
    children = Tree.of_leaves(means[:, best].T.ravel(), num_nodes)
    new_tree = Tree(
        tree.depth + bool(len(best)), *map(np.concatenate, zip(tree[1:], children[1:]))
    )
    if not tree.depth:
        _, weight, target_sum = stats_fn(node_sums[:, 0])
        new_tree.values[0] = target_sum / weight if weight else tree.values[0]
    bin_offsets = np.cumsum([0, *binning.sizes])
    columns = np.searchsorted(bin_offsets, cells[best], "right") - 1
    codes = cells[best] - bin_offsets[columns]
    is_numeric = columns < len(binning.edges)
    parents = num_nodes - node_sums.shape[1] + nodes[best]
    new_tree.columns[parents] = columns
    new_tree.lows[parents] = codes + is_numeric
    new_tree.highs[parents] = np.where(is_numeric, BINS, codes)
    new_tree.lefts[parents] = children.lefts[::2]
    return new_tree


@dataclass(frozen=True)
class BinnedTrees:
    """An ensemble of boosted trees (sums log odds) or a random forest (averages probabilities)."""

    binning: Binning
    trees: Sequence[Tree]
    is_boosted: bool

    def probability(self) -> Column:
        """Return the positive-class probability predicted from the `features` column."""
        binning, trees = self.binning, self.trees

        @F.arrow_udf("double")
        def sum_tree_outputs(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for (codes,) in coalesce_into_blocks(
                [binning.encode(*entries)] for entries in batches
            ):
                yield pa.array(add_tree_outputs(trees, codes, np.zeros(codes.shape[1])))

        raw_score = sum_tree_outputs(*vector_entries())
        return sigmoid(raw_score) if self.is_boosted else raw_score / len(trees)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the `trees` table and `ensemble.json` to a new directory."""
        rows = (
            (tree_no, depth, *(array.tolist() for array in arrays))
            for tree_no, (depth, *arrays) in enumerate(self.trees)
        )
        create_local_dataframe(spark, rows, _TREE_SCHEMA).write.parquet(
            f"{model_dir}/trees"
        )
        metadata = {"is_boosted": self.is_boosted, "binning": asdict(self.binning)}
        files.write_json(spark, f"{model_dir}/ensemble.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> BinnedTrees:
        """Load an ensemble written by `save`."""
        rows = spark.read.schema(_TREE_SCHEMA).parquet(f"{model_dir}/trees").collect()
        trees = [
            Tree(depth, *map(np.array, arrays)) for _, depth, *arrays in sorted(rows)
        ]
        metadata = files.read_json(spark, f"{model_dir}/ensemble.json")
        return cls(Binning(**metadata["binning"]), trees, metadata["is_boosted"])
