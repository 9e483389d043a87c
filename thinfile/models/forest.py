"""Random forest training on binned rows, following MLlib's `RandomForestClassifier` algorithm.

Each pass adds one level to every tree. Tasks count labels by node and histogram cell, the counts
are reduced by tree, and the reducers select the splits. Bootstrap counts are regenerated from the
seed on each pass, so no state is stored per row and tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np

from thinfile.models.binned_trees import (
    BinnedTrees,
    SplitCandidates,
    Tree,
    sum_higher_bins,
    add_level,
    gather_split_codes,
    take_unchecked,
)
from thinfile.models.binning import (
    BINS,
    BinnedRows,
    Binning,
    Block,
    draw_row_randoms,
    settle_worker,
)

# Maps tree number to the tree and the sorted feature indices sampled for each last-level node.
_ActiveTrees = Mapping[int, tuple[Tree, np.ndarray]]

# Count all one-hot features up to this many (node, feature) pairs; above it, only sampled ones.
_MOST_TABLE_ENTRIES = 2**22

# Tasks pack both label counts into one integer: label 0 in the low bits, label 1 in the high bits.
_COUNT_BITS = 32


def fit_forest(
    rows: BinnedRows,
    *,
    class_weights: Sequence[float],
    trees: int,
    depth: int,
    features_per_node: int,
    smallest_leaf_rows: int,
    seed: int,
    bootstrap: bool = True,
) -> BinnedTrees:
    """Fit a random forest, using a bootstrap sample per tree and a feature subset per node."""
    binning, seed = rows.binning, seed % 2**64

    def sample_features(tree_no: int, level: int, num_nodes: int) -> np.ndarray:
        rng = np.random.default_rng([seed, tree_no, 0, level])
        feature_subsets = [
            rng.choice(binning.width, features_per_node, False)
            for _ in range(num_nodes)
        ]
        return np.sort(np.array(feature_subsets, np.min_scalar_type(binning.width)))

    def to_weighted_stats(
        counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        defaulted = class_weights[0] * counts[0]
        repaid = class_weights[1] * counts[1]
        return counts[0] + counts[1], defaulted + repaid, repaid

    def split_nodes(
        growing: _ActiveTrees, tree_counts: tuple[int, np.ndarray]
    ) -> tuple[int, tuple, np.ndarray]:
        tree_no, counts = tree_counts
        tree, feature_subsets = growing[tree_no]
        totals, candidates = _candidates(
            binning, feature_subsets, counts.astype(np.int64)
        )
        new_tree = add_level(
            tree, totals, candidates, binning, to_weighted_stats, smallest_leaf_rows
        )
        num_active_nodes = (
            len(new_tree.values) - len(tree.values) if new_tree.depth < depth else 0
        )
        return (
            tree_no,
            tuple(new_tree),
            sample_features(tree_no, new_tree.depth, num_active_nodes),
        )

    forest = [Tree.of_leaves([0.5])] * trees
    active_trees = {
        n: (tree, sample_features(n, 0, 1)) for n, tree in enumerate(forest) if depth
    }
    while active_trees:
        partial_counts = rows.blocks.mapPartitions(
            partial(_compute_tree_histograms, binning, bootstrap, seed, active_trees)
        )
        counts_by_tree = partial_counts.reduceByKey(
            _add_counts, partial_counts.getNumPartitions(), int
        )
        results = counts_by_tree.map(partial(split_nodes, active_trees)).collect()
        active_trees = {}
        for tree_no, tree_fields, feature_subsets in results:
            forest[tree_no] = Tree(*tree_fields)
            if len(feature_subsets):
                active_trees[tree_no] = forest[tree_no], feature_subsets
    return BinnedTrees(binning, [_prune(tree) for tree in forest], is_boosted=False)


def _build_row_weight_table(bootstrap: bool) -> np.ndarray:
    """Build a lookup table of packed row weights, indexed by 15 random bits followed by the label.

    With `bootstrap`, each row's sample count follows a Poisson distribution with mean 1.
    """
    poisson_cdf = np.cumsum(
        [math.exp(-1) / math.factorial(count) for count in range(12)]
    )
    sample_counts = np.searchsorted(
        poisson_cdf if bootstrap else [0], (np.arange(2**15) + 0.5) / 2**15
    )
    return np.outer(sample_counts, [1, 1 << _COUNT_BITS]).ravel()


def _compute_tree_histograms(
    binning: Binning,
    bootstrap: bool,
    seed: int,
    growing: _ActiveTrees,
    blocks: Iterable[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    settle_worker()
    blocks, weight_table = list(blocks), _build_row_weight_table(bootstrap)
    first_nonzero = int(np.flatnonzero(weight_table)[0])

    def sample_rows(
        block: Block, tree_no: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, codes, labels = block
        lookup_keys = (draw_row_randoms(block, seed, tree_no) & 0xFFFE) | labels.view(
            np.uint8
        )
        rows = np.flatnonzero(lookup_keys >= first_nonzero)
        return (
            codes,
            rows,
            take_unchecked(weight_table, take_unchecked(lookup_keys, rows)),
        )

    for tree_no, (tree, feature_subsets) in growing.items():
        yield tree_no, _count(
            binning,
            tree,
            feature_subsets,
            (sample_rows(block, tree_no) for block in blocks),
        )


def _count(
    binning: Binning,
    tree: Tree,
    feature_subsets: np.ndarray,
    samples: Iterable[Sequence[np.ndarray]],
) -> np.ndarray:
    """Count labels per active node: in total, and per bin or indicator of its sampled features."""
    num_numeric = len(binning.edges)
    num_features = binning.width
    num_nodes = len(tree.values)
    first_active = num_nodes - len(feature_subsets)
    category_offsets = np.cumsum([num_numeric, *binning.category_counts])
    is_numeric = feature_subsets < num_numeric
    numeric_per_node = np.pad(is_numeric.sum(axis=1), (first_active, 0))
    max_numeric = numeric_per_node.max()
    columns = np.pad(
        (feature_subsets * is_numeric)[:, :max_numeric].T.astype(np.intp),
        ((0, 0), (first_active, 0)),
    )
    keys = (
        np.arange(first_active, num_nodes)[:, None] * num_features + feature_subsets
    )[~is_numeric]
    use_dense_table = num_nodes * num_features <= _MOST_TABLE_ENTRIES
    cell_dtype = np.int32 if num_nodes * max(num_features, BINS) < 2**31 else np.int64

    shapes = (
        num_nodes,
        (max_numeric, num_nodes * BINS),
        num_nodes * num_features if use_dense_table else len(keys),
    )
    totals, bins, indicators = (np.zeros(shape, np.int64) for shape in shapes)
    for codes, rows, weights in samples:
        nodes = tree.leaves(codes, rows)
        if not use_dense_table:
            np.add.at(totals, nodes, weights)

        node_offsets = nodes.astype(cell_dtype) * num_features
        for column, offset in zip(codes[num_numeric:], category_offsets):
            cells = node_offsets + take_unchecked(column, rows)
            if use_dense_table:
                np.add.at(indicators[offset:], cells, weights)
            elif len(keys):
                key_indices = np.searchsorted(keys, cells + offset).clip(
                    max=len(keys) - 1
                )
                np.add.at(
                    indicators,
                    key_indices,
                    weights * (keys[key_indices] == cells + offset),
                )

        for rank, column_offsets in enumerate(columns * codes.shape[1]):
            # Most nodes sample at least one numeric feature, so at rank 0 it is cheaper to count
            # all rows than to filter them.
            if rank:
                selected = np.flatnonzero(
                    take_unchecked(numeric_per_node > rank, nodes)
                )
                rows, nodes, weights = (
                    take_unchecked(array, selected) for array in (rows, nodes, weights)
                )
            cells = nodes * BINS
            cells += gather_split_codes(codes, column_offsets, nodes, rows)
            np.add.at(bins[rank], cells, weights)

    if use_dense_table:
        # Every training row sets exactly one indicator of the first categorical column.
        totals = indicators.reshape(num_nodes, num_features)[
            :, num_numeric : category_offsets[1]
        ].sum(axis=1)
        indicators = indicators[keys]
    sampled_bins = bins.reshape(max_numeric, num_nodes, BINS).swapaxes(0, 1)[
        first_active:
    ][is_numeric[:, :max_numeric]]
    packed = np.concatenate([totals[first_active:], sampled_bins.ravel(), indicators])
    counts = np.stack([packed & ((1 << _COUNT_BITS) - 1), packed >> _COUNT_BITS])
    # Deep levels produce many small counts, so downcast to reduce the shuffle size.
    return counts.astype(np.min_scalar_type(counts.max()))


def _add_counts(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.add(some, others, dtype=np.int64)


def _candidates(
    binning: Binning, feature_subsets: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, SplitCandidates]:
    """Return the active nodes' totals and split candidates from aggregated `_count` results."""
    num_numeric = len(binning.edges)
    features = feature_subsets.astype(np.intp)
    is_numeric = features < num_numeric
    section_ends = np.cumsum([len(feature_subsets), is_numeric.sum() * BINS])
    totals, bins, indicators = np.split(counts, section_ends, axis=1)
    bin_cells = (features[is_numeric][:, None] * BINS + np.arange(BINS)).ravel()
    return totals, SplitCandidates(
        np.r_[np.nonzero(is_numeric)[0].repeat(BINS), np.nonzero(~is_numeric)[0]],
        np.r_[bin_cells, features[~is_numeric] + num_numeric * (BINS - 1)],
        np.hstack([sum_higher_bins(bins), indicators]),
    )


def _prune(tree: Tree) -> Tree:
    """Merge sibling leaves that predict the same label, from the bottom up."""
    lows = tree.lows.copy()
    highs = tree.highs.copy()
    lefts = tree.lefts.copy()
    predicted = tree.values > 0.5
    for _ in range(tree.depth):
        is_leaf = lefts == np.arange(len(lefts))
        parents = np.flatnonzero(~is_leaf)
        left, right = lefts[parents], lefts[parents] + 1
        merged = parents[
            is_leaf[left] & is_leaf[right] & (predicted[left] == predicted[right])
        ]
        lows[merged], highs[merged], lefts[merged] = 1, 0, merged
    return tree._replace(lows=lows, highs=highs, lefts=lefts)
