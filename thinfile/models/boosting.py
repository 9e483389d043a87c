"""Gradient boosting with log loss on binned rows, following MLlib's `GBTClassifier` algorithm.

Each tree level requires one Spark aggregation of counts and residuals by node and histogram cell.
Only the smaller sibling is aggregated; the other is derived by subtraction from the parent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.models.binned_trees import (
    BinnedTrees,
    SplitCandidates,
    Tree,
    sum_higher_bins,
    add_level,
    add_tree_outputs,
    take_unchecked,
)
from thinfile.models.binning import (
    BINS,
    BLOCK_STORAGE,
    BinnedRows,
    Binning,
    Block,
    coalesce_into_blocks,
    draw_row_randoms,
    settle_worker,
    vector_entries,
)

# A block and its per-row log odds from the trees applied so far.
_ScoredBlock = tuple[Block, np.ndarray]

# Row-aligned arrays: indices into the nodes being aggregated, codes, labels and log odds.
_Rows = Sequence[np.ndarray]

# Log odds are re-cached every few rounds and periodically recomputed from the unscored blocks,
# which keeps the RDD lineage short without checkpointing.
_ROUNDS_PER_CACHE, _ROUNDS_PER_LINEAGE = 5, 50

# Residuals quantized to this step sum exactly, so task completion order cannot change a split.
_RESIDUAL_STEP = 2.0**-16

# Offset added to each residual so that one sum also encodes the row count. It is more than twice
# the sum of a block's residuals.
_ROW_COUNT_UNIT = 2.0**20

# Above this many histogram cells across all tasks, pre-aggregate on executors with `treeReduce`.
_MOST_GATHERED_CELLS = 2**21


def fit_boosted_trees(
    rows: BinnedRows,
    *,
    rounds: int,
    depth: int,
    rate: float,
    share: float,
    smallest_leaf_rows: int,
    seed: int,
) -> BinnedTrees:
    """Fit boosted trees, sampling a fraction `share` of rows per tree and of features per node.

    The first tree is fitted directly to the labels and is not scaled by the learning rate `rate`.
    """
    unscored = rows.blocks.map(lambda block: (block, np.zeros(len(block[2]))))
    scored, num_applied = unscored, 0
    trees: list[Tree] = []
    cached_rdds: list[RDD[_ScoredBlock]] = []
    try:
        for tree_no in range(rounds):
            if tree_no and tree_no % _ROUNDS_PER_CACHE == 0:
                if tree_no % _ROUNDS_PER_LINEAGE == 0:
                    scored, num_applied = unscored, 0
                scored, num_applied = (
                    scored.map(partial(_apply_trees, trees[num_applied:])),
                    tree_no,
                )
                cached_rdds.append(scored.persist(BLOCK_STORAGE))
            histogram_fn = partial(
                _compute_residual_histograms,
                rows.binning,
                share,
                seed,
                tree_no,
                trees[num_applied:],
            )
            rng = np.random.default_rng([seed % 2**64, tree_no])
            tree = _grow(
                scored,
                histogram_fn,
                rows.binning,
                depth,
                share,
                smallest_leaf_rows,
                rng,
            )
            # With targets of -1 and 1, a tree estimates half the log odds.
            trees.append(
                tree._replace(values=2 * (rate if tree_no else 1) * tree.values)
            )
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return BinnedTrees(rows.binning, trees, is_boosted=True)


def compute_losses_by_round(model: BinnedTrees, examples: DataFrame) -> list[float]:
    """Compute the mean log loss after each boosting round in a single scan of `examples`."""
    binning, trees = model.binning, model.trees

    def sum_losses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        losses = np.zeros(len(trees))
        counts = np.zeros(len(trees), np.int64)
        for batch in filter(len, batches):
            codes = binning.encode(batch["indices"], batch["values"])
            negated_targets = 1 - 2 * batch["label"].to_numpy()
            log_odds = np.zeros(len(batch))
            counts += len(batch)
            for tree_no, tree in enumerate(trees):
                log_odds += tree.outputs(codes)
                losses[tree_no] += np.logaddexp(0, negated_targets * log_odds).sum()
        yield pa.record_batch(
            {"tree_no": np.arange(len(trees)), "loss": losses, "rows": counts}
        )

    entries_df = examples.select(*vector_entries(), "label")
    partial_sums_df = entries_df.mapInArrow(
        sum_losses, "tree_no bigint, loss double, rows bigint"
    )
    mean_loss_df = partial_sums_df.groupBy("tree_no").agg(F.sum("loss") / F.sum("rows"))
    return [loss for _, loss in sorted(mean_loss_df.collect())]


def _grow(
    scored: RDD[_ScoredBlock],
    histogram_fn: Callable[
        [Tree, np.ndarray, Iterable[_ScoredBlock]], Iterator[np.ndarray]
    ],
    binning: Binning,
    depth: int,
    share: float,
    smallest_leaf_rows: int,
    rng: np.random.Generator,
) -> Tree:
    num_numeric = len(binning.edges)
    num_features = binning.width
    cell_to_feature = np.r_[
        np.arange(num_numeric).repeat(BINS), num_numeric:num_features
    ]
    feature_mask = np.arange(num_features) < np.ceil(share * num_features)

    def aggregate_histograms(tree: Tree, nodes: np.ndarray) -> np.ndarray:
        partials = scored.mapPartitions(partial(histogram_fn, tree, nodes))
        num_cells = partials.getNumPartitions() * len(nodes) * len(cell_to_feature)
        return (
            partials.treeReduce(np.add)
            if num_cells > _MOST_GATHERED_CELLS
            else partials.reduce(np.add)
        )

    tree, active_nodes = Tree.of_leaves([0.0]), np.arange(1)
    histograms = aggregate_histograms(tree, active_nodes)
    while tree.depth < depth:
        bins, indicators = np.split(histograms, [num_numeric * BINS], axis=2)
        right_stats = np.concatenate([sum_higher_bins(bins), indicators], axis=2)
        totals = bins[:, :, :BINS].sum(axis=2)
        is_sampled = rng.permuted(np.tile(feature_mask, (len(active_nodes), 1)), axis=1)
        nodes, cells = np.nonzero(is_sampled[:, cell_to_feature])
        candidates = SplitCandidates(nodes, cells, right_stats[:, nodes, cells])
        tree = add_level(
            tree, totals, candidates, binning, _to_unweighted_stats, smallest_leaf_rows
        )
        split_indices = np.flatnonzero(tree.lefts[active_nodes] != active_nodes)
        if not len(split_indices) or tree.depth == depth:
            break

        parents = active_nodes[split_indices]
        columns = tree.columns[parents]
        lefts = tree.lefts[parents]
        split_cells = (
            np.cumsum([0, *binning.sizes])[columns]
            + tree.lows[parents]
            - (columns < num_numeric)
        )
        smaller_children = lefts + (
            2 * right_stats[0, split_indices, split_cells] < totals[0, split_indices]
        )
        child_hists = aggregate_histograms(tree, smaller_children)
        parent_hists = histograms[:, split_indices]
        active_nodes = np.arange(lefts[0], len(tree.values))
        histograms = np.repeat(parent_hists - child_hists, 2, axis=1)
        histograms[:, smaller_children - active_nodes[0]] = child_hists
    return tree


def _compute_residual_histograms(
    binning: Binning,
    share: float,
    seed: int,
    done: int,
    unapplied: Sequence[Tree],
    tree: Tree,
    nodes: np.ndarray,
    blocks: Iterable[_ScoredBlock],
) -> Iterator[np.ndarray]:
    """Yield a partition's row counts and residual sums by node and cell after `done` rounds."""
    settle_worker()

    def get_sample_mask(block: Block) -> np.ndarray:
        return draw_row_randoms(block, seed, done) < round(share * 2**16)

    def select_node_rows(block: Block, log_odds: np.ndarray) -> _Rows:
        _, codes, labels = block
        node_indices = tree.places(codes, nodes)
        rows = np.flatnonzero((node_indices < len(nodes)) & get_sample_mask(block))
        return [
            take_unchecked(array, rows, -1)
            for array in (node_indices, codes, labels, log_odds)
        ]

    def compute_packed_residuals(
        codes: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
    ) -> np.ndarray:
        residuals = (2 * labels - 1).astype(np.float32)
        if done:
            log_odds = add_tree_outputs(unapplied, codes, log_odds).astype(np.float32)
            residuals = 4 * residuals / (1 + np.exp(residuals * log_odds))
            residuals = np.rint(residuals / _RESIDUAL_STEP) * _RESIDUAL_STEP
        return residuals.astype(float) + _ROW_COUNT_UNIT

    sums = np.zeros((2, len(nodes), sum(binning.sizes)))
    if tree.depth:
        for node_indices, codes, labels, log_odds in coalesce_into_blocks(
            starmap(select_node_rows, blocks)
        ):
            sums += _histograms(
                binning,
                len(nodes),
                node_indices,
                codes,
                compute_packed_residuals(codes, labels, log_odds),
            )
    else:
        # The root contains most rows, so zero-weighting unsampled rows is cheaper than filtering.
        for block, log_odds in blocks:
            _, codes, labels = block
            weights = compute_packed_residuals(
                codes, labels, log_odds
            ) * get_sample_mask(block)
            sums += _histograms(binning, 1, np.zeros_like(labels), codes, weights)
    yield sums


def _histograms(
    binning: Binning,
    nodes: int,
    places: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum the packed `weights` by node and cell, then unpack into row counts and residual sums."""

    def sum_by_cell(cells: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(cells.astype(np.intp), weights, nodes * size).reshape(
            nodes, size
        )

    places = places.astype(np.min_scalar_type(nodes * max(BINS**2, *binning.sizes)))
    # Process two numeric columns per scan by building a joint histogram and taking its marginals.
    num_numeric = len(binning.edges)
    offsets = places * BINS
    histograms = []
    for first, second in zip(codes[:num_numeric:2], codes[1:num_numeric:2]):
        joint = sum_by_cell((offsets + first) * BINS + second, BINS**2).reshape(
            -1, BINS, BINS
        )
        histograms += [
            np.einsum(subscripts, joint) for subscripts in ("nij->ni", "nij->nj")
        ]
    for column, size in list(zip(codes, binning.sizes))[len(histograms) :]:
        histograms.append(sum_by_cell(places * size + column, size))
    packed = np.hstack(histograms)
    counts = np.rint(packed / _ROW_COUNT_UNIT)
    return np.stack([counts, packed - counts * _ROW_COUNT_UNIT])


def _apply_trees(trees: Sequence[Tree], scored: _ScoredBlock) -> _ScoredBlock:
    block, log_odds = scored
    return block, add_tree_outputs(trees, block[1], log_odds)


def _to_unweighted_stats(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return sums[0], sums[0], sums[1]
