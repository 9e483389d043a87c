"""Gradient-boosted trees for log loss, trained with Spark aggregations and evaluated as SQL.

Features are low-cardinality integers. Rows are first aggregated into cells, one per distinct
feature vector. Each tree level then takes one aggregation of gradients by node, feature and value,
and only that small histogram is collected to the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.workspace import checkpoint_dataframe

_CELLS_PER_TASK = 2**16


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for the number of trees, their depth and regularization."""

    trees: int = 10
    depth: int = 3
    learning_rate: float = 0.5
    penalty: float = 1.0
    min_gain: float = 0.5
    max_step: float = 4.0


@dataclass
class Tree:
    """A decision tree rooted at node 1. Node k goes to 2k if feature <= threshold, else 2k + 1."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def sql(self, leaf_values: dict[int, float] | None = None, node: int = 1) -> str:
        """Build a SQL expression for a row's leaf value, or its leaf id without `leaf_values`."""
        if node not in self.splits:
            return str(node) if leaf_values is None else f"{leaf_values[node]!r}D"
        feature, threshold = self.splits[node]
        left = self.sql(leaf_values, 2 * node)
        right = self.sql(leaf_values, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold}, {left}, {right})"


@dataclass
class BoostedTrees:
    """A fitted model: the label's prior log-odds plus an additive ensemble of trees."""

    base: float
    trees: list[Tree]

    def probability(self) -> Column:
        """Predict the probability of the positive class from the feature columns."""
        margin = " + ".join(
            [f"{self.base!r}D", *(tree.sql(tree.values) for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({margin})))")


class _Split(NamedTuple):
    gain: float
    feature: int
    threshold: int
    left: tuple[float, float]
    right: tuple[float, float]


def fit_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Fit boosted trees on all rows. The features and boolean label must not be null.

    Boosting stops early when no split exceeds `min_gain`. With empty input, the model predicts 0.5.
    """
    cell_aggs = F.count("*").alias("cell_rows"), F.count_if(label).alias(
        "cell_positives"
    )
    cells = checkpoint_dataframe(df.groupBy(*features).agg(*cell_aggs))
    total_aggs = F.count("*"), F.sum("cell_rows"), F.sum("cell_positives")
    num_cells, num_rows, num_positives = cells.agg(*total_aggs).first()
    if not num_cells:
        return BoostedTrees(0.0, [])
    cells = checkpoint_dataframe(cells.coalesce(num_cells // _CELLS_PER_TASK + 1))
    model = BoostedTrees(
        math.log((num_positives + 0.5) / (num_rows - num_positives + 0.5)), []
    )
    for _ in range(settings.trees):
        tree = _grow(
            cells.withColumn("chance", model.probability()), features, settings
        )
        if not tree.splits:
            break
        model.trees.append(tree)
    return model


def _grow(
    cells: DataFrame, features: Sequence[str], settings: BoostingSettings
) -> Tree:
    tree = Tree()
    for level in range(settings.depth):
        best_splits: dict[int, _Split] = {}
        for (node, feature_index), bins in _histograms(
            cells, features, tree, 2**level
        ).items():
            for split in _find_candidate_splits(feature_index, bins, settings.penalty):
                if split.gain > (
                    best_splits[node].gain if node in best_splits else settings.min_gain
                ):
                    best_splits[node] = split
        for node, split in best_splits.items():
            tree.splits[node] = features[split.feature], split.threshold
            for child, (gradient, hessian) in enumerate(
                (split.left, split.right), 2 * node
            ):
                step = gradient / (hessian + settings.penalty)
                step = math.copysign(min(abs(step), settings.max_step), step)
                tree.values[child] = settings.learning_rate * step
        if not best_splits:
            break
    return tree


def _histograms(
    cells: DataFrame, features: Sequence[str], tree: Tree, first_node: int
) -> dict[tuple[int, int], list[Sequence[float]]]:
    """Collect sorted (value, gradient sum, hessian sum) bins for each frontier node and feature."""
    histogram_df = (
        cells.selectExpr(
            f"{tree.sql()} AS node",
            "cell_positives - cell_rows * chance AS gradient",
            "cell_rows * chance * (1 - chance) AS hessian",
            f"array({', '.join(f'`{name}`' for name in features)}) AS values",
        )
        .filter(F.col("node") >= first_node)
        .selectExpr(
            "node", "posexplode(values) AS (feature, value)", "gradient", "hessian"
        )
        .groupBy("node", "feature", "value")
        .sum("gradient", "hessian")
    )
    histograms = defaultdict(list)
    for node, feature_index, *bin_stats in sorted(histogram_df.collect()):
        histograms[node, feature_index].append(bin_stats)
    return histograms


def _find_candidate_splits(
    feature_index: int, bins: Sequence[Sequence[float]], l2_penalty: float
) -> list[_Split]:
    def score_leaf(gradient: float, hessian: float) -> float:
        return gradient**2 / (hessian + l2_penalty) / 2

    values, gradients, hessians = zip(*bins)
    *left_sums, parent = zip(accumulate(gradients), accumulate(hessians))
    splits = []
    for threshold, left in zip(values, left_sums):
        right = parent[0] - left[0], parent[1] - left[1]
        # Round the gain so floating-point summation order does not break ties between splits.
        gain = float(
            f"{score_leaf(*left) + score_leaf(*right) - score_leaf(*parent):.9g}"
        )
        splits.append(_Split(gain, feature_index, threshold, left, right))
    return splits
