"""Load and apply tree ensembles stored as a table of nodes.

Tens of thousands of splits are too many for one generated SQL expression, and joining applicants
to nodes level by level would shuffle every applicant hundreds of times. Instead, the trees are
sent to the executors and evaluated on Arrow batches, which avoids a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.risk import sigmoid
from thinfile.models.terms import INTERCEPT, collect_model_rows, term_values
from thinfile.sources.tables import read_table

RANDOM_FOREST = "random_forest"
BOOSTED_TREES = "boosted_trees"
MAX_NODES = 2_000_000

_LEAF = "leaf"

# Advancing every row by one tree level costs about as much as this many vectorized split tests.
_BRANCHES_PER_STEP = 24


class _Tree(NamedTuple):
    """A tree stored as flat node arrays, root first. A leaf's child indices point to itself."""

    terms: np.ndarray
    values: np.ndarray
    children: np.ndarray
    depth: int


@dataclass(frozen=True)
class TreeEnsemble:
    """A random forest, which averages probabilities, or boosted trees, which sum log odds."""

    name: str
    terms: Sequence[str]
    trees: Sequence[_Tree]

    def probability(self) -> Column:
        """Return a column expression for the unrounded repayment probability."""
        trees, num_terms = self.trees, len(self.terms)

        @F.arrow_udf("double")
        def sum_tree_outputs(values: pa.Array) -> pa.Array:
            by_term = (
                values.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_terms)
                .T.copy()
            )
            total = np.zeros(len(values))
            for tree in trees:
                is_dense = len(tree.values) // 2 > _BRANCHES_PER_STEP * tree.depth
                total += tree.values.take(
                    (_traverse_tree if is_dense else _sweep)(tree, by_term)
                )
            return pa.array(total)

        total = sum_tree_outputs(F.array(*term_values(self.terms).values()))
        return total / len(trees) if self.name == RANDOM_FOREST else sigmoid(total)

    def with_probability(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """Add the repayment probability as column `name`."""
        return df.withColumn(name, self.probability())


def load_ensembles(nodes_df: DataFrame) -> dict[str, TreeEnsemble]:
    """Load all models from a table of `model_name`, `tree_no`, `node_no`, `term` and `node_value`.

    The root is node 1. From node k, a row goes to node 2k if the term is at most the node's value,
    and otherwise to node 2k + 1. A node whose term is `leaf` holds the tree's output.
    """
    selected_df = nodes_df.select(
        "model_name", "tree_no", "node_no", "term", "node_value"
    )
    models: dict[str, dict[int, dict]] = defaultdict(lambda: defaultdict(dict))
    term_indices = {INTERCEPT: 0}
    for model_name, tree_no, node_no, term, value in collect_model_rows(
        selected_df, MAX_NODES
    ):
        models[model_name][tree_no][node_no] = (term, value)
        if term != _LEAF:
            term_indices.setdefault(term, len(term_indices))
    if unknown := set(models) - {RANDOM_FOREST, BOOSTED_TREES}:
        raise ValueError(f"Unknown kinds of tree model: {sorted(unknown)}")
    return {
        name: TreeEnsemble(
            name,
            list(term_indices),
            [_build_tree(trees[n], term_indices) for n in sorted(trees)],
        )
        for name, trees in sorted(models.items())
    }


def load_saved_ensembles(spark: SparkSession, data_dir: str) -> dict[str, TreeEnsemble]:
    """Load the tree ensembles from the `model_nodes` table in `data_dir`."""
    return load_ensembles(read_table(spark, data_dir, "model_nodes"))


def _build_tree(
    nodes: Mapping[int, tuple[str, float]], term_indices: Mapping[str, int]
) -> _Tree:
    node_indices = {node_no: index for index, node_no in enumerate(sorted(nodes))}
    terms, values = zip(*map(nodes.get, node_indices))
    children = [
        [
            node_indices[node_no if term == _LEAF else 2 * node_no + side]
            for side in (0, 1)
        ]
        for node_no, term in zip(node_indices, terms)
    ]
    return _Tree(
        np.array([term_indices.get(term, 0) for term in terms]),
        np.array(values),
        # Use the smallest dtype to process the most rows per SIMD instruction.
        np.array(children, np.min_scalar_type(-len(nodes))),
        depth=max(nodes).bit_length() - 1,
    )


def _traverse_tree(tree: _Tree, by_term: np.ndarray) -> np.ndarray:
    """Find each row's leaf index level by level. The cost per row depends only on tree depth."""
    rows = np.arange(by_term.shape[1])
    nodes = np.zeros(len(rows), int)
    for _ in range(tree.depth):
        goes_left = by_term.take(
            tree.terms.take(nodes) * len(rows) + rows
        ) <= tree.values.take(nodes)
        nodes = tree.children.take(2 * nodes + ~goes_left).astype(int)
    return nodes


def _sweep(tree: _Tree, by_term: np.ndarray, node: int = 0) -> np.ndarray | np.integer:
    """Find each row's leaf index by evaluating every split on all rows. Best for sparse trees."""
    left, right = tree.children[node]
    if left == right:
        return left
    goes_left = by_term[tree.terms[node]] <= tree.values[node]
    left = _sweep(tree, by_term, left)
    right = _sweep(tree, by_term, right)
    return right + goes_left.view(np.int8) * (left - right)
