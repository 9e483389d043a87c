"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.llm.batches import Batches, rebatch_by_key
from thinfile.operators.lookup import Lookup
from thinfile.workspace import checkpoint_dataframe

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame, *, links_per_task: int = 2**20) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Root nodes are omitted.

    `edges` has two non-null bigint columns. Each iteration contracts the edges within each
    partition to stars, then uses pointer jumping to redirect each edge to its root's root. The
    iteration count is roughly logarithmic in the longest path. Edges are partitioned by their
    larger endpoint, so a large star does not cause partition skew.
    """

    def contract_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_key(batches, "node", links_per_task):
            yield to_edge_batch(
                *contract_to_stars(chunk["node"].to_numpy(), chunk["root"].to_numpy())
            )

    endpoints = edges.columns
    edges = checkpoint_dataframe(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
        )
    )
    num_partitions = edges.count() // links_per_task + 1
    while True:
        partitioned_edges = edges.repartition(
            num_partitions, "node"
        ).sortWithinPartitions("node")
        edges = checkpoint_dataframe(
            partitioned_edges.mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        parents = edges.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("next"), F.count("*").alias("ways")
        )
        parent_lookup = Lookup(parents, ["root"])
        joined_df = parent_lookup.join(edges)
        if (
            parent_lookup.table.filter("ways > 1").isEmpty()
            and joined_df.filter("ways > 0").isEmpty()
        ):
            return edges
        edges = joined_df.select("node", F.coalesce("next", "root").alias("root"))


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with one edge from every other node to its smallest."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes != nodes[roots]
    return nodes[is_leaf], nodes[roots[is_leaf]]


def to_edge_batch(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Build a record batch matching `EDGE_SCHEMA`."""
    return pa.record_batch({"node": nodes, "root": roots})
