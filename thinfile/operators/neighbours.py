"""An approximate k-nearest-neighbour join whose cost per query does not grow with group size.

Each group's candidates are partitioned into cells of bounded size by splitting at the medians of
a cell's widest axes, as in a k-d tree. Each query point (`seekers`) first searches its closest
cell, which gives an upper bound on the distance to its k-th neighbour. It then probes a fixed
number of the cells whose bounding box is closer than that bound, nearest first. The result is
exact if the probes cover all such cells.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.numbers import sum_columns
from thinfile.operators.lookup import Lookup
from thinfile.operators.ordering import top_rows
from thinfile.workspace import checkpoint_dataframe

CELL_ROWS = 2048
PROBES = 24

_MAX_SPLITS = 3
_MAX_FAN_OUT = 2**_MAX_SPLITS
_QUERIES_PER_BLOCK = 64
_NEIGHBOUR_ORDER = ("distance", "neighbour_id")


def find_nearest_neighbours(
    seekers: DataFrame,
    candidates: DataFrame,
    *,
    by: Sequence[str],
    axes: Sequence[str],
    count: int,
    cell_rows: int = CELL_ROWS,
    probes: int = PROBES,
) -> DataFrame:
    """Find each query point's `count` nearest candidates with matching non-null `by` columns.

    Both `seekers` (the query points) and `candidates` need a bigint `id` and the double columns
    `axes`. Candidates also need a `tag`, which is passed through. The result has `id`, `rank`,
    `neighbour_id`, `tag` and the Euclidean `distance`. Ties for the last rank are broken
    arbitrarily. Each query searches at most about `probes` cells, so it may miss a true neighbour
    in a large group.
    """
    if cell_rows < count * _MAX_FAN_OUT:
        raise ValueError(f"cell_rows must be at least {_MAX_FAN_OUT} times count")
    index = _CellIndex.build(
        _assign_root_cells(candidates, by, axes, "tag"), axes, count, cell_rows
    )
    queries_df = _assign_root_cells(seekers, by, axes)

    assigned_df = checkpoint_dataframe(
        index.closest(queries_df.withColumn("root", F.col("cell")))
    )
    initial_matches_df = checkpoint_dataframe(
        index.search(assigned_df.withColumn("bound", F.lit(np.inf)))
    )
    bounds_df = initial_matches_df.groupBy("id").agg(F.max("distance").alias("bound"))
    root_queries_df = assigned_df.join(bounds_df, "id").select(
        "id", *axes, "bound", F.col("cell").alias("home"), F.col("root").alias("cell")
    )
    probes_df = checkpoint_dataframe(
        index.within_bound(root_queries_df, probes).filter(
            F.col("cell") != F.col("home")
        )
    )
    matches_df = initial_matches_df.unionByName(index.search(probes_df))
    return top_rows(matches_df, count, by=["id"], order=_NEIGHBOUR_ORDER)


@dataclass(frozen=True)
class _CellIndex:
    """A spatial index of candidates by leaf cell, with a parent-to-children lookup per level."""

    candidates: DataFrame
    levels: Sequence[Lookup]
    axes: Sequence[str]
    count: int
    cell_rows: int

    @classmethod
    def build(
        cls, df: DataFrame, axes: Sequence[str], count: int, cell_rows: int
    ) -> _CellIndex:
        # At most `count` candidates with identical coordinates can be returned. Dropping the rest
        # ensures that every oversized cell varies along some axis and can be split.
        df = checkpoint_dataframe(
            top_rows(df, count, by=["cell", *axes], order=["id"]).drop("rank")
        )
        levels: list[Lookup] = []
        while True:
            split_lookup = Lookup(_find_split_points(df, axes, cell_rows), ["cell"])
            if split_lookup.table.isEmpty():
                return cls(df, levels, axes, count, cell_rows)
            split_df = checkpoint_dataframe(_split_cells(split_lookup.join(df), axes))
            levels.append(Lookup(_summarize_child_cells(split_df, axes), ["cell"]))
            df = split_df.drop("parent")

    def closest(self, seekers: DataFrame) -> DataFrame:
        """Assign each query point to a nearby leaf cell with at least `count` candidates."""
        for level in self.levels:
            eligible = F.filter("parts", lambda child: child["rows"] >= self.count)
            distances = F.transform(
                eligible, lambda child: F.struct(self._gap(child), child["cell"])
            )
            nearest = F.array_min(
                distances.cast("array<struct<gap double, cell string>>")
            )["cell"]
            assigned_df = level.join_chained(seekers).withColumn(
                "cell", F.coalesce(nearest, "cell")
            )
            seekers = assigned_df.drop("parts")
        return seekers

    def within_bound(self, seekers: DataFrame, probes: int) -> DataFrame:
        """Return each query's nearest `probes` cells whose bounding box is closer than `bound`."""
        child = F.col("part")
        seekers = seekers.withColumn("gap", F.lit(0.0))
        box_distance = F.when(child.isNull(), F.col("gap")).otherwise(self._gap(child))
        for depth, level in enumerate(self.levels, start=1):
            seekers = (
                level.join_chained(seekers)
                .withColumn("part", F.explode_outer("parts"))
                .withColumns(
                    {"gap": box_distance, "cell": F.coalesce(child["cell"], "cell")}
                )
                .filter(F.col("gap") < F.col("bound"))
                .drop("parts", "part")
            )
            if _MAX_FAN_OUT**depth > probes:
                seekers = top_rows(
                    seekers, probes, by=["id"], order=["gap", "cell"]
                ).drop("rank")
        return seekers

    def search(self, probes_df: DataFrame) -> DataFrame:
        """Find the nearest candidates for each (query, cell) pair in `probes_df`.

        Queries on a hot cell are split into shards, and its candidates are replicated to each.
        """
        shard_counts_df = probes_df.groupBy("cell").agg(
            F.ceil(F.count("*") / self.cell_rows).alias("shards")
        )
        shard_lookup = Lookup(shard_counts_df, ["cell"])
        shard = F.pmod(F.xxhash64("id"), F.col("shards"))
        all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        queries_df = shard_lookup.join(probes_df).select(
            "cell", shard.alias("shard"), "id", "bound", *self.axes
        )
        replicated_df = shard_lookup.join(self.candidates, "inner").withColumn(
            "shard", all_shards
        )
        axes = list(self.axes)
        count = self.count
        tag_type = dict(replicated_df.dtypes)["tag"]
        return (
            queries_df.groupBy("cell", "shard")
            .cogroup(replicated_df.groupBy("cell", "shard"))
            .applyInArrow(
                lambda seekers, candidates: _search_cell(
                    seekers, candidates, axes, count
                ),
                f"id bigint, neighbour_id bigint, tag {tag_type}, distance double",
            )
        )

    def _gap(self, child: Column) -> Column:
        """Return the distance from the row's point to a child cell's bounding box."""
        deltas = [
            F.col(axis)
            - F.least(F.greatest(axis, child[f"{axis}_low"]), child[f"{axis}_high"])
            for axis in self.axes
        ]
        return F.sqrt(sum_columns(delta * delta for delta in deltas))


def _assign_root_cells(
    df: DataFrame, by: Sequence[str], axes: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Assign each row to its group's root cell, identified by a hash of the group key."""
    root = F.base64(F.unhex(F.sha2(F.to_json(F.struct(*by)), 224)))
    # Both sides usually come from one table, so alias the columns to disambiguate the cogroup.
    columns = (F.col(name).alias(name) for name in ("id", *extra_cols, *axes))
    return df.select(root.alias("cell"), *columns)


def _find_split_points(df: DataFrame, axes: Sequence[str], cell_rows: int) -> DataFrame:
    """Find one to three split points (`cuts`) on the widest axes of each oversized cell."""

    def build_split(axis_index: int, axis: str) -> Column:
        quantiles = F.percentile_approx(axis, [0.1, 0.5, 0.9], 100)
        return F.struct(
            (quantiles[2] - quantiles[0]).alias("width"),
            (F.max(axis) - F.min(axis)).alias("range"),
            F.lit(axis_index).alias("axis"),
            quantiles[1].alias("median"),
            F.max(axis).alias("top"),
        )

    loads_df = df.groupBy("cell").agg((F.count("*") / cell_rows).alias("load"))
    oversized_df = Lookup(loads_df.filter(F.col("load") > 1), ["cell"]).join(
        df, "inner"
    )
    widest_first = F.sort_array(
        F.array(*map(build_split, range(len(axes)), axes)), asc=False
    )
    num_splits = (
        F.when(F.col("load") <= 1.5, 1)
        .when(F.col("load") <= 3, 2)
        .otherwise(_MAX_SPLITS)
    )
    return oversized_df.groupBy("cell", "load").agg(
        F.slice(widest_first, 1, num_splits).alias("cuts")
    )


def _split_cells(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    def append_split_bit(acc: Column, split: Column) -> Column:
        # The maximum always goes to the upper side, so a cell splits even if the median equals it.
        value = F.array(*axes)[split["axis"]]
        return 2 * acc + ((value > split["median"]) | (value == split["top"])).cast(
            "int"
        )

    child_index = F.aggregate("cuts", F.lit(0), append_split_bit)
    is_split = F.col("cuts").isNotNull()
    child_id = F.concat("cell", child_index.cast("string"))
    return df.withColumns(
        {
            "parent": F.when(is_split, F.col("cell")),
            "cell": F.when(is_split, child_id).otherwise(F.col("cell")),
        }
    ).drop("load", "cuts")


def _summarize_child_cells(df: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Return each split cell's children (at most eight) with row counts and bounding boxes."""
    boxes_df = (
        df.filter(F.col("parent").isNotNull())
        .groupBy("parent", "cell")
        .agg(
            F.count("*").alias("rows"),
            *(F.min(axis).alias(f"{axis}_low") for axis in axes),
            *(F.max(axis).alias(f"{axis}_high") for axis in axes),
        )
    )
    children = F.collect_list(F.struct(*boxes_df.drop("parent").columns))
    return (
        boxes_df.groupBy("parent")
        .agg(children.alias("parts"))
        .withColumnRenamed("parent", "cell")
    )


def _search_cell(
    seekers: pa.Table, candidates: pa.Table, axes: Sequence[str], count: int
) -> pa.Table:
    """Find each query's nearest candidates in one cell, limited to those within its `bound`."""
    query_points, candidate_points = (
        np.column_stack([side[axis].to_numpy() for axis in axes])
        for side in (seekers, candidates)
    )
    bounds = seekers["bound"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(
        0, len(query_points) if len(candidate_points) else 0, _QUERIES_PER_BLOCK
    ):
        block = slice(start, start + _QUERIES_PER_BLOCK)
        with np.errstate(over="ignore", invalid="ignore"):
            query_idx, candidate_idx = _find_candidate_pairs(
                query_points[block], candidate_points, bounds[block], count
            )
            distances = np.sqrt(
                (
                    (query_points[block][query_idx] - candidate_points[candidate_idx])
                    ** 2
                ).sum(axis=1)
            )
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        top_k = np.lexsort((candidate_ids[candidate_idx], distances, query_idx))[
            ranks < count
        ]
        matches.append(
            (start + query_idx[top_k], candidate_idx[top_k], distances[top_k])
        )
    query_idx, candidate_idx, distances = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "id": seekers["id"].take(query_idx),
            "neighbour_id": candidate_ids[candidate_idx],
            "tag": candidates["tag"].take(candidate_idx),
            "distance": distances,
        }
    )


def _find_candidate_pairs(
    query_points: np.ndarray,
    candidate_points: np.ndarray,
    bounds: np.ndarray,
    count: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) index pairs that need an exact distance, sorted by query.

    One matrix product estimates all squared distances, minus each query's squared norm. This loses
    precision to floating-point cancellation, so the thresholds include a tolerance that exceeds
    the possible error.
    """
    query_sq_norms = np.einsum("ij,ij->i", query_points, query_points)
    candidate_sq_norms = np.einsum("ij,ij->i", candidate_points, candidate_points)
    estimates = (-2 * query_points) @ candidate_points.T
    estimates += candidate_sq_norms
    thresholds = bounds**2 - query_sq_norms
    if np.isinf(bounds).any() and len(candidate_points) > count:
        thresholds = np.partition(estimates, count - 1, axis=1)[:, count - 1]
    too_far = (
        estimates
        > (thresholds + 1e-13 * (query_sq_norms + candidate_sq_norms.max()))[:, None]
    )
    return np.divmod(np.flatnonzero(~too_far), len(candidate_points))
