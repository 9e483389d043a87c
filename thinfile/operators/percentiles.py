"""Exact percentile ranks within groups of any size, using one shuffle per column."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.functions.search import search_sorted
from thinfile.operators.lookup import Lookup, find_hot_keys
from thinfile.workspace import get_shuffle_partitions


def with_percentiles(
    rows: DataFrame, output_names: Mapping[str, str], *, by: Sequence[str], key: str
) -> DataFrame:
    """Add `group_rows` and each input column's percentile rank (`cume_dist`) within the group.

    `output_names` maps input columns, which must be finite, to output names. `key` identifies rows.

    A small group is one window partition. A hot group is split into value bands with precomputed
    sizes, and each band is a window partition. A very frequent value gets its own band, which needs
    no sorting, so its rows are salted across all tasks.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    probabilities = [i / num_partitions for i in range(1, num_partitions + 1)]
    edges = rows.approxQuantile(
        list(output_names), probabilities, 0.25 / num_partitions
    )
    hot_keys = F.broadcast(
        find_hot_keys(rows, by).select(F.col("_hot_key").alias("_hot_group"))
    )
    is_hot = F.col("_hot_group").isNotNull()
    band_cols = {
        f"_{name}_band": F.when(is_hot, _band(name, col_edges))
        for name, col_edges in zip(output_names, edges)
    }
    banded = rows.join(
        hot_keys, F.struct(*by) == F.col("_hot_group"), "left"
    ).withColumns(band_cols)

    size_lookup = Lookup(
        _count_band_sizes(banded.filter(is_hot), list(band_cols)),
        ["_hot_group", "_band", "_of"],
    )
    for band in band_cols:
        band_lookup = size_lookup.part(
            F.col("_of") == band, ["_hot_group", "_band"], ["_sizes"]
        )
        joined = band_lookup.join_chained(banded.withColumn("_band", F.col(band)))
        banded = joined.withColumnRenamed("_sizes", f"{band}_sizes")

    for (name, output_name), band in zip(output_names.items(), band_cols):
        is_single_value = F.col(band) % 2 == 1
        sizes = F.col(f"{band}_sizes")
        salt = F.when(is_single_value, F.hash(key) % num_partitions)
        window = Window.partitionBy(*by, band, "_salt").orderBy(name)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rank_in_band = F.when(is_single_value, sizes["rows"]).otherwise(
            F.count("*").over(window)
        )
        cumulative_count = rank_in_band + F.coalesce(sizes["below"], F.lit(0))
        group_size = F.coalesce(sizes["total"], F.count("*").over(full_window))
        output_cols = {
            output_name: cumulative_count / group_size,
            "group_rows": group_size,
        }
        banded = banded.withColumn("_salt", salt).withColumns(output_cols)
    return banded.select(*rows.columns, "group_rows", *output_names.values())


def _band(name: str, edges: Sequence[float]) -> Column:
    """Return the band index: odd for a value equal to an edge, even for any other value."""
    boundaries = [
        boundary
        for edge in set(edges)
        for boundary in (edge, math.nextafter(edge, math.inf))
    ]
    return search_sorted(F.col(name).cast("double"), sorted(boundaries), "double")


def _count_band_sizes(rows: DataFrame, band_cols: list[str]) -> DataFrame:
    grouped = rows.unpivot("_hot_group", band_cols, "_of", "_band").groupBy(
        "_hot_group", "_of", "_band"
    )
    window = Window.partitionBy("_hot_group", "_of")
    sizes = F.struct(
        F.col("count").alias("rows"),
        (F.sum("count").over(window.orderBy("_band")) - F.col("count")).alias("below"),
        F.sum("count").over(window).alias("total"),
    )
    return grouped.count().withColumn("_sizes", sizes).drop("count")
