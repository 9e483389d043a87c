"""Isotonic regression of success rates, for any number of groups at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thinfile.operators.lookup import Lookup
from thinfile.workspace import checkpoint_dataframe


def with_isotonic_rate(
    points_df: DataFrame, *, by: str, order: str, successes: str, trials: str
) -> DataFrame:
    """Add `isotonic_rate`, the non-decreasing least-squares fit to `successes / trials`.

    `points_df` must have one row per non-null `by` and `order`. Adjacent violators can be pooled
    in any order, so evenly sized range partitions are pooled in parallel first. A second pass per
    group processes only the resulting blocks, whose rates strictly increase within a partition.
    """

    def pool_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        pdf["block"] = _pool_adjacent_violators(
            pdf[successes].tolist(), pdf[trials].tolist()
        )
        totals = pdf.groupby("block")[[successes, trials]].transform("sum")
        return pdf.assign(isotonic_rate=totals[successes] / totals[trials])

    def apply_pooling(df: DataFrame, *keys: str) -> DataFrame:
        input_df = df.withColumns(
            {"block": F.lit(0).cast("bigint"), "isotonic_rate": F.lit(0.0)}
        )
        return input_df.groupBy(*keys).applyInPandas(pool_group, input_df.schema)

    partitioned_df = points_df.repartitionByRange(by, order).withColumn(
        "slice", F.spark_partition_id()
    )
    local_fit_df = checkpoint_dataframe(
        apply_pooling(partitioned_df, by, "slice").withColumnRenamed(
            "block", "local_block"
        )
    )
    block_key = [by, "slice", "local_block"]
    blocks_df = local_fit_df.groupBy(*block_key).agg(
        F.min(order).alias(order),
        F.sum(successes).alias(successes),
        F.sum(trials).alias(trials),
    )
    rate_lookup = Lookup(
        apply_pooling(blocks_df, by).select(*block_key, "isotonic_rate"), block_key
    )
    return rate_lookup.join(local_fit_df.drop("isotonic_rate")).select(
        *points_df.columns, "isotonic_rate"
    )


def _pool_adjacent_violators(successes: list[int], trials: list[int]) -> np.ndarray:
    """Pool adjacent violators using exact rate comparisons and return each point's block index."""
    blocks: list[tuple[int, int, int]] = []
    for n_successes, n_trials in zip(successes, trials):
        size = 1
        while blocks and blocks[-1][0] * n_trials >= n_successes * blocks[-1][1]:
            prev_successes, prev_trials, prev_size = blocks.pop()
            n_successes, n_trials, size = (
                n_successes + prev_successes,
                n_trials + prev_trials,
                size + prev_size,
            )
        blocks.append((n_successes, n_trials, size))
    return np.repeat(np.arange(len(blocks)), [size for _, _, size in blocks])
