"""Settings for approximate aggregations based on fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# With this accuracy, the rank error of `percentile_approx` is at most 0.1% of the row count.
QUANTILE_ACCURACY = 1000

# 2 ** 14 registers give a distinct count a standard error below 1%.
DISTINCT_LOG_REGISTERS = 14

_MAX_PARTIAL_SKETCHES = 8192


def aggregate_sketches(rows: DataFrame, *sketches: Column) -> DataFrame:
    """Aggregate a whole table into one row of sketches.

    A single task merges the partial sketches from all scan tasks. Very large inputs are therefore
    coalesced to several splits per task, so the merge cost does not grow with the table.
    """
    return rows.coalesce(_MAX_PARTIAL_SKETCHES).agg(*sketches)
