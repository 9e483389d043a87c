"""Deduplication that keeps the latest version of each record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by the `version` columns, treating null versions as oldest.

    This uses an aggregation rather than a window, so partial aggregation emits one row per key
    from each task and a key with many versions costs no more to shuffle than any other.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest_df = rows.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.struct(*version)).alias("latest")
    )
    return latest_df.select(
        *(name if name in key else f"latest.{name}" for name in rows.columns)
    )
