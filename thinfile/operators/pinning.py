"""A predicate pushdown barrier that prevents expensive columns from being recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def add_pushdown_barrier(rows: DataFrame, *columns: str) -> DataFrame:
    """Force the given columns to be evaluated once per row, and move them to the end.

    Catalyst pushes a filter below a projection by inlining the column's expression, which would,
    for example, reparse a line for every validation rule. A generator blocks that pushdown.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, F.inline(F.array(F.struct(*columns))))
