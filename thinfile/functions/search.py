"""Lookups in small literal arrays embedded in the query plan."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array of `element_type` from one JSON literal rather than a literal per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def search_sorted(value: Column, boundaries: Sequence, element_type: str) -> Column:
    """Count the ascending `boundaries` <= `value` using binary search, returning 0 for null."""
    bounds = literal_array(boundaries, element_type)
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step - 1) <= value, index + step).otherwise(
            index
        )

    return F.aggregate(literal_array(steps, "int"), F.lit(0), advance)
