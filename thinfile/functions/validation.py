"""Validation rules that a row must pass before scoring or training."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from thinfile.functions.numbers import MAX_DOUBLE
from thinfile.schema import INPUTS, LABEL, LOCATION, VALID_LOCATIONS, VALID_RANGES


def is_valid_input(name: str) -> Column:
    """Return whether an input is non-null, finite and within its domain. Never returns null."""
    value = F.col(name)
    if name in VALID_RANGES:
        low, high = VALID_RANGES[name]
        # Spark orders NaN above every number, so the upper bound rejects NaN and infinity.
        return value.isNotNull() & value.between(
            low, MAX_DOUBLE if high is None else high
        )
    if name == LOCATION:
        return value.isNotNull() & value.isin(*VALID_LOCATIONS)
    return value.isNotNull()


def is_valid() -> Column:
    """Return whether all eleven inputs are valid. Supports predicate pushdown to Parquet scans."""
    return reduce(and_, map(is_valid_input, INPUTS))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def violations() -> Column:
    """Return the names of the invalid inputs, in file column order."""
    return matching_condition_names({name: ~is_valid_input(name) for name in INPUTS})


def is_labelled() -> Column:
    """Return whether the label is 1 (repaid) or 0 (not repaid). Never returns null."""
    return F.col(LABEL).isNotNull() & F.col(LABEL).isin(0, 1)


def label_or_null() -> Column:
    """Return the label if it is 0 or 1, otherwise null, so that its mean is the repayment rate."""
    return F.when(is_labelled(), F.col(LABEL))
