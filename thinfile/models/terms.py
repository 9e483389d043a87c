"""Model terms: the named features that saved models reference.

A term is `intercept`, one of the twelve numeric features, or an indicator such as
`occupation=nurse`, which is 1 when the input matches that category exactly.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from thinfile.functions.features import derived_features
from thinfile.schema import NUMERIC_INPUTS, TEXT_INPUTS

INTERCEPT = "intercept"


def parse_indicator_term(term: str) -> tuple[str, str] | None:
    """Parse an indicator term into (input name, category), or return None for any other term."""
    name, separator, category = term.partition("=")
    return (name, category) if separator and name in TEXT_INPUTS else None


def term_values(terms: Iterable[str]) -> dict[str, Column]:
    """Return a column expression for each term's value, cast to double."""
    numeric_exprs = {
        INTERCEPT: F.lit(1),
        **{name: F.col(name) for name in NUMERIC_INPUTS},
    }
    numeric_exprs.update(derived_features())
    values = {}
    for term in terms:
        if indicator := parse_indicator_term(term):
            values[term] = (F.col(indicator[0]) == indicator[1]).cast("double")
        elif term in numeric_exprs:
            values[term] = numeric_exprs[term].cast("double")
        else:
            raise ValueError(f"The model uses the unknown term {term!r}")
    return values


def collect_model_rows(model_df: DataFrame, max_rows: int) -> list[Row]:
    """Collect a model table to the driver, raising if it is too large to send to every task."""
    rows = model_df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"The model table has more than {max_rows:,} rows")
    return rows
