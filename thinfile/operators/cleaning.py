"""Missing value imputation for applicant rows. Used in analysis and training, never in scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.numbers import finite
from thinfile.operators.quantiles import (
    compute_exact_quantiles,
    compute_approx_quantiles,
)
from thinfile.schema import INPUT_TYPES, NUMERIC_INPUTS, TEXT_DEFAULTS

Medians = Mapping[str, float | None]


def value_or_null(name: str) -> Column:
    """Return the input column with NaN and infinite values replaced by null."""
    return finite(F.col(name)) if INPUT_TYPES[name] == "double" else F.col(name)


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str] = NUMERIC_INPUTS
) -> Medians:
    """Compute the lower median of each column's finite values, or None if it has none."""
    quantiles = compute_exact_quantiles(df, columns, [Fraction(1, 2)])
    return {name: values[0] if values else None for name, values in quantiles.items()}


def compute_approx_medians(df: DataFrame) -> Medians:
    """Approximate `compute_exact_medians` within 1% rank error, almost always in a single scan."""
    quantiles = compute_approx_quantiles(
        df, NUMERIC_INPUTS, [Fraction(1, 2)], Fraction(1, 100)
    )
    return {name: values[0] if values else None for name, values in quantiles.items()}


def impute_missing_values(df: DataFrame, medians: Medians) -> DataFrame:
    """Replace missing numeric values with `medians` and null text values with their defaults."""
    return df.withColumns(
        {
            name: F.coalesce(
                value_or_null(name), F.lit(fill_value).cast(INPUT_TYPES[name])
            )
            for name, fill_value in {**medians, **TEXT_DEFAULTS}.items()
        }
    )


def clean_applicants(
    df: DataFrame, columns: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Impute text inputs with their defaults and numeric `columns` with their medians in `df`."""
    return impute_missing_values(df, compute_exact_medians(df, columns))
