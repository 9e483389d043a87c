"""Behavioural features derived from an applicant's inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from thinfile.functions.numbers import sum_columns
from thinfile.schema import AMOUNT, DELAY, INCOME, SAVINGS, SPENDING, TIMELINESS, UPI

# Applicants with fewer monthly UPI transactions than this are considered underbanked.
UNDERBANKED_THRESHOLD = 8

# Weights of the repayment signal, in summation order.
SIGNAL_WEIGHTS = {
    UPI: 0.035,
    INCOME: 0.00001,
    TIMELINESS: 1.35,
    SAVINGS: 1.1,
    SPENDING: -0.85,
    DELAY: -0.04,
}
SIGNAL_INPUTS = tuple(SIGNAL_WEIGHTS)

# The signal at which repayment and default are equally likely.
EVEN_ODDS_SIGNAL = 1.8


def is_underbanked() -> Column:
    """Return whether the applicant's monthly UPI transaction count is below the threshold."""
    return F.col(UPI) < UNDERBANKED_THRESHOLD


def derived_features() -> dict[str, Column]:
    """Return the three model features derived from the raw inputs, for use with `withColumns`."""
    return {
        "digital_activity_score": F.col(UPI) * F.col(AMOUNT) / 1000.0,
        "financial_discipline_score": (F.col(TIMELINESS) + F.col(SAVINGS)) / 2.0,
        "is_underbanked": F.when(is_underbanked(), 1).otherwise(0),
    }


def repayment_signal() -> Column:
    """Compute a fixed weighted sum of behavioural inputs; higher means more likely to repay."""
    return sum_columns(F.col(name) * weight for name, weight in SIGNAL_WEIGHTS.items())


def analysis_features() -> dict[str, Column]:
    """Return the derived features and repayment signal, in the column order of the peer tables."""
    features = derived_features()
    underbanked_flag = features.pop("is_underbanked")
    return {
        **features,
        "repayment_signal": repayment_signal(),
        "is_underbanked": underbanked_flag,
    }


def heuristic_score() -> Column:
    """Compute an unrounded score from 0 to 100 without a trained model; higher means lower risk."""
    return 100.0 / (1.0 + F.exp(EVEN_ODDS_SIGNAL - repayment_signal()))
