"""Conversion of repayment probabilities to lender-facing risk scores and bands."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from thinfile.functions.numbers import round_half_even

HIGH_RISK = "High Risk"
MEDIUM_RISK = "Medium Risk"
LOW_RISK = "Low Risk"

# Inclusive lower bounds of the medium and low risk bands.
MEDIUM_RISK_MIN_SCORE = 40
LOW_RISK_MIN_SCORE = 70

RESULT_COLUMNS = ("probability_of_repayment", "risk_score", "risk_category")


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def clip_probability(probability: Column) -> Column:
    """Clip the probability to [0, 1]. Null and NaN return null rather than a bound."""
    # `greatest` skips null but propagates NaN, so encode null as NaN and apply the upper bound to
    # the negated value. Referencing `probability` once avoids duplicating the model's expression.
    non_negative = F.greatest(F.coalesce(probability, F.lit(math.nan)), F.lit(0.0))
    return F.nanvl(-F.greatest(-non_negative, F.lit(-1.0)), F.lit(None))


def risk_score(probability: Column) -> Column:
    """Scale the probability to 0-100, rounded to two decimals; higher means lower risk."""
    return round_half_even(clip_probability(probability) * 100.0, 2)


def risk_category(score: Column) -> Column:
    """Return the risk band of a rounded score, or null if the score is null."""
    return (
        F.when(score < MEDIUM_RISK_MIN_SCORE, HIGH_RISK)
        .when(score < LOW_RISK_MIN_SCORE, MEDIUM_RISK)
        .when(score >= LOW_RISK_MIN_SCORE, LOW_RISK)
    )


def risk_level(score: Column) -> Column:
    """Return the risk band as an ordinal: 0 for low, 1 for medium, 2 for high."""
    return (score < LOW_RISK_MIN_SCORE).cast("int") + (
        score < MEDIUM_RISK_MIN_SCORE
    ).cast("int")


def is_approved(score: Column) -> Column:
    """Return whether the score qualifies for approval, meaning it is not high risk."""
    return score >= MEDIUM_RISK_MIN_SCORE


def scoring_results(probability: Column) -> dict[str, Column]:
    """Derive the `RESULT_COLUMNS` from an unrounded probability, for use with `withColumns`."""
    score = risk_score(probability)
    return {
        "probability_of_repayment": round_half_even(clip_probability(probability), 4),
        "risk_score": score,
        "risk_category": risk_category(score),
    }


def risk_band_counts(score: Column) -> list[Column]:
    """Return aggregates counting the rows per band: `high_risk`, `medium_risk` and `low_risk`."""
    level = risk_level(score)
    return [
        F.count_if(level == 2).alias("high_risk"),
        F.count_if(level == 1).alias("medium_risk"),
        F.count_if(level == 0).alias("low_risk"),
    ]
