"""Reason codes and counterfactual explanations for applicant scores."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.numbers import round_half_even
from thinfile.functions.risk import (
    LOW_RISK_MIN_SCORE,
    MEDIUM_RISK_MIN_SCORE,
    is_approved,
    risk_score,
    sigmoid,
)
from thinfile.functions.validation import is_valid
from thinfile.models.scorecard import Scorecard, load_saved_scorecard
from thinfile.models.serving import with_score_columns
from thinfile.operators.pinning import add_pushdown_barrier
from thinfile.schema import DELAY, SAVINGS, SPENDING, TIMELINESS
from thinfile.sources.tables import read_table

# Behavioural inputs an applicant can change, with step sizes signed in the direction of improvement.
BEHAVIOUR_STEPS = {TIMELINESS: 0.01, SAVINGS: 0.01, SPENDING: -0.01, DELAY: -1.0}

# Minimum log odds at which the rounded score reaches the approval threshold.
_APPROVAL_LOG_ODDS = -math.log(100 / (MEDIUM_RISK_MIN_SCORE - 0.005) - 1)


def explain_scores(
    applicants: DataFrame, scorecard: Scorecard, max_reasons: int = 3
) -> DataFrame:
    """Return the most negative scorecard terms for each valid applicant who is not low risk."""
    scored = with_score_columns(applicants.filter(is_valid()), scorecard)
    return (
        scorecard.with_lowest_terms(
            scored.filter(F.col("risk_score") < LOW_RISK_MIN_SCORE), max_reasons
        )
        .select(
            "applicant_id",
            "risk_score",
            F.posexplode("lowest").alias("position", "reason"),
        )
        .filter(F.col("reason.contribution") < 0)
        .select(
            "applicant_id",
            (F.col("position") + 1).alias("reason_rank"),
            "reason.term",
            "reason.contribution",
            "risk_score",
        )
    )


def find_approval_counterfactuals(
    applicants: DataFrame, scorecard: Scorecard
) -> DataFrame:
    """Find the smallest single-input changes that get each valid high risk applicant approved.

    Returns one row per applicant and behavioural input that can reach approval on its own within
    its valid range. The log odds are linear in each of these inputs, so a single perturbation
    determines the number of steps required.
    """
    score_columns = {
        "risk_score": risk_score(sigmoid(F.col("log_odds"))),
        "from_numbers": scorecard.numeric_log_odds(),
    }
    scored = add_pushdown_barrier(
        scorecard.with_log_odds(applicants.filter(is_valid())).withColumns(
            score_columns
        ),
        *score_columns,
    )
    declined = scored.filter(~is_approved(F.col("risk_score")))

    passthrough_columns = [
        name for name in declined.columns if name not in BEHAVIOUR_STEPS
    ]
    perturbed = declined.select(
        *passthrough_columns,
        F.inline(F.array(*map(_apply_behaviour_step, BEHAVIOUR_STEPS))),
    )
    gains = perturbed.withColumn(
        "gain", scorecard.numeric_log_odds() - F.col("from_numbers")
    )
    required_steps = F.ceil(
        F.try_divide(_APPROVAL_LOG_ODDS - F.col("log_odds"), "gain")
    )
    target = round_half_even(F.col("current_value") + required_steps * F.col("step"), 9)
    counterfactuals = (
        add_pushdown_barrier(gains, "gain")
        .filter(F.col("gain") > 0)
        .withColumn("target_value", target)
    )
    # Increasing inputs are ratios capped at 1; decreasing inputs have a lower bound of 0.
    value = F.col("target_value")
    return counterfactuals.filter(
        F.when(F.col("step") > 0, value <= 1).otherwise(value >= 0)
    ).select(
        "applicant_id", "input_name", "risk_score", "current_value", "target_value"
    )


def _apply_behaviour_step(habit: str) -> Column:
    """Build a struct of all behavioural inputs with `habit` shifted by one step.

    The struct also holds that input's name, step size and original value.
    """
    step = BEHAVIOUR_STEPS[habit]
    return F.struct(
        F.lit(habit).alias("input_name"),
        F.lit(step).alias("step"),
        F.col(habit).cast("double").alias("current_value"),
        *(
            (F.col(name) + (step if name == habit else 0.0)).alias(name)
            for name in BEHAVIOUR_STEPS
        ),
    )


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three reason codes for each high or medium risk applicant."""
    applicants = read_table(spark, data_dir, "applicants")
    return explain_scores(applicants, load_saved_scorecard(spark, data_dir))


def approval_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-input improvements that would get each high risk applicant approved."""
    applicants = read_table(spark, data_dir, "applicants")
    return find_approval_counterfactuals(
        applicants, load_saved_scorecard(spark, data_dir)
    )
