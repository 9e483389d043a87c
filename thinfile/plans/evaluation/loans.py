"""The loans dataset: past predictions joined to their reported repayment outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.times import utc_month
from thinfile.functions.validation import is_labelled
from thinfile.operators.latest import latest_per_key
from thinfile.schema import LABEL
from thinfile.sources.tables import read_table


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return each prediction's latest labelled outcome; later reports supersede earlier ones."""
    labelled = outcomes.filter(is_labelled())
    latest = latest_per_key(labelled, ["prediction_id"], ["reported_at", "outcome_id"])
    return latest.select("prediction_id", "reported_at", LABEL)


def join_predictions_to_outcomes(history: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row per prediction that has an outcome and a logged `probability` in [0, 1].

    The other columns are `prediction_id`, `log_month`, `model_version` (`unknown` if it was not
    logged), `loan_repaid` and `reported_at`.
    """
    predictions = history.filter(F.col("logged_probability").between(0, 1)).select(
        "prediction_id",
        utc_month("created_at").alias("log_month"),
        F.coalesce("model_version", F.lit("unknown")).alias("model_version"),
        F.col("logged_probability").alias("probability"),
    )
    return predictions.join(get_latest_outcomes(outcomes), "prediction_id")


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the predictions in `data_dir` and join them to their latest outcomes."""
    history = read_table(spark, data_dir, "prediction_history")
    return join_predictions_to_outcomes(
        history, read_table(spark, data_dir, "loan_outcomes")
    )


def count_outcomes_by_probability(loans: DataFrame) -> DataFrame:
    """Count total `loans` and `repaid` loans per model version and probability."""
    return loans.groupBy("model_version", "probability").agg(
        F.count("*").alias("loans"), F.sum(LABEL).alias("repaid")
    )
