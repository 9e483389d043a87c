"""Retraining the linear model on current applicants or reported loan outcomes."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.validation import is_labelled, is_valid
from thinfile.models.classifiers import LOGISTIC_REGRESSION, Experiment
from thinfile.models.preprocessing import Preprocessor, count_labels
from thinfile.models.terms import INTERCEPT
from thinfile.plans.evaluation.loans import get_latest_outcomes
from thinfile.schema import INPUTS, LABEL
from thinfile.sources.tables import read_table, create_local_dataframe, table_location
from thinfile.workspace import checkpoint_dataframe, new_run_dir

RETRAINING_CUTOFF = datetime(2025, 10, 1, tzinfo=timezone.utc)


def refit_scorecard(applicants: DataFrame, output_dir: str) -> DataFrame:
    """Fit a class-balanced scorecard on the valid, labelled applicants and return its terms.

    The terms are saved as `model_terms.parquet` in `output_dir` for the scoring jobs to load.
    If either class is missing, no model is fitted and the weights are null.
    """
    spark = applicants.sparkSession
    train_df = applicants.filter(is_valid() & is_labelled())
    if all(count_labels(train_df).values()):
        model = Experiment.without_holdout(train_df, medians={}).fit(
            LOGISTIC_REGRESSION
        )
        (regression,) = model.classifier.stages
        preprocessor = model.preprocessor
        intercept = regression.intercept
        coefficients = regression.coefficients.toArray().tolist()
    else:
        preprocessor = Preprocessor.fit(train_df, medians={})
        intercept = None
        coefficients = [None] * preprocessor.width

    scaling = preprocessor.scaling
    numeric_terms = zip(
        scaling.centers,
        scaling.centers.values(),
        scaling.spreads.values(),
        coefficients,
    )
    base_terms = create_local_dataframe(
        spark,
        [(INTERCEPT, 0.0, 1.0, intercept), *numeric_terms],
        "term string, center double, spread double, weight double",
    )
    weights = create_local_dataframe(
        spark, enumerate(coefficients), "slot int, weight double"
    )
    categorical_terms = preprocessor.categories.table.join(weights, "slot").select(
        F.concat_ws("=", "input_name", "category"), F.lit(0.0), F.lit(1.0), "weight"
    )
    terms = base_terms.union(categorical_terms).hint("rebalance")
    terms.write.parquet(table_location(output_dir, "model_terms"), mode="overwrite")
    return read_table(spark, output_dir, "model_terms")


def retrain_on_outcomes(
    history: DataFrame,
    outcomes: DataFrame,
    output_dir: str,
    cutoff: datetime = RETRAINING_CUTOFF,
) -> DataFrame:
    """Train on data known before `cutoff`, save the model to `output_dir` and test on later loans.

    Training uses earlier predictions with point-in-time outcomes as of the cutoff, which prevents
    leakage from later corrections. Returns training and holdout rows with the new probability.
    """
    is_before_cutoff = F.col("created_at") < F.lit(cutoff)
    valid_df = history.filter(is_valid()).select(
        "prediction_id", *INPUTS, (~is_before_cutoff).alias("in_holdout")
    )
    outcomes_at_cutoff = get_latest_outcomes(
        outcomes.filter(F.col("reported_at") < F.lit(cutoff))
    )
    train_df = valid_df.filter(~F.col("in_holdout")).join(
        outcomes_at_cutoff, "prediction_id"
    )
    holdout_df = valid_df.filter("in_holdout").join(
        get_latest_outcomes(outcomes), "prediction_id"
    )
    labelled = checkpoint_dataframe(train_df.unionByName(holdout_df))

    experiment = Experiment.prepare(labelled, medians={}, key="prediction_id")
    model = experiment.fit(LOGISTIC_REGRESSION)
    model.save(history.sparkSession, output_dir)
    scored = experiment.predict(probability=model)
    return scored.select("prediction_id", "in_holdout", LABEL, "probability")


def scorecard_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the linear model on the current applicants and publish its terms."""
    applicants = read_table(spark, data_dir, "applicants")
    return refit_scorecard(applicants, new_run_dir(spark, "scorecard"))


def retrain_from_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on loan outcomes reported before 1 October 2025 and test on later loans."""
    return retrain_on_outcomes(
        read_table(spark, data_dir, "prediction_history"),
        read_table(spark, data_dir, "loan_outcomes"),
        new_run_dir(spark, "model"),
    )
