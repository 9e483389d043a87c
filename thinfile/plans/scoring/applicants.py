"""Batch scoring of the `applicants` table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.risk import risk_category, risk_score, scoring_results
from thinfile.functions.validation import is_valid, violations
from thinfile.models.ensembles import load_saved_ensembles
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model
from thinfile.sources.tables import read_table


def score_or_reject(applicants: DataFrame, model: Model) -> DataFrame:
    """Return each applicant's probability, score and band, or the `violations` if invalid."""
    validated = applicants.withColumn("violations", violations())
    probability = F.when(F.size("violations") == 0, F.col("probability"))
    scored = model.with_probability(validated).select(
        "applicant_id", "violations", probability.alias("probability")
    )
    return scored.withColumns(scoring_results(F.col("probability"))).drop("probability")


def score_with_models(applicants: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score valid applicants in a single scan, returning one row per applicant and model."""
    scored = applicants.filter(is_valid())
    for name, model in models.items():
        scored = model.with_probability(scored, name)
    by_model = scored.unpivot("applicant_id", list(models), "model_name", "probability")
    return by_model.withColumn(
        "risk_category", risk_category(risk_score(F.col("probability")))
    )


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every applicant with the saved scorecard, reporting violations for invalid rows."""
    applicants = read_table(spark, data_dir, "applicants")
    return score_or_reject(applicants, load_saved_scorecard(spark, data_dir))


def score_with_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid applicants with each saved tree model."""
    applicants = read_table(spark, data_dir, "applicants", spread=True)
    return score_with_models(applicants, load_saved_ensembles(spark, data_dir))
