"""The common interface that scoring jobs use to load and apply any model type."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.risk import scoring_results
from thinfile.models.classifiers import TrainedModel
from thinfile.models.scorecard import Scorecard
from thinfile.sources import files


class Model(Protocol):
    """A scorecard, a tree ensemble or a trained MLlib model."""

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the probability of repayment to a DataFrame with the eleven input columns."""


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model directory written by a training job, or a Parquet table of scorecard terms."""
    if files.exists(spark, f"{path}/preprocessing"):
        return TrainedModel.load(spark, path)
    return Scorecard.from_table(spark.read.parquet(path))


def with_score_columns(df: DataFrame, model: Model) -> DataFrame:
    """Add the unrounded `probability` and the three published result columns to valid rows."""
    return model.with_probability(df).withColumns(scoring_results(F.col("probability")))
