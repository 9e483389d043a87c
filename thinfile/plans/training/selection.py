"""Model selection: train the three classifiers on the same split and save the best."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.metrics import CONFUSION_COLUMNS, predict_label
from thinfile.functions.numbers import sum_columns
from thinfile.models.classifiers import (
    DEFAULT_SETTINGS,
    LOGISTIC_REGRESSION,
    MODEL_NAMES,
    TrainedModel,
    TrainingSettings,
    invalidate_saved_model,
    read_saved_model_name,
)
from thinfile.models.ensembles import BOOSTED_TREES, RANDOM_FOREST
from thinfile.models.report import ModelReport
from thinfile.plans.intake.feature_table import (
    FEATURE_TABLE_NAME,
    build_feature_table,
    read_feature_table,
)
from thinfile.plans.training.preparation import prepare_experiment, split_labelled
from thinfile.schema import LABEL
from thinfile.sources.tables import read_table
from thinfile.workspace import cached, new_run_dir

BEST_MODEL = "best_model"


@dataclass(frozen=True)
class ModelSelectionResult:
    """The evaluation report and training row count from a model selection run."""

    report: ModelReport
    train_rows: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per model with the split sizes and rounded holdout metrics."""
        metrics = self.report.to_frame(spark, rounded=True)
        return metrics.select(
            "model_name",
            F.lit(self.train_rows).cast("bigint").alias("train_rows"),
            sum_columns(map(F.col, CONFUSION_COLUMNS)).alias("test_rows"),
            *metrics.columns[1:],
        )


def fit_and_predict(
    applicants: DataFrame,
    model_name: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit one classifier on the training rows and predict repayment for all labelled rows."""
    experiment = prepare_experiment(applicants, settings.seed)
    scored = experiment.predict(probability=experiment.fit(model_name, settings))
    return scored.withColumn("predicted", predict_label(F.col("probability")))


def select_model(
    applicants: DataFrame,
    output_dir: str,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> ModelSelectionResult:
    """Fit all three classifiers, and save the one with the best holdout F1 without refitting it.

    Writes to `output_dir`: `best_model` (the selected model and its preprocessor), `preprocessing`
    (the fitted preprocessor alone) and `metrics.json` (metrics for all three models). Any existing
    model there stays usable until all fits have succeeded.
    """
    spark = applicants.sparkSession
    experiment = prepare_experiment(applicants, settings.seed)
    models = experiment.fit_all(settings)
    report = ModelReport.measure(
        experiment.predict(**models).filter("in_holdout"), MODEL_NAMES
    )

    # Mark the best model complete last, so a complete model always has a matching report.
    invalidate_saved_model(spark, f"{output_dir}/{BEST_MODEL}")
    report.save(spark, output_dir)
    experiment.preprocessor.save(f"{output_dir}/preprocessing")
    models[report.best_model].save(spark, f"{output_dir}/{BEST_MODEL}")
    return ModelSelectionResult(report, experiment.train_rows)


def train_from_raw(
    lines: DataFrame, output_dir: str, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save a model from raw lines, then verify it by reloading it and scoring.

    Under `output_dir`, the feature table is written to `processed` and `warehouse`, and the
    `select_model` artifacts to `model`. A failed stage aborts the run. If a complete model already
    exists, nothing is rebuilt. Returns the labelled records with `in_holdout`, `model_name` and
    `probability`.
    """
    spark = lines.sparkSession
    processed_dir = f"{output_dir}/processed"
    model_dir = f"{output_dir}/model"
    needs_training = read_saved_model_name(spark, f"{model_dir}/{BEST_MODEL}") is None
    if needs_training:
        build_feature_table(lines, processed_dir, f"{output_dir}/warehouse")
    features = read_feature_table(spark, f"{processed_dir}/{FEATURE_TABLE_NAME}")
    with cached(features, enabled=needs_training):
        if needs_training:
            select_model(features, model_dir, settings)
        labelled = split_labelled(features, settings.seed)

    model = TrainedModel.load(spark, f"{model_dir}/{BEST_MODEL}")
    return model.with_probability(labelled).select(
        "applicant_id",
        LABEL,
        "in_holdout",
        F.lit(model.name).alias("model_name"),
        "probability",
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced logistic regression and score each labelled applicant."""
    return fit_and_predict(
        read_table(spark, data_dir, "applicants"), LOGISTIC_REGRESSION
    )


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-balanced random forest and score each labelled applicant."""
    return fit_and_predict(read_table(spark, data_dir, "applicants"), RANDOM_FOREST)


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted trees and score each labelled applicant."""
    return fit_and_predict(read_table(spark, data_dir, "applicants"), BOOSTED_TREES)


def train_and_select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three classifiers on the same holdout set and save the best."""
    applicants = read_table(spark, data_dir, "applicants")
    return select_model(applicants, new_run_dir(spark, "model")).to_frame(spark)


def raw_to_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from raw input files, then train, save and reload a model."""
    lines = read_table(spark, data_dir, "applicant_lines", spread=True)
    return train_from_raw(lines, new_run_dir(spark, "raw-to-model"))
