"""Hyperparameter tuning for the logistic regression penalty and the number of boosting rounds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.validation import is_labelled
from thinfile.models.binned_trees import BinnedTrees
from thinfile.models.boosting import compute_losses_by_round
from thinfile.models.classifiers import (
    DEFAULT_SETTINGS,
    LOGISTIC_REGRESSION,
    Experiment,
    TrainingSettings,
    fit_in_parallel,
)
from thinfile.models.ensembles import BOOSTED_TREES
from thinfile.models.report import ModelReport
from thinfile.operators.cleaning import compute_approx_medians
from thinfile.operators.sampling import StratifiedSampler, build_label_strata
from thinfile.plans.training.preparation import prepare_experiment
from thinfile.schema import LABEL
from thinfile.sources.tables import read_table, create_local_dataframe
from thinfile.workspace import checkpoint_dataframe

PENALTIES = (0.01, 1.0, 100.0)


def cross_validate_penalty(
    applicants: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = 5,
    settings: TrainingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each labelled applicant's out-of-fold probability for each penalty.

    Preprocessing is fitted on the training folds only. `is_best` marks the penalty with the
    highest F1 across all folds, with ties going to the larger penalty.
    """
    medians = compute_approx_medians(applicants)
    labelled_df = applicants.filter(is_labelled())
    sampler = StratifiedSampler(
        labelled_df, build_label_strata(), "applicant_id", settings.seed, "folds"
    )
    folds_df = labelled_df.withColumn("fold", sampler.folds(num_folds))
    candidates = {
        f"fit_{n}": float(p) for n, p in enumerate(sorted(penalties, reverse=True))
    }

    def predict_fold(fold: int) -> DataFrame:
        is_holdout = F.col("fold") == fold
        experiment = Experiment.prepare(
            folds_df.withColumn("in_holdout", is_holdout), medians
        )
        models = {
            name: experiment.fit(
                LOGISTIC_REGRESSION, replace(settings, penalty=penalty)
            )
            for name, penalty in candidates.items()
        }
        scored_df = experiment.predict(**models).filter("in_holdout")
        return checkpoint_dataframe(scored_df.withColumn("fold", F.lit(fold)))

    fold_predictions = fit_in_parallel(
        applicants.sparkSession, predict_fold, range(1, num_folds + 1)
    )
    predictions_df = reduce(DataFrame.unionByName, fold_predictions)
    best_model = ModelReport.measure(predictions_df, list(candidates)).best_model
    penalty_structs = (
        F.struct(F.lit(penalty).alias("penalty"), F.col(name).alias("probability"))
        for name, penalty in candidates.items()
    )
    is_best = (F.col("penalty") == candidates[best_model]).alias("is_best")
    return predictions_df.select(
        "applicant_id", LABEL, "fold", F.inline(F.array(*penalty_structs))
    ).select("applicant_id", "penalty", LABEL, "fold", "probability", is_best)


def compute_boosting_loss_curve(
    applicants: DataFrame, settings: TrainingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mean training and holdout log loss after each boosting round.

    `is_best` marks the earliest round with the lowest holdout loss.
    """
    experiment = prepare_experiment(applicants, settings.seed)
    booster = experiment.fit(BOOSTED_TREES, settings).classifier
    holdout_df = experiment.examples(holdout=True)
    row_counts = experiment.train_rows, holdout_df.count()

    def compute_losses(examples: DataFrame) -> list[float]:
        if isinstance(booster, BinnedTrees):
            return compute_losses_by_round(booster, examples)
        # MLlib reports the deviance, which is twice the log loss.
        deviances = booster.stages[0].evaluateEachIteration(examples)
        return [deviance / 2 for deviance in deviances]

    train_losses = compute_losses(experiment.examples())
    holdout_losses = compute_losses(holdout_df)
    best_index = holdout_losses.index(min(holdout_losses))
    return create_local_dataframe(
        applicants.sparkSession,
        (
            (index + 1, *row_counts, *losses, index == best_index)
            for index, losses in enumerate(zip(train_losses, holdout_losses))
        ),
        "round_no int, train_rows bigint, test_rows bigint, train_loss double, "
        "holdout_loss double, is_best boolean",
    )


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the logistic regression penalty using five-fold cross-validation."""
    return cross_validate_penalty(read_table(spark, data_dir, "applicants"))


def boosting_round_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the round after which the boosted trees start to overfit."""
    return compute_boosting_loss_curve(read_table(spark, data_dir, "applicants"))
