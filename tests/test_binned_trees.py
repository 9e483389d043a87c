"""Tests for saving and serving tree models trained on binned features."""

from pyspark.sql import functions as F

from tests.borrowers import make_labelled_applicants
from tests.comparing import assert_same_rows
from thinfile.models.binned_trees import BinnedTrees
from thinfile.models.classifiers import TrainingSettings
from thinfile.models.serving import load_model
from thinfile.plans.training.preparation import prepare_experiment


def test_saved_model_overwrites_previous_and_round_trips(
    spark, large_training, tmp_path
):
    applicants_df = make_labelled_applicants(spark, 500)
    experiment = prepare_experiment(applicants_df)
    unseen_occupations_df = applicants_df.withColumn(
        "occupation", F.replace("occupation", F.lit("7"), F.lit("x"))
    )
    settings = TrainingSettings(forest_trees=5, forest_depth=7, boosting_rounds=2)
    for name in ("random_forest", "logistic_regression", "boosted_trees"):
        model = experiment.fit(name, settings)
        model.save(spark, str(tmp_path))
        reloaded = load_model(spark, str(tmp_path))
        assert isinstance(reloaded.classifier, BinnedTrees) == (
            name != "logistic_regression"
        )
        assert_same_rows(
            reloaded.with_probability(unseen_occupations_df),
            model.with_probability(unseen_occupations_df),
        )
