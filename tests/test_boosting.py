"""Tests for boosted trees trained on binned features, using MLlib as the reference."""

from dataclasses import replace

import numpy as np
import pytest

from tests.borrowers import make_labelled_applicants
from thinfile.models import classifiers
from thinfile.models.binned_trees import BinnedTrees
from thinfile.models.classifiers import TrainingSettings
from thinfile.plans.training.preparation import prepare_experiment
from thinfile.plans.training.selection import fit_and_predict
from thinfile.plans.training.tuning import compute_boosting_loss_curve

FAST_TRAINING_SETTINGS = TrainingSettings(boosting_rounds=12)


@pytest.mark.parametrize("occupations, rounds, depth", [(6, 56, 2), (400, 7, 5)])
def test_binned_trees_match_mllib_without_subsampling(
    spark, monkeypatch, occupations, rounds, depth
):
    experiment = prepare_experiment(
        make_labelled_applicants(spark, occupations=occupations)
    )
    settings = replace(
        FAST_TRAINING_SETTINGS,
        boosting_rounds=rounds,
        boosting_depth=depth,
        boosting_sample=1,
    )
    dense_model = experiment.fit("boosted_trees", settings)
    monkeypatch.setattr(classifiers, "MOST_DENSE_ENTRIES", 0)
    binned_model = experiment.fit("boosted_trees", settings)
    predictions_pdf = (
        experiment.predict(dense=dense_model, binned=binned_model)
        .where("NOT in_holdout")
        .toPandas()
    )
    assert isinstance(binned_model.classifier, BinnedTrees)
    assert predictions_pdf.binned.values == pytest.approx(
        predictions_pdf.dense.values, abs=1e-6
    )


def test_large_training_loss_curve_ends_at_full_model_loss(spark, large_training):
    applicants_df = make_labelled_applicants(spark)
    loss_curve_pdf = compute_boosting_loss_curve(
        applicants_df, FAST_TRAINING_SETTINGS
    ).toPandas()
    predictions_pdf = fit_and_predict(
        applicants_df.repartition(3), "boosted_trees", FAST_TRAINING_SETTINGS
    ).toPandas()
    losses = -np.log(
        (predictions_pdf.probability + predictions_pdf.loan_repaid - 1).abs()
    )
    assert loss_curve_pdf.round_no.tolist() == list(
        range(1, FAST_TRAINING_SETTINGS.boosting_rounds + 1)
    )
    assert loss_curve_pdf.train_loss.is_monotonic_decreasing
    assert loss_curve_pdf[["train_loss", "holdout_loss"]].iloc[
        -1
    ].tolist() == pytest.approx(
        losses.groupby(predictions_pdf.in_holdout).mean().tolist()
    )
