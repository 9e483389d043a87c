"""Test the training jobs on the code path used for large datasets."""

import json

import pytest

from tests.borrowers import make_labelled_applicants
from thinfile.models.classifiers import MODEL_NAMES, Experiment, TrainingSettings
from thinfile.plans.training.selection import select_model

FAST_TRAINING_SETTINGS = TrainingSettings(
    forest_trees=10, forest_depth=7, boosting_rounds=3
)

pytestmark = pytest.mark.usefixtures("large_training")


def test_model_selection_fits_sequentially_on_large_datasets(
    spark, tmp_path, monkeypatch
):
    original_fit, fit_events = Experiment.fit, []

    def spy_fit(experiment, name, settings):
        fit_events.append(name)
        model = original_fit(experiment, name, settings)
        fit_events.append(name)
        return model

    monkeypatch.setattr(Experiment, "fit", spy_fit)
    select_model(make_labelled_applicants(spark), str(tmp_path), FAST_TRAINING_SETTINGS)
    metrics = json.loads((tmp_path / "metrics.json").read_text())["metrics"]
    assert fit_events[::2] == fit_events[1::2] == list(MODEL_NAMES)
    assert list(metrics) == list(MODEL_NAMES)
    assert all(model_metrics["accuracy"] > 0.62 for model_metrics in metrics.values())
