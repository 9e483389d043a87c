"""Tests for the blocks of bin indices used to train tree models."""

import numpy as np

from tests.borrowers import make_labelled_applicants
from thinfile.models import binning, boosting
from thinfile.models.classifiers import TrainingSettings
from thinfile.plans.training.preparation import prepare_experiment


def test_every_row_is_encoded_as_14_bin_indices_regardless_of_occupation_cardinality(
    spark, monkeypatch
):
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 100)
    experiment = prepare_experiment(make_labelled_applicants(spark, occupations=900))
    vectors = np.stack(
        [row.features.toArray() for row in experiment.examples().collect()]
    )
    with experiment.binned() as binned_rows:
        block_ids, bin_indices, labels = zip(*binned_rows.blocks.collect())
    bin_indices = np.hstack(bin_indices)
    assert len(set(block_ids)) == len(block_ids) >= 16
    assert bin_indices.shape == (14, experiment.train_rows)
    assert np.hstack(labels).sum() == experiment.label_counts[1]
    assert np.bincount(bin_indices[13]).tolist() == vectors[:, 13:].sum(axis=0).tolist()


def test_boosted_trees_are_independent_of_block_partitioning(
    spark, large_training, monkeypatch
):
    monkeypatch.setattr(binning, "_BLOCK_ROWS", 100)
    experiment = prepare_experiment(make_labelled_applicants(spark))
    settings = TrainingSettings(boosting_rounds=2, boosting_depth=3)
    few_tasks_model = experiment.fit("boosted_trees", settings)
    monkeypatch.setattr(binning, "_MOST_TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "_MOST_GATHERED_CELLS", 0)
    predictions_df = experiment.predict(
        few=few_tasks_model, many=experiment.fit("boosted_trees", settings)
    )
    assert predictions_df.filter("few = many").count() == 2_000
