"""Test the random forest trained on binned features against MLlib's implementation."""

import pytest
from pyspark.ml import Pipeline

from tests.borrowers import make_labelled_applicants
from tests.comparing import auc
from thinfile.models import classifiers, forest
from thinfile.models.classifiers import TrainedModel, TrainingSettings
from thinfile.plans.training.preparation import prepare_experiment


@pytest.mark.parametrize("occupations, table_entries", [(6, 2**22), (400, 0)])
def test_single_tree_without_sampling_matches_mllib(
    spark, monkeypatch, occupations, table_entries
):
    monkeypatch.setattr(forest, "_MOST_TABLE_ENTRIES", table_entries)
    experiment = prepare_experiment(
        make_labelled_applicants(spark, occupations=occupations)
    )
    estimator = classifiers._build_random_forest(
        TrainingSettings(forest_trees=1, smallest_leaf_rows=25)
    )
    estimator.setParams(bootstrap=False, featureSubsetStrategy="all")
    fitted = {"dense": Pipeline(stages=[estimator]).fit(experiment.examples())}
    with experiment.binned(balanced=True) as rows:
        fitted["binned"] = forest.fit_forest(
            rows,
            class_weights=[1 / experiment.label_counts[label] for label in (0, 1)],
            trees=1,
            depth=12,
            features_per_node=experiment.preprocessor.width,
            smallest_leaf_rows=25,
            seed=0,
            bootstrap=False,
        )
    models = {
        name: TrainedModel(name, experiment.preprocessor, fitted[name])
        for name in fitted
    }
    rows = experiment.predict(**models).where("NOT in_holdout").toPandas()
    assert fitted["binned"].trees[0].depth > 7
    assert rows.binned.values == pytest.approx(rows.dense.values)


def test_binned_forest_is_class_balanced_with_auc_comparable_to_mllib(
    spark, monkeypatch
):
    experiment = prepare_experiment(make_labelled_applicants(spark))
    settings = TrainingSettings(forest_trees=60)
    dense_model = experiment.fit("random_forest", settings)
    monkeypatch.setattr(classifiers, "MOST_DENSE_ENTRIES", 0)
    binned_model = experiment.fit("random_forest", settings)
    trees = binned_model.classifier.trees
    assert len({tree.values.tobytes() for tree in trees}) == settings.forest_trees
    assert max(tree.depth for tree in trees) == settings.forest_depth

    predictions = experiment.predict(dense=dense_model, binned=binned_model).toPandas()
    training = predictions[~predictions.in_holdout]
    holdout = predictions[predictions.in_holdout]
    assert training.groupby("loan_repaid").binned.mean().mean() == pytest.approx(
        0.5, abs=0.02
    )
    assert (predictions.binned - predictions.dense).abs().mean() < 0.04
    assert (
        auc(holdout.loan_repaid, holdout.binned)
        > auc(holdout.loan_repaid, holdout.dense) - 0.02
    )
