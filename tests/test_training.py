"""Tests for model training: holdout accuracy, save/load round trips and a reference solver."""

import json
import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import applicant, table
from tests.comparing import assert_same_rows, auc, compute_expected_table
from thinfile import schema
from thinfile.functions.features import derived_features
from thinfile.models.classifiers import (
    MODEL_NAMES,
    TrainedModel,
    TrainingSettings,
    invalidate_saved_model,
)
from thinfile.models.ensembles import load_ensembles
from thinfile.models.preprocessing import Preprocessor
from thinfile.models.serving import load_model
from thinfile.plans.scoring.explanations import explain_scores
from thinfile.plans.training.income import impute_incomes
from thinfile.plans.training.preparation import prepare_experiment
from thinfile.plans.training.rejects import infer_rejects
from thinfile.plans.training.retraining import (
    RETRAINING_CUTOFF,
    refit_scorecard,
    retrain_on_outcomes,
)
from thinfile.plans.training.selection import (
    fit_and_predict,
    select_model,
    train_from_raw,
)
from thinfile.plans.training.tuning import compute_boosting_loss_curve
from thinfile.queries import QUERIES
from thinfile.sources.synthetic import generate_applicants
from thinfile.sources.tables import read_table

# These tests cover the training jobs rather than the learners, so a few trees are enough.
FAST_TRAINING_SETTINGS = TrainingSettings(
    forest_trees=30, forest_depth=8, boosting_rounds=12
)


def f1_score(predictions):
    predicted = predictions.probability > 0.5
    return (
        2
        * (predicted & (predictions.loan_repaid == 1)).sum()
        / (predicted + predictions.loan_repaid).sum()
    )


@pytest.fixture(scope="module")
def experiment(spark, medium_data):
    return prepare_experiment(read_table(spark, medium_data, "applicants"))


@pytest.mark.parametrize("name, margin", list(zip(MODEL_NAMES, (0.03, 0.04, 0.07))))
def test_model_approaches_benchmark_auc_and_reloads_exactly(
    spark, medium_data, experiment, tmp_path, name, margin
):
    model = experiment.fit(name, FAST_TRAINING_SETTINGS)
    predictions = experiment.predict(probability=model)
    signals = compute_expected_table("segment_rank_all", medium_data).to_pandas()
    holdout = predictions.where("in_holdout").toPandas().merge(signals)
    benchmark_auc = auc(holdout.loan_repaid, holdout.repayment_signal)
    assert auc(holdout.loan_repaid, holdout.probability) > benchmark_auc - margin

    model.save(spark, str(tmp_path))
    labelled = read_table(spark, medium_data, "applicants").dropna(
        subset=[schema.LABEL]
    )
    reloaded = load_model(spark, str(tmp_path)).with_probability(labelled)
    columns = "applicant_id", "probability"
    assert_same_rows(reloaded.select(*columns), predictions.select(*columns))
    invalidate_saved_model(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))


def test_preprocessing_and_class_weights_use_only_training_rows(experiment):
    examples = experiment.examples().toPandas()
    matrix = np.stack([vector.toArray() for vector in examples.features])
    assert len(examples) == experiment.vectors.where("NOT in_holdout").count()
    assert matrix[:, :12].mean(axis=0) == pytest.approx(np.zeros(12), abs=1e-9)
    assert matrix[:, :12].std(axis=0) == pytest.approx(np.ones(12))
    assert (matrix[:, 12:].sum(axis=1) == 2).all() and matrix[:, 12:].any(axis=0).all()
    assert examples.groupby("label").weight.sum().tolist() == pytest.approx(
        [len(examples) / 2] * 2
    )


def test_constant_missing_and_unseen_values_encode_as_zero(spark):
    train_rows = [
        applicant(n, age=n, income=None, occupation=o)
        for n, o in enumerate(["", "b"] * 2, 1)
    ]
    preprocessor = Preprocessor.fit(table(spark, "applicants", train_rows), medians={})
    applicants = table(
        spark, "applicants", [*train_rows[:2], applicant(9, age=4, occupation="z")]
    )
    vectors = [
        row.features.toArray() for row in preprocessor.vectorize(applicants).collect()
    ]
    assert [list(vector[12:]) for vector in vectors] == [
        [1, 1, 0],
        [1, 0, 1],
        [1, 0, 0],
    ]
    assert vectors[2][:12] == pytest.approx(np.eye(12)[4] * 1.5 / math.sqrt(1.25))


def test_model_selection_overwrites_previous_model_with_best(
    spark, awkward_data, tmp_path
):
    applicants = read_table(spark, awkward_data, "applicants")
    select_model(
        applicants.where("applicant_id < 50"), str(tmp_path), FAST_TRAINING_SETTINGS
    )
    results = (
        select_model(applicants, str(tmp_path), FAST_TRAINING_SETTINGS)
        .to_frame(spark)
        .toPandas()
    )
    labelled_count = applicants.where("loan_repaid IN (0, 1)").count()
    assert (results.test_rows == math.ceil(labelled_count / 5)).all()
    assert (results.train_rows + results.test_rows == labelled_count).all()

    (best,) = results[results.is_best].itertuples()
    saved_model = TrainedModel.load(spark, f"{tmp_path}/best_model")
    assert best.f1 == results.f1.max() and saved_model.name == best.model_name
    standalone_preprocessor = Preprocessor.load(spark, f"{tmp_path}/preprocessing")
    assert standalone_preprocessor.scaling == saved_model.preprocessor.scaling
    metrics = results.set_index("model_name")[["accuracy", "f1"]].to_dict("index")
    report = json.loads((tmp_path / "metrics.json").read_text())
    assert report == {"best_model": best.model_name, "metrics": metrics}


def test_train_from_raw_matches_reported_metrics_and_skips_completed_run(
    spark, small_data, tmp_path
):
    lines = read_table(spark, small_data, "applicant_lines")
    unreadable = lines.withColumn(
        "csv_line", F.raise_error("unreadable").cast("string")
    )
    with pytest.raises(Exception, match="unreadable"):
        train_from_raw(unreadable, str(tmp_path), FAST_TRAINING_SETTINGS)
    assert not (tmp_path / "model").exists()

    scored = train_from_raw(lines, str(tmp_path), FAST_TRAINING_SETTINGS)
    report = json.loads((tmp_path / "model/metrics.json").read_text())
    holdout = scored.where("in_holdout").toPandas()
    assert set(holdout.model_name) == {report["best_model"]}
    assert round(f1_score(holdout), 4) == max(
        metrics["f1"] for metrics in report["metrics"].values()
    )
    assert_same_rows(
        train_from_raw(unreadable, str(tmp_path), FAST_TRAINING_SETTINGS), scored
    )


def test_refitted_scorecard_matches_newtons_method_optimum(spark, small_data, tmp_path):
    applicants = read_table(spark, small_data, "applicants")
    terms = refit_scorecard(applicants, str(tmp_path)).toPandas()
    rows = compute_expected_table("scored(applicants)", small_data).to_pandas()
    rows = rows[rows.is_valid & rows.loan_repaid.notna()]
    values = np.array(
        [[dict(row).get(term, 0) for term in terms.term] for row in rows.term_values]
    )
    x = (values - terms.center.values) / terms.spread.values
    y = rows.loan_repaid.values
    sample_weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    penalty_mask = (terms.term != "intercept").values * 1.0

    def objective(coef):
        return (
            sample_weight @ np.logaddexp(0, (1 - 2 * y) * (x @ coef))
            + penalty_mask @ coef**2 / 2
        )

    newton_coef = np.zeros(len(terms))
    for _ in range(20):
        p = 1 / (1 + np.exp(-x @ newton_coef))
        hessian = x.T * (sample_weight * p * (1 - p)) @ x + np.diag(penalty_mask)
        newton_coef -= np.linalg.solve(
            hessian, x.T @ (sample_weight * (p - y)) + penalty_mask * newton_coef
        )
    assert objective(terms.weight.values) == pytest.approx(
        objective(newton_coef), rel=2e-5
    )

    predictions = load_model(spark, f"{tmp_path}/model_terms.parquet").with_probability(
        applicants
    )
    predictions = (
        predictions.toPandas().set_index("applicant_id").probability[rows.applicant_id]
    )
    assert predictions.values == pytest.approx(
        1 / (1 + np.exp(-x @ terms.weight.values))
    )


@pytest.mark.parametrize("size, terms", [(0, 13), (3, 15)])
def test_scorecard_weights_are_null_without_both_classes(spark, tmp_path, size, terms):
    repaid_applicants = table(spark, "applicants", map(applicant, range(size)))
    refitted = refit_scorecard(repaid_applicants, str(tmp_path))
    assert [row.weight for row in refitted.collect()] == [None] * terms
    with pytest.raises(ValueError, match="without"):
        load_model(spark, f"{tmp_path}/model_terms.parquet")


def test_cross_validation_flags_penalty_with_best_pooled_f1(spark, medium_data):
    rows = QUERIES["cross_validate_logistic"](spark, medium_data).toPandas()
    by_penalty = dict(list(rows.groupby("penalty")))
    assert list(by_penalty) == [0.01, 1, 100]
    assert (rows.groupby("applicant_id").fold.agg(["nunique", "size"]) == [1, 3]).all(
        axis=None
    )
    assert all(
        auc(group.loan_repaid, group.probability) > 0.7 for group in by_penalty.values()
    )
    best_penalty = max(
        by_penalty, key=lambda penalty: (f1_score(by_penalty[penalty]), penalty)
    )
    assert (rows.is_best == (rows.penalty == best_penalty)).all()


def test_boosting_loss_curve_ends_at_full_model_loss(spark, small_data):
    applicants = read_table(spark, small_data, "applicants")
    loss_curve = compute_boosting_loss_curve(
        applicants, FAST_TRAINING_SETTINGS
    ).toPandas()
    rows = fit_and_predict(
        applicants.repartition(3), "boosted_trees", FAST_TRAINING_SETTINGS
    ).toPandas()
    losses = -np.log((rows.probability + rows.loan_repaid - 1).abs())
    last_round = loss_curve.iloc[-1]
    assert loss_curve.round_no.tolist() == list(
        range(1, FAST_TRAINING_SETTINGS.boosting_rounds + 1)
    )
    assert [last_round.train_loss, last_round.holdout_loss] == pytest.approx(
        losses.groupby(rows.in_holdout).mean().tolist()
    )
    assert last_round.train_loss < loss_curve.train_loss[0]
    assert loss_curve.index[loss_curve.is_best].tolist() == [
        loss_curve.holdout_loss.idxmin()
    ]


def test_retraining_ignores_outcomes_reported_after_cutoff(spark, tmp_path):
    before = RETRAINING_CUTOFF - timedelta(microseconds=1)
    after = RETRAINING_CUTOFF
    created_at = {1: before, 2: before, 3: before, 4: after, 5: after}
    history = [
        applicant(n, prediction_id=n, created_at=ts) for n, ts in created_at.items()
    ]
    events = [(1, before, 1), (1, after, 0), (2, before, 0), (3, after, 1)]
    events += [(4, after, 1), (4, after, 0), (4, after, None)]
    outcomes = [
        {
            "outcome_id": n,
            "prediction_id": prediction_id,
            "reported_at": ts,
            schema.LABEL: label,
        }
        for n, (prediction_id, ts, label) in enumerate(events)
    ]
    sources = table(spark, "prediction_history", history), table(
        spark, "loan_outcomes", outcomes
    )
    rows = retrain_on_outcomes(*sources, str(tmp_path)).drop("probability").collect()
    assert sorted(map(tuple, rows)) == [(1, False, 1), (2, False, 0), (4, True, 0)]


def test_retrained_model_meets_out_of_time_auc_threshold(spark, medium_data):
    holdout = (
        QUERIES["retrain_from_outcomes"](spark, medium_data)
        .where("in_holdout")
        .toPandas()
    )
    assert auc(holdout.loan_repaid, holdout.probability) > 0.68


def test_reloaded_model_scores_all_valid_requests_and_correlates_with_reference(
    spark, medium_data
):
    scored = QUERIES["reloaded_model_scoring"](spark, medium_data).toPandas()
    reference = compute_expected_table(
        "request_stream_scoring", medium_data
    ).to_pandas()
    joined = scored.merge(reference, on="request_id", validate="1:1")
    assert len(joined) == len(scored) == len(reference)
    assert joined.probability.rank().corr(joined.probability_of_repayment.rank()) > 0.9


def test_income_imputation_beats_median_baseline_without_holdout_leakage(
    spark, medium_data
):
    applicants = read_table(spark, medium_data, "applicants")
    predicted = impute_incomes(applicants)
    rows = predicted.toPandas()
    holdout = rows[rows.in_holdout]
    median = rows.known_income[~rows.in_holdout].median()
    assert len(holdout) == math.ceil(rows.known_income.count() / 5)
    mae = (holdout.known_income - holdout.predicted_income).abs().mean()
    assert mae < 0.7 * (holdout.known_income - median).abs().mean()

    is_held_out = F.col("applicant_id").isin(holdout.applicant_id.tolist())
    perturbed = applicants.withColumn(
        "income", F.when(is_held_out, 1.0).otherwise(F.col("income"))
    )
    assert_same_rows(
        impute_incomes(perturbed).drop("known_income"), predicted.drop("known_income")
    )


@pytest.mark.parametrize("known", ["true", "false"])
def test_imputed_income_is_finite_and_non_negative_for_all_applicants(
    spark, awkward_data, known
):
    applicants = read_table(spark, awkward_data, "applicants")
    applicants = applicants.withColumn("income", F.when(F.expr(known), F.col("income")))
    incomes = impute_incomes(applicants).toPandas().predicted_income
    assert (
        len(incomes) == applicants.count()
        and np.isfinite(incomes).all()
        and incomes.min() >= 0
    )


def test_reject_inference_labels_exactly_the_unlabelled_applicants(
    spark, medium_data, tmp_path
):
    rows = infer_rejects(
        read_table(spark, medium_data, "applicants"), str(tmp_path)
    ).toPandas()
    borrowers = rows.dropna(subset=[schema.LABEL])
    assert (rows.inferred_repaid.between(0, 1) == rows.loan_repaid.isna()).all()
    assert auc(borrowers.loan_repaid, borrowers.probability) > 0.72

    by_banking = (
        rows.assign(borrowed=rows.loan_repaid.notna()).groupby("underbanked").mean()
    )
    assert by_banking.loan_chance.tolist() == pytest.approx(
        by_banking.borrowed.tolist(), abs=0.01
    )
    reweighted_share = np.average(
        borrowers.underbanked, weights=1 / borrowers.loan_chance
    )
    assert reweighted_share == pytest.approx(rows.underbanked.mean(), abs=0.003)
    assert load_model(spark, str(tmp_path)).name == "logistic_regression"


@pytest.mark.parametrize("name", MODEL_NAMES[1:])
def test_tree_models_keep_rare_one_hot_features(spark, name):
    applicants = [
        applicant(n, loan_repaid=n % 2, occupation=f"job {n}") for n in range(30)
    ]
    experiment = prepare_experiment(table(spark, "applicants", applicants))
    single_tree_settings = TrainingSettings(forest_trees=1, boosting_rounds=1)
    (ensemble,) = experiment.fit(name, single_tree_settings).classifier.stages
    assert ensemble.numFeatures == experiment.preprocessor.width == 12 + 1 + 24
    assert ensemble.getMinInstancesPerNode() == single_tree_settings.smallest_leaf_rows


def test_full_deep_tree_routes_each_row_to_distinct_leaf(spark):
    def make_node(node_no):
        height = 11 - node_no.bit_length()
        threshold = ((2 * node_no + 1) << height >> 1) - 1025
        term, value = (
            (schema.DELAY, threshold) if height else ("leaf", node_no / 1024 - 1)
        )
        tree_key = {"model_name": "random_forest", "tree_no": 1}
        return {**tree_key, "node_no": node_no, "term": term, "node_value": value}

    (forest,) = load_ensembles(
        table(spark, "model_nodes", map(make_node, range(1, 2048)))
    ).values()
    applicants = table(
        spark, "applicants", [applicant(n, payment_delay_days=n) for n in range(1024)]
    )
    scored = forest.with_probability(applicants)
    assert scored.where("probability = applicant_id / 1024").count() == 1024


def test_high_cardinality_scorecard_loads_scores_and_explains(spark, tmp_path):
    occupation = F.concat(F.lit("job "), F.col("applicant_id") % 25_000)
    applicants = generate_applicants(spark, 30_000).withColumn(
        schema.OCCUPATION, occupation
    )
    applicants = applicants.fillna({schema.INCOME: 30_000.0}).checkpoint()
    terms = refit_scorecard(applicants, str(tmp_path)).toPandas().set_index("term")
    scorecard = load_model(spark, f"{tmp_path}/model_terms.parquet")
    assert len(terms) == 13 + 2 + 25_000

    rows = scorecard.with_probability(
        applicants.withColumns(derived_features())
    ).toPandas()
    numeric = terms.loc[list(schema.NUMERIC_FEATURES)]
    contributions = (
        (rows[numeric.index] - numeric.center) / numeric.spread * numeric.weight
    )
    for name in schema.TEXT_INPUTS:
        contributions[name] = terms.weight[f"{name}=" + rows[name]].values
    expected = 1 / (1 + np.exp(-terms.weight["intercept"] - contributions.sum(axis=1)))
    assert rows.probability.values == pytest.approx(expected.values)

    reasons = explain_scores(applicants, scorecard).where("reason_rank = 1").toPandas()
    min_contributions = contributions.set_index(rows.applicant_id).min(axis=1)[
        reasons.applicant_id
    ]
    assert reasons.contribution.values == pytest.approx(min_contributions.values)
    assert reasons.term[reasons.term.str.startswith("occupation=")].nunique() > 1000


def test_reject_inference_reduces_selection_bias_for_underbanked(spark, tmp_path):
    rng = np.random.default_rng(0)
    is_underbanked = np.arange(12_000) % 2 == 0
    timeliness, income = rng.random((2, len(is_underbanked)))
    # Income predicts repayment for the banked; timeliness does for the underbanked, who rarely borrow.
    true_probability = 1 / (
        1 + np.exp(3 - 6 * np.where(is_underbanked, timeliness, income))
    )
    repaid = rng.random(len(true_probability)) < true_probability
    borrowed = rng.random(len(true_probability)) < np.where(is_underbanked, 0.08, 0.9)
    applicants = [
        applicant(
            n, income=income[n], loan_repaid=int(repaid[n]) if borrowed[n] else None
        )
        | {schema.UPI: 3 if is_underbanked[n] else 20, schema.TIMELINESS: timeliness[n]}
        for n in range(len(true_probability))
    ]
    rows = infer_rejects(
        table(spark, "applicants", applicants), str(tmp_path)
    ).toPandas()
    rows = rows[rows.underbanked == 1]
    inference_mae, baseline_mae = (
        np.abs(rows[column] - true_probability[rows.applicant_id]).mean()
        for column in ("probability", "borrowers_only_probability")
    )
    assert inference_mae < 0.7 * baseline_mae
