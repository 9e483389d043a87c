"""Test sketches, resampling, clustering and search against brute-force results on the same data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.building import applicant, table
from tests.comparing import assert_same_rows, compute_expected_table
from thinfile import schema
from thinfile.functions.validation import is_valid
from thinfile.models.serving import with_score_columns
from thinfile.plans.monitoring.traffic import find_frequent_requesters
from thinfile.plans.peers.clusters import cluster_applicants
from thinfile.plans.scoring.explanations import BEHAVIOUR_STEPS
from thinfile.queries import QUERIES
from thinfile.sources.tables import read_table, table_location

NUMERIC_COLUMNS = list(schema.NUMERIC_INPUTS)


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def read_pandas_table(data_dir, name):
    return pd.read_parquet(table_location(data_dir, name))


def read_valid_applicants(data_dir):
    pdf = (
        compute_expected_table("checked(applicants)", data_dir)
        .to_pandas()
        .set_index("applicant_id")
    )
    return pdf[pdf.is_valid].astype(dict.fromkeys(NUMERIC_COLUMNS, float))


def assert_approx_quantile(values, estimate, share):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    tol = 0.002 * len(values) + 1
    assert (
        min_rank <= max_rank and min_rank - tol <= share * len(values) <= max_rank + tol
    )


def test_approx_medians(spark, data):
    applicants = read_pandas_table(data, "applicants")
    rows = QUERIES["column_medians_approx"](spark, data).collect()
    assert [row.input_name for row in rows] == NUMERIC_COLUMNS
    for row in rows:
        values = applicants[row.input_name][np.isfinite]
        assert row.finite_values == len(values) == len(applicants) - row.missing_values
        assert_approx_quantile(values, row.median_value, 0.5)


def test_approx_probability_percentiles(spark, data):
    history = read_pandas_table(data, "prediction_history").fillna(
        {schema.LOCATION: "unknown"}
    )
    history = history[history.logged_probability.between(0, 1)]
    groups = history.groupby(
        [history.created_at.dt.strftime("%Y-%m-01"), schema.LOCATION]
    )
    rows = QUERIES["score_quantiles_approx"](spark, data).collect()
    assert len(rows) == 5 * len(groups)
    for row in rows:
        values = groups.get_group(
            (str(row.log_month), row.location_type)
        ).logged_probability
        assert row.predictions == len(values)
        assert_approx_quantile(values, row.quantile_value, row.percent_point / 100)


def test_approx_distinct_applicant_counts(spark, data):
    requests = read_pandas_table(data, "score_requests").drop_duplicates("request_id")
    calls = pd.concat(
        [read_pandas_table(data, "prediction_history"), requests], ignore_index=True
    )
    call_days = calls.created_at.fillna(calls.received_at).dt.floor("D")
    rows = QUERIES["distinct_applicants_approx"](spark, data).collect()
    assert len(rows) == call_days.nunique()
    for call_day, count, *estimates in rows:
        days_ago = (pd.Timestamp(call_day, tz="UTC") - call_days).dt.days
        exact = [
            calls.applicant_id[days_ago.between(0, days)].nunique()
            for days in (0, 29, 9999)
        ]
        assert count == (days_ago == 0).sum() and estimates == pytest.approx(
            exact, rel=0.03, abs=1
        )


def test_finds_frequent_requesters_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {1: 70_000, 2: 402, 3: 199}
    ids = np.concatenate(
        [np.repeat(list(counts), list(counts.values())), np.arange(10, 130_000)]
    )
    requests = pd.DataFrame({"applicant_id": np.random.default_rng(0).permutation(ids)})
    actual = find_frequent_requesters(spark.createDataFrame(requests)).collect()
    assert sorted(row.applicant_id for row in actual) == [1, 2]
    for row in actual:
        assert row.total_rows == len(ids)
        assert abs(row.estimated_rows - counts[row.applicant_id]) <= 0.0005 * len(ids)


def test_bootstrap_intervals_match_numpy_resampling(spark, data):
    loans = compute_expected_table("loans", data).to_pandas()
    rng = np.random.default_rng(1)
    intervals = QUERIES["metric_confidence_intervals"](spark, data)
    assert_same_rows(intervals, QUERIES["metric_confidence_intervals"](spark, data))
    for row in intervals.collect():
        group = loans[loans.model_version == row.model_version]
        idx = np.vstack(
            [np.arange(len(group)), rng.integers(len(group), size=(3000, len(group)))]
        )
        y_pred = (group.p.values > 0.5)[idx]
        y_true = (group.outcome.values == 1)[idx]
        metric = {
            "accuracy": (y_pred == y_true).mean(axis=1),
            "f1": 2
            * (y_pred & y_true).sum(1)
            / np.maximum(y_pred.sum(1) + y_true.sum(1), 1),
        }[row.metric]
        lower, upper = np.quantile(metric[1:], [0.025, 0.975])
        assert (row.loans, row.estimate) == (len(group), pytest.approx(metric[0]))
        tol = 0.1 * (upper - lower) + 1 / len(group)
        assert [row.lower_bound, row.upper_bound] == pytest.approx(
            [lower, upper], abs=tol
        )


def test_permutation_importance_matches_all_pairs_computation(spark, awkward_data):
    pdf = read_valid_applicants(awkward_data)
    terms = read_pandas_table(awkward_data, "model_terms")
    pdf = pdf[pdf.loan_repaid.isin([0, 1])]

    def brier_score(x):
        x = x.assign(
            intercept=1,
            digital_activity_score=x[schema.UPI] * x[schema.AMOUNT] / 1000,
            financial_discipline_score=(x[schema.TIMELINESS] + x[schema.SAVINGS]) / 2,
            is_underbanked=x[schema.UPI] < 8,
        )
        features = pd.get_dummies(x, columns=list(schema.TEXT_INPUTS), prefix_sep="=")[
            terms.term
        ]
        scaled = (features.to_numpy(float) - terms.center.values) / terms.spread.values
        probability = (1 + np.tanh(scaled @ terms.weight.values / 2)) / 2
        return ((probability - x.loan_repaid) ** 2).mean()

    repeated = pdf.loc[pdf.index.repeat(len(pdf))]
    actual = QUERIES["permutation_importance"](spark, awkward_data).collect()
    assert tuple(row.input_name for row in actual) == schema.INPUTS
    for name, applicant_count, base_error, importance in actual:
        permuted = repeated.assign(**{name: np.tile(pdf[name], len(pdf))})
        assert (applicant_count, base_error) == (
            len(pdf),
            pytest.approx(brier_score(pdf)),
        )
        exact = brier_score(permuted) - base_error
        assert importance == pytest.approx(exact, abs=0.3 / len(pdf) ** 0.5)


def test_nearest_labelled_peers_match_brute_force_search(spark, data):
    pdf = read_valid_applicants(data)
    points = (
        pdf[NUMERIC_COLUMNS]
        / read_pandas_table(data, "model_terms")
        .set_index("term")
        .spread[NUMERIC_COLUMNS]
    )
    actual = (
        QUERIES["nearest_labelled_peers"](spark, data)
        .toPandas()
        .sort_values("peer_rank")
    )
    checked_count = 0
    for _, group in pdf.groupby(list(schema.TEXT_INPUTS)):
        is_labelled = group.loan_repaid.isin([0, 1])
        candidates = points.loc[group.index[is_labelled]]
        for applicant_id in group.index[~is_labelled]:
            distances = ((candidates - points.loc[applicant_id]) ** 2).sum(
                axis=1
            ) ** 0.5
            peers = actual[actual.applicant_id == applicant_id]
            assert peers.distance.tolist() == pytest.approx(sorted(distances)[:5])
            assert peers.distance.tolist() == pytest.approx(
                distances[peers.peer_id].tolist()
            )
            assert peers.peer_repaid.tolist() == pdf.loan_repaid[peers.peer_id].tolist()
            checked_count += len(peers)
    assert checked_count == len(actual) > 0


def test_approval_path_uses_minimum_steps(spark, awkward_data, scorecard):
    valid_df = read_table(spark, awkward_data, "applicants").where(is_valid())
    steps = F.explode(F.sequence(F.lit(1), F.lit(150))).alias("steps")
    candidates = (
        with_score_columns(valid_df, scorecard)
        .where("risk_score < 40")
        .select("*", steps)
    )
    actual = QUERIES["approval_paths"](spark, awkward_data).where("current_value < 150")
    for feature, step in BEHAVIOUR_STEPS.items():
        adjusted = candidates.withColumn(
            feature, F.round(F.col(feature) + F.col("steps") * step, 9)
        )
        approved = with_score_columns(adjusted.where(is_valid()), scorecard).where(
            "risk_score >= 40"
        )
        expected = approved.groupBy("applicant_id").agg(
            F.min_by(feature, "steps").alias("target_value")
        )
        assert not expected.isEmpty()
        assert_same_rows(
            actual.where(F.col("input_name") == feature).select(*expected.columns),
            expected,
        )


def test_recalibration_is_monotonic_and_preserves_repayment_rate(spark, data):
    loans = compute_expected_table("loans", data).to_pandas().groupby("model_version")
    fitted = (
        QUERIES["isotonic_recalibration"](spark, data)
        .orderBy("logged_probability")
        .toPandas()
    )
    assert set(fitted.model_version) == set(loans.groups)
    for version, curve in fitted.groupby("model_version"):
        group = loans.get_group(version)
        assert curve.logged_probability.tolist() == sorted(set(group.p))
        assert curve.calibrated_probability.is_monotonic_increasing
        assert curve.calibrated_probability @ curve.loans == pytest.approx(
            group.outcome.sum()
        )


def test_clusters_are_compact_and_independent_of_row_order(spark, data):
    clusters_df = QUERIES["applicant_clusters"](spark, data)
    pdf = clusters_df.toPandas().set_index("applicant_id")
    inputs = read_valid_applicants(data)[NUMERIC_COLUMNS]
    points = ((inputs - inputs.mean()) / inputs.std(ddof=0)).loc[pdf.index]
    centroids = points.groupby(pdf.cluster_no).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)

    assert len(pdf) == len(inputs) and centroids.index.tolist() == list(range(6))
    assert pdf.distance.values == pytest.approx(
        distances[range(len(pdf)), pdf.cluster_no]
    )
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() > 0.98
    assert (pdf.distance**2).sum() < 0.68 * (points.values**2).sum()
    shuffled_df = spark.read.parquet(table_location(data, "applicants")).repartition(3)
    assert_same_rows(cluster_applicants(shuffled_df), clusters_df)


@pytest.mark.parametrize("distinct", [1, 4, 6])
def test_one_cluster_per_distinct_point_when_most_rows_are_duplicates(spark, distinct):
    rows = [applicant(n, income=100.0**n if n < distinct else 1.0) for n in range(500)]
    actual = cluster_applicants(table(spark, "applicants", rows)).toPandas()
    assert actual.cluster_no.nunique() == distinct and actual.distance.max() < 1e-9


@pytest.mark.parametrize(
    "name, rows",
    {
        "applicant_clusters": 0,
        "approval_paths": 0,
        "column_medians_approx": 9,
        "distinct_applicants_approx": 0,
        "frequent_requesters_approx": 0,
        "income_imputation_model": 0,
        "isotonic_recalibration": 0,
        "metric_confidence_intervals": 0,
        "nearest_labelled_peers": 0,
        "permutation_importance": 11,
        "score_quantiles_approx": 0,
        "stratified_split": 0,
    }.items(),
)
def test_empty_tables(spark, empty_data, name, rows):
    assert len(QUERIES[name](spark, empty_data).collect()) == rows
