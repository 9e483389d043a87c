"""Test features, scores, risk bands, validation and metrics on known and boundary values."""

import math

import pytest
from pyspark.sql import functions as F

from tests.building import applicant, table
from thinfile import schema
from thinfile.functions.features import analysis_features, heuristic_score
from thinfile.functions.numbers import count_edges_below
from thinfile.functions.risk import scoring_results
from thinfile.functions.validation import violations
from thinfile.models.report import ModelReport
from thinfile.operators.cleaning import clean_applicants
from thinfile.plans.peers.benchmarks import compare_top_applicants
from thinfile.plans.portfolio.dashboard import score_distribution
from thinfile.sources.tables import create_local_dataframe


def test_features_match_known_values(spark):
    df = table(spark, "applicants", [applicant(1)]).withColumns(analysis_features())
    row = df.withColumn("score", heuristic_score()).first()
    assert row.digital_activity_score == pytest.approx(10.8)
    assert row.financial_discipline_score == pytest.approx(0.53)
    assert row.repayment_signal == pytest.approx(1.433)
    assert row.score == pytest.approx(100 / (1 + math.exp(0.367)))


def test_underbanked_flag_is_set_below_eight_payments(spark):
    df = table(spark, "applicants", [applicant(n, **{schema.UPI: n}) for n in (7, 8)])
    assert [
        row.is_underbanked for row in df.withColumns(analysis_features()).collect()
    ] == [1, 0]


def test_risk_band_uses_rounded_score(spark):
    cases = [
        (-0.1, (0.0, 0.0, "High Risk")),
        (0.3999, (0.3999, 39.99, "High Risk")),
        (0.39996, (0.4, 40.0, "Medium Risk")),
        (0.6999, (0.6999, 69.99, "Medium Risk")),
        (0.7, (0.7, 70.0, "Low Risk")),
        (0.03125, (0.0312, 3.12, "High Risk")),
        (0.09375, (0.0938, 9.38, "High Risk")),
        (math.inf, (1.0, 100.0, "Low Risk")),
        (None, (None, None, None)),
        (math.nan, (None, None, None)),
    ]
    df = create_local_dataframe(spark, [(p,) for p, _ in cases], "p double")
    results = df.select(*scoring_results(F.col("p")).values()).collect()
    assert [tuple(row) for row in results] == [expected for _, expected in cases]
    assert math.copysign(1, results[0][1]) == 1


def test_validation_reports_each_invalid_column(spark):
    accepted = [
        (schema.AGE, 18),
        (schema.AGE, 100),
        (schema.SAVINGS, 0.0),
        (schema.SAVINGS, 1.0),
        (schema.SPENDING, 1.4),
        (schema.OCCUPATION, ""),
    ]
    rejected = [
        (schema.AGE, 17),
        (schema.AGE, 101),
        (schema.SAVINGS, 1.01),
        (schema.INCOME, -1.0),
        (schema.INCOME, math.nan),
        (schema.INCOME, math.inf),
        (schema.LOCATION, "Urban"),
        (schema.LOCATION, "urban\n"),
        (schema.OCCUPATION, None),
    ]
    rows = [applicant(0, **{name: value}) for name, value in accepted + rejected]
    actual = table(spark, "applicants", rows).select(violations()).collect()
    assert [row[0] for row in actual] == [[]] * len(accepted) + [
        [name] for name, _ in rejected
    ]


def test_count_edges_below_includes_duplicate_edges(spark):
    df = create_local_dataframe(spark, zip([0.0, 1.0, 1.5, 2.0, 3.0, None]), "x double")
    bins = df.select(
        count_edges_below(F.col("x"), [1.0, 1.0, 2.0]),
        count_edges_below(F.col("x"), []),
    )
    assert list(zip(*bins.collect())) == [(0, 0, 2, 2, 3, None), (0, 0, 0, 0, 0, None)]


def test_imputes_lower_median_and_leaves_all_null_column_unchanged(spark):
    incomes = [1.0, 2.0, 3.0, 4.0, math.nan, math.inf, None]
    rows = [
        applicant(n, income=x, age=None, occupation=None) for n, x in enumerate(incomes)
    ]
    cleaned_df = clean_applicants(table(spark, "applicants", rows))
    assert [row.income for row in cleaned_df.collect()] == [1, 2, 3, 4, 2, 2, 2]
    assert {(row.age, row.occupation) for row in cleaned_df.collect()} == {
        (None, "gig_worker")
    }
    assert clean_applicants(cleaned_df).collect() == cleaned_df.collect()


def test_rank_ties_break_by_id_and_zero_mean_gives_null_ratio(spark):
    rows = [applicant(n, savings_ratio=0.0) for n in (6, 5, 4, 3, 2, 1)]
    rows += [applicant(n, savings_ratio=0.0, location_type="rural") for n in (8, 7)]
    top_applicants = compare_top_applicants(table(spark, "applicants", rows)).collect()
    ranks = {row.applicant_id: row.segment_rank for row in top_applicants}
    assert ranks == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 7: 1, 8: 2}
    assert {(row.relative_income, row.relative_savings) for row in top_applicants} == {
        (1.0, None)
    }


def test_score_buckets_round_half_to_even(spark):
    scores = create_local_dataframe(
        spark, zip([40.5, 41.5, 42.4, None]), "heuristic_score double"
    )
    assert dict(score_distribution(scores).collect()) == {40: 1, 42: 2}


def test_f1_uses_repaid_as_positive_class_and_ties_select_first_model(spark):
    rows = zip(
        [1, 1, 0, 0, 0], [0.5] * 5, [0.9, 0.1, 0.1, 0.1, 0.1], [0.1, 0.9, 0.1, 0.1, 0.1]
    )
    scored = create_local_dataframe(
        spark, rows, "loan_repaid int, never double, one double, other double"
    )
    report = ModelReport.measure(scored, ["never", "one", "other"])
    results = (
        report.to_frame(spark, rounded=True)
        .select("accuracy", "f1", "is_best")
        .collect()
    )
    assert list(map(tuple, results)) == [
        (0.6, 0, False),
        (0.8, 0.6667, True),
        (0.8, 0.6667, False),
    ]
