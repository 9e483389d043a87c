"""Tests for reports on small inputs, with hand-computed results for boundary values and ties."""

import math
from datetime import date, timedelta

import pytest

from tests.building import (
    BASE_TIMESTAMP,
    VALID_INPUTS,
    applicant,
    csv_line,
    request,
    write_tables,
)
from thinfile import schema
from thinfile.queries import QUERIES

HIGH = "High Risk"
MEDIUM = "Medium Risk"
LOW = "Low Risk"
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
ONE_MICROSECOND = timedelta(microseconds=1)


def timestamp_at_day(number):
    return BASE_TIMESTAMP + timedelta(days=number)


def terms(*rows):
    return [dict(zip(("term", "center", "spread", "weight"), row)) for row in rows]


# In this model the log odds equal the amount minus 10, so tests can set any applicant's score.
AMOUNT_ONLY_TERMS = terms((schema.AMOUNT, 10, 1, 1))


def log_odds(score):
    return math.log(score / (100 - score))


def applicant_with_score(applicant_id, score, upi=12, **overrides):
    inputs = {schema.AMOUNT: 10 + log_odds(score), schema.UPI: upi}
    return applicant(applicant_id, **inputs, **overrides)


def income_only_inputs(income):
    """Return inputs whose repayment signal equals income / 100,000."""
    zeroed_columns = (
        schema.UPI,
        schema.TIMELINESS,
        schema.SAVINGS,
        schema.SPENDING,
        schema.DELAY,
    )
    return {**dict.fromkeys(zeroed_columns, 0), schema.INCOME: income}


def make_logged_prediction(
    number, probability, created_at=BASE_TIMESTAMP, applicant_id=1, **overrides
):
    log_fields = {
        "prediction_id": number,
        "created_at": created_at,
        "logged_probability": probability,
    }
    return applicant(applicant_id, **log_fields, **overrides)


def report(number, prediction_id, repaid, reported_at=BASE_TIMESTAMP):
    keys = {"outcome_id": number, "prediction_id": prediction_id}
    return {**keys, "reported_at": reported_at, schema.LABEL: repaid}


def loans(*cases):
    """Build prediction and outcome tables with one loan per (probability, repaid) pair.

    Each loan has an incorrect outcome, then the correct one, then a null one, all duplicated.
    """
    outcomes = [
        report(10 * prediction_id + revision, prediction_id, label)
        for prediction_id, (_, repaid) in enumerate(cases)
        for revision, label in enumerate([1 - repaid, repaid, None])
    ]
    history = [
        make_logged_prediction(n, probability)
        for n, (probability, _) in enumerate(cases)
    ]
    return {"prediction_history": history, "loan_outcomes": outcomes * 2}


def make_stump(model_name, tree_no, term, threshold, left, right):
    nodes = {1: (term, threshold), 2: ("leaf", left), 3: ("leaf", right)}
    return [
        {
            "model_name": model_name,
            "tree_no": tree_no,
            "node_no": n,
            "term": name,
            "node_value": value,
        }
        for n, (name, value) in nodes.items()
    ]


@pytest.fixture
def check(spark, tmp_path):
    def run_and_compare(query_name, expected, where="true", **tables):
        data_dir = write_tables(
            tmp_path, **{"model_terms": AMOUNT_ONLY_TERMS, **tables}
        )
        rows = list(
            map(tuple, QUERIES[query_name](spark, data_dir).filter(where).collect())
        )
        assert len(rows) == len(expected), rows
        for expected_row in expected:
            assert (
                tuple(pytest.approx(x) if type(x) is float else x for x in expected_row)
                in rows
            )

    return run_and_compare


def test_calibration_bins_include_lower_edge_and_last_bin_includes_one(check):
    tables = loans((0.0, 0), (0.1, 1), (0.9, 1), (1.0, 0), (1.01, 1), (math.nan, 1))
    bins = [(0, 1, 0.0, 0.0), (1, 1, 0.1, 1.0), (9, 2, 0.95, 0.5)]
    check("calibration_table", [("unknown", *row, 0.45) for row in bins], **tables)


def test_cutoff_is_inclusive_and_ties_select_lowest_cutoff(check):
    cutoffs = [
        (25, 3, 1.0, 1 / 3, 0.8, False),
        (26, 2, 2 / 3, 0.0, 1.0, True),
        (50, 2, 2 / 3, 0.0, 1.0, False),
        (51, 1, 1 / 3, 0.0, 2 / 3, False),
        (76, 0, 0.0, None, 0.0, False),
    ]
    expected = [("unknown", *row) for row in cutoffs]
    tables = loans((0.25, 0), (0.5, 1), (0.75, 1))
    check("cutoff_sweep", expected, "cutoff IN (25, 26, 50, 51, 76)", **tables)


def test_gains_break_ties_by_id_and_skip_empty_deciles(check):
    expected = [
        (1, 1, 1, 0.2, 0.2, 0.5, 2.0),
        (3, 1, 0, 0.5, 0.5, 0.5, 0.0),
        (6, 1, 1, 0.5, 0.5, 1.0, 2.0),
        (8, 1, 0, 0.9, 0.9, 1.0, 0.0),
    ]
    check("gains_table", expected, **loans((0.9, 1), (0.5, 1), (0.5, 0), (0.2, 0)))


def test_auc_counts_tied_pairs_as_half(check):
    tables = loans((0.9, 1), (0.5, 1), (0.5, 0), (0.2, 0))
    check("ranking_power", [("unknown", 2, 2, 0.875, 0.75, 0.5)], **tables)


def test_vintages_fill_gaps_and_count_early_outcomes_in_month_zero(check):
    history = [
        make_logged_prediction(1, 0.4),
        make_logged_prediction(2, 0.6999),
        make_logged_prediction(3, 0.7),
    ]
    outcomes = [
        report(1, 1, 0, timestamp_at_day(-5)),
        report(2, 2, 0, timestamp_at_day(59)),
        report(3, 3, 1, timestamp_at_day(30)),
    ]
    expected = [
        (JANUARY, MEDIUM, 0, 2, 1, 0.5),
        (JANUARY, MEDIUM, 1, 2, 1, 0.5),
        (JANUARY, MEDIUM, 2, 2, 2, 1.0),
        (JANUARY, LOW, 0, 1, 0, 0.0),
    ]
    check(
        "default_vintages", expected, prediction_history=history, loan_outcomes=outcomes
    )


def test_backtest_predicts_default_at_threshold_and_splits_months_at_midnight(check):
    history = [
        make_logged_prediction(1, 0.5),
        make_logged_prediction(2, 0.8, timestamp_at_day(31) - ONE_MICROSECOND),
        make_logged_prediction(3, 0.1, timestamp_at_day(31)),
    ]
    outcomes = [report(1, 1, 1), report(2, 2, 1), report(3, 3, 0)]
    expected = [
        (JANUARY, "unknown", 1, 0, 1, 0, 0.5, 2 / 3, 0.145),
        (FEBRUARY, "unknown", 0, 0, 0, 1, 1.0, 0.0, 0.01),
    ]
    check(
        "monthly_backtest", expected, prediction_history=history, loan_outcomes=outcomes
    )


def test_challenger_matches_approval_count_and_breaks_ties_by_lowest_id(check):
    applicants = [
        applicant_with_score(1, 40, age=20),
        applicant_with_score(2, 39.99, upi=7, age=50, loan_repaid=0),
        applicant_with_score(3, 10, age=50, loan_repaid=None),
    ]
    expected = [
        ("urban", True, False, 1, 0, 1.0),
        ("urban", False, True, 1, 1, 0.0),
        ("urban", False, False, 1, 0, None),
    ]
    nodes = make_stump("boosted_trees", 1, "age", 30, -1, 1)
    check("challenger_swap_sets", expected, applicants=applicants, model_nodes=nodes)


def test_heuristic_and_model_scores_are_rounded_before_banding(check):
    applicants = [
        applicant_with_score(1, 69.996) | income_only_inputs(180_000),
        applicant_with_score(2, 80, loan_repaid=0)
        | income_only_inputs(1e5 * (1.8 + log_odds(39.996))),
        applicant_with_score(3, 69.994, loan_repaid=2) | income_only_inputs(0),
    ]
    expected = [
        (MEDIUM, LOW, 2, 45.0, 75.0, 0.5),
        (HIGH, MEDIUM, 1, 14.19, 69.99, None),
    ]
    check("heuristic_vs_model_bands", expected, applicants=applicants)


def test_drift_assigns_boundary_value_to_lower_bin(check):
    history = [
        make_logged_prediction(1, 0.5, age=30),
        make_logged_prediction(2, 0.5, timestamp_at_day(31), age=31),
        make_logged_prediction(3, 0.5, age=None),
    ]
    expected = [(JANUARY, "age", 1, 0.0), (FEBRUARY, "age", 1, math.log(3))]
    tables = {"applicants": [applicant(1, age=30)], "prediction_history": history}
    check("input_drift", expected, "input_name = 'age'", **tables)


def test_daily_rolling_average_spans_seven_calendar_days(check):
    history = [
        make_logged_prediction(1, 0.4),
        make_logged_prediction(2, -0.1),
        make_logged_prediction(3, math.nan, applicant_id=None),
    ]
    history += [
        make_logged_prediction(4, 1.2, timestamp_at_day(6)),
        make_logged_prediction(5, 0.7, timestamp_at_day(7)),
    ]
    expected = [
        (JANUARY, 3, 1, 1, 1, 0, 1, 20.0, 20.0),
        (date(2025, 1, 7), 1, 1, 0, 0, 1, 0, 100.0, 140 / 3),
        (date(2025, 1, 8), 1, 1, 0, 0, 1, 0, 70.0, 85.0),
    ]
    check("daily_prediction_report", expected, prediction_history=history)


def test_transitions_skip_unscored_rows_and_break_timestamp_ties_by_id(check):
    history = [
        make_logged_prediction(2, 0.7),
        make_logged_prediction(1, 0.1),
        make_logged_prediction(3, None, timestamp_at_day(1)),
        make_logged_prediction(4, 0.1, timestamp_at_day(1.5)),
    ]
    history += [
        make_logged_prediction(0, 0.2, timestamp_at_day(2)),
        make_logged_prediction(9, 0.9, applicant_id=2),
    ]
    expected = [
        (HIGH, LOW, 1, 0.5, 0.0),
        (LOW, HIGH, 1, 1.0, 1.5),
        (HIGH, HIGH, 1, 0.5, 0.5),
    ]
    check("band_transitions", expected, prediction_history=history)


def test_as_of_join_includes_update_at_same_timestamp(check):
    events = [
        (1, timestamp_at_day(1), 1.0, False),
        (2, timestamp_at_day(1), 50.0, False),
        (3, timestamp_at_day(2), 9.0, True),
    ]
    updates = [
        applicant(
            1, update_id=update_id, updated_at=ts, income=income, is_deleted=is_deleted
        )
        for update_id, ts, income, is_deleted in events
    ]
    timestamps = [
        timestamp_at_day(1) - ONE_MICROSECOND,
        timestamp_at_day(1),
        timestamp_at_day(2),
    ]
    history = [
        make_logged_prediction(n, 0.5, ts, income=100.0)
        for n, ts in enumerate(timestamps)
    ]
    history.append(make_logged_prediction(3, 0.5, applicant_id=2, income=math.inf))
    expected = [
        (0, 1, "original", None, 100.0, 0.0, None),
        (1, 1, "updated", 2, 100.0, 50.0, 2.0),
        (2, 1, "deleted", 3, 100.0, None, None),
        (3, 2, "unknown", None, None, None, None),
    ]
    tables = {"applicant_updates": updates, "prediction_history": history}
    check(
        "declared_vs_recorded_income",
        expected,
        applicants=[applicant(1, income=0.0)],
        **tables,
    )


def test_tied_values_share_higher_percentile(check):
    incomes = [10.0, 20.0, 20.0, 30.0]
    applicants = [
        applicant(n, income=x, payment_delay_days=3 - n) for n, x in enumerate(incomes)
    ]
    applicants += [applicant(4, occupation="Farmer"), applicant(5, age=17)]
    expected = [(0, 4, 0.25, 1.0, 1.0), (1, 4, 0.75, 1.0, 0.75), (2, 4, 0.75, 1.0, 0.5)]
    expected += [(3, 4, 1.0, 1.0, 0.25), (4, 1, 1.0, 1.0, 1.0)]
    check("peer_percentiles", expected, applicants=applicants)


def test_income_at_iqr_bound_is_not_an_outlier(check):
    incomes = [69.0, 70.0, 100.0, 101.0, 102.0, 103.0, 110.0, 140.0, 141.0, math.nan]
    applicants = [
        applicant(n, income=income, location_type=None)
        for n, income in enumerate(incomes)
    ]
    expected = [
        (0, "rural", "farmer", 69.0, 100.0, 110.0, 9, "low"),
        (8, "rural", "farmer", 141.0, 100.0, 110.0, 9, "high"),
    ]
    check("peer_income_outliers", expected, applicants=applicants)


def test_missing_upi_count_is_imputed_with_lower_median(check):
    applicants = [
        applicant_with_score(1, 50, upi=7),
        applicant_with_score(2, 50, upi=8, loan_repaid=0),
    ]
    applicants.append(
        applicant_with_score(3, 50, upi=None, occupation=None, loan_repaid=None)
    )
    farmer_stats = (2, 1, 0.5, 1.0, 0.0)
    gig_worker_stats = (1, 1, 1.0, None, None)
    expected = [
        ("both", "urban", "farmer", *farmer_stats),
        ("both", "urban", "gig_worker", *gig_worker_stats),
        ("occupation", "all", "farmer", *farmer_stats),
        ("occupation", "all", "gig_worker", *gig_worker_stats),
        ("location", "urban", "all", 3, 2, 2 / 3, 1.0, 0.0),
        ("total", "all", "all", 3, 2, 2 / 3, 1.0, 0.0),
    ]
    check("underbanked_by_segment", expected, applicants=applicants)


def test_outreach_ranks_by_rounded_score(check):
    scores = {1: 39.996, 2: 40.004, 3: 39.994, 4: 70}
    applicants = [
        *(applicant_with_score(n, score, upi=7) for n, score in scores.items()),
        applicant_with_score(5, 99, upi=8),
    ]
    ranked = [(4, 70.0, LOW, 1), (1, 40.0, MEDIUM, 2), (2, 40.0, MEDIUM, 3)]
    expected = [
        (applicant_id, "urban", "farmer", *rest) for applicant_id, *rest in ranked
    ]
    check("creditworthy_underbanked", expected, applicants=applicants)


def test_parity_is_relative_to_best_segment_per_attribute(check):
    applicants = [
        applicant_with_score(1, 40, age=29),
        applicant_with_score(2, 39.99, upi=7),
        applicant_with_score(3, 90, 7, loan_repaid=0),
    ]
    expected = [
        ("location", "urban", 3, 2 / 3, 1.0, 0.5, 1.0),
        ("banking", "banked", 1, 1.0, 1.0, 1.0, None),
        ("banking", "underbanked", 2, 0.5, 0.5, 0.0, 1.0),
        ("age", "20", 1, 1.0, 1.0, 1.0, None),
        ("age", "30", 2, 0.5, 0.5, 0.0, 1.0),
    ]
    check("approval_parity", expected, applicants=applicants)


def test_derived_features_are_recomputed_from_stressed_inputs(check):
    model_terms = terms(
        ("intercept", 0, 1, math.log(4)), ("is_underbanked", 0, 1, -math.log(16))
    )
    applicants = [
        applicant_with_score(n, 50, upi=upi) for n, upi in enumerate([12, 11, 8, 2])
    ]
    expected = [
        ("urban", LOW, LOW, 1, 1 / 3, 80.0, 80.0),
        ("urban", LOW, HIGH, 2, 2 / 3, 80.0, 20.0),
        ("urban", HIGH, HIGH, 1, 1.0, 20.0, 20.0),
    ]
    check(
        "stress_band_migration",
        expected,
        applicants=applicants,
        model_terms=model_terms,
    )


def test_risk_grid_floors_negative_incomes_and_caps_top_score(check):
    incomes = [-1.0, 0.0, 4999.0, 5000.0, 1e9]
    applicants = [
        applicant(n, loan_repaid=n % 2) | income_only_inputs(x)
        for n, x in enumerate(incomes)
    ]
    expected = [(-1, 2, 1, 0.0), (0, 2, 2, 0.5), (1, 2, 1, 1.0), (200_000, 19, 1, 0.0)]
    check("income_risk_grid", expected, applicants=applicants)


def test_schema_inference_selects_narrowest_compatible_type(check):
    ages_by_file = {
        "a": ["12.0", " 7 ", ""],
        "b": ["1", "2147483648"],
        "c": ["1.5", "NaN"],
        "d": [""],
    }
    lines = [
        {
            "file_name": file_name,
            "csv_line": csv_line([*{**VALID_INPUTS, "age": age}.values(), 1]),
        }
        for file_name, ages in ages_by_file.items()
        for age in ages
    ]
    expected = [
        ("a", "age", 1, 2, 0, 0, "int", True),
        ("b", "age", 0, 1, 1, 0, "double", False),
        ("c", "age", 0, 0, 1, 1, "string", False),
        ("d", "age", 1, 0, 0, 0, "string", True),
    ]
    check(
        "csv_schema_inference", expected, "column_name = 'age'", applicant_lines=lines
    )


def test_quality_profile_distinguishes_missing_from_invalid(check):
    values = [(math.nan, None), (-2.0, "Urban"), (4.0, "urban"), (4.0, "")]
    applicants = [
        applicant(n, income=x, location_type=location)
        for n, (x, location) in enumerate(values)
    ]
    expected = [
        ("income", 1, 1, 2, 2, -2.0, 4.0, 2.0, math.sqrt(8)),
        ("location_type", 1, 2, 1, 3, None, None, None, None),
    ]
    predicate = "input_name IN ('income', 'location_type')"
    check("applicant_quality_profile", expected, predicate, applicants=applicants)


def test_request_is_counted_once_per_validation_error(check):
    requests = [request(1), request(2, age=17), *[request(3, age=101, income=-1)] * 2]
    requests += [request(4) | {"channel": " App", "payload": "["}]
    requests += [request(5, age=0) | {"channel": None}]
    expected = [
        ("app", "age", 2, 0.5),
        ("app", "income", 1, 0.25),
        ("app", "payload", 1, 0.25),
    ]
    check(
        "rejection_causes",
        [*expected, ("unknown", "age", 1, 1.0)],
        score_requests=requests,
    )


def test_duplicate_detection_is_null_safe_and_skips_all_null_rows(check):
    applicants = [
        applicant(1, income=None),
        applicant(2, income=math.nan, loan_repaid=0),
        applicant(3),
    ]
    applicants += [{"applicant_id": 4}, {"applicant_id": 5}]
    check(
        "duplicate_applicants",
        [(1, 1, 2, True), (2, 1, 2, True)],
        applicants=applicants,
    )


def upload(upload_id, *lines):
    return [
        {"upload_id": upload_id, "line_no": n, "csv_line": line}
        for n, line in enumerate(lines, 1)
    ]


def test_each_uploaded_line_gets_one_validation_status(check):
    header = csv_line(VALID_INPUTS)
    valid_line = csv_line(VALID_INPUTS.values())
    lines = (
        upload(1, header, valid_line, valid_line, header, f"{valid_line},", '"open', "")
        * 2
    )
    lines += (
        upload(2, header.replace(",age", ",Age"), valid_line)
        + upload(3, header, valid_line)[1:]
    )
    expected = [
        (1, [], 5, 2, 1, 2),
        (2, ["age"], 1, 0, 1, 0),
        (3, list(schema.INPUTS), 1, 1, 0, 0),
    ]
    check("upload_summary", expected, upload_lines=lines)


def test_value_equal_to_split_threshold_goes_left(check):
    nodes = [
        *make_stump("random_forest", 1, "age", 30, 0.2, 0.9),
        *make_stump("random_forest", 2, "occupation=farmer", 0.5, 0.5, 0.6),
        *make_stump("boosted_trees", 1, "age", 30, math.log(2), 0),
        *make_stump("boosted_trees", 2, "is_underbanked", 0.5, -math.log(3), 5),
    ]
    applicants = [
        applicant(1, age=30),
        applicant(2, age=31, occupation="Farmer"),
        applicant(3, age=1),
    ]
    expected = [(1, "random_forest", 0.4, MEDIUM), (2, "random_forest", 0.7, LOW)]
    expected += [(1, "boosted_trees", 0.4, MEDIUM), (2, "boosted_trees", 0.25, HIGH)]
    check("score_with_tree_models", expected, applicants=applicants, model_nodes=nodes)


def test_reason_codes_are_three_most_negative_terms_with_ties_broken_by_name(check):
    model_terms = terms(
        ("intercept", 0, 1, -5),
        ("age", 40, 10, 1),
        ("income", 0, 38_000, 9.5),
        ("occupation=farmer", 0, 1, -2),
        ("location_type=urban", 0, 1, -1),
        ("location_type=rural", 0.5, 1, 1),
    )
    applicants = [applicant(1), applicant(2, age=60)]
    applicants.append(
        applicant(3, location_type="rural", occupation="new", income=22_000.0)
    )
    reasons = [
        (1, "occupation=farmer", -2.0),
        (2, "age", -1.0),
        (3, "location_type=urban", -1.0),
    ]
    expected = [*((1, *reason, 50.0) for reason in reasons), (3, 1, "age", -1.0, 50.0)]
    check(
        "score_reason_codes", expected, applicants=applicants, model_terms=model_terms
    )


def test_constant_feature_has_null_correlation(check):
    values = [(20, 3.0, 0), (30, 2.0, 0), (40, 1.0, 1), (99, 9.0, None)]
    applicants = [
        applicant(age, age=age, income=x, loan_repaid=label) for age, x, label in values
    ]
    expected = [("age", "income", 3, -1.0), ("age", "savings_ratio", 3, None)]
    expected.append(("age", "loan_repaid", 3, math.sqrt(3) / 2))
    predicate = (
        "feature_a = 'age' AND feature_b IN ('income', 'savings_ratio', 'loan_repaid')"
    )
    check("feature_correlations", expected, predicate, applicants=applicants)


def test_tied_values_share_weight_of_evidence_bin(check):
    values = [(20, 1), (20, 1), (30, 0), (None, 0), (50, None)]
    applicants = [
        applicant(n, age=age, loan_repaid=label)
        for n, (age, label) in enumerate(values)
    ]
    information_value = 4 / 7 * math.log(15)
    bins = [
        ("0", 2, 0, math.log(5)),
        ("6", 0, 1, -math.log(3)),
        ("unknown", 0, 1, -math.log(3)),
    ]
    expected = [("age", *row, information_value) for row in bins]
    check(
        "feature_information_value",
        expected,
        "input_name = 'age'",
        applicants=applicants,
    )


def test_delete_closes_version_and_reinsert_opens_new_version(check):
    events = [
        (1, timestamp_at_day(1), False),
        (2, timestamp_at_day(1), False),
        (3, timestamp_at_day(2), True),
        (4, timestamp_at_day(5), False),
    ]
    updates = [
        applicant(1, update_id=n, updated_at=ts, is_deleted=is_deleted)
        for n, ts, is_deleted in events
    ]
    day_1, day_2, day_5 = (
        timestamp_at_day(n).astimezone().replace(tzinfo=None) for n in (1, 2, 5)
    )
    versions = [(1, None, None, day_1), (2, 2, day_1, day_2), (3, 4, day_5, None)]
    expected = [(1, *version, *VALID_INPUTS.values(), 1) for version in versions]
    tables = {"applicants": [applicant(1)], "applicant_updates": updates * 2}
    check("applicant_version_history", expected, **tables)


def test_erasure_report_counts_duplicates_and_excludes_reinserted_applicants(check):
    events = [
        (1, 1, False),
        (1, 2, True),
        (1, 2, True),
        (2, 3, True),
        (2, 4, False),
        (3, 5, True),
    ]
    tables = {
        "applicants": [applicant(1), applicant(2)],
        "applicant_updates": [
            applicant(
                applicant_id,
                update_id=n,
                updated_at=BASE_TIMESTAMP,
                is_deleted=is_deleted,
            )
            for applicant_id, n, is_deleted in events
        ],
        "score_requests": [request(1), request(1), request(2, applicant_id=None)],
        "prediction_history": [
            make_logged_prediction(1, 0.5),
            make_logged_prediction(2, 0.5, applicant_id=2),
        ],
        "loan_outcomes": [
            report(1, 1, 1),
            report(2, 1, 0),
            report(3, 2, 1),
            report(4, 9, 1),
        ],
    }
    deleted_at = BASE_TIMESTAMP.astimezone().replace(tzinfo=None)
    check(
        "deleted_applicant_erasure",
        [(1, deleted_at, 1, 3, 2, 1, 2), (3, deleted_at, 0, 1, 0, 0, 0)],
        **tables,
    )
