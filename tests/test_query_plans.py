"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from thinfile.operators.ordering import top_rows
from thinfile.plans.scoring.uploads import parse_uploads
from thinfile.queries import QUERIES
from thinfile.sources.tables import read_table


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain_query(query):
        query(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        QUERIES["approval_paths"],
        QUERIES["exact_imputation_audit"],
        QUERIES["income_vs_risk"],
        QUERIES["score_applicants"],
        QUERIES["score_reason_codes"],
        QUERIES["stratified_split"],
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


def test_top_rows_applies_partial_limit_before_shuffle(plan_of):
    def get_first_applicants(spark, data_dir):
        applicants_df = read_table(spark, data_dir, "applicants")
        return top_rows(applicants_df, 5, by=["location_type"], order=["applicant_id"])

    assert "row_number(), 5, Partial" in plan_of(get_first_applicants)


def test_small_benchmarks_are_broadcast(plan_of):
    plan = plan_of(QUERIES["top_segments"])
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.usefixtures("rough_cluster")
def test_large_benchmarks_use_shuffle_join_excluding_hot_keys(plan_of):
    plan = plan_of(QUERIES["top_segments"])
    assert (
        "hashpartitioning(occupation" in plan
        and "_hot_key" in plan
        and "LeftAnti" in plan
    )


@pytest.mark.parametrize("name", ["band_transitions", "declared_vs_recorded_income"])
def test_timelines_are_never_partitioned_by_applicant_alone(plan_of, name):
    plan = plan_of(QUERIES[name])
    assert re.search(r"hashpartitioning\(_group#\d+, _slice", plan)
    assert "hashpartitioning(applicant_id" not in plan


def test_request_validation_parses_payload_once(plan_of):
    assert plan_of(QUERIES["request_validation"]).count("from_json(ArrayType") == 1


def test_extra_cells_are_extracted_without_per_row_header_lookup(plan_of):
    def select_extra_cells(spark, data_dir):
        parsed_df = parse_uploads(read_table(spark, data_dir, "upload_lines"))
        return parsed_df.select("fits_header", "extra_cells")

    post_join_plan = plan_of(select_extra_cells).rpartition("BroadcastHashJoin")[2]
    assert "extra_cells" in post_join_plan
    assert not re.search(r"\bheader#|array_contains", post_join_plan)


def test_export_sort_excludes_header_column(spark, small_data, monkeypatch, capsys):
    monkeypatch.setattr(DataFrameWriter, "text", lambda writer, _: writer._df.explain())
    QUERIES["upload_batch_scoring"](spark, small_data)
    post_shuffle_plan = capsys.readouterr().out.partition("Exchange")[0]
    assert "Sort" in post_shuffle_plan and not re.search(
        "Window|header_line", post_shuffle_plan
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    columns = "occupation:string,savings_ratio:double,payment_delay_days:int"
    assert f"ReadSchema: struct<{columns}>" in plan_of(QUERIES["occupation_stats"])
    assert "GreaterThanOrEqual(age,18)" in plan_of(QUERIES["approval_parity"])


def test_preview_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(QUERIES["feature_preview"])


def test_percentiles_shuffle_applicants_once_per_column(plan_of):
    plan = plan_of(QUERIES["peer_percentiles"])
    assert plan.count("hashpartitioning(") == 3 and "SortMergeJoin" not in plan
