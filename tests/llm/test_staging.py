import pytest
from pyspark.errors import SparkRuntimeException

from thinfile.llm.staging import run_stages, build_stage_report


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def not_again(spark, docs, data_dir):
    pytest.fail("A finished stage was run again")


@pytest.fixture
def data_dir(spark, tmp_path):
    spark.range(0, 12, 1, 3).toDF("doc_id").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_failed_run_resumes_after_last_completed_stage(spark, data_dir):
    run_dir = f"{data_dir}/run"
    failing_stage = make_filter_stage("IF(doc_id = 10, raise_error('stopped'), true)")
    with pytest.raises(SparkRuntimeException, match="stopped"):
        run_stages(
            spark,
            [("even", make_filter_stage("doc_id % 2 = 0")), ("low", failing_stage)],
            data_dir,
            run_dir,
        )

    for last_stage in (make_filter_stage("doc_id < 5"), not_again):
        result_df = run_stages(
            spark, [("even", not_again), ("low", last_stage)], data_dir, run_dir
        )
        assert sorted(row.doc_id for row in result_df.collect()) == [0, 2, 4]
    report = build_stage_report(spark, run_dir)
    counts = [(entry["stage"], entry["rows_in"], entry["rows_out"]) for entry in report]
    assert counts == [("even", 12, 6), ("low", 6, 3)]


def test_resume_rejects_different_input_or_stages(spark, data_dir):
    run_dir = f"{data_dir}/run"
    run_stages(spark, [("all", make_filter_stage("true"))], data_dir, run_dir)
    for stage_name, input_dir in (("all", f"{data_dir}/other"), ("some", data_dir)):
        with pytest.raises(ValueError, match="another run"):
            run_stages(spark, [(stage_name, not_again)], input_dir, run_dir)
