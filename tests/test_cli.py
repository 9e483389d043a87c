"""End-to-end CLI tests, from CSV input files to persisted output."""

import json

import pytest

from tests.building import VALID_INPUTS, csv_line
from tests.comparing import assert_same_rows, compute_expected_table
from thinfile.cli import main
from thinfile.functions.risk import RESULT_COLUMNS
from thinfile.operators.parsing import parse_applicant_records
from thinfile.plans.scoring.prediction_log import PredictionLog
from thinfile.plans.training.preparation import split_labelled
from thinfile.queries import QUERIES
from thinfile.sources.append_table import AppendTable
from thinfile.sources.csv_files import read_applicant_lines
from thinfile.sources.tables import table_location


@pytest.fixture
def run(spark, capsys):
    def run_command(command, **options):
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout.replace(" ", "")

    return run_command


def test_end_to_end_pipeline_on_generated_data(spark, run, tmp_path):
    raw_path = run("generate", rows=300, output=tmp_path)["location"]
    assert "|loaded|300|" in run("ingest", source=raw_path, output=tmp_path)
    assert run("segments", source=raw_path, output=tmp_path)["transformed_rows"] == 300

    output_dirs = {"output": tmp_path, "warehouse": tmp_path / "warehouse"}
    features = run("features", source=raw_path, **output_dirs, file_name="f.csv")
    assert (
        features["rows"]
        == len((tmp_path / "f.csv").read_text().splitlines()) - 1
        == 300
    )
    assert "score_bucket" in run(
        "dashboard", source=features["location"], output=tmp_path
    )
    run("refit", source=features["location"], output=tmp_path)

    model = tmp_path / "model_terms.parquet"
    scores = run("score", source=features["location"], model=model, output=tmp_path)[
        "location"
    ]
    assert spark.read.parquet(scores).dropna().count() == 300
    run(
        "score-uploads",
        source=raw_path,
        model=model,
        output=tmp_path,
        log=tmp_path / "log",
    )
    assert PredictionLog(spark, f"{tmp_path}/log").read().count() == 297


def test_reuploaded_file_is_treated_as_new_upload(spark, run, awkward_data, tmp_path):
    upload = tmp_path / "branch.csv"
    model = table_location(awkward_data, "model_terms")
    for age in (30, 40):
        record = {**VALID_INPUTS, "age": age}
        upload.write_text(f"{csv_line(record)}\n{csv_line(record.values())}\n")
        run(
            "score-uploads",
            source=upload,
            model=model,
            output=tmp_path,
            log=tmp_path / "log",
        )

    log = spark.read.parquet(
        run("export-log", log=tmp_path / "log", output=tmp_path)["location"]
    )
    uploads_df = AppendTable(spark, f"{tmp_path}/upload_files", ["upload_id"]).read()
    logged = log.join(uploads_df, log.source_id == uploads_df.upload_id).select(
        "file_name", "age"
    )
    assert sorted(map(tuple, logged.collect())) == [
        ("branch.csv", 30),
        ("branch.csv", 40),
    ]


def test_jobs_run_against_data_directory(spark, run, awkward_data, tmp_path):
    model = table_location(awkward_data, "model_terms")
    log = tmp_path / "log"
    common_options = {"data": awkward_data, "model": model}
    assert len(run("backfill", **common_options, output=tmp_path)["months_written"]) > 1
    assert run("backfill", **common_options, output=tmp_path, redo="2025-03") == {
        "months_written": ["2025-03"]
    }
    changes_df = spark.read.parquet(
        run("rescore", **common_options, output=tmp_path)["location"]
    )
    assert_same_rows(
        changes_df, compute_expected_table("incremental_rescore", awkward_data)
    )
    assert "updated_at" in run(
        "merge-updates", data=awkward_data, output=tmp_path / "applicants"
    )

    run("extend-log", **common_options, log=log)
    requests = table_location(awkward_data, "score_requests")
    run(
        "score-requests",
        source=requests,
        model=model,
        output=tmp_path / "stream",
        log=log,
    )
    expected_count = compute_expected_table(
        "prediction_log_append", awkward_data
    ).num_rows
    assert PredictionLog(spark, str(log)).read().count() == expected_count
    assert "downgraded" in run(
        "follow", table="latest-scores", data=awkward_data, output=tmp_path
    )


def test_predict_scores_valid_payload_and_rejects_invalid(run, awkward_data):
    model = table_location(awkward_data, "model_terms")
    assert (
        tuple(run("predict", payload=json.dumps(VALID_INPUTS), model=model))
        == RESULT_COLUMNS
    )
    underage_payload = json.dumps({**VALID_INPUTS, "age": 17})
    assert run("predict", payload=underage_payload, model=model) == {
        "violations": ["age"]
    }


def test_lists_queries_and_writes_query_results(spark, run, awkward_data, tmp_path):
    descriptions = run("list-queries")
    assert list(descriptions) == list(QUERIES) and all(descriptions.values())
    location = run("query", name="gains_table", data=awkward_data, output=tmp_path)[
        "location"
    ]
    assert_same_rows(
        spark.read.parquet(location),
        compute_expected_table("gains_table", awkward_data),
    )
    with pytest.raises(SystemExit):
        run("query", name="no_such_query", data=awkward_data)


def test_predict_with_log_option_logs_each_valid_prediction(
    spark, run, awkward_data, tmp_path
):
    options = {"model": table_location(awkward_data, "model_terms"), "log": tmp_path}
    responses = [
        run("predict", payload=json.dumps(VALID_INPUTS), **options) for _ in range(2)
    ]
    run("predict", payload="{}", **options)
    log_df = PredictionLog(spark, str(tmp_path)).read().orderBy("prediction_id")
    assert [row.asDict() for row in log_df.select(*responses[0]).collect()] == responses
    assert [response["prediction_id"] for response in responses] == [1, 2]


def test_holdout_split_is_deterministic_across_multipart_runs(spark, run, tmp_path):
    splits = []
    for output_dir in (tmp_path / "first", tmp_path / "second"):
        source = run("generate", rows=200, part_rows=70, output=output_dir)["location"]
        assert len(list(output_dir.rglob("part-*"))) == 3
        splits.append(
            split_labelled(parse_applicant_records(read_applicant_lines(spark, source)))
        )
    assert_same_rows(*splits)


def test_no_cache_flag_disables_caching(spark, awkward_data, tmp_path, monkeypatch):
    monkeypatch.delattr(type(spark.range(0)), "persist")
    monkeypatch.delattr("pyspark.sql.DataFrame.persist")
    source = table_location(awkward_data, "applicant_lines")
    main(["segments", f"--source={source}", f"--output={tmp_path}", "--no-cache"])
    enriched_df = spark.read.parquet(f"{tmp_path}/enriched_customers")
    assert_same_rows(
        enriched_df, compute_expected_table("peer_segment_run", awkward_data)
    )
