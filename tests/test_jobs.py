"""Test batch job output, idempotency and failure recovery."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import VALID_INPUTS, csv_line, request, settings, table
from tests.comparing import assert_same_rows, compute_expected_table
from thinfile import schema
from thinfile.functions.risk import RESULT_COLUMNS
from thinfile.operators.parsing import parse_requests
from thinfile.plans.evaluation.saved_models import evaluate_models
from thinfile.plans.intake.erasure import RECEIPT_COLUMNS, erase_deleted_applicants
from thinfile.plans.intake.feature_table import build_feature_table, read_feature_table
from thinfile.plans.intake.history import merge_history_updates
from thinfile.plans.intake.ingest import LINE_KEY, ingest_lines
from thinfile.plans.intake.updates import merge_updates
from thinfile.plans.peers.extra_columns import enrich_files_with_headers
from thinfile.plans.peers.segment_run import run_peer_segments
from thinfile.plans.portfolio.dashboard import refresh_dashboard
from thinfile.plans.scoring.applicants import score_or_reject
from thinfile.plans.scoring.backfill import Backfill
from thinfile.plans.scoring.downloads import export_scored_files
from thinfile.plans.scoring.prediction_log import PredictionLog, extend_log
from thinfile.plans.scoring.rescoring import ScoreTable, rescore_updates
from thinfile.plans.scoring.uploads import export_manifest, score_uploads
from thinfile.queries import QUERIES
from thinfile.sources import files
from thinfile.sources.append_table import AppendTable
from thinfile.sources.csv_files import read_applicant_lines, read_upload_lines
from thinfile.sources.journal import Journal
from thinfile.sources.tables import read_table, table_location


@pytest.fixture
def awkward(spark, awkward_data):
    return lambda name: read_table(spark, awkward_data, name)


def crash(*_, **__):
    raise RuntimeError("stopped")


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def read_json_lines(directory):
    parts = sorted(directory.glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def test_overlapping_ingest_batches_load_each_line_once(
    awkward, awkward_data, tmp_path
):
    lines_df = awkward("applicant_lines")
    ingest_lines(lines_df.where("line_no < 100"), str(tmp_path))
    loaded_df = ingest_lines(lines_df, str(tmp_path))
    assert_same_rows(loaded_df, compute_expected_table("raw_file_ingest", awkward_data))

    quarantine_table = AppendTable(
        lines_df.sparkSession, f"{tmp_path}/quarantine", LINE_KEY
    )
    quarantine_df = quarantine_table.read().drop("line_digest")
    assert quarantine_df.count() == loaded_df.where("status = 'malformed'").count() > 0
    assert quarantine_df.exceptAll(lines_df).isEmpty()


@pytest.mark.parametrize("file_name", [None, "features.csv"])
def test_rerun_overwrites_both_feature_tables(
    spark, awkward, awkward_data, tmp_path, file_name
):
    output_dirs = str(tmp_path / "out"), str(tmp_path / "warehouse")
    build_feature_table(
        awkward("applicant_lines").limit(9), *output_dirs, file_name=file_name
    )
    result = build_feature_table(
        awkward("applicant_lines"), *output_dirs, file_name=file_name
    )

    expected = compute_expected_table("feature_table_build", awkward_data)
    assert result.rows == expected.num_rows
    for location in (result.location, result.warehouse_location):
        assert_same_rows(read_feature_table(spark, location), expected)
    assert not [*tmp_path.rglob("_staging*"), *tmp_path.rglob("_temporary")]


def test_segment_run_writes_sorted_top_applicants_and_report(
    spark, awkward_data, tmp_path
):
    source = table_location(awkward_data, "applicant_lines")
    report = run_peer_segments(spark, source, str(tmp_path))
    enriched = compute_expected_table("peer_segment_run", awkward_data).to_pandas()
    assert report == json.loads((tmp_path / "run_report.json").read_text())
    assert report["status"] == "completed"
    assert report["raw_rows"] == report["transformed_rows"] == len(enriched)

    order = [schema.LOCATION, "repayment_signal", "applicant_id"]
    top_rows = (
        enriched.sort_values(order, ascending=[True, False, True])
        .groupby(order[0])
        .head(5)
    )
    written = read_json_lines(tmp_path / "top_segments")
    assert [row["applicant_id"] for row in written] == top_rows.applicant_id.tolist()
    assert list(written[0]) == [*enriched.columns, "segment_rank"]
    summary = read_json_lines(tmp_path / "location_summary")
    populations = {row[schema.LOCATION]: row["location_population"] for row in summary}
    assert populations == enriched[schema.LOCATION].value_counts().to_dict()


def test_failed_segment_run_reports_error(spark, tmp_path):
    with pytest.raises(Exception, match="nowhere"):
        run_peer_segments(spark, f"{tmp_path}/nowhere", str(tmp_path))
    report = json.loads((tmp_path / "run_report.json").read_text())
    assert report["status"] == "failed" and "nowhere" in report["error"]


def test_uploads_are_exported_in_parts_with_headers_and_logged_once(
    spark, scorecard, tmp_path
):
    header = ["remarks, free", *reversed(schema.INPUTS)]
    lines = [csv_line(header), "broken"]
    lines += [
        csv_line([f'note "{n}"', *reversed(VALID_INPUTS.values())]) for n in range(5)
    ]
    rows = [
        {"upload_id": 9, "line_no": n, "csv_line": t}
        for n, t in enumerate(lines, start=1)
    ]
    lines_df = table(spark, "upload_lines", rows * 2)
    log = PredictionLog(spark, f"{tmp_path}/log")
    for _ in range(2):
        scored_df = score_uploads(lines_df, scorecard, str(tmp_path), log, part_lines=5)

    (manifest_entry,) = export_manifest(spark, str(tmp_path)).read().collect()
    assert (manifest_entry.upload_id, manifest_entry.scored_lines) == (9, 5)
    parts = sorted(Path(manifest_entry.location).glob("part=*/part-*"))
    exported = [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(parts) == 2
    assert all(list(row) == [*header, *RESULT_COLUMNS] for row in exported)
    assert [row["remarks, free"] for row in exported] == [
        f'note "{n}"' for n in range(5)
    ]
    assert {float(row["risk_score"]) for row in exported} == {
        scored_df.first().risk_score
    }
    assert sorted(row.source_line for row in log.read().collect()) == [3, 4, 5, 6, 7]


def test_each_exported_part_has_one_header_despite_malformed_uploads(
    spark, scorecard, tmp_path
):
    header = csv_line(schema.INPUTS)
    valid = csv_line(VALID_INPUTS.values())
    # The malformed line and the differently quoted duplicate header are synthetic test cases.
    rows = [
        (1, 9, valid),
        (1, 1, header),
        (1, 2, None),
        (1, 3, ""),
        (1, 5, valid),
        (1, None, valid),
    ]
    rows += [
        (2, 1, header),
        (2, 2, '"broken'),
        (3, 2, valid),
        (None, 1, header),
        (None, 2, valid),
    ]
    rows += [(4, 1, header), (4, 1, header.replace("age", '"age"')), (4, 2, valid)]
    records = [dict(zip(("upload_id", "line_no", "csv_line"), row)) for row in rows]
    log = PredictionLog(spark, f"{tmp_path}/log")
    for batch in ([], records * 2):
        score_uploads(
            table(spark, "upload_lines", batch), scorecard, str(tmp_path), log, 5
        )

    manifest = export_manifest(spark, str(tmp_path)).read()
    assert dict(manifest.select("upload_id", "scored_lines").collect()) == {1: 2, 4: 2}
    parts = sorted(tmp_path.glob("scored_uploads/*/*/*/part-*"))
    partition_dirs = ["/".join(part.parts[-3:-1]) for part in parts]
    assert partition_dirs == ["upload_id=1/part=1", "upload_id=4/part=0"]
    for part in parts:
        assert [
            row["age"] for row in csv.DictReader(part.read_text().splitlines())
        ] == ["30", "30"]


def test_log_is_append_only_and_recovers_from_failure(
    awkward, scorecard, tmp_path, monkeypatch
):
    history = awkward("prediction_history")
    requests = awkward("score_requests")
    initial_df = extend_log(
        history, requests.where("request_id > 200"), scorecard, str(tmp_path)
    )
    initial_ids = {
        (row.origin, row.source_id): row.prediction_id for row in initial_df.collect()
    }
    files_before = list_parquet_files(tmp_path)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(AppendTable, "append", crash)
        extend_log(history, requests, scorecard, str(tmp_path))
    extend_log(history, requests, scorecard, str(tmp_path))
    files_after_retry = list_parquet_files(tmp_path)
    rows = extend_log(history, requests, scorecard, str(tmp_path)).collect()
    assert list_parquet_files(tmp_path) == files_after_retry

    ids = {(row.origin, row.source_id): row.prediction_id for row in rows}
    valid_df = (
        parse_requests(requests).where("is_valid").select("request_id").distinct()
    )
    assert len(rows) == len(set(ids.values())) == history.count() + valid_df.count()
    assert initial_ids.items() < ids.items() and files_before < list_parquet_files(
        tmp_path
    )
    assert min(ids[key] for key in ids.keys() - initial_ids.keys()) > max(
        initial_ids.values()
    )


def test_history_import_fails_when_ids_are_already_assigned(
    spark, awkward, scorecard, tmp_path
):
    log = PredictionLog(spark, str(tmp_path))
    log.add_requests(
        parse_requests(table(spark, "score_requests", [request(1)])), scorecard
    )
    with pytest.raises(ValueError, match="given out ids"):
        log.start_from(awkward("prediction_history"))


def test_failed_history_import_keeps_ids_reserved(
    spark, awkward, scorecard, tmp_path, monkeypatch
):
    log = PredictionLog(spark, str(tmp_path))
    history = awkward("prediction_history")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(AppendTable, "append", crash)
        log.start_from(history)
    log.add_requests(
        parse_requests(table(spark, "score_requests", [request(1)])), scorecard
    )
    log.start_from(history)
    assert log.read().select("prediction_id").distinct().count() == history.count() + 1


@pytest.mark.parametrize(
    "name",
    [
        "band_transitions",
        "incremental_rescore",
        "segment_rank_all",
        "upload_batch_scoring",
    ],
)
def test_query_result_is_correct_after_cache_eviction(spark, awkward_data, name):
    result = QUERIES[name](spark, awkward_data)
    spark.catalog.clearCache()
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert_same_rows(result, compute_expected_table(name, awkward_data))


def test_updates_can_be_applied_in_any_order(
    spark, awkward, awkward_data, scorecard, tmp_path
):
    applicants = awkward("applicants")
    updates = awkward("applicant_updates")
    is_recent = F.month("updated_at") > 6
    for batch in (updates.where(is_recent), updates.where(~is_recent), updates):
        merged = merge_updates(applicants, batch, f"{tmp_path}/applicants")
        changes = rescore_updates(applicants, batch, scorecard, f"{tmp_path}/scores")

    assert_same_rows(merged, compute_expected_table("applicant_upsert", awkward_data))
    assert {row.change_kind for row in changes.collect()} == {"unchanged"}
    expected = (
        score_or_reject(merged, scorecard).select("applicant_id", "risk_score").dropna()
    )
    assert_same_rows(
        ScoreTable(spark, f"{tmp_path}/scores", scorecard).current(), expected
    )


def test_backfill_resumes_and_reprocesses_single_month(
    awkward, awkward_data, scorecard, tmp_path
):
    history = awkward("prediction_history")
    after_cutoff = F.col("created_at") > F.lit("2025-12-15").cast("timestamp")
    failing = F.when(after_cutoff, F.raise_error("stopped")).otherwise(
        F.col("logged_probability")
    )
    with pytest.raises(Exception, match="stopped"):
        Backfill(
            history.withColumn("logged_probability", failing), scorecard, str(tmp_path)
        ).run()

    backfill = Backfill(history, scorecard, str(tmp_path))
    finished_months = backfill.finished_months()
    files_before = list_parquet_files(tmp_path)
    assert {month.month for month in finished_months if month.year == 2025} == {
        1,
        *range(3, 12),
    }
    assert min(backfill.run()) == date(2025, 12, 1)
    assert files_before < list_parquet_files(tmp_path)
    assert backfill.run() == []

    files_before = list_parquet_files(tmp_path)
    backfill.redo(date(2025, 3, 9))
    changed_files = files_before ^ list_parquet_files(tmp_path)
    assert {path.parent.name for path in changed_files} == {"log_month=2025-03-01"}
    assert_same_rows(
        backfill.read(),
        compute_expected_table("history_rescore_backfill", awkward_data),
    )


def test_dashboard_includes_model_report_when_available(
    spark, awkward, awkward_data, scorecard, tmp_path
):
    def refresh():
        output_dir = str(tmp_path)
        buckets = refresh_dashboard(
            awkward("applicants"), output_dir, model_folder=output_dir
        )
        assert buckets.collect() == sorted(buckets.collect())
        return json.loads((tmp_path / "dashboard.json").read_text())

    assert refresh()["model_report"] is None
    evaluate_models(awkward("applicants"), {"scorecard": scorecard}, str(tmp_path))
    dashboard = refresh()
    assert dashboard["model_report"]["best_model"] == "scorecard"
    means_df = spark.read.parquet(dashboard["tables"]["location_means"])
    assert_same_rows(means_df, compute_expected_table("risk_by_location", awkward_data))


def test_reingesting_file_appends_only_new_lines(spark, tmp_path):
    source = tmp_path / "a.csv"
    for ages in ([20, 21], [30, 31, 32], [30, 31, 32, 33], [30, 31, 32, 33]):
        lines = [csv_line([*{**VALID_INPUTS, "age": age}.values(), 1]) for age in ages]
        source.write_text("\n".join([schema.HEADER_TEXT, *lines]))
        loaded = ingest_lines(
            read_applicant_lines(spark, str(source)), f"{tmp_path}/out"
        ).collect()
    assert sorted(row.age for row in loaded) == [20, 21, 30, 31, 32, 33]
    assert len({row.applicant_id for row in loaded}) == 6


def test_score_changes_are_preserved_after_failure_and_rerun(
    spark, awkward, awkward_data, scorecard, tmp_path, monkeypatch
):
    score_table = ScoreTable(spark, str(tmp_path), scorecard)
    score_table.start(awkward("applicants"))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Journal, "advance", crash)
        score_table.apply(awkward("applicant_updates"))
    for _ in range(2):
        score_table.apply(awkward("applicant_updates"))
    changes_df = spark.read.parquet(score_table.changes_location(2))
    assert_same_rows(
        changes_df, compute_expected_table("incremental_rescore", awkward_data)
    )


def test_history_merge_handles_late_updates_and_recovers_from_failure(
    awkward, awkward_data, tmp_path, monkeypatch
):
    applicants = awkward("applicants")
    updates = awkward("applicant_updates")
    merge_history_updates(applicants, updates.where("update_id % 2 = 0"), str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(Journal, "advance", crash)
        merge_history_updates(applicants, updates, str(tmp_path))
    overlapping_updates = updates.where("update_id % 2 = 1 OR update_id < 50")
    history = merge_history_updates(applicants, overlapping_updates, str(tmp_path))
    assert_same_rows(
        history, compute_expected_table("applicant_version_history", awkward_data)
    )


def test_erasure_removes_only_rows_reported_in_receipt(
    spark, awkward, awkward_data, tmp_path
):
    for _ in range(2):
        receipt = erase_deleted_applicants(
            spark, awkward_data, str(tmp_path)
        ).toPandas()
    for table_name, count_column in RECEIPT_COLUMNS.items():
        remaining = read_table(spark, str(tmp_path), table_name)
        removed = awkward(table_name).exceptAll(remaining).toPandas()
        assert len(removed) == receipt[count_column].sum() > 0
        assert len(removed) + remaining.count() == awkward(table_name).count()
        if "applicant_id" in removed:
            assert removed.applicant_id.isin(receipt.applicant_id).all()
    with pytest.raises(ValueError, match="folder of their own"):
        erase_deleted_applicants(spark, awkward_data, f"file://{awkward_data}/")


@pytest.mark.parametrize("cache", [True, False])
def test_extra_columns_are_preserved_in_both_output_tables(spark, tmp_path, cache):
    (tmp_path / "drop.csv").write_text(
        'customer no,age,age,"a,b"\n007,30,x,\n008,,y,"1,2"\n'
    )
    report = enrich_files_with_headers(
        spark, f"{tmp_path}/drop.csv", str(tmp_path), cache=cache
    )
    assert report["raw_rows"] == report["transformed_rows"] == 2

    expected = [
        ["customer no=007", "age=x", "a,b="],
        ["customer no=008", "age=y", "a,b=1,2"],
    ]
    enriched = spark.read.parquet(report["outputs"]["enriched_customers"]).collect()
    assert sorted(row.extra_cells for row in enriched) == expected
    assert {(row.age, row.income, row.location_population) for row in enriched} == {
        (30, None, 2)
    }
    parts = (
        part.read_text().splitlines()
        for part in tmp_path.glob("applicant_features/part-*")
    )
    written = [
        json.loads(row["extra_cells"]) for part in parts for row in csv.DictReader(part)
    ]
    assert sorted(written) == expected


def test_reuploading_exported_file_produces_identical_output(
    spark, scorecard, tmp_path
):
    record = {"risk_score": "stale", 'a "note"': " 007, é ", **VALID_INPUTS}
    source = tmp_path / "upload.csv"
    log = PredictionLog(spark, f"{tmp_path}/log")
    source.write_text(
        "\n".join([csv_line(record), *[csv_line(record.values()), "broken"] * 2])
    )
    outputs = []
    for output_dir in (tmp_path / "first one", tmp_path / "second"):
        for _ in range(2):
            export_scored_files(
                read_upload_lines(spark, str(source)), scorecard, str(output_dir), log
            )
        (source,) = (path for path in output_dir.rglob("*") if path.is_file())
        outputs.append(source.read_text())

    assert source.name == "scored_customers.csv" and outputs[0] == outputs[1]
    first, second = csv.DictReader(outputs[0].splitlines())
    assert first == second and list(first) == [
        *record,
        "probability_of_repayment",
        "risk_category",
    ]
    assert first['a "note"'] == " 007, é "
    assert [row.risk_score for row in log.read().collect()] == [
        float(first["risk_score"])
    ] * 4


def test_upload_is_staged_in_multiple_parts_and_exported_in_order(
    spark, scorecard, rough_cluster, tmp_path, monkeypatch
):
    source = tmp_path / "upload.csv"
    log = PredictionLog(spark, f"{tmp_path}/log")
    lines = [csv_line([n, *VALID_INPUTS.values()]) for n in range(200)]
    source.write_text("\n".join([csv_line(["n", *VALID_INPUTS]), *lines]))
    output_dir = tmp_path / "files"
    part_sizes = []
    original_discard = files.discard

    def record_sizes_and_discard(spark, staging_dir):
        part_sizes.extend(
            part.read_text().count("\n") for part in output_dir.glob("_staging*/*")
        )
        original_discard(spark, staging_dir)

    monkeypatch.setattr(files, "discard", record_sizes_and_discard)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        export_scored_files(
            read_upload_lines(spark, str(source)), scorecard, str(output_dir), log
        )

    (exported_file,) = (path for path in output_dir.rglob("*") if path.is_file())
    rows = csv.DictReader(exported_file.read_text().splitlines())
    assert [int(row["n"]) for row in rows] == list(range(200))
    assert len(part_sizes) == 5 and sum(part_sizes) == 200 and max(part_sizes) < 100
