"""Job entry points for schedulers. Each takes locations and may return a report or a DataFrame."""

from __future__ import annotations

import inspect
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession

from thinfile.functions.draws import DEFAULT_SEED
from thinfile.functions.risk import RESULT_COLUMNS
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import load_model, with_score_columns
from thinfile.operators.parsing import parse_requests
from thinfile.plans.intake import feature_table, updates
from thinfile.plans.intake.erasure import erase_deleted_applicants
from thinfile.plans.intake.history import merge_history_updates
from thinfile.plans.intake.ingest import ingest_lines
from thinfile.plans.intake.requests import with_violations
from thinfile.plans.peers.extra_columns import enrich_files_with_headers
from thinfile.plans.peers.segment_run import run_peer_segments
from thinfile.plans.portfolio.dashboard import refresh_dashboard
from thinfile.plans.scoring import prediction_log, uploads
from thinfile.plans.scoring.applicants import score_or_reject
from thinfile.plans.scoring.backfill import Backfill
from thinfile.plans.scoring.downloads import export_scored_files
from thinfile.plans.scoring.rescoring import ScoreTable
from thinfile.plans.training.retraining import refit_scorecard
from thinfile.plans.training.selection import select_model, train_from_raw
from thinfile.queries import QUERIES
from thinfile.sources.append_table import AppendTable
from thinfile.sources.csv_files import (
    read_applicant_lines,
    read_upload_lines,
    write_csv,
)
from thinfile.sources.synthetic import ROWS_PER_PARTITION, generate_applicants
from thinfile.sources.tables import (
    is_parquet,
    read_parquet,
    read_table,
    create_local_dataframe,
    stream_parquet,
    stream_table,
)
from thinfile.streaming.applicants import LatestScores, RequestSessions
from thinfile.streaming.monitors import HourlyRiskMix, RejectionMonitor
from thinfile.streaming.outcomes import OutcomeMatcher
from thinfile.streaming.peers import DailyTopApplicants, LiveBenchmarks, PeerComparison
from thinfile.streaming.scoring import RequestScoring, ShadowScoring

Report = dict[str, Any]

# Live table name -> (job class, streaming inputs, static inputs), in the order `start` takes them.
_LIVE_TABLES = {
    "hourly-risk-mix": (HourlyRiskMix, ["score_requests"], ["model_terms"]),
    "rejections": (RejectionMonitor, ["score_requests"], []),
    "latest-scores": (LatestScores, ["score_requests"], ["model_terms"]),
    "sessions": (RequestSessions, ["score_requests"], ["model_terms"]),
    "peer-comparison": (PeerComparison, ["score_requests"], ["applicants"]),
    "daily-leaders": (DailyTopApplicants, ["score_requests"], []),
    "benchmarks": (LiveBenchmarks, ["applicant_updates"], ["applicants"]),
    "outcomes": (OutcomeMatcher, ["prediction_history", "loan_outcomes"], []),
}
LiveTableName = Literal[tuple(_LIVE_TABLES)]
QueryName = Literal[tuple(QUERIES)]


def generate(
    spark: SparkSession,
    *,
    output: str,
    rows: int = 5000,
    seed: int = DEFAULT_SEED,
    part_rows: int = ROWS_PER_PARTITION,
    file_name: str | None = None,
) -> Report:
    """Write synthetic labelled applicants as raw CSV, in a single file if a file name is given."""
    applicants = generate_applicants(spark, rows, seed, part_rows).drop("applicant_id")
    name = file_name or "raw_applicants"
    single_file = file_name is not None
    return {
        "location": write_csv(applicants, output, name, single_file=single_file),
        "rows": rows,
    }


def ingest(spark: SparkSession, *, source: str, output: str) -> DataFrame:
    """Incrementally load raw CSV lines and quarantine the malformed ones.

    Files are identified by their path relative to the source, so always pass the same folder.
    """
    return (
        ingest_lines(read_applicant_lines(spark, source), output)
        .groupBy("status")
        .count()
    )


def features(
    spark: SparkSession,
    *,
    source: str,
    output: str,
    warehouse: str,
    file_name: str | None = None,
) -> Report:
    """Build the feature table from raw CSV and publish a warehouse copy."""
    lines = read_applicant_lines(spark, source)
    return asdict(
        feature_table.build_feature_table(lines, output, warehouse, file_name=file_name)
    )


def segments(
    spark: SparkSession, *, source: str, output: str, cache: bool = True
) -> Report:
    """Compare applicants in raw CSV with their peers and find the top applicants per location."""
    return run_peer_segments(spark, source, output, cache=cache)


def enrich(
    spark: SparkSession, *, source: str, output: str, cache: bool = True
) -> Report:
    """Build the feature and enriched tables from CSV files, keeping their extra columns."""
    return enrich_files_with_headers(spark, source, output, cache=cache)


def train(spark: SparkSession, *, source: str, output: str) -> DataFrame:
    """Train three classifiers and save the best.

    The source is a feature table, or a table of applicants whose name ends in `.parquet`.
    """
    return select_model(_read_applicants(spark, source), output).to_frame(spark)


def raw_to_model(spark: SparkSession, *, source: str, output: str) -> DataFrame:
    """Train and save a model from raw CSV, skipping the run if it has already completed."""
    return train_from_raw(read_applicant_lines(spark, source), output)


def demo(
    spark: SparkSession, *, output: str, rows: int = 5000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate applicants, build their feature table, and train and save the best model."""
    raw_report = generate(spark, output=output, rows=rows, seed=seed)
    folders = {"output": f"{output}/processed", "warehouse": f"{output}/warehouse"}
    feature_report = features(spark, source=raw_report["location"], **folders)
    return train(spark, source=feature_report["location"], output=f"{output}/model")


def refit(spark: SparkSession, *, source: str, output: str) -> DataFrame:
    """Fit a scorecard on applicants, given as for `train`, and save it as `model_terms.parquet`."""
    return refit_scorecard(_read_applicants(spark, source), output)


def score(spark: SparkSession, *, source: str, model: str, output: str) -> Report:
    """Score each applicant or list their invalid inputs. Takes the same sources as `train`."""
    scores = score_or_reject(_read_applicants(spark, source), load_model(spark, model))
    return _publish_table(scores, output, "scores")


def predict(
    spark: SparkSession, *, payload: str, model: str, log: str | None = None
) -> Report:
    """Score one JSON payload and optionally log the prediction, or report its invalid inputs."""
    request = with_violations(
        parse_requests(create_local_dataframe(spark, [(payload,)], "payload string"))
    )
    if violations := request.first().violations:
        return {"violations": violations}
    scored_df = with_score_columns(request, load_model(spark, model))
    results = scored_df.select(*RESULT_COLUMNS).first().asDict()
    if log:
        results["prediction_id"] = prediction_log.PredictionLog(spark, log).add_single(
            scored_df
        )
    return results


def score_uploads(
    spark: SparkSession, *, source: str, model: str, output: str, log: str
) -> DataFrame:
    """Score uploaded CSV files, export the results and add them to the prediction log.

    The `upload_files` table in the output folder maps file names to upload ids.
    """
    lines = _ingest_uploads(spark, source, output)
    log_table = prediction_log.PredictionLog(spark, log)
    return uploads.score_uploads(lines, load_model(spark, model), output, log_table)


def download(
    spark: SparkSession, *, source: str, model: str, output: str, log: str
) -> Report:
    """As `score-uploads`, but deliver each upload as one file, `scored_customers.csv`."""
    lines = _ingest_uploads(spark, source, output)
    log_table = prediction_log.PredictionLog(spark, log)
    export_scored_files(
        lines, load_model(spark, model), f"{output}/downloads", log_table
    )
    return {"location": f"{output}/downloads"}


def export_log(spark: SparkSession, *, log: str, output: str) -> Report:
    """Export the prediction log as a plain Parquet table that any tool can read."""
    return _publish_table(
        prediction_log.PredictionLog(spark, log).read(), output, "predictions"
    )


def score_requests(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    output: str,
    log: str,
    every: str | None = None,
) -> None:
    """Validate, score and log incoming requests, once or on a trigger interval."""
    requests = stream_parquet(spark, source, "score_requests")
    job = RequestScoring(spark, output, every)
    log_table = prediction_log.PredictionLog(spark, log)
    job.start(requests, load_model(spark, model), log_table).awaitTermination()


def shadow(
    spark: SparkSession,
    *,
    source: str,
    model: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score incoming requests with a candidate model, without logging them."""
    requests = stream_parquet(spark, source, "score_requests")
    ShadowScoring(spark, output, every).start(
        requests, load_model(spark, model)
    ).awaitTermination()


def extend_log(spark: SparkSession, *, data: str, model: str, log: str) -> DataFrame:
    """Initialize the prediction log from a data folder's history and append its scored requests."""
    load_table = partial(read_table, spark, data)
    sources = load_table("prediction_history"), load_table("score_requests")
    log_df = prediction_log.extend_log(*sources, load_model(spark, model), log)
    return log_df.groupBy("origin").count()


def merge_updates(spark: SparkSession, *, data: str, output: str) -> DataFrame:
    """Merge a data folder's applicant updates into the stored applicant table."""
    load_table = partial(read_table, spark, data)
    return updates.merge_updates(
        load_table("applicants"), load_table("applicant_updates"), output
    )


def history(spark: SparkSession, *, data: str, output: str) -> DataFrame:
    """Merge a data folder's applicant updates into the stored version history."""
    load_table = partial(read_table, spark, data)
    return merge_history_updates(
        load_table("applicants"), load_table("applicant_updates"), output
    )


def erase(spark: SparkSession, *, data: str, output: str) -> DataFrame:
    """Copy a data folder's personal data without deleted applicants, with an erasure receipt."""
    return erase_deleted_applicants(spark, data, output)


def rescore(spark: SparkSession, *, data: str, model: str, output: str) -> Report:
    """Apply a data folder's updates to the stored score table, and list the changes."""
    score_table = ScoreTable(spark, f"{output}/scores", load_model(spark, model))
    score_table.start(read_table(spark, data, "applicants"))
    score_table.apply(read_table(spark, data, "applicant_updates"))
    return {"location": score_table.changes_location(score_table.version)}


def backfill(
    spark: SparkSession, *, data: str, model: str, output: str, redo: str | None = None
) -> Report:
    """Rescore the pending months of the prediction history, or reprocess one month (YYYY-MM)."""
    job = Backfill(
        read_table(spark, data, "prediction_history"), load_model(spark, model), output
    )
    if redo:
        job.redo(date.fromisoformat(f"{redo}-01"))
    return {
        "months_written": [redo] if redo else [f"{month:%Y-%m}" for month in job.run()]
    }


def dashboard(
    spark: SparkSession, *, source: str, output: str, model_folder: str | None = None
) -> DataFrame:
    """Refresh the portfolio dashboard tables. Takes the same sources as `train`."""
    return refresh_dashboard(
        _read_applicants(spark, source), output, model_folder=model_folder
    )


def follow(
    spark: SparkSession,
    *,
    table: LiveTableName,
    data: str,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Update a live table from a data folder's streams, once or on a trigger interval."""
    job_class, streaming_tables, static_tables = _LIVE_TABLES[table]
    inputs = [stream_table(spark, data, name) for name in streaming_tables] + [
        (
            load_saved_scorecard(spark, data)
            if name == "model_terms"
            else read_table(spark, data, name)
        )
        for name in static_tables
    ]
    job = job_class(spark, output, every)
    job.start(*inputs).awaitTermination()
    return job.read()


def query(
    spark: SparkSession, *, name: QueryName, data: str, output: str | None = None
) -> DataFrame | Report:
    """Run a query on a data folder and preview the result, or write it in full as Parquet."""
    result = QUERIES[name](spark, data)
    return _publish_table(result, output, name) if output else result


def list_queries(spark: SparkSession) -> Report:
    """List the available queries with their descriptions."""
    return {name: inspect.getdoc(query_fn) for name, query_fn in QUERIES.items()}


def _read_applicants(spark: SparkSession, location: str) -> DataFrame:
    if is_parquet(location):
        return read_parquet(spark, location, "applicants")
    return feature_table.read_feature_table(spark, location)


def _ingest_uploads(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Read uploads and record each CSV file's upload id in `upload_files`."""
    lines = read_upload_lines(spark, source)
    if not is_parquet(source):
        files_df = lines.filter("line_no = 1").select("upload_id", "file_name")
        AppendTable(spark, f"{folder}/upload_files", ["upload_id"]).append_unseen(
            files_df
        )
    return lines


def _publish_table(df: DataFrame, folder: str, name: str) -> Report:
    df.write.parquet(f"{folder}/{name}", mode="overwrite")
    return {"location": f"{folder}/{name}"}


COMMANDS = (
    generate,
    ingest,
    features,
    segments,
    enrich,
    train,
    raw_to_model,
    demo,
    refit,
    score,
    predict,
    score_uploads,
    download,
    export_log,
    score_requests,
    shadow,
    extend_log,
    merge_updates,
    history,
    erase,
    rescore,
    backfill,
    dashboard,
    follow,
    query,
    list_queries,
)
