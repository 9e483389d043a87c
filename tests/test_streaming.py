"""Test that streaming jobs match batch results despite out-of-order data, restarts and crashes."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    BASE_TIMESTAMP,
    applicant,
    make_arrow_table,
    request,
    settings,
    table,
)
from tests.comparing import assert_same_rows, compute_expected_table
from thinfile.plans.scoring.prediction_log import PredictionLog
from thinfile.sources.append_table import AppendTable
from thinfile.sources.keyed_table import KeyedTable
from thinfile.sources.tables import read_table, stream_parquet, table_location
from thinfile.streaming.applicants import LatestScores, RequestSessions
from thinfile.streaming.monitors import HourlyRiskMix, RejectionMonitor
from thinfile.streaming.outcomes import OutcomeMatcher
from thinfile.streaming.peers import DailyTopApplicants, LiveBenchmarks, PeerComparison
from thinfile.streaming.scoring import RequestScoring, ShadowScoring

NUM_INPUT_BATCHES = 3

# Query name -> (job class, streaming source tables, static inputs).
JOBS = {
    "stream_hourly_risk_mix": (HourlyRiskMix, ["score_requests"], ["scorecard"]),
    "stream_rejection_monitor": (RejectionMonitor, ["score_requests"], []),
    "stream_latest_score": (LatestScores, ["score_requests"], ["scorecard"]),
    "stream_request_sessions": (RequestSessions, ["score_requests"], ["scorecard"]),
    "stream_peer_comparison": (PeerComparison, ["score_requests"], ["applicants"]),
    "stream_top_segments": (DailyTopApplicants, ["score_requests"], []),
    "stream_peer_stats": (LiveBenchmarks, ["applicant_updates"], ["applicants"]),
    "stream_outcome_join": (
        OutcomeMatcher,
        ["prediction_history", "loan_outcomes"],
        [],
    ),
}


class StreamSourceDir:
    """A directory of Parquet files used as the streaming source for a table."""

    def __init__(self, spark, base_dir, name):
        self.name, self.folder = name, base_dir / name
        self.folder.mkdir()
        self.stream = stream_parquet(spark, str(self.folder), name, batch_bytes=1)

    def deliver(self, rows):
        rows = make_arrow_table(self.name, rows) if isinstance(rows, list) else rows
        pq.write_table(
            rows, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def run_in_pieces(spark, awkward_data, tmp_path, monkeypatch):
    """Feed tables in out-of-order batches, restarting for each and injecting one mid-batch crash."""

    def inject_crash_after(write):
        def write_and_crash(*args):
            write(*args)
            raise RuntimeError("crashed after the first write")

        return write_and_crash

    def run(table_names, start_query):
        sources = [StreamSourceDir(spark, tmp_path, name) for name in table_names]
        for batch_index in range(NUM_INPUT_BATCHES):
            for source in sources:
                rows = pq.read_table(table_location(awkward_data, source.name))
                source.deliver(
                    rows.take(
                        list(range(batch_index, rows.num_rows, NUM_INPUT_BATCHES))
                    )
                )
            streams = [source.stream for source in sources]
            if batch_index == 1:
                expect_crash = pytest.raises(
                    StreamingQueryException, match="crashed after"
                )
                with monkeypatch.context() as patch, expect_crash:
                    patch.setattr(
                        KeyedTable, "upsert", inject_crash_after(KeyedTable.upsert)
                    )
                    patch.setattr(
                        AppendTable, "append", inject_crash_after(AppendTable.append)
                    )
                    start_query(*streams).awaitTermination()
            start_query(*streams).awaitTermination()

    return run


@pytest.mark.parametrize("name", JOBS)
def test_streaming_output_matches_batch(
    spark, awkward_data, scorecard, tmp_path, run_in_pieces, name
):
    job_class, source_tables, static_names = JOBS[name]
    static_inputs = {
        "scorecard": scorecard,
        "applicants": read_table(spark, awkward_data, "applicants"),
    }
    job = job_class(spark, f"{tmp_path}/job")
    run_in_pieces(
        source_tables,
        lambda *streams: job.start(*streams, *map(static_inputs.get, static_names)),
    )
    assert_same_rows(job.read(), compute_expected_table(name, awkward_data))


def test_requests_are_logged_or_rejected(
    spark, awkward_data, scorecard, tmp_path, run_in_pieces
):
    job = RequestScoring(spark, f"{tmp_path}/job")
    log = PredictionLog(spark, f"{tmp_path}/log")
    run_in_pieces(
        ["score_requests"], lambda requests_df: job.start(requests_df, scorecard, log)
    )

    expected = compute_expected_table("request_stream_scoring", awkward_data)
    logged_df = log.read().withColumnRenamed("source_id", "request_id")
    assert_same_rows(logged_df.select(*expected.column_names), expected)
    assert logged_df.select("prediction_id").distinct().count() == expected.num_rows
    validation_df = spark.createDataFrame(
        compute_expected_table("request_validation", awkward_data)
    )
    rejected_df = validation_df.filter("NOT accepted").drop("accepted")
    assert_same_rows(job.read_rejected().select(*rejected_df.columns), rejected_df)


def test_shadow_scores_match_batch(
    spark, awkward_data, scorecard, tmp_path, run_in_pieces
):
    job = ShadowScoring(spark, f"{tmp_path}/job")
    run_in_pieces(
        ["score_requests"], lambda requests_df: job.start(requests_df, scorecard)
    )
    scores_df = job.read().drop("probability")
    expected = compute_expected_table("request_stream_scoring", awkward_data)
    assert_same_rows(scores_df, expected.select(scores_df.columns))


def test_late_request_merges_two_sessions_in_running_stream(spark, scorecard, tmp_path):
    source = StreamSourceDir(spark, tmp_path, "score_requests")
    job = RequestSessions(spark, f"{tmp_path}/job", every="100 milliseconds")
    query = job.start(source.stream, scorecard)
    try:
        source.deliver([request(n, minute) for n, minute in enumerate([0, 1, 61, 62])])
        query.processAllAvailable()
        assert [row.requests for row in job.read().collect()] == [2, 2]
        source.deliver([request(9, minute=31)])
        query.processAllAvailable()
        assert [row.requests for row in job.read().collect()] == [5]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "kind", [HourlyRiskMix, RejectionMonitor, LatestScores, RequestSessions]
)
def test_watermark_evicts_old_request_ids_from_state(spark, scorecard, tmp_path, kind):
    source = StreamSourceDir(spark, tmp_path, "score_requests")
    source.deliver(
        [request(1), request(2), request(2), request(3, minute=30 * 24 * 60)]
    )
    bounded_job = kind(spark, f"{tmp_path}/bounded")
    unbounded_job = kind(spark, f"{tmp_path}/unbounded")
    inputs = [source.stream] if kind is RejectionMonitor else [source.stream, scorecard]
    unbounded_job.start(*inputs).awaitTermination()
    query = bounded_job.start(*inputs, horizon="7 days")
    query.awaitTermination()

    (dedup_state,) = (
        op for op in query.lastProgress.stateOperators if "dedupe" in op.operatorName
    )
    assert dedup_state.numRowsTotal == 1
    assert_same_rows(bounded_job.read(), unbounded_job.read())


def test_corrected_income_outlier_does_not_affect_benchmarks(spark, tmp_path):
    applicants_df = table(
        spark, "applicants", [applicant(1, income=1e300), applicant(2, income=0.1)]
    )
    source = StreamSourceDir(spark, tmp_path, "applicant_updates")
    source.deliver(
        [
            applicant(
                1, income=0.3, update_id=1, updated_at=BASE_TIMESTAMP, is_deleted=False
            )
        ]
    )
    job = LiveBenchmarks(spark, f"{tmp_path}/job")
    job.start(source.stream, applicants_df).awaitTermination()
    assert [row.avg_income for row in job.read().collect()] == pytest.approx([0.2, 0.2])


def test_pending_outcomes_are_evicted_after_prediction_arrives(spark, tmp_path):
    prediction_source, outcome_source = (
        StreamSourceDir(spark, tmp_path, name)
        for name in JOBS["stream_outcome_join"][1]
    )
    job = OutcomeMatcher(spark, f"{tmp_path}/job")
    for n in range(5):
        early_outcome = {
            "outcome_id": n,
            "prediction_id": n + 1,
            "reported_at": BASE_TIMESTAMP,
        }
        outcome_source.deliver([{**early_outcome, "loan_repaid": 1}])
        prediction_source.deliver([{"prediction_id": n, "created_at": BASE_TIMESTAMP}])
        job.start(prediction_source.stream, outcome_source.stream).awaitTermination()
    assert sorted(row.outcome_id for row in job.read().collect()) == [0, 1, 2, 3]
    pending_df = AppendTable(
        spark, f"{tmp_path}/job/waiting_reports", ["prediction_id"]
    ).read()
    assert sorted(row.outcome_id for row in pending_df.collect()) == [3, 4]
