"""Per-applicant aggregations over the request stream.

A shared applicant id can cause heavy key skew. Both jobs pre-aggregate an applicant's requests
before any shuffle, so no task or state entry ever holds one applicant's full history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thinfile.functions.risk import risk_category, risk_level
from thinfile.functions.times import MICROS_PER_MINUTE, micros_between
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.operators.ordering import top_rows
from thinfile.operators.parsing import parse_requests
from thinfile.sources.tables import stream_table
from thinfile.streaming.requests import event_time, deduplicate_requests
from thinfile.streaming.runner import UpsertingJob
from thinfile.workspace import checkpoint_dataframe, new_run_dir

SESSION_GAP_MINUTES = 30


class LatestScores(UpsertingJob):
    """Tracks each applicant's latest and previous scores, and flags risk band downgrades.

    The table keeps the two latest requests, so a late arrival can still set the previous score.
    """

    key = ("applicant_id",)

    def start(
        self, requests: DataFrame, model: Model, horizon: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. See `deduplicate_requests` for `horizon`."""
        request = F.struct(event_time().alias("event_time"), "request_id", "risk_score")
        valid_df = parse_requests(requests.dropna(subset=["applicant_id"])).filter(
            "is_valid"
        )
        scored_df = with_score_columns(valid_df, model).select(
            "request_id",
            "received_at",
            "applicant_id",
            F.array(request).alias("newest"),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Checkpoint: the batch is read twice, but its stateful operator must run only once.
            df = checkpoint_dataframe(
                batch_df.select("applicant_id", "newest", F.lit(1).alias("requests"))
            )
            self.table.merge(
                _merge_request_summaries(df), _merge_request_summaries, batch_id
            )

        return self._run(deduplicate_requests(scored_df, horizon), process_batch)

    def read(self) -> DataFrame:
        """Return one row per applicant with a valid request."""
        latest = F.get("newest", 0)
        previous_score = F.get("newest", 1)["risk_score"]
        is_downgraded = risk_level(latest["risk_score"]) > risk_level(previous_score)
        return self.table.read().select(
            "applicant_id",
            *(
                latest[name].alias(name)
                for name in ("request_id", "event_time", "risk_score")
            ),
            risk_category(latest["risk_score"]).alias("risk_category"),
            previous_score.alias("previous_score"),
            F.coalesce(is_downgraded, F.lit(False)).alias("downgraded"),
            "requests",
        )


def _merge_request_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries per applicant, keeping the two latest requests and the total count."""
    requests = summaries.select("applicant_id", F.explode("newest").alias("request"))
    top_two_df = top_rows(requests, 2, by=["applicant_id"], order=[F.desc("request")])
    latest_df = top_two_df.groupBy("applicant_id").agg(
        F.sort_array(F.collect_list("request"), asc=False).alias("newest")
    )
    counts_df = summaries.groupBy("applicant_id").agg(
        F.sum("requests").alias("requests")
    )
    return latest_df.join(counts_df, "applicant_id")


class RequestSessions(UpsertingJob):
    """Sessionizes each applicant's requests, tracking the first and best score per session.

    A late request can bridge two sessions, but closed session windows cannot be merged. The table
    therefore aggregates into fixed time slots as long as the session gap. No slot can contain two
    sessions, so each session is a sequence of slots, and an applicant has at most 48 slots per day
    regardless of request volume.
    """

    key = ("slot", "applicant_id")

    def start(
        self, requests: DataFrame, model: Model, horizon: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. See `deduplicate_requests` for `horizon`."""
        score = F.when(F.col("is_valid"), F.col("risk_score")).alias("score")
        parsed_df = parse_requests(requests.dropna(subset=["applicant_id", "sent_at"]))
        scored_df = with_score_columns(parsed_df, model).select(
            "request_id", "received_at", "applicant_id", "sent_at", "is_valid", score
        )
        slot = F.floor(F.unix_seconds("sent_at") / (60 * SESSION_GAP_MINUTES))
        valid_request = F.when(
            F.col("is_valid"), F.struct("sent_at", "request_id", "score")
        )
        request_summaries = deduplicate_requests(scored_df, horizon).select(
            "applicant_id",
            slot.alias("slot"),
            F.col("sent_at").alias("session_start"),
            F.col("sent_at").alias("session_end"),
            F.lit(1).alias("requests"),
            F.col("is_valid").cast("int").alias("valid_requests"),
            valid_request.alias("first_valid"),
            F.col("score").alias("best_score"),
        )
        merge_by_slot = partial(_merge_session_summaries, by=self.key)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.merge(merge_by_slot(batch_df), merge_by_slot, batch_id)

        return self._run(request_summaries, process_batch)

    def read(self) -> DataFrame:
        """Return one row per session with at least two requests, including open sessions."""
        window_spec = Window.partitionBy("applicant_id").orderBy("slot")
        gap_micros = micros_between(
            F.lag("session_end").over(window_spec), "session_start"
        )
        sessionized_df = (
            self.table.read()
            .withColumn(
                "starts_session", gap_micros > SESSION_GAP_MINUTES * MICROS_PER_MINUTE
            )
            .withColumn("session_no", F.count_if("starts_session").over(window_spec))
        )
        sessions = _merge_session_summaries(
            sessionized_df, by=["applicant_id", "session_no"]
        )
        return sessions.filter(F.col("requests") > 1).select(
            "applicant_id",
            "session_start",
            "session_end",
            "requests",
            "valid_requests",
            F.col("first_valid.score").alias("first_score"),
            "best_score",
        )


def _merge_session_summaries(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial session summaries, grouped by the `by` columns."""
    aggs = {
        "session_start": F.min,
        "session_end": F.max,
        "requests": F.sum,
        "valid_requests": F.sum,
        "first_valid": F.min,
        "best_score": F.max,
    }
    return summaries.groupBy(*by).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )


def stream_latest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each applicant's latest score and flag risk band downgrades."""
    job = LatestScores(spark, new_run_dir(spark, "latest-scores"))
    requests = stream_table(spark, data_dir, "score_requests", spread=True)
    job.start(requests, load_saved_scorecard(spark, data_dir)).awaitTermination()
    return job.read()


def stream_request_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions of repeated requests from one applicant, a sign of gaming the form."""
    job = RequestSessions(spark, new_run_dir(spark, "request-sessions"))
    requests = stream_table(spark, data_dir, "score_requests", spread=True)
    job.start(requests, load_saved_scorecard(spark, data_dir)).awaitTermination()
    return job.read()
