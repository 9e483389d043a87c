"""Windowed aggregations over the request stream. Late requests update their original windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thinfile.functions.risk import risk_band_counts
from thinfile.functions.times import MICROS_PER_HOUR, micros_between
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.operators.parsing import parse_requests
from thinfile.plans.intake.requests import normalize_channel
from thinfile.schema import LOCATION
from thinfile.sources.tables import stream_table
from thinfile.streaming.requests import event_time, deduplicate_requests
from thinfile.streaming.runner import UpsertingJob
from thinfile.workspace import new_run_dir


class HourlyRiskMix(UpsertingJob):
    """Computes risk band counts and mean score of valid requests by event hour and location."""

    key = ("hour_start", LOCATION)

    def start(
        self, requests: DataFrame, model: Model, horizon: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. See `deduplicate_requests` for `horizon`."""
        scored_df = with_score_columns(
            parse_requests(requests).filter("is_valid"), model
        ).select(
            "request_id",
            "received_at",
            event_time().alias("event_time"),
            LOCATION,
            F.col("risk_score").alias("score"),
        )
        # Sum scores as integer hundredths so the total is exact regardless of arrival order.
        scaled_score_sum = F.sum(F.rint(F.col("score") * 100).cast("bigint"))
        is_late = micros_between("event_time", "received_at") > MICROS_PER_HOUR
        hourly_df = (
            deduplicate_requests(scored_df, horizon)
            .groupBy(
                F.window("event_time", "1 hour")["start"].alias("hour_start"), LOCATION
            )
            .agg(
                *risk_band_counts(F.col("score")),
                (scaled_score_sum / (100 * F.count("*"))).alias("avg_score"),
                F.count_if(is_late).alias("late_requests"),
            )
        )
        return self._run(hourly_df, self.table.upsert)


class RejectionMonitor(UpsertingJob):
    """Computes each channel's rejection rate over a 24-hour window sliding every six hours."""

    key = ("window_start", "channel")

    def start(self, requests: DataFrame, horizon: str | None = None) -> StreamingQuery:
        """Start the streaming query. See `deduplicate_requests` for `horizon`."""
        parsed_df = parse_requests(requests).select(
            "request_id", "received_at", normalize_channel(), "is_valid", "is_readable"
        )
        rejected_count = F.count_if(~F.col("is_valid"))
        agg_df = (
            deduplicate_requests(parsed_df, horizon)
            .groupBy(F.window("received_at", "24 hours", "6 hours"), "channel")
            .agg(
                F.count("*").alias("requests"),
                rejected_count.alias("rejected"),
                F.count_if(~F.col("is_readable")).alias("unreadable"),
                (rejected_count / F.count("*")).alias("rejection_rate"),
            )
        )
        result_df = agg_df.select(
            F.col("window.start").alias("window_start"), *agg_df.columns[1:]
        )
        return self._run(result_df, self.table.upsert)


def stream_hourly_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly risk band counts per location as requests arrive."""
    job = HourlyRiskMix(spark, new_run_dir(spark, "hourly-risk-mix"))
    requests = stream_table(spark, data_dir, "score_requests", spread=True)
    job.start(requests, load_saved_scorecard(spark, data_dir)).awaitTermination()
    return job.read()


def stream_rejection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each channel's rejection rate to detect broken integrations."""
    job = RejectionMonitor(spark, new_run_dir(spark, "rejection-monitor"))
    job.start(
        stream_table(spark, data_dir, "score_requests", spread=True)
    ).awaitTermination()
    return job.read()
