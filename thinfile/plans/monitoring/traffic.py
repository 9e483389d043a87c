"""Estimate distinct and frequent callers of the scoring service using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.times import trailing_days_window, utc_day
from thinfile.operators.sketches import DISTINCT_LOG_REGISTERS, aggregate_sketches
from thinfile.sources.tables import read_table


def estimate_reach(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Count calls per UTC day and estimate daily, 30-day and cumulative distinct applicants.

    The distinct counts shuffle only one HyperLogLog sketch per day and task. Longer windows are
    computed by merging the daily sketches.
    """
    logged = history.select(utc_day("created_at").alias("call_day"), "applicant_id")
    deliveries = requests.select(utc_day("received_at"), "applicant_id", "request_id")
    calls = logged.union(deliveries.distinct().drop("request_id"))
    daily_stats = calls.groupBy("call_day").agg(
        F.count("*").alias("calls"),
        F.hll_sketch_agg("applicant_id", DISTINCT_LOG_REGISTERS).alias("sketch"),
    )

    def estimate_distinct(days: int | None) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(trailing_days_window("call_day", days))
        )

    return daily_stats.select(
        "call_day",
        "calls",
        F.hll_sketch_estimate("sketch").alias("applicants_day"),
        estimate_distinct(30).alias("applicants_30d"),
        estimate_distinct(None).alias("applicants_to_date"),
    )


def find_frequent_requesters(requests: DataFrame, share: float = 0.002) -> DataFrame:
    """Return all applicant ids with at least `share` of deliveries, and none below `share / 2`.

    A single scan builds a frequent-items sketch with a count error below `3.5 / max_tracked` of the
    row count. It is sized to keep the error well within the margin on either side of the threshold.
    """
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(20 / share)
    summary = aggregate_sketches(
        requests.filter(F.col("applicant_id").isNotNull()),
        F.expr(f"approx_top_k(applicant_id, {top_k}, {max_tracked})").alias("top"),
        F.count("*").alias("total_rows"),
    )
    top_items = F.inline("top").alias("applicant_id", "estimated_rows")
    estimates = summary.select(top_items, "total_rows")
    return estimates.filter(
        F.col("estimated_rows") >= F.col("total_rows") * (0.75 * share)
    )


def distinct_applicants_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct applicants using the service, by day."""
    history = read_table(spark, data_dir, "prediction_history")
    return estimate_reach(history, read_table(spark, data_dir, "score_requests"))


def frequent_requesters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with a disproportionate share of requests, such as shared or abused ids."""
    return find_frequent_requesters(read_table(spark, data_dir, "score_requests"))
