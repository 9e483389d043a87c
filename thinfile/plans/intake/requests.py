"""Validate scoring requests and report rejection causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.functions.validation import violations
from thinfile.operators.parsing import parse_requests
from thinfile.sources.tables import read_table


def normalize_channel() -> Column:
    """Trim and lowercase `channel`, defaulting to `unknown` if it is null or blank."""
    normalized = F.nullif(F.lower(F.trim("channel")), F.lit(""))
    return F.coalesce(normalized, F.lit("unknown")).alias("channel")


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return one row per request with its `accepted` flag and any invalid inputs."""
    results = with_violations(parse_requests(requests)).select(
        "request_id", F.col("is_valid").alias("accepted"), "violations"
    )
    return results.distinct()


def with_violations(parsed_requests: DataFrame) -> DataFrame:
    """Add `violations`: the invalid inputs, or just `payload` if the payload cannot be parsed."""
    invalid_fields = F.when(F.col("is_readable"), violations()).otherwise(
        F.lit(["payload"])
    )
    return parsed_requests.withColumn("violations", invalid_fields)


def count_rejection_causes(requests: DataFrame) -> DataFrame:
    """Count rejected requests by channel and violation, with their share of the channel's total.

    A request with multiple violations is counted once for each.
    """
    validated = with_violations(parse_requests(requests))
    # Append a null cause to every request so the same aggregation yields the channel totals.
    causes = F.array_append("violations", F.lit(None).cast("string"))
    counts = (
        validated.select("request_id", normalize_channel(), "violations")
        .distinct()
        .select("channel", F.explode(causes).alias("cause"))
        .groupBy("channel", "cause")
        .agg(F.count("*").alias("requests"))
    )
    channel_total = F.max("requests").over(Window.partitionBy("channel"))
    return counts.withColumn("share", F.col("requests") / channel_total).dropna(
        subset=["cause"]
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every scoring request and list its invalid inputs."""
    return validate_requests(read_table(spark, data_dir, "score_requests", spread=True))


def rejection_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs fail validation for each channel, so its integration can be fixed."""
    return count_rejection_causes(
        read_table(spark, data_dir, "score_requests", spread=True)
    )
