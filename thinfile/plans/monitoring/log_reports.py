"""Build volume and score reports from the prediction log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.metrics import share_within
from thinfile.functions.risk import risk_band_counts, risk_category, risk_score
from thinfile.functions.times import (
    MICROS_PER_DAY,
    trailing_days_window,
    micros_between,
    utc_day,
    utc_month,
)
from thinfile.operators.ordering import with_previous
from thinfile.operators.sketches import QUANTILE_ACCURACY
from thinfile.schema import LOCATION
from thinfile.sources.tables import read_table

PERCENT_POINTS = (5, 25, 50, 75, 95)


def build_daily_report(history: DataFrame) -> DataFrame:
    """Report volume, distinct applicants, risk mix and 1- and 7-day mean scores per UTC day."""
    score = F.col("score")
    daily_stats = (
        history.withColumn("score", risk_score(F.col("logged_probability")))
        .groupBy(utc_day("created_at").alias("log_day"))
        .agg(
            F.count("*").alias("predictions"),
            F.count_distinct("applicant_id").alias("applicants"),
            *risk_band_counts(score),
            F.count_if(score.isNull()).alias("unscored"),
            F.sum(score).alias("score_sum"),
        )
    )
    scored_count = F.col("predictions") - F.col("unscored")
    window_7d = trailing_days_window("log_day", 7)
    return daily_stats.withColumns(
        {
            "avg_score": F.try_divide("score_sum", scored_count),
            "avg_score_7d": F.try_divide(
                F.sum("score_sum").over(window_7d), F.sum(scored_count).over(window_7d)
            ),
        }
    ).drop("score_sum")


def count_band_transitions(history: DataFrame) -> DataFrame:
    """Count risk band transitions between each applicant's consecutive scored predictions."""
    band = risk_category(risk_score(F.col("logged_probability")))
    ratings = history.filter(
        F.col("applicant_id").isNotNull() & band.isNotNull()
    ).select(
        "applicant_id",
        "prediction_id",
        F.struct("created_at", band.alias("band")).alias("rating"),
    )
    lagged = with_previous(
        ratings,
        "rating",
        by=["applicant_id"],
        order=["rating.created_at", "prediction_id"],
    )
    gap_days = (
        micros_between("previous.created_at", "rating.created_at") / MICROS_PER_DAY
    )
    transitions = lagged.filter(F.col("previous").isNotNull()).select(
        F.col("previous.band").alias("from_category"),
        F.col("rating.band").alias("to_category"),
        gap_days.alias("gap_days"),
    )
    return transitions.groupBy("from_category", "to_category").agg(
        F.count("*").alias("transitions"),
        share_within("from_category").alias("share"),
        F.avg("gap_days").alias("avg_gap_days"),
    )


def estimate_probability_percentiles(
    history: DataFrame, percentiles: Sequence[int] = PERCENT_POINTS
) -> DataFrame:
    """Estimate percentiles of the logged probabilities for each month and location."""
    fractions = [percentile / 100 for percentile in percentiles]
    summary = (
        history.filter(F.col("logged_probability").between(0, 1))
        .fillna({LOCATION: "unknown"})
        .groupBy(utc_month("created_at").alias("log_month"), LOCATION)
        .agg(
            F.count("*").alias("predictions"),
            F.percentile_approx(
                "logged_probability", fractions, QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    exploded = summary.select(
        "*", F.explode(percentile_map).alias("percent_point", "quantile_value")
    )
    return exploded.select(
        "log_month", LOCATION, "percent_point", "predictions", "quantile_value"
    )


def daily_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the scoring service's daily volume, risk mix and score trend."""
    return build_daily_report(read_table(spark, data_dir, "prediction_history"))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how returning applicants move between risk bands."""
    return count_band_transitions(read_table(spark, data_dir, "prediction_history"))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of logged probabilities for each month and location."""
    return estimate_probability_percentiles(
        read_table(spark, data_dir, "prediction_history")
    )
