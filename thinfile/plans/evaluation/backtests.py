"""Backtests of past predictions: monthly metrics, confidence intervals and vintage analysis."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.functions.draws import DEFAULT_SEED
from thinfile.functions.metrics import (
    CONFUSION_COLUMNS,
    compute_accuracy_and_f1,
    confusion_counts,
)
from thinfile.functions.risk import risk_category, risk_score
from thinfile.functions.times import calendar_months_between, utc_day
from thinfile.plans.evaluation.loans import read_loans
from thinfile.schema import LABEL


def backtest_by_month(loans: DataFrame) -> DataFrame:
    """Compute confusion counts, accuracy, F1 and Brier score per month and model version."""
    probability = F.col("probability")
    outcome = F.col(LABEL)
    counts = loans.groupBy("log_month", "model_version").agg(
        *confusion_counts(probability, outcome),
        F.avg((probability - outcome) ** 2).alias("brier"),
    )
    return counts.withColumns(compute_accuracy_and_f1()).select(
        "log_month", "model_version", *CONFUSION_COLUMNS, "accuracy", "f1", "brier"
    )


def bootstrap_metrics(
    loans: DataFrame,
    confidence: float = 0.95,
    resamples: int = 10_000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute accuracy and F1 per model version, with percentile bootstrap confidence intervals.

    Both metrics depend on a resample only through its four confusion counts, which follow a
    multinomial distribution. The loans are therefore aggregated once and the counts are resampled.
    """
    quantile_levels = [(1 - confidence) / 2, (1 + confidence) / 2]

    @F.pandas_udf("accuracy array<double>, f1 array<double>")
    def compute_intervals(counts: pd.DataFrame) -> pd.DataFrame:
        bounds = []
        for version_counts in counts.to_numpy():
            sample_size = version_counts.sum()
            rng = np.random.default_rng(seed)
            tp, fp, fn, tn = rng.multinomial(
                sample_size, version_counts / sample_size, resamples
            ).T
            metrics = (tp + tn) / sample_size, 2 * tp / np.maximum(2 * tp + fp + fn, 1)
            bounds.append([np.quantile(values, quantile_levels) for values in metrics])
        return pd.DataFrame(bounds, columns=["accuracy", "f1"])

    counts_by_version = loans.groupBy("model_version").agg(
        F.count("*").alias("loans"),
        *confusion_counts(F.col("probability"), F.col(LABEL)),
    )
    metric_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            "loans",
            estimate.alias("estimate"),
            F.col("intervals")[metric][0].alias("lower_bound"),
            F.col("intervals")[metric][1].alias("upper_bound"),
        )
        for metric, estimate in compute_accuracy_and_f1().items()
    )
    with_intervals = counts_by_version.withColumn(
        "intervals", compute_intervals(F.struct(*CONFUSION_COLUMNS))
    )
    return with_intervals.select("model_version", F.inline(F.array(*metric_structs)))


def track_vintages(loans: DataFrame) -> DataFrame:
    """Compute cumulative reported defaults by months elapsed, per monthly cohort and risk band."""
    lag = F.greatest(
        calendar_months_between(F.col("log_month"), utc_day("reported_at")), F.lit(0)
    )
    risk_band = risk_category(risk_score(F.col("probability")))
    counts_by_lag = loans.groupBy(
        "log_month", risk_band.alias("risk_category"), lag.alias("lag")
    ).agg(
        F.count("*").alias("reported"), F.count_if(F.col(LABEL) == 0).alias("defaults")
    )
    # The window is small: each cohort is already aggregated to one row per calendar month.
    max_lag = F.max("lag").over(Window.partitionBy("log_month", "risk_category"))
    cumulative_defaults = F.sum(
        F.when(F.col("lag") <= F.col("months_after"), F.col("defaults")).otherwise(0)
    )
    return (
        counts_by_lag.withColumn("last_lag", max_lag)
        .withColumn("months_after", F.explode(F.sequence(F.lit(0), "last_lag")))
        .groupBy("log_month", "risk_category", "months_after")
        .agg(
            F.sum("reported").alias("loans"),
            cumulative_defaults.alias("defaults_to_date"),
            (cumulative_defaults / F.sum("reported")).alias("default_rate"),
        )
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest logged predictions against reported repayments, by month and model version."""
    return backtest_by_month(read_loans(spark, data_dir))


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for each model version's accuracy and F1."""
    return bootstrap_metrics(read_loans(spark, data_dir))


def default_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cumulative reported defaults for each monthly vintage and risk band."""
    return track_vintages(read_loans(spark, data_dir))
