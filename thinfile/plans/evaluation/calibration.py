"""Calibration analysis and isotonic recalibration of logged probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.operators.isotonic import with_isotonic_rate
from thinfile.plans.evaluation.loans import count_outcomes_by_probability, read_loans
from thinfile.schema import LABEL


def tabulate_calibration(loans: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare mean probability with repayment rate in equal-width bins, per model version.

    `calibration_error` is the version's expected calibration error (ECE), weighted by loan count.
    """
    bin_index = F.least(
        F.floor(F.col("probability") * num_bins).cast("int"), F.lit(num_bins - 1)
    )
    binned = loans.groupBy("model_version", bin_index.alias("bin")).agg(
        F.count("*").alias("loans"),
        F.avg("probability").alias("avg_probability"),
        F.avg(LABEL).alias("repaid_rate"),
    )
    version_window = Window.partitionBy("model_version")
    abs_error = F.abs(F.col("avg_probability") - F.col("repaid_rate"))
    ece = F.sum(abs_error * F.col("loans")).over(version_window) / F.sum("loans").over(
        version_window
    )
    return binned.withColumn("calibration_error", ece)


def recalibrate(loans: DataFrame) -> DataFrame:
    """Fit an isotonic regression of repayment rate on logged probability, per model version."""
    fitted = with_isotonic_rate(
        count_outcomes_by_probability(loans),
        by="model_version",
        order="probability",
        successes="repaid",
        trials="loans",
    )
    return fitted.withColumnsRenamed(
        {"probability": "logged_probability", "isotonic_rate": "calibrated_probability"}
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed repayment rates in ten probability bins per model version."""
    return tabulate_calibration(read_loans(spark, data_dir))


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mapping from logged to calibrated probabilities for each model version."""
    return recalibrate(read_loans(spark, data_dir))
