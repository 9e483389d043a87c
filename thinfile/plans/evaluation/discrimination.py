"""Discrimination metrics, cutoff analysis and gains tables for logged probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.functions.metrics import ratio_or_zero
from thinfile.operators.ordering import with_row_numbers, with_running_totals
from thinfile.plans.evaluation.loans import count_outcomes_by_probability, read_loans
from thinfile.schema import LABEL

_HIGHEST_CUTOFF = 100


def compute_ranking_metrics(loans: DataFrame) -> DataFrame:
    """Compute the exact AUC, Gini coefficient and Kolmogorov-Smirnov statistic per model version.

    Pairs of repaid and defaulted loans are counted from running totals, avoiding a cross join.
    """
    defaulted = F.col("loans") - F.col("repaid")
    counts = count_outcomes_by_probability(loans).withColumn("defaulted", defaulted)
    running_totals = with_running_totals(
        counts, ["repaid", "defaulted"], by=["model_version"], order=["probability"]
    )
    concordance = F.try_divide(
        F.col("defaulted_so_far") - F.col("defaulted") / 2, "defaulted_total"
    )
    auc = F.try_divide(F.sum(F.col("repaid") * concordance), F.sum("repaid"))
    repaid_cdf = F.try_divide("repaid_so_far", "repaid_total")
    defaulted_cdf = F.try_divide("defaulted_so_far", "defaulted_total")
    return running_totals.groupBy("model_version").agg(
        F.sum("repaid").alias("repaid"),
        F.sum("defaulted").alias("defaulted"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        F.max(F.abs(repaid_cdf - defaulted_cdf)).alias("ks"),
    )


def sweep_cutoffs(loans: DataFrame) -> DataFrame:
    """Compute approvals, default rate and F1 when approving at or above each integer score cutoff.

    `is_best` marks each version's highest F1, breaking ties by the lowest cutoff.
    """
    # Multiplying by 100 can introduce floating-point error, so round and then compare directly.
    probability = F.col("probability")
    nearest_cutoff = F.rint(probability * 100).cast("int")
    max_passed_cutoff = F.when(
        probability >= nearest_cutoff / 100, nearest_cutoff
    ).otherwise(nearest_cutoff - 1)
    counts = loans.groupBy("model_version", max_passed_cutoff.alias("last_passed")).agg(
        F.count("*").alias("loans"), F.sum(LABEL).alias("repaid")
    )

    is_approved = (F.col("last_passed") >= F.col("cutoff")).cast("int")
    approved = F.sum(F.col("loans") * is_approved)
    approved_repaid = F.sum(F.col("repaid") * is_approved)
    cutoff_metrics = (
        counts.withColumn(
            "cutoff", F.explode(F.sequence(F.lit(0), F.lit(_HIGHEST_CUTOFF)))
        )
        .groupBy("model_version", "cutoff")
        .agg(
            approved.alias("approved"),
            (approved / F.sum("loans")).alias("approval_rate"),
            F.try_divide(approved - approved_repaid, approved).alias("default_rate"),
            ratio_or_zero(2 * approved_repaid, approved + F.sum("repaid")).alias("f1"),
        )
    )
    f1_window = Window.partitionBy("model_version").orderBy(F.desc("f1"), "cutoff")
    return cutoff_metrics.withColumn("is_best", F.row_number().over(f1_window) == 1)


def tabulate_gains(loans: DataFrame) -> DataFrame:
    """Compute defaults, cumulative gains and lift per decile, lowest probabilities first."""
    projected = loans.select("prediction_id", "probability", LABEL)
    ranked = with_row_numbers(projected, by=[], order=["probability", "prediction_id"])
    decile = (F.expr("10 * (rank - 1) DIV group_rows") + 1).cast("int")
    deciles = ranked.groupBy(decile.alias("decile"), "group_rows").agg(
        F.count("*").alias("loans"),
        F.count_if(F.col(LABEL) == 0).alias("defaults"),
        F.min("probability").alias("min_probability"),
        F.max("probability").alias("max_probability"),
    )
    all_deciles_window = Window.partitionBy("group_rows")
    total_defaults = F.sum("defaults").over(all_deciles_window)
    cumulative_defaults = F.sum("defaults").over(all_deciles_window.orderBy("decile"))
    default_rate = F.col("defaults") / F.col("loans")
    return deciles.withColumns(
        {
            "captured_share": F.try_divide(cumulative_defaults, total_defaults),
            "lift": F.try_divide(default_rate, total_defaults / F.col("group_rows")),
        }
    ).drop("group_rows")


def ranking_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each model version ranked repaid loans above defaulted loans."""
    return compute_ranking_metrics(read_loans(spark, data_dir))


def cutoff_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approvals, default rate and F1 at every score cutoff."""
    return sweep_cutoffs(read_loans(spark, data_dir))


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of defaults captured at each probability decile."""
    return tabulate_gains(read_loans(spark, data_dir))
