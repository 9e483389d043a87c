"""Feature screening for predictive power (information value) and redundancy (correlation)."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.features import derived_features
from thinfile.functions.metrics import smoothed_share
from thinfile.functions.numbers import count_edges_below
from thinfile.functions.validation import is_labelled, is_valid
from thinfile.operators.cleaning import value_or_null
from thinfile.operators.quantiles import DECILES, compute_exact_quantiles
from thinfile.schema import INPUTS, LABEL, NUMERIC_FEATURES, NUMERIC_INPUTS
from thinfile.sources.tables import read_table, create_local_dataframe
from thinfile.workspace import checkpoint_dataframe


def correlate_features(applicants: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric features and the label.

    The covariance matrix is computed in a single scan of the valid, labelled rows, with one matrix
    row per group. The correlation is null if either variable is constant.
    """
    columns = (*NUMERIC_FEATURES, LABEL)
    valid_df = applicants.filter(is_valid() & is_labelled()).withColumns(
        derived_features()
    )
    covariance_matrix = (
        valid_df.select(
            *columns, F.posexplode(F.array(*columns)).alias("position", "value")
        )
        .groupBy("position")
        .agg(
            F.count("*").alias("applicants"),
            F.when(F.min("value") < F.max("value"), F.stddev_pop("value")).alias(
                "deviation"
            ),
            F.array(*(F.covar_pop("value", name) for name in columns)).alias(
                "covariances"
            ),
        )
    )
    moments = sorted(covariance_matrix.collect())

    def get_count_and_correlation(i: int, j: int) -> tuple[int, float | None]:
        if not moments:
            return 0, None
        stddev_product = (moments[i].deviation or 0.0) * (moments[j].deviation or 0.0)
        return moments[i].applicants, (
            moments[i].covariances[j] / stddev_product if stddev_product else None
        )

    return create_local_dataframe(
        applicants.sparkSession,
        (
            (columns[i], columns[j], *get_count_and_correlation(i, j))
            for i, j in combinations(range(len(columns)), 2)
        ),
        "feature_a string, feature_b string, applicants bigint, correlation double",
    )


def compute_weight_of_evidence(applicants: DataFrame) -> DataFrame:
    """Compute the weight of evidence (WoE) per bin and the information value per input.

    Numeric inputs are binned by decile, with ties sharing a bin, and categorical inputs by exact
    value. Missing values go in the `unknown` bin.
    """
    labelled = applicants.filter(is_labelled())
    deciles = compute_exact_quantiles(labelled, NUMERIC_INPUTS, DECILES)

    def assign_bin(name: str) -> Column:
        value = value_or_null(name)
        binned = (
            count_edges_below(value, deciles[name]).cast("string")
            if name in deciles
            else value
        )
        return F.coalesce(binned, F.lit("unknown")).alias(name)

    bin_counts = checkpoint_dataframe(
        labelled.select(LABEL, *map(assign_bin, INPUTS))
        .unpivot(LABEL, list(INPUTS), "input_name", "bin")
        .groupBy("input_name", "bin")
        .agg(F.sum(LABEL).alias("repaid"), F.sum(1 - F.col(LABEL)).alias("defaulted"))
    )
    # Free text has unbounded cardinality, so join the eleven totals back instead of using a window.
    totals = bin_counts.groupBy("input_name").agg(
        F.count("*").alias("bins"),
        F.sum("repaid").alias("all_repaid"),
        F.sum("defaulted").alias("all_defaulted"),
    )
    repaid_share = smoothed_share(F.col("repaid"), F.col("all_repaid"), F.col("bins"))
    defaulted_share = smoothed_share(
        F.col("defaulted"), F.col("all_defaulted"), F.col("bins")
    )
    woe_df = bin_counts.join(F.broadcast(totals), "input_name").withColumn(
        "weight_of_evidence", F.log(repaid_share / defaulted_share)
    )
    information_values = woe_df.groupBy("input_name").agg(
        F.sum((repaid_share - defaulted_share) * F.col("weight_of_evidence")).alias(
            "information_value"
        )
    )
    return woe_df.join(F.broadcast(information_values), "input_name").select(
        *bin_counts.columns, "weight_of_evidence", "information_value"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the numeric features correlate with each other and with repayment."""
    return correlate_features(read_table(spark, data_dir, "applicants"))


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each input separates repaid from defaulted loans."""
    return compute_weight_of_evidence(read_table(spark, data_dir, "applicants"))
