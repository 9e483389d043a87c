"""Data quality checks for applicant records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.numbers import sum_columns
from thinfile.functions.validation import is_valid_input
from thinfile.operators.cleaning import value_or_null
from thinfile.operators.lookup import Lookup
from thinfile.operators.sketches import QUANTILE_ACCURACY, aggregate_sketches
from thinfile.schema import INPUTS, LABEL, NUMERIC_INPUTS
from thinfile.sources.tables import read_table, create_local_dataframe


def profile_inputs(applicants: DataFrame) -> DataFrame:
    """Return missing, invalid, valid and distinct counts and numeric statistics for each input."""

    def build_cell(name: str) -> Column:
        value, null = value_or_null(name), F.lit(None)
        number, text = (value, null) if name in NUMERIC_INPUTS else (null, value)
        return F.struct(
            number.cast("double").alias("number"),
            text.cast("string").alias("text"),
            is_valid_input(name).alias("is_valid"),
        )

    unpivoted = applicants.select(
        F.posexplode(F.array(*map(build_cell, INPUTS))).alias("position", "cell")
    )
    cells = unpivoted.select("position", "cell.*")
    is_present = F.col("number").isNotNull() | F.col("text").isNotNull()
    counts = {
        "missing_rows": F.count_if(~is_present),
        "invalid_rows": F.count_if(is_present & ~F.col("is_valid")),
        "valid_rows": F.count_if("is_valid"),
    }
    numeric_stats = {
        "min_value": F.min("number"),
        "max_value": F.max("number"),
        "mean_value": F.avg("number"),
        "stddev_value": F.stddev_pop("number"),
    }
    aggregations = (
        expr.alias(name) for name, expr in {**counts, **numeric_stats}.items()
    )
    summary = cells.groupBy("position").agg(*aggregations)
    # Count distinct values separately to avoid keeping every aggregation buffer for each value.
    distinct_values = cells.filter(is_present).drop("is_valid").distinct()
    distinct_counts = distinct_values.groupBy("position").agg(
        F.count("*").alias("distinct_values")
    )

    spark = applicants.sparkSession
    input_names = create_local_dataframe(
        spark, enumerate(INPUTS), "position int, input_name string"
    )
    profile = input_names.join(summary, "position", "left").join(
        distinct_counts, "position", "left"
    )
    count_columns = [*counts, "distinct_values"]
    return profile.fillna(0, count_columns).select(
        "input_name", *count_columns, *numeric_stats
    )


def estimate_medians(applicants: DataFrame) -> DataFrame:
    """Estimate the median of every numeric input in a single scan."""

    def summarize_input(name: str) -> Column:
        value = value_or_null(name).cast("double")
        return F.struct(
            F.lit(name).alias("input_name"),
            F.count(value).alias("finite_values"),
            F.count_if(value.isNull()).alias("missing_values"),
            F.percentile_approx(value, 0.5, QUANTILE_ACCURACY).alias("median_value"),
        )

    summaries = aggregate_sketches(
        applicants, F.array(*map(summarize_input, NUMERIC_INPUTS)).alias("inputs")
    )
    return summaries.select(F.inline("inputs"))


def find_duplicates(applicants: DataFrame, min_inputs: int = 8) -> DataFrame:
    """Return applicants that match another on all eleven inputs, treating missing values as equal.

    Duplicates are double-counted in benchmarks and can leak across a train/holdout split.
    `first_applicant_id` is the lowest id in each duplicate group. Rows with fewer than `min_inputs`
    non-missing inputs are too sparse to identify an applicant and are excluded.
    """
    values = {name: value_or_null(name) for name in INPUTS}
    non_null_count = sum_columns(
        value.isNotNull().cast("int") for value in values.values()
    )
    # A struct join key compares its fields with null-safe equality.
    join_key = F.struct(*(value.alias(name) for name, value in values.items())).alias(
        "profile"
    )
    candidates = applicants.filter(non_null_count >= min_inputs).select(
        "applicant_id", LABEL, join_key
    )
    any_repaid, any_defaulted = (
        F.count_if(F.col(LABEL) == label) > 0 for label in (1, 0)
    )
    groups = candidates.groupBy("profile").agg(
        F.min("applicant_id").alias("first_applicant_id"),
        F.count("*").alias("entries"),
        (any_repaid & any_defaulted).alias("labels_conflict"),
    )
    duplicate_groups = Lookup(groups.filter(F.col("entries") > 1), ["profile"])
    return duplicate_groups.join(candidates, "inner").drop(LABEL, "profile")


def applicant_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each input column of the applicants table."""
    return profile_inputs(read_table(spark, data_dir, "applicants"))


def column_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians for imputing missing values in the applicants table."""
    return estimate_medians(read_table(spark, data_dir, "applicants"))


def duplicate_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find applicants stored under more than one id."""
    return find_duplicates(read_table(spark, data_dir, "applicants"))
