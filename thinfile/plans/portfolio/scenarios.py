"""Stress test scenarios for the portfolio."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.metrics import share_within
from thinfile.functions.validation import is_valid
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.schema import INCOME, LOCATION
from thinfile.sources.synthetic import INCOME_FACTOR, LOCATION_OFFSETS
from thinfile.sources.tables import read_table


def build_rural_hardship_scenario() -> dict[str, Column]:
    """Build a scenario that applies the rural income and behaviour penalties to all applicants."""
    shocks = {
        name: F.greatest(F.col(name) + float(offset.rural), F.lit(0.0))
        for name, offset in LOCATION_OFFSETS.items()
    }
    return {**shocks, INCOME: F.col(INCOME) * INCOME_FACTOR.rural}


def count_band_migrations(
    applicants: DataFrame, model: Model, scenario: Mapping[str, Column]
) -> DataFrame:
    """Count risk band migrations when `scenario` is applied to valid applicants' inputs."""

    def add_scores(df: DataFrame, prefix: str) -> DataFrame:
        return with_score_columns(df, model).select(
            *df.columns,
            F.col("risk_score").alias(f"{prefix}_score"),
            F.col("risk_category").alias(f"{prefix}_category"),
        )

    baseline = add_scores(applicants.filter(is_valid()), "base")
    stressed = add_scores(baseline.withColumns(dict(scenario)), "stressed")
    return stressed.groupBy(LOCATION, "base_category", "stressed_category").agg(
        F.count("*").alias("applicants"),
        share_within(LOCATION, "base_category").alias("share"),
        F.avg("base_score").alias("avg_base_score"),
        F.avg("stressed_score").alias("avg_stressed_score"),
    )


def stress_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report risk band migrations under lower incomes and worse financial behaviour."""
    applicants = read_table(spark, data_dir, "applicants")
    return count_band_migrations(
        applicants,
        load_saved_scorecard(spark, data_dir),
        build_rural_hardship_scenario(),
    )
