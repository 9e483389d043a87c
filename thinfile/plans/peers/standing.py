"""Percentiles and income outliers within peer groups of the same location and occupation.

Peer group sizes are heavily skewed, so each group is partitioned across tasks by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.numbers import finite
from thinfile.functions.validation import is_valid
from thinfile.operators.lookup import Lookup
from thinfile.operators.ordering import with_running_totals
from thinfile.operators.percentiles import with_percentiles
from thinfile.schema import DELAY, INCOME, LOCATION, OCCUPATION, SAVINGS, TEXT_DEFAULTS
from thinfile.sources.tables import read_table

PEER_GROUP_KEY = (LOCATION, OCCUPATION)
PERCENTILE_COLUMNS = {
    INCOME: "income_percentile",
    SAVINGS: "savings_percentile",
    DELAY: "delay_percentile",
}

# An income is an outlier if it lies more than this many interquartile ranges outside the quartiles.
OUTLIER_FENCE = 3


def compute_peer_percentiles(applicants: DataFrame) -> DataFrame:
    """Return each valid applicant's income, savings and delay percentiles in their peer group.

    A percentile is the fraction of peers with a value less than or equal to the applicant's.
    """
    valid = applicants.filter(is_valid()).select(
        "applicant_id", *PEER_GROUP_KEY, *PERCENTILE_COLUMNS
    )
    percentiles = with_percentiles(
        valid, PERCENTILE_COLUMNS, by=PEER_GROUP_KEY, key="applicant_id"
    )
    peer_count = F.col("group_rows").alias("peers")
    return percentiles.select("applicant_id", peer_count, *PERCENTILE_COLUMNS.values())


def find_income_outliers(
    applicants: DataFrame, iqr_multiplier: float = OUTLIER_FENCE
) -> DataFrame:
    """Return income outliers by the IQR rule, using the exact quartiles of each peer group."""
    income = F.col(INCOME)
    finite_incomes = (
        applicants.filter(finite(income).isNotNull())
        .select("applicant_id", *PEER_GROUP_KEY, INCOME)
        .fillna(TEXT_DEFAULTS)
    )

    def is_quartile_row(quartile: int) -> Column:
        rank = F.ceil(quartile * F.col("count_total") / 4)
        return rank.between(
            F.col("count_so_far") - F.col("count") + 1, F.col("count_so_far")
        )

    q1, q3 = (F.max(F.when(is_quartile_row(quartile), income)) for quartile in (1, 3))
    # At most two rows per group remain. Repartition them before aggregating so that the hash table
    # of all groups does not compete for memory with the upstream window functions.
    quartiles = (
        _compute_cumulative_counts(finite_incomes, PEER_GROUP_KEY, INCOME)
        .filter(is_quartile_row(1) | is_quartile_row(3))
        .repartition(*PEER_GROUP_KEY)
        .groupBy(*PEER_GROUP_KEY)
        .agg(q1.alias("q1"), q3.alias("q3"), F.max("count_total").alias("peers"))
    )
    margin = iqr_multiplier * (F.col("q3") - F.col("q1"))
    is_low = income < F.col("q1") - margin
    is_high = income > F.col("q3") + margin
    direction = F.when(is_low, "low").when(is_high, "high")
    flagged = (
        Lookup(quartiles, PEER_GROUP_KEY)
        .join(finite_incomes, "inner")
        .withColumn("direction", direction)
    )
    return flagged.filter(F.col("direction").isNotNull())


def _compute_cumulative_counts(
    df: DataFrame, by: Sequence[str], value_col: str
) -> DataFrame:
    return with_running_totals(
        df.groupBy(*by, value_col).count(), ["count"], by=by, order=[value_col]
    )


def peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's peer group percentiles for income, savings and payment delay."""
    return compute_peer_percentiles(read_table(spark, data_dir, "applicants"))


def peer_income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag income outliers within each peer group that would distort benchmarks and scores."""
    return find_income_outliers(read_table(spark, data_dir, "applicants"))
