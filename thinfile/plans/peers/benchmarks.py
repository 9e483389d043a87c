"""Location and occupation benchmarks, and the top-ranked applicants per location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.features import (
    SIGNAL_INPUTS,
    analysis_features,
    repayment_signal,
)
from thinfile.operators.cleaning import clean_applicants
from thinfile.operators.lookup import Lookup
from thinfile.operators.ordering import (
    Order,
    prefilter_top_n,
    with_row_numbers,
    top_rows,
)
from thinfile.schema import DELAY, INCOME, LOCATION, OCCUPATION, SAVINGS
from thinfile.sources.tables import read_table
from thinfile.workspace import checkpoint_dataframe

TOP_N_PER_LOCATION = 5
BENCHMARK_COLUMNS = {
    LOCATION: ("location_population", "location_avg_income", "location_avg_signal"),
    OCCUPATION: (
        "occupation_population",
        "occupation_avg_savings",
        "occupation_avg_delay",
    ),
}


def compute_location_benchmarks(cleaned: DataFrame) -> DataFrame:
    """Return the population, mean income and mean repayment signal per location."""
    return cleaned.groupBy(LOCATION).agg(*_benchmark_aggregates(LOCATION))


def compute_occupation_benchmarks(cleaned: DataFrame) -> DataFrame:
    """Return the population, mean savings ratio and mean payment delay per occupation."""
    return cleaned.groupBy(OCCUPATION).agg(*_benchmark_aggregates(OCCUPATION))


def _benchmark_aggregates(group_col: str) -> list[Column]:
    avg_cols = {LOCATION: (INCOME, repayment_signal()), OCCUPATION: (SAVINGS, DELAY)}[
        group_col
    ]
    aggregates = F.count("*"), *map(F.avg, avg_cols)
    return [
        expr.alias(name) for name, expr in zip(BENCHMARK_COLUMNS[group_col], aggregates)
    ]


class PeerBenchmarks:
    """Lookup tables of location and occupation benchmarks, computed in a single scan.

    Location and occupation are free text, so neither table is assumed to be small.
    """

    def __init__(self, cleaned: DataFrame) -> None:
        grouped = cleaned.groupingSets([[LOCATION], [OCCUPATION]], LOCATION, OCCUPATION)
        lookup = Lookup(
            grouped.agg(
                *_benchmark_aggregates(LOCATION), *_benchmark_aggregates(OCCUPATION)
            ),
            BENCHMARK_COLUMNS,
        )
        # Cleaned rows have no null strings, so a null key identifies the other grouping set.
        self.by_location, self.by_occupation = (
            lookup.part(F.col(group_col).isNotNull(), [group_col], columns)
            for group_col, columns in BENCHMARK_COLUMNS.items()
        )

    def population(self) -> int:
        """Return the input row count from the benchmarks, without rescanning the input."""
        return self.by_location.table.agg(F.sum("location_population")).first()[0] or 0

    def compare(self, df: DataFrame) -> DataFrame:
        """Add the six benchmark columns, and income and savings relative to the peer means."""
        return self.by_occupation.join(self.by_location.join(df)).withColumns(
            {
                "relative_income": F.try_divide(INCOME, "location_avg_income"),
                "relative_savings": F.try_divide(SAVINGS, "occupation_avg_savings"),
            }
        )


def summarize_locations(benchmarks: DataFrame) -> DataFrame:
    """Project the location benchmarks onto the report schema."""
    mean_income = F.col("location_avg_income")
    return benchmarks.select(
        LOCATION,
        "location_population",
        mean_income,
        F.col("location_avg_signal").alias("avg_repayment_signal"),
        # All rows of a location share the divisor, so the mean ratio needs no second scan.
        F.try_divide(mean_income, mean_income).alias("avg_relative_income"),
    )


def get_top_applicants_by_location(
    df: DataFrame, count: int = TOP_N_PER_LOCATION
) -> DataFrame:
    """Return the top `count` rows per location by `repayment_signal`, with their `segment_rank`."""
    candidates = prefilter_top_n(
        df, count, by=[LOCATION], value="repayment_signal", key="applicant_id"
    )
    top_applicants = top_rows(
        candidates, count, by=[LOCATION], order=_repayment_signal_order()
    )
    return checkpoint_dataframe(
        top_applicants.withColumnRenamed("rank", "segment_rank")
    )


def compare_top_applicants(
    applicants: DataFrame, count: int = TOP_N_PER_LOCATION
) -> DataFrame:
    """Return the top applicants per location, with all features and peer benchmarks.

    The top-N filter runs first, so only those rows are joined to the benchmarks.
    """
    cleaned = clean_applicants(applicants)
    top_applicants = get_top_applicants_by_location(
        cleaned.withColumns(analysis_features()), count
    )
    enriched = PeerBenchmarks(cleaned).compare(top_applicants)
    return enriched.select(*enriched.drop("segment_rank").columns, "segment_rank")


def rank_within_locations(applicants: DataFrame) -> DataFrame:
    """Rank all applicants within each location by descending repayment signal."""
    signals = clean_applicants(applicants, SIGNAL_INPUTS).select(
        "applicant_id", LOCATION, repayment_signal().alias("repayment_signal")
    )
    ranked = with_row_numbers(signals, by=[LOCATION], order=_repayment_signal_order())
    return ranked.withColumnsRenamed(
        {"rank": "segment_rank", "group_rows": "location_population"}
    )


def _repayment_signal_order() -> Order:
    return [F.desc("repayment_signal"), "applicant_id"]


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize population, income and repayment signal for each location type."""
    cleaned = clean_applicants(read_table(spark, data_dir, "applicants"), SIGNAL_INPUTS)
    return summarize_locations(compute_location_benchmarks(cleaned))


def occupation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize population, mean savings ratio and mean payment delay for each occupation."""
    cleaned = clean_applicants(
        read_table(spark, data_dir, "applicants"), (SAVINGS, DELAY)
    )
    return compute_occupation_benchmarks(cleaned)


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five applicants per location and compare them with their peers."""
    return compare_top_applicants(read_table(spark, data_dir, "applicants"))


def segment_rank_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every applicant within their location by repayment signal."""
    return rank_within_locations(read_table(spark, data_dir, "applicants"))
