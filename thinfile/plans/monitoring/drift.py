"""Detect drift between scored inputs and stored applicant records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.metrics import smoothed_share
from thinfile.functions.numbers import count_edges_below, finite
from thinfile.functions.times import utc_month
from thinfile.functions.validation import is_valid
from thinfile.operators.cleaning import value_or_null
from thinfile.operators.ordering import with_previous
from thinfile.operators.quantiles import DECILES, compute_exact_quantiles
from thinfile.plans.intake.updates import to_initial_versions
from thinfile.schema import INCOME, NUMERIC_INPUTS
from thinfile.sources.tables import read_table, create_local_dataframe


def measure_drift(applicants: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each numeric input's monthly population stability index against valid applicants.

    Bin edges are the distinct deciles of the baseline. Empty bins are included.
    """
    baseline = applicants.filter(is_valid())
    deciles = compute_exact_quantiles(baseline, NUMERIC_INPUTS, DECILES)
    edges = {name: sorted(set(values)) for name, values in deciles.items()}

    baseline_histograms = {
        row.input_name: row.histogram for row in _histograms(baseline, edges).collect()
    }
    expected = []
    for name in NUMERIC_INPUTS:
        counts = baseline_histograms.get(name, [0])[: len(edges[name]) + 1]
        shares = (smoothed_share(count, sum(counts), len(counts)) for count in counts)
        expected += [
            (name, len(counts), index, share) for index, share in enumerate(shares)
        ]
    bins = create_local_dataframe(
        applicants.sparkSession,
        expected,
        "input_name string, bins int, bin int, expected double",
    )

    actual = smoothed_share(
        F.col("histogram")[F.col("bin")], F.col("finite_values"), F.col("bins")
    )
    psi_term = (actual - F.col("expected")) * F.log(actual / F.col("expected"))
    return (
        _histograms(
            history.withColumn("log_month", utc_month("created_at")), edges, "log_month"
        )
        .join(F.broadcast(bins), "input_name")
        .groupBy("log_month", "input_name", "finite_values")
        .agg(F.sum(psi_term).alias("stability_index"))
    )


def _histograms(
    df: DataFrame, edges: Mapping[str, Sequence[float]], *by: str
) -> DataFrame:
    """Compute the `finite_values` count and a ten-bin `histogram` per input and `by` group."""
    bins = (
        count_edges_below(value_or_null(name), edges[name]).alias(name)
        for name in edges
    )
    histogram = F.array(
        *(F.count_if(F.col("bin") == n) for n in range(len(DECILES) + 1))
    )
    return (
        df.select(*by, *bins)
        .unpivot(list(by), list(edges), "input_name", "bin")
        .filter(F.col("bin").isNotNull())
        .groupBy(*by, "input_name")
        .agg(F.count("*").alias("finite_values"), histogram.alias("histogram"))
    )


def audit_declared_income(
    history: DataFrame, applicants: DataFrame, updates: DataFrame
) -> DataFrame:
    """Compare each prediction's declared income with the applicant's record as of that time.

    A direct join would fan out for applicants with many predictions and versions. This as-of join
    instead unions both into one timeline and matches each prediction to the preceding version.
    """
    predictions = history.filter(F.col("applicant_id").isNotNull()).select(
        "applicant_id",
        F.col("created_at").alias("at"),
        "prediction_id",
        finite(F.col(INCOME)).alias("declared_income"),
    )
    versions = _to_versions(to_initial_versions(applicants)).unionByName(
        _to_versions(updates).distinct()
    )
    timeline = predictions.unionByName(versions, allowMissingColumns=True)
    # Nulls sort first, so the original record comes first and a version precedes a prediction
    # with the same timestamp.
    order = ["at", "prediction_id", "record.update_id"]
    matched = with_previous(timeline, "record", by=["applicant_id"], order=order)

    recorded_income = F.col("previous.income")
    return matched.filter(F.col("prediction_id").isNotNull()).select(
        "prediction_id",
        "applicant_id",
        _record_state(F.col("previous")).alias("record_state"),
        "previous.update_id",
        "declared_income",
        recorded_income.alias("recorded_income"),
        F.when(recorded_income > 0, F.col("declared_income") / recorded_income).alias(
            "income_ratio"
        ),
    )


def _to_versions(updates: DataFrame) -> DataFrame:
    income = F.when(~F.col("is_deleted"), finite(F.col(INCOME))).alias("income")
    record = F.struct("update_id", "is_deleted", income).alias("record")
    return updates.select("applicant_id", F.col("updated_at").alias("at"), record)


def _record_state(record: Column) -> Column:
    return (
        F.when(record.isNull(), "unknown")
        .when(record["update_id"].isNull(), "original")
        .when(record["is_deleted"], "deleted")
        .otherwise("updated")
    )


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the monthly drift of scored inputs relative to the applicants table."""
    applicants = read_table(spark, data_dir, "applicants")
    return measure_drift(applicants, read_table(spark, data_dir, "prediction_history"))


def declared_vs_recorded_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each logged prediction's income against the applicant's point-in-time record."""
    return audit_declared_income(
        read_table(spark, data_dir, "prediction_history"),
        read_table(spark, data_dir, "applicants"),
        read_table(spark, data_dir, "applicant_updates"),
    )
