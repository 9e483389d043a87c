"""Tables for the portfolio dashboard, all based on the heuristic score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.features import SIGNAL_INPUTS, heuristic_score
from thinfile.functions.validation import label_or_null
from thinfile.models.report import REPORT_NAME
from thinfile.operators.cleaning import clean_applicants
from thinfile.schema import INCOME, LABEL, LOCATION
from thinfile.sources import files
from thinfile.sources.tables import read_table
from thinfile.workspace import new_run_dir

INCOME_BIN_WIDTH = 5000
SCORE_BIN_WIDTH = 5


def build_score_points(applicants: DataFrame) -> DataFrame:
    """Return each applicant's cleaned income, unrounded `heuristic_score`, location and label."""
    return clean_applicants(applicants, SIGNAL_INPUTS).select(
        "applicant_id",
        INCOME,
        heuristic_score().alias("heuristic_score"),
        LOCATION,
        LABEL,
    )


def score_distribution(points: DataFrame) -> DataFrame:
    """Count applicants per integer score, rounding half to even."""
    bucket = F.rint("heuristic_score").cast("int").alias("score_bucket")
    scored = points.dropna(subset=["heuristic_score"])
    return scored.groupBy(bucket).agg(F.count("*").alias("applicants"))


def location_means(points: DataFrame) -> DataFrame:
    """Return the applicant count and mean score per location."""
    return points.groupBy(LOCATION).agg(
        F.count("*").alias("applicants"),
        F.avg("heuristic_score").alias("avg_heuristic_score"),
    )


def build_score_grid(points: DataFrame) -> DataFrame:
    """Bin applicants by income and score, and return the count and repayment rate per bin."""
    max_bin = F.lit(100 // SCORE_BIN_WIDTH - 1)
    score_bin = F.least(
        F.floor(F.col("heuristic_score") / SCORE_BIN_WIDTH).cast("int"), max_bin
    )
    income_bin = F.floor(F.col(INCOME) / INCOME_BIN_WIDTH)
    return (
        points.dropna(subset=["heuristic_score"])
        .groupBy(income_bin.alias("income_bin"), score_bin.alias("score_bin"))
        .agg(
            F.count("*").alias("applicants"),
            F.avg(label_or_null()).alias("repaid_rate"),
        )
    )


def refresh_dashboard(
    applicants: DataFrame, output_dir: str, *, model_folder: str | None = None
) -> DataFrame:
    """Overwrite the dashboard tables in `output_dir`, and return the score distribution.

    The tables are `income_points`, `score_distribution` and `location_means`. `dashboard.json`
    lists them and includes the model report from `model_folder`, if there is one.
    """
    spark = applicants.sparkSession
    table_paths = {}

    def materialize_table(name: str, df: DataFrame) -> DataFrame:
        table_paths[name] = f"{output_dir}/{name}"
        df.write.parquet(table_paths[name], mode="overwrite")
        return spark.read.schema(df.schema).parquet(table_paths[name])

    points = materialize_table("income_points", build_score_points(applicants))
    materialize_table("location_means", location_means(points))
    distribution = materialize_table(
        "score_distribution", score_distribution(points).orderBy("score_bucket")
    )
    report = (
        files.read_json(spark, f"{model_folder}/{REPORT_NAME}")
        if model_folder
        else None
    )
    files.write_json(
        spark,
        f"{output_dir}/dashboard.json",
        {"tables": table_paths, "model_report": report},
    )
    return distribution.orderBy("score_bucket")


def portfolio_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard tables and return the heuristic score distribution."""
    applicants = read_table(spark, data_dir, "applicants")
    return refresh_dashboard(
        applicants, new_run_dir(spark, "dashboard"), model_folder=data_dir
    )


def income_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's income and heuristic score."""
    return build_score_points(read_table(spark, data_dir, "applicants")).drop(
        LOCATION, LABEL
    )


def risk_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare locations by mean heuristic score."""
    return location_means(build_score_points(read_table(spark, data_dir, "applicants")))


def income_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate income and score into a 2D histogram that can be plotted at any data volume."""
    return build_score_grid(
        build_score_points(read_table(spark, data_dir, "applicants"))
    )
