"""Financial inclusion reports: underbanked segments, outreach candidates and approval parity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.functions.features import is_underbanked
from thinfile.functions.risk import is_approved
from thinfile.functions.validation import is_labelled, is_valid
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.operators.cleaning import clean_applicants
from thinfile.operators.ordering import with_row_numbers
from thinfile.schema import AGE, LABEL, LOCATION, OCCUPATION, UPI
from thinfile.sources.tables import read_table

# The levels of a cube over location and occupation, indexed by Spark's `grouping_id`.
_GROUPING_LEVELS = ["both", "location", "occupation", "total"]


def count_underbanked(applicants: DataFrame) -> DataFrame:
    """Return underbanked counts and repayment rates by location and occupation.

    Includes subtotals and a grand total.
    """
    underbanked = F.coalesce(is_underbanked(), F.lit(False))
    repaid = F.col(LABEL) == 1
    conditions = {
        "applicants": F.lit(True),
        "underbanked": underbanked,
        "underbanked_loans": underbanked & is_labelled(),
        "underbanked_repaid": underbanked & repaid,
        "other_loans": ~underbanked & is_labelled(),
        "other_repaid": ~underbanked & repaid,
    }
    # Pre-aggregate, because a cube replicates its input once per grouping set.
    segment_counts = (
        clean_applicants(applicants, [UPI])
        .groupBy(LOCATION, OCCUPATION)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    cube_counts = segment_counts.cube(LOCATION, OCCUPATION).agg(
        F.grouping_id().cast("int").alias("level"),
        *(F.sum(name).alias(name) for name in conditions),
    )
    return cube_counts.fillna("all", [LOCATION, OCCUPATION]).select(
        F.lit(_GROUPING_LEVELS)[F.col("level")].alias("grouped_by"),
        LOCATION,
        OCCUPATION,
        "applicants",
        "underbanked",
        (F.col("underbanked") / F.col("applicants")).alias("underbanked_share"),
        F.try_divide("underbanked_repaid", "underbanked_loans").alias(
            "repaid_rate_underbanked"
        ),
        F.try_divide("other_repaid", "other_loans").alias("repaid_rate_others"),
    )


def build_outreach_list(applicants: DataFrame, model: Model) -> DataFrame:
    """Return the valid underbanked applicants the model would approve, ranked per location."""
    scored = with_score_columns(applicants.filter(is_valid() & is_underbanked()), model)
    approved = scored.filter(is_approved(F.col("risk_score"))).select(
        "applicant_id", LOCATION, OCCUPATION, "risk_score", "risk_category"
    )
    ranked = with_row_numbers(
        approved, by=[LOCATION], order=[F.desc("risk_score"), "applicant_id"]
    )
    return ranked.select(*approved.columns, F.col("rank").alias("outreach_rank"))


def compare_approval_rates(applicants: DataFrame, model: Model) -> DataFrame:
    """Return approval rates by location, banking status and age, overall and by repayment outcome.

    `parity_ratio` is a segment's approval rate divided by the highest rate for the same attribute.
    """
    scored = with_score_columns(applicants.filter(is_valid()), model).select(
        is_approved(F.col("risk_score")).cast("int").alias("approved"),
        LABEL,
        F.col(LOCATION).alias("location"),
        F.when(is_underbanked(), "underbanked").otherwise("banked").alias("banking"),
        (F.col(AGE) - F.col(AGE) % 10).cast("string").alias("age"),
    )
    approved = F.col("approved")
    rates = (
        scored.unpivot(
            ["approved", LABEL], ["location", "banking", "age"], "attribute", "segment"
        )
        .groupBy("attribute", "segment")
        .agg(
            F.count("*").alias("applicants"),
            F.avg(approved).alias("approval_rate"),
            F.avg(F.when(F.col(LABEL) == 1, approved)).alias("repaid_approval_rate"),
            F.avg(F.when(F.col(LABEL) == 0, approved)).alias("defaulted_approval_rate"),
        )
    )
    max_rate = F.max("approval_rate").over(Window.partitionBy("attribute"))
    return rates.select(
        "attribute",
        "segment",
        "applicants",
        "approval_rate",
        F.try_divide("approval_rate", max_rate).alias("parity_ratio"),
        "repaid_approval_rate",
        "defaulted_approval_rate",
    )


def underbanked_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count underbanked applicants per segment and compare their repayment rate with others'."""
    return count_underbanked(read_table(spark, data_dir, "applicants"))


def creditworthy_underbanked(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the underbanked applicants who are not high risk, ranked by score for outreach."""
    applicants = read_table(spark, data_dir, "applicants")
    return build_outreach_list(applicants, load_saved_scorecard(spark, data_dir))


def approval_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the served model approves some groups less often than others."""
    applicants = read_table(spark, data_dir, "applicants")
    return compare_approval_rates(applicants, load_saved_scorecard(spark, data_dir))
