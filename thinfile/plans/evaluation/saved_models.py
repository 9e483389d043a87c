"""Evaluate saved models on current applicants: selection, comparison and feature importance."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thinfile.functions.draws import DEFAULT_SEED, random_hash
from thinfile.functions.features import heuristic_score, is_underbanked
from thinfile.functions.numbers import round_half_even
from thinfile.functions.risk import is_approved, risk_category, risk_score
from thinfile.functions.validation import is_labelled, is_valid, label_or_null
from thinfile.models.classifiers import LOGISTIC_REGRESSION, MODEL_NAMES
from thinfile.models.ensembles import BOOSTED_TREES, load_saved_ensembles
from thinfile.models.report import ModelReport
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.operators.ordering import with_row_numbers
from thinfile.schema import INPUTS, LABEL, LOCATION
from thinfile.sources.tables import read_table, create_local_dataframe
from thinfile.workspace import checkpoint_dataframe, new_run_dir

# Inputs are permuted within random groups of about this many applicants.
_PERMUTATION_GROUP_ROWS = 1000


def evaluate_models(
    applicants: DataFrame, models: Mapping[str, Model], output_dir: str
) -> DataFrame:
    """Evaluate models, given in order of preference, on the valid, labelled applicants.

    The report is also written to `metrics.json` in `output_dir`.
    """
    scored = applicants.filter(is_valid() & is_labelled())
    for name, model in models.items():
        scored = model.with_probability(scored, name)
    report = ModelReport.measure(scored, list(models))
    report.save(applicants.sparkSession, output_dir)
    return report.to_frame(applicants.sparkSession)


def compare_with_heuristic(applicants: DataFrame, model: Model) -> DataFrame:
    """Cross-tabulate heuristic and model risk bands, with the repayment rate for each pair."""
    scored = with_score_columns(applicants.filter(is_valid()), model).withColumn(
        "heuristic_score", round_half_even(heuristic_score(), 2)
    )
    return scored.groupBy(
        risk_category(F.col("heuristic_score")).alias("heuristic_category"),
        F.col("risk_category").alias("model_category"),
    ).agg(
        F.count("*").alias("applicants"),
        F.avg("heuristic_score").alias("avg_heuristic_score"),
        F.avg("risk_score").alias("avg_model_score"),
        F.avg(label_or_null()).alias("repaid_rate"),
    )


def count_swap_sets(
    applicants: DataFrame, champion: Model, challenger: Model
) -> DataFrame:
    """Count swap-ins and swap-outs when the challenger matches the champion's approval count."""
    valid = applicants.filter(is_valid())
    predictions = challenger.with_probability(
        champion.with_probability(valid, "champion"), "challenger"
    )
    scored = checkpoint_dataframe(
        predictions.select(
            "applicant_id",
            LOCATION,
            LABEL,
            is_underbanked().alias("is_underbanked"),
            is_approved(risk_score(F.col("champion"))).alias("champion_approves"),
            risk_score(F.col("challenger")).alias("challenger_score"),
        )
    )
    approval_count = scored.filter("champion_approves").count()
    ranked = with_row_numbers(
        scored, by=[], order=[F.desc("challenger_score"), "applicant_id"]
    )
    return ranked.groupBy(
        LOCATION,
        "champion_approves",
        (F.col("rank") <= approval_count).alias("challenger_approves"),
    ).agg(
        F.count("*").alias("applicants"),
        F.count_if("is_underbanked").alias("underbanked"),
        F.avg(label_or_null()).alias("repaid_rate"),
    )


def compute_permutation_importance(
    applicants: DataFrame, model: Model, repeats: int = 4, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the increase in the model's mean squared error when each input is permuted.

    A single shuffle splits the valid, labelled applicants into randomly ordered groups. Inputs are
    replaced one at a time with the values from each of the next `repeats` rows in the group,
    wrapping around at the end. Derived features are recomputed from the permuted inputs.
    """
    labelled = applicants.filter(is_valid() & is_labelled())
    mse = F.avg((F.col("probability") - F.col(LABEL)) ** 2)
    row_count, baseline_mse = (
        model.with_probability(labelled).agg(F.count("*"), mse).first()
    )

    def permute_input(name: str) -> Column:
        inputs = (
            F.col(f"donor.{column}" if column == name else column) for column in INPUTS
        )
        return F.struct(F.lit(name).alias("input_name"), *inputs)

    permuted = _with_donors(labelled, row_count, repeats, seed).select(
        LABEL, F.inline(F.array(*map(permute_input, INPUTS)))
    )
    mse_by_input = dict(
        model.with_probability(permuted).groupBy("input_name").agg(mse).collect()
    )
    # Correct for excluding self-pairs, which uniform sampling draws with probability 1 / row_count.
    importances = {
        name: (mse_by_input[name] - baseline_mse) * (row_count - 1) / row_count
        for name in mse_by_input
    }
    return create_local_dataframe(
        applicants.sparkSession,
        ((name, row_count, baseline_mse, importances.get(name)) for name in INPUTS),
        "input_name string, applicants bigint, base_error double, importance double",
    )


def _with_donors(df: DataFrame, row_count: int, repeats: int, seed: int) -> DataFrame:
    """Return one row per applicant and `donor`, a struct of another applicant's inputs."""
    group_id = F.pmod(
        random_hash("applicant_id", seed, "circle"),
        math.ceil(row_count / _PERMUTATION_GROUP_ROWS) or 1,
    )
    group_window = Window.partitionBy(group_id).orderBy(
        random_hash("applicant_id", seed, "seat")
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range(1, max(1, min(repeats, row_count - 1)) + 1)
    with_inputs = df.withColumn("own", F.struct(*INPUTS))
    next_donors = [F.lead("own", offset).over(group_window) for offset in offsets]
    wraparound_donors = [
        F.nth_value("own", offset).over(unbounded_window) for offset in offsets
    ]
    donors = F.slice(
        F.array_compact(F.array(*next_donors, *wraparound_donors)), 1, len(offsets)
    )
    paired = with_inputs.withColumn("donors", donors)
    return paired.select(*df.columns, F.explode("donors").alias("donor"))


def saved_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three saved models on current applicants and select the one to serve."""
    saved_models = {LOGISTIC_REGRESSION: load_saved_scorecard(spark, data_dir)}
    saved_models.update(load_saved_ensembles(spark, data_dir))
    return evaluate_models(
        read_table(spark, data_dir, "applicants", spread=True),
        {name: saved_models[name] for name in MODEL_NAMES if name in saved_models},
        new_run_dir(spark, "model-report"),
    )


def heuristic_vs_model_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk bands assigned by the dashboard heuristic and the served model."""
    applicants = read_table(spark, data_dir, "applicants")
    return compare_with_heuristic(applicants, load_saved_scorecard(spark, data_dir))


def challenger_swap_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show who would gain or lose approval if the boosted trees replaced the linear model."""
    return count_swap_sets(
        read_table(spark, data_dir, "applicants", spread=True),
        champion=load_saved_scorecard(spark, data_dir),
        challenger=load_saved_ensembles(spark, data_dir)[BOOSTED_TREES],
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the permutation importance of each input to the served model."""
    applicants = read_table(spark, data_dir, "applicants")
    return compute_permutation_importance(
        applicants, load_saved_scorecard(spark, data_dir)
    )
