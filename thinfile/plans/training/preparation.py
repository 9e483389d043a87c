"""The train/holdout split and design matrix shared by all training jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.draws import DEFAULT_SEED
from thinfile.functions.validation import is_labelled
from thinfile.models.classifiers import Experiment
from thinfile.models.preprocessing import (
    SLOT_COLUMNS,
    Preprocessor,
    balanced_class_weight,
    count_labels,
)
from thinfile.operators.cleaning import compute_exact_medians, compute_approx_medians
from thinfile.operators.sampling import build_label_strata, sample_holdout
from thinfile.schema import LABEL, RECORD_COLUMNS
from thinfile.sources.tables import read_table
from thinfile.workspace import new_run_dir


def split_labelled(applicants: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return the labelled applicants with exactly 20% flagged `in_holdout`, stratified by label.

    `label_rows` and `label_holdout_rows` are the total and holdout counts for the row's label.
    """
    labelled = applicants.filter(is_labelled()).select("applicant_id", *RECORD_COLUMNS)
    holdout = sample_holdout(labelled, build_label_strata(), seed=seed)
    stratum_counts = {
        "label_rows": holdout.rows,
        "label_holdout_rows": holdout.held_out,
    }
    return labelled.select(
        "*",
        holdout.contains_row.alias("in_holdout"),
        *(
            F.when(F.col(LABEL) == 1, counts[1])
            .otherwise(counts[0])
            .cast("bigint")
            .alias(name)
            for name, counts in stratum_counts.items()
        ),
    )


def prepare_experiment(applicants: DataFrame, seed: int = DEFAULT_SEED) -> Experiment:
    """Split and vectorize the labelled applicants.

    Missing values are imputed with medians over all applicants, which do not leak holdout labels.
    """
    return Experiment.prepare(
        split_labelled(applicants, seed), compute_approx_medians(applicants)
    )


def build_design_matrix(applicants: DataFrame, output_dir: str) -> DataFrame:
    """Fit the preprocessor on labelled rows, save it to `output_dir` and encode all applicants."""
    labelled = applicants.filter(is_labelled())
    preprocessor = Preprocessor.fit(labelled, compute_exact_medians(applicants))
    preprocessor.save(output_dir)
    return preprocessor.encode(applicants).select(
        "applicant_id",
        "scaled",
        *SLOT_COLUMNS.values(),
        F.lit(preprocessor.width).alias("width"),
        balanced_class_weight(count_labels(labelled)).alias("class_weight"),
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled applicants 80/20, deterministically and with exact sizes."""
    return split_labelled(read_table(spark, data_dir, "applicants")).select(
        "applicant_id", LABEL, "in_holdout", "label_rows", "label_holdout_rows"
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scaled, encoded and class-weighted design matrix for all applicants."""
    applicants = read_table(spark, data_dir, "applicants")
    return build_design_matrix(applicants, new_run_dir(spark, "preprocessing"))
