"""Reject inference: training with inferred labels for applicants who never received a loan."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.features import is_underbanked
from thinfile.functions.validation import label_or_null
from thinfile.models.classifiers import (
    DEFAULT_SETTINGS,
    LOGISTIC_REGRESSION,
    TrainedModel,
    apply_classifier,
    to_training_examples,
    logistic_regression,
    checkpoint_for_training,
)
from thinfile.models.preprocessing import (
    FEATURES,
    Preprocessor,
    balanced_class_weight,
    build_vector_metadata,
)
from thinfile.operators.cleaning import compute_approx_medians
from thinfile.schema import LABEL, NUMERIC_FEATURES
from thinfile.sources.tables import read_table
from thinfile.workspace import checkpoint_dataframe, new_run_dir

# Caps inverse propensity weights at 20 so that no single loan dominates the fit.
_MIN_LOAN_PROPENSITY = 0.05


def infer_rejects(applicants: DataFrame, output_dir: str) -> DataFrame:
    """Retrain on all applicants, with or without a loan, and save the model to `output_dir`.

    Borrowers are a biased sample of applicants: the underbanked are underrepresented.

    1. A propensity model estimates `loan_chance`, the probability of having received a loan.
    2. An outcome model is fitted on borrowers with inverse propensity weights, giving a calibrated
       repayment probability. This becomes `inferred_repaid` for applicants without a loan.
       Interaction terms give the underbanked separate slopes, so that banked borrowers do not
       dominate their estimates.
    3. The final model is fitted on all applicants using fuzzy augmentation: each applicant without
       a loan appears as both repaid and defaulted, weighted by the inferred probabilities.

    Returns each applicant's `probability` alongside the baseline `borrowers_only_probability`.
    """
    medians = compute_approx_medians(applicants)
    preprocessor = Preprocessor.fit(applicants, medians)
    base_columns = (
        "applicant_id",
        is_underbanked().alias("underbanked"),
        label_or_null().alias(LABEL),
    )
    vectors = preprocessor.vectorize(applicants).select(*base_columns, FEATURES)
    df = checkpoint_for_training(vectors, "applicant_id", applicants.count())
    unit_weight = F.lit(1.0)
    is_borrower = F.col(LABEL).isNotNull()

    propensity_model = _fit_logistic(
        df.withColumn(LABEL, is_borrower.cast("int")), unit_weight, balanced=False
    )
    df = apply_classifier(propensity_model, df, "loan_chance")
    inverse_propensity = 1 / F.greatest("loan_chance", F.lit(_MIN_LOAN_PROPENSITY))
    with_interactions = _with_underbanked_interactions(
        df.withColumnRenamed(FEATURES, "shared")
    )
    outcome_model = _fit_logistic(
        with_interactions.filter(is_borrower), inverse_propensity, balanced=False
    )
    with_estimates = apply_classifier(outcome_model, with_interactions, "estimate")
    df = checkpoint_dataframe(
        with_estimates.drop(FEATURES).withColumnRenamed("shared", FEATURES)
    )

    soft_label = F.coalesce(LABEL, "estimate")
    augmented = df.select(
        FEATURES,
        F.posexplode(F.array(1 - soft_label, soft_label)).alias(LABEL, "share"),
    )
    final_model = _fit_logistic(
        augmented.filter(F.col("share") > 0), F.col("share"), balanced=True
    )
    TrainedModel(LOGISTIC_REGRESSION, preprocessor, final_model).save(
        applicants.sparkSession, output_dir
    )

    baseline_model = _fit_logistic(df.filter(is_borrower), unit_weight, balanced=True)
    df = apply_classifier(baseline_model, df, "borrowers_only_probability")
    return apply_classifier(final_model, df, "probability").select(
        "applicant_id",
        "underbanked",
        LABEL,
        "loan_chance",
        F.when(~is_borrower, F.col("estimate")).alias("inferred_repaid"),
        "borrowers_only_probability",
        "probability",
    )


def _with_underbanked_interactions(df: DataFrame) -> DataFrame:
    """Add `features`: the `shared` vector plus its numeric features multiplied by `underbanked`."""
    num_numeric = len(NUMERIC_FEATURES)
    slicer = VectorSlicer(
        inputCol="shared", outputCol="own", indices=list(range(num_numeric))
    )
    interactions = F.transform(
        vector_to_array("own"), lambda x: x * F.col("underbanked").cast("int")
    )
    with_interactions = slicer.transform(df).withColumn(
        "own", array_to_vector(interactions)
    )
    assembler = VectorAssembler(inputCols=["shared", "own"], outputCol=FEATURES)
    return assembler.transform(
        with_interactions.withMetadata("own", build_vector_metadata(num_numeric))
    ).drop("own")


def _fit_logistic(
    vectors: DataFrame, weight: Column, *, balanced: bool
) -> PipelineModel:
    label_weights = dict(vectors.groupBy(LABEL).agg(F.sum(weight)).collect())
    if not label_weights:
        raise ValueError("There are no labelled rows to learn from")
    if balanced:
        weight = weight * balanced_class_weight(label_weights)
    estimator = logistic_regression(DEFAULT_SETTINGS, sum(label_weights.values()))
    return estimator.fit(to_training_examples(vectors, weight))


def reject_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain with inferred labels for applicants who never received a loan."""
    return infer_rejects(
        read_table(spark, data_dir, "applicants"), new_run_dir(spark, "model")
    )
