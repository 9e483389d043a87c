"""Regression imputation of missing income, as an alternative to median imputation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.draws import DEFAULT_SEED
from thinfile.functions.validation import is_valid_input
from thinfile.models.preprocessing import Preprocessor
from thinfile.operators.cleaning import clean_applicants
from thinfile.operators.quantiles import compute_exact_quantiles
from thinfile.operators.sampling import sample_holdout
from thinfile.schema import (
    AGE,
    AMOUNT,
    DELAY,
    INCOME,
    NUMERIC_INPUTS,
    RECHARGE,
    SPENDING,
    UPI,
)
from thinfile.sources.tables import read_table

_PREDICTORS = tuple(name for name in NUMERIC_INPUTS if name != INCOME)
_UNBOUNDED_INPUTS = (UPI, AMOUNT, RECHARGE, SPENDING, DELAY)

# Both training labels and predictions are clipped to these income quantiles.
_QUANTILE_BOUNDS = (Fraction(1, 100), Fraction(199, 200))


def impute_incomes(applicants: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predict every applicant's income, holding out 20% of the known incomes for testing.

    The model is a ridge regression on log income. Its prediction approximates the conditional
    median, which keeps the absolute error low. Invalid inputs are treated as missing.
    """
    validated = applicants.withColumns(
        {name: F.when(is_valid_input(name), F.col(name)) for name in NUMERIC_INPUTS}
    )
    is_income_known = F.col(INCOME).isNotNull()
    holdout = sample_holdout(validated, {"known": is_income_known}, seed=seed)
    features = _build_income_features()
    df = clean_applicants(validated, _PREDICTORS).withColumns(
        {"in_holdout": holdout.contains_row, **features}
    )
    train_df = df.filter(is_income_known & ~F.col("in_holdout"))

    bounds = compute_exact_quantiles(train_df, [INCOME], _QUANTILE_BOUNDS)[INCOME] or [
        0.0,
        0.0,
    ]

    def clip_income(income: Column) -> Column:
        return F.least(F.greatest(income, F.lit(bounds[0])), F.lit(bounds[1]))

    if bounds[0] < bounds[1]:
        preprocessor = Preprocessor.fit(train_df, medians={}, numeric=list(features))
        examples = preprocessor.vectorize(train_df)
        examples = examples.withColumn("label", F.log1p(clip_income(F.col(INCOME))))
        regression = LinearRegression(regParam=1e-4, standardization=False).fit(
            examples
        )
        df = regression.transform(preprocessor.vectorize(df))
    else:
        df = df.withColumn("prediction", F.lit(0.0))
    return df.select(
        "applicant_id",
        F.col(INCOME).alias("known_income"),
        "in_holdout",
        clip_income(F.expm1("prediction")).alias("predicted_income"),
    )


def _build_income_features() -> dict[str, Column]:
    features = {
        f"{name}_term": F.log1p(name) if name in _UNBOUNDED_INPUTS else F.col(name)
        for name in _PREDICTORS
    }
    # Add nonlinear age terms because income rises and then falls with age.
    return {
        **features,
        "age_squared_term": F.col(AGE) * F.col(AGE),
        "log_age_term": F.log(AGE),
    }


def income_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every applicant's income from their other inputs."""
    return impute_incomes(read_table(spark, data_dir, "applicants"))
