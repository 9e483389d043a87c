"""Synthetic applicant data at any scale, for demos and load tests.

Every value is a deterministic function of the seed and the applicant id, so the output is the same
on any cluster and under any partitioning.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile import schema
from thinfile.functions import draws
from thinfile.functions.draws import DEFAULT_SEED
from thinfile.functions.features import EVEN_ODDS_SIGNAL, repayment_signal
from thinfile.functions.numbers import round_half_even
from thinfile.functions.risk import sigmoid
from thinfile.operators.sampling import StratifiedSampler


class ByLocation(NamedTuple):
    """A constant that differs between urban and rural applicants."""

    urban: float
    rural: float

    def value(self) -> Column:
        """Return the constant for each row's location type."""
        return F.when(F.col(schema.LOCATION) == "urban", self.urban).otherwise(
            self.rural
        )


# Baseline distribution parameters, before location adjustments.
URBAN_SHARE = 0.55
OCCUPATIONS = (
    "farmer",
    "driver",
    "small_business",
    "teacher",
    "nurse",
    "gig_worker",
    "artisan",
    "student",
)
UNIFORM_RANGES = {schema.RECHARGE: (1, 15), schema.AGE: (18, 60)}
NORMAL_PARAMS = {
    schema.AMOUNT: (850, 500),
    schema.TIMELINESS: (0.82, 0.18),
    schema.INCOME: (42_000, 18_000),
    schema.SAVINGS: (0.22, 0.15),
    schema.SPENDING: (0.68, 0.18),
    schema.DELAY: (8, 7),
}
# UPI transaction counts are Poisson distributed, plus a fixed offset for a share of heavy users.
UPI_MEAN = 18
HEAVY_USER_SHARE = 0.25
HEAVY_USER_EXTRA = 8

# Location adjustments: additive offsets per input, and a multiplier for income.
LOCATION_OFFSETS = {
    schema.UPI: ByLocation(4, -4),
    schema.AMOUNT: ByLocation(-70, 140),
    schema.TIMELINESS: ByLocation(0.04, -0.09),
    schema.RECHARGE: ByLocation(1, -1),
    schema.SAVINGS: ByLocation(0.03, -0.06),
    schema.SPENDING: ByLocation(-0.04, 0.09),
    schema.DELAY: ByLocation(-1, 3),
}
INCOME_FACTOR = ByLocation(1.08, 0.82)

# Clipping bounds for the inputs, and the number of decimal places in the output.
CLIP_BOUNDS = {
    schema.UPI: (0, math.inf),
    schema.AMOUNT: (50, 8000),
    schema.TIMELINESS: (0.05, 1),
    schema.RECHARGE: (1, 20),
    schema.INCOME: (6000, 150_000),
    schema.SAVINGS: (0.01, 0.85),
    schema.SPENDING: (0.1, 1.25),
    schema.DELAY: (0, math.inf),
}
DECIMALS = {
    schema.AMOUNT: 2,
    schema.TIMELINESS: 3,
    schema.INCOME: 2,
    schema.SAVINGS: 3,
    schema.SPENDING: 3,
}

# Terms added to the repayment signal to form the log odds of repayment.
LOCATION_LOG_ODDS = ByLocation(0.22, -0.18)
STEADY_OCCUPATIONS = ("teacher", "nurse", "small_business")
STEADY_LOG_ODDS = 0.2
AMOUNT_LOG_ODDS = -0.00009

MISSING_INCOME_SHARE = Fraction(1, 100)
ROWS_PER_PARTITION = 250_000


def generate_applicants(
    spark: SparkSession,
    num_rows: int,
    seed: int = DEFAULT_SEED,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Generate labelled applicants with ids 1 to `num_rows` and deterministic partitioning."""
    ids_df = spark.range(
        1, num_rows + 1, numPartitions=math.ceil(num_rows / rows_per_partition) or 1
    )
    return synthesize(ids_df.toDF("applicant_id"), seed)


def synthesize(base_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a labelled record per `applicant_id`, keeping location and occupation if given."""
    labelled_df = sample_labels(
        apply_location_adjustments(sample_missing_inputs(base_df, seed)), seed
    )
    rounded_df = labelled_df.withColumns(
        {
            name: round_half_even(F.col(name), decimals)
            for name, decimals in DECIMALS.items()
        }
    )
    return inject_missing_incomes(rounded_df, seed).select(
        "applicant_id", *schema.RECORD_COLUMNS
    )


def sample_missing_inputs(base_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Independently sample each input column that is missing from `base_df`."""
    uniform = partial(draws.uniform, "applicant_id", seed)
    choice = partial(draws.choice, "applicant_id", seed)
    normals = draws.standard_normals("applicant_id", seed, "inputs")
    heavy_user_offset = F.when(
        uniform("heavy user") < HEAVY_USER_SHARE, HEAVY_USER_EXTRA
    ).otherwise(0)
    sampled_cols = {
        schema.UPI: draws.poisson_quantile(uniform(schema.UPI), UPI_MEAN)
        + heavy_user_offset,
        schema.LOCATION: F.when(
            uniform(schema.LOCATION) < URBAN_SHARE, "urban"
        ).otherwise("rural"),
        schema.OCCUPATION: choice(schema.OCCUPATION, OCCUPATIONS),
    }
    for name, (low, high) in UNIFORM_RANGES.items():
        sampled_cols[name] = choice(name, range(low, high + 1))
    for name, (mean, stddev) in NORMAL_PARAMS.items():
        sampled_cols[name] = _clip(name, next(normals) * stddev + mean)
    missing_cols = {
        name: value
        for name, value in sampled_cols.items()
        if name not in base_df.columns
    }
    return base_df.withColumns(missing_cols).select("applicant_id", *schema.INPUTS)


def apply_location_adjustments(applicants: DataFrame) -> DataFrame:
    """Adjust income and financial behaviour in favour of urban applicants, then clip to bounds."""
    adjusted_cols = {
        name: F.col(name) + offset.value() for name, offset in LOCATION_OFFSETS.items()
    }
    adjusted_cols[schema.INCOME] = F.col(schema.INCOME) * INCOME_FACTOR.value()
    return applicants.withColumns(
        {name: _clip(name, value) for name, value in adjusted_cols.items()}
    )


def repayment_probability() -> Column:
    """Return the ground-truth repayment probability for the synthetic population."""
    has_steady_job = F.col(schema.OCCUPATION).isin(*STEADY_OCCUPATIONS)
    demographic_term = LOCATION_LOG_ODDS.value() + F.when(
        has_steady_job, STEADY_LOG_ODDS
    ).otherwise(0.0)
    behavioural_term = repayment_signal() + F.col(schema.AMOUNT) * AMOUNT_LOG_ODDS
    return sigmoid(behavioural_term + demographic_term - EVEN_ODDS_SIGNAL)


def sample_labels(applicants: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample `loan_repaid` using each applicant's repayment probability."""
    repaid = draws.uniform("applicant_id", seed, schema.LABEL) < repayment_probability()
    return applicants.withColumn(schema.LABEL, repaid.cast("int"))


def inject_missing_incomes(
    applicants: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set income to null for exactly 1% of applicants (rounded down, but at least one)."""
    sampler = StratifiedSampler(
        applicants, {"all": F.lit(True)}, "applicant_id", seed, "missing income"
    )
    num_rows = sampler.counts["all"]
    is_sampled = sampler.winners(
        {"all": min(num_rows, max(1, math.floor(num_rows * MISSING_INCOME_SHARE)))}
    )
    return applicants.withColumn(
        schema.INCOME, F.when(~is_sampled, F.col(schema.INCOME))
    )


def _clip(name: str, value: Column) -> Column:
    low, high = CLIP_BOUNDS[name]
    return F.least(F.greatest(value, F.lit(low)), F.lit(high)).cast(
        schema.INPUT_TYPES[name]
    )
