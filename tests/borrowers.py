"""Synthetic training data for the tree model tests."""

import numpy as np

from tests.building import applicant, table
from thinfile import schema


def make_labelled_applicants(spark, count=2_000, occupations=6):
    """Generate synthetic applicants whose label depends on timeliness, income and occupation."""
    rng = np.random.default_rng(0)
    timeliness, income = rng.random((2, count))
    occupation_ids = np.where(
        rng.random(count) < 0.3, 0, rng.integers(occupations, size=count)
    )
    log_odds = 3 * timeliness + 2 * income - 2 * (occupation_ids == 0) - 1.5
    repaid = rng.random(count) < 1 / (1 + np.exp(-log_odds))
    records = (
        applicant(i, income=income[i], loan_repaid=int(repaid[i]))
        | {
            schema.TIMELINESS: timeliness[i],
            schema.OCCUPATION: f"job {999 - occupation_ids[i]}",
        }
        for i in range(count)
    )
    return table(spark, "applicants", list(records))
