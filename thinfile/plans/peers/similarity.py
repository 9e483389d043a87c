"""Repayment outcomes of the nearest neighbours of applicants with no loan history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.validation import is_labelled, is_valid
from thinfile.models.scorecard import Scorecard, load_saved_scorecard
from thinfile.operators.neighbours import find_nearest_neighbours
from thinfile.plans.peers.standing import PEER_GROUP_KEY
from thinfile.schema import LABEL, NUMERIC_INPUTS
from thinfile.sources.tables import read_table


def find_labelled_peers(
    applicants: DataFrame, scorecard: Scorecard, count: int = 5
) -> DataFrame:
    """Find each valid unlabelled applicant's nearest labelled neighbours in their peer group.

    Distance is Euclidean over the nine numeric inputs, each divided by its scorecard `spread`.
    """
    scales = {term.name: term.spread for term in scorecard.terms}
    points = applicants.filter(is_valid()).select(
        F.col("applicant_id").alias("id"),
        *PEER_GROUP_KEY,
        LABEL,
        *((F.col(name) / scales[name]).alias(name) for name in NUMERIC_INPUTS),
    )
    neighbours = find_nearest_neighbours(
        seekers=points.filter(~is_labelled()),
        candidates=points.filter(is_labelled()).withColumnRenamed(LABEL, "tag"),
        by=PEER_GROUP_KEY,
        axes=NUMERIC_INPUTS,
        count=count,
    )
    return neighbours.select(
        F.col("id").alias("applicant_id"),
        F.col("rank").alias("peer_rank"),
        F.col("neighbour_id").alias("peer_id"),
        F.col("tag").alias("peer_repaid"),
        "distance",
    )


def nearest_labelled_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar borrowers for each applicant with no loan history."""
    applicants = read_table(spark, data_dir, "applicants")
    return find_labelled_peers(applicants, load_saved_scorecard(spark, data_dir))
