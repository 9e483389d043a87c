"""K-means clustering of applicants by behaviour, across locations and occupations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.draws import DEFAULT_SEED
from thinfile.functions.numbers import sum_columns
from thinfile.functions.validation import is_valid
from thinfile.models.classifiers import checkpoint_for_training
from thinfile.models.preprocessing import Scaling
from thinfile.schema import NUMERIC_INPUTS
from thinfile.sources.tables import read_table

_AXES = range(len(NUMERIC_INPUTS))


def cluster_applicants(
    applicants: DataFrame, k: int = 6, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster valid applicants with k-means on their standardized numeric inputs.

    Returns each applicant's zero-based `cluster_no` and the `distance` to that cluster's centroid.
    """
    valid = applicants.filter(is_valid()).select("applicant_id", *NUMERIC_INPUTS)
    counts = valid.agg(F.count("*"), F.approx_count_distinct(F.hash(*NUMERIC_INPUTS)))
    row_count, distinct_count = counts.first()
    scaled = Scaling.fit(valid, NUMERIC_INPUTS).scaled()
    point = F.array(
        *(F.coalesce(value, F.lit(0.0)) for value in scaled.values())
    ).alias("point")
    points = checkpoint_for_training(
        valid.select("applicant_id", point), "applicant_id", row_count
    )
    assignments = _fill_empty_clusters(
        _run_k_means(points, min(k, distinct_count), seed), k
    )
    return _with_centroid_distance(assignments).select(
        "applicant_id", "cluster_no", "distance"
    )


def _run_k_means(points: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return points.withColumn("cluster_no", F.lit(0))
    k_means = KMeans(
        featuresCol="point",
        predictionCol="cluster_no",
        k=k,
        # MLlib fails if initialization finds fewer than k centroids; one step may find only one.
        initSteps=k - 1,
        # Centroids have converged once they move by less than 0.01 standard deviations.
        tol=0.01,
        maxIter=100,
        seed=seed,
    )
    return k_means.fit(points).transform(points)


def _fill_empty_clusters(assignments: DataFrame, k: int) -> DataFrame:
    """Fill each empty cluster by reassigning the point farthest from its centroid.

    Points are only taken from clusters with more than one distinct point. K-means can leave
    clusters empty when most rows are duplicates of a few points.
    """
    used_ids = {
        cluster_id
        for (cluster_id,) in assignments.select("cluster_no").distinct().collect()
    }
    for cluster_id in sorted(set(range(k)) - used_ids):
        has_distinct_points = (F.min("point") != F.max("point")).alias("mixed")
        cluster_flags = assignments.groupBy("cluster_no").agg(has_distinct_points)
        candidates = (
            _with_centroid_distance(assignments)
            .join(F.broadcast(cluster_flags), "cluster_no")
            .filter("mixed")
        )
        farthest = candidates.orderBy(F.desc("distance"), "applicant_id").first()
        if farthest is None:
            break
        new_cluster = F.when(
            F.col("point") == F.lit(farthest.point), cluster_id
        ).otherwise(F.col("cluster_no"))
        assignments = assignments.withColumn("cluster_no", new_cluster)
    return assignments


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    centroid = F.array(*(F.avg(F.col("point")[axis]) for axis in _AXES))
    centroids = assignments.groupBy("cluster_no").agg(centroid.alias("mean"))
    deltas = [F.col("point")[axis] - F.col("mean")[axis] for axis in _AXES]
    joined = assignments.join(F.broadcast(centroids), "cluster_no")
    return joined.withColumn(
        "distance", F.sqrt(sum_columns(delta * delta for delta in deltas))
    )


def applicant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the `applicants` table into six behavioural segments."""
    return cluster_applicants(read_table(spark, data_dir, "applicants"))
