"""Test the skew-resistant operators against simple reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.building import applicant, table
from tests.comparing import assert_same_rows
from thinfile.operators.isotonic import with_isotonic_rate
from thinfile.operators.latest import latest_per_key
from thinfile.operators.lookup import Lookup, find_hot_keys, salted_join
from thinfile.operators.neighbours import find_nearest_neighbours
from thinfile.operators.ordering import (
    prefilter_top_n,
    partition_by_range,
    with_row_numbers,
    top_rows,
    with_previous,
    with_running_totals,
)
from thinfile.operators.quantiles import (
    DECILES,
    OrderStatistics,
    compute_exact_quantiles,
    compute_approx_quantiles,
)
from thinfile.operators.sampling import (
    StratifiedSampler,
    allocate_proportionally,
    build_label_strata,
)
from thinfile.plans.training.preparation import split_labelled
from thinfile.sources.tables import create_local_dataframe

pytestmark = pytest.mark.usefixtures("rough_cluster")


@pytest.fixture
def skewed(spark):
    """Return skewed data with a hot key (half the rows), null keys, rare keys and sparse values."""
    rng = random.Random(3)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "hot", None, f"a{row_id % 40}", f"z{row_id}"]),
            rng.choice([None, 0, 0, rng.randrange(50)]),
            row_id if rng.random() < 0.004 else None,
        )
        for row_id in range(3000)
    ]
    return create_local_dataframe(
        spark, rows, "id bigint, key string, size int, mark bigint"
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_ordering_operators_match_window_functions(skewed, by):
    order = [F.desc("size"), "id"]
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(*order)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    rank_cols = {
        "rank": F.row_number().over(ordered_window),
        "group_rows": F.count("*").over(group_window),
    }
    assert_same_rows(
        with_row_numbers(skewed, by=by, order=order), skewed.withColumns(rank_cols)
    )
    sum_cols = {
        "id_so_far": F.sum("id").over(ordered_window),
        "id_total": F.sum("id").over(group_window),
    }
    totals_df = with_running_totals(skewed, ["id"], by=by, order=order)
    assert_same_rows(totals_df, skewed.withColumns(sum_cols))
    for value_col in ("id", "mark"):
        expected_df = skewed.withColumn(
            "previous", F.last(value_col, ignorenulls=True).over(preceding_window)
        )
        assert_same_rows(
            with_previous(skewed, value_col, by=by, order=order), expected_df
        )


@pytest.mark.parametrize("size", [0, 10, 3000])
def test_chained_operators_on_shared_partitions_match_window_functions(skewed, size):
    numeric_cols = {
        "key": F.crc32("key"),
        "time": F.nullif(F.floor(F.col("id") / 3), F.lit(2)),
    }
    df = skewed.where(F.col("id") < size).withColumns(numeric_cols)
    deduplicate = partial(latest_per_key, version=["id"])
    partitioned_df, boundary_df = partition_by_range(
        df, by="key", order=F.col("time"), one_per_key=deduplicate
    )
    window_kwargs = {"by": ["key"], "order": ["time"], "cut": boundary_df}
    actual_df = with_running_totals(
        with_previous(partitioned_df, "mark", **window_kwargs), ["id"], **window_kwargs
    )

    group_window = Window.partitionBy("key")
    preceding_window = group_window.orderBy("time").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = deduplicate(df, ["key", "time"]).withColumns(
        {
            "previous": F.last("mark", ignorenulls=True).over(preceding_window),
            "id_so_far": F.sum("id").over(group_window.orderBy("time")),
            "id_total": F.sum("id").over(group_window),
        }
    )
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_partition_by_range_splits_hot_key_and_deduplicates_ties(spark):
    df = spark.range(9000).selectExpr(
        "id", "if(id < 6000, id % 2, id) AS key", "if(id % 2 = 0, id, 0) AS time"
    )
    deduplicate = partial(latest_per_key, version=["id"])
    _, boundary_df = partition_by_range(
        df, by="key", order=F.col("time"), one_per_key=deduplicate
    )
    hot_partition_sizes = Counter(
        row["_slice"] for row in boundary_df.where("key = 0").collect()
    )
    assert (
        hot_partition_sizes.total() == 3000 and max(hot_partition_sizes.values()) < 1000
    )
    assert [row.id for row in boundary_df.where("key = 1").collect()] == [5999]
    assert boundary_df.where("key > 1").count() < 20


@pytest.mark.parametrize("count", [2, 1200])
def test_top_rows_for_small_and_large_counts(skewed, count):
    rank = F.row_number().over(Window.partitionBy("key").orderBy("id"))
    expected_df = skewed.withColumn("rank", rank).where(F.col("rank") <= count)
    assert_same_rows(top_rows(skewed, count, by=["key"], order=["id"]), expected_df)


@pytest.mark.parametrize("value", ["id", "size", "mark"])
def test_prefilter_keeps_top_rows_and_prunes_hot_key(skewed, value):
    candidates_df = prefilter_top_n(skewed, 3, by=["key"], value=value, key="id")
    get_top_rows = partial(top_rows, count=3, by=["key"], order=[F.desc(value), "id"])
    assert_same_rows(get_top_rows(candidates_df), get_top_rows(skewed))
    assert candidates_df.where("key = 'hot'").count() < 30


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_large_lookup_matches_plain_join(skewed, how):
    counts_df = (
        skewed.where(~F.col("key").like("z%1") | F.col("key").isNull())
        .groupBy("key")
        .count()
    )
    lookup = Lookup(counts_df, ["key"])
    joined_df = lookup.join(skewed, how)
    assert not lookup.is_small
    assert_same_rows(
        joined_df, skewed.join(counts_df, "key", how).select(*joined_df.columns)
    )


def test_large_lookup_keeps_hot_and_null_keys_spread_across_partitions(skewed):
    joined_df = Lookup(skewed.groupBy("key").count(), ["key"]).join(
        skewed.repartition(4, "id")
    )
    rows = joined_df.select(
        "key", "count", F.spark_partition_id().alias("task")
    ).collect()
    for key, num_partitions in {"hot": 4, None: 4, "a1": 1}.items():
        assert len({row.task for row in rows if row.key == key}) == num_partitions


def test_exact_quantiles_match_sorted_values(spark):
    rng = random.Random(5)
    extremes = [0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308, math.nan, math.inf, None]
    columns = {
        "spread": [rng.gauss(0, 1e4) for _ in range(999)],
        "narrow": [1e9 + rng.randrange(500) * 2**-23 for _ in range(998)] + [1.001e9],
        "tied": [float(rng.random() < 0.3) for _ in range(999)],
        "extreme": [rng.choice(extremes) for _ in range(999)],
        "empty": [None] * 999,
    }
    df = create_local_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    quantiles = compute_exact_quantiles(df, list(columns), DECILES)
    for name, values in columns.items():
        finite_values = sorted(x for x in values if x is not None and math.isfinite(x))
        assert quantiles[name] == [
            finite_values[math.ceil(q * len(finite_values)) - 1]
            for q in DECILES
            if finite_values
        ]


def test_order_statistics_preserve_bigint_precision(spark):
    values = [-(2**63), *range(2**63 - 50, 2**63)]
    order_stats = OrderStatistics(
        create_local_dataframe(spark, zip(values), "x bigint"), {"x": F.col("x")}
    )
    assert order_stats.values_at({"x": [1, 2, 30, 51]}) == {
        "x": [values[n] for n in (0, 1, 29, 50)]
    }


def test_allocation_uses_largest_remainder_and_breaks_ties_by_order():
    assert allocate_proportionally(6, {0: 12, 1: 18}) == {0: 2, 1: 4}
    assert allocate_proportionally(3, {0: 7, 1: 7}) == {0: 2, 1: 1}
    assert allocate_proportionally(1, {0: 0, 1: 1}) == {0: 0, 1: 1}
    assert allocate_proportionally(0, {0: 0, 1: 0}) == {0: 0, 1: 0}


def test_stratified_split_has_exact_sizes_and_depends_only_on_seed(spark):
    labels = [1] * 1803 + [0] * 1198 + [None, 2]
    df = table(
        spark, "applicants", [applicant(n, loan_repaid=y) for n, y in enumerate(labels)]
    )

    def get_holdout_ids(applicants_df, seed):
        holdout_df = split_labelled(applicants_df, seed).where("in_holdout")
        return {row.applicant_id for row in holdout_df.collect()}

    holdout_ids = get_holdout_ids(df, 42)
    assert Counter(labels[n] for n in holdout_ids) == {1: 361, 0: 240}
    assert holdout_ids == get_holdout_ids(
        df.repartition(7).sortWithinPartitions(F.desc("applicant_id")), 42
    )
    assert 80 < len(holdout_ids & get_holdout_ids(df, 43)) < 160
    assert all(
        35 < count < 85
        for count in Counter(n // 300 for n in holdout_ids if n < 3000).values()
    )


def test_folds_are_balanced_within_each_label(spark):
    labels = [1] * 23 + [0] * 3
    df = table(
        spark, "applicants", [applicant(n, loan_repaid=y) for n, y in enumerate(labels)]
    )
    fold = StratifiedSampler(
        df, build_label_strata(), "applicant_id", 42, "folds"
    ).folds(5)
    fold_sizes = Counter(map(tuple, df.select("loan_repaid", fold).collect()))
    assert sorted(fold_sizes[1, n] for n in range(1, 6)) == [4, 4, 5, 5, 5]
    assert sorted(fold_sizes[0, n] for n in range(1, 6)) == [0, 0, 1, 1, 1]


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(7)
    feature_cols = ["x", "y", "z"]
    points = pd.DataFrame(rng.normal(size=(2400, 3)), columns=feature_cols)
    points["y"] = (points["y"] > -1.2) * 0.1
    points.loc[::3, feature_cols] = 0.25
    points.loc[[1, 5], "z"] = 1e9
    points["id"] = points["tag"] = np.arange(len(points), dtype="int32")
    points["group"] = (
        ["large"] * 2390 + ["no candidates"] + ["tiny"] * 3 + ["other", "tiny"] * 3
    )
    points = points.astype({"id": "int64"})
    queries = points[points.id % 5 == 0]
    candidates = points[points.id % 5 != 0]

    input_dfs = map(spark.createDataFrame, (queries, candidates))
    result = find_nearest_neighbours(
        *input_dfs, by=["group"], axes=feature_cols, count=5, cell_rows=60
    ).toPandas()

    neighbours_by_query = dict(list(result.sort_values("rank").groupby("id")))
    for query in queries.itertuples():
        peers = candidates[candidates.group == query.group]
        distances = np.sqrt(
            ((peers[feature_cols] - [query.x, query.y, query.z]) ** 2).sum(axis=1)
        )
        neighbours = neighbours_by_query.get(query.id, result[:0])
        assert neighbours["rank"].tolist() == list(range(1, min(5, len(peers)) + 1))
        assert (
            neighbours.neighbour_id.is_unique
            and neighbours.tag.tolist() == neighbours.neighbour_id.tolist()
        )
        assert neighbours.distance.tolist() == pytest.approx(sorted(distances)[:5])
        assert neighbours.distance.tolist() == pytest.approx(
            distances[neighbours.neighbour_id].tolist()
        )


def test_isotonic_rates_match_min_max_formula(spark):
    rng = random.Random(9)
    trends = {
        "rising": lambda x: x / 60,
        "falling": lambda x: 1 - x / 60,
        "flat": lambda x: 0.5,
    }
    points = [
        (
            group,
            float(x),
            sum(rng.random() < trend(x) for _ in range(1 + x % 4)),
            1 + x % 4,
        )
        for group, trend in trends.items()
        for x in range(60)
    ]
    df = create_local_dataframe(
        spark, points, "group string, x double, won bigint, tried bigint"
    )
    fitted_df = with_isotonic_rate(
        df, by="group", order="x", successes="won", trials="tried"
    )
    for _, group in fitted_df.toPandas().sort_values("x").groupby("group"):
        successes, trials = (
            np.r_[0, group[name].cumsum()] for name in ("won", "tried")
        )
        expected = [
            max(
                (
                    (successes[n + 1 :] - successes[a]) / (trials[n + 1 :] - trials[a])
                ).min()
                for a in range(n + 1)
            )
            for n in range(60)
        ]
        assert group.isotonic_rate.tolist() == pytest.approx(expected)


def test_approximate_neighbour_search_reaches_90_percent_recall(spark):
    feature_cols = list("abcdefghi")
    points = pd.DataFrame(
        np.random.default_rng(3).normal(size=(40_200, 9)), columns=feature_cols
    )
    points = points.assign(id=points.index, tag=0, group="one")
    queries, candidates = points[:200], points[200:]
    input_dfs = map(spark.createDataFrame, (pa.table(queries), pa.table(candidates)))
    result = find_nearest_neighbours(
        *input_dfs, by=["group"], axes=feature_cols, count=5, cell_rows=400
    ).toPandas()

    candidate_vectors = candidates[feature_cols].values
    distances = (
        np.linalg.norm(candidate_vectors - point, axis=1)
        for point in queries[feature_cols].values
    )
    fifth_nearest = np.array([np.partition(row, 4)[4] for row in distances])
    assert len(result) == 1000
    assert (result.distance <= fifth_nearest[result.id] + 1e-12).mean() >= 0.9


def test_approx_medians_are_within_rank_error_regardless_of_partitioning(spark):
    df = spark.range(1, 100_001).selectExpr("id / 7 AS wide", "1e9 + id AS narrow")
    medians, repartitioned_medians = (
        compute_approx_quantiles(
            input_df, df.columns, [Fraction(1, 2)], Fraction(1, 100)
        )
        for input_df in (df, df.repartition(7))
    )
    assert medians == repartitioned_medians
    assert 0 < abs(medians["wide"][0] * 7 - 50_000) <= 1000 and medians["narrow"] == [
        1e9 + 50_000
    ]


@pytest.mark.usefixtures("rough_cluster")
def test_salted_join_distributes_hot_key_and_matches_plain_join(spark):
    df = spark.range(0, 6000, 1, 5).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id, 1)) AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    partition_ids_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .where("key = 7")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 1


@pytest.mark.usefixtures("rough_cluster")
def test_hot_key_salt_count_is_proportional_to_row_count(spark):
    key_expr = "CASE WHEN id < 420 THEN NULL WHEN id < 490 THEN 1 WHEN id < 535 THEN 2 ELSE id END"
    hot_keys_df = find_hot_keys(
        spark.range(1000).selectExpr(f"{key_expr} AS key"), ["key"]
    )
    assert dict(hot_keys_df.select("_hot_key.key", "_salts").collect()) == {
        None: 9,
        1: 2,
    }


@pytest.mark.usefixtures("rough_cluster")
@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_join_counted_scans_input_once_and_distributes_hot_key(spark, how):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(0, 600, 1, 5).selectExpr(
        "id", "IF(id % 3 = 0, 7, id % 500) AS key"
    )
    duplicate_keys_df = df.groupBy("key").count().where("count > 1")
    instrumented_df = df.mapInArrow(count_reads, df.schema)
    joined_df = Lookup(duplicate_keys_df, ["key"]).join_counted(
        instrumented_df, "count", how
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert rows_read.value == 600
    assert len({row.task for row in rows if row.key == 7}) > 1
    assert_same_rows(
        joined_df, df.join(duplicate_keys_df, "key", how).select(*joined_df.columns)
    )
