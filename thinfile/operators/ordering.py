"""Skew-tolerant row numbers, running totals and lags within groups of any size.

A window function sorts each group in one task, which fails when a location, a model version or a
shared applicant id holds a large part of the table. These operators instead range-partition the
rows by group and sort key into evenly sized slices. Each slice is processed independently, and a
few aggregates per slice carry the result across slice boundaries.

In all of them `order` must be unique within a group, and an empty `by` means the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thinfile.functions.search import search_sorted, literal_array
from thinfile.operators.lookup import Lookup
from thinfile.workspace import checkpoint_dataframe, get_shuffle_partitions

Order = Sequence[Column | str]

_GROUP = "_group"
_SLICE = "_slice"
_POSITION = "_position"
_BUCKETS_PER_RANK = 8
_IDS_PER_PARTITION = 2**33

# Hash partitioning balances slices across tasks only if each task gets several.
_RANGES_PER_TASK = 4
_SAMPLES_PER_RANGE = 25


def with_row_numbers(rows: DataFrame, *, by: Sequence[str], order: Order) -> DataFrame:
    """Add `rank`, the 1-based row number within each group, and `group_rows`, the group size."""
    sliced = _slices(rows, by, order)
    offsets = _compute_run_offsets(sliced, _GROUP, _SLICE, _POSITION)
    join_keys = [_GROUP, _SLICE]
    if by:
        joined = Lookup(offsets, join_keys).join(sliced)
    else:
        # There is only one offset per slice, so it is safe to broadcast without a size check.
        joined = sliced.join(F.broadcast(checkpoint_dataframe(offsets)), join_keys)
    return joined.select(*rows.columns, *_rank_columns(_POSITION))


def with_presorted_row_numbers(
    rows: DataFrame, *, by: str, run: str, position: str
) -> DataFrame:
    """Add the same columns as `with_row_numbers` to materialized rows that are already sorted.

    Each group, identified by the non-null column `by`, consists of sorted runs ordered by the
    column `run`. Within a run, `position` must increase in steps of one.
    """
    joined = Lookup(_compute_run_offsets(rows, by, run, position), [by, run]).join(rows)
    return joined.select(*rows.columns, *_rank_columns(position))


def number_rows_without_shuffle(checkpointed: DataFrame) -> tuple[Column, int]:
    """Return a 1-based row number column and the row count of a checkpointed DataFrame."""
    sizes = dict(checkpointed.groupBy(F.spark_partition_id()).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    local_row_number = F.monotonically_increasing_id() % _IDS_PER_PARTITION + 1
    return (
        literal_array(offsets, "bigint")[F.spark_partition_id()] + local_row_number,
        offsets[-1],
    )


def partition_by_range(
    rows: DataFrame,
    *,
    by: str,
    order: Column,
    one_per_key: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Shuffle and sort rows once for a chain of `with_previous` and `with_running_totals` calls.

    `by` and the ascending `order` must be integers. Ties are allowed, because `one_per_key`
    deduplicates rows by aggregating on the key columns it is given.

    Only groups that contain a range boundary are split, into slices of their own. All others stay
    intact and need no carry-over. Returns all rows, and the split groups' rows to pass as `cut`.
    Carry-over values come from `cut`, so every column the chain reads must already be in `rows`.
    """
    checkpointed = checkpoint_dataframe(rows)
    sort_key = F.struct(
        F.col(by).cast("bigint").alias("key"), order.cast("bigint").alias("position")
    )
    boundaries = _sample_range_boundaries(checkpointed, sort_key)
    split_keys = sorted({boundary["key"] for boundary in boundaries} - {None})
    is_split = F.col(by).isNull() | F.col(by).isin(split_keys)
    # The slice id increases at every boundary and every split group, so no groups share a slice.
    range_index = search_sorted(
        sort_key, boundaries, "struct<key: bigint, position: bigint>"
    )
    slice_id = range_index + search_sorted(F.col(by), split_keys, "bigint")

    def deduplicate(sliced: DataFrame) -> DataFrame:
        keyed = sliced.withColumns({_GROUP: F.col(by), _POSITION: order})
        return one_per_key(keyed, [_GROUP, _SLICE, _POSITION])

    # A group with many ties gets split, so it is deduplicated before the ties can skew one task.
    cut = checkpoint_dataframe(
        deduplicate(checkpointed.filter(is_split).withColumn(_SLICE, slice_id))
    )
    combined = checkpointed.filter(~is_split).unionByName(
        cut.drop(_GROUP, _POSITION), allowMissingColumns=True
    )
    return deduplicate(combined.repartition(by, _SLICE)), cut


def with_running_totals(
    rows: DataFrame,
    value_cols: Sequence[str],
    *,
    by: Sequence[str],
    order: Order,
    cut: DataFrame | None = None,
) -> DataFrame:
    """Add the inclusive running sum `<col>_so_far` and group sum `<col>_total` per value column.

    For rows from `partition_by_range`, pass the accompanying `cut` to avoid another shuffle.
    """
    sliced, cut, join_keys = _prepare_range_partitions(rows, by, order, cut)
    group_window = Window.partitionBy(_GROUP)
    slice_window = Window.partitionBy(_GROUP, _SLICE)
    running_window = slice_window.orderBy(_POSITION).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    carry_cols, total_cols = {}, {}
    for name in value_cols:
        offset_col = f"_{name}_earlier"
        group_total_col = f"_{name}_overall"
        carry_cols[offset_col] = F.sum(name).over(group_window.orderBy(_SLICE)) - F.col(
            name
        )
        carry_cols[group_total_col] = F.sum(name).over(group_window)
        total_cols[f"{name}_so_far"] = F.sum(name).over(running_window) + F.coalesce(
            offset_col, F.lit(0)
        )
        total_cols[f"{name}_total"] = F.coalesce(
            group_total_col, F.sum(name).over(slice_window)
        )

    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    carry_over = (
        cut.groupBy(_GROUP, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .withColumns({**carry_cols, "_slices": F.count("*").over(group_window)})
        .filter(F.col("_slices") > 1)
        .select(*join_keys, *carry_cols)
    )
    joined = sliced.join(F.broadcast(carry_over), join_keys, "left")
    return joined.withColumns(total_cols).select(*rows.columns, *total_cols)


def with_previous(
    rows: DataFrame,
    value: str,
    *,
    by: Sequence[str],
    order: Order,
    cut: DataFrame | None = None,
) -> DataFrame:
    """Add `previous`: the last non-null `value` among the group's preceding rows.

    Without nulls this is equivalent to `lag`. Over a union of versions (non-null `value`) and
    events (null `value`), it is an as-of join. See `with_running_totals` for `cut`.
    """
    sliced, cut, join_keys = _prepare_range_partitions(rows, by, order, cut)

    # Only a slice's first group can need a value from an earlier slice, and only its last non-null
    # value can be needed by later slices.
    slice_start = F.struct(
        F.lit(False).alias("_closes"), _GROUP, F.lit(None).alias(value)
    )
    slice_end = F.struct(F.lit(True).alias("_closes"), _GROUP, value)
    boundaries = cut.groupBy(_SLICE).agg(
        F.min_by(slice_start, _POSITION).alias("opening"),
        F.max_by(slice_end, F.when(F.col(value).isNotNull(), F.col(_POSITION))).alias(
            "closing"
        ),
    )
    group_window = Window.partitionBy(_GROUP).orderBy(_SLICE, "_closes")
    carry_over = (
        boundaries.select(_SLICE, F.inline(F.array("opening", "closing")))
        .withColumn("_carried", F.last(value, ignorenulls=True).over(group_window))
        .filter(~F.col("_closes"))
        .select(*join_keys, "_carried")
    )

    slice_window = Window.partitionBy(_GROUP, _SLICE).orderBy(_POSITION)
    previous_in_slice = F.last(value, ignorenulls=True).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.withColumn("previous", previous_in_slice)
        .join(F.broadcast(carry_over), join_keys, "left")
        .select(*rows.columns, F.coalesce("previous", "_carried").alias("previous"))
    )


def top_rows(
    rows: DataFrame, count: int, *, by: Sequence[str], order: Order
) -> DataFrame:
    """Return the first `count` rows of each group, with a 1-based int `rank`.

    Up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each group to `count`
    rows per task before the shuffle, so a plain window is safe.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count <= threshold:
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = rows.withColumn("rank", F.row_number().over(window))
    else:
        ranked = with_row_numbers(rows, by=by, order=order).drop("group_rows")
    return ranked.filter(F.col("rank") <= count).withColumn(
        "rank", F.col("rank").cast("int")
    )


def prefilter_top_n(
    rows: DataFrame, count: int, *, by: Sequence[str], value: str, key: str
) -> DataFrame:
    """Return a small superset of each group's top `count` rows by `value`, including ties.

    Rows are hashed into buckets by `key`. The `count`-th largest bucket maximum is a lower bound
    for the top rows. Computing that threshold takes an aggregation, far cheaper than a full sort.
    """
    bucket = F.pmod(F.hash(key), _BUCKETS_PER_RANK * count)
    bucket_maxima = rows.groupBy(*by, bucket).agg(F.max(value).alias("_bar"))
    ranked = top_rows(bucket_maxima, count, by=by, order=[F.desc("_bar")])
    thresholds = Lookup(ranked.filter(F.col("rank") == count).select(*by, "_bar"), by)
    meets_threshold = F.col("_bar").isNull() | (F.col(value) >= F.col("_bar"))
    return thresholds.join(rows).filter(meets_threshold).drop("_bar")


def _slices(rows: DataFrame, by: Sequence[str], order: Order) -> DataFrame:
    ordered = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    layout_cols = {
        # Wrapping the columns in a struct makes the join key null-safe.
        _GROUP: F.struct(*by) if by else F.lit(0),
        _SLICE: F.spark_partition_id(),
        _POSITION: F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so checkpoint to give both reads the same partitioning.
    return checkpoint_dataframe(ordered.withColumns(layout_cols))


def _prepare_range_partitions(
    rows: DataFrame, by: Sequence[str], order: Order, cut: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the sliced rows, those whose group may span slices, and the carry-over join keys."""
    if cut is not None:
        return rows, cut, [_SLICE]
    sliced = _slices(rows, by, order)
    return sliced, sliced, [_GROUP, _SLICE]


def _sample_range_boundaries(checkpointed: DataFrame, sort_key: Column) -> list[dict]:
    """Sample ascending struct boundaries of roughly equal ranges. They never affect results."""
    sample_size = (
        get_shuffle_partitions(checkpointed.sparkSession)
        * _RANGES_PER_TASK
        * _SAMPLES_PER_RANGE
    )
    sample = checkpointed.sample(
        sample_size / max(sample_size, checkpointed.count()), seed=0
    )
    sorted_keys = sample.agg(F.sort_array(F.collect_list(sort_key))).first()[0]
    return [
        boundary.asDict()
        for boundary in sorted_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    ]


def _compute_run_offsets(
    rows: DataFrame, by: str, run: str, position: str
) -> DataFrame:
    """Compute each run's position-to-rank offset and the size of its group."""
    run_stats = rows.groupBy(by, run).agg(
        F.count("*").alias("run_rows"), F.max(position).alias("end")
    )
    group_window = Window.partitionBy(by)
    return run_stats.select(
        by,
        run,
        (F.sum("run_rows").over(group_window.orderBy(run)) - F.col("end")).alias(
            "_offset"
        ),
        F.sum("run_rows").over(group_window).alias("group_rows"),
    )


def _rank_columns(position: str) -> list[Column]:
    return [(F.col(position) + F.col("_offset")).alias("rank"), F.col("group_rows")]
