"""Batch and streaming readers for the input tables in a data folder.

Each table is stored as `<name>.parquet`, either a single file or a folder of files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thinfile.schema import INPUT_TYPES, RECORD_TYPES, to_ddl
from thinfile.sources import files

TABLE_SCHEMAS = {
    "applicants": f"applicant_id bigint, {to_ddl(RECORD_TYPES)}",
    "applicant_lines": "line_id bigint, file_name string, line_no int, csv_line string",
    "applicant_updates": (
        "update_id bigint, applicant_id bigint, updated_at timestamp, is_deleted boolean, "
        f"{to_ddl(RECORD_TYPES)}"
    ),
    "score_requests": (
        "request_id bigint, applicant_id bigint, channel string, sent_at timestamp, "
        "received_at timestamp, payload string"
    ),
    "upload_lines": "upload_id bigint, line_no int, csv_line string",
    "prediction_history": (
        "prediction_id bigint, created_at timestamp, applicant_id bigint, model_version string, "
        f"{to_ddl(INPUT_TYPES)}, logged_probability double"
    ),
    "loan_outcomes": (
        "outcome_id bigint, prediction_id bigint, reported_at timestamp, loan_repaid int"
    ),
    "model_terms": "term string, center double, spread double, weight double",
    "model_nodes": (
        "node_id bigint, model_name string, tree_no int, node_no int, term string, "
        "node_value double"
    ),
}

# Spark's minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def table_location(data_dir: str, name: str) -> str:
    """Return the location of table `name` in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_parquet(location: str) -> bool:
    """Return whether `location` refers to a Parquet table rather than CSV, based on its suffix."""
    return location.rstrip("/").endswith(".parquet")


def read_parquet(
    spark: SparkSession, location: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the Parquet data at `location` with the declared schema of table `name`.

    Set `spread` before expensive per-row work. It repartitions a file across all cores if the file
    is so small that most cores would get no input split; larger tables are not repartitioned.
    """
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(location)
    return repartition_if_small(df, location) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read table `name` from `data_dir`. See `read_parquet` for `spread`."""
    return read_parquet(spark, table_location(data_dir, name), name, spread=spread)


def stream_parquet(
    spark: SparkSession,
    location: str,
    name: str,
    *,
    spread: bool = False,
    batch_bytes: int = 2**36,
) -> DataFrame:
    """Stream Parquet files as they arrive at `location`, using the schema of table `name`.

    A backlog is processed in micro-batches of about `batch_bytes`, so that a failure loses at most
    one batch of work.
    """
    pattern = location
    if files.get_file_size(spark, location) is not None:
        # The file source only accepts folders and globs, so match a single file with a glob.
        pattern = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default the source ignores files more than a week older than the newest one it has seen.
    df = reader.option("maxFileAge", "36500d").parquet(pattern)
    return repartition_if_small(df, location) if spread else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read table `name` from `data_dir` as a stream."""
    return stream_parquet(spark, table_location(data_dir, name), name, spread=spread)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python workers to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def repartition_if_small(df: DataFrame, location: str) -> DataFrame:
    """Repartition `df` across all cores if its source is a single file with too few splits."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    file_size = files.get_file_size(df.sparkSession, location)
    is_small = file_size is not None and file_size < num_cores / 2 * _MIN_SPLIT_BYTES
    return df.repartition(num_cores) if is_small else df
