"""Batch scoring of uploaded CSV files, each with its own header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.risk import RESULT_COLUMNS
from thinfile.functions.validation import is_valid, matching_condition_names
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.operators.parsing import parse_lines_by_header
from thinfile.plans.scoring.prediction_log import PredictionLog
from thinfile.schema import INPUTS
from thinfile.sources import files
from thinfile.sources.keyed_table import KeyedTable
from thinfile.sources.tables import read_table
from thinfile.workspace import checkpoint_dataframe, new_run_dir, get_shuffle_partitions

# Longer uploads are exported in multiple parts so that no single task writes the whole upload.
EXPORT_PART_LINES = 1_000_000


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Parse the eleven inputs with `parse_lines_by_header` and add a validation status.

    The `verdict` column is `accepted`, `invalid` or `malformed`, or null for header and empty lines.
    """
    is_data_line = (F.col("line_no") > 1) & (F.col("csv_line") != "")
    matches_header = F.col("fits_header")
    status = (
        F.when(matches_header & is_valid(), "accepted")
        .when(matches_header, "invalid")
        .otherwise("malformed")
    )
    return parse_lines_by_header(lines, INPUTS).withColumn(
        "verdict", F.when(is_data_line, status)
    )


def score_lines(lines: DataFrame, model: Model) -> DataFrame:
    """Score the accepted lines, skipping invalid or malformed ones without failing the upload."""
    return with_score_columns(
        parse_uploads(lines).filter(F.col("verdict") == "accepted"), model
    )


def score_uploads(
    lines: DataFrame,
    model: Model,
    output_dir: str,
    log: PredictionLog,
    part_lines: int = EXPORT_PART_LINES,
) -> DataFrame:
    """Score the accepted upload lines, export them to `output_dir`, log them and return them.

    Non-input columns are preserved as `name=cell` entries in `extra_cells`.
    """
    output_columns = ["upload_id", "line_no", *INPUTS, "extra_cells", *RESULT_COLUMNS]
    scored = checkpoint_dataframe(
        score_lines(lines, model).select(*output_columns, "csv_line", "header_line")
    )
    export_uploads(scored, output_dir, part_lines)
    log.add_uploads(scored)
    return scored.select(*output_columns)


def export_manifest(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the manifest of the latest export's `location` and `scored_lines` per `upload_id`."""
    return KeyedTable(spark, f"{output_dir}/export_manifest", ["upload_id"])


def export_uploads(scored: DataFrame, output_dir: str, part_lines: int) -> None:
    """Write each upload's scored lines verbatim, with the three result columns appended.

    The CSV is written to `upload_id=.../part=...` in a new directory, in line order and with a
    header in every part. Uploads have different schemas, so it is written as text. An export is
    only published once `export_manifest` references it, so each task can safely commit its own
    files on completion.
    """
    spark = scored.sparkSession
    export_path = files.generate_folder_path(f"{output_dir}/scored_uploads", "run")
    scored_with_part = scored.withColumn("part", F.floor(F.col("line_no") / part_lines))
    part_counts = checkpoint_dataframe(
        scored_with_part.groupBy("upload_id", "part", "header_line").count()
    )
    header = F.concat_ws(",", "header_line", *map(F.lit, RESULT_COLUMNS))
    line = F.concat_ws(",", "csv_line", *RESULT_COLUMNS)
    # Headers are often longer than data lines, so shuffle one per part, as a row that sorts first.
    header_rows = part_counts.dropDuplicates(["upload_id", "part"]).withColumn(
        "line_no", F.lit(1)
    )
    # File count dominates the cost, so fix the partition count to stop AQE coalescing small partitions.
    (
        scored_with_part.select("upload_id", "part", "line_no", line)
        .union(header_rows.select("upload_id", "part", "line_no", header))
        .repartition(get_shuffle_partitions(spark), "upload_id", "part")
        .sortWithinPartitions("upload_id", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("upload_id", "part")
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        .text(export_path)
    )
    upload_counts = part_counts.groupBy("upload_id").agg(
        F.sum("count").alias("scored_lines")
    )
    location = F.concat(F.lit(f"{export_path}/upload_id="), "upload_id")
    export_manifest(spark, output_dir).upsert(
        upload_counts.withColumn("location", location)
    )


def summarize_uploads(lines: DataFrame) -> DataFrame:
    """Return one row per upload with its missing input columns and line counts by status."""
    statuses = ("malformed", "invalid", "accepted")
    counts = (
        parse_uploads(lines)
        .groupBy("upload_id", "positions")
        .agg(
            F.count("verdict").alias("data_lines"),
            *(
                F.count_if(F.col("verdict") == status).alias(f"{status}_lines")
                for status in statuses
            ),
        )
    )
    missing_conditions = {
        name: F.coalesce(F.col("positions")[i], F.lit(-1)) < 0
        for i, name in enumerate(INPUTS)
    }
    return counts.select(
        "upload_id",
        matching_condition_names(missing_conditions).alias("missing_inputs"),
        "data_lines",
        *(f"{status}_lines" for status in statuses),
    )


def upload_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid row of the uploaded files, and export and log the results."""
    output_dir = new_run_dir(spark, "uploads")
    lines = read_table(spark, data_dir, "upload_lines")
    log = PredictionLog(spark, f"{output_dir}/prediction_log")
    return score_uploads(lines, load_saved_scorecard(spark, data_dir), output_dir, log)


def upload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of each upload were accepted and why the rest were skipped."""
    return summarize_uploads(read_table(spark, data_dir, "upload_lines"))
