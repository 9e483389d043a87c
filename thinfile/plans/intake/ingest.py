"""Ingest raw applicant files and diagnose schema mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.numbers import sum_columns, finite, parse_number, whole
from thinfile.operators.parsing import parse_applicant_lines, split_applicant_lines
from thinfile.schema import RECORD_COLUMNS, RECORD_TYPES
from thinfile.sources.append_table import AppendTable
from thinfile.sources.tables import read_table
from thinfile.workspace import cached, new_run_dir

LINE_KEY = ("file_name", "line_no", "line_digest")

_OUTPUT_COLUMNS = ("applicant_id", "file_name", "line_no")


def ingest_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Append parsed records to `output_dir/applicants` and raw malformed lines to `quarantine`.

    Lines already in either table are skipped, so the job can be rerun after a failure or when new
    files arrive. Lines are keyed by file name, line number and digest, so changed lines in a
    redelivered file are loaded as new. A numeric cell that cannot be parsed as its column's type
    is loaded as null and counted in `bad_cells`. Returns every line ingested so far, with its
    `status`.
    """
    if "line_digest" not in lines.columns:
        lines = lines.withColumn("line_digest", F.xxhash64("line_id", "csv_line"))
    applicants_table = AppendTable(
        lines.sparkSession, f"{output_dir}/applicants", LINE_KEY
    )
    quarantine_table = AppendTable(
        lines.sparkSession, f"{output_dir}/quarantine", LINE_KEY
    )

    bad_cells = sum_columns(
        ((F.get("cells", position) != "") & F.col(name).isNull()).cast("int")
        for position, name in enumerate(RECORD_COLUMNS)
    )
    malformed_line = F.when(F.col("cells").isNull(), F.col("csv_line"))
    parsed = parse_applicant_lines(lines).select(
        "applicant_id",
        *LINE_KEY,
        bad_cells.alias("bad_cells"),
        *RECORD_COLUMNS,
        malformed_line.alias("csv_line"),
    )
    with cached(parsed):
        is_malformed = F.col("csv_line").isNotNull()
        applicants_table.append_unseen(parsed.filter(~is_malformed).drop("csv_line"))
        quarantine_table.append_unseen(
            parsed.filter(is_malformed).drop("bad_cells", *RECORD_COLUMNS)
        )

    loaded = applicants_table.read().withColumn("status", F.lit("loaded"))
    malformed = quarantine_table.read().withColumn("status", F.lit("malformed"))
    ingested = loaded.unionByName(malformed, allowMissingColumns=True)
    return ingested.select(*_OUTPUT_COLUMNS, "status", "bad_cells", *RECORD_COLUMNS)


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count cells by type for each file and column, and check the types against the schema."""
    cells = split_applicant_lines(lines).select(
        "file_name", F.posexplode("cells").alias("position", "cell")
    )
    counts = (
        cells.withColumn("number", parse_number(F.col("cell")))
        .groupBy("file_name", "position")
        .agg(
            F.count_if(F.col("cell") == "").alias("empty_cells"),
            F.count_if(F.col("cell") != "").alias("filled_cells"),
            F.count(finite(F.col("number"))).alias("number_cells"),
            F.count(whole(F.col("number"))).alias("int_cells"),
        )
    )
    double_cells = F.col("number_cells") - F.col("int_cells")
    text_cells = F.col("filled_cells") - F.col("number_cells")
    inferred_type = (
        F.when((text_cells > 0) | (F.col("filled_cells") == 0), "string")
        .when(double_cells > 0, "double")
        .otherwise("int")
    )
    declared_type = F.lit(list(RECORD_TYPES.values()))[F.col("position")]
    mismatch_count = F.when(declared_type == "int", text_cells + double_cells).when(
        declared_type == "double", text_cells
    )
    return counts.select(
        "file_name",
        F.lit(list(RECORD_COLUMNS))[F.col("position")].alias("column_name"),
        "empty_cells",
        "int_cells",
        double_cells.alias("double_cells"),
        text_cells.alias("text_cells"),
        inferred_type.alias("inferred_type"),
        (mismatch_count.otherwise(0) == 0).alias("fits_schema"),
    )


def raw_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw applicant files into a typed table and quarantine malformed lines."""
    lines = read_table(spark, data_dir, "applicant_lines", spread=True)
    return ingest_lines(lines, new_run_dir(spark, "ingest"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw file's column types and flag schema mismatches."""
    return infer_column_types(
        read_table(spark, data_dir, "applicant_lines", spread=True)
    )
