"""Features and peer benchmarks for files with extra columns, such as a customer number."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.features import analysis_features, derived_features
from thinfile.operators.cleaning import impute_missing_values, compute_approx_medians
from thinfile.operators.parsing import parse_lines_by_header
from thinfile.plans.intake.feature_table import FEATURE_TABLE_NAME
from thinfile.plans.peers.benchmarks import PeerBenchmarks
from thinfile.plans.peers.segment_run import RUN_REPORT_NAME
from thinfile.schema import RECORD_COLUMNS
from thinfile.sources import files
from thinfile.sources.csv_files import read_upload_lines, write_csv
from thinfile.sources.tables import table_location
from thinfile.workspace import cached, new_run_dir


def parse_records_by_header(lines: DataFrame) -> DataFrame:
    """Parse lines into records using each file's header, preserving `extra_cells`.

    Drops empty lines, repeated headers and lines that do not conform to the header.
    """
    parsed = parse_lines_by_header(lines, RECORD_COLUMNS)
    is_record = F.col("fits_header") & ~F.col("csv_line").isin("", F.col("header_line"))
    return parsed.filter(is_record).select(
        "upload_id", "line_no", *RECORD_COLUMNS, "extra_cells"
    )


def enrich_files_with_headers(
    spark: SparkSession, source_path: str, output_dir: str, *, cache: bool = True
) -> dict[str, Any]:
    """Parse each file at `source_path` by its own header, clean and enrich it, and return a report.

    Overwrites `applicant_features` (CSV), `enriched_customers` (Parquet) and the run report in
    `output_dir`. Both tables preserve extra columns as `name=cell` entries in `extra_cells`, which
    is serialized as a JSON array in the CSV. Without `cache`, the files are reparsed on each pass.
    """
    with cached(
        parse_records_by_header(read_upload_lines(spark, source_path)), enabled=cache
    ) as records:
        cleaned = impute_missing_values(records, compute_approx_medians(records))
        features = cleaned.withColumns(
            {"extra_cells": F.to_json("extra_cells"), **derived_features()}
        )
        output_paths = {
            FEATURE_TABLE_NAME: write_csv(features, output_dir, FEATURE_TABLE_NAME),
            "enriched_customers": f"{output_dir}/enriched_customers",
        }
        benchmarks = PeerBenchmarks(cleaned)
        enriched = benchmarks.compare(cleaned.withColumns(analysis_features()))
        enriched.write.parquet(output_paths["enriched_customers"], mode="overwrite")
    written_count = (
        spark.read.schema(enriched.schema)
        .parquet(output_paths["enriched_customers"])
        .count()
    )
    report = {
        "raw_rows": benchmarks.population(),
        "transformed_rows": written_count,
        "outputs": output_paths,
    }
    files.write_json(spark, f"{output_dir}/{RUN_REPORT_NAME}", report)
    return report


def extra_columns_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the uploaded files, preserving extra columns so that results can be joined back."""
    source_path = table_location(data_dir, "upload_lines")
    report = enrich_files_with_headers(
        spark, source_path, new_run_dir(spark, "extra-columns")
    )
    return spark.read.parquet(report["outputs"]["enriched_customers"])
