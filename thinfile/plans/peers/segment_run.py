"""End-to-end peer comparison pipeline that reads raw CSV and writes tables and a run report."""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from thinfile.functions.features import analysis_features
from thinfile.operators.cleaning import impute_missing_values, compute_approx_medians
from thinfile.operators.parsing import parse_applicant_records
from thinfile.plans.peers.benchmarks import (
    PeerBenchmarks,
    get_top_applicants_by_location,
    summarize_locations,
)
from thinfile.schema import LOCATION
from thinfile.sources import files
from thinfile.sources.csv_files import read_applicant_lines
from thinfile.sources.tables import table_location
from thinfile.workspace import cached, new_run_dir

RUN_REPORT_NAME = "run_report.json"


def run_peer_segments(
    spark: SparkSession, source_path: str, output_dir: str, *, cache: bool = True
) -> dict[str, Any]:
    """Compare the applicants at `source_path` with their peers, and return the run report.

    Overwrites the following in `output_dir`:

    - `enriched_customers` (Parquet): every applicant with features and peer benchmarks;
    - `top_segments` (JSON Lines): the top applicants per location, sorted by location and rank;
    - `location_summary` (JSON Lines): row count, mean signal and mean relative income per location;
    - `run_report.json`: status `running`, then `completed` with row counts and output paths,
      or `failed` with the error, which is re-raised.

    Without `cache`, the lines are reparsed on each pass.
    """
    run_metadata = {
        "source": source_path,
        "application": spark.sparkContext.applicationId,
        "started_at": _utc_now_iso(),
    }

    def write_report(status: str, **details: Any) -> dict[str, Any]:
        report = {"status": status, **run_metadata, **details}
        files.write_json(spark, f"{output_dir}/{RUN_REPORT_NAME}", report)
        return report

    write_report("running")
    try:
        result = _write_outputs(
            read_applicant_lines(spark, source_path), output_dir, cache
        )
    except Exception as error:
        write_report("failed", finished_at=_utc_now_iso(), error=str(error))
        raise
    return write_report("completed", finished_at=_utc_now_iso(), **result)


def _utc_now_iso() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="seconds")


def _write_outputs(lines: DataFrame, output_dir: str, cache: bool) -> dict[str, Any]:
    output_paths = {
        name: f"{output_dir}/{name}"
        for name in ("enriched_customers", "top_segments", "location_summary")
    }
    with cached(parse_applicant_records(lines), enabled=cache) as records:
        cleaned = impute_missing_values(records, compute_approx_medians(records))
        benchmarks = PeerBenchmarks(cleaned)
        with_benchmarks = benchmarks.compare(cleaned.withColumns(analysis_features()))
        with_benchmarks.write.parquet(
            output_paths["enriched_customers"], mode="overwrite"
        )

    reader = lines.sparkSession.read.schema(with_benchmarks.schema)
    enriched = reader.parquet(output_paths["enriched_customers"])
    reports = {
        "top_segments": get_top_applicants_by_location(enriched).orderBy(
            LOCATION, "segment_rank"
        ),
        "location_summary": summarize_locations(benchmarks.by_location.table).orderBy(
            LOCATION
        ),
    }
    for name, df in reports.items():
        df.write.json(output_paths[name], mode="overwrite", ignoreNullFields=False)
    counts = {"raw_rows": benchmarks.population(), "transformed_rows": enriched.count()}
    return {**counts, "outputs": output_paths}


def peer_segment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the peer comparison on the raw applicant files and return the enriched output table."""
    source_path = table_location(data_dir, "applicant_lines")
    report = run_peer_segments(spark, source_path, new_run_dir(spark, "segments"))
    return spark.read.parquet(report["outputs"]["enriched_customers"])
