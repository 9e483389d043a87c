"""Sequential, resumable execution of corpus pipeline stages."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from thinfile.llm.corpus import read_corpus
from thinfile.sources import files
from thinfile.sources.journal import Journal

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    run_dir: str,
) -> DataFrame:
    """Apply named stages to the `documents` table in `data_dir` and return the final output.

    Each stage's output is written to `run_dir` as Parquet and read back for the next stage. A stage
    is committed once it is recorded in the journal, so a rerun resumes after the last completed
    stage and ignores partial output. Raises `ValueError` if `run_dir` holds a run with a different
    source directory or different stages. Changes to the data in `data_dir` are not detected.
    """
    journal = _journal(spark, run_dir)
    source = files.get_qualified_uri(spark, data_dir)
    state = journal.latest()
    completed = [entry["stage"] for entry in state["stages"]]
    planned = [name for name, _ in stages]
    if state.get("source", source) != source or completed != planned[: len(completed)]:
        raise ValueError(f"{run_dir} holds another run; choose a new folder")

    def read_latest_output() -> DataFrame:
        if not state["stages"]:
            return read_corpus(spark, data_dir)
        return spark.read.parquet(f"{run_dir}/{state['stages'][-1]['table']}")

    for name, stage in stages[len(completed) :]:
        docs = read_latest_output()
        output_path = files.generate_folder_path(run_dir, name)
        stage(spark, docs, data_dir).write.parquet(output_path)
        entry = {
            "stage": name,
            "table": output_path.rpartition("/")[2],
            "rows_in": docs.count(),
            "rows_out": spark.read.parquet(output_path).count(),
        }
        journal.advance(state, source=source, stages=[*state["stages"], entry])
        state = journal.latest()
    return read_latest_output()


def build_stage_report(spark: SparkSession, run_dir: str) -> list[dict[str, Any]]:
    """Return the `stage` name, output `table`, `rows_in` and `rows_out` of each completed stage."""
    return _journal(spark, run_dir).latest()["stages"]


def _journal(spark: SparkSession, run_dir: str) -> Journal:
    return Journal(spark, f"{run_dir}/_journal", {"stages": []})
