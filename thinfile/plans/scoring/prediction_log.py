"""Append-only log of the timestamp, inputs and results of every prediction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.risk import RESULT_COLUMNS, scoring_results
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.operators.ordering import number_rows_without_shuffle
from thinfile.operators.parsing import parse_requests
from thinfile.schema import INPUTS
from thinfile.sources.append_table import AppendTable
from thinfile.sources.journal import Journal
from thinfile.sources.tables import read_table
from thinfile.workspace import checkpoint_dataframe, new_run_dir

ORIGINS = ("history", "request", "upload", "single")


class PredictionLog:
    """An append-only table at `location`, created on first write.

    `origin` is one of `ORIGINS`; `source_id` and `source_line` identify the source prediction,
    request or uploaded line. Each source record is logged once, even if a job is rerun. Every
    entry has a unique, monotonically increasing `prediction_id`. Origins are stored separately,
    so appending to one never scans another.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._entries = {
            origin: AppendTable(
                spark, f"{location}/{origin}", ["source_id", "source_line"]
            )
            for origin in ORIGINS
        }
        self._ids = Journal(
            spark, f"{location}/_ids", {"last_id": 0, "history": "absent"}
        )

    def read(self) -> DataFrame:
        """Return the entries from all origins."""
        origin_dfs = [
            table.read() for table in self._entries.values() if table.exists()
        ]
        if not origin_dfs:
            raise FileNotFoundError("Nothing has been written to the prediction log")
        return reduce(DataFrame.unionByName, origin_dfs)

    def start_from(self, history: DataFrame) -> None:
        """Backfill from a legacy service's log, preserving its IDs. No-op if already complete."""
        id_state = self._ids.latest()
        if id_state["history"] == "complete":
            return
        if id_state["history"] == "absent":
            if id_state["last_id"]:
                raise ValueError(
                    "The log has given out ids that the history's could repeat"
                )
            last_id = history.agg(F.max("prediction_id")).first()[0] or 0
            self._ids.advance(id_state, last_id=last_id, history="reserved")
        scored = history.withColumns(scoring_results(F.col("logged_probability")))
        columns = _entry_columns(
            "history", F.col("prediction_id"), F.lit(0), F.col("created_at")
        )
        self._entries["history"].append_unseen(scored.select("prediction_id", *columns))
        self._ids.advance(self._ids.latest(), history="complete")

    def add_requests(self, parsed_requests: DataFrame, model: Model) -> None:
        """Score and log the valid parsed requests, using `received_at` as the timestamp."""
        valid_requests = parsed_requests.filter("is_valid").select(
            "request_id", "received_at", *INPUTS
        )
        columns = _entry_columns(
            "request", F.col("request_id"), F.lit(0), F.col("received_at")
        )
        entries = with_score_columns(valid_requests.distinct(), model).select(*columns)
        self._append("request", checkpoint_dataframe(entries.orderBy("source_id")))

    def add_uploads(self, scored_lines: DataFrame) -> None:
        """Log scored, checkpointed upload lines with the current timestamp."""
        now = F.current_timestamp()
        columns = _entry_columns("upload", F.col("upload_id"), F.col("line_no"), now)
        self._append("upload", scored_lines.select(*columns))

    def add_single(self, scored: DataFrame) -> int:
        """Log one new prediction with the current timestamp and return its ID."""
        prediction_id = self._reserve_ids(1) + 1
        id_column = F.lit(prediction_id).cast("bigint").alias("prediction_id")
        columns = _entry_columns("single", id_column, F.lit(0), F.current_timestamp())
        self._entries["single"].append(scored.select(id_column, *columns))
        return prediction_id

    def _append(self, origin: str, checkpointed: DataFrame) -> None:
        table = self._entries[origin]
        unseen = table.unseen(checkpointed)
        new_entries = (
            checkpointed if unseen is checkpointed else checkpoint_dataframe(unseen)
        )
        row_number, count = number_rows_without_shuffle(new_entries)
        if count or not table.exists():
            prediction_id = (row_number + self._reserve_ids(count)).alias(
                "prediction_id"
            )
            table.append(new_entries.select(prediction_id, "*"))

    def _reserve_ids(self, count: int) -> int:
        """Reserve `count` IDs and return the last ID before the reserved range.

        A failed append leaves a gap in the sequence but never causes a collision.
        """
        id_state = self._ids.latest()
        self._ids.advance(id_state, last_id=id_state["last_id"] + count)
        return id_state["last_id"]


def _entry_columns(
    origin: str, source_id: Column, source_line: Column, created_at: Column
) -> list[Column | str]:
    return [
        F.lit(origin).alias("origin"),
        source_id.alias("source_id"),
        source_line.alias("source_line"),
        created_at.alias("created_at"),
        *INPUTS,
        *RESULT_COLUMNS,
    ]


def extend_log(
    history: DataFrame, requests: DataFrame, model: Model, location: str
) -> DataFrame:
    """Backfill the log at `location` from `history`, append scored requests and return the log."""
    log = PredictionLog(history.sparkSession, location)
    log.start_from(history)
    log.add_requests(parse_requests(requests), model)
    return log.read().select(
        "origin", "source_id", "prediction_id", "created_at", *INPUTS, *RESULT_COLUMNS
    )


def prediction_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly scored requests to the log of historical predictions."""
    return extend_log(
        read_table(spark, data_dir, "prediction_history"),
        read_table(spark, data_dir, "score_requests", spread=True),
        load_saved_scorecard(spark, data_dir),
        new_run_dir(spark, "prediction-log"),
    )
