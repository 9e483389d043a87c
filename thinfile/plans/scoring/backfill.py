"""Backfill that rescores the prediction history with the current model."""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.risk import risk_category, risk_score
from thinfile.functions.times import utc_month
from thinfile.functions.validation import is_valid
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.sources.journal import Journal
from thinfile.sources.tables import read_table
from thinfile.workspace import new_run_dir


def rescore_history(history: DataFrame, model: Model) -> DataFrame:
    """Return the old and new score and risk band for each past prediction with valid inputs."""
    old_score = risk_score(F.col("logged_probability"))
    rescored = with_score_columns(history.filter(is_valid()), model).select(
        "prediction_id",
        "created_at",
        utc_month("created_at").alias("log_month"),
        old_score.alias("old_score"),
        F.col("risk_score").alias("new_score"),
        risk_category(old_score).alias("old_category"),
        F.col("risk_category").alias("new_category"),
    )
    return rescored.withColumn(
        "band_changed", F.col("old_category") != F.col("new_category")
    )


class Backfill:
    """Resumable backfill of `rescored_history` in `output_dir`, one monthly partition at a time."""

    def __init__(self, history: DataFrame, model: Model, output_dir: str) -> None:
        self._spark = history.sparkSession
        self._history = history
        self._rescored = rescore_history(history, model)
        self._location = f"{output_dir}/rescored_history"
        self._progress = Journal(
            self._spark, f"{self._location}/_progress", {"finished": []}
        )

    def run(self) -> list[date]:
        """Write the pending months, oldest first, and return them.

        Progress is committed after each month, so an interruption loses at most one month of work.
        """
        months = self._history.select(utc_month("created_at")).distinct().collect()
        pending = sorted({month for (month,) in months} - self.finished_months())
        # This creates the table directory, so that it can be read even if the history is empty.
        self._record(self.finished_months())
        for month in pending:
            self._write(month)
        return pending

    def redo(self, month: date) -> None:
        """Overwrite one month's partition, finished or not, leaving the others unchanged."""
        month = month.replace(day=1)
        self._record(self.finished_months() - {month})
        self._write(month)

    def read(self) -> DataFrame:
        """Read the rows written so far."""
        schema = self._rescored.drop("created_at").schema
        return (
            self._spark.read.schema(schema)
            .parquet(self._location)
            .select(*schema.names)
        )

    def finished_months(self) -> set[date]:
        """Return the start dates of the finished months, which a resumed run skips."""
        return set(map(date.fromisoformat, self._progress.latest()["finished"]))

    def _record(self, finished: set[date]) -> None:
        months = sorted(month.isoformat() for month in finished)
        self._progress.advance(self._progress.latest(), finished=months)

    def _write(self, month: date) -> None:
        # Filter on a timestamp range, not the derived month, so the scan skips other months' files.
        created_at = F.col("created_at")
        next_month = (month + timedelta(days=31)).replace(day=1)
        in_month = (created_at >= _utc_midnight(month)) & (
            created_at < _utc_midnight(next_month)
        )
        writer = self._rescored.filter(in_month).drop("created_at", "log_month").write
        writer.parquet(f"{self._location}/log_month={month}", mode="overwrite")
        self._record(self.finished_months() | {month})


def _utc_midnight(day: date) -> Column:
    return F.timestamp_seconds(F.lit(calendar.timegm(day.timetuple())))


def history_rescore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full prediction history with the served model and flag risk band changes."""
    backfill = Backfill(
        read_table(spark, data_dir, "prediction_history"),
        load_saved_scorecard(spark, data_dir),
        new_run_dir(spark, "backfill"),
    )
    backfill.run()
    return backfill.read()
