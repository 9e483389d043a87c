"""Incremental updates to a stored score table, without rescoring unchanged applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.functions.validation import is_valid
from thinfile.models.scorecard import load_saved_scorecard
from thinfile.models.serving import Model, with_score_columns
from thinfile.plans.intake.updates import (
    UPDATE_ORDER,
    to_initial_versions,
    get_latest_updates,
)
from thinfile.sources.keyed_table import KeyedTable
from thinfile.sources.tables import read_table
from thinfile.workspace import checkpoint_dataframe, new_run_dir

_STORED_COLUMNS = ("applicant_id", "risk_score", *UPDATE_ORDER)


class ScoreTable:
    """Stores one model's score for every valid applicant.

    Removing a score leaves a versioned tombstone, so a late-arriving older update cannot
    restore it.
    """

    def __init__(self, spark: SparkSession, location: str, model: Model) -> None:
        self._table = KeyedTable(spark, location, ["applicant_id"])
        self._location = location
        self._model = model

    def start(self, applicants: DataFrame) -> None:
        """Initialize the table with the valid applicants' scores. No-op if it already exists."""
        if not self._table.exists():
            self._table.upsert(
                self._score(to_initial_versions(applicants.filter(is_valid())))
            )

    def apply(self, updates: DataFrame) -> DataFrame:
        """Rescore the updated applicants and return their score changes.

        The change log is written to `changes/version=...` before the scores are committed, so it
        survives a crash. Later runs never overwrite the change log of a committed version.
        """
        latest_scores = self._score(get_latest_updates(updates))
        compared = checkpoint_dataframe(
            self._table.compare(latest_scores, UPDATE_ORDER)
        )

        old_score = F.col("stored.risk_score")
        new_score = F.when(F.col("is_newer"), F.col("risk_score")).otherwise(old_score)
        change_kind = (
            F.when(old_score.eqNullSafe(new_score), "unchanged")
            .when(old_score.isNull(), "added")
            .when(new_score.isNull(), "removed")
            .otherwise("changed")
        )
        changes = compared.select(
            "applicant_id",
            old_score.alias("old_score"),
            new_score.alias("new_score"),
            change_kind.alias("change_kind"),
        )
        changes.write.parquet(self.changes_location(self.version + 1), mode="overwrite")
        self._table.upsert(compared.filter("is_newer").select(*_STORED_COLUMNS))
        return changes

    @property
    def version(self) -> int:
        """The current table version: 1 after initialization, incremented by each `apply`."""
        return self._table.version

    def changes_location(self, version: int) -> str:
        """Return the path of the change log for `version`."""
        return f"{self._location}/changes/version={version}"

    def current(self) -> DataFrame:
        """Return `applicant_id` and `risk_score` for every applicant with a score."""
        return self._table.read().select("applicant_id", "risk_score").dropna()

    def _score(self, versions: DataFrame) -> DataFrame:
        flagged = versions.withColumn("has_score", ~F.col("is_deleted") & is_valid())
        score = F.when(F.col("has_score"), F.col("risk_score"))
        scored = with_score_columns(flagged, self._model).withColumn(
            "risk_score", score
        )
        return scored.select(*_STORED_COLUMNS)


def rescore_updates(
    applicants: DataFrame, updates: DataFrame, model: Model, location: str
) -> DataFrame:
    """Apply updates to the score table at `location` and return the changes.

    The table is initialized from `applicants` if it does not exist.
    """
    table = ScoreTable(applicants.sparkSession, location, model)
    table.start(applicants)
    return table.apply(updates)


def incremental_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update a stored score table and return the score changes."""
    return rescore_updates(
        read_table(spark, data_dir, "applicants"),
        read_table(spark, data_dir, "applicant_updates"),
        load_saved_scorecard(spark, data_dir),
        new_run_dir(spark, "scores"),
    )
