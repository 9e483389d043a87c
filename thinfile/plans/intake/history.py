"""Maintain applicant version history with validity periods (SCD Type 2) for auditing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.operators.latest import latest_per_key
from thinfile.operators.ordering import (
    partition_by_range,
    with_previous,
    with_running_totals,
)
from thinfile.plans.intake.updates import to_initial_versions
from thinfile.schema import RECORD_COLUMNS
from thinfile.sources.keyed_table import KeyedTable
from thinfile.sources.tables import read_table
from thinfile.workspace import checkpoint_dataframe, new_run_dir

_APPLICANT_KEY = ("applicant_id",)
_EVENT_KEY = (*_APPLICANT_KEY, "instant")
_MIN_EVENT_MICROS = -(2**63)


class VersionHistory:
    """History table of applicant events: initial records, later versions and deletions.

    A merge reprocesses only the affected applicants and writes only the changed rows, in a single
    upsert. Merges are idempotent, and updates may arrive in any order and in any batches.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = KeyedTable(spark, location, _EVENT_KEY)

    def start(self, applicants: DataFrame) -> None:
        """Load the applicants as initial versions, unless the history already exists."""
        if not self._table.exists():
            null_timestamp = F.lit(None).cast("timestamp")
            scd_columns = {
                "version_no": F.lit(1).cast("long"),
                "valid_to": null_timestamp,
            }
            self._table.upsert(
                _to_events(to_initial_versions(applicants)).withColumns(scd_columns)
            )

    def merge(self, updates: DataFrame) -> None:
        """Merge updates into the history, breaking timestamp ties by highest `update_id`."""
        incoming = checkpoint_dataframe(_to_events(updates))
        existing = self._table.rows_for(incoming, by=_APPLICANT_KEY)
        combined = existing.unionByName(incoming, allowMissingColumns=True)
        versions = combined.withColumn(
            "versions", F.when(~F.col("is_deleted"), 1).otherwise(0)
        )

        # All steps order events newest first so that they share one shuffle.
        newest_first = F.bitwise_not("instant")
        deduplicate = partial(latest_per_key, version=["update_id", "version_no"])
        events, partitioning = partition_by_range(
            versions, by="applicant_id", order=newest_first, one_per_key=deduplicate
        )
        window_args = {
            "by": _APPLICANT_KEY,
            "order": [newest_first],
            "cut": partitioning,
        }
        with_end_times = with_previous(events, "valid_from", **window_args)
        with_counts = with_running_totals(with_end_times, ["versions"], **window_args)
        newer_count = F.col("versions_so_far") - F.col("versions")
        scd_columns = {
            "version_no": F.col("versions_total") - newer_count,
            "valid_to": F.col("previous"),
        }
        is_unchanged = F.struct(*scd_columns) == F.struct(*scd_columns.values())
        self._table.upsert(
            with_counts.filter(~is_unchanged)
            .withColumns(scd_columns)
            .select(*existing.columns)
        )

    def read(self) -> DataFrame:
        """Return one row per version, valid over `[valid_from, valid_to)`. Null means unbounded."""
        versions = self._table.read(unique=True).filter(~F.col("is_deleted"))
        return versions.select(
            "applicant_id",
            "version_no",
            "update_id",
            "valid_from",
            "valid_to",
            *RECORD_COLUMNS,
        )


def merge_history_updates(
    applicants: DataFrame, updates: DataFrame, location: str
) -> DataFrame:
    """Initialize the history from `applicants` if needed, merge updates, and return it."""
    history = VersionHistory(applicants.sparkSession, location)
    history.start(applicants)
    history.merge(updates)
    return history.read()


def applicant_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every version of each applicant's record with its validity period."""
    return merge_history_updates(
        read_table(spark, data_dir, "applicants"),
        read_table(spark, data_dir, "applicant_updates"),
        new_run_dir(spark, "history"),
    )


def _to_events(updates: DataFrame) -> DataFrame:
    return updates.select(
        "applicant_id",
        F.coalesce(F.unix_micros("updated_at"), F.lit(_MIN_EVENT_MICROS)).alias(
            "instant"
        ),
        "update_id",
        F.col("updated_at").alias("valid_from"),
        "is_deleted",
        *RECORD_COLUMNS,
    )
