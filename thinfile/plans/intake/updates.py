"""Apply inserts, updates and deletes to the applicant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.operators.latest import latest_per_key
from thinfile.schema import RECORD_COLUMNS
from thinfile.sources.keyed_table import KeyedTable
from thinfile.sources.tables import read_table
from thinfile.workspace import new_run_dir

UPDATE_ORDER = ("updated_at", "update_id")
VERSION_COLUMNS = ("applicant_id", *RECORD_COLUMNS, *UPDATE_ORDER, "is_deleted")


def to_initial_versions(applicants: DataFrame) -> DataFrame:
    """Convert applicants to the update schema, as versions that sort before any real update."""
    return applicants.withColumns(
        {
            "updated_at": F.lit(None).cast("timestamp"),
            "update_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each applicant, breaking ties by highest `update_id`."""
    return latest_per_key(updates, ["applicant_id"], UPDATE_ORDER)


class ApplicantTable:
    """Table holding the latest version of each applicant.

    Deletions are stored as tombstones, which take precedence over older, late-arriving updates.
    Updates are therefore idempotent and may be applied in any order and in any batches.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = KeyedTable(spark, location, ["applicant_id"])

    def start(self, applicants: DataFrame) -> None:
        """Load the initial snapshot, unless the table already exists."""
        if not self._table.exists():
            self._table.upsert(to_initial_versions(applicants).select(*VERSION_COLUMNS))

    def changes(self, updates: DataFrame) -> DataFrame:
        """Return updates newer than the stored version, each with the replaced row in `stored`."""
        compared = self._table.compare(get_latest_updates(updates), UPDATE_ORDER)
        return compared.filter("is_newer")

    def commit(self, changes: DataFrame, batch_id: int | None = None) -> None:
        """Upsert the rows returned by `changes`."""
        self._table.upsert(changes.select(*VERSION_COLUMNS), batch_id)

    def current(self) -> DataFrame:
        """Return non-deleted applicants with the time of their last update."""
        active = self._table.read().filter(~F.col("is_deleted"))
        return active.select("applicant_id", *RECORD_COLUMNS, "updated_at")


def merge_updates(
    applicants: DataFrame, updates: DataFrame, location: str
) -> DataFrame:
    """Initialize the table from `applicants` if needed, merge updates, and return current rows."""
    table = ApplicantTable(applicants.sparkSession, location)
    table.start(applicants)
    table.commit(table.changes(updates))
    return table.current()


def applicant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all updates into a stored copy of the applicants table."""
    return merge_updates(
        read_table(spark, data_dir, "applicants"),
        read_table(spark, data_dir, "applicant_updates"),
        new_run_dir(spark, "applicants"),
    )
