"""Erase the personal data of deleted applicants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.operators.lookup import Lookup
from thinfile.plans.intake.updates import UPDATE_ORDER, get_latest_updates
from thinfile.sources import files
from thinfile.sources.tables import read_table, table_location
from thinfile.workspace import new_run_dir

RECEIPT = "erasure_receipt"

# Maps each table containing personal data to its row count column in the receipt.
RECEIPT_COLUMNS = {
    "applicants": "applicant_rows",
    "applicant_updates": "update_rows",
    "score_requests": "request_rows",
    "prediction_history": "prediction_rows",
    "loan_outcomes": "outcome_rows",
}


def erase_deleted_applicants(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Copy the tables containing personal data to `output_dir`, excluding deleted applicants.

    An applicant is erased if their latest update is a deletion. All rows with their id are removed,
    along with the loan outcomes of their predictions. Returns the receipt, which is written next to
    the tables and lists each applicant's deletion time and the rows removed per table.

    Only ids and deletion times of erased rows are ever written, even to checkpoints. The source is
    not modified, so the job is idempotent and safe to rerun after an interruption.
    """
    if files.get_qualified_uri(spark, output_dir) == files.get_qualified_uri(
        spark, data_dir
    ):
        raise ValueError("The erased copies need a folder of their own")
    tables = {name: read_table(spark, data_dir, name) for name in RECEIPT_COLUMNS}
    updates = tables["applicant_updates"].select(
        "applicant_id", *UPDATE_ORDER, "is_deleted"
    )
    deletions = get_latest_updates(updates).filter("is_deleted")
    deleted_applicants = Lookup(
        deletions.select("applicant_id", "updated_at"), ["applicant_id"]
    )
    prediction_keys = tables["prediction_history"].select(
        "prediction_id", "applicant_id"
    )
    deleted_predictions = Lookup(
        deleted_applicants.join(prediction_keys, "inner"), ["prediction_id"]
    )

    removed_dfs = []
    for name, df in tables.items():
        lookup = deleted_predictions if name == "loan_outcomes" else deleted_applicants
        lookup.join(df, "left_anti").write.parquet(
            table_location(output_dir, name), mode="overwrite"
        )
        matched = lookup.join(df.select(*lookup.key), "inner")
        removed_dfs.append(
            matched.select("applicant_id", "updated_at", F.lit(name).alias("table"))
        )

    counts = (
        F.count_if(F.col("table") == name).alias(column)
        for name, column in RECEIPT_COLUMNS.items()
    )
    by_applicant = reduce(DataFrame.union, removed_dfs).groupBy(
        "applicant_id", "updated_at"
    )
    receipt = by_applicant.agg(*counts).withColumnRenamed("updated_at", "deleted_at")
    receipt.write.parquet(table_location(output_dir, RECEIPT), mode="overwrite")
    return spark.read.parquet(table_location(output_dir, RECEIPT))


def deleted_applicant_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the personal data tables without deleted applicants and return the erasure receipt."""
    return erase_deleted_applicants(spark, data_dir, new_run_dir(spark, "erasure"))
