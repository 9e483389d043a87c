"""Join the prediction and repayment report streams to track prediction accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thinfile.functions.metrics import predict_label
from thinfile.functions.times import MICROS_PER_DAY, micros_between
from thinfile.functions.validation import is_labelled
from thinfile.operators.lookup import Lookup
from thinfile.schema import LABEL
from thinfile.sources.append_table import AppendTable
from thinfile.sources.tables import stream_table
from thinfile.streaming.runner import StreamingJob
from thinfile.workspace import cached, checkpoint_dataframe, new_run_dir

REPORTING_WINDOW_DAYS = 180

_PREDICTION_KEY = ("prediction_id",)
_REPORT_KEY = ("prediction_id", "outcome_id")
_PREDICTION_COLUMNS = (
    "prediction_id",
    "created_at",
    "model_version",
    "logged_probability",
)
_REPORT_COLUMNS = ("outcome_id", "prediction_id", "reported_at", LABEL)


class OutcomeMatcher(StreamingJob):
    """Joins each labelled report to its prediction, if reported within 180 days after it.

    Either side may arrive first, and arbitrarily late. A stream-stream join would need unbounded
    state for both streams and would shuffle all reports for a prediction to one task. Predictions
    and pending (unmatched) reports are stored in Parquet tables instead. Matched reports are
    removed from the pending table at its next compaction.
    """

    def start(self, predictions: DataFrame, reports: DataFrame) -> StreamingQuery:
        """Start the streaming query over the union of predictions and labelled reports."""
        labelled_df = reports.filter(is_labelled()).select(*_REPORT_COLUMNS)
        combined_df = predictions.select(*_PREDICTION_COLUMNS).unionByName(
            labelled_df, True
        )
        return self._run(combined_df, self._match)

    def read(self) -> DataFrame:
        """Return one row per matched report."""
        return self._matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = AppendTable(
            self.spark, f"{self.folder}/predictions", _PREDICTION_KEY
        )

        def drop_matched(reports: DataFrame) -> DataFrame:
            # Keep reports whose prediction arrived in this batch, in case the batch is replayed.
            prior_predictions = predictions.rows_for(reports).filter(
                F.col("batch_id") < batch_id
            )
            return Lookup(prior_predictions, _PREDICTION_KEY).join(reports, "left_anti")

        pending = AppendTable(
            self.spark, f"{self.folder}/waiting_reports", _REPORT_KEY, drop_matched
        )
        with cached(batch_df):
            is_report = F.col("outcome_id").isNotNull()
            new_predictions = batch_df.filter(~is_report).select(*_PREDICTION_COLUMNS)
            predictions.append_unseen(
                new_predictions.withColumn("batch_id", F.lit(batch_id))
            )
            candidates = batch_df.filter(is_report).select(*_REPORT_COLUMNS)
            if pending.exists():
                candidates = candidates.union(pending.rows_for(new_predictions))
            candidates = checkpoint_dataframe(candidates.distinct())

        lookup = Lookup(predictions.rows_for(candidates), _PREDICTION_KEY)
        pending.append_unseen(lookup.join(candidates, "left_anti"))
        self._matches.append_unseen(
            _select_outcomes_in_window(lookup.join(candidates, "inner"))
        )

    @property
    def _matches(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/matches", ["outcome_id"])


def _select_outcomes_in_window(joined_df: DataFrame) -> DataFrame:
    elapsed = micros_between("created_at", "reported_at")
    predicted = predict_label(F.col("logged_probability"))
    return joined_df.filter(
        elapsed.between(0, REPORTING_WINDOW_DAYS * MICROS_PER_DAY)
    ).select(
        "outcome_id",
        "prediction_id",
        "model_version",
        LABEL,
        F.floor(elapsed / MICROS_PER_DAY).cast("int").alias("days_to_report"),
        predicted.alias("predicted"),
        (predicted == F.col(LABEL)).alias("is_correct"),
    )


def stream_outcome_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join repayment reports to their predictions as both arrive."""
    job = OutcomeMatcher(spark, new_run_dir(spark, "outcome-feed"))
    predictions = stream_table(spark, data_dir, "prediction_history")
    job.start(
        predictions, stream_table(spark, data_dir, "loan_outcomes")
    ).awaitTermination()
    return job.read()
