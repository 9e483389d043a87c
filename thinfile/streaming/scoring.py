"""Streaming jobs that validate, score and log incoming requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thinfile.functions.risk import RESULT_COLUMNS
from thinfile.functions.validation import is_labelled
from thinfile.models.classifiers import LOGISTIC_REGRESSION, Experiment
from thinfile.models.serving import Model, load_model, with_score_columns
from thinfile.operators.cleaning import compute_approx_medians
from thinfile.operators.parsing import parse_requests
from thinfile.plans.intake.requests import with_violations
from thinfile.plans.scoring.prediction_log import PredictionLog
from thinfile.schema import INPUTS
from thinfile.sources.append_table import AppendTable
from thinfile.sources.tables import read_table, stream_table, table_location
from thinfile.streaming.runner import StreamingJob
from thinfile.workspace import cached, new_run_dir


class RequestScoring(StreamingJob):
    """Writes valid requests to a prediction log, and invalid ones with violations to `rejected`.

    Both tables deduplicate by request id on write, so the stream itself is stateless.
    """

    def start(
        self, requests: DataFrame, model: Model, log: PredictionLog
    ) -> StreamingQuery:
        """Start the streaming query."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            parsed_df = parse_requests(batch_df.withColumn("as_sent", F.col("payload")))
            # Keep the raw payload only for rejected requests.
            payload = F.when(~F.col("is_valid"), F.col("as_sent"))
            with cached(
                parsed_df.withColumn("payload", payload).drop("as_sent")
            ) as validated_df:
                log.add_requests(validated_df, model)
                invalid_df = with_violations(validated_df.filter(~F.col("is_valid")))
                rejected_df = invalid_df.select(
                    *batch_df.columns, "violations"
                ).distinct()
                self._rejected.append_unseen(rejected_df)

        return self._run(requests, process_batch)

    def read_rejected(self) -> DataFrame:
        """Return the requests that failed validation, with their `violations`."""
        return self._rejected.read()

    @property
    def _rejected(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/rejected", ["request_id"])


class ShadowScoring(StreamingJob):
    """Scores requests with a candidate model, storing unrounded results outside the prediction log."""

    def start(self, requests: DataFrame, model: Model) -> StreamingQuery:
        """Start the streaming query."""

        def process_batch(batch_df: DataFrame, _: int) -> None:
            scored_df = with_score_columns(batch_df.distinct(), model)
            self._scores.append_unseen(
                scored_df.select(
                    "request_id", "probability", "risk_score", "risk_category"
                )
            )

        valid_df = parse_requests(requests).filter("is_valid")
        return self._run(valid_df.select("request_id", *INPUTS), process_batch)

    def read(self) -> DataFrame:
        """Return the probability, score and risk band of each valid request."""
        return self._scores.read()

    @property
    def _scores(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/scores", ["request_id"])


def request_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, score and log the request stream, and return the prediction log."""
    run_dir = new_run_dir(spark, "request-scoring")
    log = PredictionLog(spark, f"{run_dir}/prediction_log")
    model = load_model(spark, table_location(data_dir, "model_terms"))
    requests = stream_table(spark, data_dir, "score_requests", spread=True)
    RequestScoring(spark, run_dir).start(requests, model, log).awaitTermination()
    request_id = F.col("source_id").alias("request_id")
    return log.read().select(request_id, "created_at", *INPUTS, *RESULT_COLUMNS)


def reloaded_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on all labelled applicants, then reload it to score the stream."""
    run_dir = new_run_dir(spark, "shadow-scoring")
    applicants = read_table(spark, data_dir, "applicants")
    labelled_df = applicants.filter(is_labelled())
    experiment = Experiment.without_holdout(
        labelled_df, compute_approx_medians(applicants)
    )
    experiment.fit(LOGISTIC_REGRESSION).save(spark, f"{run_dir}/model")

    job = ShadowScoring(spark, run_dir)
    requests = stream_table(spark, data_dir, "score_requests", spread=True)
    job.start(requests, load_model(spark, f"{run_dir}/model")).awaitTermination()
    return job.read()
