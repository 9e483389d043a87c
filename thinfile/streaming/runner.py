"""Base classes that manage a streaming job's output directory, checkpoint and trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thinfile.sources.keyed_table import KeyedTable

# Keep state on disk rather than on the heap, and checkpoint only what each batch changed.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob:
    """Base class for streaming jobs that store their tables and checkpoint under `folder`.

    If `every` is a trigger interval such as `5 minutes`, the job runs until stopped. Otherwise it
    processes all available data and exits, which suits scheduled runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, every: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._trigger = {"processingTime": every} if every else {"availableNow": True}

    def _run(
        self, df: DataFrame, batch_fn: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls `batch_fn` with each micro-batch's new or updated rows and id.

        Spark replays the last batch after a failure, so `batch_fn` must be idempotent.
        """
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(batch_fn)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**self._trigger)
        )
        with _apply_state_defaults(df.sparkSession):
            return writer.start()


class UpsertingJob(StreamingJob):
    """Base class for streaming jobs that upsert into a table with one row per `key`."""

    key: tuple[str, ...]

    @property
    def table(self) -> KeyedTable:
        """The output table."""
        return KeyedTable(self.spark, f"{self.folder}/table", self.key)

    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read()


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in _STATE_DEFAULTS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
