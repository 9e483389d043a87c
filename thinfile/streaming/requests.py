"""Event-time and deduplication helpers for the scoring request stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_time() -> Column:
    """Return the request's event time: `sent_at`, falling back to `received_at`."""
    return F.coalesce("sent_at", "received_at")


def deduplicate_requests(requests: DataFrame, horizon: str | None = None) -> DataFrame:
    """Deduplicate a stream by `request_id`.

    By default every id stays in state, so requests and duplicates may arrive arbitrarily late.
    If the source delivers every request within a known delay of its `received_at`, such as
    `14 days`, pass that as `horizon` to bound state with a watermark. Later arrivals are dropped.
    """
    if horizon is None:
        return requests.dropDuplicates(["request_id"])
    watermarked_df = requests.withWatermark("received_at", horizon)
    return watermarked_df.dropDuplicatesWithinWatermark(["request_id"])
