"""Upserts on plain Parquet, for jobs that keep one current row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thinfile.operators.latest import latest_per_key
from thinfile.operators.lookup import Lookup
from thinfile.sources.loads import LoadStore
from thinfile.workspace import checkpoint_dataframe

_VERSION_COLUMN = "_version"


class KeyedTable:
    """A merge-on-read table at `location`, uniquely keyed by the non-null columns in `key`.

    An upsert writes only the incoming rows, and lookups prune files on the first key column; see
    `LoadStore`. Superseded rows are removed during compaction.
    """

    def __init__(self, spark: SparkSession, location: str, key: Sequence[str]) -> None:
        self.key = list(key)
        self._loads = LoadStore(spark, location, key, self._newest, reduces_by_key=True)

    @property
    def version(self) -> int:
        """The number of committed upserts."""
        return self._loads.state()["writes"]

    def exists(self) -> bool:
        """Return whether at least one upsert has been committed."""
        return self.version > 0

    def read(self, *, unique: bool = False) -> DataFrame:
        """Return the latest row for each key.

        The oldest load holds most rows and is not shuffled unless there are too many changed keys
        to broadcast. Set `unique` only if keys are guaranteed not to repeat across later upserts.
        A single load of changes then skips deduplication and needs no shuffle either.
        """
        state = self._loads.state()
        df = self._loads.read(state, slice(1))
        if state["loads"][1:]:
            changes_df = self._loads.read(state, slice(1, None))
            if state["loads"][2:] or not unique:
                changes_df = self._newest(changes_df)
            changed_keys = Lookup(changes_df.select(*self.key), self.key)
            df = changed_keys.join(df, "left_anti", unique=True).unionByName(changes_df)
        return df.drop(_VERSION_COLUMN)

    def rows_for(
        self, keys_df: DataFrame, by: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest rows matching `keys_df` on the full key, or on the key prefix `by`."""
        versions_df = self._loads.matching(keys_df, by or self.key)
        has_changes = len(self._loads.state()["loads"]) > 1
        return (self._newest(versions_df) if has_changes else versions_df).drop(
            _VERSION_COLUMN
        )

    def compare(self, df: DataFrame, version: Sequence[str]) -> DataFrame:
        """Compare `df`, which must have one row per key, with the stored rows.

        Adds `stored`, a struct of the key's current row or null, and `is_newer`, whether the row's
        `version` columns are greater than the stored ones. A null version sorts as the oldest.
        """
        df = checkpoint_dataframe(df)
        stored_df = self.rows_for(df).select(*self.key, F.struct("*").alias("stored"))
        stored_version = F.struct(
            *(F.col("stored")[name].alias(name) for name in version)
        )
        joined_df = df.join(stored_df, self.key, "left")
        return joined_df.withColumn("is_newer", F.struct(*version) > stored_version)

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, which must have one row per key. A replayed micro-batch is ignored."""
        state = self._loads.state()
        if batch_id is not None and batch_id <= state["batch_id"]:
            # A stateful stream commits its state only when the whole batch has been consumed.
            df.write.format("noop").mode("append").save()
            return
        last_batch_id = state["batch_id"] if batch_id is None else batch_id
        self._loads.add(
            df.withColumn(_VERSION_COLUMN, F.lit(state["writes"] + 1)),
            batch_id=last_batch_id,
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Merge `df`, which must have one row per key, into the table.

        `combine` receives the union of the incoming rows and the stored rows with the same keys,
        and must reduce it to one row per key.
        """
        if self.exists():
            df = checkpoint_dataframe(df)
            df = combine(self.rows_for(df).unionByName(df))
        self.upsert(df, batch_id)

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return latest_per_key(versions_df, self.key, [_VERSION_COLUMN])
