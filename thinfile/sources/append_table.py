"""An append-only Parquet table that deduplicates by key, making job reruns idempotent."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from thinfile.sources.loads import LoadStore
from thinfile.workspace import checkpoint_dataframe


class AppendTable:
    """An append-only table at `location`, keyed by the non-null columns in `key`.

    Lookups prune files on the first key column; see `LoadStore`. The optional `retain` filter runs
    during compaction and may drop rows that are no longer needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str],
        retain: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self.key = list(key)
        self._loads = LoadStore(spark, location, key, retain)

    def exists(self) -> bool:
        """Return whether at least one append has been committed."""
        return bool(self._loads.state()["loads"])

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._loads.read(self._loads.state())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on the first key column."""
        return self._loads.matching(keys_df, self.key[:1])

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return rows whose key is not yet stored. Evaluates `df` twice if the table exists."""
        candidates_df = self._loads.near(df)
        if candidates_df is None:
            return df
        return df.join(candidates_df, self.key, "left_anti").select(*df.columns)

    def append(self, df: DataFrame) -> None:
        """Append rows whose keys are known to be new, creating the table if needed."""
        self._loads.add(df)

    def append_unseen(self, df: DataFrame) -> None:
        """Append rows whose key is not yet stored. `df` must have one row per key."""
        self.append(self.unseen(checkpoint_dataframe(df)) if self.exists() else df)
