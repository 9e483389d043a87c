"""A commit log for small, durable job state, such as which files make up a table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from thinfile.sources import files

State = Mapping[str, Any]


@dataclass(frozen=True)
class Journal:
    """A versioned JSON document, stored in `folder` as one file per version (`edition`).

    Overwriting a file is not atomic on every file system, but adding one is. A crash therefore
    leaves the previous version current, and a commit based on a stale version is rejected.
    """

    spark: SparkSession
    folder: str
    initial: State

    def latest(self) -> State:
        """Return the latest state, or the initial one as version 0, without listing the folder."""
        version, step = 0, 1
        while files.exists(self.spark, self._location(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * files.exists(self.spark, self._location(version + step))
        latest_state = files.read_json(self.spark, self._location(version))
        return latest_state or {**self.initial, "edition": 0}

    def advance(self, state: State, **changes: Any) -> None:
        """Apply `changes` to `state` and commit the result as the next version."""
        version = state["edition"] + 1
        document = {**state, **changes, "edition": version}
        files.write_json(self.spark, self._location(version), document, replace=False)

    def _location(self, version: int) -> str:
        return f"{self.folder}/{version:012d}.json"
