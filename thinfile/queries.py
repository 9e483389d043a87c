"""Registry of all credit-risk queries, keyed by name.

A query is a public function of a job module that takes `(spark, data_dir)` and returns a DataFrame.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from thinfile import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SIGNATURE = {"spark": "SparkSession", "data_dir": "str", "return": "DataFrame"}


def _find_queries() -> Iterator[tuple[str, Query]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, member in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if member.__annotations__ == _QUERY_SIGNATURE and not name.startswith(
                    "_"
                ):
                    yield name, member


QUERIES: dict[str, Query] = dict(sorted(dict(_find_queries()).items()))
