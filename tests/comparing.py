"""Helpers for comparing query results with each other and with their reference SQL."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from thinfile import sql_specs


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def compute_expected_table(query_name: str, data_dir: str) -> pa.Table:
    """Return the result of the reference SQL for a query or one of its steps."""
    return run_sql(sql_specs.build_statement(query_name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatches = {
            name: right[name]
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not mismatches, f"expected {mismatches} in {left}"


def auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC with repaid as the positive class, counting ties as half."""
    num_positives = int(labels.sum())
    rank_sum = scores.rank()[labels == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def _sorted_rows(table: pa.Table) -> list[dict[str, Any]]:
    def sort_key(row: dict[str, Any]) -> tuple[list[str], list[str]]:
        float_columns = [
            name for name in row if pa.types.is_floating(table.schema.field(name).type)
        ]
        exact_values = [
            str(value) for name, value in row.items() if name not in float_columns
        ]
        return exact_values, [f"{row[name] or 0.0:.6g}" for name in float_columns]

    utc_schema = pa.schema(
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in table.schema
    )
    return sorted(table.cast(utc_schema).to_pylist(), key=sort_key)


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right
