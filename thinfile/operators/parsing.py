"""Parse untrusted CSV lines and JSON payloads into typed applicant columns.

Malformed input never fails a job: unparseable values become null, and a flag gives the reason.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thinfile.functions.csv_text import column_positions, parse_csv_line
from thinfile.functions.numbers import finite, parse_number, whole
from thinfile.functions.validation import is_valid
from thinfile.operators.lookup import Lookup
from thinfile.operators.pinning import add_pushdown_barrier
from thinfile.schema import (
    HEADER_TEXT,
    INPUTS,
    OCCUPATION,
    RECORD_COLUMNS,
    RECORD_TYPES,
    to_ddl,
)

_PAYLOAD_FIELDS = dict.fromkeys((*INPUTS, "seal"), "string")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the start of a non-string JSON value that has been read as text.
_NON_STRING_PATTERN = r'\A(?:[-0-9\[{"]|true\z|false\z)'


def with_cells(lines: DataFrame) -> DataFrame:
    """Split `csv_line` into a `cells` array, which is null if the line's quoting is malformed."""
    return add_pushdown_barrier(
        lines.withColumn("cells", parse_csv_line(F.col("csv_line"))), "cells"
    )


def with_typed_cells(
    lines: DataFrame, positions: Mapping[str, Column | int]
) -> DataFrame:
    """Extract typed record columns from their positions in `cells`; empty cells become null."""
    raw_cols = {}
    for name, position in positions.items():
        cell = F.get("cells", position)
        raw_cols[name] = (
            F.nullif(cell, F.lit("")) if RECORD_TYPES[name] == "string" else cell
        )
    return _with_typed_columns(lines, raw_cols)


def split_applicant_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and header lines and add `cells`, which is null unless the line is a record.

    A record is a well-formed line with exactly the twelve schema columns. A line with its own
    `header` must match that instead, and its cells at `positions` map to the schema columns.
    """
    tokenized = with_cells(lines.filter(~F.col("csv_line").isin("", HEADER_TEXT)))
    record = F.when(F.size("cells") == len(RECORD_COLUMNS), F.col("cells"))
    if "header" in lines.columns:
        uses_default_schema = F.col("header").isNull()
        tokenized = tokenized.filter(
            uses_default_schema | ~F.equal_null("cells", "header")
        )
        mapped_cells = F.transform(
            "positions", lambda i: F.coalesce(F.get("cells", i), F.lit(""))
        )
        record = F.when(uses_default_schema, record).when(
            F.size("cells") == F.size("header"), mapped_cells
        )
    return tokenized.withColumn("cells", record)


def parse_applicant_lines(lines: DataFrame) -> DataFrame:
    """Apply `split_applicant_lines`, add typed columns and rename `line_id` to `applicant_id`."""
    positions = {name: position for position, name in enumerate(RECORD_COLUMNS)}
    parsed = with_typed_cells(split_applicant_lines(lines), positions)
    return parsed.withColumnRenamed("line_id", "applicant_id")


def parse_applicant_records(lines: DataFrame) -> DataFrame:
    """Parse raw lines into the applicants table schema, dropping lines that are not records."""
    records = parse_applicant_lines(lines).filter(F.col("cells").isNotNull())
    return records.select("applicant_id", *RECORD_COLUMNS)


def parse_lines_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate uploaded lines and parse them using each upload's first line, `header_line`.

    Adds the line's `cells`, the `header` names and a `fits_header` flag. Each of `columns`
    becomes a typed column, read from the first header column with that name, whose index is in
    `positions`. All other cells are kept as `name=cell` in `extra_cells`.
    """
    headers = with_cells(lines.filter(F.col("line_no") == 1).distinct()).select(
        "upload_id",
        F.col("csv_line").alias("header_line"),
        F.col("cells").alias("header"),
        column_positions(F.col("cells"), columns).alias("positions"),
    )
    # Spark interprets lambdas element by element, so resolve the extra columns once per header.
    extra_positions = F.array_except(F.transform("header", lambda _, i: i), "positions")
    layout_cols = {
        "header_size": F.array_size("header"),
        "extra_positions": extra_positions,
        "extra_labels": F.transform(
            extra_positions, lambda i: F.concat(F.get("header", i), F.lit("="))
        ),
    }
    tokenized = with_cells(
        Lookup(headers.withColumns(layout_cols), ["upload_id"]).join(lines.distinct())
    )
    typed = with_typed_cells(
        tokenized, {name: F.col("positions")[i] for i, name in enumerate(columns)}
    )
    named_extras = F.zip_with(
        "extra_labels",
        "extra_positions",
        lambda label, i: F.concat(label, F.get("cells", i)),
    )
    surplus_count = F.array_size("cells") - F.col("header_size")
    null_padding = F.array_repeat(F.lit(None).cast("string"), surplus_count)
    return typed.withColumns(
        {
            "fits_header": surplus_count == 0,
            "extra_cells": F.concat(named_extras, null_padding),
        }
    ).drop(*layout_cols)


def parse_requests(requests: DataFrame) -> DataFrame:
    """Replace the `payload` of batch or streaming requests with the eleven typed inputs.

    Adds `is_readable`, whether the payload is exactly one JSON object, and `is_valid`, whether it
    can be scored. Numeric fields also accept JSON strings; text fields accept only JSON strings.
    """
    # Spark ignores trailing garbage after the first JSON value. Wrap the payload in an array that
    # ends in a checksum sentinel, which comes second only if the payload is one complete value.
    checksum = F.xxhash64("payload").cast("string")
    wrapped = F.concat(
        F.lit("["), F.col("payload"), F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    items = F.from_json(
        wrapped, f"array<struct<{to_ddl(_PAYLOAD_FIELDS)}>>", _STRICT_JSON_OPTIONS
    )
    is_single_value = (F.size("items") == 2) & (F.get("items", 1)["seal"] == checksum)
    parsed = requests.withColumn("items", items).withColumn(
        "body", F.when(is_single_value, F.get("items", 0))
    )

    raw_cols = {name: F.col(f"body.{name}") for name in INPUTS}
    # Only the free-text input would pass validation if it came from a non-string JSON value.
    raw_cols[OCCUPATION] = _json_string_or_null(OCCUPATION, raw_cols[OCCUPATION])
    typed = _with_typed_columns(parsed, raw_cols).withColumns(
        {"is_readable": F.col("body").isNotNull(), "is_valid": is_valid()}
    )
    return typed.drop("payload", "items", "body")


def _json_string_or_null(name: str, text: Column) -> Column:
    """Return a field's text if it was a JSON string, else null. Only ambiguous text is reparsed."""
    variant = F.from_json("payload", f"{name} variant", _STRICT_JSON_OPTIONS)[name]
    is_string = (F.schema_of_variant(variant) == "STRING") & (
        variant.cast("string") == text
    )
    return F.when(~text.rlike(_NON_STRING_PATTERN), text).when(is_string, text)


def _with_typed_columns(rows: DataFrame, raw_cols: Mapping[str, Column]) -> DataFrame:
    converters = {"int": whole, "double": finite}
    numeric_cols = [name for name in raw_cols if RECORD_TYPES[name] in converters]
    parsed = rows.withColumns(
        {**raw_cols, **{name: parse_number(raw_cols[name]) for name in numeric_cols}}
    )
    typed = parsed.withColumns(
        {name: converters[RECORD_TYPES[name]](F.col(name)) for name in numeric_cols}
    )
    return add_pushdown_barrier(typed, *raw_cols)
