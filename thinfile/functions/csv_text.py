"""Strict parsing of CSV lines.

Spark's CSV parser silently repairs malformed quoting and needs the number of columns up front.
Ingestion must detect malformed lines, and every upload has its own schema, so lines are parsed
here instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def parse_csv_line(line: Column) -> Column:
    """Parse a line into an array of unquoted cells, or null if its quoting is malformed.

    A cell either contains no double quotes, or is enclosed in them with inner quotes doubled.
    Spaces and backslashes are treated as literal characters.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(raw_cells, _unquote)
    )


def format_csv_line(cells: Column) -> Column:
    """Format an array of cells as a valid CSV line, writing null cells as empty strings."""
    return F.array_join(F.transform(cells, _quote_if_needed), ",", "")


def column_positions(header: Column, names: Iterable[str]) -> Column:
    """Return the 0-based index of each name's first occurrence in the header, or -1 if missing."""
    return F.array(*(F.array_position(header, name).cast("int") - 1 for name in names))


def _quote_if_needed(cell: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(cell.rlike(r'[",\r\n\uFEFF]'), quoted).otherwise(cell)


def _unquote(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"'), unquoted).otherwise(cell)
