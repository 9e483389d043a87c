"""Numeric parsing, validation and rounding that never raise, with ANSI mode on or off."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_DOUBLE = sys.float_info.max

# A plain cast would also accept "NaN", "inf", "1d" and hexadecimal floats.
_NUMBER_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def parse_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for any other text."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def finite(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(number.between(-MAX_DOUBLE, MAX_DOUBLE), number)


def whole(number: Column) -> Column:
    """Cast the number to int, returning null if it has a fractional part or overflows 32 bits."""
    is_int32 = number.between(-(2.0**31), 2.0**31 - 1) & (number == F.rint(number))
    return F.when(is_int32, number.cast("int"))


def round_half_even(number: Column, decimals: int) -> Column:
    """Round half to even using binary floating-point arithmetic.

    `round` and `bround` use the decimal representation instead, which is slower and would move a
    score of 39.995 into the next risk band.
    """
    scale = 10.0**decimals
    return F.rint(number * scale) / scale


def sum_columns(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right."""
    return reduce(add, columns)


def count_edges_below(number: Column, edges: Sequence[float]) -> Column:
    """Count the `edges` strictly less than the number, returning null for a null input."""
    sorted_values = F.sort_array(F.concat(F.lit(list(edges)), F.array(number)))
    return F.array_position(sorted_values, number).cast("int") - 1
