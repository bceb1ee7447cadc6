"""Strict parsing and canonical formatting of string cells from source files.

Spark's casts are lenient: they accept ``NaN`` and ``12d`` as numbers and ``2025`` as a timestamp. Each
parser here validates the cell's format first and returns null for invalid input. Leading and trailing
spaces are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    lit,
    regexp_extract_all,
    size,
    when,
)

CellParser = Callable[[Column], Column]

# Java regular expressions for the three cell formats. The possessive quantifier in the code list
# pattern prevents a stack overflow on very long lists.
NUMBER_PATTERN = r"[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"
CODE_PATTERN = r"[A-Za-z0-9]+"
QUOTED_CODE_PATTERN = rf"""(?:'{CODE_PATTERN}'|"{CODE_PATTERN}")"""
CODE_LIST_PATTERN = (
    rf"\[ *(?:{QUOTED_CODE_PATTERN} *(?:, *{QUOTED_CODE_PATTERN} *)*+)?\]"
)

# Fast path for nearly all numbers: these cannot overflow, so they skip the extra cast in the finiteness check.
PLAIN_NUMBER_PATTERN = r"-?\d{1,300}(?:\.\d+)?"


def _has_format(cell: Column, pattern: str) -> Column:
    return cell.rlike(rf"\A *{pattern} *\z")


def parse_number(cell: Column) -> Column:
    """Parse a cell such as ``-180.5`` or ``2.01E3`` as a finite double."""
    number = cell.try_cast("double")
    is_valid = _has_format(cell, PLAIN_NUMBER_PATTERN) | (
        _has_format(cell, NUMBER_PATTERN) & (F.abs(number) < float("inf"))
    )
    return when(is_valid, number)


def parse_time(cell: Column) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss[.ffffff]`` as ``timestamp_ntz``; a ``T`` separator is allowed."""
    return when(_has_format(cell, TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))


def parse_date(cell: Column) -> Column:
    """Parse a date or timestamp cell as a date."""
    return parse_time(cell).cast("date")


def parse_code_list(cell: Column) -> Column:
    """The codes in a cell such as ``['P0087', "P0325"]``, in order and with repeats."""
    codes = regexp_extract_all(cell, lit(CODE_PATTERN), 0)
    return when(cell == "[]", array()).when(_has_format(cell, CODE_LIST_PATTERN), codes)


def format_code_list(codes: Column) -> Column:
    """An array of codes as ``['P0087', 'P0325']``, which :func:`parse_code_list` reads back."""
    formatted = concat(lit("['"), array_join(codes, "', '"), lit("']"))
    return when(size(codes) == 0, "[]").otherwise(formatted)
