"""Strict parsing of strings into numbers and timestamps.

Spark's casts trim whitespace and accept forms such as `1d` or `2023`. These parsers do neither, and
they return null for invalid input instead of failing, whether or not ANSI mode is enabled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

_DECIMAL_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(_is_full_match(text, r"[+-]?\d+"), text.try_cast("bigint"))


def parse_double(text: Column, non_finite: bool = False) -> Column:
    """Parse a decimal with an optional exponent. With `non_finite`, also accept `NaN`, `Infinity` and `-Infinity`."""
    pattern = (
        f"(?:{_DECIMAL_PATTERN}|NaN|-?Infinity)" if non_finite else _DECIMAL_PATTERN
    )
    return when(_is_full_match(text, pattern), text.try_cast("double"))


def parse_iso_time(text: Column) -> Column:
    """Parse a valid timestamp in the `YYYY-MM-DDTHH:MM:SSZ` format used by map extracts."""
    return when(
        _is_full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        text.try_cast("timestamp_ltz"),
    )


def parse_utc_time(text: Column) -> Column:
    """Parse a valid UTC timestamp in the `YYYY-MM-DD HH:MM:SS` format used by trip files."""
    return when(
        _is_full_match(text, f"{_DATE_PATTERN} {_TIME_PATTERN}"),
        concat(text, lit("Z")).try_cast("timestamp_ltz"),
    )
