"""Text tokenization, normalisation and formatting."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    format_string,
    lit,
    lower,
    pandas_udf,
    regexp_replace,
    rtrim,
    split,
    trim,
    when,
)


def split_on_space(line: Column) -> Column:
    """Split on single spaces, keeping leading and inner empty tokens but dropping trailing ones.

    An empty line yields one empty token, and a line of only spaces yields none.
    """
    trimmed = rtrim(line)
    is_only_spaces = (trimmed == "") & (line != "")
    return when(is_only_spaces, array().cast("array<string>")).otherwise(
        split(trimmed, " ")
    )


def tokenize_whitespace(line: Column) -> Column:
    """Split on runs of space, tab, line feed, carriage return or form feed, dropping empty tokens."""
    return array_remove(split(line, "[ \t\n\r\f]+"), "")


def format_label(template: str, *values: Column) -> Column:
    """Fill each `%s` in `template` with a value of any type. Nulls become empty strings."""
    return format_string(
        template, *(coalesce(value.cast("string"), lit("")) for value in values)
    )


def normalise_name(name: Column) -> Column:
    """Lowercase and trim `name`, and collapse repeated spaces."""
    return regexp_replace(trim(lower(name)), " {2,}", " ")


def normalise_nfc(text: Column) -> Column:
    """Normalise `text` to Unicode NFC. Uses a pandas UDF because Spark has no built-in equivalent."""

    @pandas_udf("string")
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFC")

    return normalize(text)


def normalise_unicode_name(name: Column) -> Column:
    """Apply `normalise_name` after converting to NFC and replacing all Unicode whitespace with spaces."""
    return normalise_name(
        regexp_replace(normalise_nfc(name), r"\p{IsWhite_Space}", " ")
    )
