"""Plain-text writers. Reading the part files in name order preserves the order of a sorted DataFrame."""

from pyspark.sql import Column, DataFrame

from kerbstone.functions.text import format_label


def key_value_line(key: Column, value: Column) -> Column:
    """Format `key` and `value` as a tab-separated line without CSV quoting. Nulls become empty strings."""
    return format_label("%s\t%s", key, value)


def write_lines(df: DataFrame, line: Column | str, folder: str) -> None:
    """Write one `line` per row to a new folder. Fails if the folder exists."""
    df.select(line).write.mode("errorifexists").text(folder)


def write_key_values(df: DataFrame, key: Column, value: Column, folder: str) -> None:
    """Write one `key<TAB>value` line per row to a new folder. Fails if the folder exists."""
    write_lines(df, key_value_line(key, value), folder)
