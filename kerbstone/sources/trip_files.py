"""Read bike trips from CSV files whose headers may differ.

Spark's CSV reader applies the same column order to every file in a read. This module instead splits each
line into its fields and joins it to its file's header, so one job can read any number of column layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode_outer,
    get,
    length,
    lit,
    min_by,
    regexp_extract_all,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from kerbstone.functions.parsing import parse_double, parse_int, parse_utc_time
from kerbstone.operators.joins import skew_safe_join
from kerbstone.parallelism import ensure_min_partitions
from kerbstone.workspace import materialize

DEFAULT_TRIP_SCHEMA = (
    "trip_id bigint, started_at timestamp_ltz, ended_at timestamp_ltz, duration bigint, start_station_id bigint, "
    "start_station_name string, start_station_description string, end_station_id bigint, end_station_name string"
)
# The string parser for each supported column type.
PARSERS = {
    "int": lambda text: parse_int(text).try_cast("int"),
    "bigint": parse_int,
    "double": parse_double,
    "timestamp": parse_utc_time,
    "string": lambda text: text,
}

# Matches one field, either RFC 4180 quoted or unquoted, and its trailing comma.
_CSV_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def _split_csv_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))


def unquoted(field: Column) -> Column:
    """Unquote a field from `split_headers_and_rows`, returning null if it is empty."""
    unescaped = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(
        ~field.isin("", '""'), when(field.like('"%"'), unescaped).otherwise(field)
    )


def split_headers_and_rows(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return headers as `(doc, header_no, names)` and non-empty lines as `(doc, line_no, fields)`, with fields still quoted.

    The headers are materialized, so the planner knows their actual size and broadcasts them when small enough.
    """
    column_names = transform(_split_csv_fields(min_by("line", "line_no")), unquoted)
    headers = lines.groupBy("doc").agg(
        F.min("line_no").alias("header_no"), column_names.alias("names")
    )
    # Use a single-row generator so the array is computed once instead of in every downstream filter.
    fields = explode_outer(array(_split_csv_fields(col("line")))).alias("fields")
    rows = (
        ensure_min_partitions(lines)
        .filter(col("line") != "")
        .select("doc", "line_no", fields)
    )
    return materialize(headers, "headers"), rows


def join_headers(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Join the rows and headers from `split_headers_and_rows` on `doc`, excluding the header lines."""
    return skew_safe_join(rows, headers, "doc").filter(
        col("line_no") > col("header_no")
    )


def scan_trips(
    lines: DataFrame, schema: StructType | str = DEFAULT_TRIP_SCHEMA
) -> DataFrame:
    """Parse trips into `doc` and the columns of `schema`, matched by header name. Duplicates are kept.

    `PARSERS` lists the supported types. A missing or unparseable field becomes null without affecting other fields.
    """
    trip_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    headers, rows = split_headers_and_rows(lines)
    field_indexes = array(
        *(array_position("names", field.name) - 1 for field in trip_schema)
    ).cast("array<int>")
    trips = join_headers(
        rows, headers.select("doc", "header_no", field_indexes.alias("places"))
    )
    raw_cols = [
        unquoted(get("fields", col("places")[i])).alias(f"text_{i}")
        for i in range(len(trip_schema))
    ]
    typed_cols = [
        PARSERS[field.dataType.simpleString()](col(f"text_{i}")).alias(field.name)
        for i, field in enumerate(trip_schema)
    ]
    return trips.select("doc", *raw_cols).select("doc", *typed_cols)
