"""Schema inference over all rows, for profiling unfamiliar files and finding schema differences between them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from kerbstone.functions.parsing import (
    parse_double,
    parse_int,
    parse_iso_time,
    parse_utc_time,
)
from kerbstone.functions.tags import array_length
from kerbstone.functions.xml_paths import extract_all_attributes
from kerbstone.operators.elements import union_all
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.ordering import with_row_number
from kerbstone.sources.trip_files import (
    PARSERS,
    join_headers,
    split_headers_and_rows,
    unquoted,
)
from kerbstone.sources.xml_cutting import split_records
from kerbstone.sources.xml_parsing import is_well_formed_xml
from kerbstone.workspace import materialize

# Candidate types in order of preference. Each numeric type is wider than those before it.
_CANDIDATE_TYPES = ["int", "bigint", "double", "timestamp", "string"]
_INT, _BIGINT, _DOUBLE, _TIMESTAMP, _STRING = range(len(_CANDIDATE_TYPES))


def _narrowest_type_index(
    value: Column, parse_time: Callable[[Column], Column], with_int: bool
) -> Column:
    """Return the index of the narrowest type that can represent `value`, or null if it is null or empty."""
    is_int = lit(with_int) & value.try_cast("bigint").between(-(2**31), 2**31 - 1)
    type_index = coalesce(
        when(parse_int(value).isNotNull(), when(is_int, _INT).otherwise(_BIGINT)),
        when(parse_time(value).isNotNull(), _TIMESTAMP),
        when(parse_double(value).isNotNull(), _DOUBLE),
        lit(_STRING),
    )
    # Fast path: numbers and timestamps start with a sign, decimal point or digit, all of which sort before ":".
    return when(value >= ":", _STRING).when(value != "", type_index)


def _common_type(type_index_col: str) -> Column:
    """Aggregate `_narrowest_type_index` results into the name of the narrowest type that fits all values."""
    mixes_timestamps_and_numbers = (F.max(type_index_col) == _TIMESTAMP) & (
        F.min(type_index_col) < _TIMESTAMP
    )
    common_index = coalesce(
        when(~mixes_timestamps_and_numbers, F.max(type_index_col)), lit(_STRING)
    )
    return get(lit(_CANDIDATE_TYPES), common_index).alias("inferred_type")


def infer_xml_schema(lines: DataFrame) -> DataFrame:
    """Return one row per element kind and field (`@name` or `child/@name`) in the well-formed records.

    `records` counts the records that have the field, `required` is true if all do, `max_repeats` is the
    maximum number of occurrences in one record, and `inferred_type` fits all non-empty values.
    """
    # Append a null sentinel field to every record; its count is the total number of records of that kind.
    attributes = concat(extract_all_attributes(col("xml_text")), array(lit(None)))
    fields = split_records(lines).select(
        "kind", inline(when(is_well_formed_xml(), attributes))
    )
    values = fields.select(
        "kind",
        "field",
        array_length("values").alias("repeats"),
        posexplode_outer("values"),
    )
    summary = (
        values.withColumn(
            "fit", _narrowest_type_index(col("col"), parse_iso_time, with_int=False)
        )
        .groupBy("kind", "field")
        .agg(
            count_if(coalesce("pos", lit(0)) == 0).alias("records"),
            F.max("repeats").alias("max_repeats"),
            _common_type("fit"),
        )
    )
    summary = materialize(summary, "xml-fields")
    kind_counts = summary.filter(isnull("field")).select(
        "kind", col("records").alias("all_records")
    )
    required = (col("records") == col("all_records")).alias("required")
    return skew_safe_join(
        summary.filter(isnotnull("field")), kind_counts, "kind"
    ).select("kind", "field", "records", required, "max_repeats", "inferred_type")


def infer_trip_schema(lines: DataFrame) -> DataFrame:
    """Return one row per CSV file and header column, with its `inferred_type` and `filled` and `nulls` counts."""
    headers, rows = split_headers_and_rows(lines)
    return _infer_column_types(join_headers(rows, headers), headers)


def read_trip_file(lines: DataFrame, doc: str) -> DataFrame:
    """Read the trips in the CSV file `doc`, parsing every column as its inferred type.

    Empty or duplicate column names are suffixed with `_c` and the column index.
    """
    headers, rows = split_headers_and_rows(lines.filter(col("doc") == doc))
    trips = join_headers(rows, headers)
    typed_columns = []
    used_names = set()
    for column in _infer_column_types(trips, headers).orderBy("pos").collect():
        name = column.column_name or ""
        while not name or name.lower() in used_names:
            name += f"_c{column.pos}"
        used_names.add(name.lower())
        typed_columns.append(
            PARSERS[column.inferred_type](unquoted(get("fields", column.pos))).alias(
                name
            )
        )
    return trips.select(*typed_columns)


def typed_trip_values(lines: DataFrame) -> DataFrame:
    """Unpivot CSV files of any schema to one row per non-null value, parsed as the type inferred for its file.

    The columns are `doc`, `trip_no` (1-based within the file), `pos`, `column_name`, `inferred_type`, and
    `integer_value`, `double_value`, `time_value` and `text_value`, of which one is non-null.
    """
    headers, rows = split_headers_and_rows(lines)
    numbered = with_row_number(
        join_headers(rows, headers.drop("names")), "row_no", "doc", "line_no"
    )
    # Collect each file's metadata into one row so that a single join suffices for any number of columns.
    column_info = struct("pos", "column_name", "inferred_type")
    columns_by_file = _infer_column_types(
        skew_safe_join(numbered.drop("header_no"), headers, "doc"), headers
    ).groupBy("doc")
    file_metadata = columns_by_file.agg(
        sort_array(collect_list(column_info)).alias("columns")
    )
    file_metadata = materialize(
        file_metadata.join(
            numbered.groupBy("doc").agg(F.min("row_no").alias("first_no")), "doc"
        ),
        "files",
    )

    trip_no = (col("row_no") - col("first_no") + 1).alias("trip_no")
    cells = skew_safe_join(numbered, file_metadata, "doc").select(
        "doc", trip_no, inline(arrays_zip("columns", "fields"))
    )
    cells = cells.select(
        "doc", "trip_no", "columns.*", unquoted(col("fields")).alias("value")
    )
    value = col("value")
    inferred_type = col("inferred_type")
    typed_columns = {
        "integer_value": when(inferred_type.isin("int", "bigint"), parse_int(value)),
        "double_value": when(inferred_type == "double", parse_double(value)),
        "time_value": when(inferred_type == "timestamp", parse_utc_time(value)),
        "text_value": when(inferred_type == "string", value),
    }
    return (
        cells.dropna(subset=["pos", "value"]).withColumns(typed_columns).drop("value")
    )


def _infer_column_types(trips: DataFrame, headers: DataFrame) -> DataFrame:
    # Include each header as a row with null fields so that a file with no trips still reports its columns.
    cells = union_all(trips, headers).select(
        "doc", "fields", posexplode("names").alias("pos", "column_name")
    )
    cells = cells.withColumn("value", unquoted(get("fields", "pos")))
    return (
        cells.withColumn(
            "fit", _narrowest_type_index(col("value"), parse_utc_time, with_int=True)
        )
        .groupBy("doc", col("pos").cast("bigint").alias("pos"), "column_name")
        .agg(
            _common_type("fit"),
            count("value").alias("filled"),
            (count("fields") - count("value")).alias("nulls"),
        )
    )
