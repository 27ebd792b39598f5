"""Jobs over a `(record_id, xml_text)` table that holds one XML string per row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    get,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from kerbstone.functions.parsing import parse_int
from kerbstone.functions.xml_paths import extract_attributes
from kerbstone.parallelism import ensure_min_partitions
from kerbstone.sources.xml_parsing import is_parsed, is_well_formed_xml, parse_records
from kerbstone.workspace import materialize

DEFAULT_FIELD_PATHS = {
    "id": "/*/@id",
    "version": "/*/@version",
    "user": "/*/@user",
    "ref": "/*/nd/@ref",
    "street": "/*/tag[@k='addr:street']/@v",
}


def parse_and_report(records: DataFrame, skipped_folder: str) -> DataFrame:
    """Return the typed element and its `kind` for each row that holds one well-formed node, way or relation.

    The `record_id` and `xml_text` of all other rows are written as Parquet to the new `skipped_folder`.
    """
    parsed = parse_records(ensure_min_partitions(records)).withColumn(
        "xml_text", when(~is_parsed(), col("xml_text"))
    )
    parsed = materialize(parsed, "parsed-records")
    parsed.filter(~is_parsed()).select("record_id", "xml_text").write.parquet(
        skipped_folder
    )
    return (
        parsed.filter(is_parsed())
        .drop("xml_text")
        .withColumnRenamed("parsed_kind", "kind")
    )


def extract_fields(
    records: DataFrame, paths: Mapping[str, str] = DEFAULT_FIELD_PATHS
) -> DataFrame:
    """Return one row per match of each named path: `record_id`, `field`, `pos`, `text_value` and `int_value`.

    The root element may have any name. Malformed records produce no rows.
    """
    matches = posexplode_outer(
        extract_attributes(col("xml_text"), list(paths.values()))
    ).alias("path_no", "matches")
    # Wrap the check in a generator so it runs after the repartition; a plain filter would be pushed down below it.
    validated = ensure_min_partitions(records).withColumn(
        "is_sound", explode_outer(array(is_well_formed_xml()))
    )
    fields = validated.filter("is_sound").select("record_id", matches)
    return fields.select(
        "record_id", "path_no", posexplode("matches").alias("pos", "text_value")
    ).select(
        "record_id",
        get(lit(list(paths)), "path_no").alias("field"),
        col("pos").cast("bigint"),
        "text_value",
        parse_int(col("text_value")).alias("int_value"),
    )
