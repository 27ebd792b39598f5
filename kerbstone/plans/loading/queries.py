"""Queries over the raw tables in a data folder, with arrays flattened to strings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from kerbstone.functions.tags import format_tags, array_length
from kerbstone.plans.loading import inference, xml_columns
from kerbstone.plans.loading.ingest import ExtractWarehouse
from kerbstone.sources.tables import Tables
from kerbstone.sources.trip_files import scan_trips
from kerbstone.sources.xml_cutting import split_numbered_records
from kerbstone.sources.xml_parsing import scan_elements, scan_tags
from kerbstone.workspace import new_scratch_path


def _flattened_tag_columns() -> list[Column]:
    return [array_length("tags").alias("tag_count"), format_tags().alias("tags")]


def scan_xml_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the nodes from the extracts, with their tags and source file."""
    nodes = scan_elements(Tables(spark, data_dir).extract_lines, "node")
    return nodes.select(
        "doc", col("id").alias("node_id"), "version", *_flattened_tag_columns()
    )


def scan_xml_ways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ways from the extracts, with their node references and tags in order."""
    return scan_elements(Tables(spark, data_dir).extract_lines, "way").select(
        "doc",
        col("id").alias("way_id"),
        array_length("node_refs").alias("node_count"),
        array_join(col("node_refs").cast("array<string>"), ",", "null").alias(
            "node_refs"
        ),
        *_flattened_tag_columns(),
    )


def scan_xml_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every well-formed tag from the extracts into one flat table."""
    return scan_tags(Tables(spark, data_dir).extract_lines)


def scan_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extracts into one numbered raw XML record per node, way or relation."""
    return split_numbered_records(Tables(spark, data_dir).extract_lines)


def parse_xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an XML column into typed elements and quarantine the malformed records."""
    elements = xml_columns.parse_and_report(
        Tables(spark, data_dir).xml_records, new_scratch_path(spark, "skipped")
    )
    return elements.select(
        "record_id",
        "kind",
        "id",
        "version",
        array_length("node_refs").alias("node_count"),
        array_length("members").alias("member_count"),
        *_flattened_tag_columns(),
    )


def xml_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ids, versions, users, references and streets from an XML column using path expressions."""
    return xml_columns.extract_fields(Tables(spark, data_dir).xml_records)


def infer_xml_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of nodes, ways and relations from all their records."""
    return inference.infer_xml_schema(Tables(spark, data_dir).extract_lines)


def scan_csv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read trip files with differing headers into one typed table."""
    return scan_trips(Tables(spark, data_dir).trip_lines)


def infer_trip_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each trip file from all its rows."""
    return inference.infer_trip_schema(Tables(spark, data_dir).trip_lines)


def read_typed_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every value of every trip file, parsed as the type inferred for its column in that file."""
    return inference.typed_trip_values(Tables(spark, data_dir).trip_lines)


def ingest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the extracts into map tables, quarantine invalid records, and return the audit ledger."""
    warehouse = ExtractWarehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(Tables(spark, data_dir).extract_lines)
    return warehouse.table("ledger")
