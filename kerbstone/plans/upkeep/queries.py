"""Map maintenance jobs over the tables in a data directory. Output is written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, isnotnull, lit

from kerbstone.functions.tags import format_tags, array_length
from kerbstone.operators.elements import union_elements
from kerbstone.plans.upkeep import export, merge, tiles
from kerbstone.plans.upkeep.stored_map import StoredMap
from kerbstone.sources.lines import read_markup
from kerbstone.sources.tables import Tables
from kerbstone.sources.xml_cutting import split_records
from kerbstone.sources.xml_parsing import is_parsed, parse_records
from kerbstone.workspace import new_scratch_path


def merge_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping extracts into one map and report the number of stale extracts per element."""
    tables = Tables(spark, data_dir)
    return merge.merge_extracts(
        tables.nodes, tables.ways, tables.relations, new_scratch_path(spark, "merged")
    )


def apply_map_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the nodes and ways, apply the edits, and return the non-deleted elements."""
    tables = Tables(spark, data_dir)
    stored_map = StoredMap(spark, new_scratch_path(spark, "map"))
    stored_map.start_from(tables.nodes, tables.ways)
    stored_map.apply(tables.edits)
    return union_elements(stored_map.table("node"), stored_map.table("way")).select(
        "kind",
        "id",
        "version",
        isnotnull("edit_id").alias("edited"),
        "lat",
        "lon",
        coalesce(array_length("node_refs"), lit(0)).alias("node_count"),
        format_tags().alias("tags"),
    )


def export_highway_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the highways and their nodes as an XML extract, and read it back."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "highways")
    export.export_ways(tables.nodes, tables.ways, output_dir)
    elements = parse_records(split_records(read_markup(spark, output_dir))).filter(
        is_parsed()
    )
    node_refs = array_join(col("node_refs").cast("array<string>"), ",").alias(
        "node_refs"
    )
    return elements.select(
        "kind", "id", "version", "lat", "lon", node_refs, format_tags().alias("tags")
    )


def split_into_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the map into self-contained tiles and count the elements in each."""
    tables = Tables(spark, data_dir)
    return tiles.split_into_tiles(
        tables.nodes, tables.ways, new_scratch_path(spark, "tiles")
    )
