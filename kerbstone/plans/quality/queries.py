"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.quality import duplicates, integrity, spellings
from kerbstone.sources.tables import Tables


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references to missing elements, which an inner join would silently drop."""
    tables = Tables(spark, data_dir)
    return integrity.dangling_references(tables.nodes, tables.ways, tables.relations)


def unused_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find untagged, unreferenced nodes that could be removed."""
    tables = Tables(spark, data_dir)
    return integrity.unused_nodes(tables.nodes, tables.ways, tables.relations)


def ways_broken_by_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that delete a node still referenced by a way."""
    tables = Tables(spark, data_dir)
    return integrity.ways_broken_by_deletions(tables.nodes, tables.ways, tables.edits)


def addresses_without_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find address nodes with no nearby road matching their street name."""
    tables = Tables(spark, data_dir)
    return integrity.addresses_without_street(tables.nodes, tables.ways)


def unjoined_road_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find points where two highways cross at ground level without a junction."""
    tables = Tables(spark, data_dir)
    return integrity.unjoined_road_crossings(tables.ways, tables.nodes)


def way_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List way defects that distort building and highway statistics."""
    return integrity.way_defects(Tables(spark, data_dir).ways)


def duplicate_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find buildings that were mapped more than once."""
    tables = Tables(spark, data_dir)
    return duplicates.duplicate_buildings(tables.ways, tables.nodes)


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by multiple elements."""
    return duplicates.duplicate_addresses(Tables(spark, data_dir).elements)


def street_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants and typos in street names, and suggest the intended name."""
    return spellings.street_name_variants(Tables(spark, data_dir).elements)
