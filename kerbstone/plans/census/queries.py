"""Entry points for the map statistics jobs, which read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.census import features, history, tagging
from kerbstone.sources.tables import Tables
from kerbstone.workspace import new_scratch_path


def buildings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buildings by element kind and type, with address coverage and mean node count."""
    return features.buildings_by_type(Tables(spark, data_dir).elements)


def rank_all_highways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all highways by node count and write the ranking to a scratch directory."""
    return features.rank_all_highways(
        Tables(spark, data_dir).ways, new_scratch_path(spark, "ranking")
    )


def top_highways_by_humps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 15 highways with the most distinct speed humps."""
    tables = Tables(spark, data_dir)
    return features.top_highways_by_humps(tables.ways, tables.nodes)


def lift_gate_node_ways_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the minor highways that pass through a lift-gate node."""
    tables = Tables(spark, data_dir)
    return features.lift_gate_node_ways_by_type(tables.ways, tables.nodes)


def street_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate addresses, buildings, roads, speed humps and bike trips by street name."""
    tables = Tables(spark, data_dir)
    return features.street_profile(
        tables.elements, tables.ways, tables.nodes, tables.trips
    )


def explode_element_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode tags into one row each, with the parent element and array position."""
    return tagging.element_tags(Tables(spark, data_dir).elements)


def tag_key_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each tag key: usage by element kind, distinct value count and most frequent value."""
    return tagging.tag_key_statistics(Tables(spark, data_dir).elements)


def tag_key_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between tag keys, to suggest keys an element is likely missing."""
    return tagging.tag_key_rules(Tables(spark, data_dir).elements)


def most_updated_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each extract's most updated elements of any kind, with their tags."""
    return history.most_updated_objects(Tables(spark, data_dir).elements)


def extract_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how recently and by how many editors each extract was updated."""
    return history.extract_freshness(Tables(spark, data_dir).elements)


def tag_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags added, removed or changed by each element update."""
    tables = Tables(spark, data_dir)
    return history.tag_change_history(tables.elements, tables.edits)


def edit_wars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find elements that were reverted to an earlier state."""
    return history.edit_wars(Tables(spark, data_dir).edits)
