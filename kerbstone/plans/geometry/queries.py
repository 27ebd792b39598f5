"""Entry points for the geometry jobs, which read their tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.geometry import (
    buildings,
    density,
    multipolygons,
    roads,
    shape_history,
)
from kerbstone.sources.tables import Tables


def resolve_way_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each way's node references to coordinates, in order."""
    tables = Tables(spark, data_dir)
    return roads.resolve_way_nodes(tables.ways, tables.nodes)


def road_length_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute road length and speed humps per kilometre for each highway type."""
    tables = Tables(spark, data_dir)
    return roads.road_length_by_type(tables.ways, tables.nodes)


def road_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split highways at junctions into the edges of a routable graph."""
    tables = Tables(spark, data_dir)
    return roads.road_graph_edges(tables.ways, tables.nodes)


def route_relation_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each bus line and cycle route, and count its gaps and missing ways."""
    tables = Tables(spark, data_dir)
    return roads.route_relation_lengths(tables.relations, tables.ways, tables.nodes)


def way_shape_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each way's geometry over time, including changes caused by node edits."""
    tables = Tables(spark, data_dir)
    return shape_history.way_shape_history(tables.nodes, tables.ways, tables.edits)


def building_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area, perimeter and centre of every closed building outline."""
    tables = Tables(spark, data_dir)
    return buildings.building_footprints(tables.ways, tables.nodes)


def addresses_in_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every address node to the building whose outline contains it."""
    tables = Tables(spark, data_dir)
    return buildings.addresses_in_buildings(tables.nodes, tables.ways)


def multipolygon_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each multipolygon's ways into rings and compute its area."""
    tables = Tables(spark, data_dir)
    return multipolygons.multipolygon_areas(tables.relations, tables.ways, tables.nodes)


def feature_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buildings, addresses, speed humps and lift gates per grid cell, at three resolutions."""
    tables = Tables(spark, data_dir)
    return density.feature_density_grid(tables.nodes, tables.ways)
