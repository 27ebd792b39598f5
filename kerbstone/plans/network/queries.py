"""Entry points that run the graph jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from kerbstone.plans.network import (
    connectivity,
    legal_routes,
    pagerank,
    relations,
    routes,
)
from kerbstone.schemas import ELEMENT_KINDS
from kerbstone.sources.tables import Tables


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the road network."""
    return connectivity.road_components(Tables(spark, data_dir).ways)


def connected_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group connected ways into streets, and count each street's nodes and speed humps."""
    tables = Tables(spark, data_dir)
    return connectivity.connected_streets(tables.ways, tables.nodes)


def roads_behind_lift_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the roads that are reachable from main roads only through a lift gate."""
    tables = Tables(spark, data_dir)
    return connectivity.roads_behind_lift_gates(tables.ways, tables.nodes)


def station_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign road nodes to the nearest station by road distance, within one kilometre."""
    tables = Tables(spark, data_dir)
    return routes.station_catchments(
        tables.stations, routes.road_segments(tables.ways, tables.nodes)
    )


def station_route_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest road distance for every station pair with trips."""
    tables = Tables(spark, data_dir)
    return routes.station_route_lengths(
        tables.trips, tables.stations, routes.road_segments(tables.ways, tables.nodes)
    )


def trip_load_on_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bike traffic on every road segment from the trips' shortest routes."""
    tables = Tables(spark, data_dir)
    return routes.trip_load_on_roads(
        tables.trips, tables.stations, routes.road_segments(tables.ways, tables.nodes)
    )


def legal_bike_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes between stations that respect one-way streets, access tags, barriers and turn restrictions."""
    tables = Tables(spark, data_dir)
    return _find_legal_routes(tables, tables.nodes, tables.ways, tables.relations)


def signposted_bike_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the legal bike routes after applying the surveyed traffic rules to the map."""
    tables = Tables(spark, data_dir)
    return _find_legal_routes(tables, *map(tables.with_traffic_rules, ELEMENT_KINDS))


def _find_legal_routes(
    tables: Tables, nodes: DataFrame, ways: DataFrame, restrictions: DataFrame
) -> DataFrame:
    bike_routes = legal_routes.legal_bike_routes(
        tables.trips, tables.stations, nodes, ways, restrictions
    )
    return bike_routes.withColumn(
        "node_ids", array_join(col("node_ids").cast("array<string>"), ",")
    )


def expand_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand nested relations into their direct and transitive members, handling cycles."""
    return relations.expand_relations(Tables(spark, data_dir).relations)


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stations by PageRank, weighted by the number of trips between them."""
    return pagerank.station_pagerank(Tables(spark, data_dir).trips)
