"""Shortest routes between bike stations, treating highways as undirected and ignoring barriers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    least,
    posexplode,
    sort_array,
    struct,
)

from kerbstone.functions.geo import distance_m, has_valid_coordinates
from kerbstone.functions.tags import HIGHWAY_KEY
from kerbstone.operators.aggregates import count_by
from kerbstone.operators.elements import located_nodes, ways_with_key
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.outlines import resolve_refs, with_next_segment
from kerbstone.operators.proximity import nearest_point
from kerbstone.operators.shortest_paths import (
    RoadGraph,
    nearest_origins,
    shortest_routes,
    with_leg_paths,
)
from kerbstone.operators.trips import STATION_PAIR_COLUMNS, count_trips_between_stations
from kerbstone.parallelism import run_concurrently
from kerbstone.workspace import materialize

# A station with no road node within this distance is considered off the network.
SNAP_RADIUS_M = 200
# Most routes are no longer than the straight-line distance times this factor, plus this margin.
_TYPICAL_DETOUR_FACTOR = 1.5
_DETOUR_MARGIN_M = 1000


def road_segments(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Materialize the segments between adjacent located highway nodes: `tail`, `head`, coordinates and `length_m`."""
    way_nodes = with_next_segment(
        resolve_refs(ways_with_key(ways, HIGHWAY_KEY), located_nodes(nodes))
    )
    segments = way_nodes.dropna(subset="next_node").withColumnsRenamed(
        {"node_id": "tail", "next_node": "head"}
    )
    return materialize(segments.drop("way_id", "pos"), "segments")


def snap_stations(stations: DataFrame, segments: DataFrame) -> DataFrame:
    """Return `(station_id, vertex, lat, lon)` for stations near `segments`, where `vertex` is the nearest endpoint."""
    head = struct(
        col("head").alias("tail"),
        col("next_lat").alias("lat"),
        col("next_lon").alias("lon"),
    )
    endpoints = segments.select(inline(array(struct("tail", "lat", "lon"), head))).toDF(
        "vertex", "lat", "lon"
    )
    valid_stations = stations.filter(has_valid_coordinates())
    snapped_stations = skew_safe_join(
        valid_stations,
        nearest_point(valid_stations, endpoints, SNAP_RADIUS_M),
        ["lat", "lon"],
    )
    return materialize(
        snapped_stations.select("station_id", "vertex", "lat", "lon"),
        "snapped-stations",
    )


def ridden_pairs(trips: DataFrame, snapped_stations: DataFrame) -> DataFrame:
    """Count `trips` per pair of distinct stations, adding nullable `source` and `target` vertices and a search `radius_m`."""
    start_stations = snapped_stations.toDF("start_station_id", "source", "lat", "lon")
    end_stations = snapped_stations.toDF(
        "end_station_id", "target", "end_lat", "end_lon"
    )
    pairs = skew_safe_join(
        count_trips_between_stations(trips), start_stations, "start_station_id", "left"
    )
    pairs = skew_safe_join(pairs, end_stations, "end_station_id", "left")
    radius_m = (
        distance_m("lat", "lon", "end_lat", "end_lon") * _TYPICAL_DETOUR_FACTOR
        + _DETOUR_MARGIN_M
    ).alias("radius_m")
    return materialize(
        pairs.select(*STATION_PAIR_COLUMNS, "trips", "source", "target", radius_m),
        "ridden-pairs",
    )


def _orient_pairs_by_degree(pairs: DataFrame) -> DataFrame:
    """Make the higher-degree vertex of each pair the source, so that one search covers all the routes of a hub."""
    degrees = count_by(
        pairs.select(explode(array("source", "target")).alias("vertex")), "vertex"
    )
    for endpoint_col in ("source", "target"):
        ranks = degrees.select(
            col("vertex").alias(endpoint_col),
            struct("n", "vertex").alias(f"{endpoint_col}_rank"),
        )
        pairs = skew_safe_join(pairs, ranks, endpoint_col, "left")
    sorted_endpoints = sort_array(array("source_rank", "target_rank"), asc=False)[
        "vertex"
    ]
    oriented_pairs = pairs.withColumns(
        {"source": sorted_endpoints[0], "target": sorted_endpoints[1]}
    )
    return materialize(
        oriented_pairs.drop("source_rank", "target_rank"), "oriented-pairs"
    )


def _route_station_pairs(
    trips: DataFrame, stations: DataFrame, segments: DataFrame
) -> tuple[RoadGraph, DataFrame]:
    """Return the graph and the `ridden_pairs` joined to their routes. Both directions of a pair share one route."""
    graph, pairs = run_concurrently(
        trips.sparkSession,
        lambda: RoadGraph.of(segments, directed=False),
        lambda: _orient_pairs_by_degree(
            ridden_pairs(trips, snap_stations(stations, segments))
        ),
    )
    return graph, skew_safe_join(
        pairs,
        shortest_routes(graph, pairs.dropna(subset="radius_m")),
        ["source", "target"],
        "left",
    )


def station_route_lengths(
    trips: DataFrame, stations: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return the `trips` count and shortest `route_m` (null if there is no route) for every station pair with trips."""
    _, routed_pairs = _route_station_pairs(trips, stations, segments)
    return routed_pairs.select(
        *STATION_PAIR_COLUMNS, "trips", col("distance_m").alias("route_m")
    )


def trip_load_on_roads(
    trips: DataFrame, stations: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return `(node_a, node_b, trips)`: trips per segment in either direction, assuming all take the shortest route."""
    graph, routed_pairs = _route_station_pairs(trips, stations, segments)
    grouped_legs = routed_pairs.select("trips", inline("legs")).groupBy(
        "region", "entry", "exit"
    )
    leg_loads = with_leg_paths(
        graph,
        grouped_legs.agg(
            F.max("length_m").alias("length_m"), F.sum("trips").alias("trips")
        ),
    )
    path_vertices = leg_loads.select(
        "trips", "entry", "path", posexplode("path").alias("pos", "vertex")
    )
    endpoints = (coalesce(get("path", col("pos") - 1), "entry"), col("vertex"))
    grouped_segments = path_vertices.groupBy(
        least(*endpoints).alias("node_a"), greatest(*endpoints).alias("node_b")
    )
    return grouped_segments.agg(F.sum("trips").alias("trips"))


def station_catchments(
    stations: DataFrame, segments: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Return `(node_id, station_id, distance_m)`: each road node's nearest station by road, within `radius_m`."""
    graph, snapped_stations = run_concurrently(
        stations.sparkSession,
        lambda: RoadGraph.of(segments, directed=False),
        lambda: snap_stations(stations, segments),
    )
    nearest_stations = nearest_origins(
        graph, snapped_stations.withColumnRenamed("station_id", "origin"), radius_m
    )
    return nearest_stations.toDF("node_id", "station_id", "distance_m")
