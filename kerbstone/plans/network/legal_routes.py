"""Shortest legal cycling routes between stations. See `cycling_rules` for the rules applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    isnotnull,
    isnull,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from kerbstone.functions.tags import HIGHWAY_KEY
from kerbstone.operators.elements import first_per_key, located_nodes, ways_with_key
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.outlines import resolve_refs, with_next_segment
from kerbstone.operators.shortest_paths import (
    RoadGraph,
    shortest_routes,
    with_leg_paths,
)
from kerbstone.operators.trips import STATION_PAIR_COLUMNS
from kerbstone.parallelism import run_concurrently
from kerbstone.plans.network import cycling_rules
from kerbstone.plans.network.routes import ridden_pairs, snap_stations
from kerbstone.plans.network.turns import restricted_trails, remove_forbidden_turns
from kerbstone.workspace import materialize_all

_ARC_SCHEMA = "struct<allowed boolean, tail bigint, lat double, lon double, head bigint, next_lat double, next_lon double>"


def legal_bike_routes(
    trips: DataFrame,
    stations: DataFrame,
    nodes: DataFrame,
    ways: DataFrame,
    relations: DataFrame,
) -> DataFrame:
    """Return `trips`, `status`, `route_m` and `node_ids` for each ordered pair of distinct stations with trips.

    Each station is snapped to the nearest node that a cyclist may use. `status` is `ok`, `off_network`
    if a station is unknown or too far from such a node, or `no_legal_route`.
    """
    arcs, restrictions = materialize_all(
        arcs=_build_legal_arcs(ways, nodes),
        rules=cycling_rules.turn_restrictions(relations),
    )
    trails = restricted_trails(arcs, restrictions, ways)
    graph, pairs = run_concurrently(
        trips.sparkSession,
        lambda: _build_legal_graph(arcs, trails),
        lambda: ridden_pairs(trips, snap_stations(stations, arcs)),
    )
    node_copies = trails.select("vertex", col("head").alias("node_id")).distinct()
    routed_pairs = skew_safe_join(
        pairs,
        _find_best_routes(graph, pairs.dropna(), node_copies),
        ["source", "target"],
        "left",
    )
    status = (
        when(isnotnull("route_m"), "ok")
        .when(isnull("radius_m"), "off_network")
        .otherwise("no_legal_route")
    )
    return routed_pairs.select(
        *STATION_PAIR_COLUMNS, "trips", status.alias("status"), "route_m", "node_ids"
    )


def _build_legal_arcs(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one arc per segment and permitted direction. Segments that touch an impassable node are dropped."""
    highways = ways_with_key(
        ways,
        HIGHWAY_KEY,
        is_open=cycling_rules.is_rideable(),
        **cycling_rules.allowed_directions()
    )
    passable_nodes = located_nodes(nodes, is_open=cycling_rules.is_passable()).filter(
        "is_open"
    )
    way_nodes = resolve_refs(
        highways.filter("is_open"), passable_nodes, "forward", "backward"
    )
    start_cols = ("node_id", "lat", "lon")
    end_cols = ("next_node", "next_lat", "next_lon")
    directed_arcs = array(
        struct("forward", *start_cols, *end_cols).cast(_ARC_SCHEMA),
        struct("backward", *end_cols, *start_cols).cast(_ARC_SCHEMA),
    )
    segments = with_next_segment(way_nodes).filter("node_id != next_node")
    return (
        segments.select("way_id", "length_m", inline(directed_arcs))
        .filter("allowed")
        .drop("allowed")
    )


def _build_legal_graph(arcs: DataFrame, trails: DataFrame) -> RoadGraph:
    """Build a directed graph without forbidden turns. Its paths report node copies under their original node ids."""
    allowed_arcs = remove_forbidden_turns(arcs.withColumn("alias", col("head")), trails)
    return RoadGraph.of(
        allowed_arcs.withColumn("alias", nullif("alias", "head")), directed=True
    )


def _find_best_routes(
    graph: RoadGraph, pairs: DataFrame, node_copies: DataFrame
) -> DataFrame:
    """Return `(source, target, route_m, node_ids)` for the shortest route to each target node or any copy of it."""
    route_requests = pairs.groupBy("source", col("target").alias("node_id")).agg(
        F.max("radius_m").alias("radius_m")
    )
    candidate_pairs = route_requests.withColumn("vertex", col("node_id")).unionByName(
        skew_safe_join(route_requests, node_copies, "node_id")
    )
    candidate_pairs = candidate_pairs.withColumnsRenamed(
        {"node_id": "destination", "vertex": "target"}
    )
    routes = candidate_pairs.join(
        shortest_routes(graph, candidate_pairs), ["source", "target"]
    )
    best_routes = first_per_key(
        routes,
        ["source", "destination"],
        ["distance_m", "target"],
        "distance_m",
        "legs",
    )

    route_cols = ("source", "destination", "distance_m")
    legs = best_routes.select(
        *route_cols, posexplode("legs").alias("leg_no", "leg")
    ).select(*route_cols, "leg_no", "leg.*")
    leg_paths = sort_array(collect_list(struct("leg_no", "path")))["path"]
    route_paths = (
        with_leg_paths(graph, legs)
        .groupBy(*route_cols)
        .agg(concat(array("source"), flatten(leg_paths)))
    )
    return route_paths.toDF("source", "target", "route_m", "node_ids")
