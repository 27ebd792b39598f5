"""Geometry of ways, highways and route relations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    isnotnull,
    lag,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    try_divide,
    try_element_at,
    when,
)

from kerbstone.functions.geo import has_valid_coordinates
from kerbstone.functions.tags import (
    HIGHWAY_KEY,
    HUMP_TAG,
    NAME_KEY,
    Tag,
    first_tag_value,
    has_tag,
    array_length,
)
from kerbstone.operators.aggregates import count_by, total
from kerbstone.operators.elements import (
    get_latest_elements,
    filter_latest_elements,
    explode_node_refs,
    located_nodes,
    ways_with_key,
)
from kerbstone.operators.joins import skew_safe_join, lookup_nodes, force_shuffle_join
from kerbstone.operators.outlines import (
    way_order_window,
    resolve_refs,
    with_next_segment,
)

ROUTE_TAG = Tag("type", "route")


def resolve_way_nodes(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `(way_id, pos, node_id, lat, lon, tag_count)` per node reference. Null or dangling ones leave gaps in `pos`."""
    node_lookup = get_latest_elements(
        nodes, "lat", "lon", array_length("tags").alias("tag_count")
    ).withColumnRenamed("id", "node_id")
    resolved_refs = resolve_refs(
        get_latest_elements(ways, "node_refs").withColumnRenamed("id", "way_id"),
        node_lookup,
    )
    return resolved_refs.select(
        "way_id", col("pos").cast("bigint"), *node_lookup.columns
    )


def road_length_by_type(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute `ways`, `length_m`, distinct `humps` and `humps_per_km` per `highway_type`.

    Only segments with valid coordinates at both ends are measured; gaps are not interpolated.
    """
    highways = ways_with_key(
        ways, HIGHWAY_KEY, highway_type=first_tag_value(HIGHWAY_KEY)
    )
    refs = highways.select(
        "way_id", "highway_type", posexplode_outer("node_refs").alias("pos", "node_id")
    )
    # Keep nodes with invalid coordinates so their humps are counted; a null latitude excludes them from segments.
    valid_lat = when(has_valid_coordinates(), col("lat")).alias("lat")
    node_lookup = get_latest_elements(
        nodes, valid_lat, "lon", has_tag(HUMP_TAG).alias("is_hump")
    )
    segments = with_next_segment(
        lookup_nodes(refs, node_lookup.withColumnRenamed("id", "node_id"), "left")
    )
    stats_by_type = segments.groupBy("highway_type").agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("ways"),
        total("length_m").alias("length_m"),
        count_distinct(when(col("is_hump"), col("node_id"))).alias("humps"),
    )
    return stats_by_type.withColumn(
        "humps_per_km", try_divide(1000 * col("humps"), "length_m")
    )


def road_graph_edges(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Split highways into routable graph edges at junctions and at nodes that are missing or lack valid coordinates.

    A junction is a node referenced at least twice across all highways. Each edge spans `start_pos`
    to `end_pos` of its way, connects `from_node` to `to_node`, and has length `length_m`.
    """
    highways = ways_with_key(ways, HIGHWAY_KEY)
    ref_counts = count_by(explode_node_refs(highways), "node_id", "uses")
    road_nodes = located_nodes(nodes).join(force_shuffle_join(ref_counts), "node_id")
    segments = with_next_segment(resolve_refs(highways, road_nodes)).filter(
        isnotnull("next_node")
    )
    pos = col("pos")
    is_edge_start = (col("uses") > 1) | ~lag(pos).over(way_order_window()).eqNullSafe(
        pos - 1
    )
    start_pos = F.max(when(is_edge_start, pos)).over(
        way_order_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        segments.withColumn("start_pos", start_pos.cast("bigint"))
        .groupBy("way_id", "start_pos")
        .agg(
            (F.max(pos) + 1).cast("bigint").alias("end_pos"),
            min_by("node_id", pos).alias("from_node"),
            max_by("next_node", pos).alias("to_node"),
            F.sum("length_m").alias("length_m"),
        )
    )


def route_relation_lengths(
    relations: DataFrame, ways: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the `route` type, `name`, `length_m` and completeness metrics of each route relation, such as a bus line.

    `ways` counts way members, including repeats but excluding stops and platforms. `missing_ways` counts
    those absent from the map. `gaps` counts pairs of consecutive ways that both exist but share no
    endpoint. A closed way, such as a roundabout, can connect at any of its nodes.
    """

    def is_route_way(member: Column) -> Column:
        return (member["kind"] == "way") & ~member["role"].rlike(
            "^(stop|platform)"
        ).eqNullSafe(True)

    way_ids = F.filter("members", is_route_way)["ref"]
    routes = filter_latest_elements(
        relations,
        has_tag(ROUTE_TAG),
        route=first_tag_value("route"),
        name=first_tag_value(NAME_KEY),
        ways=way_ids,
    )
    route_cols = ("relation_id", "route", "name")
    members = routes.withColumnRenamed("id", "relation_id").select(
        *route_cols, posexplode_outer("ways")
    )
    members = members.withColumnRenamed("col", "way_id")

    all_ways = get_latest_elements(ways, "node_refs").withColumnRenamed("id", "way_id")
    member_ways = all_ways.join(
        force_shuffle_join(members.select("way_id").distinct()), "way_id"
    )
    segments = with_next_segment(resolve_refs(member_ways, located_nodes(nodes)))
    ways_with_length = member_ways.join(
        segments.groupBy("way_id").agg(F.sum("length_m").alias("length_m")),
        "way_id",
        "left",
    )
    first_node = get("node_refs", 0)
    last_node = try_element_at("node_refs", lit(-1))
    connection_nodes = when(first_node == last_node, col("node_refs")).when(
        isnotnull("node_refs"), array(first_node, last_node)
    )
    connection_nodes = array_compact(connection_nodes)
    prev_connection_nodes = lag(connection_nodes).over(
        Window.partitionBy("relation_id").orderBy("pos")
    )
    return (
        skew_safe_join(members, ways_with_length, "way_id", "left")
        .withColumn("is_gap", ~arrays_overlap(connection_nodes, prev_connection_nodes))
        .groupBy(*route_cols)
        .agg(
            count("pos").alias("ways"),
            (count("pos") - count("node_refs")).alias("missing_ways"),
            count_if("is_gap").alias("gaps"),
            total("length_m").alias("length_m"),
        )
    )
