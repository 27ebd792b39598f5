"""Ring assembly and area calculation for multipolygon relations, whose rings may span several ways."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    arrow_udf,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    element_at,
    get,
    inline_outer,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from kerbstone.functions.rings import signed_area, to_square_metres, array_sum
from kerbstone.functions.tags import Tag, has_tag, array_length
from kerbstone.operators.aggregates import total
from kerbstone.operators.elements import (
    get_latest_elements,
    filter_latest_elements,
    located_nodes,
)
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.operators.outlines import complete_outlines

MULTIPOLYGON_TAG = Tag("type", "multipolygon")


def multipolygon_areas(
    relations: DataFrame, ways: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return `is_valid` per multipolygon and, if valid, its `outer_rings`, `inner_rings` and `area_m2` excluding holes.

    A multipolygon is valid if it has an outer way, all outer and inner ways have complete coordinates, and the
    ways of each role form closed rings. Each group is limited to one relation, with one small row per member.
    """
    boundary_members = F.filter(
        "members",
        lambda member: (member["kind"] == "way")
        & member["role"].isin("outer", "inner"),
    )
    multipolygons = filter_latest_elements(
        relations, has_tag(MULTIPOLYGON_TAG), members=array_distinct(boundary_members)
    )
    members = multipolygons.select(
        col("id").alias("relation_id"), inline_outer("members")
    )
    members = members.select("relation_id", "role", col("ref").alias("way_id"))

    all_resolved = count("piece") == count("*")
    areas_by_role = (
        skew_safe_join(
            members, _build_ring_pieces(members, ways, nodes), "way_id", "left"
        )
        .groupBy("relation_id", "role")
        .agg(
            when(all_resolved, sort_array(collect_list("piece"))).alias("pieces"),
            F.min("south").alias("south"),
        )
        .withColumn("areas", _ring_areas_column(col("pieces")))
    )
    is_outer = col("role").eqNullSafe("outer")
    area = array_sum(col("areas"))
    ring_count = array_length("areas")
    is_valid = bool_or(is_outer) & bool_and(isnotnull("areas"))
    net_area = F.sum(when(is_outer, area).otherwise(-area))
    return areas_by_role.groupBy("relation_id").agg(
        is_valid.alias("is_valid"),
        when(is_valid, total(when(is_outer, ring_count))).alias("outer_rings"),
        when(is_valid, total(when(~is_outer, ring_count))).alias("inner_rings"),
        when(is_valid, to_square_metres(net_area, F.min("south"))).alias("area_m2"),
    )


def _build_ring_pieces(
    members: DataFrame, ways: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Reduce each valid member way to its endpoints and the signed area between the way and its chord (`bulge`)."""
    member_ways = (
        get_latest_elements(ways, "node_refs")
        .withColumnRenamed("id", "way_id")
        .join(force_shuffle_join(members.select("way_id").distinct()), "way_id")
        .filter(size("node_refs") >= 2)
        .withColumns(
            {"first": get("node_refs", 0), "last": try_element_at("node_refs", lit(-1))}
        )
    )
    points = col("points")
    piece = struct(
        points[0].withField("node", col("first")).alias("start"),
        element_at(points, -1).withField("node", col("last")).alias("end"),
        signed_area(points).alias("bulge"),
    )
    outlines = complete_outlines(member_ways, located_nodes(nodes), "first", "last")
    return outlines.select(
        "way_id", piece.alias("piece"), array_min(points["lat"]).alias("south")
    )


def _ring_areas_column(pieces: Column) -> Column:
    """Return ring areas, using `abs(bulge)` if every ring is a single closed way and the assembly UDF otherwise."""
    start_nodes = pieces["start"]["node"]
    all_single_way_rings = (start_nodes == pieces["end"]["node"]) & (
        array_distinct(start_nodes) == start_nodes
    )
    assembled_areas = arrow_udf(_compute_ring_areas_batch, "array<double>")(
        when(~all_single_way_rings, pieces)
    )
    return when(
        all_single_way_rings, transform(pieces["bulge"], lambda area: F.abs(area))
    ).otherwise(assembled_areas)


def _compute_ring_areas(pieces: list[dict]) -> list[float] | None:
    """Assemble the pieces into rings and return their areas, or None if any endpoint's degree is not two."""
    adjacency = defaultdict(list)
    for index, piece in enumerate(pieces):
        adjacency[piece["start"]["node"]].append((index, piece["end"], piece["bulge"]))
        adjacency[piece["end"]["node"]].append((index, piece["start"], -piece["bulge"]))
    if any(len(edges) != 2 for edges in adjacency.values()):
        return None

    areas, visited = [], set()
    for start_index, piece in enumerate(pieces):
        if start_index in visited:
            continue
        origin = current_point = piece["start"]
        area = 0.0
        while edges := [
            edge for edge in adjacency[current_point["node"]] if edge[0] not in visited
        ]:
            index, next_point, piece_area = edges[0]
            visited.add(index)
            area += piece_area + _signed_triangle_area(
                origin, current_point, next_point
            )
            current_point = next_point
        areas.append(abs(area))
    return areas


def _signed_triangle_area(a: dict, b: dict, c: dict) -> float:
    return (
        (b["lon"] - a["lon"]) * (c["lat"] - a["lat"])
        - (c["lon"] - a["lon"]) * (b["lat"] - a["lat"])
    ) / 2


def _compute_ring_areas_batch(piece_lists: pa.Array) -> pa.Array:
    return pa.array(
        [pieces and _compute_ring_areas(pieces) for pieces in piece_lists.to_pylist()],
        pa.list_(pa.float64()),
    )
