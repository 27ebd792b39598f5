"""Rewrite a road graph so that no path in it violates a turn restriction.

A restriction matches a sequence of arcs (`course`): the last arc of its `from` way, then all arcs of
its `via` ways. Each prefix of that sequence, called a trail, gets its own copy of its end node, with
only the allowed outgoing arcs. A path always moves to the copy for the longest trail it has just
matched, and a copy enforces the restrictions of every trail that is a suffix of its own, so
restrictions may overlap. An ordinary shortest path in the rewritten graph is then a legal route.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    forall,
    get,
    inline,
    lit,
    map_from_entries,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from kerbstone.operators.elements import get_latest_elements
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.workspace import materialize

_ARC_KEY = ["way_id", "tail", "head"]
_ARCS_SCHEMA = "array<struct<way_id: bigint, tail: bigint, head: bigint>>"
_RULE_COLUMNS = ["to_ways", "is_mandatory", "is_u_turn"]


def restricted_trails(
    arcs: DataFrame, restrictions: DataFrame, ways: DataFrame
) -> DataFrame:
    """Materialize one row per restriction and trail, with the trail's `vertex`, last arc and `rule` for the next arc.

    `vertex` is the 64-bit hash of the trail. `endings` holds the hashes of the trail and of its
    suffixes that could also be trails. A restriction whose members are not connected yields no rows.
    """
    incoming_arcs = (
        arcs.select(_ARC_KEY).toDF("from_way", "came_from", "entry").distinct()
    )
    first_arc = array(struct("from_way", "came_from", "entry")).cast(_ARCS_SCHEMA)
    restriction_paths = skew_safe_join(
        incoming_arcs, _resolve_via_paths(restrictions, ways), ["from_way", "entry"]
    )
    path_arcs = restriction_paths.select(
        *_RULE_COLUMNS, concat(first_arc, "via_arcs").alias("course")
    )
    path_arcs = path_arcs.select("*", posexplode("course").alias("pos", "arc"))
    arc_sequence, pos = col("course"), col("pos")

    def hash_trail(start_pos: Column, end_pos: Column) -> Column:
        return xxhash64(F.slice(arc_sequence, start_pos + 1, end_pos - start_pos + 1))

    def can_start_trail(start_pos: Column) -> Column:
        return start_pos.isin(lit(0), pos) | (
            get(arc_sequence, start_pos)["way_id"]
            != get(arc_sequence, start_pos + 1)["way_id"]
        )

    next_vertex = hash_trail(lit(0), pos + 1).alias("next_vertex")
    trails = path_arcs.select(
        hash_trail(lit(0), pos).alias("vertex"),
        "arc.*",
        transform(
            F.filter(sequence(lit(0), pos), can_start_trail),
            lambda start_pos: hash_trail(start_pos, pos),
        ).alias("endings"),
        struct(
            pos,
            next_vertex,
            get(arc_sequence, pos + 1).alias("next_arc"),
            *_RULE_COLUMNS
        ).alias("rule"),
    )
    return materialize(trails.distinct(), "trails")


def remove_forbidden_turns(arcs: DataFrame, trails: DataFrame) -> DataFrame:
    """Redirect `arcs` through the node copies defined by `trails`, giving each copy only its allowed outgoing arcs."""
    entry_arcs = (
        trails.filter("rule.pos = 0")
        .select(*_ARC_KEY, col("vertex").alias("onward"))
        .distinct()
    )
    outgoing_arcs = arcs.join(entry_arcs, _ARC_KEY, "left").withColumn(
        "onward", coalesce("onward", "head")
    )
    node_copies = trails.select("vertex", *_ARC_KEY, explode("endings")).distinct()
    node_copies = node_copies.toDF("copy", "way_in", "came_from", "tail", "vertex")
    node_copies = skew_safe_join(
        node_copies, trails.select("vertex", "rule"), "vertex"
    ).groupBy("copy", "way_in", "came_from", "tail")
    turns = skew_safe_join(
        outgoing_arcs, node_copies.agg(collect_list("rule").alias("rules")), "tail"
    )

    def continues_trail(rule: Column) -> Column:
        return rule["next_arc"].eqNullSafe(struct(*_ARC_KEY))

    def completes_turn(rule: Column) -> Column:
        # When the `to` way is also the incoming way, only the turn type distinguishes its two outgoing arcs.
        is_u_turn = col("head") == col("came_from")
        matches_turn_type = (col("way_id") != col("way_in")) | (
            is_u_turn == rule["is_u_turn"]
        )
        return (
            rule["next_arc"].isNull()
            & array_contains(rule["to_ways"], col("way_id"))
            & matches_turn_type
        )

    def is_turn_allowed(rule: Column) -> Column:
        return when(
            rule["is_mandatory"], continues_trail(rule) | completes_turn(rule)
        ).otherwise(~completes_turn(rule))

    next_vertex = coalesce(
        array_max(F.filter("rules", continues_trail))["next_vertex"], "onward"
    )
    allowed_turns = (
        turns.filter(forall("rules", is_turn_allowed))
        .withColumn("head", next_vertex)
        .withColumn("tail", col("copy"))
    )
    return (
        outgoing_arcs.withColumn("head", col("onward"))
        .select(arcs.columns)
        .union(allowed_turns.select(arcs.columns))
    )


def _resolve_via_paths(restrictions: DataFrame, ways: DataFrame) -> DataFrame:
    """Return one row per restriction, `from_way` and `entry` node from which the `via_arcs` lead to a `to` way."""
    member_ways = restrictions.select(
        "id", explode(array_union("via_ways", "to_ways")).alias("way_id")
    )
    way_refs = get_latest_elements(ways, "node_refs").withColumnRenamed("id", "way_id")
    refs_by_way = map_from_entries(collect_list(struct("way_id", "node_refs"))).alias(
        "refs"
    )
    restriction_refs = (
        skew_safe_join(force_shuffle_join(member_ways), way_refs, "way_id")
        .groupBy("id")
        .agg(refs_by_way)
    )

    def get_node_refs(way_id: Column) -> Column:
        return try_element_at("refs", way_id)

    def extend_path(path: Column, way_id: Column) -> Column:
        """Append the way's arcs, starting from the endpoint where the path ends. If neither matches, the arcs become null."""
        forward_refs = get_node_refs(way_id)
        reversed_refs = reverse(get_node_refs(way_id))
        refs = when(get(forward_refs, 0) == path["end"], forward_refs).when(
            get(reversed_refs, 0) == path["end"], reversed_refs
        )
        arcs = zip_with(
            refs,
            F.slice(refs, 2, size(refs)),
            lambda tail, head: struct(way_id, tail, head),
        )
        arcs = F.filter(arcs.cast(_ARCS_SCHEMA), lambda arc: arc["tail"] != arc["head"])
        return struct(
            concat(path["via_arcs"], arcs).alias("via_arcs"),
            get(reverse(refs), 0).alias("end"),
        )

    first_via_refs = get_node_refs(get("via_ways", 0))
    first_via_endpoints = array(get(first_via_refs, 0), get(reverse(first_via_refs), 0))
    entry_nodes = when(size("via_ways") > 0, first_via_endpoints).otherwise(
        col("via_nodes")
    )
    initial_path = struct(
        array().cast(_ARCS_SCHEMA).alias("via_arcs"), col("entry").alias("end")
    )
    return (
        restrictions.join(restriction_refs, "id")
        .withColumn("entry", explode(entry_nodes))
        .select("*", inline(array(aggregate("via_ways", initial_path, extend_path))))
        .filter(
            exists(
                "to_ways",
                lambda way_id: array_contains(get_node_refs(way_id), col("end")),
            )
        )
        .select(
            explode("from_ways").alias("from_way"), "entry", "via_arcs", *_RULE_COLUMNS
        )
    )
