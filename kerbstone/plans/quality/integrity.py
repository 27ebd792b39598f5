"""Checks for referential integrity between elements and for malformed ways."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    desc_nulls_first,
    desc_nulls_last,
    exists,
    get,
    lit,
    posexplode,
    size,
    struct,
)

from kerbstone.functions.rings import distinct_ref_count, is_closed_way
from kerbstone.functions.tags import (
    BUILDING_KEY,
    HIGHWAY_KEY,
    NAME_KEY,
    STREET_KEY,
    first_tag_value,
    has_key,
)
from kerbstone.operators.crossings import crossings
from kerbstone.operators.edits import ELEMENT_KEY, is_deletion
from kerbstone.operators.elements import (
    union_elements,
    get_latest_elements,
    filter_latest_elements,
    explode_distinct_node_refs,
    first_per_key,
    located_nodes,
    union_all,
    ways_with_key,
)
from kerbstone.operators.joins import skew_safe_join, lookup_nodes, force_shuffle_join
from kerbstone.operators.outlines import resolve_refs, with_next_segment
from kerbstone.operators.proximity import sites_near_segments, nearest_point
from kerbstone.workspace import materialize


def _all_references(ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Return `(parent_kind, parent_id, pos, ref_kind, ref_id)` for every reference in the current ways and relations."""
    way_refs = get_latest_elements(ways, "node_refs").select(
        "id", posexplode("node_refs")
    )
    relation_refs = get_latest_elements(relations, "members").select(
        "id", posexplode("members")
    )
    pos = col("pos").cast("bigint")
    return (
        way_refs.select(lit("way"), "id", pos, lit("node"), "col")
        .union(relation_refs.select(lit("relation"), "id", pos, "col.kind", "col.ref"))
        .toDF("parent_kind", "parent_id", "pos", "ref_kind", "ref_id")
    )


def dangling_references(
    nodes: DataFrame, ways: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return the way and relation references that match no element of their kind, including null references."""
    references = _all_references(ways, relations)
    element_keys = union_elements(nodes, ways, relations).select(
        col("id").alias("ref_id"), col("kind").alias("ref_kind")
    )
    return skew_safe_join(
        references, element_keys.distinct(), element_keys.columns, "left_anti"
    ).select(*references.columns)


def unused_nodes(nodes: DataFrame, ways: DataFrame, relations: DataFrame) -> DataFrame:
    """Return `(node_id, doc, lat, lon)` for untagged nodes that no current way or relation references."""
    referenced_ids = (
        _all_references(ways, relations)
        .filter(col("ref_kind") == "node")
        .select(col("ref_id").alias("id"))
    )
    untagged_nodes = filter_latest_elements(
        nodes, size("tags") == 0, doc="doc", lat="lat", lon="lon"
    )
    return skew_safe_join(
        untagged_nodes, force_shuffle_join(referenced_ids.distinct()), "id", "left_anti"
    ).withColumnRenamed("id", "node_id")


def ways_broken_by_deletions(
    nodes: DataFrame, ways: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return `(way_id, node_id, edit_id, uid)` for each deleted node that a way still references after the edits.

    `edit_id` and `uid` identify the edit to revert and its author.
    """
    latest_first = [desc_nulls_last("version"), desc_nulls_first("edit_id"), "doc"]
    is_deleted = is_deletion().eqNullSafe(True).alias("deleted")
    versions = union_all(union_elements(nodes, ways), edits)
    latest_versions = first_per_key(
        versions, ELEMENT_KEY, latest_first, is_deleted, "node_refs", "edit_id", "uid"
    )
    way_refs = explode_distinct_node_refs(
        latest_versions.filter("kind = 'way' AND NOT deleted"),
        col("id").alias("way_id"),
    )
    deleted_nodes = latest_versions.filter("kind = 'node' AND deleted").select(
        col("id").alias("node_id"), "edit_id", "uid"
    )
    return lookup_nodes(way_refs, deleted_nodes).select(
        "way_id", *deleted_nodes.columns
    )


def addresses_without_street(
    nodes: DataFrame, ways: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Return `(node_id, street, lat, lon)` for address nodes with no part of a highway of that name within `radius_m`.

    Either the address is misspelt or misplaced, or its road is missing or unnamed.
    """
    named_roads = ways_with_key(
        ways, HIGHWAY_KEY, street=first_tag_value(NAME_KEY)
    ).dropna(subset="street")
    node_locations = materialize(
        located_nodes(nodes, street=first_tag_value(STREET_KEY)), "located-nodes"
    )
    addresses = node_locations.dropna(subset="street")
    join_keys = ["street", "lat", "lon"]
    road_points = materialize(
        resolve_refs(named_roads, node_locations.drop("street"), "street"),
        "road-points",
    )
    node_matches = nearest_point(
        addresses, road_points.select(*join_keys, "way_id"), radius_m, alike=["street"]
    )
    unmatched_addresses = materialize(
        skew_safe_join(addresses, node_matches, join_keys, "left_anti"),
        "remote-addresses",
    )
    segment_matches = sites_near_segments(
        unmatched_addresses, with_next_segment(road_points), radius_m, alike=["street"]
    )
    return skew_safe_join(
        unmatched_addresses, segment_matches, join_keys, "left_anti"
    ).select("node_id", *join_keys)


def unjoined_road_crossings(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the points where two highways cross at ground level without a junction, so no route can turn there.

    Each row has the way ids (`way_a` < `way_b`), the reference positions `pos_a` and `pos_b` at which
    the crossing segments start, and the point's `lat` and `lon`. Bridges and tunnels are excluded.
    Segments are treated as straight lines in the longitude/latitude plane.
    """
    is_bridge_or_tunnel = exists(
        "tags", lambda tag: tag["k"].isin("bridge", "tunnel") & (tag["v"] != "no")
    ).eqNullSafe(True)
    roads = filter_latest_elements(
        ways, has_key(HIGHWAY_KEY) & ~is_bridge_or_tunnel, node_refs="node_refs"
    ).withColumnRenamed("id", "way_id")
    segments = with_next_segment(resolve_refs(roads, located_nodes(nodes))).dropna(
        subset="next_node"
    )
    segment_key = struct("way_id", col("pos").cast("bigint").alias("pos"))
    segment_crossings = crossings(
        segments.select(segment_key, "lon", "lat", "next_lon", "next_lat").toDF(
            "key", "x0", "y0", "x1", "y1"
        )
    )
    road_crossings = segment_crossings.filter("a.way_id != b.way_id").select(
        "a.*", "b.*", "y", "x"
    )
    return road_crossings.toDF("way_a", "pos_a", "way_b", "pos_b", "lat", "lon")


def way_defects(ways: DataFrame) -> DataFrame:
    """Return `(way_id, defect, n)` for each defect of a current way that would distort statistics.

    - `too_few_nodes`: the way references fewer than two distinct nodes.
    - `open_building`: the way is a building but not a closed ring.
    - `doubled_node`: `n` references duplicate the preceding reference.
    - `repeated_key`: `n` keys appear in more than one tag.
    - `incomplete_tag`: `n` tags are missing a key or a value.
    """
    refs, keys = col("node_refs"), col("tags.k")
    is_ring = (size(refs) >= 4) & is_closed_way()
    duplicate_keys = F.filter(keys, lambda key, pos: array_position(keys, key) <= pos)
    complete_tags = F.filter("tags", lambda tag: (tag["k"] != "") & (tag["v"] != ""))
    defects = {
        "too_few_nodes": distinct_ref_count() < 2,
        "open_building": has_key(BUILDING_KEY) & ~is_ring,
        "doubled_node": size(
            F.filter(refs, lambda ref, pos: ref == get(refs, pos - 1))
        ),
        "repeated_key": size(array_distinct(duplicate_keys)),
        "incomplete_tag": size("tags") - size(complete_tags),
    }
    defect_counts = get_latest_elements(
        ways, *(count.cast("bigint").alias(name) for name, count in defects.items())
    )
    return (
        defect_counts.withColumnRenamed("id", "way_id")
        .unpivot("way_id", list(defects), "defect", "n")
        .filter("n > 0")
    )
