"""Building, highway and street statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    size,
)

from kerbstone.functions.rings import distinct_ref_count
from kerbstone.functions.tags import (
    BUILDING_KEY,
    HIGHWAY_KEY,
    HUMP_TAG,
    LIFT_GATE_TAG,
    MINOR_HIGHWAY_TYPES,
    NAME_KEY,
    STREET_KEY,
    first_tag_value,
    has_key,
    array_length,
    get_tag_values,
)
from kerbstone.operators.aggregates import count_by, sum_columns
from kerbstone.operators.elements import (
    filter_latest_elements,
    explode_distinct_node_refs,
    nodes_with_tag,
    union_all,
    ways_with_key,
)
from kerbstone.operators.joins import filter_refs_to_nodes
from kerbstone.operators.ordering import with_row_number, ranked_top_k
from kerbstone.operators.trips import count_trips
from kerbstone.sinks.text import write_key_values


def buildings_by_type(elements: DataFrame) -> DataFrame:
    """Compute `buildings`, `with_street` and `avg_nodes` (ways only) per element kind and `building_type`.

    The type is the value of the first building tag; `no` is excluded. A ring's closing node is counted once.
    """
    building_type = first_tag_value(BUILDING_KEY)
    buildings = filter_latest_elements(
        elements,
        has_key(BUILDING_KEY) & ~building_type.eqNullSafe("no"),
        building_type=building_type,
        has_street=has_key(STREET_KEY),
        nodes=distinct_ref_count(),
    )
    return buildings.groupBy("kind", "building_type").agg(
        count("*").alias("buildings"),
        count_if("has_street").alias("with_street"),
        avg("nodes").alias("avg_nodes"),
    )


def rank_all_highways(ways: DataFrame, output_dir: str) -> DataFrame:
    """Return `(way_id, node_count, rank_no)` for every highway, ranked by descending node count, then by id.

    Also writes the ranking as `way_id<TAB>node_count` lines to `output_dir`, which must be a new directory.
    """
    node_counts = filter_latest_elements(
        ways, has_key(HIGHWAY_KEY), node_count=array_length("node_refs")
    ).withColumnRenamed("id", "way_id")
    ranking = with_row_number(node_counts, "rank_no", desc("node_count"), "way_id")
    write_key_values(
        ranking.orderBy("rank_no"), col("way_id"), col("node_count"), output_dir
    )
    return ranking


def top_highways_by_humps(ways: DataFrame, nodes: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` highways by distinct speed hump count, with their rank, type and street name."""
    highways = ways_with_key(
        ways,
        HIGHWAY_KEY,
        highway_type=first_tag_value(HIGHWAY_KEY),
        street=first_tag_value(NAME_KEY),
    )
    hump_refs = filter_refs_to_nodes(
        explode_distinct_node_refs(highways, "way_id"), nodes_with_tag(nodes, HUMP_TAG)
    )
    ranking = ranked_top_k(
        count_by(hump_refs, "way_id", "hump_count"), "hump_count", "way_id", k
    )
    # The ranking has at most k rows, so it is safe to broadcast.
    ranked_highways = highways.join(broadcast(ranking), "way_id")
    return ranked_highways.select(
        "way_id", "rank_no", "hump_count", "highway_type", "street"
    )


def lift_gate_node_ways_by_type(
    ways: DataFrame,
    nodes: DataFrame,
    highway_types: Sequence[str] = MINOR_HIGHWAY_TYPES,
) -> DataFrame:
    """Count `ways`, `gated_ways` (those with a lift-gate node) and distinct `gates` for each of `highway_types`."""
    requested_types = lit(list(highway_types))
    matched_types = array_intersect(requested_types, get_tag_values(HIGHWAY_KEY))
    highways = filter_latest_elements(
        ways, size(matched_types) > 0, node_refs="node_refs", types=matched_types
    )
    highways = highways.withColumn("highway_type", explode("types"))
    gate_refs = filter_refs_to_nodes(
        explode_distinct_node_refs(highways, "id", "highway_type"),
        nodes_with_tag(nodes, LIFT_GATE_TAG),
    )
    partial_counts = union_all(
        ways.sparkSession.range(1, numPartitions=1).select(
            explode(requested_types).alias("highway_type")
        ),
        highways.select("highway_type", lit(1).alias("ways")),
        gate_refs.groupBy("highway_type").agg(
            count_distinct("id").alias("gated_ways"),
            count_distinct("node_id").alias("gates"),
        ),
    )
    return partial_counts.groupBy("highway_type").agg(
        *sum_columns("ways", "gated_ways", "gates")
    )


def street_profile(
    elements: DataFrame, ways: DataFrame, nodes: DataFrame, trips: DataFrame
) -> DataFrame:
    """Count `addresses`, addressed `buildings`, `highways`, their `humps` and bike `trips` per street name.

    Street names come from address tags and highway names; a street missing from either gets zero counts for it.
    If a tag key is repeated, its first value is used.
    """
    addresses = filter_latest_elements(
        elements,
        has_key(STREET_KEY),
        street=first_tag_value(STREET_KEY),
        is_building=has_key(BUILDING_KEY),
    )
    highways = ways_with_key(
        ways, HIGHWAY_KEY, street=first_tag_value(NAME_KEY)
    ).filter(isnotnull("street"))
    hump_nodes = filter_latest_elements(
        nodes, first_tag_value(HUMP_TAG.k) == HUMP_TAG.v
    ).withColumnRenamed("id", "node_id")
    hump_refs = filter_refs_to_nodes(
        explode_distinct_node_refs(highways, "street"), hump_nodes
    ).distinct()
    one = lit(1)
    partial_counts = union_all(
        addresses.select(
            "street",
            one.alias("addresses"),
            col("is_building").cast("int").alias("buildings"),
        ),
        highways.select("street", one.alias("highways")),
        hump_refs.select("street", one.alias("humps")),
        count_trips(trips, "start_station_name").withColumnRenamed(
            "start_station_name", "street"
        ),
    )
    profile = partial_counts.groupBy("street").agg(
        *sum_columns("addresses", "buildings", "highways", "humps", "trips")
    )
    return profile.filter("street IS NOT NULL AND addresses + highways > 0")
