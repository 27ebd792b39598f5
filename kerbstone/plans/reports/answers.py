"""Transformations for the standard reports.

These reports do not deduplicate their input: every occurrence of a repeated tag or element is
counted. The jobs in `plans.census` compute similar metrics on the merged map instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, explode

from kerbstone.functions.tags import (
    BUILDING_KEY,
    HIGHWAY_KEY,
    HUMP_TAG,
    LIFT_GATE_TAG,
    MINOR_HIGHWAY_TYPES,
    STREET_KEY,
    has_tag_before,
)
from kerbstone.functions.text import format_label, split_on_space, tokenize_whitespace
from kerbstone.operators.aggregates import (
    argmax_per_group,
    collapse_by_key,
    count_by,
    count_if_by,
    integer_mean,
)
from kerbstone.operators.elements import (
    explode_node_refs,
    explode_tags,
    filter_tags,
    filter_by_tag_value,
    count_tag_pairs,
    with_node_count,
)
from kerbstone.operators.joins import skew_safe_join, lookup_nodes
from kerbstone.operators.ordering import top_k
from kerbstone.workspace import materialize

# The building tag's key as it appears in raw XML, and the output template for token counts.
BUILDING_TOKEN = 'k="building"'
TOKEN_COUNT_LABEL = "building%s: %s"


def building_count(lines: DataFrame) -> DataFrame:
    """`(token, n)`: how often `k="building"` stands between white space in the raw text. No row if never."""
    line = col("line")
    tokens = lines.filter(line.contains(BUILDING_TOKEN)).select(
        explode(tokenize_whitespace(line)).alias("token")
    )
    return count_by(tokens.filter(col("token") == BUILDING_TOKEN), "token")


def building_token_split(lines: DataFrame) -> DataFrame:
    """`(is_building, n, label)`: the space-separated tokens that are `k="building"`, and all the others."""
    tokens = lines.select(explode(split_on_space(col("line"))).alias("token"))
    counts = count_by(tokens, (col("token") == BUILDING_TOKEN).alias("is_building"))
    return counts.withColumn(
        "label", format_label(TOKEN_COUNT_LABEL, col("is_building"), col("n"))
    )


def addr_tags_per_street(tags: DataFrame) -> DataFrame:
    """Count `addr:street` tags by exact value as `(street, n)`. Tags without a value are grouped under null."""
    return count_by(filter_tags(tags, STREET_KEY), col("v").alias("street"))


def node_addr_tags_per_street(nodes: DataFrame) -> DataFrame:
    """Compute `addr_tags_per_street` for node tags only."""
    return addr_tags_per_street(explode_tags(nodes))


def most_updated_node(nodes: DataFrame) -> DataFrame:
    """Return `(node_id, version)` for the node with the highest version, breaking ties by lowest id."""
    return top_k(
        nodes.select(col("id").alias("node_id"), "version"), "version", "node_id", 1
    )


def most_updated_node_per_document(nodes: DataFrame) -> DataFrame:
    """Return `(node_id, version)` for the highest-version node in each file, deduplicated by node id."""
    versions = nodes.filter(col("version") > 0).select(
        "doc", col("id").alias("node_id"), "version"
    )
    return collapse_by_key(
        argmax_per_group(versions, "doc", "node_id", "version"), "node_id", "version"
    )


def _node_counts_per_tag(ways: DataFrame, key: str) -> DataFrame:
    tags = explode_tags(with_node_count(ways), col("id").alias("way_id"), "node_count")
    return filter_tags(tags, key).select("way_id", "node_count")


def top_highways_by_nodes(ways: DataFrame, k: int = 20) -> DataFrame:
    """Return `(way_id, node_count)` for the top `k` highways by node references, breaking ties by lowest id."""
    return top_k(_node_counts_per_tag(ways, HIGHWAY_KEY), "node_count", "way_id", k)


def highway_node_counts(ways: DataFrame) -> DataFrame:
    """Return `(way_id, node_count)` for every highway, summed across duplicates."""
    return (
        _node_counts_per_tag(ways, HIGHWAY_KEY)
        .groupBy("way_id")
        .agg(F.sum("node_count").alias("node_count"))
    )


def avg_building_nodes(ways: DataFrame) -> DataFrame:
    """Return the mean node reference count of building ways as `avg_nodes`, or one null row if there are none."""
    return _node_counts_per_tag(ways, BUILDING_KEY).agg(
        avg("node_count").alias("avg_nodes")
    )


def avg_building_nodes_truncated(ways: DataFrame) -> DataFrame:
    """Return `avg_building_nodes` truncated to an integer. Empty if there are no buildings."""
    return integer_mean(
        _node_counts_per_tag(ways, BUILDING_KEY), "node_count", "avg_nodes"
    )


def lift_gate_ways_by_type(
    ways: DataFrame, highway_types: Sequence[str] = MINOR_HIGHWAY_TYPES
) -> DataFrame:
    """Count highway and lift-gate tag pairs that share a way id, as `(highway_type, n)`. Zero counts are omitted."""
    pairs = count_tag_pairs(
        explode_tags(ways, "id"), HIGHWAY_KEY, highway_types, LIFT_GATE_TAG
    )
    return pairs.groupBy(col("v").alias("highway_type")).agg(F.sum("pairs").alias("n"))


def lift_gate_ways_by_type_ordered(
    ways: DataFrame, highway_types: Sequence[str] = MINOR_HIGHWAY_TYPES
) -> DataFrame:
    """Count highway tags preceded by a lift-gate tag, as `(highway_type, n)`. Zero counts are included."""
    highways = filter_tags(explode_tags(ways, "tags"), HIGHWAY_KEY, highway_types)
    return count_if_by(
        highways,
        col("v").alias("highway_type"),
        has_tag_before(LIFT_GATE_TAG, col("pos")),
    )


def top_ways_by_humps(ways: DataFrame, nodes: DataFrame, k: int = 15) -> DataFrame:
    """Return `(way_id, hump_count)` for the top `k` ways by speed hump references, including non-highways."""
    hump_tags = filter_tags(
        explode_tags(nodes, col("id").alias("node_id")), HUMP_TAG.k, [HUMP_TAG.v]
    )
    node_refs = explode_node_refs(ways, col("id").alias("way_id"))
    hump_refs = lookup_nodes(node_refs, count_by(hump_tags, "node_id"))
    return top_k(
        hump_refs.groupBy("way_id").agg(F.sum("n").alias("hump_count")),
        "hump_count",
        "way_id",
        k,
    )


def _match_places_to_tags(
    places: DataFrame, tags: DataFrame, tag_key: str | None
) -> DataFrame:
    """Return the places that match a tag value.

    Materializing `places` gives it a known size, so it can be broadcast when small enough, avoiding a shuffle of the tags.
    """
    places = materialize(places, "places")
    tags = tags if tag_key is None else filter_tags(tags, tag_key)
    return filter_by_tag_value(
        places,
        "place",
        skew_safe_join(tags, places.select(col("place").alias("v")), "v", "left_semi"),
    )


def top_bike_start_places(
    tags: DataFrame, trips: DataFrame, k: int = 10, tag_key: str | None = None
) -> DataFrame:
    """Return `(place, trip_count)` for the `k` busiest start stations whose name matches a tag value.

    All tags are considered unless `tag_key` restricts matching to one key, such as `addr:street`.
    """
    trip_counts = count_by(
        trips, col("start_station_name").alias("place"), "trip_count"
    )
    return top_k(
        _match_places_to_tags(trip_counts, tags, tag_key), "trip_count", "place", k
    )


def bike_stations_in_extract(
    tags: DataFrame, trips: DataFrame, tag_key: str | None = None
) -> DataFrame:
    """Return the distinct `(place, description)` of start stations whose name matches a tag value."""
    stations = trips.select(
        col("start_station_name").alias("place"),
        col("start_station_description").alias("description"),
    )
    return _match_places_to_tags(stations.distinct(), tags, tag_key)
