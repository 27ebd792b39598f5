"""Match bike stations to map features by name and by location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from kerbstone.functions.geo import has_valid_coordinates
from kerbstone.functions.tags import (
    HIGHWAY_KEY,
    HUMP_TAG,
    NAME_KEY,
    STREET_KEY,
    first_tag_value,
    has_key,
    has_tag,
)
from kerbstone.functions.text import normalise_name
from kerbstone.operators.aggregates import argmax_per_group
from kerbstone.operators.edit_distance import edit_distance_join
from kerbstone.operators.elements import (
    explode_node_refs,
    located_nodes,
    union_all,
    ways_with_key,
)
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.operators.proximity import nearest_point, sum_within_radius
from kerbstone.operators.trips import count_trips
from kerbstone.plans.quality.spellings import street_counts
from kerbstone.workspace import materialize_all


def match_station_names(
    trips: DataFrame, elements: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return the closest address `street` and its `edit_distance` for each start `station_name`, or nulls if unmatched.

    Case and spacing are ignored. Ties go to the street with more tags, then to the lexicographically
    smaller one. Fuzzy matching runs only on names without an exact match.
    """
    names = (
        trips.select(col("start_station_name").alias("station_name"))
        .dropna()
        .distinct()
    )
    streets = street_counts(elements).withColumn(
        "folded_street", normalise_name(col("street"))
    )
    names, streets = materialize_all(
        names=names.withColumn("folded", normalise_name(col("station_name"))),
        streets=argmax_per_group(
            streets.filter("folded_street != ''"), "folded_street", "street", "n"
        ),
    )
    normalised_names = names.select("folded").filter("folded != ''").distinct()
    is_exact_match = col("folded") == col("folded_street")
    candidates = union_all(
        normalised_names.join(streets, is_exact_match).withColumn(
            "edit_distance", lit(0)
        ),
        edit_distance_join(
            normalised_names.join(streets, is_exact_match, "left_anti"),
            "folded",
            streets,
            "folded_street",
            max_edits,
        ),
    )
    best_matches = candidates.groupBy("folded").agg(
        F.min(struct("edit_distance", -col("n"), "street")).alias("best")
    )
    return skew_safe_join(names, best_matches, "folded", "left").select(
        "station_name", "best.street", "best.edit_distance"
    )


def nearest_road_to_station(
    stations: DataFrame, ways: DataFrame, nodes: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """Return each station's nearest highway node within `radius_m`: `node_id`, `distance_m`, `way_id` and `street`.

    These are null if no node is in range. If several highways share the node, the smallest way id is used.
    """
    highways = ways_with_key(ways, HIGHWAY_KEY, street=first_tag_value(NAME_KEY))
    min_way_per_node = (
        explode_node_refs(highways, "way_id")
        .groupBy("node_id")
        .agg(F.min("way_id").alias("way_id"))
    )
    road_nodes = located_nodes(nodes).join(
        force_shuffle_join(min_way_per_node), "node_id"
    )
    nearest_nodes = nearest_point(
        stations.filter(has_valid_coordinates()), road_nodes, radius_m
    )
    nearest_roads = skew_safe_join(
        nearest_nodes, highways.select("way_id", "street"), "way_id"
    )
    station_roads = skew_safe_join(stations, nearest_roads, ["lat", "lon"], "left")
    return station_roads.select(
        "station_id", "node_id", "distance_m", "way_id", "street"
    )


def station_surroundings(
    stations: DataFrame, trips: DataFrame, nodes: DataFrame, radius_m: float = 300
) -> DataFrame:
    """Count the `addresses`, `shops`, `amenities` and `humps` within `radius_m` of each station, and its `departures`.

    Stations without valid coordinates are excluded.
    """
    features = {
        "addresses": has_key(STREET_KEY),
        "shops": has_key("shop"),
        "amenities": has_key("amenity"),
        "humps": has_tag(HUMP_TAG),
    }
    located_stations = stations.filter(has_valid_coordinates())
    feature_nodes = located_nodes(nodes, **features).filter(greatest(*features))
    feature_indicators = feature_nodes.withColumns(
        {name: col(name).cast("bigint") for name in features}
    )
    nearby_counts = sum_within_radius(
        located_stations, feature_indicators, radius_m, list(features)
    )
    departures = count_trips(trips, "start_station_id").toDF("station_id", "departures")
    count_columns = [*features, "departures"]
    enriched_stations = skew_safe_join(
        located_stations, nearby_counts, ["lat", "lon"], "left"
    ).join(departures, "station_id", "left")
    return enriched_stations.select("station_id", *count_columns).fillna(
        0, count_columns
    )
