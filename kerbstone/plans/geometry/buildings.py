"""Building footprints and address containment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from kerbstone.functions import rings
from kerbstone.functions.tags import BUILDING_KEY, STREET_KEY, has_key, array_length
from kerbstone.operators.containment import join_positions_to_rings
from kerbstone.operators.elements import located_nodes, ways_with_key
from kerbstone.operators.joins import skew_safe_join
from kerbstone.operators.outlines import complete_outlines
from kerbstone.workspace import materialize_all


def building_rings(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `(way_id, points)` for closed building ways with at least three vertices, all with valid coordinates."""
    closed_ways = ways_with_key(ways, BUILDING_KEY).filter(
        rings.is_closed_way() & (rings.distinct_ref_count() >= 3)
    )
    return complete_outlines(closed_ways, located_nodes(nodes))


def building_footprints(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the vertex count (`corners`), area, perimeter and centre of each ring from `building_rings`."""
    ring = col("points")
    return building_rings(ways, nodes).select(
        "way_id",
        (array_length(ring) - 1).alias("corners"),
        rings.area_m2(ring).alias("area_m2"),
        rings.perimeter_m(ring).alias("perimeter_m"),
        rings.mean_vertex_coordinate(ring, "lat").alias("centre_lat"),
        rings.mean_vertex_coordinate(ring, "lon").alias("centre_lon"),
    )


def addresses_in_buildings(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Count the `buildings` containing each address node with valid coordinates, and return their lowest `way_id`."""
    # Deduplicate outlines and address coordinates first to avoid fan-out in the point-in-polygon join.
    grouped_rings = building_rings(ways, nodes).groupBy("points")
    addresses, outlines = materialize_all(
        addresses=located_nodes(nodes, is_address=has_key(STREET_KEY)).filter(
            "is_address"
        ),
        outlines=grouped_rings.agg(
            count("*").alias("copies"), F.min("way_id").alias("way_id")
        ),
    )
    matches = join_positions_to_rings(
        addresses.select("lat", "lon").distinct(), outlines
    )
    buildings_per_point = matches.groupBy("lat", "lon").agg(
        F.sum("copies").alias("buildings"), F.min("way_id").alias("way_id")
    )
    enriched_addresses = skew_safe_join(
        addresses, buildings_per_point, ["lat", "lon"], "left"
    )
    return enriched_addresses.select(
        "node_id", zeroifnull("buildings").alias("buildings"), "way_id"
    )
