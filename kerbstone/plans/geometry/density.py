"""Feature counts per grid cell, for density maps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, explode, greatest, lit, min_by

from kerbstone.functions.geo import grid_cell
from kerbstone.functions.tags import (
    BUILDING_KEY,
    HUMP_TAG,
    LIFT_GATE_TAG,
    STREET_KEY,
    has_key,
    has_tag,
)
from kerbstone.operators.elements import (
    filter_latest_elements,
    located_nodes,
    union_all,
)
from kerbstone.operators.outlines import resolve_refs


def feature_density_grid(
    nodes: DataFrame, ways: DataFrame, resolutions: Sequence[int] = (8, 64, 512)
) -> DataFrame:
    """Count `buildings`, `addresses`, `humps` and `lift_gates` per non-empty cell at each `cells_per_degree`.

    A way is represented by its first node with valid coordinates. Elements without coordinates are excluded.
    """
    feature_predicates = {
        "buildings": has_key(BUILDING_KEY),
        "addresses": has_key(STREET_KEY),
        "humps": has_tag(HUMP_TAG),
        "lift_gates": has_tag(LIFT_GATE_TAG),
    }
    feature_nodes = located_nodes(nodes, **feature_predicates).filter(
        greatest(*feature_predicates)
    )
    feature_ways = filter_latest_elements(
        ways,
        greatest(*feature_predicates.values()),
        node_refs="node_refs",
        **feature_predicates
    )
    way_points = (
        resolve_refs(
            feature_ways.withColumnRenamed("id", "way_id"),
            located_nodes(nodes),
            *feature_predicates
        )
        .groupBy("way_id", *feature_predicates)
        .agg(min_by("lat", "pos").alias("lat"), min_by("lon", "pos").alias("lon"))
    )
    resolution = col("cells_per_degree")
    return (
        union_all(feature_nodes, way_points)
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .groupBy(
            resolution,
            grid_cell("lat", resolution).alias("cell_y"),
            grid_cell("lon", resolution).alias("cell_x"),
        )
        .agg(*(count_if(name).alias(name) for name in feature_predicates))
    )
