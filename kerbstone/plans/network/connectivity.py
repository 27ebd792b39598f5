"""Road network connectivity. Roads are connected if they share a node id, whether or not that node exists."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    count_distinct,
    isnull,
    lag,
    last,
    lit,
    size,
    when,
)

from kerbstone.functions.rings import distinct_ref_count
from kerbstone.functions.tags import (
    HIGHWAY_KEY,
    HUMP_TAG,
    LIFT_GATE_TAG,
    NAME_KEY,
    first_tag_value,
    get_tag_values,
)
from kerbstone.operators.aggregates import count_by, sum_columns
from kerbstone.operators.components import (
    connected_components,
    edges_by_shared_key,
    with_component,
)
from kerbstone.operators.elements import (
    explode_distinct_node_refs,
    explode_node_refs,
    nodes_with_tag,
    union_all,
    ways_with_key,
)
from kerbstone.operators.joins import flag_refs_to_nodes, skew_safe_join
from kerbstone.operators.outlines import way_order_window
from kerbstone.workspace import materialize

MAIN_ROAD_TYPES = ("primary", "secondary", "tertiary")


def _with_component_id(ways: DataFrame, output_col: str, *group_cols: str) -> DataFrame:
    """Add `output_col`, the smallest way id reachable through shared nodes among ways with equal `group_cols`."""
    way_nodes = explode_distinct_node_refs(ways, "way_id", *group_cols)
    components = connected_components(
        edges_by_shared_key(way_nodes, "way_id", ["node_id", *group_cols])
    )
    return with_component(ways, "way_id", components, output_col)


def road_components(ways: DataFrame) -> DataFrame:
    """Return `(way_id, component_id, component_ways)` for every highway. Small components indicate unreachable roads."""
    highways = materialize(ways_with_key(ways, HIGHWAY_KEY), "highways")
    way_components = _with_component_id(highways, "component_id").select(
        "way_id", "component_id"
    )
    component_sizes = count_by(way_components, "component_id", "component_ways")
    return skew_safe_join(way_components, component_sizes, "component_id").select(
        "way_id", *component_sizes.columns
    )


def connected_streets(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return `(street_id, street, ways, node_count, hump_count)` per group of connected highways with the same name."""
    named_highways = ways_with_key(
        ways, HIGHWAY_KEY, street=first_tag_value(NAME_KEY)
    ).dropna(subset="street")
    streets = _with_component_id(
        materialize(named_highways, "named-highways"), "street_id", "street"
    )
    street_nodes = explode_distinct_node_refs(streets, "street_id", "street").distinct()
    street_nodes = flag_refs_to_nodes(
        street_nodes, nodes_with_tag(nodes, HUMP_TAG), "is_hump"
    )
    partial_counts = union_all(
        streets.select("street_id", "street", lit(1).alias("ways")),
        street_nodes.withColumns(
            {"node_count": lit(1), "hump_count": col("is_hump").cast("int")}
        ),
    )
    return partial_counts.groupBy("street_id", "street").agg(
        *sum_columns("ways", "node_count", "hump_count")
    )


def roads_behind_lift_gates(
    ways: DataFrame, nodes: DataFrame, main_road_types: Sequence[str] = MAIN_ROAD_TYPES
) -> DataFrame:
    """Return `(way_id, nodes_behind, node_count)` for highways with nodes reachable from main roads only via a lift gate.

    Removing the gates splits the network into connected components, called areas. An area is behind
    gates if it contains no main road but is connected through gates to an area that does.
    """
    way_nodes = materialize(
        _assign_road_sections(ways, nodes, main_road_types), "stretches"
    )
    areas = connected_components(
        edges_by_shared_key(way_nodes.filter("NOT is_gate"), "stretch", ["node_id"])
    )
    way_nodes = with_component(way_nodes, "stretch", areas, "area")
    area_edges = with_component(
        way_nodes.filter("previous_stretch != stretch"),
        "previous_stretch",
        areas,
        "previous_area",
    )
    networks = connected_components(area_edges.select("area", "previous_area")).toDF(
        "area", "network"
    )

    main_areas = (
        way_nodes.filter("on_main_road AND NOT is_gate")
        .select("area", lit(True).alias("is_main"))
        .distinct()
    )
    gated_areas = materialize(networks.join(main_areas, "area", "left"), "gated-areas")
    main_networks = gated_areas.filter("is_main").select("network").distinct()
    areas_behind_gates = skew_safe_join(
        gated_areas.filter(isnull("is_main")), main_networks, "network"
    ).select("area")
    return (
        skew_safe_join(way_nodes.filter("NOT is_gate"), areas_behind_gates, "area")
        .groupBy("way_id")
        .agg(
            count_distinct("node_id").alias("nodes_behind"),
            F.max("node_count").alias("node_count"),
        )
    )


def _assign_road_sections(
    ways: DataFrame, nodes: DataFrame, main_road_types: Sequence[str]
) -> DataFrame:
    """Assign each highway node reference to a section: either a run without gates or gaps, or a single gate.

    `stretch` identifies the section by its first node id. `previous_stretch` is the section of the
    immediately preceding reference, or null if there is none.
    """
    on_main_road = (
        size(array_intersect(get_tag_values(HIGHWAY_KEY), lit(list(main_road_types))))
        > 0
    )
    highways = ways_with_key(
        ways, HIGHWAY_KEY, on_main_road=on_main_road, node_count=distinct_ref_count()
    )
    refs = explode_node_refs(highways, "way_id", "on_main_road", "node_count").dropna(
        subset="node_id"
    )
    way_nodes = flag_refs_to_nodes(
        refs, nodes_with_tag(nodes, LIFT_GATE_TAG), "is_gate"
    )

    window = way_order_window()
    is_adjacent = lag("pos").over(window).eqNullSafe(col("pos") - 1)
    is_section_start = ~is_adjacent | col("is_gate") | lag("is_gate").over(window)
    return (
        way_nodes.withColumn("stretch", when(is_section_start, col("node_id")))
        .withColumn(
            "stretch",
            last("stretch", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("previous_stretch", when(is_adjacent, lag("stretch").over(window)))
    )
