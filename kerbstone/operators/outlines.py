"""Join ways to their node coordinates. Each group is a single way, so it is no larger than one input row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lead,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from kerbstone.functions.geo import distance_m
from kerbstone.operators.elements import explode_node_refs
from kerbstone.operators.joins import lookup_nodes


def way_order_window() -> WindowSpec:
    """Return a window over the node references of each way, ordered by `pos`."""
    return Window.partitionBy("way_id").orderBy("pos")


def resolve_refs(
    ways: DataFrame, nodes: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return one row per node reference found in `nodes`: `way_id`, `columns`, `pos` and the node's columns."""
    return lookup_nodes(explode_node_refs(ways, "way_id", *columns), nodes)


def with_way_points(ways: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Return `way_id`, `columns` and the ordered `points` of each way with at least one node in `nodes`.

    `complete` is true if all of the way's references were resolved.
    """
    way_nodes = resolve_refs(ways, nodes, *columns, size("node_refs").alias("_refs"))
    sorted_points = sort_array(
        collect_list(struct("pos", struct("lat", "lon").alias("point")))
    )
    return way_nodes.groupBy("way_id", *columns).agg(
        sorted_points["point"].alias("points"),
        (count("*") == F.max("_refs")).alias("complete"),
    )


def complete_outlines(ways: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Like `with_way_points`, but keep only the ways whose references are all in `nodes`."""
    return with_way_points(ways, nodes, *columns).filter("complete").drop("complete")


def with_next_segment(way_nodes: DataFrame) -> DataFrame:
    """Add `next_node`, `next_lat`, `next_lon` and `length_m`, which are null at the end of a way and before a missing node."""
    is_adjacent = lead("pos").over(way_order_window()) == col("pos") + 1
    lead_cols = {"next_node": "node_id", "next_lat": "lat", "next_lon": "lon"}
    segments = way_nodes.withColumns(
        {
            target: when(is_adjacent, lead(source).over(way_order_window()))
            for target, source in lead_cols.items()
        }
    )
    return segments.withColumn(
        "length_m", distance_m("lat", "lon", "next_lat", "next_lon")
    )
