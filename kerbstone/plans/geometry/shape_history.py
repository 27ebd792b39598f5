"""Geometry history of ways. Moving a node changes a way's shape without creating a new version of the way.

Timestamps (`moment`) are in microseconds. An element's state is a struct ordered by edit precedence, so its
state at any timestamp is a running maximum. A way's length is only computed when it or one of its nodes changes.

A way's history is split into intervals, each starting at an edit of the way or after a fixed number of
timestamps. Its nodes are looked up once per interval, and the moves within the interval are replayed on that
initial shape. Each move therefore shuffles one position rather than one per node of the way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    arrays_overlap,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    equal_null,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    nullif,
    posexplode,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    unix_micros,
    when,
    zip_with,
)

from kerbstone.functions.binding import bind_once
from kerbstone.functions.geo import distance_m, has_valid_coordinates
from kerbstone.operators.edits import is_deletion
from kerbstone.operators.elements import get_latest_elements, union_all
from kerbstone.operators.joins import skew_safe_join, lookup_nodes
from kerbstone.operators.ordering import (
    with_previous_row,
    with_running_max,
    with_running_total,
)
from kerbstone.workspace import delete_materialized, materialize, materialize_all

_INITIAL_MOMENT = -(2**63)
# Histories are processed in buckets of 2**36 microseconds, about 19 hours.
_BUCKET_BITS = 36
# An interval contains at most 2**7 timestamps.
_INTERVAL_BITS = 7


def way_shape_history(nodes: DataFrame, ways: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per way and maximal period in which it exists with an unchanged shape.

    The columns are `way_id`, `shape_no` (1-based), `valid_from` (null before all edits), `valid_to`
    (exclusive; null for the current shape), the way's `version` at the start, and `length_m`. A shape
    holds the position of each node reference, or null if the node is missing or has no valid coordinates;
    segments next to a null add no length. Edits with the same timestamp are applied atomically.
    """
    point = when(has_valid_coordinates(), struct("lat", "lon"))
    node_edits = _edit_states(edits, "node", point)
    way_edits = _edit_states(edits, "way", col("node_refs"))
    initial_nodes, way_states = materialize_all(
        nodes=_initial_states(nodes, "node", point),
        ways=_initial_states(ways, "way", col("node_refs")).union(way_edits),
    )
    initial_nodes = initial_nodes.select("node_id", col("state").alias("first"))

    moves = materialize(_find_node_moves(node_edits, initial_nodes), "moves")
    intervals = _build_intervals(way_states, moves)
    shapes = materialize(
        _replay_intervals(_with_initial_shape(intervals, moves, initial_nodes)),
        "shapes",
    )

    changes = with_previous_row(
        shapes, ["way_id"], "moment", "shape", bucket_bits=_BUCKET_BITS
    )
    changes = changes.filter(col("is_step") | ~equal_null("shape", "previous.shape"))
    changes = materialize(
        changes.select("way_id", "moment", "version", "length_m"), "changes"
    )
    delete_materialized(way_states, moves, intervals, shapes)
    changes = changes.withColumns(
        {"exists": isnotnull("length_m").cast("int"), "age": bitwise_not("moment")}
    )
    numbered = with_running_total(
        changes, "exists", "shape_no", ["way_id"], "moment", _BUCKET_BITS
    )
    periods = with_previous_row(
        numbered, ["way_id"], "age", "moment", bucket_bits=_BUCKET_BITS
    ).filter("exists = 1")
    return periods.select(
        "way_id",
        "shape_no",
        timestamp_micros(nullif("moment", lit(_INITIAL_MOMENT))).alias("valid_from"),
        timestamp_micros("previous.moment").alias("valid_to"),
        "version",
        "length_m",
    )


def _initial_states(elements: DataFrame, kind: str, content: Column) -> DataFrame:
    """Convert the latest rows to initial states, which take precedence over edits with the same version."""
    state = struct(
        "version", lit(2**63 - 1).alias("edit_id"), content.alias("content")
    ).alias("state")
    moment = lit(_INITIAL_MOMENT).alias("moment")
    return get_latest_elements(elements, state).select(
        col("id").alias(f"{kind}_id"), moment, "state"
    )


def _edit_states(edits: DataFrame, kind: str, content: Column) -> DataFrame:
    state = struct(
        "version", "edit_id", when(~is_deletion(), content).alias("content")
    ).alias("state")
    moment = unix_micros("edited_at").alias("moment")
    return edits.filter(col("kind") == kind).select(
        col("id").alias(f"{kind}_id"), moment, state
    )


def _resolve_states(candidates: DataFrame, key: str) -> DataFrame:
    """Return each element's effective `state` as of each `moment` in `candidates`, whose states may be null."""
    max_states = candidates.groupBy(key, "moment").agg(F.max("state").alias("offer"))
    return with_running_max(
        max_states, "offer", "state", [key], "moment", _BUCKET_BITS
    ).drop("offer")


def _node_position(state_col: str) -> Column:
    return greatest("first", state_col)["content"]


def _find_node_moves(node_edits: DataFrame, initial_nodes: DataFrame) -> DataFrame:
    """Return `(node_id, moment, point)` for each time a node moves, gains a position or loses it."""
    states = with_previous_row(
        _resolve_states(node_edits, "node_id"),
        ["node_id"],
        "moment",
        "state",
        bucket_bits=_BUCKET_BITS,
    )
    point = _node_position("state")
    moved = skew_safe_join(states, initial_nodes, "node_id", "left").filter(
        ~equal_null(point, _node_position("previous.state"))
    )
    return moved.select("node_id", "moment", point.alias("point"))


def _build_intervals(way_states: DataFrame, moves: DataFrame) -> DataFrame:
    """Materialize one row per interval: `way_id`, its first `moment`, the way's `version` and `refs`, and `steps`.

    A step is a later timestamp in the interval at which a node in `refs` moves, with the `moves` at that timestamp.
    """
    way_node_pairs = way_states.select(
        "way_id", explode("state.content").alias("node_id")
    ).distinct()
    way_moves = lookup_nodes(way_node_pairs, moves).select(
        "way_id", "moment", struct("node_id", "point").alias("move")
    )
    events = union_all(way_states, way_moves).groupBy("way_id", "moment")
    events = materialize(
        events.agg(F.max("state").alias("offer"), collect_list("move").alias("moves")),
        "events",
    )

    # Give each way edit the weight of a full interval so that it always starts a new one.
    weighted = events.withColumn(
        "weight", when(isnull("offer"), 1).otherwise(2**_INTERVAL_BITS)
    )
    weighted = with_running_total(
        weighted, "weight", "total", ["way_id"], "moment", _BUCKET_BITS
    )
    grouped_events = weighted.groupBy(
        "way_id", shiftright("total", _INTERVAL_BITS).alias("stretch")
    ).agg(
        F.min("moment").alias("moment"),
        F.max("offer").alias("offer"),
        sort_array(collect_list(struct("moment", "moves"))).alias("steps"),
    )
    grouped_events = materialize(grouped_events, "gathered-events")
    refs = col("state.content")

    def is_step(event: Column, index: Column) -> Column:
        return (index > 0) & arrays_overlap(event["moves"]["node_id"], refs)

    intervals = with_running_max(
        grouped_events, "offer", "state", ["way_id"], "stretch", _INTERVAL_BITS
    ).select(
        "way_id",
        "moment",
        "state.version",
        refs.alias("refs"),
        F.filter("steps", is_step).alias("steps"),
    )
    intervals = materialize(intervals, "stretches")
    delete_materialized(events, grouped_events)
    return intervals


def _with_initial_shape(
    intervals: DataFrame, moves: DataFrame, initial_nodes: DataFrame
) -> DataFrame:
    """Add the `shape` at the start of each interval, or null if the way does not exist at that time."""
    refs = intervals.select(
        "way_id", "moment", posexplode("refs").alias("pos", "node_id")
    )
    is_later = col("moment") > _INITIAL_MOMENT
    move_states = moves.select(
        "node_id", "moment", struct("moment", "point").alias("state")
    )
    latest_moves = _resolve_states(
        union_all(move_states, refs.filter(is_later).select("node_id", "moment")),
        "node_id",
    )
    later_refs = skew_safe_join(
        refs.filter(is_later),
        latest_moves.filter(isnotnull("state")),
        ["node_id", "moment"],
        "left",
    )
    initial_points = initial_nodes.select(
        "node_id", col("first.content").alias("first_point")
    )
    resolved_refs = lookup_nodes(
        union_all(refs.filter(~is_later), later_refs), initial_points, "left"
    )
    point = when(isnull("state"), col("first_point")).otherwise(col("state.point"))
    ordered_points = sort_array(collect_list(struct("pos", point.alias("point"))))
    way_points = resolved_refs.groupBy("way_id", "moment").agg(
        ordered_points["point"].alias("points")
    )
    shape = when(isnotnull("refs"), coalesce("points", array())).alias("shape")
    return intervals.join(way_points, ["way_id", "moment"], "left").select(
        *intervals.columns, shape
    )


def _replay_intervals(intervals: DataFrame) -> DataFrame:
    """Return `(way_id, moment, version, length_m, is_step, shape)` for the start and each step of every interval.

    A step always changes the shape, so `shape` is only kept on the first and last row, to compare adjacent intervals.
    """

    def apply_moves(shape: Column, moves: Column) -> Column:
        def update_point(ref: Column, point: Column) -> Column:
            return when(
                array_contains(map_keys(moves), ref), try_element_at(moves, ref)
            ).otherwise(point)

        return zip_with("refs", shape, update_point)

    def build_accumulator(shape: Column, lengths: Column) -> Column:
        return struct(
            shape.alias("last_shape"),
            concat(lengths, array(_length_m(shape))).alias("lengths"),
        )

    def apply_step(acc: Column, moves: Column) -> Column:
        return bind_once(
            apply_moves(acc["last_shape"], moves),
            lambda shape: build_accumulator(shape, acc["lengths"]),
        )

    moves_per_step = transform("steps", lambda step: map_from_entries(step["moves"]))
    replay_result = aggregate(
        moves_per_step, build_accumulator(col("shape"), array()), apply_step
    )
    replayed = intervals.select("*", inline(array(replay_result)))
    step = col("step")
    return replayed.select("*", posexplode("lengths").alias("step", "length_m")).select(
        "way_id",
        coalesce(get("steps", step - 1)["moment"], "moment").alias("moment"),
        "version",
        "length_m",
        (step > 0).alias("is_step"),
        when(step == 0, col("shape"))
        .when(step == size("steps"), col("last_shape"))
        .alias("shape"),
    )


def _length_m(shape: Column) -> Column:
    def segment_length(point: Column, pos: Column) -> Column:
        next_point = get(shape, pos + 1)
        return coalesce(
            distance_m(
                point["lat"], point["lon"], next_point["lat"], next_point["lon"]
            ),
            lit(0.0),
        )

    return aggregate(
        transform(shape, segment_length), lit(0.0), lambda acc, length: acc + length
    )
