"""Find intersections of line segments of any length, using equi-joins on the cells of an adaptive grid.

Each segment is assigned to the cells it passes through. A cell with too many candidate pairs is
subdivided, as long as that separates its segments. Segments that share an endpoint cannot cross, so
they are grouped by that endpoint (`fan`) and never paired within a group, however large it is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    signum,
    struct,
    try_divide,
    when,
)

from kerbstone.operators.elements import union_all
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.workspace import delete_materialized, materialize

# A cell is split `SUBDIVISIONS_PER_SIDE` ways per side if it averages more candidate pairs per segment than this.
CROWD = 64
SUBDIVISIONS_PER_SIDE = 8

_MAX_CELL_SIZE = 0.25
_MIN_CELL_SIZE = 1e-8
# Tolerance for floating-point error when assigning a segment to grid cells.
_ROUNDING_MARGIN = 1e-11
_CELL_COLUMNS = ["column", "row"]


def crossings(segments: DataFrame) -> DataFrame:
    """Return `(a, b, x, y)` for each pair of `segments` that intersect at exactly one point, an endpoint of neither.

    A segment has a unique `key` of any sortable type and runs from `(x0, y0)` to `(x1, y1)`, in
    degrees. `a` and `b` are the two keys, with `a < b`.
    """
    cell_size, results = _MAX_CELL_SIZE, []
    segment_cells = materialize(
        _assign_segments_to_cells(_with_fans(segments), cell_size), "cells"
    )
    parent_pair_counts = None
    while True:
        cell_stats = materialize(
            _flag_crowded_cells(segment_cells, parent_pair_counts, cell_size),
            "cell-loads",
        )
        crowded_cells = cell_stats.filter("is_crowded").select(*_CELL_COLUMNS)
        results.append(
            materialize(
                _find_crossings_in_cells(
                    skew_safe_join(
                        segment_cells, crowded_cells, _CELL_COLUMNS, "left_anti"
                    )
                ),
                "crossings",
            )
        )
        if crowded_cells.isEmpty():
            delete_materialized(segment_cells)
            return union_all(*results).distinct()
        cell_size = cell_size / SUBDIVISIONS_PER_SIDE
        parent_pair_counts = cell_stats.select(*_CELL_COLUMNS, "pairs")
        parent_segment_cells = segment_cells
        segment_cells = materialize(
            _assign_segments_to_cells(
                skew_safe_join(
                    parent_segment_cells, crowded_cells, _CELL_COLUMNS, "left_semi"
                ),
                cell_size,
            ),
            "cells",
        )
        delete_materialized(parent_segment_cells)


def _with_fans(segments: DataFrame) -> DataFrame:
    """Pack each `segment` into a struct and add `fan`, its endpoint with the higher degree."""
    endpoints = {f"end_{n}": array(f"x{n}", f"y{n}") for n in (0, 1)}
    packed = segments.withColumns(endpoints).select(
        struct(*segments.columns).alias("segment"), *endpoints
    )
    packed = materialize(packed.filter("end_0 != end_1"), "segments")
    endpoint_degrees = packed.select(explode(array(*endpoints))).groupBy("col").count()
    for name in endpoints:
        packed = skew_safe_join(
            packed, endpoint_degrees.toDF(name, f"{name}_degree"), name
        )
    max_degree_endpoint = greatest(
        *(
            struct(col(f"{name}_degree").alias("n"), col(name).alias("end"))
            for name in endpoints
        )
    )
    return packed.select(
        "segment",
        max_degree_endpoint["end"].alias("fan"),
        *(lit(None).cast("bigint").alias(n) for n in _CELL_COLUMNS),
    )


def _assign_segments_to_cells(segments: DataFrame, cell_size: float) -> DataFrame:
    """Return one row per segment and cell of `cell_size` it passes through, within its current cell if it has one."""
    x0, y0, x1, y1 = (col("segment")[name] for name in ("x0", "y0", "x1", "y1"))

    def explode_cells_between(start: Column, end: Column, parent_col: str) -> Column:
        first = greatest(
            floor((least(start, end) - _ROUNDING_MARGIN) / cell_size),
            col(parent_col) * SUBDIVISIONS_PER_SIDE,
        )
        last = least(
            floor((greatest(start, end) + _ROUNDING_MARGIN) / cell_size),
            (col(parent_col) + 1) * SUBDIVISIONS_PER_SIDE - 1,
        )
        return explode(when(first <= last, sequence(first, last)))

    def interpolate_y(x: Column, fraction_if_vertical: int) -> Column:
        fraction = coalesce(try_divide(x - x0, x1 - x0), lit(fraction_if_vertical))
        return y0 + (y1 - y0) * least(greatest(fraction, lit(0)), lit(1))

    west = col("column") * cell_size - _ROUNDING_MARGIN
    east = (col("column") + 1) * cell_size + _ROUNDING_MARGIN
    segments_by_column = segments.withColumn(
        "column", explode_cells_between(x0, x1, "column")
    )
    return segments_by_column.withColumn(
        "row",
        explode_cells_between(interpolate_y(west, 0), interpolate_y(east, 1), "row"),
    )


def _flag_crowded_cells(
    segment_cells: DataFrame, parent_pair_counts: DataFrame | None, cell_size: float
) -> DataFrame:
    """Return each cell's number of candidate `pairs` and an `is_crowded` flag marking it for subdivision.

    Close parallel segments are paired again in every subcell they pass through. If the previous
    subdivision more than doubled the pair count, the cell is not subdivided further.
    """
    fan_size = col("count").cast("double")
    pair_count = (F.sum(fan_size) ** 2 - F.sum(fan_size**2)).alias("pairs")
    cell_stats = (
        segment_cells.groupBy(*_CELL_COLUMNS, "fan")
        .count()
        .groupBy(*_CELL_COLUMNS)
        .agg(pair_count, F.sum(fan_size).alias("segments"))
    )
    is_crowded = (col("pairs") > CROWD * col("segments")) & lit(
        cell_size > _MIN_CELL_SIZE
    )
    if parent_pair_counts is not None:
        parent_cols = {
            f"parent_{name}": floor(col(name) / SUBDIVISIONS_PER_SIDE)
            for name in _CELL_COLUMNS
        }
        cell_stats = cell_stats.withColumns(parent_cols)
        child_pair_totals = cell_stats.groupBy(*parent_cols).agg(
            F.sum("pairs").alias("after")
        )
        cell_stats = cell_stats.join(
            child_pair_totals.join(
                parent_pair_counts.toDF(*parent_cols, "before"), list(parent_cols)
            ),
            list(parent_cols),
        )
        is_crowded &= col("after") <= 2 * col("before")
    return cell_stats.select(*_CELL_COLUMNS, "pairs", is_crowded.alias("is_crowded"))


def _find_crossings_in_cells(segment_cells: DataFrame) -> DataFrame:
    """Join each segment to the other fans in its cell, then to their segments, to spread a dense cell across tasks."""
    fans = segment_cells.select(
        *_CELL_COLUMNS, col("fan").alias("other_fan")
    ).distinct()
    segment_fan_pairs = skew_safe_join(
        force_shuffle_join(segment_cells), fans, _CELL_COLUMNS
    ).filter("fan < other_fan")
    other_segments = segment_cells.withColumnsRenamed(
        {"fan": "other_fan", "segment": "other"}
    )
    candidates = force_shuffle_join(segment_fan_pairs).join(
        other_segments, [*_CELL_COLUMNS, "other_fan"]
    )
    segment, other = col("segment"), col("other")
    crossing_pairs = candidates.filter(
        _straddles(segment, other) & _straddles(other, segment)
    )

    is_ordered = segment["key"] < other["key"]
    a = when(is_ordered, segment).otherwise(other)
    b = when(is_ordered, other).otherwise(segment)
    crossing_pairs = crossing_pairs.select(a.alias("segment"), b.alias("other"))
    fraction = _orientation(other, segment, 0) / (
        _orientation(other, segment, 0) - _orientation(other, segment, 1)
    )
    intersection = [
        (
            segment[f"{axis}0"] + fraction * (segment[f"{axis}1"] - segment[f"{axis}0"])
        ).alias(axis)
        for axis in "xy"
    ]
    return crossing_pairs.select(
        segment["key"].alias("a"), other["key"].alias("b"), *intersection
    )


def _orientation(line: Column, segment: Column, endpoint: int) -> Column:
    """Return a cross product proportional to the distance of `segment`'s `endpoint` from `line`: positive left, negative right."""
    dy = segment[f"y{endpoint}"] - line["y0"]
    dx = segment[f"x{endpoint}"] - line["x0"]
    return (line["x1"] - line["x0"]) * dy - (line["y1"] - line["y0"]) * dx


def _straddles(line: Column, segment: Column) -> Column:
    """Return whether the endpoints of `segment` lie on opposite sides of `line`.

    The bounding box check rejects disjoint collinear segments, which rounding could otherwise let through.
    """
    x_in_bounds, y_in_bounds = (
        least(line[f"{axis}0"], line[f"{axis}1"])
        <= greatest(segment[f"{axis}0"], segment[f"{axis}1"])
        for axis in "xy"
    )
    return (
        x_in_bounds
        & y_in_bounds
        & (
            signum(_orientation(line, segment, 0))
            * signum(_orientation(line, segment, 1))
            < 0
        )
    )
