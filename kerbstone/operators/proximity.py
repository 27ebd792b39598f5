"""Radius and nearest-neighbour searches, implemented as equi-joins on the cells of a 3D Cartesian grid.

Unlike latitude/longitude cells, cubic cells need no special handling at the poles or the antimeridian.
Each site is joined to the points in the 27 cells around it, except those in crowded cells. A crowded
cell is subdivided, the site is compared with an aggregate of each subcell, and only subcells that could
still change its result are refined. The results are exact, and dense areas avoid a cross join of sites
and points.

Sites and points must have valid `lat` and `lon` columns. Sites should be the smaller side.
"""

import itertools
import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    from_json,
    isnull,
    lit,
    sequence,
    sin,
    sqrt,
    struct,
    xxhash64,
)

from kerbstone.functions.geo import (
    EARTH_RADIUS_M,
    distance_m,
    to_cartesian,
    is_near_segment,
)
from kerbstone.operators.aggregates import sum_columns
from kerbstone.operators.elements import union_all
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join
from kerbstone.workspace import materialize, materialize_all

# A cell with more distinct positions than this is split `_SUBCELLS_PER_SIDE` ways per side.
CROWD = 256
_SUBCELLS_PER_SIDE = 8
_MIN_CELL_SIZE_M = 0.001

_AXES = ("_x", "_y", "_z")
_NEIGHBOR_OFFSETS_JSON = json.dumps(
    list(itertools.product((-1, 0, 1), repeat=len(_AXES)))
)

# Splits (site, subcell) pairs into those whose aggregate can be used as is and those that need refining.
CellClassifier = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def nearest_point(
    sites: DataFrame, points: DataFrame, radius_m: float, alike: Sequence[str] = ()
) -> DataFrame:
    """Find the nearest point within `radius_m` of each distinct site, dropping sites that have none.

    The result has the `alike` columns, the site's `lat` and `lon`, `distance_m` and the point's other columns.
    `alike` lists extra join keys that must be equal for a site and a point. Ties are broken by the smallest
    values in the point's other columns.
    """
    site_keys = [*alike, "lat", "lon"]

    def classify_subcells(subcell_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        with_upper_bound = subcell_pairs.withColumn(
            "_best_m", F.min("distance_m").over(Window.partitionBy(*site_keys))
        )
        return subcell_pairs.limit(0), with_upper_bound.filter(
            "distance_m - _spread_m <= _best_m"
        )

    packed_points = points.select(
        *site_keys,
        struct(*(name for name in points.columns if name not in site_keys)).alias(
            "_point"
        )
    )
    candidates = _join_within_radius(
        sites,
        packed_points,
        radius_m,
        alike,
        [F.min("_point").alias("_point")],
        classify_subcells,
    )
    nearest = candidates.groupBy(*site_keys).agg(
        F.min(struct("distance_m", "_point")).alias("nearest")
    )
    return nearest.select(*site_keys, "nearest.distance_m", "nearest._point.*")


def sum_within_radius(
    sites: DataFrame, points: DataFrame, radius_m: float, value_cols: Sequence[str]
) -> DataFrame:
    """Sum `value_cols` over the points within `radius_m` of each distinct site `(lat, lon)`, dropping sites that have none."""

    def classify_subcells(subcell_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        is_fully_inside = col("distance_m") + col("_spread_m") <= radius_m
        return subcell_pairs.filter(is_fully_inside), subcell_pairs.filter(
            ~is_fully_inside
        )

    return (
        _join_within_radius(
            sites, points, radius_m, (), sum_columns(*value_cols), classify_subcells
        )
        .groupBy("lat", "lon")
        .agg(*sum_columns(*value_cols))
    )


def sites_near_segments(
    sites: DataFrame, segments: DataFrame, radius_m: float, alike: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct sites within `radius_m` of a segment between its endpoints, which `nearest_point` can miss.

    `segments` must also have `next_lat`, `next_lon` and `length_m`. Each segment is sampled every `radius_m`,
    so a matching site is less than twice that distance from a sample. Crowded cells are not subdivided here.
    """
    site_keys = [*alike, "lat", "lon"]
    endpoints = (to_cartesian(), to_cartesian("next_lat", "next_lon"))
    num_steps = ceil(col("length_m") / radius_m)
    angle = col("length_m") / EARTH_RADIUS_M
    fraction = col("_step") / num_steps
    sample_coords = (
        (sin(angle - angle * fraction) * a + sin(angle * fraction) * b) / sin(angle)
        for a, b in zip(*endpoints)
    )
    segment_cells = (
        segments.filter("length_m > 0")
        .withColumn("_step", explode(sequence(lit(0), num_steps)))
        .withColumns(dict(zip(_AXES, sample_coords, strict=True)))
        .select(*alike, _cube(2 * radius_m), array(*endpoints[0]), array(*endpoints[1]))
        .toDF(*alike, "_cube", "_start", "_end")
    )
    probes = _explode_neighbor_cells(
        sites.select(*site_keys).distinct(), 2 * radius_m
    ).withColumn("_site", array(*to_cartesian()))
    candidates = skew_safe_join(
        force_shuffle_join(probes), segment_cells.distinct(), ["_cube", *alike]
    )
    vectors = (
        [col(name)[axis] for axis in range(3)] for name in ("_site", "_start", "_end")
    )
    return (
        candidates.filter(is_near_segment(radius_m, *vectors))
        .select(*site_keys)
        .distinct()
    )


def _join_within_radius(
    sites: DataFrame,
    points: DataFrame,
    radius_m: float,
    alike: Sequence[str],
    summary: list[Column],
    classify_subcells: CellClassifier,
) -> DataFrame:
    """Join each site to the positions and resolved subcells within `radius_m`, with `distance_m` and their `summary` aggregates."""
    site_keys = [*alike, "lat", "lon"]
    cell_keys = ["_cube", *alike]
    cell_size_m = radius_m
    aggregated_points = (
        points.groupBy(*site_keys).agg(*summary).withColumns(_cartesian_columns())
    )
    positions, probes = materialize_all(
        spots=aggregated_points.withColumnsRenamed({"lat": "_lat", "lon": "_lon"}),
        probes=_explode_neighbor_cells(
            sites.select(*site_keys).distinct(), cell_size_m
        ),
    )
    results = []
    while True:
        positions = positions.withColumn("_cube", _cube(cell_size_m))
        crowded_cells = (
            positions.groupBy(*cell_keys)
            .agg((count("*") > CROWD).alias("_crowded"))
            .filter("_crowded")
        )
        if cell_size_m < _MIN_CELL_SIZE_M or crowded_cells.isEmpty():
            return union_all(
                *results, _with_distance(skew_safe_join(positions, probes, cell_keys))
            ).filter(col("distance_m") <= radius_m)

        flagged_positions = materialize(
            skew_safe_join(positions, crowded_cells, cell_keys, "left"), "spots"
        )
        positions = flagged_positions.filter("_crowded").drop("_crowded")
        cell_size_m = cell_size_m / _SUBCELLS_PER_SIDE
        subcell_pairs = _with_distance(
            skew_safe_join(
                probes, _parts(positions, cell_keys, cell_size_m, summary), cell_keys
            )
        )
        resolved, unresolved = classify_subcells(
            subcell_pairs.filter(col("distance_m") - col("_spread_m") <= radius_m)
        )
        results += [
            resolved,
            _with_distance(
                skew_safe_join(
                    flagged_positions.filter(isnull("_crowded")), probes, cell_keys
                )
            ),
        ]
        probes = materialize(
            unresolved.select(*site_keys, col("_part").alias("_cube")), "probes"
        )


def _cartesian_columns() -> dict[str, Column]:
    return dict(zip(_AXES, to_cartesian(), strict=True))


def _cube(cell_size_m: float, step: Column | Sequence[int] = (0, 0, 0)) -> Column:
    """Hash the grid cell, offset by `step`, into one id. If distant cells collide, the distance filter still separates their points."""
    return xxhash64(
        *(
            floor(col(axis) / cell_size_m) + step[index]
            for index, axis in enumerate(_AXES)
        )
    )


def _explode_neighbor_cells(sites: DataFrame, cell_size_m: float) -> DataFrame:
    offset = explode(from_json(lit(_NEIGHBOR_OFFSETS_JSON), "array<array<int>>"))
    site_offsets = sites.withColumns(_cartesian_columns()).withColumn("_step", offset)
    return site_offsets.select(
        *sites.columns, _cube(cell_size_m, col("_step")).alias("_cube")
    )


def _parts(
    spots: DataFrame,
    cell_keys: Sequence[str],
    subcell_size_m: float,
    summary: list[Column],
) -> DataFrame:
    """Aggregate each non-empty subcell (`_part`) to its `summary`, a representative position and a bound on the distance to its other positions."""
    diagonal = sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in _AXES))
    # The margins allow for the Earth's curvature and floating-point error.
    spread_m = (diagonal * 1.01 + 1e-6).alias("_spread_m")
    representative = F.min(struct("_lat", "_lon"))
    return spots.groupBy(*cell_keys, _cube(subcell_size_m).alias("_part")).agg(
        *summary,
        spread_m,
        representative["_lat"].alias("_lat"),
        representative["_lon"].alias("_lon")
    )


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("distance_m", distance_m("lat", "lon", "_lat", "_lon"))
