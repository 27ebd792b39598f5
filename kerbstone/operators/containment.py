"""Point-in-polygon join of positions to rings, implemented as an equi-join on grid cells."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    greatest,
    least,
    sequence,
    when,
)

from kerbstone.functions.geo import grid_cell
from kerbstone.functions.rings import contains, longitudes_in_lat_band
from kerbstone.operators.joins import skew_safe_join, force_shuffle_join

# Cells per degree, from coarse to fine. Each divides the next; the finest cell is about 50 m high.
RESOLUTIONS = (2, 64, 2048)
# A ring whose bounding box covers more fine cells than this is rasterized from coarse to fine instead.
MAX_BOX_CELLS = 64

_CELL_COLUMNS = ("cell_y", "cell_x")
_ROUNDING_MARGIN = 1e-9


def join_positions_to_rings(positions: DataFrame, rings: DataFrame) -> DataFrame:
    """Join each position (`lat`, `lon`) to every ring (`points`) that contains it, keeping the columns of both.

    A small ring is joined to the positions in the cells of its bounding box. One outlier vertex can
    stretch that box over a continent, so a large ring is rasterized from coarse cells to fine ones
    instead, refining only the cells that it overlaps and that contain a position.

    Both inputs are read several times and should be materialized.
    """
    ring = col("points")
    max_resolution = RESOLUTIONS[-1]
    (south, north), (west, east) = _cell_range(
        ring["lat"], max_resolution
    ), _cell_range(ring["lon"], max_resolution)
    is_small = (north - south + 1) * (east - west + 1) <= MAX_BOX_CELLS
    small_ring_cells = (
        rings.filter(is_small)
        .withColumn("cell_y", _explode_range(south, north))
        .withColumn("cell_x", _explode_range(west, east))
    )

    large_ring_cells = _explode_covering_cells(rings.filter(~is_small), RESOLUTIONS[0])
    for coarse, fine in itertools.pairwise(RESOLUTIONS):
        occupied_cells = (
            _with_grid_cell(positions, coarse).select(*_CELL_COLUMNS).distinct()
        )
        large_ring_cells = _explode_covering_cells(
            skew_safe_join(
                large_ring_cells, occupied_cells, _CELL_COLUMNS, "left_semi"
            ),
            fine,
            fine // coarse,
        )

    ring_cells = force_shuffle_join(small_ring_cells.unionByName(large_ring_cells))
    candidates = skew_safe_join(
        _with_grid_cell(positions, max_resolution), ring_cells, _CELL_COLUMNS
    ).drop(*_CELL_COLUMNS)
    return candidates.filter(contains(ring, col("lat"), col("lon")))


def _with_grid_cell(positions: DataFrame, resolution: int) -> DataFrame:
    return positions.withColumns(
        {"cell_y": grid_cell("lat", resolution), "cell_x": grid_cell("lon", resolution)}
    )


def _cell_range(degrees: Column, resolution: int) -> tuple[Column, Column]:
    """Return the first and last grid row or column spanned by an array of coordinates."""
    min_degrees = array_min(degrees) - _ROUNDING_MARGIN
    max_degrees = array_max(degrees) + _ROUNDING_MARGIN
    return grid_cell(min_degrees, resolution), grid_cell(max_degrees, resolution)


def _explode_range(first: Column, last: Column) -> Column:
    return explode(when(first <= last, sequence(first, last)))


def _explode_covering_cells(
    rings: DataFrame, resolution: int, subdivisions: int | None = None
) -> DataFrame:
    """Return one row per ring and cell it may cover. `subdivisions` splits each row's current cell that many ways per side."""

    def explode_axis_cells(degrees: Column, axis: str) -> Column:
        first, last = _cell_range(degrees, resolution)
        if subdivisions is None:
            return _explode_range(first, last)
        start = col(axis) * subdivisions
        return _explode_range(
            greatest(first, start), least(last, start + (subdivisions - 1))
        )

    ring, cell_y = col("points"), col("cell_y")
    return (
        rings.withColumn("cell_y", explode_axis_cells(ring["lat"], "cell_y"))
        .withColumn(
            "_reach",
            longitudes_in_lat_band(
                ring, cell_y / resolution, (cell_y + 1) / resolution
            ),
        )
        .withColumn("cell_x", explode_axis_cells(col("_reach"), "cell_x"))
        .drop("_reach")
    )
