"""Geospatial expressions on a spherical earth. Coordinates are in degrees and distances in metres."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    coalesce,
    col,
    conv,
    cos,
    floor,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_195.0


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def has_valid_coordinates() -> Column:
    """Return whether the `lat` and `lon` columns are within their valid ranges. Never null."""
    return coalesce((F.abs("lat") <= 90) & (F.abs("lon") <= 180), lit(False))


def distance_m(
    lat: Column | str,
    lon: Column | str,
    other_lat: Column | str,
    other_lon: Column | str,
) -> Column:
    """Return the great-circle (haversine) distance between two points, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(_to_column(other_lat) - _to_column(lat)) / 2)
    sin_half_dlon = sin(radians(_to_column(other_lon) - _to_column(lon)) / 2)
    haversine = (
        sin_half_dlat**2
        + cos(radians(lat)) * cos(radians(other_lat)) * sin_half_dlon**2
    )
    # Floating-point error can push the haversine of antipodal points slightly above 1.
    return 2 * EARTH_RADIUS_M * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def to_cartesian(lat: str = "lat", lon: str = "lon") -> list[Column]:
    """Convert latitude and longitude to earth-centred Cartesian coordinates `[x, y, z]` in metres."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    return [
        EARTH_RADIUS_M * component
        for component in (
            cos(lat_rad) * cos(lon_rad),
            cos(lat_rad) * sin(lon_rad),
            sin(lat_rad),
        )
    ]


def is_near_segment(
    radius_m: float,
    point: Sequence[Column],
    start: Sequence[Column],
    end: Sequence[Column],
) -> Column:
    """Return whether `point` projects onto the great-circle segment `start`-`end` and is within `radius_m` of it.

    All three points are Cartesian coordinates, as returned by `to_cartesian`.
    """

    def dot(a: Sequence[Column], b: Sequence[Column]) -> Column:
        return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]

    def cross(a: Sequence[Column], b: Sequence[Column]) -> list[Column]:
        return [
            a[axis - 2] * b[axis - 1] - a[axis - 1] * b[axis - 2] for axis in range(3)
        ]

    normal = cross(start, end)
    projects_onto_segment = (dot(cross(start, point), normal) > 0) & (
        dot(cross(point, end), normal) > 0
    )
    return projects_onto_segment & (
        dot(point, normal) ** 2 <= radius_m**2 * dot(normal, normal)
    )


def grid_cell(degrees: Column | str, cells_per_degree: Column | float) -> Column:
    """Return the row or column index of a coordinate in a regular grid. Negative coordinates round down."""
    return floor(_to_column(degrees) * cells_per_degree)


def z_order_index(cells_per_degree: int = 4096) -> Column:
    """Return the Z-order (Morton) index of `lat` and `lon`, which largely preserves spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing the binary digits as base 4 inserts a zero between adjacent bits.
        return conv(F.bin(grid_cell(degrees, cells_per_degree)), 4, 10).cast("bigint")

    return 2 * spread_bits(col("lat") + 90) + spread_bits(col("lon") + 180)
