"""Polyline and ring geometry. A polyline is an array of `(lat, lon)` points; a ring ends with its first point."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_remove,
    array_size,
    coalesce,
    concat,
    cos,
    flatten,
    get,
    hypot,
    lit,
    radians,
    size,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)

from kerbstone.functions.geo import METRES_PER_DEGREE


def is_closed_way() -> Column:
    """Return whether the first and last entries of `node_refs` are the same node. Never null."""
    return coalesce(
        get("node_refs", 0) == try_element_at("node_refs", lit(-1)), lit(False)
    )


def distinct_ref_count() -> Column:
    """Count the distinct non-null entries of `node_refs`."""
    return array_size(array_except("node_refs", array(lit(None)))).cast("bigint")


def _map_edges(points: Column, func: Callable[[Column, Column], Column]) -> Column:
    num_edges = size(points) - 1
    return zip_with(F.slice(points, 1, num_edges), F.slice(points, 2, num_edges), func)


def array_sum(values: Column) -> Column:
    """Sum a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def signed_area(points: Column) -> Column:
    """Return the shoelace area in square degrees, positive if anticlockwise. An open polyline is implicitly closed.

    Coordinates are taken relative to the first point, since products of absolute coordinates would
    lose too much precision for small areas.
    """
    origin_lat = points[0]["lat"]
    origin_lon = points[0]["lon"]

    def cross(a: Column, b: Column) -> Column:
        return (a["lon"] - origin_lon) * (b["lat"] - origin_lat) - (
            b["lon"] - origin_lon
        ) * (a["lat"] - origin_lat)

    return array_sum(_map_edges(points, cross)) / 2


def to_square_metres(square_degrees: Column, lat: Column) -> Column:
    """Convert an area from square degrees to square metres at latitude `lat`."""
    return square_degrees * METRES_PER_DEGREE**2 * cos(radians(lat))


def area_m2(ring: Column) -> Column:
    """Return the area of a ring, using a planar approximation around its first point."""
    return to_square_metres(F.abs(signed_area(ring)), ring[0]["lat"])


def perimeter_m(ring: Column) -> Column:
    """Return the length of a ring or polyline, using a planar approximation around its first point."""
    lon_scale = cos(radians(ring[0]["lat"]))
    edge_lengths = _map_edges(
        ring, lambda a, b: hypot((b["lon"] - a["lon"]) * lon_scale, b["lat"] - a["lat"])
    )
    return array_sum(edge_lengths) * METRES_PER_DEGREE


def mean_vertex_coordinate(ring: Column, coordinate: str) -> Column:
    """Return the unweighted mean of `lat` or `lon` over the vertices of a ring."""
    num_vertices = size(ring) - 1
    return array_sum(F.slice(ring[coordinate], 1, num_vertices)) / num_vertices


def _interpolate_lon(a: Column, b: Column, lat: Column) -> Column:
    """Return the longitude at which the line through `a` and `b` crosses `lat`, or null if it is horizontal."""
    return a["lon"] + try_divide(
        (lat - a["lat"]) * (b["lon"] - a["lon"]), b["lat"] - a["lat"]
    )


def contains(ring: Column, lat: Column, lon: Column) -> Column:
    """Return whether the point is inside `ring`, by casting a ray east and applying the even-odd rule."""

    def ray_crosses_edge(a: Column, b: Column) -> Column:
        return ((a["lat"] > lat) != (b["lat"] > lat)) & (
            lon < _interpolate_lon(a, b, lat)
        )

    return size(array_remove(_map_edges(ring, ray_crosses_edge), False)) % 2 == 1


def longitudes_in_lat_band(ring: Column, south: Column, north: Column) -> Column:
    """Return the longitudes of a ring's vertices within a latitude band and of its crossings of the band's edges.

    Their minimum and maximum bound the part of the polygon that lies inside the band.
    """

    def get_crossing_lons(lat: Column) -> Column:
        return _map_edges(
            ring,
            lambda a, b: when(
                (a["lat"] > lat) != (b["lat"] > lat), _interpolate_lon(a, b, lat)
            ),
        )

    vertex_lons = F.filter(ring, lambda point: point["lat"].between(south, north))[
        "lon"
    ]
    return concat(
        vertex_lons, flatten(transform(array(south, north), get_crossing_lons))
    )
