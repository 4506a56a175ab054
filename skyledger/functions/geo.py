"""Geometry on a spherical Earth. A position is a struct with ``latitude`` and ``longitude`` in degrees."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    hypot,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_KM = 6371.0
COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}
AXES = ("x", "y", "z")


def in_range(coordinate: str) -> Column:
    """Return whether ``latitude`` or ``longitude`` is within bounds: false for NaN, null for null."""
    limit = COORDINATE_LIMITS[coordinate]
    return col(coordinate).between(-limit, limit)


def current_position() -> Column:
    """Return the current row's coordinates as a position struct."""
    return struct("latitude", "longitude")


def distance_km(a: Column, b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula, which stays accurate over short distances."""
    sin_half_dlat = sin(radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = sin(radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = cos(radians(a["latitude"])) * cos(radians(b["latitude"]))
    half_angle = asin(
        sqrt(F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2))
    )
    # For antipodal points, floating-point error can push the asin argument just above 1.
    return 2 * EARTH_RADIUS_KM * nanvl(half_angle, lit(math.pi / 2))


def cross_track_km(start: Column, end: Column, position: Column) -> Column:
    """Compute the signed cross-track distance to the great circle from ``start`` to ``end``, positive to the right."""
    angular_distance = distance_km(start, position) / EARTH_RADIUS_KM
    return EARTH_RADIUS_KM * asin(
        sin(angular_distance) * sin(_bearing(start, position) - _bearing(start, end))
    )


def wrap_degrees(angle: Column) -> Column:
    """Wrap an angle into [-180, 180) by at most one full turn. Values already in range are unchanged."""
    return (
        when(angle >= 180, angle - 360).when(angle < -180, angle + 360).otherwise(angle)
    )


def interpolate_position(a: Column, b: Column, fraction: Column) -> Column:
    """Linearly interpolate from ``a`` to ``b`` in degrees, crossing the antimeridian when that is shorter."""
    dlon = b["longitude"] - a["longitude"]
    wrapped_longitude = wrap_degrees(a["longitude"] + wrap_degrees(dlon) * fraction)
    return _make_position(
        a["latitude"] + (b["latitude"] - a["latitude"]) * fraction,
        when(F.abs(dlon) > 180, wrapped_longitude).otherwise(
            a["longitude"] + dlon * fraction
        ),
    )


def to_ecef_km(position: Column) -> dict[str, Column]:
    """Convert a position to Cartesian (ECEF) coordinates, which avoid edge cases at the poles and antimeridian."""
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    return {
        "x": EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_KM * sin(latitude),
    }


def to_ecef_heading(position: Column, bearing_degrees: Column) -> dict[str, Column]:
    """Convert a bearing (clockwise from north) to an ECEF unit vector tangent to the surface at ``position``."""
    latitude = radians(position["latitude"])
    longitude = radians(position["longitude"])
    east = sin(radians(bearing_degrees))
    north = cos(radians(bearing_degrees))
    return {
        "x": -east * sin(longitude) - north * sin(latitude) * cos(longitude),
        "y": east * cos(longitude) - north * sin(latitude) * sin(longitude),
        "z": north * cos(latitude),
    }


def vector_norm(components: Iterable[Column]) -> Column:
    """Compute the Euclidean norm of a vector."""
    return sqrt(sum(F.pow(component, 2) for component in components))


def place_above(vector: Column) -> Column:
    """Project an ECEF vector (a struct of ``x``, ``y`` and ``z``) onto the surface and return its position."""
    x, y, z = (vector[axis] for axis in AXES)
    return _make_position(F.degrees(atan2(z, hypot(x, y))), F.degrees(atan2(y, x)))


def grid_cell(degrees: Column, cells_per_degree: float) -> Column:
    """Return the grid cell index of a coordinate, rounding down."""
    return floor(degrees * cells_per_degree).cast("int")


def _make_position(latitude: Column, longitude: Column) -> Column:
    return struct(latitude.alias("latitude"), longitude.alias("longitude"))


def _bearing(a: Column, b: Column) -> Column:
    """Compute the initial bearing from ``a`` to ``b``, in radians clockwise from north."""
    lat_a = radians(a["latitude"])
    lat_b = radians(b["latitude"])
    dlon = radians(b["longitude"] - a["longitude"])
    north_component = cos(lat_a) * sin(lat_b) - sin(lat_a) * cos(lat_b) * cos(dlon)
    return atan2(sin(dlon) * cos(lat_b), north_component)
