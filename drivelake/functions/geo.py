"""Positions and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_M = 6_371_000


def has_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Return true for in-range coordinates other than (0, 0), which recorders write when they have no fix."""
    return expr(
        f"{lat} BETWEEN -90 AND 90 AND {lon} BETWEEN -180 AND 180 AND ({lat} != 0 OR {lon} != 0)"
    )


def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in metres, or null if any coordinate is null."""
    haversine = (
        f"(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)"
        f" + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))"
    )
    return expr(
        f"{2 * EARTH_RADIUS_M} * atan2(sqrt({haversine}), sqrt(abs(1 - {haversine})))"
    )


def longitude_step(start: str, end: str) -> Column:
    """Return the shortest signed difference from ``start`` to ``end`` in degrees east. Exactly 180 keeps its sign."""
    delta = f"({end} - {start})"
    return expr(
        f"CASE WHEN {delta} > 180 THEN {delta} - 360 WHEN {delta} < -180 THEN {delta} + 360 ELSE {delta} END"
    )


def wrap_longitude(lon: str) -> Column:
    """Normalise a longitude to [-180, 180). It must be less than 360 degrees out of range."""
    return expr(
        f"CASE WHEN {lon} >= 180 THEN {lon} - 360 WHEN {lon} < -180 THEN {lon} + 360 ELSE {lon} END"
    )


def cartesian_m(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, which are continuous at the poles and the antimeridian."""
    return {
        "x": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"{EARTH_RADIUS_M} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians({lat}))"),
    }


def grid_cell(degrees: str, cells_per_degree: int) -> Column:
    """Return the index of the grid row or column that contains a coordinate."""
    return expr(f"CAST(floor({degrees} * {cells_per_degree}) AS INT)")
