"""Geospatial column expressions for coordinates and distances."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost.functions.text import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
COORDINATE_DECIMALS = 4
# Points this close to (0, 0) in both coordinates are placeholders in a European feed.
PLACEHOLDER_DEGREES = 10.0


def great_circle_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the haversine distance in km: exactly symmetric, defined for antipodes, null for a null coordinate."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    hav_angle = haversine(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(
        F.radians(lat_b)
    ) * haversine(lon_a, lon_b)
    return F.nanvl(F.asin(F.sqrt(hav_angle)), F.lit(math.pi / 2)) * (
        2 * EARTH_RADIUS_KM
    )


def trip_distance_km() -> Column:
    """Compute the great-circle distance between a trip's departure and arrival points."""
    return great_circle_km(
        "departure_lat", "departure_lon", "arrival_lat", "arrival_lon"
    )


def is_valid_point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether both coordinates are in range, non-null and non-zero."""
    abs_lat, abs_lon = F.abs(lat), F.abs(lon)
    return F.coalesce(
        (abs_lat > 0) & (abs_lat <= 90) & (abs_lon > 0) & (abs_lon <= 180), F.lit(False)
    )


def is_strict_point(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Check whether a point is valid and is not a placeholder near (0, 0)."""
    return is_valid_point(lat, lon) & (
        F.greatest(F.abs(lat), F.abs(lon)) >= PLACEHOLDER_DEGREES
    )


def has_valid_endpoints() -> Column:
    """Check whether a trip's departure and arrival points are both valid."""
    return is_valid_point("departure_lat", "departure_lon") & is_valid_point(
        "arrival_lat", "arrival_lon"
    )


def round_coordinate(coordinate: ColumnOrName) -> Column:
    """Round a coordinate to the precision used to identify a location, about 11 m."""
    return F.round(coordinate, COORDINATE_DECIMALS)


def to_grid(coordinate: ColumnOrName) -> Column:
    """Quantize a coordinate to an integer grid index in steps of 0.0001 degrees, for use as an exact key."""
    return F.rint(round_coordinate(coordinate) * 10**COORDINATE_DECIMALS).try_cast(
        "int"
    )


def from_grid(grid_index: ColumnOrName) -> Column:
    """Convert a grid index from ``to_grid`` back to degrees."""
    return as_column(grid_index) / 10**COORDINATE_DECIMALS


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Convert a point to Earth-centered Cartesian coordinates, as ``struct<x, y, z>`` in km."""
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_KM).alias("z"),
    )
