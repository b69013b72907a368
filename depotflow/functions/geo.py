"""Geospatial expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotflow.functions import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def is_valid_gps_fix(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that coordinates are in range and are not (0, 0), which receivers send when they have no fix."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return F.coalesce(in_range & ((latitude != 0) | (longitude != 0)), F.lit(False))


def haversine_distance_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Return the haversine (great-circle) distance in metres between two points given in degrees."""
    lat_a, lon_a, lat_b, lon_b = map(F.radians, (lat_a, lon_a, lat_b, lon_b))
    sin_half_dlat = F.sin((lat_b - lat_a) / 2)
    sin_half_dlon = F.sin((lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(lat_a) * F.cos(lat_b) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))


def to_ecef(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred (ECEF) coordinates in metres, which are continuous at the poles and antimeridian."""
    latitude = F.radians(latitude)
    longitude = F.radians(longitude)
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": EARTH_RADIUS_M * F.sin(latitude),
    }
