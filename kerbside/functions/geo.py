"""Geospatial helpers based on a spherical Earth model.

Spatial jobs use Earth-centred Cartesian coordinates (x, y, z) in metres. A cubic grid over these has no
discontinuity at the antimeridian and no singularity at the poles, and chord length gives exactly the same
ordering as great-circle distance.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt

from kerbside.functions.numbers import clamp

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return true for rows with a valid `latitude` and `longitude`. The feed sends (0, 0) for "unknown"."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def to_cartesian() -> dict[str, Column]:
    """Convert `latitude` and `longitude` to Cartesian x, y and z columns."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = EARTH_RADIUS_M * cos(latitude)
    return {
        "x": xy_radius * cos(longitude),
        "y": xy_radius * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def haversine_distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two structs with `latitude` and `longitude` fields."""
    sin_half_dlat = sin(radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = sin(radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(clamp(haversine, 0, 1)))
