"""Distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371.0


def distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the great-circle (haversine) distance between two points given in degrees."""
    haversine = f"""pow(sin(radians({other_lat} - {lat}) / 2), 2)
        + cos(radians({lat})) * cos(radians({other_lat}))
          * pow(sin(radians({other_lon} - {lon}) / 2), 2)"""
    return expr(f"2 * {EARTH_RADIUS_KM}D * asin(sqrt(least({haversine}, 1D)))")


def to_cartesian(lat: str, lon: str) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred x, y, z in km, for ``withColumns``.

    A grid on these has no discontinuity at the antimeridian and no distortion at the poles.
    """
    parallel_radius = f"{EARTH_RADIUS_KM}D * cos(radians({lat}))"
    return {
        "x": expr(f"{parallel_radius} * cos(radians({lon}))"),
        "y": expr(f"{parallel_radius} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM}D * sin(radians({lat}))"),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))
