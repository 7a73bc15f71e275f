"""Geospatial helpers using 3D Cartesian coordinates to avoid date line and pole edge cases."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions import sum_of

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def position(latitude: str = "latitude", longitude: str = "longitude") -> list[Column]:
    """Return Earth-centred Cartesian columns ``x``, ``y`` and ``z``, in kilometres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    coordinates = [
        xy_radius * F.cos(lon_rad),
        xy_radius * F.sin(lon_rad),
        EARTH_RADIUS_KM * F.sin(lat_rad),
    ]
    return [coordinate.alias(axis) for coordinate, axis in zip(coordinates, AXES)]


def great_circle_metres(deltas_km: Iterable[Column]) -> Column:
    """Compute the great-circle distance in whole metres from per-axis deltas in kilometres."""
    chord = F.sqrt(sum_of(delta * delta for delta in deltas_km))
    half_angle = F.asin(F.least(chord / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    return F.rint(2_000 * EARTH_RADIUS_KM * half_angle)
