"""Geographic distance and speed calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.config import HOUR_MS

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance between two points given in degrees; null if any coordinate is null.

    Floating-point error can push the haversine just outside [0, 1] for antipodal points or out-of-range
    latitudes. It is clamped, so finite coordinates never produce NaN.
    """
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    haversine = _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    clamped = F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0))
    has_coordinates = (lat1 + lon1 + lat2 + lon2).isNotNull()
    return F.when(has_coordinates, F.asin(F.sqrt(clamped)) * (2 * EARTH_RADIUS_KM))


def speed_kmh(distance_km: Column, gap_ms: Column) -> Column:
    """Return the speed needed to cover a distance, or null if ``gap_ms`` is not positive."""
    return F.when(gap_ms > 0, distance_km / (gap_ms / HOUR_MS))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
