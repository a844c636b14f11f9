"""Great-circle distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in km from coordinates in degrees, or null if any is null."""

    def haversine(start: str, end: str) -> Column:
        return F.pow(F.sin((F.radians(end) - F.radians(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    )
    # Clamp to 1: for antipodal points, floating-point error can exceed the domain of asin.
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
