"""Column expressions for postal code prefixes and geographic distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, length, lpad, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0
POSTAL_PREFIX_LENGTH = 5


def pad_postal_prefix(prefix: Column) -> Column:
    """Restore leading zeros lost when a prefix was stored as a number. Longer codes are never truncated."""
    text = prefix.cast("string")
    return when(
        length(text) < POSTAL_PREFIX_LENGTH, lpad(text, POSTAL_PREFIX_LENGTH, "0")
    ).otherwise(text)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Return the great-circle distance between two points given in degrees, or null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat2 - lat1) / 2), 2)
    lng_term = F.pow(sin(radians(lng2 - lng1) / 2), 2)
    haversine = lat_term + cos(radians(lat1)) * cos(radians(lat2)) * lng_term
    # For antipodal points, floating-point error can push the value slightly above 1.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
