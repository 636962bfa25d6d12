"""Great-circle distance between two points given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used by the distance, and miles-to-kilometres factor.
EARTH_RADIUS_MILES = 3961.0
KM_PER_MILE = 1.60934


def haversine_distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column, unit: str = "mi") -> Column:
    """Haversine distance in miles (``unit='mi'``) or kilometres (``'km'``)."""
    if unit not in ("mi", "km"):
        raise ValueError("unit must be 'mi' or 'km'")
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(a))
    return miles * KM_PER_MILE if unit == "km" else miles
