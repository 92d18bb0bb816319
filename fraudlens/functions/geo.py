"""Great-circle distance as a Spark column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_miles(lat1, lon1, lat2, lon2, radius_miles: float = 3959.0) -> Column:
    """Haversine distance in miles between two positions given in degrees.

    The haversine term is clamped to 1 so that rounding noise near antipodal
    points cannot push ``asin`` out of its domain (which would give NaN, and
    NaN compares greater than any speed limit). NULL in any input gives NULL.
    """
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = p2 - p1
    dlon = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_miles) * F.asin(F.sqrt(a))
