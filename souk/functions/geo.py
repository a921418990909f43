"""Great-circle distance between two points."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_RAD = math.pi / 180.0

# Plausible bounds of the country's points, used to flag valid geography.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -28.0)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in km by the spherical law of cosines (radius 6371 km).

    The cosine is clamped to [-1, 1] so rounding never yields NaN, and the
    result is NULL when any coordinate is NULL.
    """
    p1, p2 = lat1 * _RAD, lat2 * _RAD
    dl = (lng2 - lng1) * _RAD
    cosine = F.cos(p1) * F.cos(p2) * F.cos(dl) + F.sin(p1) * F.sin(p2)
    clamped = F.when(cosine > 1.0, F.lit(1.0)).when(cosine < -1.0, F.lit(-1.0)).otherwise(cosine)
    any_null = lat1.isNull() | lng1.isNull() | lat2.isNull() | lng2.isNull()
    return F.when(~any_null, F.acos(clamped) * EARTH_RADIUS_KM)


def in_country(lat: Column, lng: Column) -> Column:
    """True when a point lies inside the country's bounding box (inclusive)."""
    return lat.between(*LAT_RANGE) & lng.between(*LNG_RANGE)
