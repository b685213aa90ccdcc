"""Great-circle distance of a trip by the spherical law of cosines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km and the value of pi used in the distance formula of the trip models.
EARTH_RADIUS_KM = 6371.0
PI = 3.14159265359


def nan_to_null(x: Column) -> Column:
    """NaN becomes NULL; other values, NULL included, are kept."""
    return F.when(~F.isnan(x), x)


def valid_coordinate(x: Column) -> Column:
    """True when the value is neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def _radians(degrees: Column) -> Column:
    return degrees * F.lit(PI) / F.lit(180.0)


def clamp_unit(x: Column) -> Column:
    """Clamp into [-1, 1] for acos. ``least``/``greatest`` skip NULL, so NULL is kept explicitly."""
    return F.when(x.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), x)))


def great_circle_km(start_lat: Column, start_lng: Column, end_lat: Column, end_lng: Column) -> Column:
    """6371 * acos(cos p1 cos p2 cos(l2 - l1) + sin p1 sin p2), p latitudes and l longitudes.

    NULL or NaN in any coordinate gives NULL (an unguarded clamp would turn NULL into half the
    circumference and NaN into 0 km).
    """
    lat1 = _radians(nan_to_null(start_lat))
    lat2 = _radians(nan_to_null(end_lat))
    lng1 = _radians(nan_to_null(start_lng))
    lng2 = _radians(nan_to_null(end_lng))
    cosine = F.cos(lat1) * F.cos(lat2) * F.cos(lng2 - lng1) + F.sin(lat1) * F.sin(lat2)
    return F.lit(EARTH_RADIUS_KM) * F.acos(clamp_unit(cosine))


def great_circle_sql(start_lat: str, start_lng: str, end_lat: str, end_lng: str) -> str:
    """The same formula as SQL text, for coordinates that are NULL where unknown."""
    lat1, lng1, lat2, lng2 = (f"({x} * {PI!r} / 180.0)" for x in (start_lat, start_lng, end_lat, end_lng))
    cosine = f"cos({lat1}) * cos({lat2}) * cos({lng2} - {lng1}) + sin({lat1}) * sin({lat2})"
    return f"{EARTH_RADIUS_KM!r} * acos(least(1.0, greatest(-1.0, {cosine})))"
