"""Column expressions for trip features.

All features are built from built-in Spark SQL functions so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column names of the coordinates in the trip tables.
PICKUP_LON = "pickup_longitude"
PICKUP_LAT = "pickup_latitude"
DROPOFF_LON = "dropoff_longitude"
DROPOFF_LAT = "dropoff_latitude"
COORDINATES = (PICKUP_LON, PICKUP_LAT, DROPOFF_LON, DROPOFF_LAT)

# Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Names a saved model may use for its features, in no particular order.
KNOWN_FEATURES = ("lat_dist", "long_dist", "manhattan_dist", "haversine_km", "passenger_count")

_INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c != F.lit(_INF)) & (c != F.lit(-_INF))


def finite_or_null(c: str | Column) -> Column:
    """The value when finite, else null."""
    c = col(c)
    return F.when(is_finite(c), c)


def usable_trip() -> Column:
    """A trip usable for training: a label and four finite coordinates."""
    cond = F.col("trip_duration").isNotNull()
    for name in COORDINATES:
        cond = cond & is_finite(name)
    return cond


def lat_dist(pickup: str = PICKUP_LAT, dropoff: str = DROPOFF_LAT) -> Column:
    """Absolute latitude difference in degrees, unscaled."""
    return F.abs(F.col(dropoff) - F.col(pickup))


def long_dist(pickup: str = PICKUP_LON, dropoff: str = DROPOFF_LON) -> Column:
    """Absolute longitude difference in degrees, unscaled."""
    return F.abs(F.col(dropoff) - F.col(pickup))


def manhattan_dist() -> Column:
    return lat_dist() + long_dist()


def haversine_km(
    lat1: str = PICKUP_LAT,
    lon1: str = PICKUP_LON,
    lat2: str = DROPOFF_LAT,
    lon2: str = DROPOFF_LON,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km; null in, null out; NaN in, NaN out.

    ``a`` is capped at 1 so rounding cannot push ``sqrt(1 - a)`` to NaN.
    The cap is written so that a NaN ``a`` stays NaN (Spark orders NaN
    above every number) and a null stays null.
    """
    p1 = F.radians(F.col(lat1))
    p2 = F.radians(F.col(lat2))
    dp = p2 - p1
    dl = F.radians(F.col(lon2)) - F.radians(F.col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    capped = F.when(F.isnan(a), a).when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.atan2(F.sqrt(capped), F.sqrt(F.lit(1.0) - capped))


def _feature_values() -> dict[str, Column]:
    return {
        "lat_dist": lat_dist(),
        "long_dist": long_dist(),
        "manhattan_dist": manhattan_dist(),
        "haversine_km": haversine_km(),
        "passenger_count": F.col("passenger_count").cast("double"),
    }


def feature_columns() -> list[Column]:
    """All known features of a trip, each under its name."""
    return [value.alias(name) for name, value in _feature_values().items()]


def feature_value(name: Column, finite_only: bool = False) -> Column:
    """Value of the feature called ``name`` (a string column) on this row.

    Unknown names give null.  With ``finite_only`` a NaN or infinite value
    becomes null as well.
    """
    expr = None
    for key, value in _feature_values().items():
        v = finite_or_null(value) if finite_only else value
        expr = F.when(name == F.lit(key), v) if expr is None else expr.when(name == F.lit(key), v)
    return expr
