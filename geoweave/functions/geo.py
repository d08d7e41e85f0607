"""Geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for every great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0

# Kilometres per degree of latitude on that sphere; a great-circle distance is
# never shorter than the latitude difference times this factor.
KM_PER_DEGREE = EARTH_RADIUS_KM * math.pi / 180.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km between two points in decimal degrees.

    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)``, clamped to 1 so
    rounding can never push ``asin`` out of its domain; antipodes give
    about 20015.09 km and crossing the 180th meridian takes the short way.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(a, F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def planar_distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance between two points on a plane."""
    dx = _col(x2) - _col(x1)
    dy = _col(y2) - _col(y1)
    return F.sqrt(dx * dx + dy * dy)


def cell_index(coord, cell_deg: float) -> Column:
    """Grid cell of a coordinate: ``floor(coord / cell_deg)`` as an int.

    Rounds toward minus infinity, so -0.1 falls in cell -1 and 0 in cell 0.
    """
    return F.floor(_col(coord) / F.lit(float(cell_deg))).cast("int")
