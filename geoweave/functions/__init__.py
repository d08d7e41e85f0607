"""Column expressions shared by the operators; all run inside Spark's codegen."""

from geoweave.functions.geo import EARTH_RADIUS_KM, cell_index, haversine_km, planar_distance
from geoweave.functions.numbers import is_decimal, is_int64
from geoweave.functions.text import split_fields, space_tokens

__all__ = [
    "EARTH_RADIUS_KM",
    "cell_index",
    "haversine_km",
    "planar_distance",
    "is_decimal",
    "is_int64",
    "split_fields",
    "space_tokens",
]
