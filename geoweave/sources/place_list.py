"""The six-field place list in decimal degrees.

Layout, tab-separated: ``country, name, id, lat, lon, continent``. Lines of
another shape, or whose id or coordinates do not parse, are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions.numbers import is_decimal, is_int64
from geoweave.functions.text import split_fields

PLACE_LIST_FIELDS = ("country", "name", "id", "lat", "lon", "continent")


def read_place_list(lines: DataFrame) -> DataFrame:
    """Typed places ``(line_id, country, name, id, lat, lon, continent)``."""
    f = lines.select("line_id", split_fields(F.col("line")).alias("_f"))
    f = f.where(F.size("_f") == 6).select(
        "line_id", *[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(PLACE_LIST_FIELDS)]
    )
    ok = is_int64(F.col("id")) & is_decimal(F.col("lat")) & is_decimal(F.col("lon"))
    return f.where(ok).select(
        "line_id",
        "country",
        "name",
        F.col("id").cast("bigint").alias("id"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"),
        "continent",
    )
