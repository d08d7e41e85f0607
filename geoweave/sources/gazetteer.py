"""Raw gazetteer lines: splitting, shape checks and the quarantine of rejects.

A gazetteer shard is tab-separated text with eight fields per place::

    id  name  lat_e5  lon_e5  feature_class  feature_code  country  timezone

Coordinates are degrees times 100000 written as integers. Lines are split the
way a JVM reads them: empty fields at the end are dropped, so a place with an
empty time zone has seven fields and is rejected like any other short line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.numbers import is_int64
from geoweave.functions.text import split_fields

GAZETTEER_FIELDS = (
    "id",
    "name",
    "lat_e5",
    "lon_e5",
    "feature_class",
    "feature_code",
    "country",
    "timezone",
)

REASON_FIELD_COUNT = "field_count"
REASON_BAD_COORDINATE = "bad_coordinate"


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text shards into ``(line_id, shard, line)`` rows.

    ``shard`` is the file name and ``line_id`` a position-derived id that is
    stable for the same files and splits.
    """
    df = spark.read.text(paths)
    return df.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("shard"),
        F.col("value").alias("line"),
    )


def classify_gazetteer(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "shard")) -> DataFrame:
    """Split every line and give the reason it would be rejected, if any.

    Output: the ``keep`` columns that exist, ``n_fields``, the eight
    named fields (null when the count is not eight) and ``reason``: null for
    accepted lines, ``field_count`` when the count is not eight, and
    ``bad_coordinate`` when the id or a coordinate is not a whole number that
    fits a signed 64-bit integer.
    """
    parts = split_fields(F.col("line"))
    keep = [c for c in keep if c in lines.columns]
    # Exploding a one-element array splits each line once: filters on the fields stay above it.
    split = lines.select(*keep, F.explode(F.array(parts)).alias("_f"))
    n = F.size("_f")
    fields = [F.when(n == 8, F.get(F.col("_f"), i)).alias(name) for i, name in enumerate(GAZETTEER_FIELDS)]
    typed = split.select(*keep, n.alias("n_fields"), *fields)
    numeric = is_int64(F.col("id")) & is_int64(F.col("lat_e5")) & is_int64(F.col("lon_e5"))
    reason = (
        F.when(F.col("n_fields") != 8, F.lit(REASON_FIELD_COUNT))
        .when(~numeric, F.lit(REASON_BAD_COORDINATE))
        .otherwise(F.lit(None).cast("string"))
    )
    return typed.withColumn("reason", reason)


def read_gazetteer(lines: DataFrame) -> DataFrame:
    """Lines with exactly eight fields, as eight unchanged strings plus line_id."""
    c = classify_gazetteer(lines)
    return c.where(F.col("n_fields") == 8).select("line_id", *GAZETTEER_FIELDS)


def gazetteer_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with their reason: ``(line_id, shard, reason)``."""
    c = classify_gazetteer(lines)
    return c.where(F.col("reason").isNotNull()).select("line_id", "shard", "reason")
