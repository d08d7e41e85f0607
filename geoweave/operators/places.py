"""Place preparation: validation, typing, region filter, namesakes, sampling.

The build job turns raw gazetteer rows into one place per (name, country):
validate the numbers, convert to degrees, keep the towns of one region,
prefer a capital among namesakes, then take a repeatable hash sample.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.geo import cell_index
from geoweave.functions.sampling import sampled
from geoweave.sources.gazetteer import GAZETTEER_FIELDS, classify_gazetteer

# Defaults of the build job: populated places (class P) that are ordinary
# towns or capitals, in Europe, in Italy.
DEFAULT_CLASSES = ("P",)
DEFAULT_CODES = ("PPL", "PPLC")
DEFAULT_CONTINENTS = ("Europe",)
DEFAULT_COUNTRIES = ("IT",)
CAPITAL_CODE = "PPLC"


def validate_places(lines: DataFrame) -> DataFrame:
    """Eight-field rows whose id and coordinates are whole 64-bit numbers."""
    c = classify_gazetteer(lines)
    return c.where(F.col("reason").isNull()).select("line_id", *GAZETTEER_FIELDS)


def normalize_places(valid: DataFrame, scale: float = 100000.0) -> DataFrame:
    """Typed places from validated rows.

    Names are lower-cased (not trimmed), coordinates divided by ``scale`` into
    decimal degrees, and the continent is the time zone before its first '/'.
    Mis-scaled coordinates are kept as they are.
    """
    return valid.select(
        "line_id",
        F.col("id").cast("bigint").alias("id"),
        F.lower("name").alias("name"),
        (F.col("lat_e5").cast("bigint") / F.lit(float(scale))).alias("lat"),
        (F.col("lon_e5").cast("bigint") / F.lit(float(scale))).alias("lon"),
        "feature_class",
        "feature_code",
        "country",
        F.substring_index("timezone", "/", 1).alias("continent"),
    )


def filter_places(
    places: DataFrame,
    classes: Sequence[str] = DEFAULT_CLASSES,
    codes: Sequence[str] = DEFAULT_CODES,
    continents: Sequence[str] = DEFAULT_CONTINENTS,
    countries: Sequence[str] = DEFAULT_COUNTRIES,
) -> DataFrame:
    """Exact, case-sensitive match on class, code, continent and country."""
    return places.where(
        F.col("feature_class").isin(list(classes))
        & F.col("feature_code").isin(list(codes))
        & F.col("continent").isin(list(continents))
        & F.col("country").isin(list(countries))
    )


def dedupe_places(places: DataFrame, prefer: str = CAPITAL_CODE) -> DataFrame:
    """One place per exact (name, country).

    A row whose feature code contains ``prefer`` wins, then the smallest id,
    then the smallest line_id. The choice is an arg-min aggregate, so Spark
    pre-aggregates each group on the map side and a namesake group holding a
    large share of the rows never lands whole on one task.
    """
    pick = F.min(
        F.struct(
            (~F.col("feature_code").contains(prefer)).alias("not_preferred"),
            F.col("id"),
            F.col("line_id"),
            F.col("lat"),
            F.col("lon"),
            F.col("feature_code"),
        )
    ).alias("p")
    return places.groupBy("name", "country").agg(pick).select(
        F.col("p.id").alias("id"),
        "name",
        "country",
        F.col("p.lat").alias("lat"),
        F.col("p.lon").alias("lon"),
        F.col("p.feature_code").alias("feature_code"),
    )


def sample_places(places: DataFrame, fraction: float = 0.15, seed: int = 0) -> DataFrame:
    """Repeatable Bernoulli sample decided per place by ``md5(seed:id)``."""
    return places.where(sampled(F.col("id"), fraction, seed))


def towns(lines: DataFrame, scale: float = 100000.0) -> DataFrame:
    """Deduplicated towns of the build job's region, before sampling."""
    return dedupe_places(filter_places(normalize_places(validate_places(lines), scale)))


def sampled_towns(lines: DataFrame, fraction: float = 0.15, seed: int = 0) -> DataFrame:
    """The build job's place set: deduplicated towns, hash-sampled."""
    return sample_places(towns(lines), fraction, seed)


def assign_cells(places: DataFrame, cell_deg: float = 5.0) -> DataFrame:
    """Add the ``cell_lat``, ``cell_lon`` grid cell of every place."""
    return places.withColumn("cell_lat", cell_index(F.col("lat"), cell_deg)).withColumn(
        "cell_lon", cell_index(F.col("lon"), cell_deg)
    )


def places_per_cell(places: DataFrame, cell_deg: float = 5.0) -> DataFrame:
    """Rows and distinct ids per (cell, country): where the pair search is dense."""
    return (
        assign_cells(places, cell_deg)
        .groupBy("cell_lat", "cell_lon", "country")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("id").alias("n_ids"))
    )


def place_namesakes(places: DataFrame, capital: str = CAPITAL_CODE) -> DataFrame:
    """(name, country) groups holding more than one distinct id."""
    g = places.groupBy("name", "country").agg(
        F.countDistinct("id").alias("n_ids"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.col("feature_code").contains(capital)).alias("has_capital"),
        F.min("id").alias("min_id"),
    )
    return g.where(F.col("n_ids") > 1)


def gazetteer_profile(lines: DataFrame) -> DataFrame:
    """Per shard: lines read, lines kept as places, repeated lines, distinct ids.

    A line counts as repeated when the same text occurs in a row with a smaller
    line_id, in any shard. Everything is first aggregated per (text, shard),
    which Spark combines map-side, so a text repeated a huge number of times
    shrinks to one row per shard before any shuffle; the first occurrence of
    a text is then found among at most one row per shard.
    """
    per_text = lines.groupBy("line", "shard").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("line_id")
    )
    texts = per_text.withColumn("first_any", F.min("line_id").over(Window.partitionBy("line")))
    checked = classify_gazetteer(texts, keep=("line_id", "shard", "n", "first_any"))
    valid = F.col("reason").isNull()
    return checked.groupBy("shard").agg(
        F.sum("n").alias("n_lines"),
        F.coalesce(F.sum(F.when(valid, F.col("n"))), F.lit(0)).cast("bigint").alias("n_valid"),
        F.sum(F.col("n") - F.when(F.col("line_id") == F.col("first_any"), 1).otherwise(0))
        .cast("bigint")
        .alias("n_repeated"),
        F.countDistinct(F.when(valid, F.col("id"))).alias("n_distinct_ids"),
    )
