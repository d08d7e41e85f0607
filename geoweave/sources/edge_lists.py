"""Edge tables and the text layouts they are exchanged in.

Text layouts (all tab-separated, no header):

* ``edge_list``     - ``src, dst, weight`` integers (``src, dst`` when unweighted).
* ``geo_tsv9_ids``  - ``src_name, src_country, dst_name, dst_country, src_lat,
                      src_lon, dst_lat, dst_lon, km, src_place_id, dst_place_id``.
* ``geo_tsv5``      - ``src_name, src_country, dst_name, dst_country, km``.
* tuple text        - ``((src_name,src_country),(dst_name,dst_country,src_lat,src_lon,
                      dst_lat,dst_lon,km))``, one link a line, without quoting.
* vertex values     - ``id`` then the value columns, e.g. ``hops, pred``.

Text is written with RFC 4180 quoting, so names holding tabs, quotes or line
breaks survive, and read back with a fixed schema.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GEO_TSV9_IDS = T.StructType(
    [
        T.StructField("src_name", T.StringType()),
        T.StructField("src_country", T.StringType()),
        T.StructField("dst_name", T.StringType()),
        T.StructField("dst_country", T.StringType()),
        T.StructField("src_lat", T.DoubleType()),
        T.StructField("src_lon", T.DoubleType()),
        T.StructField("dst_lat", T.DoubleType()),
        T.StructField("dst_lon", T.DoubleType()),
        T.StructField("km", T.DoubleType()),
        T.StructField("src_place_id", T.LongType()),
        T.StructField("dst_place_id", T.LongType()),
    ]
)

GEO_TSV5 = T.StructType(
    [
        T.StructField("src_name", T.StringType()),
        T.StructField("src_country", T.StringType()),
        T.StructField("dst_name", T.StringType()),
        T.StructField("dst_country", T.StringType()),
        T.StructField("km", T.DoubleType()),
    ]
)

GEO_TSV9 = GEO_TSV9_IDS[:9]

LAYOUTS = {"geo_tsv9_ids": GEO_TSV9_IDS, "geo_tsv5": GEO_TSV5}

# Options shared by writer and reader so text round-trips exactly: no
# whitespace trimming, doubled quotes as escapes, empty string kept apart
# from null.
_TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def read_edge_list(arcs: DataFrame, src="src_id", dst="dst_id", weight="weight_m") -> DataFrame:
    """Typed weighted edges ``(src, dst, weight)`` from an arc table.

    Rows without a weight are dropped; repeats, parallel arcs and self-loops
    stay, so the result is the same bag of usable arcs.
    """
    return arcs.where(F.col(weight).isNotNull()).select(
        F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).alias("weight")
    )


def read_edge_text(spark: SparkSession, path: str, weighted: bool = True, sep: str = "\t") -> DataFrame:
    """Read an integer edge list from delimited text files; a line that does not parse fails the read."""
    fields = [T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())]
    if weighted:
        fields.append(T.StructField("weight", T.LongType()))
    return spark.read.csv(path, schema=T.StructType(fields), sep=sep, header=False, mode="FAILFAST")


def write_geo_edges_text(edges: DataFrame, path: str, layout: str = "geo_tsv9_ids") -> None:
    """Write place links as tab-separated text in ``layout``, overwriting ``path``."""
    schema = LAYOUTS[layout]
    edges.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").options(
        **_TSV_OPTIONS
    ).csv(path)


def read_geo_edges_text(spark: SparkSession, path: str, layout: str = "geo_tsv9_ids") -> DataFrame:
    """Read place links written by :func:`write_geo_edges_text` with a fixed schema."""
    return (
        spark.read.schema(LAYOUTS[layout])
        .options(**_TSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def fits_tuple_text() -> Column:
    """Whether a link of the nine place-link columns can be written as tuple text and read back unchanged."""
    fields = [F.col(f.name).isNotNull() for f in GEO_TSV9]
    country = [F.regexp_like(c, F.lit(r"\A[A-Z]{2}\z")) for c in ("src_country", "dst_country")]
    lines = [~F.regexp_like(c, F.lit(r"[\r\n]")) for c in ("src_name", "dst_name")]
    return reduce(and_, fields + country + lines) & ~F.contains("src_name", F.lit("),("))


def write_tuple_text(links: DataFrame, path: str) -> None:
    """Write the links that fit as tuple text, overwriting ``path``; see :func:`fits_tuple_text` for the others."""
    text = F.format_string("((%s,%s),(%s,%s,%s,%s,%s,%s,%s))", *[F.col(f.name).cast("string") for f in GEO_TSV9])
    links.where(fits_tuple_text()).select(text.alias("value")).write.mode("overwrite").text(path, lineSep="\n")


def read_tuple_text(spark: SparkSession, path: str) -> DataFrame:
    """Read place links written as tuple text. Names may hold commas, quotes and parentheses."""
    number = r",([^,()]+)"
    line = r"\A\(\((.*?),([A-Z]{2})\),\((.*),([A-Z]{2})" + number * 5 + r"\)\)\z"
    parts = spark.read.text(path, lineSep="\n")
    return parts.select(
        *[F.regexp_extract("value", line, i + 1).cast(f.dataType).alias(f.name) for i, f in enumerate(GEO_TSV9)]
    )


def write_vertex_values(values: DataFrame, path: str, key: str = "id", sort: bool = True) -> None:
    """Write per-vertex values as tab-separated text, ordered by ``key`` when asked.

    Ordering uses a distributed range sort; each output file holds a sorted,
    non-overlapping key range, so reading the files in name order gives the
    whole table in key order.
    """
    out = values.orderBy(key) if sort else values
    out.write.mode("overwrite").options(**_TSV_OPTIONS).csv(path)


def read_vertex_values_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read per-vertex values written by :func:`write_vertex_values`."""
    return spark.read.schema(schema).options(**_TSV_OPTIONS).csv(path)


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (overwriting) and return the table read back.

    Reading the written table back cuts the lineage, so later actions do not
    recompute the job.
    """
    out = df.orderBy(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
