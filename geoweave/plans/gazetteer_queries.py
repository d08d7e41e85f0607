"""Queries over the raw gazetteer: cleaning, places, grid cells and the place graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import places as P
from geoweave.operators import spatial as S
from geoweave.operators.edges import hub_id, sample_endpoints, vertices
from geoweave.operators.joins import single_row
from geoweave.operators.paths import label_search, route_steps
from geoweave.operators.traversal import bfs
from geoweave.session import ensure_checkpoint_dir, load_table, output_path
from geoweave.sources.edge_lists import write_table
from geoweave.sources.gazetteer import gazetteer_quarantine as _quarantine
from geoweave.sources.gazetteer import read_gazetteer as _read
from geoweave.sources.gazetteer import read_text_lines
from geoweave.sources.place_list import read_place_list as _read_place_list

log = logging.getLogger(__name__)

# Fractions of the graph-size ladder: from a 1 percent sample to every place.
LADDER_FRACTIONS = (0.01, 0.015, 0.02, 0.05, 0.1, 0.15, 0.2, 0.5, 1.0)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "gazetteer_lines")


def _places(spark, folder) -> DataFrame:
    return P.normalize_places(P.validate_places(_lines(spark, folder)))


def _sampled(spark, folder, fraction: float = 0.15) -> DataFrame:
    """The sampled towns, written once: the spatial joins read them several times."""
    ensure_checkpoint_dir(spark)
    return P.sampled_towns(_lines(spark, folder), fraction).checkpoint()


def read_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with exactly eight tab fields, as eight unchanged strings."""
    return _read(_lines(spark, folder))


def gazetteer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected gazetteer lines with their reason, written to a quarantine table."""
    return write_table(_quarantine(_lines(spark, folder)), output_path(spark, "gazetteer_quarantine"))


def read_place_list(spark: SparkSession, folder: str) -> DataFrame:
    """The six-field decimal-degree place list, lines that do not parse dropped."""
    return _read_place_list(load_table(spark, folder, "place_list_lines"))


def validate_places(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-field rows whose id and coordinates are whole 64-bit numbers."""
    return P.validate_places(_lines(spark, folder))


def normalize_places(spark: SparkSession, folder: str) -> DataFrame:
    """Typed places: lower-case names, degrees, continent from the time zone."""
    return _places(spark, folder)


def filter_places(spark: SparkSession, folder: str) -> DataFrame:
    """The build job's region: Italian class-P towns coded PPL or PPLC in Europe."""
    return P.filter_places(_places(spark, folder))


def dedupe_places(spark: SparkSession, folder: str) -> DataFrame:
    """One town per (name, country), a capital first, then the smallest id."""
    return P.towns(_lines(spark, folder))


def sample_places(spark: SparkSession, folder: str) -> DataFrame:
    """The repeatable 15 percent hash sample of the deduplicated towns."""
    return _sampled(spark, folder)


def assign_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The 5-degree grid cell of every normalised place."""
    return P.assign_cells(_places(spark, folder)).select("line_id", "id", "cell_lat", "cell_lon")


def places_per_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct ids per 5-degree cell and country."""
    return P.places_per_cell(_places(spark, folder))


def place_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Names shared by several ids of one country."""
    return P.place_namesakes(_places(spark, folder))


def gazetteer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: lines, valid lines, repeated lines and distinct ids."""
    return P.gazetteer_profile(_lines(spark, folder))


def band_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Same-cell ordered pairs of sampled towns 200-207 km apart."""
    return S.band_edges(_sampled(spark, folder)).select(
        "src_id", "src_name", "src_country", "dst_id", "dst_name", "dst_country", "km"
    )


def cell_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """The N, S, E and W extreme sampled town of each occupied cell."""
    return S.cell_extremes(_sampled(spark, folder))


def adjacent_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied N, S, E and W neighbours of each occupied cell."""
    return S.adjacent_cells(_sampled(spark, folder))


def bridge_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Links between facing extremes of neighbouring cells, both directions."""
    return S.bridge_edges(_sampled(spark, folder)).select("src_id", "src_name", "dst_id", "dst_name", "km")


def proximity_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Band links and bridges together, as ``src_id, dst_id, km``."""
    return S.proximity_graph(_sampled(spark, folder)).select("src_id", "dst_id", "km")


def sampled_place_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated towns kept by the hash sample at each fraction of the size ladder.

    The towns are scanned once: every fraction's predicate is evaluated as a
    conditional count in one aggregate.
    """
    t = P.towns(_lines(spark, folder))
    from geoweave.functions.sampling import sampled

    counts = t.agg(*[F.count_if(sampled(F.col("id"), f)).alias(f"f{i}") for i, f in enumerate(LADDER_FRACTIONS)])
    rows = F.array(
        *[F.struct(F.lit(f).alias("fraction"), F.col(f"f{i}").alias("n_places")) for i, f in enumerate(LADDER_FRACTIONS)]
    )
    return counts.select(F.inline(rows))


def build_place_graph(lines: DataFrame, fraction: float = 0.15, prune: bool = True, job: str = "place_graph"):
    """The build job: gazetteer lines to a linked place graph, optionally pruned.

    Returns ``(edges, report)``: the links with both ends' attributes, and a
    dict with the place count, the hub and, when pruning, the number of
    places it did not reach. Pruning keeps the links whose start the hub (the
    place with most links) reaches, so every kept place is reachable from it.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    towns = P.sampled_towns(lines, fraction).checkpoint()
    edges = S.proximity_graph(towns)
    report = {"fraction": fraction}
    if not prune:
        return edges, report
    edges = edges.checkpoint()  # read below for the hub, the walk, the pruning and the counts
    g = edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), *edges.columns)
    h = hub_id(g)
    report["hub"] = h
    if h is None:
        return edges, report
    reached = bfs(g.select("src", "dst"), h, job=job)
    pruned = g.join(reached.select(F.col("id").alias("src")), "src", "left_semi").select(*S.GEO_EDGE_COLS)
    report["n_vertices"] = vertices(g.select("src", "dst")).count()
    report["n_reached"] = reached.count()
    return pruned, report


def proximity_place_graph(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Build job without pruning: every band link and bridge, written as a link table."""
    edges, _ = build_place_graph(_lines(spark, folder), prune=False)
    return write_table(edges, path or output_path(spark, "proximity_place_graph"))


def connected_place_graph(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Whole build job: clean, sample, link and keep the hub's reachable part, written out."""
    edges, report = build_place_graph(_lines(spark, folder), prune=True, job="connected_place_graph")
    out = write_table(edges, path or output_path(spark, "connected_place_graph"))
    log.info("place graph: %s", report)
    return out


def gazetteer_route_job(
    spark: SparkSession,
    folder: str,
    source: int | None = None,
    target: int | None = None,
    path: str | None = None,
    shards: str | list[str] | None = None,
) -> DataFrame:
    """From gazetteer lines to a route: build the place graph, keep the hub's part, find a least-kilometre route in it.

    ``shards`` names raw text files to read in place of the table, and ``path`` the
    table that the pruned links are written to. The endpoints default to two places
    drawn by hash; a given one must be a place that the hub reaches.
    """
    lines = _lines(spark, folder) if shards is None else read_text_lines(spark, shards)
    edges, report = build_place_graph(lines, job="gazetteer_route_graph")
    links = write_table(edges, path or output_path(spark, "gazetteer_route_graph"))
    g = links.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), F.col("km").alias("weight"))
    places = vertices(g)
    if places.count() != report.get("n_reached", 0):
        raise RuntimeError("the hub does not reach every place of the pruned graph")
    drawn = [r["id"] for r in sample_endpoints(g).orderBy("position").collect()]
    ends = [a if given is None else given for given, a in zip((source, target), drawn)]
    given = {i for i in (source, target) if i is not None}
    unknown = given - {r["id"] for r in places.where(F.col("id").isin(list(given))).collect()} if given else set()
    if unknown:
        raise ValueError(f"not a place that the hub reaches: {sorted(unknown)}")
    if len(ends) < 2:
        return spark.createDataFrame([], "step int, place_id bigint, name string, km_so_far double")
    one = lambda value, name: spark.range(1).select(F.lit(value).cast("bigint").alias(name))
    tree = label_search(g, one(ends[0], "id"), job="gazetteer_route")
    steps = route_steps(tree, one(ends[1], "target"))
    called = lambda end: links.select(F.col(f"{end}_id").alias("id"), F.col(f"{end}_name").alias("name"))
    names = called("src").unionByName(called("dst")).groupBy("id").agg(F.min("name").alias("name"))
    return steps.join(names, "id").select(
        F.col("step").cast("int").alias("step"), F.col("id").alias("place_id"), "name", F.col("dist").alias("km_so_far")
    )


def graph_size_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Place and link counts of the unpruned place graph at every fraction of the ladder.

    The deduplicated towns are computed once and cached; each rung samples
    them and builds its graph.
    """
    towns = P.towns(_lines(spark, folder)).persist()
    from geoweave.functions.sampling import sampled

    rungs = []
    for f in LADDER_FRACTIONS:
        t = towns.where(sampled(F.col("id"), f))
        e = S.proximity_graph(t)
        v = e.select(F.col("src_id").alias("id")).unionByName(e.select(F.col("dst_id").alias("id")))
        stats = single_row(
            n_places=t.agg(F.count(F.lit(1))),
            n_vertices=v.agg(F.countDistinct("id")),
            n_edges=e.agg(F.count(F.lit(1))),
        )
        rungs.append(stats.select(F.lit(f).alias("fraction"), "n_places", "n_vertices", "n_edges"))
    out = rungs[0]
    for r in rungs[1:]:
        out = out.unionByName(r)
    result = write_table(out, output_path(spark, "graph_size_ladder"))
    towns.unpersist()
    return result


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).

# Lines split on tabs with empty trailing fields dropped, as list ``p``.
_SPLIT_LINES = r"""
gz AS (
  SELECT line_id, shard, line,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS p
  FROM gazetteer_lines
)"""

_WHOLE = "(regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
_VALID = " AND ".join(_WHOLE.format(f=f) for f in ("p[1]", "p[3]", "p[4]"))

EIGHT_FIELD_LINES_SQL = f"""
WITH {_SPLIT_LINES}
SELECT line_id, p[1] AS id, p[2] AS name, p[3] AS lat_e5, p[4] AS lon_e5, p[5] AS feature_class,
       p[6] AS feature_code, p[7] AS country, p[8] AS timezone
FROM gz WHERE len(p) = 8
"""

REJECTED_LINES_SQL = f"""
WITH {_SPLIT_LINES}
SELECT line_id, shard, CASE WHEN len(p) <> 8 THEN 'field_count' ELSE 'bad_coordinate' END AS reason
FROM gz WHERE NOT (len(p) = 8 AND {_VALID})
"""

VALID_LINES_SQL = f"""
WITH {_SPLIT_LINES}
SELECT line_id, p[1] AS id, p[2] AS name, p[3] AS lat_e5, p[4] AS lon_e5, p[5] AS feature_class,
       p[6] AS feature_code, p[7] AS country, p[8] AS timezone
FROM gz WHERE len(p) = 8 AND {_VALID}
"""

_PLACES = f"""
{_SPLIT_LINES},
places AS (
  SELECT line_id, CAST(p[1] AS BIGINT) AS id, lower(p[2]) AS name,
         CAST(p[3] AS BIGINT) / 100000 AS lat, CAST(p[4] AS BIGINT) / 100000 AS lon,
         p[5] AS feature_class, p[6] AS feature_code, p[7] AS country, split_part(p[8], '/', 1) AS continent
  FROM gz WHERE len(p) = 8 AND {_VALID}
),
region AS (
  SELECT * FROM places
  WHERE feature_class = 'P' AND feature_code IN ('PPL', 'PPLC') AND continent = 'Europe' AND country = 'IT'
),
towns AS (
  SELECT id, name, country, lat, lon, feature_code FROM (
    SELECT *, row_number() OVER (PARTITION BY name, country
                                 ORDER BY NOT contains(feature_code, 'PPLC'), id, line_id) AS rn
    FROM region) WHERE rn = 1
),
sampled AS (
  SELECT * FROM towns WHERE substr(md5('0:' || CAST(id AS VARCHAR)), 1, 8) < '26666666'
),
cells AS (
  SELECT *, CAST(floor(lat / 5) AS INTEGER) AS cell_lat, CAST(floor(lon / 5) AS INTEGER) AS cell_lon FROM sampled
)"""

TYPED_PLACES_SQL = f"WITH {_PLACES} SELECT * FROM places"
REGION_TOWNS_SQL = f"WITH {_PLACES} SELECT * FROM region"
DEDUPLICATED_TOWNS_SQL = f"WITH {_PLACES} SELECT * FROM towns"
SAMPLED_TOWNS_SQL = f"WITH {_PLACES} SELECT * FROM sampled"

PLACE_CELLS_SQL = f"""
WITH {_PLACES}
SELECT line_id, id, CAST(floor(lat / 5) AS INTEGER) AS cell_lat, CAST(floor(lon / 5) AS INTEGER) AS cell_lon
FROM places
"""

PLACES_PER_CELL_SQL = f"""
WITH {_PLACES}
SELECT CAST(floor(lat / 5) AS INTEGER) AS cell_lat, CAST(floor(lon / 5) AS INTEGER) AS cell_lon, country,
       count(*) AS n_lines, count(DISTINCT id) AS n_ids
FROM places GROUP BY ALL
"""

NAMESAKE_GROUPS_SQL = f"""
WITH {_PLACES}
SELECT name, country, count(DISTINCT id) AS n_ids, count(*) AS n_lines,
       bool_or(contains(feature_code, 'PPLC')) AS has_capital, min(id) AS min_id
FROM places GROUP BY name, country HAVING count(DISTINCT id) > 1
"""

SHARD_PROFILE_SQL = f"""
WITH {_SPLIT_LINES},
marked AS (
  SELECT *, (len(p) = 8 AND {_VALID}) AS valid,
         line_id > min(line_id) OVER (PARTITION BY line) AS repeated
  FROM gz
)
SELECT shard, count(*) AS n_lines, count(*) FILTER (WHERE valid) AS n_valid,
       count(*) FILTER (WHERE repeated) AS n_repeated,
       count(DISTINCT p[1]) FILTER (WHERE valid) AS n_distinct_ids
FROM marked GROUP BY shard
"""

_HAVERSINE = """(2 * 6371 * asin(sqrt(least(1.0,
    pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
    + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))))"""

BAND_LINKS_SQL = f"""
WITH {_PLACES}
SELECT a.id AS src_id, a.name AS src_name, a.country AS src_country,
       b.id AS dst_id, b.name AS dst_name, b.country AS dst_country, {_HAVERSINE.format(a="a", b="b")} AS km
FROM cells a JOIN cells b ON a.cell_lat = b.cell_lat AND a.cell_lon = b.cell_lon
     AND (a.name <> b.name OR a.country <> b.country)
WHERE {_HAVERSINE.format(a="a", b="b")} > 200 AND {_HAVERSINE.format(a="a", b="b")} < 207
"""

_EXTREMES = f"""
{_PLACES},
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY lat DESC, id, name) AS rn_n,
    row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY lat ASC, id, name) AS rn_s,
    row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY lon DESC, id, name) AS rn_e,
    row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY lon ASC, id, name) AS rn_w
  FROM cells
),
extremes AS (
  SELECT cell_lat, cell_lon, 'N' AS side, id, name, country, lat, lon FROM ranked WHERE rn_n = 1
  UNION ALL SELECT cell_lat, cell_lon, 'S', id, name, country, lat, lon FROM ranked WHERE rn_s = 1
  UNION ALL SELECT cell_lat, cell_lon, 'E', id, name, country, lat, lon FROM ranked WHERE rn_e = 1
  UNION ALL SELECT cell_lat, cell_lon, 'W', id, name, country, lat, lon FROM ranked WHERE rn_w = 1
),
bridges AS (
  SELECT a.id AS src_id, a.name AS src_name, b.id AS dst_id, b.name AS dst_name, {_HAVERSINE.format(a="a", b="b")} AS km
  FROM extremes a JOIN extremes b
    ON (a.side = 'N' AND b.side = 'S' AND b.cell_lat = a.cell_lat + 1 AND b.cell_lon = a.cell_lon)
    OR (a.side = 'E' AND b.side = 'W' AND b.cell_lat = a.cell_lat AND b.cell_lon = a.cell_lon + 1)
  UNION ALL
  SELECT b.id, b.name, a.id, a.name, {_HAVERSINE.format(a="a", b="b")}
  FROM extremes a JOIN extremes b
    ON (a.side = 'N' AND b.side = 'S' AND b.cell_lat = a.cell_lat + 1 AND b.cell_lon = a.cell_lon)
    OR (a.side = 'E' AND b.side = 'W' AND b.cell_lat = a.cell_lat AND b.cell_lon = a.cell_lon + 1)
)"""

CELL_EXTREMES_SQL = f"WITH {_EXTREMES} SELECT * FROM extremes"

OCCUPIED_NEIGHBOURS_SQL = f"""
WITH {_PLACES},
occ AS (SELECT DISTINCT cell_lat, cell_lon FROM cells),
nb AS (
  SELECT cell_lat, cell_lon, 'N' AS side, cell_lat + 1 AS nb_lat, cell_lon AS nb_lon FROM occ
  UNION ALL SELECT cell_lat, cell_lon, 'S', cell_lat - 1, cell_lon FROM occ
  UNION ALL SELECT cell_lat, cell_lon, 'E', cell_lat, cell_lon + 1 FROM occ
  UNION ALL SELECT cell_lat, cell_lon, 'W', cell_lat, cell_lon - 1 FROM occ
)
SELECT nb.* FROM nb JOIN occ o ON o.cell_lat = nb.nb_lat AND o.cell_lon = nb.nb_lon
"""

BRIDGE_LINKS_SQL = f"WITH {_EXTREMES} SELECT * FROM bridges"

PROXIMITY_LINKS_SQL = f"""
WITH {_EXTREMES},
band AS (
  SELECT a.id AS src_id, b.id AS dst_id, {_HAVERSINE.format(a="a", b="b")} AS km
  FROM cells a JOIN cells b ON a.cell_lat = b.cell_lat AND a.cell_lon = b.cell_lon
       AND (a.name <> b.name OR a.country <> b.country)
  WHERE {_HAVERSINE.format(a="a", b="b")} > 200 AND {_HAVERSINE.format(a="a", b="b")} < 207
)
SELECT src_id, dst_id, km FROM band UNION ALL SELECT src_id, dst_id, km FROM bridges
"""

LADDER_SAMPLE_COUNTS_SQL = f"""
WITH {_PLACES},
fractions AS (
  SELECT unnest([0.01, 0.015, 0.02, 0.05, 0.1, 0.15, 0.2, 0.5, 1.0]) AS fraction
)
SELECT f.fraction, count(t.id) AS n_places
FROM fractions f LEFT JOIN towns t
  ON f.fraction = 1.0
  OR substr(md5('0:' || CAST(t.id AS VARCHAR)), 1, 8) < lpad(lower(hex(CAST(floor(f.fraction * 4294967296) AS BIGINT))), 8, '0')
GROUP BY f.fraction
"""

PLACE_LIST_ROWS_SQL = r"""
WITH pl AS (
  SELECT line_id,
         CASE WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS p
  FROM place_list_lines
)
SELECT line_id, p[1] AS country, p[2] AS name, CAST(p[3] AS BIGINT) AS id,
       CAST(p[4] AS DOUBLE) AS lat, CAST(p[5] AS DOUBLE) AS lon, p[6] AS continent
FROM pl
WHERE len(p) = 6
  AND regexp_full_match(p[3], '-?[0-9]+') AND TRY_CAST(p[3] AS BIGINT) IS NOT NULL
  AND regexp_full_match(p[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
  AND regexp_full_match(p[5], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
"""
