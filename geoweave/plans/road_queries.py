"""Queries over the road network: arc statistics, search trees and routing jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.operators import edges as E
from geoweave.operators import paths as R
from geoweave.operators import requests as Q
from geoweave.operators.blocks import spatial_blocks
from geoweave.operators.components import component_labels as _labels
from geoweave.operators.components import component_sizes as _sizes
from geoweave.operators.corridors import best_routes
from geoweave.operators.routing import guided_route_tree
from geoweave.operators.traversal import bfs, hop_counts, hub_component as _hub_component
from geoweave.session import ensure_checkpoint_dir, load_table, output_path
from geoweave.sources.edge_lists import read_edge_list as _read_edges
from geoweave.sources.edge_lists import write_table, write_vertex_values

log = logging.getLogger(__name__)

# Cost budget of the service-area query, in metres.
SERVICE_BUDGET_M = 10_000
# Hop radius of the neighbourhood query.
NEIGHBOURHOOD_HOPS = 3


def _arcs(spark, folder) -> DataFrame:
    return load_table(spark, folder, "road_arcs")


def _junctions(spark, folder) -> DataFrame:
    return load_table(spark, folder, "junctions")


def _weighted(spark, folder) -> DataFrame:
    """Usable road edges: ``src, dst, weight`` from arcs with a weight."""
    return _read_edges(_arcs(spark, folder))


def _every(spark, folder) -> DataFrame:
    """Every arc row as ``src, dst``, weights ignored."""
    return _arcs(spark, folder).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))


def _blocks(spark, folder, e: DataFrame) -> DataFrame:
    """Spatial blocks of the road junctions, for block-local search."""
    return spatial_blocks(_junctions(spark, folder), e.select("src", "dst"))


def _requests(spark, folder) -> DataFrame:
    return Q.first_arrivals(load_table(spark, folder, "trip_requests"))


def read_edge_list(spark: SparkSession, folder: str) -> DataFrame:
    """Road arcs with a usable weight as ``src, dst, weight``."""
    return _weighted(spark, folder)


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every id at either end of any arc."""
    return E.vertices(_every(spark, folder))


def unit_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every arc with weight 1."""
    return E.unit_weights(_every(spark, folder))


def adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Each source junction with its sorted outgoing neighbours and weights."""
    return E.adjacency(_weighted(spark, folder))


def out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Arc rows leaving each junction."""
    return E.out_degrees(_every(spark, folder))


def in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Arc rows entering each junction."""
    return E.in_degrees(_every(spark, folder))


def hub(spark: SparkSession, folder: str) -> DataFrame:
    """The junction with most outgoing arc rows."""
    return E.hub(_every(spark, folder))


def check_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each requested endpoint is a vertex, and how many requests name it."""
    r = load_table(spark, folder, "trip_requests")
    ids = r.select(F.col("source_junction").alias("id"), "request_id").unionByName(
        r.select(F.col("target_junction").alias("id"), "request_id")
    ).where(F.col("id").isNotNull())
    return E.check_endpoints(ids, _weighted(spark, folder))


def sample_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Two repeatable hash-drawn vertices: source (0) and destination (1)."""
    return E.sample_endpoints(_weighted(spark, folder))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Junctions, vertices, arcs, weighted arcs and unknown ids in one row."""
    return E.graph_summary(_arcs(spark, folder), _junctions(spark, folder))


def degree_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Number of junctions per out-degree."""
    return E.degree_histogram(_every(spark, folder))


def simplify_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One arc per ordered pair at its least weight, no self-loops."""
    return E.simplify_edges(_weighted(spark, folder)).select(
        F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), F.col("weight").alias("weight_m"), "n_rows"
    )


def asymmetric_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs whose reverse arc is missing or has another least weight."""
    return E.asymmetric_arcs(_weighted(spark, folder)).select(
        F.col("src").alias("src_id"),
        F.col("dst").alias("dst_id"),
        F.col("weight").alias("weight_m"),
        F.col("reverse_weight").alias("reverse_weight_m"),
    )


def dangling_arcs(spark: SparkSession, folder: str) -> DataFrame:
    """Arcs touching ids missing from the junction list, written to a quarantine table."""
    d = E.dangling_arcs(_arcs(spark, folder), _junctions(spark, folder))
    return write_table(d, output_path(spark, "dangling_arcs"))


def edge_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per road class: whether weights ever undercut the straight distance."""
    return E.edge_length_audit(_arcs(spark, folder), _junctions(spark, folder))


def junction_estimates(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Straight-line lower bound to the target for every junction, written as a table.

    The target defaults to the largest junction id at either end of a weighted arc.
    One that is no junction has no position, and the job fails.
    """
    junctions = _junctions(spark, folder)
    if target is None:
        ids = junctions.select(F.col("junction_id").alias("id"))
        target = E.vertices(_weighted(spark, folder)).join(ids, "id", "left_semi").agg(F.max("id")).first()[0]
        if target is None:
            raise ValueError("no weighted arc touches a junction")
    est = E.junction_estimates(junctions, target)
    return write_table(est, output_path(spark, "junction_estimates"))


def approx_distinct_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct junction ids used by arcs."""
    return E.approx_distinct_vertices(_every(spark, folder))


def approx_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate out-degree quantiles; the maximum is exact."""
    return E.approx_degree_quantiles(_every(spark, folder))


def hub_component(spark: SparkSession, folder: str) -> DataFrame:
    """Arcs whose start the hub reaches, unchanged."""
    ensure_checkpoint_dir(spark)
    arcs = _arcs(spark, folder).where(F.col("weight_m").isNotNull())
    g = arcs.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "src_id", "dst_id", "weight_m", "road_class")
    return _hub_component(g, job="road_hub_component").select("src_id", "dst_id", "weight_m", "road_class")


def component_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Weakly connected component of each vertex, named by its smallest id."""
    return _labels(_weighted(spark, folder), job="road_components")


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Vertices and arc rows per weakly connected component."""
    e = _weighted(spark, folder)
    return _sizes(e, _labels(e, job="road_components"))


def _default_source(e: DataFrame) -> int:
    s = E.hub_id(e)
    if s is None:
        raise ValueError("the graph has no edges")
    return s


def shortest_paths(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Least cost, arcs and predecessor from the hub (or ``source``) to every vertex."""
    e = _weighted(spark, folder)
    src = _default_source(e) if source is None else source
    return R.shortest_paths(e, src, job="road_shortest_paths", blocks=_blocks(spark, folder, e))


def shortest_paths_to_target(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Least cost from every vertex to the hub (or ``target``), with the next step."""
    e = _weighted(spark, folder)
    t = _default_source(e) if target is None else target
    return R.shortest_paths(e, t, reverse=True, job="road_paths_to_target", blocks=_blocks(spark, folder, e)).select(
        "id", "dist", "hops", F.col("pred").alias("next")
    )


def hop_table_job(spark: SparkSession, folder: str, source: int | None = None, path: str | None = None) -> DataFrame:
    """Hop counts and predecessors from a junction, written as a table ordered by id."""
    e = _every(spark, folder)
    src = _default_source(e) if source is None else source
    t = hop_counts(e, src, job="hop_table").select(
        F.col("id").alias("junction_id"), F.col("hops").cast("int").alias("hops"), "pred"
    )
    return write_table(t, path or output_path(spark, "hop_table"), sort_by=["junction_id"])


def hop_counts_to_target(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Fewest arcs from every junction to the target (default: largest id), with the next step."""
    e = _every(spark, folder)
    t = E.max_vertex_id(e) if target is None else target
    return hop_counts(e, t, reverse=True, job="hops_to_target").select(
        "id", F.col("hops").cast("int").alias("hops"), F.col("pred").alias("next")
    )


def astar_hop_estimates(spark: SparkSession, folder: str, target: int | None = None) -> DataFrame:
    """Admissible estimates ``hops * least weight`` towards the target."""
    e = _weighted(spark, folder)
    t = E.max_vertex_id(e) if target is None else target
    m = e.agg(F.min("weight").alias("m")).first()["m"]
    if m is not None and m < 0:
        raise ValueError("negative edge weights make hop estimates inadmissible")
    hc = hop_counts(e.select("src", "dst"), t, reverse=True, job="hop_estimates")
    return hc.select("id", F.col("hops").cast("int").alias("hops"), (F.col("hops") * F.lit(m)).cast("bigint").alias("h"))


def reachable_within_cost(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Junctions within the cost budget of the hub (or ``source``): a service area."""
    e = _weighted(spark, folder)
    src = _default_source(e) if source is None else source
    return R.reachable_within(e, src, SERVICE_BUDGET_M, job="service_area", blocks=_blocks(spark, folder, e)).select(
        "id", F.col("cost").alias("cost_m")
    )


def neighbourhood_within_hops(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Junctions within three arcs of the hub (or ``source``), with their hop distance."""
    e = _every(spark, folder)
    src = _default_source(e) if source is None else source
    R._require_vertices(e, [src])
    return bfs(e, src, max_depth=NEIGHBOURHOOD_HOPS, job="neighbourhood").select(
        "id", F.col("depth").alias("hops")
    )


def farthest_from_hub(spark: SparkSession, folder: str) -> DataFrame:
    """The reachable junction of largest least cost from the hub."""
    e = _weighted(spark, folder)
    t = R.shortest_paths(e, _default_source(e), job="road_shortest_paths", blocks=_blocks(spark, folder, e))
    t = t.where(F.col("dist").isNotNull())
    far = t.agg(
        F.min(F.struct((-F.col("dist")).alias("nd"), F.col("id"), F.col("hops"))).alias("f"),
        F.count(F.lit(1)).alias("n_reached"),
    )
    return far.select(
        F.col("f.id").alias("id"), (-F.col("f.nd")).alias("cost_m"), F.col("f.hops").alias("arcs"), "n_reached"
    )


def extract_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Routes from the hub's shortest-path tree to every requested target."""
    ensure_checkpoint_dir(spark)
    e = _weighted(spark, folder)
    tree = R.shortest_paths(e, _default_source(e), job="road_shortest_paths", blocks=_blocks(spark, folder, e))
    tree = tree.where(F.col("dist").isNotNull())
    targets = load_table(spark, folder, "trip_requests").select(F.col("target_junction").alias("target")).where(
        F.col("target").isNotNull()
    ).distinct()
    steps = R.route_steps(tree, targets)
    return steps.select("target", F.col("step").cast("int").alias("step"), F.col("id").alias("junction_id"),
                        F.col("dist").alias("cost_m"))


def _endpoints(e: DataFrame, source: int | None, target: int | None) -> tuple[int, int]:
    src = _default_source(e) if source is None else source
    tgt = E.max_vertex_id(e) if target is None else target
    R._require_vertices(e, [src, tgt])
    return src, tgt


def _single_route(spark, tree: DataFrame, target: int) -> DataFrame:
    ensure_checkpoint_dir(spark)
    t = tree.where(F.col("dist").isNotNull())
    targets = spark.range(1).select(F.lit(target).cast("bigint").alias("target"))
    steps = R.route_steps(t, targets)
    return steps.select(
        F.col("step").cast("int").alias("step"), F.col("id").alias("junction_id"), F.col("dist").alias("cost_m")
    )


def shortest_route_job(
    spark: SparkSession, folder: str, source: int | None = None, target: int | None = None
) -> DataFrame:
    """Whole Bellman-Ford routing job: check endpoints, search, return the route step by step."""
    e = _weighted(spark, folder)
    src, tgt = _endpoints(e, source, target)
    seed = spark.range(1).select(F.lit(src).cast("bigint").alias("id"))
    tree = R.label_search(e, seed, job="shortest_route", blocks=_blocks(spark, folder, e))
    return _single_route(spark, tree, tgt)


def astar_route_job(
    spark: SparkSession, folder: str, source: int | None = None, target: int | None = None
) -> DataFrame:
    """A* routing job guided by straight-line distance to the target."""
    e = _weighted(spark, folder)
    src, tgt = _endpoints(e, source, target)
    tree = guided_route_tree(e, _junctions(spark, folder), src, tgt, job="astar_route")
    return _single_route(spark, tree, tgt)


def _routed(spark, folder):
    """First arrivals with what rules them out, and the best routes of all others."""
    e = _weighted(spark, folder)
    req = _requests(spark, folder)
    v = E.vertices(e).select("id")
    s_ok = v.select(F.col("id").alias("source_junction"), F.lit(True).alias("s_ok"))
    t_ok = v.select(F.col("id").alias("target_junction"), F.lit(True).alias("t_ok"))
    req = req.join(s_ok, "source_junction", "left").join(t_ok, "target_junction", "left")
    req = req.withColumn(
        "pre",
        F.when(F.col("target_junction").isNull(), "missing_target").when(
            F.col("s_ok").isNull() | F.col("t_ok").isNull(), "unknown_endpoint"
        ),
    )
    pairs = req.where(F.col("pre").isNull()).select(
        F.col("source_junction").alias("source"), F.col("target_junction").alias("target")
    )
    routes = best_routes(e, _junctions(spark, folder), pairs, job="trip_routes")
    return req, routes.withColumnsRenamed({"source": "source_junction", "target": "target_junction"})


def trip_routes_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Least cost and arc count for every request; unroutable requests are quarantined."""
    req, routes = _routed(spark, folder)
    j = req.join(routes, ["source_junction", "target_junction"], "left")
    status = F.coalesce(F.col("pre"), F.when(F.col("dist").isNull(), "unreachable").otherwise("ok"))
    out = j.select(
        "request_id", "source_junction", "target_junction", status.alias("status"), F.col("dist").alias("cost_m"),
        F.col("hops").alias("arcs"),
    )
    result = write_table(out, output_path(spark, "trip_routes"))
    write_table(result.where(F.col("status") != "ok"), output_path(spark, "trip_routes_quarantine"))
    return result


def trip_route_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Step-by-step route of every routable request."""
    req, routes = _routed(spark, folder)
    steps = req.join(routes, ["source_junction", "target_junction"]).select("request_id", F.posexplode("route").alias("step", "at"))
    return steps.select("request_id", "step", F.col("at.id").alias("junction_id"), F.col("at.dist").alias("cost_m"))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).

USABLE_ARCS_SQL = "SELECT src_id AS src, dst_id AS dst, weight_m AS weight FROM road_arcs WHERE weight_m IS NOT NULL"

ARC_VERTICES_SQL = "SELECT src_id AS id FROM road_arcs UNION SELECT dst_id FROM road_arcs"

UNIT_ARCS_SQL = "SELECT src_id AS src, dst_id AS dst, CAST(1 AS BIGINT) AS weight FROM road_arcs"

SORTED_ADJACENCY_SQL = """
SELECT src_id AS id, list({'dst_id': dst_id, 'weight_m': weight_m} ORDER BY dst_id, weight_m) AS neighbours
FROM road_arcs WHERE weight_m IS NOT NULL GROUP BY src_id
"""

OUT_DEGREES_SQL = "SELECT src_id AS id, count(*) AS degree FROM road_arcs GROUP BY src_id"

IN_DEGREES_SQL = "SELECT dst_id AS id, count(*) AS degree FROM road_arcs GROUP BY dst_id"

BUSIEST_JUNCTION_SQL = """
SELECT src_id AS id, count(*) AS degree FROM road_arcs GROUP BY src_id ORDER BY degree DESC, id LIMIT 1
"""

_WEIGHTED_VERTICES = """
wv AS (SELECT src_id AS id FROM road_arcs WHERE weight_m IS NOT NULL
       UNION SELECT dst_id FROM road_arcs WHERE weight_m IS NOT NULL)"""

ENDPOINT_PRESENCE_SQL = f"""
WITH {_WEIGHTED_VERTICES},
asked AS (
  SELECT source_junction AS id, request_id FROM trip_requests
  UNION ALL SELECT target_junction, request_id FROM trip_requests WHERE target_junction IS NOT NULL
)
SELECT a.id, bool_or(wv.id IS NOT NULL) AS present, count(DISTINCT a.request_id) AS n_requests
FROM asked a LEFT JOIN wv ON wv.id = a.id GROUP BY a.id
"""

HASH_DRAWN_ENDPOINTS_SQL = f"""
WITH {_WEIGHTED_VERTICES}
SELECT CAST(row_number() OVER (ORDER BY md5('0:' || CAST(id AS VARCHAR)), id) - 1 AS INTEGER) AS position, id
FROM wv ORDER BY md5('0:' || CAST(id AS VARCHAR)), id LIMIT 2
"""

NETWORK_SIZE_SQL = """
WITH v AS (SELECT src_id AS id FROM road_arcs UNION SELECT dst_id FROM road_arcs)
SELECT (SELECT count(*) FROM junctions) AS n_junctions,
       (SELECT count(*) FROM v) AS n_vertices,
       (SELECT count(*) FROM road_arcs) AS n_arcs,
       (SELECT count(weight_m) FROM road_arcs) AS n_weighted_arcs,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT junction_id FROM junctions)) AS n_unknown_ids
"""

OUT_DEGREE_HISTOGRAM_SQL = """
WITH v AS (SELECT src_id AS id FROM road_arcs UNION SELECT dst_id FROM road_arcs),
d AS (SELECT src_id AS id, count(*) AS degree FROM road_arcs GROUP BY src_id)
SELECT coalesce(d.degree, 0) AS degree, count(*) AS n_vertices FROM v LEFT JOIN d USING (id) GROUP BY 1
"""

LEAST_WEIGHT_PAIRS_SQL = """
SELECT src_id, dst_id, min(weight_m) AS weight_m, count(*) AS n_rows
FROM road_arcs WHERE weight_m IS NOT NULL AND src_id <> dst_id GROUP BY src_id, dst_id
"""

ASYMMETRIC_PAIRS_SQL = f"""
WITH s AS ({LEAST_WEIGHT_PAIRS_SQL})
SELECT a.src_id, a.dst_id, a.weight_m, b.weight_m AS reverse_weight_m
FROM s a LEFT JOIN s b ON b.src_id = a.dst_id AND b.dst_id = a.src_id
WHERE b.weight_m IS NULL OR b.weight_m <> a.weight_m
"""

DANGLING_ARCS_SQL = """
WITH j AS (SELECT junction_id FROM junctions),
m AS (
  SELECT r.*, r.src_id NOT IN (SELECT junction_id FROM j) AS s, r.dst_id NOT IN (SELECT junction_id FROM j) AS d
  FROM road_arcs r
)
SELECT src_id, dst_id, weight_m, road_class,
       CASE WHEN s AND d THEN 'both' WHEN s THEN 'src' ELSE 'dst' END AS missing_end
FROM m WHERE s OR d
"""

ARC_LENGTH_AUDIT_SQL = """
WITH a AS (
  SELECT r.road_class, r.weight_m, sqrt(pow(d.x_m - s.x_m, 2) + pow(d.y_m - s.y_m, 2)) AS dd
  FROM road_arcs r JOIN junctions s ON s.junction_id = r.src_id JOIN junctions d ON d.junction_id = r.dst_id
  WHERE r.weight_m IS NOT NULL
)
SELECT road_class, count(*) AS n_arcs, count(*) FILTER (WHERE weight_m = 0) AS n_zero_weight,
       count(*) FILTER (WHERE weight_m < dd - 1e-6) AS n_below_straight,
       max(CASE WHEN dd > 0 THEN weight_m / dd END) AS max_detour
FROM a GROUP BY road_class
"""

STRAIGHT_LINE_ESTIMATES_SQL = f"""
WITH {_WEIGHTED_VERTICES},
t AS (SELECT * FROM junctions WHERE junction_id = (SELECT max(id) FROM wv WHERE id IN (SELECT junction_id FROM junctions)))
SELECT j.junction_id, CAST(floor(sqrt(pow(j.x_m - t.x_m, 2) + pow(j.y_m - t.y_m, 2))) AS BIGINT) AS h
FROM junctions j, t
"""

HUB_REACHED_ARCS_SQL = """
WITH RECURSIVE
e AS (SELECT * FROM road_arcs WHERE weight_m IS NOT NULL),
h AS (SELECT src_id AS id FROM e GROUP BY src_id ORDER BY count(*) DESC, src_id LIMIT 1),
r(id) AS (SELECT id FROM h UNION SELECT e.dst_id FROM r JOIN e ON e.src_id = r.id)
SELECT src_id, dst_id, weight_m, road_class FROM e WHERE src_id IN (SELECT id FROM r)
"""

NEIGHBOURHOOD_SQL = f"""
WITH RECURSIVE
h AS (SELECT src_id AS id FROM road_arcs GROUP BY src_id ORDER BY count(*) DESC, src_id LIMIT 1),
e AS (SELECT DISTINCT src_id, dst_id FROM road_arcs),
r(id, hops) AS (SELECT id, 0 FROM h UNION SELECT e.dst_id, r.hops + 1 FROM r JOIN e ON e.src_id = r.id WHERE r.hops < {NEIGHBOURHOOD_HOPS})
SELECT id, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY id
"""
