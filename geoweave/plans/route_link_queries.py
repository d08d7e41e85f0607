"""Queries over the place-to-place route graph (links in kilometres)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.geo import haversine_km
from geoweave.functions.names import name_key
from geoweave.operators import edges as E
from geoweave.operators import paths as R
from geoweave.operators.blocks import linked_blocks
from geoweave.operators.components import component_labels
from geoweave.operators.groups import backbone, mutual_groups
from geoweave.operators.traversal import connectivity_report as _report
from geoweave.operators.traversal import depths, hop_counts, walk_report
from geoweave.session import ensure_checkpoint_dir, load_table, output_path
from geoweave.sources.edge_lists import (
    fits_tuple_text,
    read_geo_edges_text,
    read_tuple_text,
    write_geo_edges_text,
    write_table,
    write_tuple_text,
)

log = logging.getLogger(__name__)

LINK_COLS = (
    "src_place_id", "src_name", "src_country", "dst_place_id", "dst_name", "dst_country",
    "src_lat", "src_lon", "dst_lat", "dst_lon", "km",
)


def _links(spark, folder) -> DataFrame:
    return load_table(spark, folder, "route_links")


def _graph(links: DataFrame) -> DataFrame:
    """Links with a length as ``src, dst, weight`` plus the original columns."""
    return links.where(F.col("km").isNotNull()).select(
        F.col("src_place_id").alias("src"), F.col("dst_place_id").alias("dst"), F.col("km").alias("weight"), *LINK_COLS
    )


def _place_blocks(g: DataFrame) -> DataFrame:
    """Blocks of linked places, so searches settle a whole block per round; links may run far across the map."""
    return linked_blocks(g.select("src", "dst"))


def weigh_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle length of every link from its stated coordinates."""
    return _links(spark, folder).select(
        "src_place_id", "dst_place_id", haversine_km("src_lat", "src_lon", "dst_lat", "dst_lon").alias("gc_km")
    )


def geo_edges_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Links written as tab-separated text (nine fields plus ids) and read back."""
    path = output_path(spark, "geo_edges_text")
    links = _links(spark, folder).select(*LINK_COLS)
    write_geo_edges_text(links, path)
    back = read_geo_edges_text(spark, path)
    return back.select(*LINK_COLS)


def place_links_tuple_text(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Links written as nested-tuple text and read back; links the layout cannot hold go to a quarantine table."""
    path = path or output_path(spark, "place_links_tuple_text")
    links = _links(spark, folder).select(*LINK_COLS)
    write_tuple_text(links, path)
    write_table(links.where(~F.coalesce(fits_tuple_text(), F.lit(False))), path.rstrip("/") + "-quarantine")
    return read_tuple_text(spark, path)


def geo_hop_table_job(
    spark: SparkSession, folder: str, source: int | None = None, path: str | None = None
) -> DataFrame:
    """Hop counts and predecessors from the hub (or ``source``) to every place, written in id order."""
    g = _graph(_links(spark, folder)).select("src", "dst")
    hops = hop_counts(g, E.hub_id(g) if source is None else source, job="place_hops", blocks=_place_blocks(g))
    table = hops.select(F.col("id").alias("place_id"), "hops", "pred")
    return write_table(table, path or output_path(spark, "geo_hop_table"), sort_by=["place_id"])


def route_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected parts of the route graph: size, countries, and the links that pruning to the hub would drop."""
    g = _graph(_links(spark, folder))
    h = E.hub_id(g)
    empty = "component bigint, n_places bigint, n_links bigint, countries array<string>, n_dropped_links bigint"
    if h is None:
        return spark.createDataFrame([], empty)
    labels = component_labels(g, job="place_components")
    places = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_places"))
    reached = depths(g.select("src", "dst"), h, job="place_reach", blocks=_place_blocks(g))
    reached = reached.select(F.col("id").alias("src"), F.lit(True).alias("kept"))
    links = g.join(labels.withColumnRenamed("id", "src"), "src").join(reached, "src", "left")
    per = links.groupBy("component").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.array_sort(F.array_union(F.collect_set("src_country"), F.collect_set("dst_country"))).alias("countries"),
        F.count_if(F.col("kept").isNull()).alias("n_dropped_links"),
    )
    return places.join(per, "component").select("component", "n_places", "n_links", "countries", "n_dropped_links")


def mutual_route_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of places that can all reach each other, so that a trip inside a group has a way back."""
    g = _graph(_links(spark, folder))
    groups = mutual_groups(g.select("src", "dst"), job="mutual_route_groups", blocks=_place_blocks(g))
    return groups.withColumnRenamed("id", "place_id")


def route_backbone(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """The shortest set of links that keeps every connected pair of places connected, written as a table."""
    g = _graph(_links(spark, folder)).select("src", "dst", "weight")
    kept = backbone(g, job="route_backbone").toDF("place_a", "place_b", "km")
    return write_table(kept, path or output_path(spark, "route_backbone"))


def reachable(spark: SparkSession, folder: str) -> DataFrame:
    """Places the hub reaches, with their depth."""
    full = _graph(_links(spark, folder))
    g = full.select("src", "dst")
    h = E.hub_id(g)
    if h is None:
        return spark.createDataFrame([], "place_id bigint, depth int")
    return depths(g, h, job="place_reach", blocks=_place_blocks(full)).select(
        F.col("id").alias("place_id"), "depth"
    )


def connectivity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the route graph is connected from its hub, in one row."""
    full = _graph(_links(spark, folder))
    return _report(full.select("src", "dst"), job="place_reach", blocks=_place_blocks(full))


def hub_component_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the links the hub reaches, write them, and report connectivity before and after."""
    g = _graph(_links(spark, folder))
    e = g.select("src", "dst")
    h = E.hub_id(e)
    if h is None:
        return g.select(*LINK_COLS)
    blocks = _place_blocks(g)
    tree = depths(e, h, job="place_reach", blocks=blocks)
    pruned = g.join(tree.select(F.col("id").alias("src")), "src", "left_semi").select(*LINK_COLS)
    out = write_table(pruned, output_path(spark, "hub_component_prune"))
    before = walk_report(E.vertices(e), tree, h).first()
    after_e = out.select(F.col("src_place_id").alias("src"), F.col("dst_place_id").alias("dst"))
    after = _report(after_e, job="place_reach_pruned", blocks=blocks).first()
    log.info("before pruning: %s", before.asDict() if before else None)
    log.info("after pruning: %s", after.asDict() if after else None)
    if after is not None and after["n_unreached"] != 0:
        raise RuntimeError("pruned graph is not reached entirely from its hub")
    return out


def geo_shortest_paths(spark: SparkSession, folder: str, source: int | None = None) -> DataFrame:
    """Least route kilometres from the hub (or ``source``) to every place."""
    full = _graph(_links(spark, folder))
    g = full.select("src", "dst", "weight")
    src = E.hub_id(g) if source is None else source
    t = R.shortest_paths(g, src, job="place_paths", blocks=_place_blocks(full))
    return t.select(F.col("id").alias("place_id"), F.col("dist").alias("dist_km"), "hops", "pred")


def cannot_reach(edges: DataFrame, source: int, target: int, job: str = "reach_check") -> bool:
    """True when ``target`` is proven unreachable from ``source``: they lie in different weakly connected components.

    Without a route, a guided search has no cost bound and sweeps the
    source's whole component one level per round; the component labels take
    a number of steps logarithmic in the graph size instead. Endpoints in one
    component may still have no directed route, which the search then finds.
    """
    labels = component_labels(edges, job=job)
    row = labels.where(F.col("id").isin(source, target)).agg(
        F.count_distinct("component").alias("n"), F.count(F.lit(1)).alias("m")
    ).first()
    return row["m"] == 2 and row["n"] == 2


def geo_astar_route_job(
    spark: SparkSession, folder: str, source: int | None = None, target: int | None = None
) -> DataFrame:
    """Least-kilometre route between two places, guided by great-circle distance."""
    ensure_checkpoint_dir(spark)
    g = _graph(_links(spark, folder))
    e = g.select("src", "dst", "weight", "dst_lat", "dst_lon")
    src = E.hub_id(e) if source is None else source
    tgt = E.max_vertex_id(e) if target is None else target
    R._require_vertices(e, [src, tgt])
    empty = "step int, place_id bigint, name string, country string, km_so_far double"
    if src != tgt and cannot_reach(e.select("src", "dst"), src, tgt):
        return spark.createDataFrame([], empty)
    names = g.select(F.col("src").alias("id"), F.col("src_name").alias("name"), F.col("src_country").alias("country"),
                     F.col("src_lat").alias("lat"), F.col("src_lon").alias("lon")).unionByName(
        g.select(F.col("dst").alias("id"), F.col("dst_name").alias("name"), F.col("dst_country").alias("country"),
                 F.col("dst_lat").alias("lat"), F.col("dst_lon").alias("lon"))
    ).groupBy("id").agg(F.min(F.struct("name", "country", "lat", "lon")).alias("p"))
    t = names.where(F.col("id") == F.lit(tgt)).first()
    seeds = spark.range(1).select(F.lit(src).cast("bigint").alias("id"))
    # Least ratio of link length to great-circle distance: every route is at
    # least that many times as long as the great circle, so the scaled
    # distance never overestimates what remains.
    gc = haversine_km("src_lat", "src_lon", "dst_lat", "dst_lon")
    r = g.where(gc > 0).agg(F.min(F.col("km") / gc).alias("r")).first()["r"]
    rho = 1.0 if r is None else max(0.0, float(r))
    est = haversine_km(F.col("dst_lat"), F.col("dst_lon"), F.lit(t["p"]["lat"]), F.lit(t["p"]["lon"])) * F.lit(rho)
    # Rounding slack so a link whose length equals the bound is never pruned.
    est = F.greatest(F.lit(0.0), est - F.lit(1e-6) - F.abs(est) * F.lit(1e-9))
    tree = R.label_search(
        e, seeds.withColumn("tgt", F.lit(tgt).cast("bigint")), job="geo_astar",
        estimate=est, target_col="tgt", carry=("tgt",), edge_carry=("dst_lat", "dst_lon"),
        blocks=_place_blocks(g),
    )
    reached = tree.where(F.col("id") == F.lit(tgt)).limit(1).count()
    if reached == 0:
        return spark.createDataFrame([], empty)
    targets = spark.range(1).select(F.lit(tgt).cast("bigint").alias("target"))
    steps = R.route_steps(tree.select("id", "dist", "hops", "pred"), targets)
    return steps.join(names, "id").select(
        F.col("step").cast("int").alias("step"), F.col("id").alias("place_id"), F.col("p.name").alias("name"),
        F.col("p.country").alias("country"), F.col("dist").alias("km_so_far"),
    )


def place_route_by_name(
    spark: SparkSession,
    folder: str,
    source: tuple[str, str] | None = None,
    target: tuple[str, str] | None = None,
) -> DataFrame:
    """Least-kilometre route between two places given as ``(name, country)``, in any spelling of case and spaces.

    A name stands for every place that carries it in that country, and the route is
    the shortest between any two of them. The defaults are the two names that most
    places carry.
    """
    ensure_checkpoint_dir(spark)
    index = place_name_index(spark, folder)

    def ids(place: tuple[str, str] | None, rank: int) -> list[int]:
        if place is None:
            rows = index.orderBy(F.desc("n_ids"), "name_key", "country").limit(2).collect()[rank : rank + 1]
        else:
            key = name_key(F.lit(place[0]))
            rows = index.where((F.col("name_key") == key) & (F.col("country") == place[1])).collect()
        if not rows:
            raise ValueError(f"no place is called {place}")
        return rows[0]["ids"]

    sources, targets = ids(source, 0), ids(target, 1)
    g = _graph(_links(spark, folder))
    seeds = spark.createDataFrame([(i,) for i in sources], "id bigint")
    tree = R.label_search(g.select("src", "dst", "weight"), seeds, job="route_by_name", blocks=_place_blocks(g))
    end = tree.where(F.col("id").isin(targets)).orderBy("dist", "id").select(F.col("id").alias("target")).limit(1)
    steps = R.route_steps(tree.select("id", "dist", "hops", "pred"), end.checkpoint())
    called = lambda end: g.select(
        F.col(end).alias("id"), F.struct(F.col(f"{end}_name").alias("name"), F.col(f"{end}_country").alias("country")).alias("p")
    )
    names = called("src").unionByName(called("dst")).groupBy("id").agg(F.min("p").alias("p"))
    return steps.join(names, "id", "left").select(
        F.col("step").cast("int").alias("step"), F.col("id").alias("place_id"), F.col("p.name").alias("name"),
        F.col("p.country").alias("country"), F.col("dist").cast("double").alias("km_so_far"),
    )


def route_detour_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Per source country: how much longer links are than the great-circle distance."""
    l = _links(spark, folder).where(F.col("km").isNotNull()).withColumn(
        "gc", haversine_km("src_lat", "src_lon", "dst_lat", "dst_lon")
    ).where(F.col("gc") > 0)
    return l.groupBy("src_country").agg(
        F.count(F.lit(1)).alias("n_links"),
        F.avg(F.col("km") / F.col("gc")).alias("mean_ratio"),
        F.max(F.col("km") / F.col("gc")).alias("max_ratio"),
        F.count_if(F.col("km") < F.col("gc") - F.lit(1e-9)).alias("n_below_1"),
    )


def place_name_index(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised (name, country) to the sorted place ids carrying it."""
    l = _links(spark, folder)
    p = l.select(F.col("src_place_id").alias("id"), F.col("src_name").alias("name"), F.col("src_country").alias("country")).unionByName(
        l.select(F.col("dst_place_id").alias("id"), F.col("dst_name").alias("name"), F.col("dst_country").alias("country"))
    ).distinct()
    keyed = p.withColumn("name_key", name_key(F.col("name"))).select("name_key", "country", "id").distinct()
    return keyed.groupBy("name_key", "country").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(
        "name_key", "country", "ids", F.size("ids").alias("n_ids")
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).

_GC = """(2 * 6371 * asin(sqrt(least(1.0,
    pow(sin(radians(dst_lat - src_lat) / 2), 2)
    + cos(radians(src_lat)) * cos(radians(dst_lat)) * pow(sin(radians(dst_lon - src_lon) / 2), 2)))))"""

GREAT_CIRCLE_LENGTHS_SQL = f"SELECT src_place_id, dst_place_id, {_GC} AS gc_km FROM route_links"

TUPLE_TEXT_LINKS_SQL = r"""
SELECT src_name, src_country, dst_name, dst_country, src_lat, src_lon, dst_lat, dst_lon, km FROM route_links
WHERE km IS NOT NULL AND regexp_full_match(src_country, '[A-Z]{2}') AND regexp_full_match(dst_country, '[A-Z]{2}')
  AND NOT regexp_matches(src_name || dst_name, '[\r\n]') AND NOT contains(src_name, '),(')
"""

ROUND_TRIPPED_LINKS_SQL = "SELECT * FROM route_links"

DETOUR_FACTORS_SQL = f"""
WITH l AS (SELECT src_country, km, {_GC} AS gc FROM route_links WHERE km IS NOT NULL)
SELECT src_country, count(*) AS n_links, avg(km / gc) AS mean_ratio, max(km / gc) AS max_ratio,
       count(*) FILTER (WHERE km < gc - 1e-9) AS n_below_1
FROM l WHERE gc > 0 GROUP BY src_country
"""
