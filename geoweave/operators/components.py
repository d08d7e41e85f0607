"""Weakly connected components by alternating large-star and small-star steps.

This is the edge-rewriting algorithm of Kiveris, Lattanzi, Mirrokni, Rastogi
and Vassilvitskii ("Connected Components in MapReduce and Beyond", SoCC
2014). Each step is one grouped minimum and one join; the graph turns into
stars centred on each component's smallest id in O(log^2 n) steps, far fewer
than the diameter a label-propagation loop would need on a road network.
The edge set of every step is written to the shared folder, so a stopped run
resumes. The centre of a large star would bring all its edges to one task, so
such centres are broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.operators.edges import vertices
from geoweave.operators.joins import KEY_ROWS
from geoweave.operators.rounds import Cached, RoundStore, fingerprint


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _with_least(s: DataFrame, least: DataFrame, key_rows: int = KEY_ROWS) -> DataFrame:
    """Edges ``u, v`` with the ``m`` of their ``u`` in ``least`` (``u, m, n``), where ``n`` counts the edges of ``u``."""
    busy = F.broadcast(least.where(F.col("n") > key_rows).select("u", "m"))
    others = s.join(busy.select("u"), "u", "left_anti").join(least.select("u", "m"), "u")
    return s.join(busy, "u").unionByName(others)


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest of u's closed neighbourhood."""
    s = _both_ways(e)
    m = s.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count(F.lit(1)).alias("n"))
    return _with_least(s.where(F.col("v") > F.col("u")), m).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    low = _both_ways(e).where(F.col("v") < F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    moved = _with_least(low, m).select(F.col("v").alias("u"), "m").where(F.col("u") != F.col("m"))
    own = m.select("u", "m")
    return moved.unionByName(own).select(F.col("u"), F.col("m").alias("v")).distinct()


def component_labels(edges: DataFrame, job: str = "components") -> DataFrame:
    """Each vertex with the smallest id of its weakly connected component.

    ``edges``: ``src, dst``; direction is ignored. Self-loops and repeats
    change nothing. Returns ``id, component``.
    """
    spark = edges.sparkSession
    base = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where(F.col("u") != F.col("v"))
    canon = base.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    store = RoundStore(spark, job, fingerprint("wcc", frames=(canon,)))
    resumed = store.resume()
    if resumed is None:
        step, e = 0, store.save(0, canon)
    else:
        step, e = resumed
    while True:
        # Stars are reached when every vertex has one parent and no parent has a parent itself.
        parents = e.groupBy("u").agg(F.count(F.lit(1)).alias("n"))
        below = e.select(F.col("v").alias("u")).distinct().withColumn("n", F.lit(0))
        ends = parents.unionByName(below).groupBy("u").agg(F.max("n").alias("n"), F.count(F.lit(1)).alias("roles"))
        if ends.where((F.col("n") > 1) | (F.col("roles") > 1)).limit(1).count() == 0:
            break
        with Cached(_large_star(e)) as large:
            e = store.save(step + 1, _small_star(large))
        step += 1
    store.finish()
    root = e.select("u", F.col("v").alias("component"))
    v = vertices(edges.select("src", "dst"))
    return v.join(root.withColumnRenamed("u", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )


def component_sizes(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Vertices and edge rows per component."""
    nv = labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_vertices"))
    # Edges are counted by start first, so that a busy vertex brings one row to the join.
    starts = edges.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    ne = starts.join(labels.withColumnRenamed("id", "src"), "src").groupBy("component").agg(F.sum("n").alias("n_arcs"))
    return nv.join(ne, "component", "left").select(
        "component", "n_vertices", F.coalesce("n_arcs", F.lit(0)).alias("n_arcs")
    )
