"""Groups of vertices and the links that hold them together.

* :func:`mutual_groups` finds strongly connected components. Every round ranks
  the open vertices at random and finds, with two searches, the least rank that
  reaches each vertex and the least rank it reaches. Where both are the same
  vertex, the two reach each other and the vertex's group is settled. Any other
  group lies between vertices that agree in both ranks, so all other edges go.
  Random ranks split the graph evenly, so few rounds are needed.
* :func:`backbone` finds the minimum spanning forest by Boruvka's rounds: every
  part of the forest takes its shortest link to another part, and joined parts
  merge. The number of parts at least halves each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.operators.components import component_labels
from geoweave.operators.edges import vertices
from geoweave.operators.joins import join_small
from geoweave.operators.numbering import with_row_index
from geoweave.operators.paths import least_start_cost, reverse_edges
from geoweave.session import ensure_checkpoint_dir


def mutual_groups(edges: DataFrame, job: str = "mutual_groups", blocks: DataFrame | None = None) -> DataFrame:
    """Each vertex of ``edges`` (``src, dst``) with the smallest id of those it reaches and is reached by.

    Returns ``id, group_id``; a vertex without a way back is its own group.
    Repeated edges and self-loops change nothing. ``blocks`` (``id, blk``) lets
    the searches settle whole blocks per round.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    every = vertices(edges.select("src", "dst"))
    rest = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    rest = rest.withColumn("weight", F.lit(0).cast("bigint")).checkpoint()
    found, level = None, 0
    while rest.limit(1).count():
        ranks = with_row_index(vertices(rest), "cost", F.xxhash64("id", F.lit(level)), F.col("id"))
        into = least_start_cost(rest, ranks, f"{job}-from", blocks).withColumnRenamed("cost", "f")
        out_of = least_start_cost(reverse_edges(rest), ranks, f"{job}-to", blocks).withColumnRenamed("cost", "t")
        seen = into.join(out_of, "id").checkpoint()
        settled = seen.where("f = t")
        least = settled.groupBy("f").agg(F.min("id").alias("group_id"))
        part = settled.join(least, "f").select("id", "group_id")
        found = part if found is None else found.unionByName(part)
        open_ = seen.where("f <> t")
        rest = (
            rest.join(open_.toDF("src", "src_f", "src_t"), "src")
            .join(open_.toDF("dst", "dst_f", "dst_t"), "dst")
            .where("src_f = dst_f and src_t = dst_t")
            .select("src", "dst", "weight")
            .checkpoint()
        )
        level += 1
    if found is None:
        return every.select("id", F.col("id").alias("group_id"))
    return every.join(found, "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))


def backbone(edges: DataFrame, job: str = "backbone") -> DataFrame:
    """The shortest set of links that keeps all connected vertices connected: ``a, b, weight`` with ``a < b``.

    ``edges``: ``src, dst, weight``; direction is ignored, and of several links
    between two vertices the shortest counts. Links of equal weight are taken in
    the order of their ends, so the result is unique.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    pairs = (
        edges.where(F.col("weight").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .agg(F.min("weight").alias("weight"))
    )
    link = F.struct("weight", "a", "b")
    rest = pairs.select(link.alias("link"), F.col("a").alias("u"), F.col("b").alias("v")).checkpoint()
    kept = rest.select("link").limit(0)
    while rest.limit(1).count():
        ends = rest.select(F.explode(F.array("u", "v")).alias("part"), "link", "u", "v")
        taken = ends.groupBy("part").agg(F.min(F.struct("link", "u", "v")).alias("t")).select("t.*").distinct().checkpoint()
        kept = kept.unionByName(taken.select("link"))
        merged = component_labels(taken.select(F.col("u").alias("src"), F.col("v").alias("dst")), job=job)
        merged = merged.checkpoint()
        # The larger a part has grown, the fewer parts there are, so that a hot part meets a broadcast table.
        rest, _ = join_small(rest, merged.toDF("u", "new_u"), "u")
        rest, _ = join_small(rest, merged.toDF("v", "new_v"), "v")
        rest = (
            rest.where("new_u <> new_v")
            .groupBy(F.least("new_u", "new_v").alias("u"), F.greatest("new_u", "new_v").alias("v"))
            .agg(F.min("link").alias("link"))
            .select("link", "u", "v")
            .checkpoint()
        )
    return kept.select("link.a", "link.b", "link.weight")
