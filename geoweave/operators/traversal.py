"""Breadth-first traversal: reachability, hop counts and connectivity.

The traversal advances one level per round. The frontier (vertices first
reached in the last round) is joined to the edge list, new vertices are
found with an anti-join against everything reached so far, and each new
vertex records its smallest predecessor on the previous level. The frontier
is broadcast only when its counted size is small, so the edge list, cached
once, is then scanned in place and a hub's many edges never meet in one
task; a large frontier takes a shuffle join instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.operators.edges import hub_id, vertices
from geoweave.operators.joins import BROADCAST_ROWS
from geoweave.operators.rounds import Cached, RoundStore, fingerprint


def _expand(frontier: DataFrame, edges: DataFrame, n_frontier: int) -> DataFrame:
    f = F.broadcast(frontier) if n_frontier <= BROADCAST_ROWS else frontier
    return edges.join(f, edges["src"] == f["id"]).select(edges["src"], edges["dst"])


def bfs(
    edges: DataFrame,
    source: int,
    max_depth: int | None = None,
    job: str = "bfs",
) -> DataFrame:
    """Fewest-edge depth and smallest predecessor of every vertex reachable from ``source``.

    ``edges`` needs ``src, dst``; weights are ignored. Returns ``id, depth,
    pred`` for reached vertices only; the source has depth 0 and a null pred.
    ``max_depth`` stops the search after that many levels.
    """
    spark = edges.sparkSession
    e = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    store = RoundStore(spark, job, fingerprint("bfs", source, max_depth, frames=(e,)))
    with Cached(e) as e:
        resumed = store.resume()
        if resumed is None:
            level = 0
            seed = spark.range(1).select(
                F.lit(source).cast("bigint").alias("id"),
                F.lit(0).alias("depth"),
                F.lit(None).cast("bigint").alias("pred"),
            )
            state = store.save(0, seed)
        else:
            level, state = resumed
        n_frontier = state.where(F.col("depth") == level).count()
        while n_frontier > 0 and (max_depth is None or level < max_depth):
            frontier = state.where(F.col("depth") == level).select("id")
            reach = _expand(frontier, e, n_frontier)
            new = reach.groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("pred"))
            new = new.join(state.select("id"), "id", "left_anti")
            new = new.select("id", F.lit(level + 1).alias("depth"), "pred")
            level += 1
            lv = level
            state, row = store.advance(
                level,
                state.unionByName(new),
                [F.count_if(F.col("depth") == F.lit(lv)).alias("n_new")],
            )
            n_frontier = row["n_new"]
        store.finish()
        return state


def depths(edges: DataFrame, source: int, job: str = "depths", blocks: DataFrame | None = None) -> DataFrame:
    """Fewest edges from ``source`` to every vertex it reaches: ``id, depth``.

    Without ``blocks`` this is :func:`bfs`, one level per round. With blocks
    (``id, blk``) it is a unit-weight search that settles a whole block per
    round (:func:`geoweave.operators.paths.label_search`), which gives the
    same depths in far fewer rounds on graphs with long chains.
    """
    if blocks is None:
        return bfs(edges, source, job=job).select("id", "depth")
    return _unit_search(edges, source, job, blocks).select("id", "depth")


def _unit_search(edges: DataFrame, source: int, job: str, blocks: DataFrame) -> DataFrame:
    """The rows of :func:`bfs`, found by a search that settles whole blocks per round."""
    from geoweave.operators.paths import label_search

    unit = edges.select("src", "dst", F.lit(1).cast("bigint").alias("weight"))
    seed = edges.sparkSession.range(1).select(F.lit(source).cast("bigint").alias("id"))
    labels = label_search(unit, seed, job=job, blocks=blocks)
    return labels.select("id", F.col("dist").cast("int").alias("depth"), "pred")


def reachable(edges: DataFrame, source: int | None = None, job: str = "reachable") -> DataFrame:
    """Vertices reachable from ``source`` (default: the hub) with their depth."""
    if source is None:
        source = hub_id(edges)
    if source is None:
        return edges.sparkSession.createDataFrame([], "id bigint, depth int")
    return bfs(edges, source, job=job).select("id", "depth")


def hop_counts(
    edges: DataFrame, source: int, reverse: bool = False, job: str = "hop_counts", blocks: DataFrame | None = None
) -> DataFrame:
    """Fewest edges from ``source`` to every vertex (``reverse``: from every vertex to it).

    One row per vertex: ``id, hops, pred``; for ``reverse`` the third column
    is the next vertex towards the target. Unreached vertices have nulls.
    ``blocks`` lets the walk settle whole blocks per round (see :func:`depths`).
    """
    e = edges.select("src", "dst")
    if reverse:
        e = e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    if source not in _present(e, source):
        raise ValueError(f"vertex {source} is not in the graph")
    tree = bfs(e, source, job=job) if blocks is None else _unit_search(e, source, job, blocks)
    return vertices(e).join(tree, "id", "left").select(
        "id", F.col("depth").alias("hops"), "pred"
    )


def _present(edges: DataFrame, vid: int) -> set[int]:
    hit = edges.where((F.col("src") == vid) | (F.col("dst") == vid)).limit(1).count()
    return {vid} if hit else set()


def connectivity_report(edges: DataFrame, job: str = "connectivity", blocks: DataFrame | None = None) -> DataFrame:
    """One row: hub, vertex count, vertices the hub does not reach, connected, deepest level.

    ``blocks`` lets the walk settle whole blocks per round (see :func:`depths`).
    """
    spark = edges.sparkSession
    h = hub_id(edges)
    v = vertices(edges)
    if h is None:
        return spark.createDataFrame(
            [(None, 0, 0, True, None)],
            "hub bigint, n_places bigint, n_unreached bigint, connected boolean, max_depth int",
        )
    return walk_report(v, depths(edges, h, job=job, blocks=blocks), h)


def walk_report(vertices: DataFrame, tree: DataFrame, hub: int) -> DataFrame:
    """The row of :func:`connectivity_report` from a walk that is done: ``tree`` holds ``id, depth`` of what it reached."""
    return vertices.join(tree, "id", "left").agg(
        F.lit(hub).cast("bigint").alias("hub"),
        F.count(F.lit(1)).alias("n_places"),
        F.count_if(F.col("depth").isNull()).alias("n_unreached"),
        (F.count_if(F.col("depth").isNull()) == 0).alias("connected"),
        F.max("depth").cast("int").alias("max_depth"),
    )


def hub_component(edges: DataFrame, source: int | None = None, job: str = "hub_component") -> DataFrame:
    """Edge rows whose start the hub (or ``source``) reaches, all columns unchanged."""
    if source is None:
        source = hub_id(edges)
    if source is None:
        return edges
    reached = bfs(edges, source, job=job).select(F.col("id").alias("src"))
    return edges.join(reached, "src", "left_semi")
