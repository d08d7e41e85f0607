"""Spatial blocks for block-local search.

A label-correcting search advances one edge per Spark round, so a route of
H edges costs H rounds. Grouping the vertices into compact spatial blocks
lets each round finish the search *inside* every block it touches (a small
Dijkstra per block and search, run by ``applyInPandas`` over the block's own
edges), and only the labels that leave a block travel. A round then advances
a route by a whole block, and the number of rounds follows the number of
blocks a route crosses instead of its edge count.

Blocks come from a quantile grid: x is cut into ``k`` stripes of equal vertex
count and every stripe into ``k`` cells of equal count on y, so a dense city
does not make one huge block. Vertices without a position, and vertices of
very high degree (a hub linked to everything), belong to no block; their
edges always take the distributed join, so no task ever holds a hub's edges.

Where links run far across the map, a route leaves such cells at almost every
step. :func:`linked_blocks` groups vertices by their links instead: neighbours
are merged until one task can hold what is left, which then grows blocks from
vertex to vertex. A long thin graph is so cut across its length, and a small
component stays whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.session import ensure_checkpoint_dir

# Vertices per block the grid aims at, and the degree above which a vertex
# is kept out of every block.
BLOCK_VERTICES = 16384
HOT_DEGREE = 10_000
# Links between groups of vertices from which one task grows blocks.
TASK_LINKS = 1_000_000


def spatial_blocks(
    junctions: DataFrame,
    edges: DataFrame,
    block_vertices: int = BLOCK_VERTICES,
    hot_degree: int = HOT_DEGREE,
) -> DataFrame:
    """``(id, blk)`` for positioned, not-too-hot vertices."""
    pos = junctions.select(F.col("junction_id").alias("id"), "x_m", "y_m")
    n = pos.count()
    k = max(1, math.ceil(math.sqrt(max(1, n) / block_vertices)))
    cuts = [i / k for i in range(1, k)]
    xq = pos.approxQuantile("x_m", cuts, 1e-3) if cuts else []
    stripe = sum((F.when(F.col("x_m") >= F.lit(q), 1).otherwise(0) for q in xq), F.lit(0))
    pos = pos.withColumn("sx", stripe.cast("int"))
    if cuts:
        yq = pos.groupBy("sx").agg(F.percentile_approx("y_m", cuts, 1000).alias("yq"))
        pos = pos.join(F.broadcast(yq), "sx")
        cell = F.aggregate("yq", F.lit(0), lambda acc, q: acc + F.when(F.col("y_m") >= q, 1).otherwise(0))
    else:
        cell = F.lit(0)
    blocks = pos.select("id", (F.col("sx") * F.lit(k) + cell).cast("int").alias("blk"))
    deg = (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("d"))
        .where(F.col("d") > hot_degree)
    )
    return blocks.join(deg, "id", "left_anti")


def _grown(block_vertices: int):
    """Build the function that grows blocks along links ``u, v`` of groups with ``size_u, size_v`` vertices."""

    def run(batches: Iterator) -> Iterator:
        from collections import deque

        import numpy as np
        import pandas as pd

        parts = [b.to_numpy(np.int64) for b in batches]
        if not parts:
            return
        u, v, size_u, size_v = np.concatenate(parts).T
        ids, first, at = np.unique(np.concatenate([u, v]), return_index=True, return_inverse=True)
        size = np.concatenate([size_u, size_v])[first].tolist()
        other = np.concatenate([at[len(u) :], at[: len(u)]])
        order = np.argsort(at, kind="stable")
        begin = np.searchsorted(at[order], np.arange(len(ids) + 1)).tolist()
        other = other[order].tolist()
        blk, now, used = [-1] * len(ids), 0, 0
        for root in range(len(ids)):
            if blk[root] >= 0:
                continue
            if 2 * used > block_vertices:
                now, used = now + 1, 0
            later = deque([root])
            while later:
                todo = deque([later.popleft()])
                while todo:
                    x = todo.popleft()
                    if blk[x] >= 0:
                        continue
                    if used and used + size[x] > block_vertices:
                        # The next block grows from here; what else borders on the full one waits.
                        now, used = now + 1, 0
                        later.extend(todo)
                        todo.clear()
                    blk[x] = now
                    used += size[x]
                    todo.extend(y for y in other[begin[x] : begin[x + 1]] if blk[y] < 0)
        yield pd.DataFrame({"c": ids, "blk": np.array(blk, np.int32)})

    return run


def linked_blocks(
    edges: DataFrame,
    block_vertices: int = BLOCK_VERTICES,
    hot_degree: int = HOT_DEGREE,
    task_links: int = TASK_LINKS,
) -> DataFrame:
    """``(id, blk)`` for not-too-hot vertices, in blocks that hang together by the links of ``edges`` (``src, dst``)."""
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).groupBy("u", "v").agg(F.count(F.lit(1)).alias("n"))
    ends = lambda e: e.select("u", "v", "n").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"), "n"))
    hot = ends(links).groupBy("u").agg(F.sum("n").alias("d")).where(F.col("d") > hot_degree).select("u")
    links = links.join(hot, "u", "left_anti").join(hot.toDF("v"), "v", "left_anti").select("u", "v", "n").checkpoint()
    sizes = ends(links).select(F.col("u").alias("c")).distinct().withColumn("size", F.lit(1).cast("bigint"))
    members = sizes.select(F.col("c").alias("id"), "c")
    n_links, before, rnd = links.count(), None, 0
    # Merge groups with a neighbour each, as long as that leaves clearly fewer links.
    while n_links > task_links and (before is None or n_links < 0.95 * before):
        rnd += 1
        takes = lambda c: F.pmod(F.xxhash64(c, F.lit(rnd)), F.lit(3)) == 0
        offers = ends(links).where(~takes("u") & takes("v")).groupBy("u").agg(F.max_by("v", F.struct("n", "v")).alias("to"))
        filled = F.sum("size").over(Window.partitionBy("to").orderBy("size", "c").rowsBetween(Window.unboundedPreceding, 0))
        offers = offers.withColumnRenamed("u", "c").join(sizes, "c").withColumn("filled", filled)
        moves = offers.where(F.col("filled") <= max(1, block_vertices // 16)).select("c", "to").checkpoint()
        moved: Column = F.coalesce("to", "c")
        members = members.join(moves, "c", "left").select("id", moved.alias("c")).checkpoint()
        sizes = members.groupBy("c").agg(F.count(F.lit(1)).alias("size"))
        u, v = moves.toDF("u", "to_u"), moves.toDF("v", "to_v")
        links = links.join(u, "u", "left").join(v, "v", "left").select(
            F.coalesce("to_u", "u").alias("u"), F.coalesce("to_v", "v").alias("v"), "n"
        ).where(F.col("u") != F.col("v"))
        links = links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"), "n")
        links = links.groupBy("u", "v").agg(F.sum("n").alias("n")).checkpoint()
        before, n_links = n_links, links.count()
    n_blocks = max(1, -(-members.count() // block_vertices))
    dealt = F.pmod(F.xxhash64("c"), F.lit(n_blocks)).cast("int")
    if n_links > task_links:
        return members.select("id", dealt.alias("blk"))
    sized = links.join(sizes.toDF("u", "size_u"), "u").join(sizes.toDF("v", "size_v"), "v")
    blocks = sized.select("u", "v", "size_u", "size_v").coalesce(1).mapInPandas(_grown(block_vertices), "c bigint, blk int")
    # Groups that lost all links to others are whole components; they get blocks of their own numbers.
    return members.join(blocks, "c", "left").select("id", F.coalesce("blk", -1 - dealt).alias("blk")).checkpoint()


def block_search_fn(
    keys: list[str],
    carry: list[str],
    edge_carry: list[str],
    target_key: str | None = None,
    estimate=None,
    crossing: bool = True,
):
    """Build the per-block function for ``cogroup().applyInPandas``.

    Inputs: the labels at which searches entered the block (with the ``fresh``
    flag and, if the search has one, its ``bound``, the best cost already found
    at its target), and all edges that leave the block's vertices, with the
    block ``dst_blk`` they lead to. For every search it runs a best-first search
    from those labels over the block's inner edges. Labels order by (dist, hops,
    pred); the queue orders by ``dist`` plus the estimate, and a label whose
    ``dist`` plus estimate exceeds the bound is not pushed.

    With ``crossing`` it returns what goes on from here: the best label for each
    vertex that an edge out of the block leads to, as far as it comes from a fresh
    label, and the target's own. What comes from older labels went out in an earlier
    round. Without ``crossing`` it returns the labels of the block's own vertices.

    ``estimate(edge_values, carried_values)`` gives an admissible lower bound
    of the remaining cost at an edge's end (``edge_carry`` and ``carry``
    values as tuples); without it the search is Dijkstra's. ``target_key``
    names the key or carried column holding the search's target, whose own
    label tightens the bound as soon as it is found. Weights must be
    non-negative. The function carries its own code to the Python workers.
    """

    def run(labels, arcs):
        import heapq
        import math

        import numpy as np
        import pandas as pd

        names = [*keys, "id", "dist", "hops", "pred", "blk", *carry, *(edge_carry if crossing else [])]
        if labels.empty or (crossing and arcs.empty):
            return pd.DataFrame({c: [] for c in names})
        blk = labels["blk"].iloc[0]
        src, dst, cost = arcs["src"].to_numpy(), arcs["dst"].to_numpy(), arcs["weight"].to_numpy()
        inner = (arcs["dst_blk"] == blk).to_numpy(bool)
        ids = np.unique(np.concatenate([labels["id"].to_numpy(), src, dst[inner]]).astype(np.int64))
        step, out = np.flatnonzero(inner), np.flatnonzero(~inner)
        step = step[np.argsort(src[step], kind="stable")]
        begin = np.searchsorted(src[step], ids).tolist() + [len(step)]
        head, weight, name = np.searchsorted(ids, dst[step]).tolist(), cost[step].tolist(), ids.tolist()
        exits = np.searchsorted(ids, src[out])
        ends = list(zip(*[arcs[c].to_numpy()[step].tolist() for c in edge_carry])) if estimate is not None else []
        found = []
        for kv, g in labels.groupby(keys, sort=False) if keys else [((), labels)]:
            named = dict(zip(keys, kv)) | {c: g[c].iloc[0] for c in carry}
            cv = tuple(named[c] for c in carry)
            bound = g["bound"].iloc[0] if "bound" in g.columns else None
            bound = math.inf if bound is None or pd.isna(bound) else bound
            goal = -1
            if target_key and not pd.isna(named[target_key]):
                at = int(np.searchsorted(ids, named[target_key]))
                goal = at if at < len(ids) and ids[at] == named[target_key] else -1
            best: list = [None] * len(ids)
            new = [False] * len(ids)
            heap = []
            at = np.searchsorted(ids, g["id"].to_numpy()).tolist()
            for v, d, h, p, fresh in zip(at, *[g[c].tolist() for c in ("dist", "hops", "pred", "fresh")]):
                best[v], new[v] = (d, h, p), fresh
                heap.append((d, best[v], v))
            heapq.heapify(heap)
            while heap:
                f, label, u = heapq.heappop(heap)
                if f > bound:
                    break
                if best[u] is not label:
                    continue
                d, h, p = label[0], label[1] + 1, name[u]
                for i in range(begin[u], begin[u + 1]):
                    v, cand = head[i], (d + weight[i], h, p)
                    if best[v] is not None and best[v] <= cand:
                        continue
                    fv = cand[0] + (estimate(ends[i], cv) if estimate is not None else 0)
                    if fv > bound:
                        continue
                    best[v], new[v] = cand, new[u]
                    if v == goal:
                        bound = min(bound, cand[0])
                    heapq.heappush(heap, (fv, cand, v))
            hit = [v for v, b in enumerate(best) if b is not None and (new[v] or not crossing)]
            if not hit:
                continue
            dist, hops, pred = (np.array(x) for x in zip(*[best[v] for v in hit]))
            if crossing:
                place = np.full(len(ids), -1)
                place[hit] = np.arange(len(hit))
                at = place[exits]
                e, at = out[at >= 0], at[at >= 0]
                part = pd.DataFrame({"id": dst[e], "dist": dist[at] + cost[e], "hops": hops[at] + 1, "pred": src[e], "edge": e})
                if goal >= 0 and new[goal]:
                    own = [[named[target_key], *best[goal], -1]]
                    part = pd.concat([part, pd.DataFrame(own, columns=part.columns).astype(part.dtypes)])
                part = part.sort_values(["id", "dist", "hops", "pred"]).drop_duplicates("id")
                e = part.pop("edge").to_numpy()
                part["blk"] = arcs["dst_blk"].to_numpy()[e]
                part.loc[e < 0, "blk"] = blk
                for c in edge_carry:
                    part[c] = arcs[c].to_numpy()[e]
            else:
                part = pd.DataFrame({"id": ids[hit], "dist": dist, "hops": hops, "pred": pred, "blk": blk})
            for c, value in [*zip(keys, kv), *zip(carry, cv)]:
                part[c] = value
            found.append(part[names])
        return pd.concat(found) if found else pd.DataFrame({c: [] for c in names})

    return run


def output_schema(state_schema: T.StructType, keys, carry, edge_schema: T.StructType, edge_carry) -> T.StructType:
    """Schema of the per-block function's output."""
    f = {x.name: x.dataType for x in state_schema.fields}
    ef = {x.name: x.dataType for x in edge_schema.fields}
    fields = [T.StructField(c, f[c]) for c in [*keys, "id", "dist", "hops", "pred", "blk", *carry]]
    return T.StructType(fields + [T.StructField(c, ef[c]) for c in edge_carry])
