"""Shortest paths: Bellman-Ford, A* and route extraction.

All searches share one distributed label-correcting loop. A label is
``(dist, hops, pred)`` and labels compare lexicographically, so the result is
the least cost, then the fewest edges among least-cost routes, then the
smallest predecessor - deterministic even with ties and zero-weight edges.

Each round joins the improved ("fresh") labels to the cached edge list,
keeps the best candidate per vertex with one arg-min aggregate (combined
map-side, so a hub's many in-edges shrink before the shuffle) and merges it
into the state with a full outer join. The state of every round is written
to the shared folder (see :mod:`geoweave.operators.rounds`), so a stopped run
resumes and a lost executor costs at most one round. The loop stops when no
label improves; with negative edge weights, a label whose route is longer
than the vertex count proves a negative cycle and fails the search.

Several searches run side by side when the seeds carry key columns (for
instance one per routing request); labels are then kept per key.

A* is the same loop with pruning: a candidate whose cost so far plus an
admissible estimate of the rest exceeds the best cost found at the target
for its search is dropped, and so are open labels above that bound.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.operators.blocks import block_search_fn, output_schema
from geoweave.operators.edges import vertices
from geoweave.operators.joins import BROADCAST_ROWS
from geoweave.operators.rounds import Cached, RoundStore, fingerprint

# Most searches one block-local task handles at once.
SEARCHES_PER_GROUP = 64
# Stands for a start's missing predecessor inside block-local searches; it comes before every id.
NO_PRED = -(2**63)

log = logging.getLogger(__name__)


class NegativeCycleError(ValueError):
    """A negative-weight cycle is reachable from a search's start."""


def _better(new_d, new_h, new_p, old_d, old_h, old_p) -> Column:
    """Lexicographic (dist, hops, pred) comparison; a missing old label loses."""
    lt = (new_d < old_d) | (
        (new_d == old_d) & ((new_h < old_h) | ((new_h == old_h) & (new_p < old_p)))
    )
    return old_d.isNull() | F.coalesce(lt, F.lit(False))


def label_search(
    edges: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str] = (),
    job: str = "label_search",
    estimate: Column | None = None,
    target_col: str | None = None,
    budget: float | None = None,
    carry: Sequence[str] = (),
    edge_carry: Sequence[str] = (),
    blocks: DataFrame | None = None,
    local_estimate=None,
) -> DataFrame:
    """Distributed label-correcting shortest-path search.

    ``edges``: ``src, dst, weight`` plus any ``edge_carry`` columns (such as the
    end vertex's position, read by ``estimate``). ``seeds``: ``keys..., id``
    plus ``carry`` columns copied onto every label of that search (such as
    its target). Returns ``keys..., id, dist, hops, pred`` for every reached
    vertex, plus the carried columns.

    ``estimate`` is an admissible lower bound of the remaining cost at the
    candidate's vertex, written over edge and carried columns. With
    ``target_col`` set, labels are pruned once ``dist + estimate`` exceeds the
    cost already found at the target of their search (A*). ``budget`` drops
    labels costlier than it (valid for non-negative weights).

    ``blocks`` (``id, blk``) turns on block-local search (see
    :func:`_block_search`): each round settles every touched block with a
    local Dijkstra, so far fewer rounds are needed. It needs non-negative
    weights and is left out otherwise. ``local_estimate`` is the same estimate
    as a Python function of the edge-carried and search-carried values, used to
    order and prune the block-local search.
    """
    if blocks is not None:
        found = _block_search(
            edges, seeds, list(keys), job, estimate, target_col, budget, list(carry), list(edge_carry), blocks, local_estimate
        )
        if found is not None:
            return found
    spark = edges.sparkSession
    keys = list(keys)
    carry = list(carry)
    kc = keys + ["id"]
    e = edges.select("src", "dst", "weight", *edge_carry).where(F.col("weight").isNotNull())
    with Cached(e) as e:
        # Reading the edges for the key fills the cache that the search reads.
        parts = (job, keys, carry, str(estimate), target_col, budget)
        store = RoundStore(spark, job, fingerprint(*parts, frames=(e, seeds)))
        stats = e.agg(F.min("weight").alias("mw")).first()
        negative = stats["mw"] is not None and stats["mw"] < 0
        if negative and (estimate is not None or budget is not None):
            raise ValueError("negative edge weights are not allowed in a guided or budgeted search")
        n_vertices = vertices(e).count() if negative else None
        stats = [
            F.count_if("fresh").alias("n_fresh"),
            F.max(F.when(F.col("fresh"), F.col("hops"))).alias("top_hops"),
        ]
        resumed = store.resume()
        if resumed is None:
            rnd = 0
            init = seeds.select(
                *keys,
                F.col("id").cast("bigint").alias("id"),
                *carry,
                F.lit(0).cast(e.schema["weight"].dataType).alias("dist"),
                F.lit(0).alias("hops"),
                F.lit(None).cast("bigint").alias("pred"),
                F.lit(True).alias("fresh"),
            ).dropDuplicates(kc)
            state = store.save(0, init)
        else:
            rnd, state = resumed
        n_frontier = state.agg(*stats).first()["n_fresh"]
        while n_frontier > 0:
            t0 = time.time()
            if target_col is not None:
                bound = state.where(F.col("id") == F.col(target_col)).select(*keys, F.col("dist").alias("bound"))
                if not keys:
                    row = bound.first()
                    bound_value = F.lit(None if row is None else row["bound"]).cast(e.schema["weight"].dataType)
            f = state.where("fresh").select(*kc, *carry, "dist", "hops")
            f = F.broadcast(f) if n_frontier <= BROADCAST_ROWS else f
            cand = e.join(f, e["src"] == f["id"]).select(
                *[f[k] for k in keys],
                e["dst"].alias("id"),
                *[f[c] for c in carry],
                *[e[c] for c in edge_carry],
                (f["dist"] + e["weight"]).alias("dist"),
                (f["hops"] + 1).alias("hops"),
                e["src"].alias("pred"),
            )
            if budget is not None:
                cand = cand.where(F.col("dist") <= F.lit(budget))
            if estimate is not None:
                cand = cand.withColumn("f_est", F.col("dist") + estimate)
            if target_col is not None:
                if keys:
                    cand = cand.join(bound, keys, "left")
                else:
                    cand = cand.withColumn("bound", bound_value)
                cand = cand.where(F.col("bound").isNull() | (F.col("f_est") <= F.col("bound")))
            agg = cand.groupBy(*kc).agg(
                F.min(F.struct("dist", "hops", "pred")).alias("c"), *[F.first(c).alias(c) for c in carry]
            )
            old = state.select(*kc, *carry, "dist", "hops", "pred")
            m = old.alias("o").join(agg.alias("n"), kc, "full")
            win = _better(
                F.col("n.c.dist"), F.col("n.c.hops"), F.col("n.c.pred"),
                F.col("o.dist"), F.col("o.hops"), F.col("o.pred"),
            ) & F.col("n.c").isNotNull()
            nxt = m.select(
                *kc,
                *[F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c) for c in carry],
                F.when(win, F.col("n.c.dist")).otherwise(F.col("o.dist")).alias("dist"),
                F.when(win, F.col("n.c.hops")).otherwise(F.col("o.hops")).alias("hops"),
                F.when(win, F.col("n.c.pred")).otherwise(F.col("o.pred")).alias("pred"),
                win.alias("fresh"),
            )
            rnd += 1
            state, row = store.advance(rnd, nxt, stats)
            log.info("%s round %d: %d labels expanded, %.2fs", job, rnd, n_frontier, time.time() - t0)
            n_frontier = row["n_fresh"]
            if negative and row["top_hops"] is not None and row["top_hops"] >= n_vertices:
                raise NegativeCycleError("a negative cycle is reachable from the start")
        store.finish()
        return state.drop("fresh")


def _block_search(
    edges, seeds, keys, job, estimate, target_col, budget, carry, edge_carry, blocks, local_estimate
) -> DataFrame | None:
    """:func:`label_search` that settles whole blocks per round; None if a weight is negative.

    The edges stay where they are, dealt by the block they start in. While the search
    runs, only the labels at which it enters a block are kept, so a round moves and
    writes those instead of every vertex reached. A block with a new entry is searched
    from all its entries, and what leaves it improves entries elsewhere. Once no entry
    improves, one last pass labels the vertices inside.

    Vertices without a block send their edges through a join.
    """
    spark = edges.sparkSession
    kc = [*keys, "id"]
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bl = blocks.select("id", F.col("blk").cast("int").alias("blk"))
    e = edges.select("src", "dst", "weight", *edge_carry).where(F.col("weight").isNotNull())
    e = e.join(bl.toDF("dst", "dst_blk"), "dst", "left").join(bl.toDF("src", "src_blk"), "src", "left")
    # Edges of busy vertices, which have no block, are spread by their ends.
    e = e.withColumn("home", F.coalesce(F.col("src_blk").cast("bigint"), F.xxhash64("dst")))
    e = e.repartition(n_parts, "home").sortWithinPartitions("home")
    seeds = seeds.join(bl, "id", "left")
    with Cached(e, partitioned=True) as e:
        parts = ("entries", job, keys, carry, str(estimate), target_col, budget)
        store = RoundStore(spark, job, fingerprint(*parts, frames=(e.drop("home"), seeds)))
        if e.where(F.col("weight") < 0).limit(1).count():
            return None
        inside = e.where(F.col("src_blk").isNotNull()).drop("src_blk")
        loose = e.where(F.col("src_blk").isNull())
        # Searches sharing a block are split into buckets, so one group
        # holds at most about SEARCHES_PER_GROUP searches of one block.
        n_searches = seeds.select(*keys).distinct().count() if keys else 1
        n_buckets = -(-n_searches // SEARCHES_PER_GROUP)
        kind = e.schema["weight"].dataType
        stats = [F.count_if("fresh").alias("n_fresh"), F.count_if(F.col("fresh") & F.col("blk").isNull()).alias("n_loose")]
        resumed = store.resume()
        if resumed is None:
            start = seeds.select(
                *keys, F.col("id").cast("bigint").alias("id"), *carry, F.lit(0).cast(kind).alias("dist"),
                F.lit(0).alias("hops"), F.lit(None).cast("bigint").alias("pred"), "blk", F.lit(True).alias("fresh"),
            )
            resumed = 0, store.save(0, start.dropDuplicates(kc))
        rnd, state = resumed

        def bounded(df: DataFrame) -> DataFrame:
            """``df`` with the largest cost of use to each search, as far as one is known."""
            if target_col is None:
                return df if budget is None else df.withColumn("bound", F.lit(budget))
            bound = state.where(F.col("id") == F.col(target_col)).select(*keys, F.col("dist").alias("bound"))
            if keys:
                return df.join(bound, keys, "left")
            row = bound.first()
            return df.withColumn("bound", F.lit(None if row is None else row["bound"]).cast(kind))

        def searched(labels: DataFrame, crossing: bool) -> DataFrame:
            """Search the blocks of ``labels``; see :func:`geoweave.operators.blocks.block_search_fn`."""
            labels = bounded(labels).withColumn("pred", F.coalesce("pred", F.lit(NO_PRED)))
            labels, work, by = labels.withColumn("home", F.col("blk").cast("bigint")), inside, ["home"]
            if n_buckets > 1:
                labels = labels.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)))
                pairs = labels.select("home", "bucket").distinct().toDF("home", "searches")
                labels, by = labels.withColumnRenamed("bucket", "searches"), ["home", "searches"]
                work = inside.join(pairs, "home")
            fn = block_search_fn(keys, carry, edge_carry, target_col, local_estimate, crossing)
            schema = output_schema(state.schema, keys, carry, e.schema, edge_carry if crossing else [])
            found = labels.groupBy(*by).cogroup(work.groupBy(*by)).applyInPandas(fn, schema)
            return found.withColumn("pred", F.when(F.col("pred") != NO_PRED, F.col("pred")))

        row = state.agg(*stats).first()
        while row["n_fresh"] > 0:
            t0, n_frontier = time.time(), row["n_fresh"]
            entered = state.where(F.col("blk").isNotNull())
            active = entered.where("fresh").select(*keys, "blk").distinct()
            cand = searched(entered.join(active if keys else F.broadcast(active), [*keys, "blk"], "left_semi"), True)
            if row["n_loose"]:
                f = state.where(F.col("fresh") & F.col("blk").isNull()).select(*kc, *carry, "dist", "hops")
                f = F.broadcast(f) if row["n_loose"] <= BROADCAST_ROWS else f
                cand = cand.unionByName(loose.join(f, loose["src"] == f["id"]).select(
                    *[f[k] for k in keys], loose["dst"].alias("id"), *[f[c] for c in carry], *[loose[c] for c in edge_carry],
                    (f["dist"] + loose["weight"]).alias("dist"), (f["hops"] + 1).alias("hops"), loose["src"].alias("pred"),
                    loose["dst_blk"].alias("blk"),
                ))
            cand = bounded(cand)
            if "bound" in cand.columns:
                rest = F.lit(0) if estimate is None else estimate
                if target_col is not None:
                    rest = F.when(F.col("id") == F.col(target_col), F.lit(0)).otherwise(rest)
                cand = cand.where(F.col("bound").isNull() | (F.col("dist") + rest <= F.col("bound")))
            label = lambda df, new: df.select(*kc, *carry, "blk", F.struct("dist", "hops", "pred", F.lit(new).alias("fresh")).alias("c"))
            best = label(state, False).unionByName(label(cand, True)).groupBy(*kc).agg(
                F.min("c").alias("c"), F.min("blk").alias("blk"), *[F.first(c).alias(c) for c in carry]
            )
            rnd += 1
            state, row = store.advance(rnd, best.select(*kc, *carry, "c.dist", "c.hops", "c.pred", "blk", "c.fresh"), stats)
            log.info("%s round %d: %d entries followed, %.2fs", job, rnd, n_frontier, time.time() - t0)
        columns = [*kc, *carry, "dist", "hops", "pred"]
        whole = searched(state.where(F.col("blk").isNotNull()), False).withColumn("fresh", F.lit(False))
        state = store.save(rnd + 1, whole.unionByName(state.where(F.col("blk").isNull())))
        store.finish()
        return state.select(*columns)


def _single_seed(spark, source: int) -> DataFrame:
    return spark.range(1).select(F.lit(source).cast("bigint").alias("id"))


def _require_vertices(edges: DataFrame, ids: Sequence[int]) -> None:
    from geoweave.operators.edges import missing_endpoints

    missing = missing_endpoints(edges, list(ids))
    if missing:
        raise ValueError(f"not a vertex of the graph: {missing}")


def reverse_edges(edges: DataFrame) -> DataFrame:
    """The same edges walked backwards: ``src`` and ``dst`` swapped."""
    rest = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *rest)


def shortest_paths(
    edges: DataFrame,
    source: int,
    reverse: bool = False,
    job: str = "shortest_paths",
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Least cost, fewest edges and smallest predecessor from ``source`` to every vertex.

    One row per vertex of ``edges`` (``src, dst, weight``; null weights are
    ignored): ``id, dist, hops, pred``, all null when unreachable. With
    ``reverse`` the costs run from every vertex *to* ``source`` following the
    edges' direction, and ``pred`` is the next vertex towards it. ``blocks``
    (``id, blk``, e.g. from :func:`geoweave.operators.blocks.spatial_blocks`)
    settles whole blocks per round; it is ignored when a weight is negative.
    """
    e = edges.where(F.col("weight").isNotNull()).select("src", "dst", "weight")
    if reverse:
        e = reverse_edges(e)
    _require_vertices(e, [source])
    tree = label_search(e, _single_seed(e.sparkSession, source), job=job, blocks=blocks)
    return vertices(e).join(tree.select("id", "dist", "hops", "pred"), "id", "left")


def least_start_cost(
    edges: DataFrame, starts: DataFrame, job: str = "least_start_cost", blocks: DataFrame | None = None
) -> DataFrame:
    """Least cost of reaching each vertex from any start, where a start has a cost of its own.

    ``starts``: ``id, cost`` with costs of 0 or more; weights may not be negative
    either. Returns ``id, cost`` for the vertices that some start reaches. One
    search runs from an extra vertex linked to every start.
    """
    e = edges.select("src", "dst", F.col("weight").cast("bigint").alias("weight"))
    lowest = e.agg(F.least(F.min("src"), F.min("dst")).alias("m")).first()["m"]
    first = starts.agg(F.min("id").alias("m")).first()["m"]
    if first is None:
        return starts.select("id", F.col("cost").cast("bigint").alias("cost"))
    root = min(first, first if lowest is None else lowest) - 1
    begin = starts.select(F.lit(root).cast("bigint").alias("src"), F.col("id").alias("dst"), F.col("cost").cast("bigint").alias("weight"))
    tree = label_search(e.unionByName(begin), _single_seed(edges.sparkSession, root), job=job, blocks=blocks)
    return tree.where(F.col("id") != root).select("id", F.col("dist").alias("cost"))


def reachable_within(
    edges: DataFrame, source: int, budget: float, job: str = "service_area", blocks: DataFrame | None = None
) -> DataFrame:
    """Vertices whose least cost from ``source`` is at most ``budget``, with that cost."""
    e = edges.where(F.col("weight").isNotNull()).select("src", "dst", "weight")
    _require_vertices(e, [source])
    tree = label_search(e, _single_seed(e.sparkSession, source), job=job, budget=budget, blocks=blocks)
    return tree.select("id", F.col("dist").alias("cost"))


def route_steps(
    tree: DataFrame,
    targets: DataFrame,
    keys: Sequence[str] = (),
    job: str = "route_steps",
) -> DataFrame:
    """Explicit routes from a shortest-path tree by predecessor pointer doubling.

    ``tree``: ``keys..., id, dist, hops, pred`` of reached vertices.
    ``targets``: ``keys..., target``. Returns ``keys..., target, step, id,
    dist``: one row per vertex of the route from the tree's root (step 0) to
    each reachable target. Unreached targets give no rows.

    Rather than walking one edge per round, the ancestor 2^k levels up is
    built for every k by self-joins, and each route is cut in halves level by
    level, so a route of H edges needs about log2(H) joins.
    """
    keys = list(keys)
    kc = keys + ["id"]
    t = tree.select(*kc, "hops", "pred", "dist")
    seg = targets.join(
        t.select(*keys, F.col("id").alias("target"), "hops"), keys + ["target"]
    ).select(*keys, "target", F.col("target").alias("v"), F.col("hops").alias("s"), (F.col("hops") + 1).alias("c"))
    row = seg.agg(F.max("c").alias("m")).first()
    longest = row["m"] if row is not None and row["m"] is not None else 0
    levels = []
    jump = t.where(F.col("pred").isNotNull()).select(*keys, F.col("id").alias("v"), F.col("pred").alias("a"))
    span = 1
    while span * 2 < longest:
        levels.append(jump)
        nxt = jump.alias("x").join(
            jump.alias("y"),
            [F.col(f"x.{k}") == F.col(f"y.{k}") for k in keys] + [F.col("x.a") == F.col("y.v")],
        ).select(*[F.col(f"x.{k}").alias(k) for k in keys], F.col("x.v").alias("v"), F.col("y.a").alias("a"))
        jump = nxt.checkpoint()
        span *= 2
    levels.append(jump)
    for k in range(len(levels) - 1, -1, -1):
        half = 1 << k
        # A piece longer than half splits into its nearer half and the rest, which starts half-way up.
        far = levels[k].select(*[F.col(x).alias(f"far_{x}") for x in keys], F.col("v").alias("far_v"), "a")
        same = [F.col(x) == F.col(f"far_{x}") for x in keys] + [F.col("v") == F.col("far_v"), F.col("c") > half]
        piece = lambda v, s, c: F.struct(F.col(v).alias("v"), s.alias("s"), c.cast("int").alias("c"))
        whole = F.array(piece("v", F.col("s"), F.col("c")))
        halves = F.array(piece("v", F.col("s"), F.lit(half)), piece("a", F.col("s") - half, F.col("c") - half))
        seg = seg.join(far, reduce(and_, same), "left").select(
            *keys, "target", F.inline(F.when(F.col("a").isNull(), whole).otherwise(halves))
        )
        if k % 3 == 0:
            seg = seg.checkpoint()
    out = seg.select(*keys, "target", F.col("s").alias("step"), F.col("v").alias("id"))
    return out.join(t.select(*kc, "dist"), kc)
