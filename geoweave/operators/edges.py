"""Edge-table operators: vertices, degrees, hub, symmetry and audits.

Edges use the columns ``src, dst`` and, when weighted, ``weight``. Every
operator here is one or two aggregates or joins; aggregates are combined
map-side, so a hub vertex holding a large share of the rows is reduced to a
single partial row per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.geo import planar_distance
from geoweave.functions.sampling import hash_sample_key
from geoweave.operators.joins import join_small, single_row


def vertices(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct ids at either end of any edge, as ``id``."""
    return (
        edges.select(F.col(src).alias("id"))
        .unionByName(edges.select(F.col(dst).alias("id")))
        .distinct()
    )


def unit_weights(edges: DataFrame) -> DataFrame:
    """The edge list with every weight set to 1, for hop counting."""
    return edges.select("src", "dst", F.lit(1).cast("bigint").alias("weight"))


def symmetrize(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Bag union of the edges and their reverses; nothing is removed."""
    cols = [c for c in edges.columns if c not in (src, dst)]
    rev = edges.select(F.col(dst).alias(src), F.col(src).alias(dst), *cols)
    return edges.select(src, dst, *cols).unionByName(rev)


def adjacency(edges: DataFrame) -> DataFrame:
    """Each source with its outgoing ``(dst, weight)`` list, sorted by dst then weight.

    The list of a vertex is built in one task, so this is meant for vertices
    of bounded degree (it holds every arc row of the vertex).
    """
    return edges.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("dst").alias("dst_id"), F.col("weight").alias("weight_m")))).alias(
            "neighbours"
        )
    )


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows leaving each vertex, parallel and repeated rows included."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows entering each vertex."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("degree"))


def hub(edges: DataFrame) -> DataFrame:
    """One row: the vertex with most outgoing rows (ties: smallest id) and that count."""
    d = out_degrees(edges)
    best = d.agg(F.min(F.struct((-F.col("degree")).alias("nd"), F.col("id"))).alias("b"))
    return best.select(F.col("b.id").alias("id"), (-F.col("b.nd")).alias("degree")).where(F.col("id").isNotNull())


def hub_id(edges: DataFrame) -> int | None:
    """The hub's id as a scalar, or None for an empty edge list."""
    row = hub(edges).first()
    return None if row is None else row["id"]


def max_vertex_id(edges: DataFrame) -> int | None:
    """The largest id at either end of any edge."""
    row = edges.agg(F.greatest(F.max("src"), F.max("dst")).alias("m")).first()
    return None if row is None else row["m"]


def degree_histogram(edges: DataFrame) -> DataFrame:
    """Number of vertices per out-degree, counting receive-only vertices at 0."""
    deg = vertices(edges).join(out_degrees(edges), "id", "left").select(
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )
    return deg.groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """Out-degree of every vertex, 0 for vertices that only receive."""
    return vertices(edges).join(out_degrees(edges), "id", "left").select(
        "id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Simple directed graph: no self-loops, one edge per ordered pair at its least weight."""
    return (
        edges.where(F.col("weight").isNotNull() & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"), F.count(F.lit(1)).alias("n_rows"))
    )


def asymmetric_arcs(edges: DataFrame) -> DataFrame:
    """Ordered pairs whose reverse is missing or has another least weight."""
    s = simplify_edges(edges).select("src", "dst", "weight")
    rev = s.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("weight").alias("reverse_weight"))
    j = s.join(rev, ["src", "dst"], "left")
    return j.where(F.col("reverse_weight").isNull() | (F.col("reverse_weight") != F.col("weight")))


def check_endpoints(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """For each requested ``(id, request_id)``: whether ``id`` is a vertex and how many requests name it."""
    asked = ids.groupBy("id").agg(F.countDistinct("request_id").alias("n_requests"))
    v = vertices(edges).select("id", F.lit(True).alias("present"))
    return asked.join(v, "id", "left").select(
        "id", F.coalesce("present", F.lit(False)).alias("present"), "n_requests"
    )


def missing_endpoints(edges: DataFrame, ids: list[int]) -> list[int]:
    """The ids among ``ids`` that are not vertices of ``edges`` (a scalar check)."""
    wanted = [int(i) for i in ids]
    found = {
        r["id"]
        for r in vertices(edges).where(F.col("id").isin(wanted)).collect()
    }
    return [i for i in wanted if i not in found]


def sample_endpoints(edges: DataFrame, n: int = 2, seed: int = 0) -> DataFrame:
    """``n`` distinct vertices ordered by ``md5(seed:id)`` then id, as ``(position, id)``."""
    v = vertices(edges).withColumn("k", hash_sample_key(F.col("id"), seed))
    top = v.orderBy("k", "id").limit(n)
    return top.select(
        (F.row_number().over(Window.orderBy("k", "id")) - 1).cast("int").alias("position"), "id"
    )


def graph_summary(arcs: DataFrame, junctions: DataFrame) -> DataFrame:
    """One-row size report of a junction table and its arc table."""
    v = vertices(arcs.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
    known = junctions.select(F.col("junction_id").alias("id"))
    return single_row(
        n_junctions=junctions.agg(F.count(F.lit(1))),
        n_vertices=v.agg(F.count(F.lit(1))),
        n_arcs=arcs.agg(F.count(F.lit(1))),
        n_weighted_arcs=arcs.agg(F.count("weight_m")),
        n_unknown_ids=v.join(known, "id", "left_anti").agg(F.count(F.lit(1))),
    )


def dangling_arcs(arcs: DataFrame, junctions: DataFrame) -> DataFrame:
    """Arc rows whose start or end is not a junction, with ``missing_end``.

    The unknown ids are found first from the distinct arc ids; that set is
    broadcast when its size is proven small, so the arc table is scanned once
    without a shuffle.
    """
    ids = vertices(arcs.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst")))
    unknown = ids.join(junctions.select(F.col("junction_id").alias("id")), "id", "left_anti")
    u_src = unknown.select(F.col("id").alias("src_id"), F.lit(True).alias("src_missing"))
    u_dst = unknown.select(F.col("id").alias("dst_id"), F.lit(True).alias("dst_missing"))
    j, _ = join_small(arcs, u_src, "src_id", "left")
    j, _ = join_small(j, u_dst, "dst_id", "left")
    s, d = F.coalesce("src_missing", F.lit(False)), F.coalesce("dst_missing", F.lit(False))
    end = F.when(s & d, "both").when(s, "src").when(d, "dst")
    return j.where(s | d).select("src_id", "dst_id", "weight_m", "road_class", end.alias("missing_end"))


def edge_length_audit(arcs: DataFrame, junctions: DataFrame) -> DataFrame:
    """Per road class: arcs, zero weights, weights below the straight distance, largest detour."""
    pos = junctions.select("junction_id", "x_m", "y_m")
    a = arcs.where(F.col("weight_m").isNotNull())
    a = a.join(pos.toDF("src_id", "sx", "sy"), "src_id").join(pos.toDF("dst_id", "dx", "dy"), "dst_id")
    a = a.withColumn("d", planar_distance("sx", "sy", "dx", "dy"))
    return a.groupBy("road_class").agg(
        F.count(F.lit(1)).alias("n_arcs"),
        F.count_if(F.col("weight_m") == 0).alias("n_zero_weight"),
        F.count_if(F.col("weight_m") < F.col("d") - 1e-6).alias("n_below_straight"),
        F.max(F.when(F.col("d") > 0, F.col("weight_m") / F.col("d"))).alias("max_detour"),
    )


def junction_estimates(junctions: DataFrame, target: int) -> DataFrame:
    """Whole metres of straight distance from every junction to ``target``.

    The target's position is read as two scalars and used as literals, so the
    junction table is scanned once with no join.
    """
    t = junctions.where(F.col("junction_id") == F.lit(target)).select("x_m", "y_m").first()
    if t is None:
        raise ValueError(f"target {target} is not a junction")
    d = planar_distance(F.lit(float(t["x_m"])), F.lit(float(t["y_m"])), F.col("x_m"), F.col("y_m"))
    return junctions.select("junction_id", F.floor(d).cast("bigint").alias("h"))


def approx_distinct_vertices(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct vertex ids."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("n_estimate"))


QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)


def approx_degree_quantiles(edges: DataFrame, qs=QUANTILES, accuracy: int = 100000) -> DataFrame:
    """Approximate out-degree quantiles over all vertices; the 1.0 quantile is the exact maximum.

    ``percentile_approx`` keeps a mergeable Greenwald-Khanna sketch per task,
    so the degrees are never sorted; its rank error is at most ``1/accuracy``.
    """
    deg = vertex_degrees(edges)
    inner = [q for q in qs if q < 1.0]
    agg = deg.agg(
        F.percentile_approx("degree", inner, accuracy).alias("p"),
        F.max("degree").alias("mx"),
    )
    arr = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                       F.concat(F.col("p"), F.array(F.col("mx"))).alias("degree"))
    return agg.select(F.explode(arr).alias("x")).select(
        F.col("x.q").alias("q"), F.col("x.degree").cast("bigint").alias("degree")
    )
