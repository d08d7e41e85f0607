"""Nearest neighbours by inner product, along shifted space-filling curves.

Vectors are projected to a few dimensions, and each of several random
projections and shifts orders all of them along a Hilbert curve. The orders are
range-partitioned and cut into windows; a query is scored against its windows,
and the windows' best results merge into a first answer.

In many dimensions the true neighbours of a query are spread along any curve, so
the first answer serves as a bound that makes the search exact: the first
curve's order also cuts the vectors into blocks, each inside a known ball, and a
query is scored against every block whose ball could hold something better. On
clustered vectors that skips most blocks. On vectors without clusters it
compares the stated queries with all rows, block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.curve import hilbert_keys
from geoweave.operators.numbering import with_row_index
from geoweave.session import ensure_checkpoint_dir

CURVES = 3
DIMENSIONS, BITS = 5, 12
WINDOW_ROWS = 1024
BLOCK_ROWS = 2048
QUERY_ROWS = 4096
# Pairs of a query and a candidate whose vectors are copied at once to add up their score.
PAIRS = 1 << 16

HITS = "query_id bigint, vec_id bigint, score double"


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_list()).astype(np.float64)


def _few_alike(ids: np.ndarray, x: np.ndarray, k: int) -> np.ndarray:
    """Rows to compare: of equal vectors only the ``k + 1`` with the smallest ids, as no query returns more."""
    order = np.argsort(ids, kind="stable")
    alike = pd.Series([row.tobytes() for row in x[order]], dtype=object)
    return order[(alike.groupby(alike).cumcount() <= k).to_numpy()]


def _top(q_ids: np.ndarray, q: np.ndarray, x_ids: np.ndarray, x: np.ndarray, k: int, least: np.ndarray | None = None):
    """The ``k`` best rows of ``x`` for each query, itself aside, ties to the smaller id.

    ``least`` leaves out what scores below it. The product of the two matrices only
    picks candidates; the returned score adds up each pair on its own, so equal
    vectors score the same wherever they lie.
    """
    few = _few_alike(x_ids, x, k)
    x_ids, x = x_ids[few], x[few]
    scores = q @ x.T
    scores[q_ids[:, None] == x_ids[None, :]] = -np.inf
    slack = 1e-9 * (1.0 + np.abs(q).max(initial=0.0) * np.abs(x).max(initial=0.0) * q.shape[1])
    bar = np.full(len(q), -np.inf) if least is None else least - slack
    if x.shape[0] > k:
        bar = np.maximum(bar, np.partition(scores, -k, axis=1)[:, -k] - slack)
    at, row = np.nonzero((scores >= bar[:, None]) & np.isfinite(scores))
    parts = [slice(i, i + PAIRS) for i in range(0, len(at), PAIRS)]
    exact = np.concatenate([np.einsum("ij,ij->i", q[at[p]], x[row[p]]) for p in parts] or [np.empty(0)])
    order = np.lexsort((x_ids[row], -exact, at))
    at, row, exact = at[order], row[order], exact[order]
    place = np.arange(len(at)) - np.searchsorted(at, at)
    keep = place < k
    return pd.DataFrame({"query_id": q_ids[at[keep]], "vec_id": x_ids[row[keep]], "score": exact[keep]})


def nearest(vectors: DataFrame, is_query: str, k: int = 20, seed: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    ``vectors``: ``vec_id, vector``; the rows that the SQL condition ``is_query``
    holds for are searched among all others. A vector that is null, all zero, or
    holds a null or non-finite component takes no part, nor does one whose length
    is not the most common one. Ranks count from 1, ties go to the smaller id, and
    fewer than ``k`` candidates are all returned. Repeated rows of one id count
    once, with the smallest of their vectors.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    fine = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(
        "vector", lambda v: v != 0
    )
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(fine)
    width = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    dims = width["n"]
    rng = np.random.default_rng(seed)
    turns = rng.standard_normal((CURVES, dims, DIMENSIONS))
    shifts = rng.random((CURVES, DIMENSIONS))

    @F.pandas_udf("array<bigint>")
    def keys(vectors: pd.Series) -> pd.Series:
        x = _matrix(vectors)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        out = []
        for turn, shift in zip(turns, shifts):
            cells = np.clip(((x @ turn) / 8 + 0.5 + (shift - 0.5) / 8) * (1 << BITS), 0, (1 << BITS) - 1)
            out.append(hilbert_keys(cells.astype(np.uint64), BITS))
        return pd.Series(list(np.stack(out, axis=1)))

    rows = rows.where(F.size("vector") == dims).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = rows.withColumns({"keys": keys("vector"), "is_query": F.expr(is_query)}).checkpoint()

    def search_window(rows: pd.DataFrame) -> pd.DataFrame:
        q = rows[rows["is_query"]]
        if q.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _top(q["vec_id"].to_numpy(), _matrix(q["vector"]), rows["vec_id"].to_numpy(), _matrix(rows["vector"]), k)

    first, ordered = None, None
    for c in range(CURVES):
        curve = with_row_index(rows.withColumn("key", F.col("keys")[c]).drop("keys"), "at", F.col("key"), F.col("vec_id"))
        ordered = curve if ordered is None else ordered
        found = curve.groupBy(F.floor(F.col("at") / WINDOW_ROWS)).applyInPandas(search_window, HITS)
        first = found if first is None else first.unionByName(found)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = first.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    bound = first.select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))

    blocks = ordered.withColumn("block", F.floor(F.col("at") / BLOCK_ROWS)).drop("at", "key")
    queries = with_row_index(ordered.where("is_query").select("vec_id", "vector", "key"), "at", F.col("key"), F.col("vec_id"))
    queries = queries.join(bound, "vec_id", "left").select(
        F.col("vec_id").alias("query_id"), "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"),
        F.floor(F.col("at") / QUERY_ROWS).alias("query_block"),
    ).checkpoint()

    def ball(rows: pd.DataFrame) -> pd.DataFrame:
        x = _matrix(rows["vector"])
        centre = x.mean(0)
        radius = float(np.linalg.norm(x - centre, axis=1).max()) * (1 + 1e-9)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "centre": [centre], "radius": [radius]})

    balls = blocks.groupBy("block").applyInPandas(ball, "block bigint, centre array<double>, radius double")
    n_blocks = -(-ordered.count() // BLOCK_ROWS)
    sent = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("bigint"))))
    dot = F.aggregate(F.zip_with("vector", "centre", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    sent = sent.join(balls, "block").where(dot + norm * F.col("radius") + 1e-9 >= F.col("least")).drop("centre", "radius")
    meets = sent.select("block", "query_block").distinct()
    met = blocks.join(meets, "block")
    met = met.toDF(*met.columns)  # columns of its own, as the queries share their source

    def search_block(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if q.empty or x.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _top(
            q["query_id"].to_numpy(), _matrix(q["vector"]), x["vec_id"].to_numpy(), _matrix(x["vector"]), k, q["least"].to_numpy()
        )

    hits = (
        sent.groupBy("block", "query_block")
        .cogroup(met.groupBy("block", "query_block"))
        .applyInPandas(search_block, HITS)
    )
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int"), "vec_id", "score")
