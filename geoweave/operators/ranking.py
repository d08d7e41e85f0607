"""The project's link ranking: unnormalised PageRank with lost dangling mass.

Every site that sends a link starts at rank 1.0. In each round a ranked site
sends ``rank / out_degree`` along each of its link rows (repeats and
self-links count separately), and the new ranked sites are exactly those that
receive something, at ``0.15 + 0.85 * received``. A site that receives
nothing loses its rank and stops sending, and mass sent into sinks is lost,
so ranks need not sum to anything in particular.

Each round is one join of the links with the ranks and one sum per receiving
site. Link rows are first collapsed to ``(src, dst, multiplicity)``, and the
rank of a site with very many distinct out-links is replicated over a few
salt buckets, so the links of such a site are spread over many tasks instead
of one. Ranks of every round are written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.operators.rounds import Cached, RoundStore, fingerprint
from geoweave.session import ensure_checkpoint_dir

DAMPING = 0.85
ITERATIONS = 10


def _salt_plan(links: DataFrame, hot_rows: int, buckets: int) -> DataFrame:
    """``(src, buckets)`` for sources with more than ``hot_rows`` distinct out-links."""
    deg = links.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
    return deg.where(F.col("n") > hot_rows).select("src", F.lit(buckets).alias("nb"))


def pagerank(
    links: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    hot_rows: int = 100_000,
    buckets: int = 16,
    job: str = "pagerank",
    watch: Callable[[int, DataFrame, DataFrame], None] | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` rounds, one row per ranked site: ``id, rank``.

    ``links``: ``src, dst``. ``watch`` is called after each round with its number and
    the ranks before and after it; a watched ranking always runs from the start.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    ln = links.select("src", "dst")
    out = ln.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    pairs = ln.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    hot = _salt_plan(pairs, hot_rows, buckets).checkpoint()  # at most rows / hot_rows sites, counted once
    w = pairs.join(out, "src").join(F.broadcast(hot), "src", "left").select(
        "src",
        "dst",
        (F.col("mult") / F.col("out")).alias("share"),
        F.when(F.col("nb").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("dst"), F.col("nb"))).cast("int").alias("salt"),
    )
    # Links stay where they are in every round; only ranks travel to them.
    w = w.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src", "salt")
    store = RoundStore(spark, job, fingerprint("pagerank", iterations, damping, frames=(ln,)))
    with Cached(w, partitioned=True) as w:
        w.count()  # joins know where the links lie once the cache is filled
        resumed = store.resume() if watch is None else None
        if resumed is None:
            rnd, ranks = 0, store.save(0, out.select(F.col("src").alias("id"), F.lit(1.0).alias("rank")))
        else:
            rnd, ranks = resumed
        while rnd < iterations:
            salted = ranks.join(F.broadcast(hot.withColumnRenamed("src", "id")), "id", "left").select(
                F.col("id").alias("src"),
                "rank",
                F.explode(F.sequence(F.lit(0), F.coalesce(F.col("nb"), F.lit(1)) - 1)).alias("salt"),
            )
            got = w.join(salted, ["src", "salt"]).groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("rank") * F.col("share")).alias("r")
            )
            nxt = got.select("id", (F.lit(1.0 - damping) + F.lit(damping) * F.col("r")).alias("rank"))
            rnd += 1
            before, ranks = ranks, store.save(rnd, nxt)
            if watch is not None:
                watch(rnd, before, ranks)
        store.finish()
        return ranks
