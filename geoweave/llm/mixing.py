"""Mixing sources to target weights by balanced sampling (the cube method).

A source that should give ``r`` times its words gives ``floor(r)`` copies of
every document, and the fraction left is an inclusion probability for one copy
more. The cube method (Deville and Tille, 2004) settles those probabilities to
0 or 1 by moving them along directions that change neither the expected number
of documents nor the expected number of words. Three undecided documents
always have such a direction, so a pass over a block leaves two at most.

A source is dealt into blocks of about a thousand documents by hash, so a large
source is many tasks. What the blocks leave undecided is gathered and dealt
again, until a source fits one block; there the small landing problem is
settled by giving up the document total first, then the word total. A landing
can miss the word target by a document's length, which matters in a small
source, so chosen and left-out documents of fitting lengths then change places
until no exchange brings the words closer to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.text import document_key, word_count
from geoweave.operators.numbering import with_row_index
from geoweave.session import ensure_checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
BLOCK_DOCS = 1000
SEED = 17


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words each source should give: ``source, source_rank, source_docs, source_size, target``.

    ``sizes``: ``source, size``. Sources in code-point order, null last, take the
    weights in turn, repeating, and share the total of all sizes. A source gives
    ``max_copies`` times its size at most; what is above is shared again by
    weight among the others, until no target is above its bound.
    """
    per = sizes.groupBy("source").agg(
        F.count(F.lit(1)).alias("source_docs"), F.sum("size").cast("bigint").alias("source_size")
    )
    per = with_row_index(per, "source_rank", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_rank") % len(weights) + 1).cast("int"))
    bound = F.col("source_size") * F.lit(max_copies)
    level = 0.0
    while True:
        full = bound <= weight * F.lit(level)
        row = per.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, bound)).alias("held"),
            F.sum(F.when(~full, weight)).alias("free"),
        ).first()
        if not row["free"]:
            break
        share = (row["total"] - (row["held"] or 0)) / row["free"]
        if share <= level:
            break
        level = share
    return per.withColumn("target", F.least(bound.cast("double"), weight * F.lit(level)))


def _settle(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their size-weighted sum.

    Leaves two undecided at most; with ``land`` none.
    """
    chance = chance.tolist()
    sizes = size.tolist()
    draws = iter(rng.random(2 * len(chance) + 8).tolist())
    pool: list[int] = []

    def move(direction: list[float]) -> None:
        up = down = float("inf")
        for k, u in zip(pool, direction):
            if u > 0:
                up, down = min(up, (1 - chance[k]) / u), min(down, chance[k] / u)
            elif u < 0:
                up, down = min(up, chance[k] / -u), min(down, (1 - chance[k]) / -u)
        step = up if next(draws) * (up + down) < down else -down
        for k, u in zip(pool, direction):
            p = chance[k] + step * u
            chance[k] = 0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p
        pool[:] = [k for k in pool if 0 < chance[k] < 1]

    for k in range(len(chance)):
        if not 0 < chance[k] < 1:
            continue
        pool.append(k)
        if len(pool) == 2 and sizes[pool[0]] == sizes[pool[1]]:
            move([1.0, -1.0])
        elif len(pool) == 3:
            a, b, c = (sizes[i] for i in pool)
            move([float(c - b), float(a - c), float(b - a)])
    if land and len(pool) == 2:
        a, b = (sizes[i] for i in pool)
        move([float(b), float(-a)] if a or b else [1.0, -1.0])
    while land and pool:
        k = pool.pop()
        chance[k] = 1.0 if next(draws) < chance[k] else 0.0
    return np.array(chance)


def _exchange(before: np.ndarray, chosen: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Swap a chosen and a left-out document while that brings the words closer to their expectation."""
    chosen = chosen.copy()
    free = np.flatnonzero((before > 0) & (before < 1))
    over = float(np.dot(chosen - before, size))
    for _ in range(len(free)):
        taken = free[chosen[free] == 1]
        out = free[chosen[free] == 0]
        if not len(taken) or not len(out):
            break
        out = out[np.argsort(size[out], kind="stable")]
        at = np.searchsorted(size[out], size[taken] - over)
        best = None
        for k in (np.maximum(at - 1, 0), np.minimum(at, len(out) - 1)):
            left = np.abs(over - size[taken] + size[out[k]])
            i = int(np.argmin(left))
            if best is None or left[i] < best[0]:
                best = (left[i], taken[i], out[k[i]])
        if best[0] >= abs(over) - 0.5:
            break
        over += float(size[best[2]] - size[best[1]])
        chosen[best[1]], chosen[best[2]] = 0.0, 1.0
    return chosen


def _plan(docs: DataFrame, weights: Sequence[float], max_copies: int, seed: int) -> DataFrame:
    """The mix plan with the documents' keys in place of their ids."""
    ensure_checkpoint_dir(docs.sparkSession)
    sizes = docs.withColumns(document_key(docs)).select("doc key", "by text", "source", word_count("text").alias("size"))
    sizes = sizes.withColumnsRenamed({"doc key": "doc_id", "by text": "nameless"}).checkpoint()
    targets = source_targets(sizes, weights, max_copies)
    t = targets.withColumnRenamed("source", "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    whole = F.floor(rate + 1e-9)
    todo = sizes.join(t, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "nameless", "source", "size", "source_rank", "source_docs", "source_size", "target",
        whole.cast("int").alias("base"),
        F.greatest(rate - whole, F.lit(0.0)).alias("chance"),
    )
    fields = todo.schema.simpleString()[7:-1].replace(":", " ")

    def settle(docs: pd.DataFrame) -> pd.DataFrame:
        docs = docs.sort_values(["size", "order", "doc_id"], ascending=[False, True, True], kind="stable")
        first = docs.iloc[0]
        rng = np.random.default_rng([seed, int(first["source_rank"]), int(first["block"]), int(first["level"])])
        chance, size, last = docs["chance"].to_numpy(), docs["size"].to_numpy(), first["blocks"] == 1
        settled = _settle(chance, size, rng, last)
        docs["chance"] = _exchange(chance, settled, size) if last else settled
        return docs.drop(columns=["order", "block", "blocks", "level"])

    done, level = None, 0
    while True:
        blocks = F.ceil(F.col("source_docs") / F.lit(BLOCK_DOCS)).cast("bigint")
        order = F.xxhash64(F.lit(seed + level), "doc_id", "size")
        dealt = todo.withColumns(
            {"order": order, "blocks": blocks, "block": F.pmod(order, blocks), "level": F.lit(level)}
        )
        settled = dealt.groupBy("source_rank", "block").applyInPandas(settle, fields).checkpoint()
        open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
        part = settled.where(~open_)
        done = part if done is None else done.unionByName(part)
        rest = settled.where(open_).drop("source_docs")
        left = rest.groupBy("source_rank").agg(F.count(F.lit(1)).alias("source_docs"))
        if left.limit(1).count() == 0:
            break
        todo = rest.join(left, "source_rank").select(*todo.columns)
        level += 1
    copies = (F.col("base") + F.col("chance").cast("int")).cast("int")
    return done.select("doc_id", "nameless", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """How often each document enters the mix.

    ``docs``: ``doc_id, text, source``. Returns ``doc_id, source, size,
    source_size, target, copies``: the document's words, its source's words and
    word target, and the copies taken, from 0 to ``max_copies``. Null texts have
    no words and null sources are one source. Each repeated row is decided on
    its own, and so is each document with a null id. Other columns are ignored,
    and no documents give no rows. Draws depend on ``seed`` and the rows only,
    so reruns agree.
    """
    plan = _plan(docs, weights, max_copies, seed)
    own_id = F.when(F.col("nameless") == 0, F.col("doc_id")).cast(docs.schema["doc_id"].dataType)
    return plan.withColumn("doc_id", own_id).drop("nameless")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """The mixed documents: rows of ``docs`` with all their columns, each as often as the plan takes it.

    Documents with null ids are told apart by their texts.

    A document id that comes several times is taken as often for each of its
    rows as the plan says for the id's first row, so ids should be unique.
    """
    plan = _plan(docs, weights, max_copies, seed).withColumnsRenamed({"doc_id": "doc key", "nameless": "by text"})
    plan = plan.groupBy("doc key", "by text").agg(F.min("copies").alias("mix copies"))
    out = docs.withColumns(document_key(docs)).join(plan.where(F.col("mix copies") > 0), ["doc key", "by text"])
    out = out.withColumn("mix copies", F.explode(F.sequence(F.lit(1), F.col("mix copies"))))
    return out.select(*docs.columns)
