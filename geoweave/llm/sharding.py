"""Dealing documents into shards of near-equal bytes by best-fit-decreasing bin packing.

Equal texts form an indivisible group. Groups sorted by size enter the shard with
the least room that still holds them, found by bisection in a sorted list of
the open shards. For a fixed number of shards, the smallest capacity that
suffices is searched by halving, and a group above the even share gets a shard
of its own.

Only groups above a thousandth of an even share are packed one by one, and there
can be no more than a thousand of those per shard. Smaller groups are first
bundled by hash into a thousand bundles per shard. So the packing handles a
bounded number of items whatever the corpus holds, and rows look up their shard
in a small broadcast table without being shuffled.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.session import ensure_checkpoint_dir

SHARDS = 24
ROW_BYTES = 8
ITEMS_PER_SHARD = 1000
SLOT_ROWS = 50_000


def best_fit_decreasing(sizes: Sequence[int], capacity: int, first_bin: int = 0) -> list[int]:
    """Bin of each item when items, largest first, enter the tightest bin with room; opens bins as needed."""
    room: list[tuple[int, int]] = []  # (capacity left, bin), sorted
    out, opened = [0] * len(sizes), first_bin
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = max(capacity, sizes[i]), opened
            opened += 1
        out[i] = b
        insort(room, (left - sizes[i], b))
    return out


def balance(sizes: Sequence[int], bins: int) -> list[int]:
    """Deal items into at most ``bins`` bins, the fullest as small as best-fit-decreasing can make it."""
    out = [0] * len(sizes)
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    rest, used = sum(sizes), 0
    while order and used < bins - 1 and sizes[order[0]] * (bins - used) > rest:  # above the even share of what is left
        out[order[0]] = used
        rest -= sizes[order.pop(0)]
        used += 1
    items = [sizes[i] for i in order]
    low, high = -(-rest // (bins - used)), rest
    best = best_fit_decreasing(items, high, used)
    while low < high:
        capacity = (low + high) // 2
        dealt = best_fit_decreasing(items, capacity, used)
        if max(dealt, default=0) < bins:
            best, high = dealt, capacity
        else:
            low = capacity + 1
    for i, b in zip(order, best):
        out[i] = b
    return out


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place of each document: ``doc_id, size, text_crc32, shard, slot``.

    ``docs``: ``doc_id, text``. A document's size is the bytes of its text plus
    8 for its id. Equal texts lie in one shard; null counts as the empty text.
    Slots number a shard's rows from 0 without a gap. Repeated rows take a slot
    each, other columns are ignored, and no documents give no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(ROW_BYTES)).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("group"),
    ).checkpoint()
    n, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    bundle = F.pmod(F.xxhash64("group"), F.lit(shards * ITEMS_PER_SHARD)).cast("bigint")
    groups = rows.groupBy("group").agg(F.sum("size").alias("size")).withColumn("bundle", bundle)
    large = F.col("size") * F.lit(shards * ITEMS_PER_SHARD) > F.lit(total)
    items = (
        groups.groupBy(F.when(large, F.col("group")).alias("group"), F.when(~large, F.col("bundle")).alias("bundle"))
        .agg(F.sum("size").alias("size"))
        .orderBy("group", "bundle")
        .collect()  # at most two per thousandth of a shard
    )
    to = balance([r["size"] for r in items], shards)
    alone = [(bytes(r["group"]), b) for r, b in zip(items, to) if r["group"] is not None]
    bundled = [(r["bundle"], b) for r, b in zip(items, to) if r["group"] is None]
    placed = (
        rows.withColumn("bundle", bundle)
        .join(F.broadcast(spark.createDataFrame(alone, "group binary, alone int")), "group", "left")
        .join(F.broadcast(spark.createDataFrame(bundled, "bundle bigint, bundled int")), "bundle", "left")
        .withColumn("shard", F.coalesce("alone", "bundled"))
        .withColumn("run", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(-(-n // SLOT_ROWS) * 8 + 1)))
    )
    runs = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    in_run = Window.partitionBy("shard", "run").orderBy("doc_id")
    slot = F.col("before") + F.row_number().over(in_run) - 1
    return placed.join(runs, ["shard", "run"]).select("doc_id", "size", "text_crc32", "shard", slot.alias("slot"))
