"""Documents that share most of their word n-grams, by an exact Jaccard join.

Every document becomes the set of its n-grams' 64-bit hashes, ordered from rare
to frequent. Two sets that are similar enough must share one of their first few
n-grams, so documents meet at these alone. Of those that meet, the sets' sizes
and the places of the shared n-gram rule out most pairs, and a sketch more: one
parity bit for each of 256 parts of the n-grams, where every differing bit stands
for an n-gram that only one set has. What remains is compared in full.

Groups need fewer comparisons than pairs:

* Equal sets are one class from the start, so copies cost no more than one text.
* Classes without a partner that may be similar are left out before any text is
  read again. Only n-grams of very many classes keep all of theirs.
* Each class joins the block of its most crowded n-gram. Blocks are bounded, and
  inside one, classes that are already connected are not compared.
* Then only classes that meet outside their blocks and are still apart are
  compared: first the closest two of any two groups, then all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.ngrams import buffers, document_pointer, find_words, pointed_at, pointer_membership, window_hashes
from geoweave.llm.text import document_key
from geoweave.operators.components import component_labels
from geoweave.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
PERCENT = 90

# Classes and n-grams that one block holds at most (one class may be larger).
BLOCK_CLASSES = 512
BLOCK_SHINGLES = 1 << 21
# Classes at one n-gram up to which each is checked for a partner there.
SMALL_CROWD = 64

# Frequencies are counted for this many parts of all n-grams, so the table has a
# fixed 2 MB. It only decides the order, which may be any for a right result.
_LOG_COUNTERS = 18
_SKETCH = ("s0", "s1", "s2", "s3")

# A-Z in lower case, and all white space as spaces.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
_EMPTY = np.empty(0, np.uint64)


def _sets(texts: pd.Series, n: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; one for a shorter text, none without words."""
    at, whole, parts = 0, _EMPTY, []

    def closed() -> np.ndarray:
        return np.unique(np.concatenate(parts)) if parts else whole

    for buffer in buffers(texts, _FOLD, n):
        words = find_words(buffer.data)
        h = window_hashes(words, n)[0]
        first = np.append(np.searchsorted(words.start, buffer.offset), len(words.start))
        for text, a, b in zip(buffer.text.tolist(), first.tolist(), first[1:].tolist()):
            while at < text:
                yield closed()
                at, whole, parts = at + 1, _EMPTY, []
            if b - a >= n:
                parts.append(h[a : b - n + 1])
            elif b > a:
                short = words._replace(hash=words.hash[a:b], check=words.check[a:b])
                whole = window_hashes(short, b - a)[0]
    while at < len(texts):
        yield closed()
        at, whole, parts = at + 1, _EMPTY, []


def _frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How many n-grams of all documents' sets fall into each part of the hash range."""
    shift = np.uint64(64 - _LOG_COUNTERS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << _LOG_COUNTERS, np.int64)
        for batch in batches:
            for s in _sets(batch["text"], n):
                np.add.at(total, s >> shift, 1)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    found = docs.select("text").mapInPandas(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(1 << _LOG_COUNTERS, np.int64)
    total[found["slot"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return total


def _described(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Each document with its set's size, digest ``d1, d2``, sketch, and ``prefix``: the n-grams at which it meets others."""
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, n))

    @F.pandas_udf("n_shingles bigint, d1 bigint, d2 bigint, s0 bigint, s1 bigint, s2 bigint, s3 bigint, prefix array<bigint>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        from xxhash import xxh3_128_digest

        sizes, sketches, digests, prefixes = [], [], [], []
        shift = np.uint64(64 - _LOG_COUNTERS)
        for s in _sets(texts, n):
            length = len(s) - -(-percent * len(s) // 100) + 1 if len(s) else 0
            rare_first = s[np.argsort(frequencies.value[s >> shift], kind="stable")[:length]]
            parity = np.bincount((s & np.uint64(255)).astype(np.int64), minlength=256) & 1
            sizes.append(len(s))
            sketches.append(np.packbits(parity.astype(np.uint8)).view(np.int64))
            digests.append(np.frombuffer(xxh3_128_digest(s.tobytes()), np.int64))
            prefixes.append(rare_first.view(np.int64))
        numbers = np.hstack([np.reshape(digests, (-1, 2)), np.reshape(sketches, (-1, 4))]).astype(np.int64)
        out = pd.DataFrame(numbers, columns=["d1", "d2", *_SKETCH])
        out.insert(0, "n_shingles", np.array(sizes, np.int64))
        out["prefix"] = prefixes
        return out

    key = document_key(docs)
    own = docs.select("doc_id", *[c.alias(k) for k, c in key.items()], document_pointer(docs).alias("pointer"), "text")
    return own.withColumn("d", describe("text")).select("doc_id", *key, "pointer", "d.*")


def _needed(n: Column, m: Column, percent: int) -> Column:
    """Least number of shared n-grams that makes sets of sizes ``n`` and ``m`` similar enough."""
    return -F.floor(-percent * (n + m) / (100 + percent))


def _block_links(percent: int):
    """Function that gives each class of one block a ``root``, one for all that a chain of similar sets connects."""

    def link(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("id")
        ids, sets = block["id"].to_numpy(), [np.asarray(s) for s in block["shingles"]]
        n, root = np.array([len(s) for s in sets]), np.arange(len(block))
        sketch = block[list(_SKETCH)].to_numpy(np.int64).view(np.uint64)
        for i in range(len(block) - 1):
            differ = np.bitwise_count(sketch[i + 1 :] ^ sketch[i]).sum(axis=1, dtype=np.int64)
            both = n[i + 1 :] + n[i]
            needed = -(-percent * both // (100 + percent))
            for j in (i + 1 + np.flatnonzero((differ <= both - 2 * needed) & (needed <= np.minimum(n[i + 1 :], n[i])))).tolist():
                if root[j] != root[i] and len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= needed[j - i - 1]:
                    root[root == root[j]] = root[i]
        return pd.DataFrame({"id": ids, "root": ids[root]})

    return link


def _labelled(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes with their ``component`` under the links."""
    labels = component_labels(links, job="similar_texts")
    return classes.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _pairing(percent: int) -> tuple[Column, Column, Column, Column]:
    """For classes ``a`` and ``b``: shared n-grams needed, how many of them both prefixes hold, differing sketch bits, and whether the two may be similar.

    Of the n-grams that two similar sets share, the rarest lie in both prefixes: all but
    those that the rest of the larger set has room for.
    """
    n, m = F.col("a.n_shingles"), F.col("b.n_shingles")
    needed = _needed(n, m, percent)
    met = needed + 1 - F.ceil(percent * F.greatest(n, m) / 100)
    differ = reduce(Column.__add__, [F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in _SKETCH])
    return needed, met, differ, (F.least(n, m) >= needed) & (differ <= n + m - 2 * needed)


def _with_partners(met: DataFrame, percent: int) -> DataFrame:
    """Rows of classes that may be similar to another one they meet.

    A class similar to one that it must meet at ``k`` n-grams has ``k`` n-grams where some
    class asks for at most ``k``. Counting these per class, not per pair, keeps one row for
    each n-gram of a class however many others it meets there.
    """
    small = met.where(F.col("size") <= SMALL_CROWD)
    _, asked, _, may = _pairing(percent)
    others = small.alias("a").join(small.alias("b"), "gram").where(may & (F.col("a.id") != F.col("b.id")))
    least = others.groupBy("gram", "a.id").agg(F.min(asked).alias("asked"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy("asked"))
    paired = least.withColumn("rank", rank).where(F.col("asked") <= F.col("rank")).select("id")
    return met.join(paired.unionByName(met.where(F.col("size") > SMALL_CROWD).select("id")).distinct(), "id")


def _apart(meets: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes that share a prefix n-gram, may be similar, and lie in different components and blocks.

    The largest component at an n-gram never meets itself there, so one large
    group costs each of the few others one comparison per member.
    """
    sizes = meets.groupBy("gram", "component").agg(F.count(F.lit(1)).alias("size"))
    most = sizes.groupBy("gram").agg(
        F.max(F.struct("size", "component"))["component"].alias("bulk"), F.count(F.lit(1)).alias("components")
    )
    open_ = meets.join(most.where(F.col("components") > 1).drop("components"), "gram")
    a, b = open_.where(F.col("component") != F.col("bulk")).alias("a"), open_.alias("b")
    either = (F.col("b.component") == F.col("b.bulk")) | (F.col("a.id") < F.col("b.id"))
    needed, _, differ, close = _pairing(percent)
    after = F.least(F.col("a.n_shingles") - F.col("a.place"), F.col("b.n_shingles") - F.col("b.place"))  # n-grams from the shared one on
    elsewhere = (F.col("a.component") != F.col("b.component")) & (F.col("a.block") != F.col("b.block"))
    order = lambda f, c: f(F.col(f"a.{c}"), F.col(f"b.{c}"))
    return (
        a.join(b, F.col("a.gram") == F.col("b.gram")).where(either & elsewhere & close & (after >= needed))
        .select(
            order(F.least, "id").alias("src"), order(F.greatest, "id").alias("dst"), needed.alias("needed"),
            order(F.least, "component").alias("low"), order(F.greatest, "component").alias("high"),
            (differ / needed).alias("distance"),
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose sets share as many n-grams as needed. Few sets are in a pair, so the others are left out before the shuffle."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("pointer"))
    sets = pointed_at(sets.select(F.col("id").alias("pointer"), "shingles"), ends).withColumnRenamed("pointer", "id")
    of = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"{name}_set"))
    both = pairs.select("src", "dst", "needed").join(of("src"), "src").join(of("dst"), "dst")
    return both.where(F.size(F.array_intersect("src_set", "dst_set")) >= F.col("needed")).select("src", "dst")


def _sets_of(docs: DataFrame, pointers: DataFrame, n: int) -> DataFrame:
    """``pointer, shingles`` of the documents that ``pointers`` name, and of few others.

    One pass picks the documents and reads them, so a task needs one Python worker.
    Each pointer is looked up by two hashes, which lets hardly any other document pass.
    """
    twice = pointers.select(F.explode(F.array("pointer", F.xxhash64("pointer"))).alias("pointer"))
    shared = docs.sparkSession.sparkContext.broadcast(pointer_membership(twice))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first, second = (shared.value.test(batch[h].to_numpy(np.int64).view(np.uint64)) for h in ("h", "h2"))
            wanted = batch[first & second]
            sets = pd.Series([s.view(np.int64) for s in _sets(wanted["text"], n)], dtype=object)
            yield pd.DataFrame({"pointer": wanted["pointer"].to_numpy(), "shingles": sets})

    texts = docs.select(document_pointer(docs).alias("pointer"), "text").withColumn("h", F.xxhash64("pointer")).withColumn("h2", F.xxhash64("h"))
    return texts.mapInPandas(read, "pointer bigint, shingles array<bigint>")


def _class_links(described: DataFrame, docs: DataFrame, n: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Classes of equal sets, and links that connect the similar ones among them."""
    digest = ["d1", "d2"]
    each = described.where(F.col("n_shingles") > 0).groupBy(*digest).agg(
        F.min("pointer").alias("pointer"), *[F.first(c).alias(c) for c in ("n_shingles", *_SKETCH, "prefix")]
    )
    classes = each.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    # Most n-grams come once, so sizes and sketches join only those that come again.
    postings = classes.select("id", F.posexplode("prefix").alias("place", "gram"))
    crowds = postings.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    met = postings.join(crowds, "gram").join(classes.select("id", "n_shingles", *_SKETCH), "id").checkpoint()
    met = _with_partners(met, percent).checkpoint()

    homes = met.groupBy("id").agg(F.max(F.struct("size", "gram"))["gram"].alias("home"))
    homes = homes.join(classes.select("id", "pointer", F.col("n_shingles").alias("n"), *_SKETCH), "id")
    crowds = homes.groupBy("home").agg(F.count(F.lit(1)).alias("size"), F.sum("n").alias("total"))
    parts = F.greatest(F.ceil(F.col("size") / BLOCK_CLASSES), F.ceil(F.col("total") / BLOCK_SHINGLES))
    block = F.xxhash64("home", F.pmod(F.xxhash64("id"), parts)).alias("block")
    homes = homes.join(crowds, "home").select("id", block, "pointer", "n", *_SKETCH).checkpoint()

    sets = _sets_of(docs, homes, n)
    # Repeated ids may point to several texts; the class's own has its size. Repeats go
    # before the join and by its keys, so the sets are shuffled once for both.
    sets = sets.withColumn("n", F.size("shingles").cast("bigint")).dropDuplicates(["pointer", "n"])
    sets = homes.join(sets, ["pointer", "n"]).select("id", "block", *_SKETCH, "shingles").checkpoint()

    roots = sets.select("id", "block", *_SKETCH, "shingles").groupBy("block").applyInPandas(_block_links(percent), "id bigint, root bigint")
    roots = roots.checkpoint()
    links = roots.where(F.col("id") != F.col("root")).select(F.col("id").alias("src"), F.col("root").alias("dst"))
    members = met.join(homes.select("id", "block"), "id").join(roots.withColumnRenamed("root", "component"), "id")
    pairs = _apart(members, percent).checkpoint()
    if pairs.limit(1).count() == 0:
        return classes, links
    nearest = pairs.groupBy("low", "high").agg(F.min(F.struct("distance", "src", "dst", "needed")).alias("p")).select("p.*")
    links = links.unionByName(_verified(nearest, sets)).checkpoint()
    labels = _labelled(classes.select("id"), links).checkpoint()
    label = lambda name: labels.toDF(name, f"{name}_component")
    still = pairs.join(nearest, ["src", "dst"], "left_anti").join(label("src"), "src").join(label("dst"), "dst")
    still = still.where(F.col("src_component") != F.col("dst_component")).checkpoint()
    # The links are read several times from here on; without the checkpoint, each time would compare the sets again.
    return classes, links.unionByName(_verified(still, sets)).checkpoint()


def similar_text_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group of each document: ``doc_id, n_shingles, component_id``, the smallest id linked to it by a chain.

    ``docs``: ``doc_id, text``. Two documents are linked when the n-grams that
    both have are at least ``percent`` of those that either has. Words are cut at
    ASCII white space with A-Z in lower case. A shorter text is one n-gram; texts
    without words (null among them) have none and are linked with nothing.
    Repeated rows return as often as they come, other columns are ignored, and no
    documents give no rows. Documents with null ids are grouped like others; a
    group of such documents alone has a null ``component_id``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = _described(docs, shingle_words, percent).checkpoint()
    classes, links = _class_links(described, docs, shingle_words, percent)
    labels = _labelled(classes.select("id", "d1", "d2"), links).select("d1", "d2", "component")
    key = F.struct((F.col("by text") != 0).alias("last"), "doc key", "by text")
    firsts = described.where(F.col("n_shingles") > 0).groupBy("d1", "d2").agg(F.min(key).alias("first")).join(labels, ["d1", "d2"])
    least = firsts.groupBy("component").agg(F.min("first").alias("least"))
    groups = firsts.join(least, "component").select("d1", "d2", "least")
    own = F.when(F.col("least.by text") == 0, F.col("least.doc key")).cast(docs.schema["doc_id"].dataType)
    linked = described.where(F.col("n_shingles") > 0).join(groups, ["d1", "d2"]).select("doc_id", "n_shingles", own.alias("component_id"))
    alone = described.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return linked.unionByName(alone)
