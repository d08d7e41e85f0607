"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Every document gets a 64-bit fingerprint: a bit is set when more than half of
its word shingles' hashes set it. Documents whose fingerprints differ in two
bits or fewer are linked, and linked documents form groups.

Links are found by embedding fingerprints as 16 counts, the set bits of each
4-bit segment. Fingerprints d bits apart are at most d apart in Manhattan
distance there, so two that are 2 bits apart share a grid cell when each enters
its own cell and the 32 next to it. Only cells with several fingerprints go on
to the exact step. There every fingerprint stands for itself and for the
fingerprints one bit off that lie in the cell; those that meet in one of these
are 2 bits apart at most, and each is linked to the smallest of them. So a group
of n close fingerprints makes links in proportion to n, never all its pairs,
and no link is lost.

Equal fingerprints are merged before any of this, so thousands of copies cost no
more than one.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.text import document_key
from geoweave.operators.components import component_labels
from geoweave.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2

_CHUNK = 1 << 16  # shingles hashed at a time, so a very long text needs little memory


def _fingerprint(text: str | None, n: int) -> int:
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    n = min(n, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(n))))
    total, ones = len(words) - n + 1, np.zeros(64, np.int64)
    while len(h := np.fromiter((xxh64_intdigest(s, 42) for s in islice(shingles, _CHUNK)), np.uint64)):
        ones += np.unpackbits(h.astype(">u8").view(np.uint8).reshape(-1, 64 // 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text as a signed integer; 0 for null and for texts without words.

    Words are cut at ASCII white space with A-Z in lower case. Repeated shingles
    count as often as they come; a text of fewer words is one shingle.
    """

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _segment_counts(fp: Column) -> Column:
    """Set bits of each 4-bit segment, each count in the segment's own place."""
    lowest = F.lit(0x1111111111111111)
    return sum((F.shiftrightunsigned(fp, b).bitwiseAND(lowest) for b in (1, 2, 3)), fp.bitwiseAND(lowest))


def close_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``src, dst`` that connect all distinct ``fp`` two bits apart or fewer, directly or by a chain."""
    own = fingerprints.select("fp", _segment_counts(F.col("fp")).alias("own"))
    near = [F.struct(F.col("own").alias("cell"), F.lit(-1).alias("segment"), F.lit(False).alias("up"))]
    for i in range(16):
        count = F.shiftrightunsigned("own", 4 * i).bitwiseAND(F.lit(15))
        for up, room, step in ((True, count < 4, 1 << 4 * i), (False, count > 0, -(1 << 4 * i))):
            cell = F.struct((F.col("own") + F.lit(step)).alias("cell"), F.lit(i).alias("segment"), F.lit(up).alias("up"))
            near.append(F.when(room, cell))
    cells = own.select("fp", F.explode(F.array_compact(F.array(*near))).alias("c")).select("fp", "c.*")
    in_cell = Window.partitionBy("cell")
    crowded = cells.withColumns({"low": F.min("fp").over(in_cell), "high": F.max("fp").over(in_cell)}).where("low < high")
    # One flipped bit of the segment leads from the fingerprint's own cell to this one.
    flips = []
    for b in range(4):
        bit = F.expr(f"shiftleft(1L, 4 * segment + {b})")
        is_set = F.col("fp").bitwiseAND(bit) != 0
        flips.append(F.when((F.col("segment") >= 0) & (is_set != F.col("up")), F.col("fp").bitwiseXOR(bit)))
    meets = F.array_compact(F.array(F.when(F.col("segment") < 0, F.col("fp")), *flips))
    met = crowded.select("cell", "fp", F.explode(meets).alias("meet"))
    links = met.select("fp", F.min("fp").over(Window.partitionBy("cell", "meet")).alias("least"))
    exact = F.bit_count(F.col("fp").bitwiseXOR(F.col("least"))) <= MAX_BITS
    return links.where((F.col("fp") != F.col("least")) & exact).select(F.col("fp").alias("src"), F.col("least").alias("dst")).distinct()


def _groups(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Key and fingerprint of each document, and each fingerprint's group: the ``first`` document in it."""
    if max_bits not in (0, MAX_BITS):
        raise ValueError("the grid finds fingerprints at most 2 bits apart, or equal ones")
    ensure_checkpoint_dir(docs.sparkSession)
    fps = docs.withColumns(document_key(docs)).select(
        "doc_id", "doc key", "by text", fingerprint("text", shingle_words).alias("fp")
    ).checkpoint()
    # Documents with ids come before those without.
    key = F.struct((F.col("by text") != 0).alias("last"), "doc key", "by text")
    groups = fps.groupBy("fp").agg(F.min(key).alias("first"))
    if max_bits:
        links = close_links(groups.select("fp")).checkpoint()
        roots = component_labels(links, job="near_duplicates").withColumnRenamed("id", "fp")
        grouped = groups.join(roots, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
        least = grouped.groupBy("component").agg(F.min("first").alias("least"))
        groups = grouped.join(least, "component").select("fp", F.col("least").alias("first"))
    return fps, groups


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of each document: ``doc_id, fp, component_id``, the smallest id linked to it by a chain of near copies.

    ``docs``: ``doc_id, text``. ``max_bits`` is 2, or 0 for equal fingerprints
    only. Texts without words share fingerprint 0 and are linked like any other.
    Repeated rows return as often as they come, other columns are ignored, and
    no documents give no rows. Documents with null ids are grouped like others;
    a group of such documents alone has a null ``component_id``.
    """
    fps, groups = _groups(docs, shingle_words, max_bits)
    own_id = F.when(F.col("first.by text") == 0, F.col("first.doc key")).cast(docs.schema["doc_id"].dataType)
    return fps.join(groups, "fp").select("doc_id", "fp", own_id.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group: the rows of the smallest ``doc_id``, repeated ones once.

    A group in which all ids are null keeps one document too.
    """
    keys = ["doc key", "by text"]
    first = _groups(docs, shingle_words, max_bits)[1].select("first.*").select(*keys).distinct()
    return docs.withColumns(document_key(docs)).join(first, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
