"""Removing lines that many documents share, with two Bloom filters.

The first pass hashes the long lines of every document. Each task keeps what it
has seen once and what it has seen again as bit positions of two Bloom filters,
and the filters of all tasks are merged page by page: a bit set by two tasks'
once-filters counts as seen again. Only lines that the merged seen-again filter
knows can be repeats; the rest never leave their task.

The second pass sends one digest per suspected line and document to an exact
count, which confirms the repeats and picks the document that keeps each. A
document then gets the numbers of the lines it loses.

The filters have a fixed size, so the broadcast is bounded whatever the input.
In a very large corpus they fill up, and more lines take the exact way; the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.text import document_key
from geoweave.session import ensure_checkpoint_dir

MIN_CHARS = 20
MIN_DOCS = 3

FILTER_BITS = 1 << 28  # 32 MB broadcast
PAGE_BITS = 1 << 20
HASHES = 2


def line_keys(text: str | None, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Number and key of each line long enough: stripped of ASCII white space, A-Z in lower case."""
    for i, line in enumerate((text or "").encode("utf-8", "surrogatepass").lower().split(b"\n")):
        key = line.strip()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "surrogatepass")) >= min_chars):
            yield i, key


def _positions(hashes: np.ndarray) -> np.ndarray:
    """Bit positions of 64-bit hashes in a filter, one row for each hash function."""
    half = np.uint64(32)
    return np.stack([hashes % np.uint64(FILTER_BITS), (hashes >> half) % np.uint64(FILTER_BITS)][:HASHES]).astype(np.int64)


def _hashes(texts: pd.Series, min_chars: int) -> np.ndarray:
    """Hashes of the distinct line keys of each text, texts one after another."""
    from xxhash import xxh3_64_intdigest

    return np.fromiter((h for t in texts for h in {xxh3_64_intdigest(k) for _, k in line_keys(t, min_chars)}), np.uint64)


def repeat_filter(docs: DataFrame, min_chars: int = MIN_CHARS) -> np.ndarray:
    """Bloom filter, as packed bits, of the lines that at least two documents hold."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [_hashes(b["text"], min_chars) for b in batches]
        hashes, times = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
        for again, part in ((False, hashes), (True, hashes[times > 1])):
            at = np.unique(_positions(part))
            pages, starts = np.unique(at // PAGE_BITS, return_index=True)
            bits = [(x % PAGE_BITS).astype("<u4").tobytes() for x in np.split(at, starts[1:])] if len(at) else []
            yield pd.DataFrame({"page": pages, "again": again, "bits": pd.Series(bits, dtype=object)})

    def merge(page: pd.DataFrame) -> pd.DataFrame:
        once, again = np.zeros(PAGE_BITS, bool), np.zeros(PAGE_BITS, bool)
        for is_again, bits in zip(page["again"], page["bits"]):
            at = np.frombuffer(bits, "<u4")
            if is_again:
                again[at] = True
            else:
                again[at[once[at]]] = True
                once[at] = True
        return pd.DataFrame({"page": page["page"].iloc[:1], "bits": [np.packbits(again).tobytes()]})

    parts = docs.select("text").mapInPandas(sketch, "page bigint, again boolean, bits binary")
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in parts.groupBy("page").applyInPandas(merge, "page bigint, bits binary").collect():
        out[r["page"] * PAGE_BITS // 8 : (r["page"] + 1) * PAGE_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def suspected_lines(docs: DataFrame, known: np.ndarray, min_chars: int = MIN_CHARS) -> DataFrame:
    """Digests ``key`` of the lines that the filter knows, with the document's key and their numbers ``lines`` in it."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from hashlib import sha256

        from xxhash import xxh3_64_intdigest

        bits = shared.value
        for batch in batches:
            at, numbers, keys = [], [], []
            for *doc, text in zip(batch["doc key"].tolist(), batch["by text"].tolist(), batch["text"]):
                found: dict[bytes, list[int]] = {}
                for i, key in line_keys(text, min_chars):
                    found.setdefault(key, []).append(i)
                if found:
                    h = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
                    p = _positions(h)
                    hit = ((bits[p >> 3] >> (7 - (p & 7)).astype(np.uint8)) & 1).all(0)
                    for (key, lines), ok in zip(found.items(), hit):
                        if ok:
                            at.append(doc)
                            keys.append(sha256(key).digest())
                            numbers.append(lines)
            ids, nameless = zip(*at) if at else ((), ())
            columns = {"doc key": (ids, "int64"), "by text": (nameless, "int64"), "key": (keys, object), "lines": (numbers, object)}
            yield pd.DataFrame({name: pd.Series(values, dtype=kind) for name, (values, kind) in columns.items()})

    keyed = docs.withColumns(document_key(docs)).select("doc key", "by text", "text")
    return keyed.mapInPandas(suspects, "`doc key` bigint, `by text` bigint, key binary, lines array<int>")


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, with_counts: bool = True
) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, and the counts ``n_lines`` (before) and ``n_dropped``.

    A line of at least ``min_chars`` characters that at least ``min_docs``
    documents hold, white space around it and the case of A-Z aside, stays only
    in the document with the largest ``doc_id``, as often as it is there. The
    other lines stay, joined by a newline. A null or empty text is one empty
    line. Repeated rows of one ``doc_id`` count as one document and lose the
    same lines. Documents with null ids are told apart by their texts and keep a
    line only if no document with an id holds it. All other columns pass unchanged;
    those named like the counts give way to them, unless ``with_counts`` is false.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    suspects = suspected_lines(docs, repeat_filter(docs, min_chars), min_chars).checkpoint()
    doc = ["doc key", "by text"]
    held = suspects.groupBy("key", *doc).agg(F.lit(1).alias("one"))
    last = F.max(F.struct((F.col("by text") == 0).alias("named"), *doc))
    shared = held.groupBy("key").agg(F.count(F.lit(1)).alias("n"), last.alias("keeper"))
    # On its own, so that the join below can broadcast it or split a line that very many documents hold.
    shared = shared.where(F.col("n") >= min_docs).select("key", "keeper").checkpoint()
    lost = suspects.join(shared, "key").where(F.struct(*doc) != F.struct("keeper.doc key", "keeper.by text"))
    lost = lost.groupBy(*doc).agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lost lines"))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def cut(texts: pd.Series, lost: pd.Series) -> pd.DataFrame:
        out = []
        for text, gone in zip(texts, lost):
            text = text or ""
            if gone is None or not len(gone):
                out.append((text, text.count("\n") + 1, 0))
                continue
            lines, gone = text.split("\n"), set(gone.tolist() if hasattr(gone, "tolist") else gone)
            out.append(("\n".join(x for i, x in enumerate(lines) if i not in gone), len(lines), len(gone)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    rows = docs.withColumns(document_key(docs)).join(lost, doc, "left")
    rows = rows.withColumn("cut text", cut("text", "lost lines"))
    counts = ["n_lines", "n_dropped"] if with_counts else []
    own = [F.col("`cut text`.text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c.lower() not in counts]
    return rows.select(*own, *[F.col(f"`cut text`.{c}") for c in counts])
