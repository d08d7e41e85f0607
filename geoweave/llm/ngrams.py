"""64-bit fingerprints of all n-grams of texts, by prefix polynomials.

The prefix sums of ``value * B^i`` (modulo 2^64) give the polynomial of any run as
one difference, moved back to power 0 by the inverse of ``B^i`` (Karp and Rabin,
1987). Over bytes that hashes every word of a buffer of texts at once, and over
the words' hashes every n-gram, so numpy does all the work. Long texts go through
in slices that share ``n - 1`` words, so memory does not grow with their length.

:class:`Membership` answers "may this fingerprint belong to that set?" inside
tasks, from a bitmap of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUFFER_BYTES = 1 << 18

# Bits a bitmap spends per member, and its largest size (64 MB). A larger set
# fills the bitmap more densely, so more outsiders pass; no member is ever missed.
BITS_PER_MEMBER = 16
MAX_LOG_BITS = 29
# 64-bit words of a bitmap that one row brings to the driver.
PIECE_WORDS = 1 << 13

# Polynomials modulo a power of two repeat on some words of 1,024 letters and more.
LONG_WORD = 256

_SPACE = re.compile(rb"\s")
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the input over all bits of the output, one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Polynomials:
    """Hashes of runs of values, modulo 2^32 or 2^64, with as many powers as were needed so far."""

    def __init__(self, kind: type, seed: int):
        self.kind, self.up, self.down = kind, np.ones(1, kind), np.ones(1, kind)
        self.bytes = mixed(np.arange(seed, seed + 256, dtype=np.uint64)).astype(kind)

    def runs(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``values[s:e]`` for every pair of ``start`` and ``end``."""
        m = len(values)
        if m > len(self.up):
            size = max(2 * len(self.up), m, 1 << 16)
            for name, factor in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, factor % (1 << 64), np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64).astype(self.kind))
        prefix = np.zeros(m + 1, self.kind)
        np.cumsum(values * self.up[:m], out=prefix[1:], dtype=self.kind)
        return (prefix[end] - prefix[start]) * self.down[start]


_main, _second = _Polynomials(np.uint64, 1), _Polynomials(np.uint32, 1001)


class Words(NamedTuple):
    """Words of a buffer: where they start and end, the piece they lie in, and two independent hashes."""

    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    hash: np.ndarray
    check: np.ndarray


def find_words(data: bytes) -> Words:
    """Words between spaces and line ends; a line end also closes a piece."""
    b = np.frombuffer(data, np.uint8)
    closes = b == 10
    edges = np.flatnonzero(np.diff(~(closes | (b == 32)), prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    piece = np.cumsum(closes, dtype=np.int32)[start]
    word, check = (p.runs(p.bytes[b], start, end) for p in (_main, _second))
    for i in np.flatnonzero(end - start >= LONG_WORD).tolist():
        from xxhash import xxh3_128_intdigest

        h = xxh3_128_intdigest(data[start[i] : end[i]])
        word[i], check[i] = h >> 64, h & 0xFFFFFFFF
    return Words(start, end, piece, mixed(word), check)


def window_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The two hashes of every run of ``n`` successive words (none if there are fewer)."""
    first = np.arange(max(0, len(words.hash) - n + 1))
    return mixed(_main.runs(words.hash, first, first + n)), _second.runs(words.check, first, first + n)


class Buffer(NamedTuple):
    """Texts put together, each closed by a line end: the place of each slice and the number of its text."""

    data: bytes
    offset: np.ndarray
    text: np.ndarray


def _slices(data: bytes, overlap: int) -> Iterator[bytes]:
    start = end = 0
    while end < len(data):
        space = _SPACE.search(data, end + BUFFER_BYTES)
        end = space.start() if space else len(data)
        part = data[start:end]
        yield part
        start = start + len(part.rsplit(None, overlap)[0]) if overlap and part.strip() else end


def buffers(texts: Iterable[str | None], fold: bytes, n: int) -> Iterator[Buffer]:
    """Texts in buffers of about a quarter of a megabyte, their bytes changed by the table ``fold``.

    ``fold`` turns white space into spaces and what ends a piece into line ends.
    Slices of one long text share the ``n - 1`` words that an n-gram can reach back.
    """
    parts, text, size = [], [], 0
    for i, t in enumerate(texts):
        for part in _slices(t.encode("utf-8", "surrogatepass").translate(fold), n - 1) if t else ():
            parts.append(part)
            text.append(i)
            size += len(part) + 1
            if size >= BUFFER_BYTES:
                yield _joined(parts, text)
                parts, text, size = [], [], 0
    if parts:
        yield _joined(parts, text)


def _joined(parts: list[bytes], text: list[int]) -> Buffer:
    ends = np.cumsum([len(p) + 1 for p in parts])
    return Buffer(b"\n".join(parts) + b"\n", np.concatenate([[0], ends[:-1]]), np.array(text))


class Membership:
    """A bitmap of a set of 64-bit fingerprints, small enough to broadcast."""

    def __init__(self, shift: int, words: np.ndarray):
        self.shift, self.words = np.uint64(shift), words

    def test(self, fingerprints: np.ndarray) -> np.ndarray:
        """True for every member, and for few others."""
        slot = fingerprints >> self.shift
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def membership(members: DataFrame, column: str) -> Membership:
    """Bitmap of the non-null values of a ``bigint`` column, put together by Spark in pieces of 64 KB."""
    n = max(1, members.count())
    log_bits = min(MAX_LOG_BITS, max(6, (n * BITS_PER_MEMBER - 1).bit_length()))
    size = 1 << (log_bits - 6)
    piece_words = min(PIECE_WORDS, size)

    def piece(rows: pd.DataFrame) -> pd.DataFrame:
        words = np.zeros(piece_words, np.uint64)
        words[rows["word"].to_numpy(np.int64) % piece_words] = rows["bits"].to_numpy(np.int64).view(np.uint64)
        return pd.DataFrame({"piece": rows["piece"].iloc[:1], "words": [words.tobytes()]})

    slot = F.shiftrightunsigned(F.col(column), 64 - log_bits)
    one = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    found = (
        members.where(F.col(column).isNotNull())
        .select(slot.alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("word"))
        .agg(F.bit_or(one).alias("bits"))
        .withColumn("piece", F.floor(F.col("word") / piece_words))
        .groupBy("piece")
        .applyInPandas(piece, "piece bigint, words binary")
    )
    words = np.zeros(size, np.uint64)
    for at, part in found.collect():
        words[at * piece_words : (at + 1) * piece_words] = np.frombuffer(part, np.uint64)
    return Membership(64 - log_bits, words)


def document_pointer(docs: DataFrame) -> Column:
    """A number by which a document is found again: its id, or a hash of its text if it has none."""
    own = F.col("doc_id") if docs.schema["doc_id"].dataType.typeName() != "string" else F.xxhash64("doc_id")
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(own.cast("bigint"))


def pointer_membership(pointers: DataFrame) -> Membership:
    """Bitmap of ``xxhash64(pointer)`` of all ``pointers``."""
    return membership(pointers.select(F.xxhash64("pointer").alias("h")).distinct(), "h")


def pointed_at(docs: DataFrame, pointers: DataFrame) -> DataFrame:
    """Documents with their ``pointer`` that may be among ``pointers`` (column ``pointer``): all that are, and few others.

    Only a bitmap goes to the tasks, so the texts of other documents are never shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pointer_membership(pointers))

    @F.pandas_udf("boolean")
    def wanted(hashes: pd.Series) -> pd.Series:
        return pd.Series(shared.value.test(hashes.to_numpy(np.int64).view(np.uint64)))

    return docs.where(wanted(F.xxhash64("pointer")))
