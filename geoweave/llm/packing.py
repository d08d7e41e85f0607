"""Packing documents into fixed-length token sequences along a space-filling curve.

Each document's hashed bag of words is projected to a few dimensions, the
point's position on a Hilbert curve becomes its key, and the documents are
range-sorted by that key, so texts with similar vocabulary follow each other.
Long texts gather in a few places of the curve, so it is cut into ranges of equal
size, not of equal numbers of documents. Every partition then lays its documents end to end, each closed by one
separator id, and cuts the stream into full sequences. What is left at the
end of a partition is cut into sequences whose lengths are powers of two,
which need no padding.

Texts are shuffled once, before they are encoded. A task holds one batch of
documents as it arrives, of which only a few are unpacked at a time, and one open
sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.curve import hilbert_keys
from geoweave.llm.encoding import encoder
from geoweave.llm.ngrams import buffers, find_words

SEQUENCE_TOKENS = 1024
SEPARATOR = b"\0\0\0\0"  # id 0
DIMENSIONS, BITS = 4, 10
# Bits below the curve's key that set documents at the same place apart.
TIE_BITS = 20
# Bytes of text that a task packs, unless cores would stay idle.
TASK_BYTES = 1 << 24
# Documents whose sizes tell where to cut the curve. They only share out the work: all are packed.
SIZED_DOCUMENTS = 1 << 16
# Documents of a batch that are unpacked at a time.
UNPACKED_DOCUMENTS = 500
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def _curve_keys(texts: pd.Series) -> np.ndarray:
    """Hilbert keys of texts' hashed bags of words; null and empty texts lie in the middle.

    Word hashes give every dimension a random sign per word, so a coordinate is
    the projection of the word counts on a random direction, divided by the
    vector's expected length and cut into equal cells.
    """
    balance, words = np.zeros((len(texts), DIMENSIONS)), np.zeros(len(texts))
    for buffer in buffers(texts, _SPACES, 1):
        found = find_words(buffer.data)
        text = np.repeat(buffer.text, np.diff(np.searchsorted(found.start, buffer.offset), append=len(found.start)))
        words += np.bincount(text, minlength=len(texts))
        for d in range(DIMENSIONS):
            sign = (found.hash >> np.uint64(d) & np.uint64(1)).astype(float) * 2 - 1
            balance[:, d] += np.bincount(text, sign, len(texts))
    at = balance / np.sqrt(np.maximum(words, 1))[:, None]
    cells = np.clip((at / 16 + 0.5) * (1 << BITS), 0, (1 << BITS) - 1)
    return np.asarray(hilbert_keys(cells.astype(np.uint64), BITS)).astype(np.int64)


def _document_hash() -> Column:
    return F.xxhash64("doc_id", F.octet_length("text"))


def _places(texts: pa.Array, ties: pa.Array) -> np.ndarray:
    """Place on the curve of every text of a batch, with ``ties`` as its last bits."""
    parts = (texts.slice(i, UNPACKED_DOCUMENTS) for i in range(0, len(texts), UNPACKED_DOCUMENTS))
    keys = np.concatenate([np.empty(0, np.int64), *(_curve_keys(part.to_pandas()) for part in parts)])
    return keys << TIE_BITS | ties.to_numpy(zero_copy_only=False)


def curve_place(cuts: np.ndarray) -> Column:
    """Where a document (``doc_id, text``) lies: its ``place`` on the curve, and the ``part`` between two ``cuts``."""

    @F.arrow_udf("place bigint, part int")
    def locate(texts: pa.Array, ties: pa.Array) -> pa.Array:
        place = _places(texts, ties)
        part = np.searchsorted(cuts, place, side="right").astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(place), pa.array(part)], names=["place", "part"])

    return locate("text", F.pmod(_document_hash(), F.lit(1 << TIE_BITS)))


def equal_cuts(docs: DataFrame) -> np.ndarray:
    """Places that cut the curve into ranges with about equally many bytes of text."""
    step = max(1, docs.count() // SIZED_DOCUMENTS)
    seen = docs.where(F.pmod(_document_hash(), F.lit(step)) == 0)
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    seen = seen.select(curve_place(np.empty(0, np.int64))["place"].alias("place"), size.alias("size")).toPandas().sort_values("place")
    total = int(seen["size"].sum()) * step
    cores = docs.sparkSession.sparkContext.defaultParallelism
    parts = max(1, -(-total // TASK_BYTES), min(cores, total >> 20))
    ends = np.cumsum(seen["size"].to_numpy(np.int64))
    at = np.searchsorted(ends, np.arange(1, parts) * (total / step / parts))
    return np.unique(seen["place"].to_numpy(np.int64)[at])


class _Packer:
    """Cuts one partition's stream of documents into sequences."""

    def __init__(self, first_sequence: int, size: int):
        self.size, self.sequence, self.used = size, first_sequence, 0
        self.open: list[tuple] = []  # pieces of the sequence not yet full
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            n = min(total - start, self.size - self.used)
            self.open.append((doc_id, start, ids[4 * start : 4 * (start + n)], total))
            start += n
            self.used += n
            if self.used == self.size:
                self._emit(self.open)
                self.open, self.used = [], 0

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, zlib.crc32(ids), total, self.sequence, offset, ids))
            offset += n
        self.sequence += 1

    def close(self) -> None:
        """Cut what is left into sequences of 512, 256, ... tokens, as its length's binary digits say."""
        rest = self.open[::-1]
        for power in (1 << b for b in range(self.used.bit_length() - 1, -1, -1)):
            if not self.used & power:
                continue
            room, pieces = power, []
            while room:
                doc_id, start, ids, total = rest.pop()
                if len(ids) > 4 * room:
                    rest.append((doc_id, start + room, ids[4 * room :], total))
                    ids = ids[: 4 * room]
                pieces.append((doc_id, start, ids, total))
                room -= len(ids) // 4
            self._emit(pieces)
        self.open, self.used = [], 0

    def take(self, with_ids: bool) -> pa.RecordBatch:
        rows, self.rows = self.rows if with_ids else [(*r[:-1], None) for r in self.rows], []
        names = [c.split()[0] for c in PIECES.split(", ")]
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names)


def pack(docs: DataFrame, tokenizer: Broadcast, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pieces of documents (``doc_id, text``) laid out in sequences without padding.

    One row per piece: where it starts in its document, its length, the CRC-32
    of its ids as little-endian unsigned 32-bit integers, the document's token
    count with the closing separator, its sequence and place there, and the ids
    (null unless ``with_ids``, for those who only plan the layout).
    Sequences hold ``sequence_tokens`` (a power of two) ids, and a few at each
    partition's end a smaller power of two. Null texts count as empty: one
    separator. Null ids stay null. Repeated rows are packed as often as they come; other columns
    are ignored; no documents give no rows.
    """
    if sequence_tokens & (sequence_tokens - 1):
        raise ValueError("sequence_tokens must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId() << 40, sequence_tokens)
        for batch in batches:
            ids = encoder(tokenizer).ids
            for i in range(0, batch.num_rows, UNPACKED_DOCUMENTS):
                for doc_id, text in zip(*(c.to_pylist() for c in batch.slice(i, UNPACKED_DOCUMENTS).columns)):
                    packer.add(doc_id, (ids(text) if text else b"") + SEPARATOR)
                yield packer.take(with_ids)
        packer.close()
        yield packer.take(with_ids)

    d = docs.select(F.col("doc_id").cast("bigint"), "text")
    cuts = equal_cuts(d)
    d = d.withColumn("at", curve_place(cuts)).select("doc_id", "text", "at.place", "at.part")
    d = d.repartitionById(len(cuts) + 1, F.col("part")).sortWithinPartitions(F.shiftright("place", TIE_BITS), "doc_id")
    return d.select("doc_id", "text").mapInArrow(run, PIECES)
