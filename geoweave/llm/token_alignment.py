"""How the tokens of two tokenizers lie over each other in the same texts.

Both tokenizers cut a text into byte ranges. Where both end a token, a group
closes. Tokens never reach over a space that follows a word, so a text is the sum
of its words' groups, and each task aligns a word once.

A very long text is dealt out in ranges, one task each. The two tokenizers cannot
always start at the same byte, so a range becomes a fragment: an open prefix of
tokens before the first common end, closed groups, and an open suffix. Joining two
fragments closes the tokens between them. That is associative, so fragments are
put together in a tree of Spark tasks.

Every text is cut once. Its overlapping pairs of tokens are stored in the shared
folder, counted over the corpus, and read again to rate the text by these counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.encoding import BYTE_BPE, byte_bpe
from geoweave.session import ensure_checkpoint_dir, output_path

PIECE_BPE = "piece_bpe_32k.model"

# Characters above which a text is cut into ranges of that length.
RANGE_CHARS = 1 << 16
# Fragments that one task joins.
FAN_IN = 16
# Words a task remembers.
KNOWN_WORDS = 300_000
# Overlapping pairs counted at once.
COUNTED_PAIRS = 1 << 20
# Pairs of tokens whose counts go to every task (16 bytes each); more are joined by a shuffle.
BROADCAST_PAIRS = 1 << 22

_WORD_END = re.compile(r"(?<=\S) ")
# Where the byte-level tokenizer always starts anew: after a letter or digit, at a space or mark.
_MAIN_CUT = re.compile(r"(?<=[^\W_])(?=[ ,.;:!?])")
_OTHER_CUT = re.compile(r"(?<=\S)(?= )")

_FRAGMENT = "doc bigint, part bigint, broken boolean, closed boolean, head_a array<int>, head_b array<int>, groups string, tail_a array<int>, tail_b array<int>"


class Tokenizers:
    """The two tokenizers, with the bytes that each of their tokens stands for."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece

        self.main = byte_bpe(json.loads(tokenizer_json))
        self.other = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.other.id_to_piece(i) for i in range(self.other.get_piece_size())]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self.other.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.lengths_b = np.array([len(b) for b in self.bytes])
        self.lengths_a = np.array([len(self.main.decode_single_token_bytes(i)) for i in range(self.main.n_vocab)])

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]], np.ndarray]:
        """Both encodings of each text with a space before it, and whether both spell it."""
        # One by one, since the tokenizer's own batches start a thread's work for every word.
        a = [self.main.encode_ordinary(" " + t) for t in texts]
        # A word may be empty, where a text ends in a space.
        space = [self.other.piece_to_id("▁")]
        b = [ids or space for ids in self.other.encode(texts, num_threads=1)] if texts else []
        spelled = [b"".join(map(self.bytes.__getitem__, ids)) == b" " + t.encode() for t, ids in zip(texts, b)]
        return a, b, np.array(spelled, bool)

    def overlaps(self, a: np.ndarray, b: np.ndarray, skew: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``a`` and ``b`` of every overlapping pair in order, and whether both tokens end together there.

        ``b`` starts ``skew`` bytes after ``a``.
        """
        end_a, end_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]) + skew
        ends = np.union1d(end_a, end_b)
        at_a, at_b = np.searchsorted(end_a, ends), np.searchsorted(end_b, ends)
        inside = (at_a < len(a)) & (at_b < len(b))
        at_a, at_b = at_a[inside], at_b[inside]
        return at_a, at_b, end_a[at_a] == end_b[at_b]

    def groups(self, a: list[int], b: list[int], skew: int = 0) -> tuple[list[str], list[tuple[int, int]]]:
        """Groups between common ends as ``a1,a2|b1``, and the number of tokens before each common end."""
        at_a, at_b, both = self.overlaps(np.array(a, int), np.array(b, int), skew)
        ends = [(i + 1, j + 1) for i, j in zip(at_a[both].tolist(), at_b[both].tolist())]
        text = lambda ids: ",".join(map(str, ids))
        return [f"{text(a[i:k])}|{text(b[j:m])}" for (i, j), (k, m) in zip([(0, 0), *ends], ends)], ends


class Fragment(NamedTuple):
    """A range of a text: tokens before the first common end, groups, and tokens after the last one.

    Without a common end all tokens are in the head, and ``closed`` is false.
    """

    closed: bool
    head_a: list[int]
    head_b: list[int]
    groups: str
    tail_a: list[int]
    tail_b: list[int]


def fragment(tokens: Tokenizers, a: list[int], b: list[int], skew: int) -> Fragment:
    """Fragment of a range in which ``b`` starts ``skew`` bytes after ``a``."""
    groups, ends = tokens.groups(a, b, skew)
    if not ends:
        return Fragment(False, a, b, "", [], [])
    (i, j), (k, m) = ends[0], ends[-1]
    return Fragment(True, a[:i], b[:j], ";".join(groups[1:]), a[k:], b[m:])


def joined(tokens: Tokenizers, x: Fragment, y: Fragment) -> Fragment:
    """Fragment of two successive ranges."""
    if not x.closed or not y.closed:
        # Nothing is known of where an open range starts, so its tokens only wait for a closed one.
        if not x.closed:
            return y._replace(head_a=x.head_a + y.head_a, head_b=x.head_b + y.head_b)
        return x._replace(tail_a=x.tail_a + y.head_a, tail_b=x.tail_b + y.head_b)
    between = tokens.groups(x.tail_a + y.head_a, x.tail_b + y.head_b)[0]
    return Fragment(True, x.head_a, x.head_b, ";".join(filter(None, [x.groups, *between, y.groups])), y.tail_a, y.tail_b)


class _Units(dict):
    """Words, or groups of long texts, met by a task: how both tokenizers cut them."""

    def __init__(self, tokens: Tokenizers):
        super().__init__()
        self.tokens = tokens
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new, self.text, self.numbers = [], [], np.empty((0, 5), np.int64)
        self.pairs, self.first = np.empty(0, np.int64), np.zeros(1, np.int64)

    def __missing__(self, unit: str) -> int:
        self[unit] = i = len(self)
        self.new.append(unit)
        return i

    def places(self, units: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, units), np.int64, len(units))

    def learn(self, grouped: bool) -> None:
        """Align what is new. ``numbers`` are: spelled alike, tokens of both kinds, groups, overlapping pairs."""
        if not self.new:
            return
        if grouped:
            sides = [u.split("|") for u in self.new]
            a, b = ([[int(i) for i in s[k].split(",")] for s in sides] for k in (0, 1))
            alike = np.ones(len(a), bool)
        else:
            a, b, alike = self.tokens.encode(self.new)
            a, b = ([ids if ok else [] for ids, ok in zip(side, alike)] for side in (a, b))
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in (a, b))
        flat_a, flat_b = (np.array([i for ids in side for i in ids], np.int64) for side in (a, b))
        at_a, at_b, both = self.tokens.overlaps(flat_a, flat_b)
        unit = np.repeat(np.arange(len(a)), n_a)[at_a]
        per_unit = lambda mask: np.bincount(unit[mask], minlength=len(a))
        n_groups, n_links = per_unit(both), per_unit(slice(None))
        self.text += self.new if grouped else self._texts(a, b, at_a[both], at_b[both], n_groups)
        self.numbers = np.concatenate([self.numbers, np.stack([alike, n_a, n_b, n_groups, n_links], axis=1).astype(np.int64)])
        self.pairs = np.concatenate([self.pairs, flat_a[at_a] << 32 | flat_b[at_b]])
        self.first = np.concatenate([[0], np.cumsum(self.numbers[:, 4])])
        self.new = []

    @staticmethod
    def _texts(a, b, end_a, end_b, n_groups) -> list[str]:
        all_a, all_b = ([str(i) for ids in side for i in ids] for side in (a, b))
        out, i, j, ends = [], 0, 0, zip((end_a + 1).tolist(), (end_b + 1).tolist())
        for n in n_groups.tolist():
            groups = []
            for _ in range(n):
                k, m = next(ends)
                groups.append(f"{','.join(all_a[i:k])}|{','.join(all_b[j:m])}")
                i, j = k, m
            out.append(";".join(groups))
        return out


class _Texts(NamedTuple):
    """Texts of a batch as places of their units; texts that do not count have none."""

    units: _Units
    places: list[np.ndarray]


_workers: dict[int, tuple[_Units, _Units]] = {}


def _batches(batch: pd.DataFrame, shared) -> Iterator[tuple[slice, _Texts]]:
    """Rows of a batch in short runs of one kind (whole texts, or groups of long ones)."""
    key = shared.value[2]
    if key not in _workers:
        tokens = Tokenizers(*shared.value[:2])
        _workers.clear()
        _workers[key] = (_Units(tokens), _Units(tokens))
    start, grouped = 0, batch["grouped"].tolist()
    while start < len(batch):
        end = start + 1
        while end < len(batch) and end - start < 500 and grouped[end] == grouped[start]:
            end += 1
        units = _workers[key][grouped[start]]
        if len(units) > KNOWN_WORDS:
            units.reset()
        split = (lambda t: t.split(";")) if grouped[start] else _WORD_END.split
        places = [units.places(split(t) if t else []) for t in batch["text"].iloc[start:end]]
        units.learn(grouped[start])
        places = [p if units.numbers[p, 0].all() else p[:0] for p in places]
        yield slice(start, end), _Texts(units, places)
        start = end


def _shared(spark: SparkSession, folder: str | None):
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as f, open(os.path.join(folder, PIECE_BPE), "rb") as g:
        a, b = f.read(), g.read()
    return spark.sparkContext.broadcast((a, b, hashlib.sha256(a.encode() + b).hexdigest()))


def _ranges(text: str, size: int) -> Iterator[tuple[str, str, int]]:
    """Successive ranges for both tokenizers, each without its leading space, and how many bytes later the second starts."""
    def cuts(pattern):
        at = [0]
        for lo in range(size, len(text), size):
            found = pattern.search(text, max(lo, at[-1] + 1))
            if not found:
                break
            if found.start() < len(text):
                at.append(found.start())
        return at

    main, other = cuts(_MAIN_CUT), cuts(_OTHER_CUT)
    count = min(len(main), len(other))
    main, other = main[:count] + [len(text)], other[:count] + [len(text)]
    for i in range(count):
        lo, hi = sorted((main[i], other[i]))
        skew = len(text[lo:hi].encode()) * (1 if other[i] >= main[i] else -1)
        yield text[main[i] : main[i + 1]], text[other[i] : other[i + 1]], skew


def _long_texts(long: DataFrame, shared, range_chars: int) -> DataFrame:
    """Groups of long texts, ``doc, text``: ranges aligned in parallel and joined in a tree; null for those not spelled alike."""
    columns = [c.split()[0] for c in _FRAGMENT.split(", ")]

    @F.udf("array<struct<a: string, b: string, skew: bigint>>")
    def ranges(text: str):
        return list(_ranges(text, range_chars))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = Tokenizers(*shared.value[:2])
        for batch in batches:
            rows = []
            for doc, part, a, b, skew in batch.itertuples(index=False):
                # The space that every text gets stands before the first range only.
                ids_a = tokens.main.encode_ordinary(a if part else " " + a)
                ids_b = tokens.other.encode(b[1:] if part else b) or [tokens.other.piece_to_id("▁")]
                alike = b"".join(map(tokens.bytes.__getitem__, ids_b)) == (b if part else " " + b).encode()
                f = fragment(tokens, ids_a, ids_b, skew) if alike else Fragment(False, [], [], "", [], [])
                if alike and not part:  # a text starts with a common end
                    first = tokens.groups(f.head_a, f.head_b)[0] if f.closed else []
                    f = Fragment(True, [], [], ";".join(filter(None, [*first, f.groups])), f.tail_a, f.tail_b) if f.closed else Fragment(True, [], [], "", f.head_a, f.head_b)
                rows.append((doc, part, not alike, *f))
            yield pd.DataFrame(rows, columns=columns)

    def reduce_(group: pd.DataFrame) -> pd.DataFrame:
        tokens, group = Tokenizers(*shared.value[:2]), group.sort_values("part")
        ints = lambda x: [int(i) for i in x]
        parts = [Fragment(r.closed, ints(r.head_a), ints(r.head_b), r.groups, ints(r.tail_a), ints(r.tail_b)) for r in group.itertuples()]
        broken, whole = bool(group["broken"].any()), parts[0]
        for f in parts[1:] if not broken else ():
            whole = joined(tokens, whole, f)
        return pd.DataFrame([(group["doc"].iat[0], group["part"].iat[0] // FAN_IN, broken, *whole)], columns=columns)

    cut = long.select("doc", F.posexplode(ranges("text")).alias("part", "r"))
    cut = cut.select("doc", F.col("part").cast("bigint").alias("part"), "r.a", "r.b", "r.skew").repartition("doc", "part")
    parts = cut.mapInPandas(align, _FRAGMENT).checkpoint()
    while (parts.agg(F.max("part")).first()[0] or 0) > 0:
        parts = parts.groupBy("doc", F.floor(F.col("part") / FAN_IN).alias("next")).applyInPandas(reduce_, _FRAGMENT).checkpoint()
    # What is open at a text's end closes there, since both tokenizers end with the text.
    close = F.udf(lambda a, b: f"{','.join(map(str, a))}|{','.join(map(str, b))}" if a else None)
    groups = F.concat_ws(";", F.when(F.col("groups") != "", F.col("groups")), close("tail_a", "tail_b"))
    return parts.select("doc", F.when(~F.col("broken"), groups).alias("text"))


def _stored(pairs: np.ndarray) -> bytes:
    """All first ids of ``pairs``, then all second ones, in two bytes each if that is enough."""
    ids = np.stack([pairs >> 32, pairs & 0xFFFFFFFF])
    return ids.astype(np.uint16 if ids.max(initial=0) < 1 << 16 else np.uint32).tobytes()


def _read(links: bytes, n: int) -> np.ndarray:
    """The ``n`` pairs that :func:`_stored` wrote."""
    if not n:
        return np.empty(0, np.int64)
    a, b = np.frombuffer(links, f"u{len(links) // (2 * n)}").reshape(2, n).astype(np.int64)
    return a << 32 | b


_CUT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links binary"


def _cut_texts(texts: DataFrame, shared) -> DataFrame:
    """``doc_id`` of each text with its numbers of tokens, groups and overlapping pairs, its groups' digest, and the pairs."""

    @F.pandas_udf(_CUT)
    def cut(text: pd.Series, grouped: pd.Series) -> pd.DataFrame:
        out = []
        for _, t in _batches(pd.DataFrame({"text": text, "grouped": grouped}), shared):
            u = t.units
            for p in t.places:
                digest = hashlib.sha256(";".join([u.text[i] for i in p.tolist()]).encode()).hexdigest() if len(p) else ""
                n = u.numbers[p, 4]
                at = np.repeat(u.first[p] - np.cumsum(n) + n, n) + np.arange(n.sum())
                out.append((*u.numbers[p, 1:].sum(axis=0).tolist(), digest, _stored(u.pairs[at])))
        return pd.DataFrame(out, columns=[c.split()[0] for c in _CUT.split(", ")])

    return texts.select("doc_id", cut("text", "grouped").alias("r")).select("doc_id", "r.*")


def _pair_counts(cut: DataFrame) -> DataFrame:
    """How often each pair of tokens overlaps: ``pair`` (both ids in one number) and ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, ends = [], np.cumsum(batch["n_links"].to_numpy(np.int64))
            for _, part in batch.groupby(ends // COUNTED_PAIRS):
                pairs = np.concatenate([_read(*row) for row in part[["links", "n_links"]].itertuples(index=False)])
                found.append(np.unique(pairs, return_counts=True))
            if found:
                pair, at = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n for _, n in found]), len(pair)).astype(np.int64)
                yield pd.DataFrame({"pair": pair, "n": n})

    return cut.select("links", "n_links").mapInPandas(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))


def align(
    docs: DataFrame, tokenizer_folder: str | None = None, range_chars: int = RANGE_CHARS, broadcast_pairs: int = BROADCAST_PAIRS
) -> DataFrame:
    """How both tokenizers cut each text, and how usual its overlaps are in the corpus.

    ``docs``: ``doc_id, text``. Returns per row ``doc_id``, the number of tokens of
    both kinds (``n_a, n_b``), of groups and of overlapping pairs (``n_links``), how
    many of these are the corpus's most frequent for their second token
    (``n_best``), the pairs' summed corpus counts (``count_sum``), and a digest of
    the groups. Texts that are null, empty, or not spelled alike by both have no
    tokens: zeros and an empty digest. Special tokens' names are plain text.
    Repeated rows count and return as often as they come, null ids stay null, and
    other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    shared = _shared(spark, tokenizer_folder)
    is_long = F.coalesce(F.char_length("text") > range_chars, F.lit(False))
    whole = docs.where(~is_long).select("doc_id", "text", F.lit(False).alias("grouped"))
    long = docs.where(is_long).select("doc_id", "text").withColumn("doc", F.monotonically_increasing_id()).checkpoint()
    groups = _long_texts(long, shared, range_chars).join(long.select("doc", "doc_id"), "doc")
    texts = whole.unionByName(groups.select("doc_id", "text", F.lit(True).alias("grouped")).checkpoint())

    path = output_path(spark, "token_alignment")
    _cut_texts(texts, shared).write.option("compression", "zstd").parquet(path)
    cut = spark.read.parquet(path)
    counts = _pair_counts(cut).checkpoint()
    token = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    most = counts.groupBy(token.alias("b")).agg(F.max("n").alias("most"))
    rated = counts.withColumn("b", token).join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).cast("bigint").alias("best"))
    final = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    if counts.count() <= broadcast_pairs:
        known = rated.orderBy("pair").toPandas()
        table = spark.sparkContext.broadcast(tuple(known[c].to_numpy(np.int64) for c in ("pair", "n", "best")))

        @F.pandas_udf("n_best bigint, count_sum bigint")
        def rate(links: pd.Series, n_links: pd.Series) -> pd.DataFrame:
            pair, n, best = table.value
            places = (np.searchsorted(pair, _read(*row)) for row in zip(links, n_links))
            return pd.DataFrame([(best[at].sum(), n[at].sum()) for at in places], columns=["n_best", "count_sum"])

        return cut.withColumn("r", rate("links", "n_links")).select("*", "r.*").select(*final)

    @F.pandas_udf("array<struct<pair: bigint, times: bigint>>")
    def distinct_pairs(links: pd.Series, n_links: pd.Series) -> pd.Series:
        seen = (np.unique(_read(*row), return_counts=True) for row in zip(links, n_links))
        return pd.Series([[{"pair": p, "times": n} for p, n in zip(*map(np.ndarray.tolist, s))] for s in seen], dtype=object)

    done = cut.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    links = done.select("row", F.inline(distinct_pairs("links", "n_links")))
    sums = links.join(rated, "pair").groupBy("row").agg(
        F.sum(F.col("best") * F.col("times")).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")
    )
    return done.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(*final)
