"""Phrases whose words come together more often than their parts would suggest.

Phrases are counted level by level, from single words up. Each level scans the
texts, fingerprints every n-gram by prefix polynomials (see
:mod:`geoweave.llm.ngrams`), and drops those with a part that the level before
found to be rare, as no phrase is more frequent than its parts. What is left is
summed in the task and then shuffled as numbers: a fingerprint, its occurrences,
the range of a second, independent hash, and a pointer to a document that holds it.

Only frequent fingerprints become text again, from the documents they point to.
If all occurrences are that text, their second hash is always the text's own.
Where it varies, different phrases share the fingerprint, and these alone are
counted once more by their words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.ngrams import Buffer, Membership, buffers, document_pointer, find_words, membership, mixed, pointed_at, window_hashes
from geoweave.session import ensure_checkpoint_dir

MAX_WORDS = 3
MIN_COUNT = 10
# A phrase goes when a longer one holds it in at least this share of its occurrences.
COVERED_PERCENT = 50
# N-grams a task sums up before it hands them to Spark.
BATCH_GRAMS = 1 << 21

NO_LANGUAGE = "und"

# A-Z in lower case, tabs as spaces, and every character that ends a piece as "\n".
_FOLD = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n\n"
)
_WORD = r"[^\x20\x09-\x0D.,;:!?]+"


class _Grams(NamedTuple):
    """N-grams inside pieces: start and end in the buffer, fingerprint, check, and the number of their text."""

    start: np.ndarray
    end: np.ndarray
    fingerprint: np.ndarray
    check: np.ndarray
    text: np.ndarray


def _salts(langs: Iterable[str]) -> np.ndarray:
    """A number per text that sets its language's fingerprints apart from those of others."""
    from xxhash import xxh3_64_intdigest

    known = {lang: xxh3_64_intdigest(lang) for lang in set(langs)}
    return np.array([known[lang] for lang in langs], np.uint64)


def _grams(buffer: Buffer, salts: np.ndarray, n: int, bits: int, parts: Membership | None = None) -> _Grams:
    """All n-grams of a buffer, without those that have a part outside ``parts``."""
    words, drop = find_words(buffer.data), np.uint64(64 - bits)
    text = np.repeat(buffer.text, np.diff(np.searchsorted(words.start, buffer.offset), append=len(words.start)))
    salt = salts[text]
    fingerprints = lambda h: mixed(h ^ salt[: len(h)]) >> drop << drop
    fp, check = window_hashes(words, n)
    inside = words.piece[n - 1 :] == words.piece[: len(fp)]
    if parts is not None and len(fp):
        known = parts.test(fingerprints(window_hashes(words, n - 1)[0]))
        inside &= known[:-1] & known[1:]
    at = np.flatnonzero(inside)
    check = check[at] ^ salt[at].astype(np.uint32)
    return _Grams(words.start[at], words.end[at + n - 1], fingerprints(fp)[at], check.view(np.int32), text[at])


def _phrase(buffer: Buffer, start: int, end: int) -> str:
    return b" ".join(buffer.data[start:end].split()).decode("utf-8", "surrogatepass")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        document_pointer(docs).alias("pointer"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text"
    )


def _summed(found: list[tuple]) -> pd.DataFrame:
    """One row per fingerprint: occurrences, least and largest check, and the smallest pointer."""
    gram, check, pointer = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.uint64),) * 3
    if not len(gram):
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("gram", "n", "low", "high", "pointer")})
    order = np.argsort(gram)
    gram, check, pointer = gram[order], check[order], pointer[order]
    first = np.flatnonzero(np.concatenate([[True], gram[1:] != gram[:-1]]))
    return pd.DataFrame({
        "gram": gram[first].view(np.int64),
        "n": np.diff(np.append(first, len(gram))),
        "low": np.minimum.reduceat(check, first),
        "high": np.maximum.reduceat(check, first),
        "pointer": np.minimum.reduceat(pointer, first),
    })


def _combined(rows: DataFrame) -> DataFrame:
    return rows.groupBy("gram").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.min("pointer").alias("pointer")
    )


def _frequent(texts: DataFrame, n: int, min_count: int, bits: int, parts: Membership | None) -> DataFrame:
    """Fingerprints of n-grams with enough occurrences: ``gram, n, low, high, pointer``."""
    shared = texts.sparkSession.sparkContext.broadcast(parts)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [], 0
        for batch in batches:
            pointers, salts = batch["pointer"].to_numpy(np.int64), _salts(batch["lang"])
            for buffer in buffers(batch["text"], _FOLD, n):
                g = _grams(buffer, salts, n, bits, shared.value)
                found.append((g.fingerprint, g.check, pointers[g.text]))
                size += len(g.text)
                if size > BATCH_GRAMS:
                    yield _summed(found)
                    found, size = [], 0
        yield _summed(found)

    rows = texts.mapInPandas(scan, "gram bigint, n bigint, low int, high int, pointer bigint")
    frequent = _combined(rows).where(F.col("n") >= min_count).checkpoint()
    shared.destroy()  # the result is on disk
    return frequent


def _read(texts: DataFrame, frequent: DataFrame, max_words: int, bits: int) -> DataFrame:
    """Words of frequent fingerprints, found in the documents they point to: ``gram, lang, phrase, n_words, n, same``.

    ``same`` tells whether all occurrences are this phrase.
    """
    numbers = ("gram", "n", "low", "high")
    held = frequent.groupBy("pointer").agg(*[F.collect_list(c).alias(c) for c in numbers])

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            gram, count, low, high = (np.concatenate(batch[c].tolist()) if len(batch) else np.empty(0, np.int64) for c in numbers)
            gram, first = np.unique(gram.view(np.uint64), return_index=True)
            count, low, high, left = count[first], low[first], high[first], np.ones(len(gram), bool)
            salts, rows = _salts(batch["lang"]), []
            for n in range(1, max_words + 1):
                for buffer in buffers(batch["text"], _FOLD, n):
                    g = _grams(buffer, salts, n, bits)
                    place = np.minimum(np.searchsorted(gram, g.fingerprint), len(gram) - 1)
                    hits = np.flatnonzero((gram[place] == g.fingerprint) & left[place])
                    places, once = np.unique(place[hits], return_index=True)
                    left[places] = False
                    for p, i in zip(places.tolist(), hits[once].tolist()):
                        same = low[p] == high[p] == g.check[i]
                        phrase = _phrase(buffer, g.start[i], g.end[i])
                        rows.append((gram[p].astype(np.int64), batch["lang"].iat[g.text[i]], phrase, n, count[p], same))
            yield pd.DataFrame(rows, columns=["gram", "lang", "phrase", "n_words", "n", "same"])

    pointed = pointed_at(texts, frequent).join(held, "pointer").drop("pointer")
    return pointed.mapInPandas(find, "gram bigint, lang string, phrase string, n_words int, n bigint, same boolean")


def _counted_by_words(texts: DataFrame, grams: DataFrame, max_words: int, bits: int) -> DataFrame:
    """Exact counts of all phrases whose fingerprint is in ``grams``."""
    shared = texts.sparkSession.sparkContext.broadcast(membership(grams, "gram"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, salts, langs = Counter(), _salts(batch["lang"]), batch["lang"].tolist()
            for n in range(1, max_words + 1):
                for buffer in buffers(batch["text"], _FOLD, n):
                    g = _grams(buffer, salts, n, bits)
                    for i in np.flatnonzero(shared.value.test(g.fingerprint)).tolist():
                        phrase = _phrase(buffer, g.start[i], g.end[i])
                        found[int(g.fingerprint[i].astype(np.int64)), langs[g.text[i]], phrase, n] += 1
            yield pd.DataFrame([(*k, c) for k, c in found.items()], columns=["gram", "lang", "phrase", "n_words", "n"])

    found = texts.mapInPandas(scan, "gram bigint, lang string, phrase string, n_words int, n bigint")
    found = found.groupBy("gram", "lang", "phrase", "n_words").agg(F.sum("n").alias("n"))
    return found.join(grams, "gram", "left_semi")


def frequent_phrases(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, fingerprint_bits: int = 64
) -> DataFrame:
    """Every run of up to ``max_words`` words with ``min_count`` occurrences or more: ``lang, phrase, n_words, n``.

    ``docs``: ``doc_id, lang, text``. A-Z count as a-z, a phrase never spans one
    of ``.,;:!?`` or a line end, and overlapping occurrences count. Languages are
    counted apart, null as ``und``. Null texts count as empty, repeated rows as
    often as they come; other columns are ignored and no documents give no rows.
    Fewer ``fingerprint_bits`` cost more recounting and never change the result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts, levels, parts = _texts(docs), [], None
    for n in range(1, max_words + 1):
        levels.append(_frequent(texts, n, min_count, fingerprint_bits, parts))
        parts = membership(levels[-1], "gram")
    frequent = _combined(reduce(DataFrame.unionByName, levels))
    read = _read(texts, frequent, max_words, fingerprint_bits).dropDuplicates(["gram"]).checkpoint()
    columns = ("lang", "phrase", "n_words", "n")
    shared = read.where(~F.col("same")).select("gram")
    if shared.limit(1).count() == 0:
        return read.select(*columns)
    again = _counted_by_words(texts, shared, max_words, fingerprint_bits)
    return read.where("same").select(*columns).unionByName(again.where(F.col("n") >= min_count).select(*columns))


def word_totals(docs: DataFrame) -> DataFrame:
    """Number of words per language: ``lang, total``."""
    words = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
    return docs.groupBy(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang")).agg(F.sum(words).cast("bigint").alias("total"))


def _big(name: str) -> Column:
    return F.col(name).cast("decimal(19,0)")


def collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    covered_percent: int = COVERED_PERCENT,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Phrases of two words or more with how strongly they hold together: ``lang, phrase, a, l, r, n, score``.

    ``a`` counts the phrase. Cut into a first part with ``l`` and a rest with
    ``r`` occurrences it scores ``floor(10^6 a^2 / (l r))``; the cut with the lowest
    score counts, the earliest if several do. ``n`` is the language's number of
    words. Phrases that stand mostly inside one longer frequent phrase are left
    out. Inputs are treated as in :func:`frequent_phrases`.
    """
    counts = frequent_phrases(docs, max_words, min_count, fingerprint_bits).checkpoint()
    several = counts.where(F.col("n_words") > 1).withColumnRenamed("n", "a").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cut = lambda k: F.struct(
        k.alias("k"), part(F.lit(1), k).alias("first"), part(k + 1, F.col("n_words") - k).alias("rest")
    )
    cuts = several.select("lang", "phrase", "a", F.inline(F.transform(F.sequence(F.lit(1), F.col("n_words") - 1), cut)))
    known = counts.select("lang", "phrase", "n")
    cuts = cuts.join(known.toDF("lang", "first", "l"), ["lang", "first"]).join(known.toDF("lang", "rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumns({"above": F.lit(1_000_000) * _big("a") * _big("a"), "below": _big("l") * _big("r")})
    best = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(best.alias("best"))

    inner = lambda m: F.transform(F.sequence(F.lit(1), F.col("n_words") - m + 1), lambda i: part(i, m))
    lengths = F.sequence(F.lit(2), F.col("n_words") - 1)
    inside = several.where(F.col("n_words") > 2).select("lang", F.explode(F.flatten(F.transform(lengths, inner))).alias("phrase"), "a")
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = F.coalesce(100 * F.col("longer") >= covered_percent * F.col("a"), F.lit(False))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~covered)
    return kept.join(word_totals(docs), "lang").select(
        "lang", "phrase", "a", "best.l", "best.r", F.col("total").alias("n"), "best.score"
    )


def top_collocations(docs: DataFrame, per_language: int = 2000, **options) -> DataFrame:
    """The strongest phrases of each language by score, then frequency, then the phrase's bytes, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(docs, **options).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
