"""Frequent phrases and collocations against plain-Python counts, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from geoweave.llm import ngrams, phrases

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def _rows():
    rng = random.Random(3)
    words = ["the", "New", "york", "città", "a", "of", "x-ray", "it's"]
    def text():
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "!"]) for _ in range(rng.randrange(1, 150)))
    rows = [(i, text(), rng.choice(["en", "en", "it", None]), 1, "p") for i in range(60)]
    return rows + [(60, None, "en", 1, "p"), (61, "", None, 1, "p"), (62, " \n.", "de", 1, "p"), (None, "New York " * 40, "en", 1, "p"),
                   (7, "other words of a repeated id", "en", 1, "p"), rows[3], (63, "the new york of a città " * 2000, "it", 1, "p")]


def _counts(rows, max_words):
    found = Counter()
    for _, text, lang, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            for n in range(1, max_words + 1):
                found.update((lang or "und", " ".join(words[i : i + n]), n) for i in range(len(words) - n + 1))
    return found


def _strongest(rows, per_language):
    f = {(lang, p): a for (lang, p, n), a in _counts(rows, 3).items()}
    total = Counter()
    for (lang, p), a in f.items():
        total[lang] += a if " " not in p else 0
    out = defaultdict(list)
    candidates = {k: a for k, a in f.items() if " " in k[1] and a >= 10}
    for (lang, p), a in candidates.items():
        w = p.split(" ")
        if len(w) == 2 and any(
            100 * b >= 50 * a for (la, q), b in candidates.items() if la == lang and q.count(" ") == 2 and (q.startswith(p + " ") or q.endswith(" " + p))
        ):
            continue
        cuts = [(f[lang, " ".join(w[:k])], f[lang, " ".join(w[k:])]) for k in range(1, len(w))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        out[lang].append((-score, -a, p.encode(), l, r))
    return {
        (lang, i + 1, p.decode(), -a, l, r, total[lang], -score)
        for lang, found in out.items() for i, (score, a, p, l, r) in enumerate(sorted(found)[:per_language])
    }


@pytest.mark.parametrize("bits", [64, 9])  # nine bits make nearly all phrases share fingerprints
def test_frequent_phrases_equal_a_plain_count(spark, bits):
    rows = _rows()
    got = phrases.frequent_phrases(spark.createDataFrame(rows, SCHEMA), max_words=3, min_count=10, fingerprint_bits=bits).collect()
    assert len(got) == len({(r["lang"], r["phrase"]) for r in got})
    expected = {k + (a,) for k, a in _counts(rows, 3).items() if a >= 10}
    assert {(r["lang"], r["phrase"], r["n_words"], r["n"]) for r in got} == expected


def test_strongest_phrases_equal_a_plain_ranking(spark):
    rows = _rows()
    got = phrases.top_collocations(spark.createDataFrame(rows, SCHEMA), per_language=40).collect()
    assert {tuple(r) for r in got} == _strongest(rows, 40)


def test_no_documents_have_no_phrases(spark):
    assert phrases.top_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_in_slices_have_the_same_ngrams(monkeypatch):
    text = ("one two  three\nfour " * 50 + "y" * 400) * 2
    salts = np.zeros(3, np.uint64)

    def found(n):
        return Counter(
            (int(t), int(f), int(c), phrases._phrase(b, s, e))
            for b in ngrams.buffers([text, None, "a b c d"], phrases._FOLD, n)
            for s, e, f, c, t in zip(*phrases._grams(b, salts, n, 64))
        )

    whole = [found(n) for n in (1, 2, 3)]
    assert whole[2][0, *next((f, c) for _, f, c, p in whole[2] if p == "one two three"), "one two three"] == 99
    monkeypatch.setattr(ngrams, "BUFFER_BYTES", 30)
    assert [found(n) for n in (1, 2, 3)] == whole


def test_large_bitmaps_reach_the_driver_in_few_rows(spark, monkeypatch):
    frame, rows = type(spark.range(1)), []
    collect, to_pandas = frame.collect, frame.toPandas
    monkeypatch.setattr(frame, "collect", lambda self: rows.append(collect(self)) or rows[-1])
    monkeypatch.setattr(frame, "toPandas", lambda self: rows.append(to_pandas(self)) or rows[-1])
    members = spark.range(100_000).selectExpr("xxhash64(id) AS h")
    known = ngrams.membership(members, "h")
    assert sum(map(len, rows)) < 100
    hashes = np.array([r["h"] for r in collect(members)], np.int64).view(np.uint64)
    assert known.test(hashes).all() and known.test(ngrams.mixed(hashes)).mean() < 0.1
