"""Similar documents against a comparison of all pairs, on small rows made up here."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest

from geoweave.llm import ngrams, similar_texts
from geoweave.session import ensure_checkpoint_dir

SCHEMA = "doc_id long, text string, id long, block string, gram int, component int"


def _rows():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7)))
    rows = []
    for size in (20, 60, 150, 300):
        base = [word() for _ in range(size)]
        for _ in range(25):  # copies that drift apart, on both sides of the limit
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + size // 20)):
                copy[rng.randrange(size)] = word()
            rows.append(rng.choice([" ", "\n", "  "]).join(copy[: size - rng.randrange(3)]))
            base = copy if rng.random() < 0.3 else base
    rows += [rows[0].upper(), rows[0], None, None, "", " \n", "one", "ONE", "one two", "one\ttwo", "a a a a", "a a a", "a b " * 500]
    rows += ["the same passage of ten words stands in many texts " + word() + " " + word() for _ in range(40)]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    return [(i, t, 1, "b", 2, 3) for i, t in zip(ids, rows)] + [(ids[1], rows[1], 1, "b", 2, 3), (None, rows[2], 1, "b", 2, 3)]


def _expected(rows, percent):
    def shingles(text):
        w = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} - {()}

    sets = [shingles(r[1]) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    ids = lambda r: [row[0] for row, x in zip(rows, root) if x == r and row[0] is not None]
    return sorted((str(row[0]), len(s), min(ids(r), default=None) if s else row[0]) for row, s, r in zip(rows, sets, root))


@pytest.mark.parametrize("percent, block, crowd", [(90, 512, 64), (90, 4, 3), (70, 16, 64)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, percent, block, crowd):
    monkeypatch.setattr(similar_texts, "BLOCK_CLASSES", block)  # small blocks leave links to the pairs between them
    monkeypatch.setattr(similar_texts, "SMALL_CROWD", crowd)
    rows = _rows()
    got = similar_texts.similar_text_groups(spark.createDataFrame(rows, SCHEMA), percent=percent).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in got) == _expected(rows, percent)


def test_no_documents_have_no_groups(spark):
    assert similar_texts.similar_text_groups(spark.createDataFrame([], SCHEMA)).collect() == []


def test_sets_do_not_depend_on_slices(monkeypatch):
    texts = pd.Series(["a b c d e " * 30, None, "one two", "", "x " + "y" * 60, "x y z"])
    whole = list(similar_texts._sets(texts, 3))
    assert [len(s) for s in whole] == [5, 0, 1, 0, 1, 1]
    monkeypatch.setattr(ngrams, "BUFFER_BYTES", 25)
    assert all(np.array_equal(a, b) for a, b in zip(similar_texts._sets(texts, 3), whole, strict=True))


def test_classes_that_share_too_few_ngrams_are_left_out(spark):
    sketch = dict.fromkeys(similar_texts._SKETCH, 0)
    # Sets of 1,000 n-grams: 0 and 1 meet at 49 of them, as similar sets of this size must; 2 and 3 at one only.
    met = [(i, g) for g in range(49) for i in (0, 1)] + [(2, 99), (3, 99)]
    rows = [{"id": i, "gram": g, "size": 2, "n_shingles": 1000, **sketch} for i, g in met]
    kept = similar_texts._with_partners(spark.createDataFrame(rows), 90)
    assert {r["id"] for r in kept.collect()} == {0, 1}
    fewer = similar_texts._with_partners(spark.createDataFrame(rows[2:]), 90)
    assert fewer.count() == 0


def test_sets_are_compared_once(spark):
    ensure_checkpoint_dir(spark)
    docs = spark.createDataFrame(_rows(), SCHEMA)
    described = similar_texts._described(docs, 3, 90).checkpoint()
    links = similar_texts._class_links(described, docs, 3, 90)[1]
    # Those who read the links several times must not start the comparisons again.
    assert "Join" not in links._jdf.queryExecution().toString()
