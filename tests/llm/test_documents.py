"""Document operators against plain-Python versions, on small rows made up here."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from geoweave.llm import line_dedup, mixing, packing, quality, sharding, simhash, token_counts
from geoweave.llm.encoding import Encoder, read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int"
LINE = "this line is found in many of the documents"


def _rows():
    """Near and exact copies, shared lines, nulls, empties, a long text, and a column named like an output."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8)))
    texts = [" ".join(word() for _ in range(rng.randrange(3, 120))) for _ in range(60)]
    texts += [texts[0]] * 4 + [texts[1] + " x", texts[2].upper(), None, None, "", " \n\t", "one", "two words"]
    texts += [f"{LINE}\n{t}\n  {LINE.upper()} \n{LINE}" for t in texts[3:9]] + ["a b " * 20_000]
    return [(i, t, "en", rng.choice(["s1", "s1", "s1", "s2", "s3", None]), 0, -1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return read_tokenizer(spark)


def test_word_by_word_encoding_equals_whole_texts(tokenizer):
    e = Encoder(tokenizer.value)
    assert e.by_word
    for t in [r[1] or "" for r in _rows()] + ["a  b", " a ", "\n a b\n\n c", "x<|endoftext|> y", "it's 12 3", "  a"]:
        assert e.ids(t) == e.whole(t)


def test_packing_puts_texts_of_one_vocabulary_side_by_side(spark, tokenizer):
    rng = random.Random(9)
    rows = [(i, " ".join(f"{'abcdefgh'[i % 8]}{rng.randrange(30)}" for _ in range(900)), "en", "s", 0, 0) for i in range(160)]
    placed = packing.pack(spark.createDataFrame(rows, SCHEMA).coalesce(1), tokenizer, with_ids=False)
    order = [r["doc_id"] % 8 for r in placed.where("start = 0").orderBy("sequence_id", "offset").collect()]
    # By chance one neighbour in eight would share the vocabulary.
    assert sum(a == b for a, b in zip(order, order[1:])) > len(order) / 2


def test_long_texts_are_shared_out_among_packing_tasks(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "TASK_BYTES", 1 << 16)
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice(["the", "of", "and", f"w{rng.randrange(500)}"]) for _ in range(n))
    rows = [(i, text(6000 if i % 20 == 0 else 20), "en", "s", 0, 0) for i in range(800)]
    tokens = Counter()
    for p in packing.pack(spark.createDataFrame(rows, SCHEMA), tokenizer, with_ids=False).collect():
        tokens[p["sequence_id"] >> 40] += p["length"]
    assert len(tokens) > 8 and max(tokens.values()) < 3 * sum(tokens.values()) / len(tokens)


def test_packing_unpacks_few_texts_of_a_batch_at_a_time(monkeypatch):
    import numpy as np
    import pyarrow as pa

    texts, ties = pa.array([f"text {i}" for i in range(3000)]), pa.array(range(3000))
    keys, sizes = packing._curve_keys, []
    monkeypatch.setattr(packing, "_curve_keys", lambda part: sizes.append(len(part)) or keys(part))
    places = packing._places(texts, ties)
    assert sum(sizes) == 3000 and max(sizes) <= packing.UNPACKED_DOCUMENTS
    assert (places == (keys(texts.to_pandas()) << packing.TIE_BITS | np.arange(3000))).all()


def test_packing_is_a_gapless_round_trip(docs, empty, tokenizer):
    rows = docs.unionByName(docs.where("doc_id = 5"))  # a repeated row is packed twice
    pieces = packing.pack(rows, tokenizer, 256).collect()
    ids = Encoder(tokenizer.value).ids
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p["length"] * 4 == len(p["ids"]) and p["ids_crc32"] == zlib.crc32(p["ids"])
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        documents[p["doc_id"]].append((p["start"], bytes(p["ids"])))
    for parts in sequences.values():
        parts.sort()
        assert all(a + n == b for (a, n), (b, _) in zip(parts, parts[1:])) and parts[0][0] == 0
        length = sum(n for _, n in parts)
        assert length <= 256 and length & (length - 1) == 0
    for doc_id, text, *_ in _rows():
        want = ids(text or "") + b"\0\0\0\0"
        if doc_id != 5:
            assert b"".join(x for _, x in sorted(documents[doc_id])) == want
        else:
            assert sum(len(x) for _, x in documents[doc_id]) == 2 * len(want)
    assert packing.pack(empty, tokenizer).count() == 0


def test_simhash_groups_match_all_pairs(docs, empty):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for doc_id, text, *_ in _rows():
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        ones = Counter(b for s in shingles for h in [xxhash.xxh64_intdigest(s, 42)] for b in range(64) if h >> b & 1)
        prints[doc_id] = sum(1 << b for b, n in ones.items() if 2 * n > len(shingles))
        assert got[doc_id]["fp"] % (1 << 64) == prints[doc_id]
    _check_groups(prints, {i: r["component_id"] for i, r in got.items()})
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in got.values()}
    assert simhash.near_duplicates(empty).count() == 0


def _check_groups(prints, groups):
    parent = {i: i for i in prints}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 2:
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    assert groups == {i: find(i) for i in prints}


def test_close_links_lose_no_pair_among_crowded_fingerprints(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for f in list(prints):
        for _ in range(15):
            f ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(f)
    signed = {f - (1 << 64) if f >> 63 else f: f for f in prints}
    links = simhash.close_links(spark.createDataFrame([(f,) for f in signed], "fp long")).collect()
    near = {(a, b) for a in signed for b in signed if a != b and (signed[a] ^ signed[b]).bit_count() <= 2}
    assert {(r["src"], r["dst"]) for r in links} <= near
    parent = {f: f for f in signed}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for r in links:
        parent[find(r["src"])] = find(r["dst"])
    assert all(find(a) == find(b) for a, b in near)


def test_shared_lines_stay_in_one_document(docs, empty):
    low = lambda x: re.sub("[A-Z]+", lambda m: m[0].lower(), x).strip(" \t\n\r\x0b\x0c")
    holders = defaultdict(set)
    for doc_id, text, *_ in _rows():
        for line in (text or "").split("\n"):
            holders[low(line)].add(doc_id)
    gone = lambda x, doc_id: len(low(x)) >= 20 and len(holders[low(x)]) >= 3 and max(holders[low(x)]) != doc_id
    out = line_dedup.drop_shared_lines(docs)
    got = {r["doc_id"]: r for r in out.collect()}
    assert out.columns == docs.columns + ["n_lines", "n_dropped"] and len(got) == len(_rows())
    for doc_id, text, *_ in _rows():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(x, doc_id)]
        r = got[doc_id]
        assert (r["text"], r["n_lines"], r["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r["n_dropped"] for r in got.values()) > 15
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_mix_meets_its_targets_and_repeats(docs, empty, spark):
    many = spark.range(4000).select(
        F.col("id").alias("doc_id"),
        F.expr("repeat('w ', cast(1 + pmod(xxhash64(id), 200) as int))").alias("text"),
        F.expr("case when id % 3 > 0 then 'hot' when id % 2 = 0 then 'b' end").alias("source"),
    )
    plan = mixing.mix_plan(many)
    rows = plan.collect()
    assert len(rows) == 4000 and sorted(rows) == sorted(mixing.mix_plan(many.repartition(7)).collect())
    taken = defaultdict(int)
    for r in rows:
        assert 0 <= r["copies"] <= 3
        taken[r["source"], r["target"], r["source_size"]] += r["copies"] * r["size"]
    total = sum(size for _, _, size in taken)
    assert abs(sum(target for _, target, _ in taken) - total) < 1e-6 * total
    for (_, target, size), words in taken.items():
        assert target <= 3 * size + 1e-6 and abs(words - target) < 0.002 * target + 2
    counted = {r["doc_id"]: r["copies"] for r in mixing.mix_plan(docs).collect()}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.collect()) == Counter(counted)
    assert mixing.mix_plan(empty).count() == 0


def test_targets_stop_at_three_times_a_source(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1), (None, 100)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got["c"] == 3 and got[None] == 300
    assert got["b"] == pytest.approx(1111 - 333)


def test_shards_are_even_and_keep_equal_texts_together(docs, empty):
    rows = sharding.shard(docs.where(f"doc_id < {len(_rows()) - 1}"), 5).collect()  # without the long text
    text = {r[0]: r[1] or "" for r in _rows()[:-1]}
    shards, home = defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len(text[r["doc_id"]].encode()) + 8 and r["text_crc32"] == zlib.crc32(text[r["doc_id"]].encode())
        shards[r["shard"]].append(r)
        home[text[r["doc_id"]]].add(r["shard"])
    assert len(rows) == len(text) and all(len(s) == 1 for s in home.values())
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    loads = [sum(r["size"] for r in m) for m in shards.values()]
    assert len(loads) == 5 and max(loads) < 1.1 * min(loads)
    assert sharding.shard(empty).count() == 0


def test_best_fit_decreasing():
    assert sharding.best_fit_decreasing([5, 7, 3, 5], 10) == [1, 0, 0, 1]
    assert len(set(sharding.best_fit_decreasing([6, 6, 4, 4], 10))) == 2
    loads = Counter()
    sizes = [1000] + [random.Random(i).randrange(1, 50) for i in range(500)]
    for size, b in zip(sizes, sharding.balance(sizes, 20)):
        loads[b] += size
    others = sorted(loads.values())[:-1]
    assert len(loads) == 20 and max(others) - min(others) <= 5


def test_token_rollup_takes_signed_batches_once(spark, tmp_path, tokenizer):
    rollup = token_counts.TokenRollup(spark, str(tmp_path), {"v1": tokenizer})
    assert rollup.totals().count() == 0
    first = spark.createDataFrame([("a", "en", "one two"), ("a", "en", None), (None, None, "x")], "source string, lang string, text string")
    assert rollup.commit("day-1", first) and not rollup.commit("day-1", first)
    count = lambda t: len(Encoder(tokenizer.value).ids(t)) // 4
    change = [("a", "en", "one two", -1), ("a", "en", "one two three", 1), (None, None, "x", -1)]
    assert rollup.commit("day-2", spark.createDataFrame(change, "source string, lang string, text string, sign int"))
    again = token_counts.TokenRollup(spark, str(tmp_path), {"v1": tokenizer})
    assert [tuple(r) for r in again.totals().collect()] == [("a", "en", "v1", 2, count("one two three"))]


def test_quality_rules(spark, docs, empty):
    """Odd texts, made up of symbols or capitals, are told from plain ones by labelled examples."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    rows = []
    for i in range(400):
        words = [word() for _ in range(80)]
        bad = i % 8 == 0
        rows.append((i, " ".join(w + "$$" if bad and i % 16 else w.upper() if bad else w for w in words), 0 if bad else 1))
    rows += [(400, " ".join(["same old words"] * 40), None), (401, "short", None), (402, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = df.where("doc_id < 200").select("doc_id", "quality")
    got = {r["doc_id"]: r["rules"] for r in quality.apply_rules(df.drop("quality"), labels).collect()}
    assert all(got[i]["kept"] == (q == 1) for i, _, q in rows)
    assert all(got[i]["base_failed"] for i in (400, 401, 402)) and got[400]["n_repeat_words"] == 120
    assert quality.apply_rules(empty, labels).count() == 0
    assert quality.keep_good(docs, labels.limit(0)).columns == docs.columns


def test_repeated_words_match_a_plain_count():
    rng = random.Random(1)
    for _ in range(200):
        w = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(12))]
        times = Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i in range(len(w) - 2) if times[w[i], w[i + 1], w[i + 2]] > 1 for k in range(3)}
        assert quality._repeat_words(w) == len(inside)


def test_fitting_counts_every_text_once(spark, monkeypatch):
    seen, statistics = spark.sparkContext.accumulator(0), quality._statistics

    def counted(text):
        @F.pandas_udf(quality.STATISTICS)
        def count(texts: pd.Series) -> pd.DataFrame:
            seen.add(len(texts))
            return pd.DataFrame([statistics(t) for t in texts])

        return count(text)

    monkeypatch.setattr(quality, "rule_statistics", counted)
    docs = spark.createDataFrame([(i, f"word{i} " * 60) for i in range(50)], "doc_id long, text string")
    quality.fit(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality"))
    assert seen.value == 50


def test_equal_rows_go_through_the_trees_once():
    rng = np.random.default_rng(2)
    x = np.repeat(rng.random((30, 3)), 20, axis=0)
    forest, sizes = quality.Forest.fit(x), []

    class Splits(np.ndarray):
        def __getitem__(self, at):
            sizes.append(np.size(at))
            return np.asarray(self)[at]

    forest.split = [tree.view(Splits) for tree in forest.split]
    got = forest.score(x)
    assert set(sizes) == {30}
    assert (got == [forest.score(row[None])[0] for row in x]).all()
    assert len(forest.score(x[:0])) == 0


def test_documents_without_ids_pass_every_stage(spark, tokenizer):
    """Two documents with null ids, beside a large id that a float cannot hold."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    big = (1 << 60) + 1
    ids = [None, None, big, 1, 2]
    texts = [LINE + "\n" + " ".join(word() for _ in range(60)) for _ in ids]
    df = spark.createDataFrame([(i, t, "s") for i, t in zip(ids, texts)], "doc_id long, text string, source string").coalesce(1)
    labels = spark.createDataFrame([(None, 1), (1, 1)], "doc_id long, quality int")
    assert quality.keep_good(df, labels).count() == 5
    cut = {(r["doc_id"], r["text"].split("\n")[-1]): r["n_dropped"] for r in line_dedup.drop_shared_lines(df).collect()}
    assert cut == {(i, t.split("\n")[1]): int(i != big) for i, t in zip(ids, texts)}
    copies = df.unionByName(df.where("doc_id is null or doc_id = 1"))
    kept = simhash.drop_near_duplicates(copies).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted((i or 0, t) for i, t in zip(ids, texts))
    assert Counter(r["doc_id"] for r in mixing.mix_plan(df).collect()) == Counter(ids)
    assert Counter((r["doc_id"], r["text"]) for r in mixing.mix(df).collect()) == Counter(zip(ids, texts))
    pieces = packing.pack(df, tokenizer).where("start = 0").collect()
    assert Counter(r["doc_id"] for r in pieces) == Counter(ids)


def test_columns_named_like_those_of_the_operators_pass_unchanged(spark, tokenizer):
    """Every stage gets columns that have the names it uses or returns itself."""
    names = (
        "rules kept score quality cut n_lines n_dropped lost keeper lines key fp component_id copies target source_size "
        "taken block at n_words id bits h vector start length ids sequence_id offset doc_tokens pointer piece words row"
    ).split()
    rows = [r for r in _rows() if r[0] < 64]
    plain = spark.createDataFrame(rows, SCHEMA)
    docs = plain.select("*", *[F.lit(f"own {n}").alias(n) for n in names])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(1, 0), (2, None)], "doc_id long, quality int")
    stages = {
        "quality": lambda d: quality.keep_good(d, labels),
        "lines": lambda d: line_dedup.drop_shared_lines(d, with_counts=False),
        "copies": simhash.drop_near_duplicates,
        "mix": mixing.mix,
    }
    for name, stage in stages.items():
        got = stage(docs)
        assert got.columns == docs.columns, name
        seen = got.collect()
        assert seen and all(r[n] == f"own {n}" for r in seen for n in names), name
        assert sorted(r["doc_id"] for r in seen) == sorted(r["doc_id"] for r in stage(plain).collect()), name
    for operator in (line_dedup.drop_shared_lines, sharding.shard, mixing.mix_plan, simhash.near_duplicates):
        assert operator(docs).select("doc_id").count() == operator(plain).count() == len(rows)
    assert packing.pack(docs, tokenizer).where("start = 0").count() == len(rows)


def test_quality_threshold_counts_every_labelled_document(spark):
    # Made-up documents: plain ones, and bad ones full of symbols, of which the trees see few.
    rng = random.Random(6)
    word = lambda bad: f"{'#$' if bad else 'w'}{rng.randrange(10**6)}"
    rows = [(i, " ".join(word(i % 10 == 0) if j % 3 else f"x{rng.randrange(10**6)}" for j in range(60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 10 != 0)) for i, _ in rows], "doc_id long, quality int")
    forest, limit = quality.fit(docs, labels, tree_rows=100)
    s = docs.select("doc_id", quality.rule_statistics("text").alias("s")).select("doc_id", "s.*").toPandas()
    scores, good = forest.score(quality.features(s)), (s["doc_id"] % 10 != 0).to_numpy()
    highest, caught = scores[good].max(), scores[~good]
    assert limit == pytest.approx((highest + caught[caught > highest].min()) / 2)
