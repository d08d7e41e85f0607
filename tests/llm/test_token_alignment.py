"""Token alignment against a plain alignment of whole texts, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from geoweave.llm import token_alignment
from geoweave.llm.encoding import BYTE_BPE

SCHEMA = "doc_id long, text string, n_a int, grouped string, doc int, pair int"


def _texts():
    rng = random.Random(8)
    words = ["The", "unbelievable", "città", "x1,y2", "don't", "日本語", "<|endoftext|>", "a\tb", "\n\n", "it;is", "é", "", "U+2581.", "½, ", "  in"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    return texts + [None, "", " ", "  two", "one ", "not ▁ alike", "<s> x", "\x00 a", texts[0], "ab, cd. " * 400, "z" * 900, "long ▁" * 300]


def _expected(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/{BYTE_BPE}"), sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_BPE}")
    a.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(i): i for i in printable} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in printable)}

    def other_bytes(i):
        p = b.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()

    aligned = []
    for t in texts:
        x, y = (a.encode(" " + t, add_special_tokens=False).ids, b.encode(t)) if t else ([], [])
        owner = []
        for ids, spell in ((x, lambda i: bytes(byte[c] for c in a.id_to_token(i))), (y, other_bytes)):
            owner.append([k for k, i in enumerate(ids) for _ in spell(i)])
            if t and b"".join(map(spell, ids)) != (" " + t).encode():
                owner[-1] = []
        if not t or not all(owner):
            aligned.append(([], [], [], []))
            continue
        pairs = list(dict.fromkeys(zip(*owner)))
        groups, start = [], (0, 0)
        for p in range(len(owner[0])):
            if p + 1 == len(owner[0]) or all(o[p] != o[p + 1] for o in owner):
                end = owner[0][p] + 1, owner[1][p] + 1
                groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((x, y), start, end)))
                start = end
        aligned.append((x, y, groups, [(x[i], y[j]) for i, j in pairs]))
    counts = Counter(p for *_, links in aligned for p in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return [
        (len(x), len(y), len(g), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
         hashlib.sha256(";".join(g).encode()).hexdigest() if g else "")
        for x, y, g, links in aligned
    ]


@pytest.mark.parametrize("range_chars, pairs", [(1 << 16, 1 << 22), (37, 1 << 22), (300, 10)])
def test_alignment_equals_that_of_whole_texts(spark, range_chars, pairs):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in enumerate(texts)], SCHEMA)
    got = token_alignment.align(docs, range_chars=range_chars, broadcast_pairs=pairs).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == dict(enumerate(_expected(texts)))


def test_no_documents_have_no_tokens(spark):
    assert token_alignment.align(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_are_cut_once(spark, tmp_path):
    path = str(tmp_path / "docs")
    spark.createDataFrame([(i, t) for i, t in enumerate(_texts())], "doc_id long, text string").write.parquet(path)
    docs = spark.read.parquet(path)
    # The result comes from what was stored on the way, so reading it touches no text again.
    assert docs.inputFiles() and not set(docs.inputFiles()) & set(token_alignment.align(docs).inputFiles())


def test_words_are_encoded_without_a_thread_each(monkeypatch):
    import concurrent.futures

    def refuse(*args, **kwargs):
        raise AssertionError("a thread pool for single words")

    monkeypatch.setattr(concurrent.futures.ThreadPoolExecutor, "submit", refuse)
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{BYTE_BPE}", encoding="utf-8") as f, open(f"{folder}/{token_alignment.PIECE_BPE}", "rb") as g:
        tokens = token_alignment.Tokenizers(f.read(), g.read())
    a, b, alike = tokens.encode(["two", "words"])
    assert all(a) and all(b) and alike.all()
