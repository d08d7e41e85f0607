"""Vectors, pages and personal data against plain-Python versions."""

from __future__ import annotations

import random
import re
import time
import tracemalloc

import numpy as np
import pytest

from geoweave.llm import neighbours, personal_data
from geoweave.llm.curve import hilbert_keys
from geoweave.llm.labelled_pages import labelled_pages
from geoweave.llm.main_text import extract, main_text
from geoweave.llm.personal_data import KINDS, SpanField, _training_lines, added_spans, find_personal_data, luhn, pattern_spans


def test_hilbert_keys_visit_every_cell_in_unit_steps():
    for dims, bits in ((2, 3), (3, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), -1).reshape(-1, dims)
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        walk = cells[np.argsort(keys)]
        assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize("clusters", [0, 6])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, clusters):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 64)
    monkeypatch.setattr(neighbours, "WINDOW_ROWS", 32)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 8))
    if clusters:
        x = 0.05 * x + np.eye(8)[rng.integers(0, clusters, 400)]
    x[50:90] = x[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] + [1.0] * 7), (404, [1.0]), rows[60]]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = neighbours.nearest(df, "vec_id % 20 = 0", 5).collect()
    assert len(got) == 20 * 5
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in got}
    for q in range(0, 400, 20):
        scores = np.einsum("ij,j->i", x, x[q])
        scores[q] = -np.inf
        best = np.lexsort((np.arange(400), -scores.round(12)))[:5]
        assert [found[q, k] for k in range(1, 6)] == best.tolist()
    assert neighbours.nearest(df.limit(0), "true").count() == 0


def test_equal_vectors_take_little_memory():
    ids, x = np.arange(8192)[::-1], np.ones((8192, 64))
    tracemalloc.start()
    top = neighbours._top(ids[:2048], x[:2048], ids, x, 20)
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    assert len(top) == 2048 * 20 and top.groupby("query_id")["vec_id"].max().eq(19).all()


def test_labelled_pages_are_read_back():
    for html, text in labelled_pages():
        assert main_text(html) == "\n".join(text)


def test_main_text_of_broken_markup(spark):
    """A made-up page with unclosed tags, a bare <, references and a cut end."""
    page = """<body><nav><a href=x>Home</a></nav><article><h1>T &amp; x</h1><p>First   <b>para</b><br>more. 5 < 6
      <p>Second one, with a <a href="/a>b">link</a> in it.<script>var a = "<p>no</p>";</script>
      <aside>Read also</aside><div class="comments"><p>I liked it a lot</div><p>The end</article><footer>&copy; me</footer"""
    assert main_text(page) == "T & x\nFirst para more. 5 < 6\nSecond one, with a link in it.\nThe end"
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<p></p>",), ("plain",)], "html string")
    assert [r[0] for r in rows.select(extract("html")).collect()] == [main_text(page), "", "", "", "plain"]


@pytest.mark.parametrize(
    "wrapper",
    ['<body class="has-sidebar">', '<html class="main-menu-pinned"><body>', "<body><form>", '<body class="menu"><h1>Site</h1><div class="header">'],
)
def test_names_of_wrappers_do_not_count_against_the_text(wrapper):
    """Made-up pages: what wraps the whole article is no menu or sidebar, what stands beside it is."""
    text = "\n".join(f"Paragraph {i} of the article has a few plain words." for i in range(4))
    article = "<article><p>" + text.replace("\n", "</p><p>") + "</p></article>"
    beside = '<div class="sidebar"><p>Read this too</p></div>'
    assert main_text(f"{wrapper}<nav><a href=x>Home</a></nav>{article}{beside}").removeprefix("Site\n") == text
    comments = '<div class="comments"><ul>' + "<li><p>I liked it a lot and will read it again</p></li>" * 30 + "</ul></div>"
    assert main_text(f"{wrapper}{article}{comments}").removeprefix("Site\n") == text
    assert main_text("<body><nav><ul><li><a href=x>Home</a></li></ul></nav>") == ""


ARTICLE = "<p>The first paragraph of the article.</p><p>And the second one.</p>"


@pytest.mark.parametrize(
    "before",
    [
        "<head><title>T</title><body>",
        "<html><head><meta charset=utf-8><title>T</title><style>p{}</style>",
        "<body><button>Open the menu",
        "<body><div><button><svg><path d=x /></svg>Buy</div>",
        "<body><select><option>one<option>two",
        "<body><object data=x><param name=y>",
        "<body><noscript><img src=x>",
        "<body><button><div>Buy now</div></button><video><p>Too old a browser</p></video>",
        "<body><svg><g><text>drawn</text></g></svg>",
    ],
)
def test_elements_without_an_end_do_not_swallow_the_page(before):
    """Made-up pages; a later element of the same kind that has its end must not end the first one."""
    want = "The first paragraph of the article.\nAnd the second one."
    assert main_text(before + ARTICLE) == want
    assert main_text(before + ARTICLE + "<button>Go</button><select><option>x</select><object>y</object>") == want
    assert main_text("<body>" + ARTICLE + "<script>var a = '<p>no</p>'") == want


def test_adverts_inside_a_line_and_hidden_text_are_left_out():
    """Made-up pages."""
    assert main_text('<p>One two <span class="ad">Buy <span>it</span> now</span>three.<p>Four.') == "One two three.\nFour."
    assert main_text('<p>One <b style="display: none">secret</b>two.</p><div hidden><p>Gone</p></div><p>Three.') == "One two.\nThree."
    assert main_text('<p class="lead hidden md">One <i title="hidden ">two</i>.</p><p>Three <em class="ad">Buy<p>Four.') == "One two.\nThree\nFour."


@pytest.mark.parametrize("part", ["<div>x y", "<table><tr><td>x", "<div></b1>x", "<span class=ad><div>x"])
def test_unclosed_elements_take_linear_time(part):
    main_text("<p>first")  # learns the weights
    start = time.process_time()
    assert main_text(part * 100_000)
    assert time.process_time() - start < 20  # a square law would take many minutes


def test_formulas_stay_in_the_text():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding=tex>x=2</annotation></semantics></math>"
    assert main_text(f"<p>Here {formula} holds &amp; stays.</p>") == "Here x=2 holds & stays."


PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _plain(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == 1 and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == 2 and not (14 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == 3 and not 10 <= len(digits) <= 15:
                continue
            out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_pattern_spans_equal_the_plain_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@+- (%25") for _ in range(rng.randrange(40)))
        assert pattern_spans(text) == _plain(text)


def test_the_field_learns_other_spellings(spark):
    """Held-out digits, and addresses and numbers made up for this test."""
    model = SpanField.fit()
    lines = list(_training_lines(99))
    right = sum({(a, b): k for a, k, b in model.spans(text)} == spans for text, spans in lines)
    assert right >= 0.95 * len(lines)
    text = "ring (415) 555-2671, or ask bob at gmail dot com; not 2021-05-06 10:30"
    assert [(KINDS[k], text[a:b]) for a, k, b in added_spans(text, [], model)] == [
        ("phone", "(415) 555-2671"), ("email", "bob at gmail dot com")
    ]
    rows = spark.createDataFrame([("é me@x.org +1 (212) 555-0134",), (None,), ("",)], "text string")
    got = [r[0] for r in rows.select(find_personal_data("text")).collect()]
    assert [(s["kind"], s["start"], s["end"]) for s in got[0]["base"]] == [("email", 2, 10), ("phone", 11, 28)]
    assert got[0]["added"] == got[1]["base"] == got[2]["base"] == []


def test_spelled_out_addresses_are_found_in_any_case(spark):
    """Addresses made up for this test, in texts without digits or at-signs."""
    spellings = ["jane at example dot com", "jane [at] example [dot] com", "jane(at)example.org"]
    spellings += [f(s) for s in spellings for f in (str.upper, lambda s: s.replace("at", "AT").replace("dot", "DOT"), str.title)]
    rows = spark.createDataFrame([(s, f"please write to {s} for a copy") for s in spellings], "spelling string, text string")
    for r in rows.select("spelling", "text", find_personal_data("text").alias("f")).collect():
        assert [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["f"]["added"]] == [("email", r["spelling"])]


def test_numbers_with_thousands_of_digits_are_no_addresses():
    zeros = "0" * 5000
    text = f"1.2.3.{zeros} and 1.2.3.{'9' * 5000} and {zeros}1.2.3.4"
    found = personal_data.pattern_spans(text)
    assert [text[a:b].lstrip("0") for a, kind, b in found if kind == 1] == ["1.2.3." + zeros, "1.2.3.4"]


def test_searches_skip_to_characters_that_can_begin_a_match():
    # Made up for the test: plain spellings of the same patterns find the same places.
    plain = {
        "_IP": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "_SEED": r"[0-9@]|[(\[]\s?[Aa][Tt]\s?[)\]]|\b[Aa][Tt]\b(?=[^\n]{1,40}\b[Dd][Oo][Tt]\b)",
    }
    rng = random.Random(4)
    parts = ["1", "23", "1.2.3", "456", ".", ".", " ", "@", "at", "At", " at ", "(", "]", "dot", " dot ", "\n", "é", "_", "a"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(5000)]
    for name, pattern in plain.items():
        quick = getattr(personal_data, name)
        assert quick.pattern.startswith("[0-9") and "|" not in quick.pattern.split("(?")[0]
        assert all([m.span() for m in quick.finditer(t)] == [m.span() for m in re.finditer(pattern, t)] for t in texts)
        assert any(quick.search(t) for t in texts)
