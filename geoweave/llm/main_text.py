"""Main text of web pages as the maximum-scoring contiguous region.

A page is read as a sequence of words and tags. Words score positive and tags
negative, and a word counts for less, or against, where the names around it
(tags, classes and ids, links) belong to menus, adverts, comments and the like.
How much each name counts is learned from labelled pages. Names of an element
that wraps the whole text, such as ``<body class="has-sidebar">``, tell the text
from nothing and do not count against it. One scan finds the
contiguous region with the highest sum. The innermost element around that region
is the article, so that its short first and last paragraphs are not cut off;
blocks inside it that score against the text are left out. So is what hidden
elements hold, and elements inside a line whose names are those of adverts and
the like, such as ``<span class="ad">``.

The work is linear in a page's length, whatever its markup looks like: unclosed
tags, missing ends and bare ``<`` are read as browsers would.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from geoweave.llm.labelled_pages import labelled_pages

TAG_SCORE = -0.5
# Log-odds below which a name stands against main text.
AGAINST = -1.5
# An element that holds most of the page's words is no wrapper but, say, a long
# comment section if there is text outside it of at least this share of its words.
LEAST_TEXT_OUTSIDE = 0.05

_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"  # comment, perhaps unclosed
    r"|<[!?][^>]*(?:>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|$)"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attributes2>[^>]*)(?:>|$)",  # with an unclosed quote
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_UNSEEN = re.compile(r"""\sstyle\s*=\s*["']?[^"'>]*display\s*:\s*none""", re.I)
_HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)", re.I)
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that hold no markup, only characters up to their own end tag; without one, up to the end of the page.
RAW = frozenset("script style title textarea iframe".split())
# Other elements whose content is no text, those that never hold any, and those
# that stay inside a line of text, formulas among them.
SILENT = frozenset("noscript template object svg select optgroup option button canvas video audio".split())
EMPTY = frozenset(
    "area base col embed hr img input link meta param source track "
    "circle ellipse image line path polygon polyline rect stop use".split()
)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output "
    "progress q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr "
    "math annotation annotation-xml maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded "
    "mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
    "none semantics".split()
)
_ANNOTATION_STOP = re.compile(r"</?(?:annotation(?:-xml)?|math)\b", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a following block ends by itself.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())


@dataclass
class Element:
    """A block element: its own names, and the number of the element around it, -1 for none."""

    tag: str
    parent: int
    names: frozenset[str]


@dataclass
class Block:
    """A run of text between block tags: its pieces and the number of the innermost element around it, -1 for none."""

    inside: int
    tags: int
    pieces: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.pieces)).split())


def _hidden(attributes: str) -> bool:
    """Whether an element is not shown; a class of the name ``hidden`` may mean anything."""
    return bool(_UNSEEN.search(attributes) or "hidden" in attributes.lower() and _HIDDEN.search(_QUOTED.sub("", attributes)))


def _names(tag: str, attributes: str) -> frozenset[str]:
    """Tag name, and the words of class, id and role, in lower case."""
    words = [w.lower() for m in _NAMES.finditer(attributes) for w in _WORD.findall(m[1] or m[2] or m[3] or "")]
    return frozenset([f"<{tag}>", *words])


def blocks(html: str, unwanted: frozenset[str] = frozenset()) -> tuple[list[Element], list[Block]]:
    """The block elements and the text blocks of a page, both in order.

    What a silent or hidden element holds is dropped at its end tag. If that is
    missing, only the text before the next block tag is taken for the element's own.
    The same goes for elements inside a line that have an ``unwanted`` name.
    """
    elements: list[Element] = []
    out: list[Block] = []
    # Block elements around the position; for silent ones also what to go back to at their end tag.
    open_: list[tuple[str, int, tuple[int, int, bool] | None]] = []
    opened = Counter()  # how many elements of each tag are open
    tags, at, links, block, silent = 0, 0, 0, None, False
    muted, depth = "", 0  # tag of an unwanted element inside the line, and how many of that tag are open in it

    def add(text: str) -> None:
        nonlocal block, tags
        if silent or muted:
            return
        if block is None:
            if not text.strip():
                return
            block, tags = Block(open_[-1][1] if open_ else -1, tags), 0
            out.append(block)
        block.pieces.append(text)
        block.linked += len(text.split()) if links else 0

    while at < len(html):
        start = html.find("<", at)
        m = _MARKUP.match(html, start) if start >= 0 else None
        if m is None:  # no markup here: a bare < is text
            stop = len(html) if start < 0 else start + 1
            add(html[at:stop])
            at = stop
            continue
        if start > at:
            add(html[at:start])
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        tags += 1
        end = bool(m["end"] or m["end2"])
        attributes = m["attributes"] or m["attributes2"] or ""
        if tag in INLINE:
            if muted:
                depth += (tag == muted) * (-1 if end else 1)
                muted = muted if depth else ""
            elif not end and tag not in EMPTY and attributes and not attributes.endswith("/"):
                if _hidden(attributes) or not unwanted.isdisjoint(_names(tag, attributes)):
                    muted, depth = tag, 1
            if tag == "a":
                links = 0 if end else 1
            elif tag in ("br", "mtd", "mspace"):
                add(" ")
            elif tag.startswith("annotation") and not end:  # a formula's source, not shown
                stop = _ANNOTATION_STOP.search(html, at)
                at = stop.start() if stop else at
            continue
        if end:
            block, links, silent, muted = None, links if tag in SILENT else 0, False, ""
            while opened[tag]:
                last, _, before = open_.pop()
                opened[last] -= 1
                if last == tag:
                    if before:
                        n, tags, silent = before
                        del out[n:]
                    break
            continue
        if tag in RAW:
            if not attributes.endswith("/"):
                stop = re.compile(rf"</{tag}\b[^>]*(?:>|$)", re.I).search(html, at)
                at = stop.end() if stop else len(html)
            if tag in ("textarea", "iframe"):
                block = None
            continue
        block, muted = None, ""
        if tag in SILENT and attributes.endswith("/"):
            continue
        if tag not in SILENT:
            links = 0
        if tag in EMPTY or tag == "head":  # the head's text lies in silent elements, and its end may be left out
            continue
        while open_ and open_[-1][0] in CLOSES_ITSELF and (open_[-1][0] == tag or open_[-1][0] == "p" and tag not in SILENT):
            opened[open_.pop()[0]] -= 1
        elements.append(Element(tag, open_[-1][1] if open_ else -1, _names(tag, attributes)))
        drops = tag in SILENT or _hidden(attributes)
        open_.append((tag, len(elements) - 1, (len(out), tags, silent) if drops else None))
        opened[tag] += 1
        silent = drops
    return elements, out


def _wrappers(elements: list[Element], found: list[Block], words: list[int]) -> dict[int, int]:
    """Elements that hold most of the page's words outside links, each inside the one before, with those words."""
    held = [0] * len(elements)
    total = 0
    for b, n in zip(found, words):
        total += max(n - b.linked, 0)
        if b.inside >= 0:
            held[b.inside] += max(n - b.linked, 0)
    for i in range(len(elements) - 1, -1, -1):
        if elements[i].parent >= 0:
            held[elements[i].parent] += held[i]
    return {i: n for i, n in enumerate(held) if 2 * n > total}


@lru_cache(maxsize=1)
def name_weights() -> dict[str, float]:
    """Log-odds of each name to stand around main text rather than other text, from the labelled pages."""
    main, other = Counter(), Counter()
    for html, text in labelled_pages():
        wanted = set(text)
        elements, found = blocks(html)
        wrappers = _wrappers(elements, found, [len(b.text().split()) for b in found])
        for b in found:
            names, i = frozenset(), b.inside
            while i >= 0:
                names, i = names if i in wrappers else names | elements[i].names, elements[i].parent
            (main if b.text() in wanted else other).update(names | ({"link"} if b.linked else set()))
    return {n: math.log((main[n] + 0.1) / (other[n] + 0.1)) for n in main | other}


@lru_cache(maxsize=1)
def unwanted_names() -> frozenset[str]:
    """Words of class, id and role that stand against main text."""
    return frozenset(n for n, weight in name_weights().items() if weight < AGAINST and n.isalpha() and n != "link")


def _word_scores(elements: list[Element], found: list[Block], words: list[int]) -> list[float]:
    """Score of one word of each block: from the strongest names against it and for it, and its share of links."""
    weights = name_weights()
    wrappers = _wrappers(elements, found, words)
    doubtful: list[int] = []  # words in each wrapper with a name against its text
    around = []  # per element: strongest name for its text, whether one is against it, doubtful wrappers so far
    for i, e in enumerate(elements):
        best, against, depth = around[e.parent] if e.parent >= 0 else (0.0, False, 0)
        known = [weights.get(n, 0.0) for n in e.names]
        if min(known) < AGAINST:
            if i in wrappers:
                doubtful.append(wrappers[i])
                depth += 1
            else:
                against = True
        around.append((max(best, *known), against, depth))
    scores, depths, text = [], [], [0] * (len(doubtful) + 1)
    for b, n in zip(found, words):
        best, against, depth = around[b.inside] if b.inside >= 0 else (0.0, False, 0)
        scores.append(1.0 if not against and (2 * b.linked <= n or best > 1.5) else -1.0)
        depths.append(depth)
        if scores[-1] > 0 and best > 0 and elements[b.inside].tag not in HEADINGS:
            text[depth] += n
    outside = accumulate(text)
    deepest = next((i for i, (n, held) in enumerate(zip(outside, doubtful)) if n >= LEAST_TEXT_OUTSIDE * held), len(doubtful))
    return [s if depth <= deepest else -1.0 for s, depth in zip(scores, depths)]


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, one a line; empty if there is none."""
    elements, every = blocks(html or "", unwanted_names())
    found = [(b, text) for b in every if (text := b.text())]
    words = [len(text.split()) for _, text in found]
    scores = _word_scores(elements, [b for b, _ in found], words)
    best, best_from, best_to = 0.0, 0, 0
    total, start = 0.0, 0
    for i, ((b, _), n, score) in enumerate(zip(found, words, scores)):
        if total <= 0:
            total, start = 0.0, i
        else:
            total += TAG_SCORE * b.tags
        total += n * score
        if total > best:
            best, best_from, best_to = total, start, i + 1
    if not best_to:
        return ""
    around, last = found[best_from][0].inside, found[best_to - 1][0].inside
    while around != last:  # the later one cannot be around the earlier one
        around, last = min(around, last), elements[max(around, last)].parent
    if best_to - best_from == 1 and around >= 0:  # one block: its element's neighbours belong to it
        around = elements[around].parent
    within = []
    for i, e in enumerate(elements):
        within.append(i == around or e.parent >= 0 and within[e.parent])
    return "\n".join(text for (b, text), s in zip(found, scores) if s > 0 and (around < 0 or b.inside >= 0 and within[b.inside]))


def extract(html: str | Column) -> Column:
    """Main text of an HTML column: a string, empty for null, for empty pages and where nothing scores."""

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return text(html)
