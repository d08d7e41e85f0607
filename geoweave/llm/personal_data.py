"""Finding personal data: fixed patterns, and a semi-Markov random field for other spellings.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their
usual form. People also write them in other ways: a phone number without the
country code, an address with "at" spelled out. For these, a semi-Markov
conditional random field (Sarawagi and Cohen, 2004) scores whole candidate spans
of up to 16 tokens by their shape, digits and surroundings, and a dynamic program
chooses boundaries and kinds together. What it finds is added to what the
patterns find; spans that overlap a pattern's span are not added.

The field looks only near digits and at-signs, so ordinary prose costs no more
than one scan. It is trained in a few seconds on the made-up sentences below.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS, MAX_CHARS = 16, 80
COPIES, STEPS = 8, 60

# Made up for training: {kind|span} marks personal data, {-|span} a number that is none.
# Every copy of a sentence gets digits of its own.
SENTENCES = """
please call {phone|(212) 555-0134} after six
my number is {phone|212-555-0134} if you are late
phone {phone|212.555.0134} or come by
tel {phone|0212 555 0134} ask for the manager
reach us at {phone|(0212) 555-0134}, we are open daily
mobile: {phone|0170 5550134}
the office ({phone|212 555 0134}) is closed on friday
fax {phone|+49 30 / 555 01 34} or post
write to {email|jane.doe at example dot com} for a copy
mail {email|jane [at] example [dot] org} about the room
ask {email|jane at example dot com}; she knows
or write to {email|doe at mail dot example dot org}, she reads it
contact {email|j.doe (at) mail.example.net} with questions
send it to {email|jane.doe @ example.com} today
my address is {email|jane(at)example.org} as before
paid with card {card|4000.0000.0000.0002} on monday
card number {card|4000/0000/0000/0002} expires soon
visa {card|4000_0000_0000_0002} was charged
the server {ip|10 . 20 . 30 . 40} did not answer
blocked host {ip|10[.]20[.]30[.]40} again
connect to {ip|10(.)20(.)30(.)40} first
order {-|4000 0000 0000 0001} was shipped
the {-|4000000000000001} the of and
it happened on {-|2019-04-12 10:45:30} in the morning
built {-|1998-2004} and again {-|2010-2014} by the town
version {-|10.4.2019.3341} of the tool
pages {-|120-134, 150-163} of the book
about {-|1 250 000} people and {-|3 400 000} trees
invoice {-|2020-000123-45} is open
isbn {-|978-3-16-148410-0} in the shop
see {-|@ 12:30} or {-|3 @ 5 each} at the market
follow {-|@jane_doe} or {-|@town99} for news
token {-|24be64439e3e49cf46b2d7c90f3602a3} was revoked
he was at home dot and dash
we met at noon with 12 friends
the ratio was {-|0.7312345 to 0.8123456} in {-|2015}
room {-|1204567} on floor {-|12}
between {-|51.5074, 0.1278} and {-|48.8566, 2.3522}
"""

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Patterns that begin with a set of characters skip all others quickly, so what must stand before is checked after the first one.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# A digit or at-sign, "at" in brackets, or the word "at" with the word "dot" soon after it.
_SEED = re.compile(
    r"[0-9@(\[Aa](?:(?<=[0-9@])|(?<=[(\[])\s?[Aa][Tt]\s?[)\]]|(?<=[Aa])[Tt]\b(?<!\w[Aa][Tt])(?=[^\n]{1,40}\b[Dd][Oo][Tt]\b))"
)
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_")


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd = digits[-1::-2]
    even = digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, looking outwards from each at-sign."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(free, at + 1))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed patterns' matches, sorted."""
    out = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                out.append((m.start(), 3, m.end()))
    return sorted(out)


def _candidates(text: str) -> tuple[list[re.Match], list[tuple[int, int, list[str]]]]:
    """Tokens of a stretch of text, and the spans worth scoring: first token, token after the last, features."""
    tokens = list(_TOKEN.finditer(text))
    words = [t[0].lower() for t in tokens]
    digits = [0, *accumulate(len(w) if w.isdecimal() and w.isascii() else 0 for w in words)]
    signs = [0, *accumulate(w in ("@", "at") for w in words)]
    out = []
    for i, first in enumerate(tokens):
        if not (words[i].isalnum() or words[i] in "+("):
            continue
        for j in range(i + 1, min(i + MAX_TOKENS, len(tokens)) + 1):
            n = digits[j] - digits[i]
            if n > 19 or tokens[j - 1].end() - first.start() > MAX_CHARS:
                break
            sign = signs[j] > signs[i]
            if not words[j - 1].isalnum() or not (7 <= n or sign and j > i + 2 or n >= 4 and j >= i + 7):
                continue
            span = text[first.start() : tokens[j - 1].end()]
            if "\n" in span:
                break
            out.append((i, j, _features(span, n, sign, words[i - 1] if i else "^", words[j] if j < len(words) else "$")))
    return tokens, out


def _features(span: str, n_digits: int, sign: bool, before: str, after: str) -> list[str]:
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", span))
    short = re.sub(r"9+", "9", shape)
    numbers = re.findall(r"[0-9]+", span)
    letters = sum(c.isalpha() for c in span)
    out = [
        "any", f"digits={n_digits}", f"shape={shape[:40]}", f"short={short[:40]}", f"before={before}", f"after={after}",
        f"groups={len(numbers)}", f"letters={letters > 0}", f"sign={sign}", f"marks={''.join(sorted(set(short) - set('9a ')))}",
        f"longest={min(max(map(len, numbers), default=0), 9)}",
    ]
    if 14 <= n_digits <= 19 and not letters:
        out.append(f"check digit={luhn(''.join(numbers))}")
    if len(numbers) == 4 and not letters:
        out.append(f"octets={all(len(x) < 4 and int(x) < 256 for x in numbers)}")
    if sign:
        local = re.split(r"\s*[(\[]?\s?(?:@|\bat\b)", span, maxsplit=1, flags=re.I)[0]
        out.append(f"words before the sign={min(len(local.split()), 3)}")
        out.append(f"address={bool(re.search(r'(@|at)[^a-z0-9]*[a-z0-9-]+[^a-z0-9]*(dot|[.])[^a-z0-9]*[a-z]{2,}$', span.lower()))}")
    return out


def _training_lines(seed: int) -> Iterator[tuple[str, dict[tuple[int, int], int]]]:
    rng = np.random.default_rng(seed)
    for line in SENTENCES.strip().splitlines() * COPIES:
        text, spans = "", {}
        for i, part in enumerate(re.split(r"[{}]", line)):
            if i % 2:
                kind, _, part = part.partition("|")
                new = [str(rng.integers(10 if kind != "ip" else 3)) if c.isdigit() else c for c in part]
                at = [k for k, c in enumerate(part) if c.isdigit()]
                if len(at) >= 14 and at:
                    right = next(d for d in "0123456789" if luhn("".join(new[k] for k in at[:-1]) + d))
                    new[at[-1]] = right if kind == "card" else str((int(right) + 1 + int(rng.integers(9))) % 10)
                part = "".join(new)
                if kind != "-":
                    spans[len(text), len(text) + len(part)] = KINDS.index(kind)
            text += part
        yield text, spans


class SpanField:
    """Semi-Markov conditional random field over token spans; a token outside every span scores 0."""

    def __init__(self, number: dict[str, int], weights: np.ndarray):
        self.number, self.weights = number, weights

    @classmethod
    def fit(cls, seed: int = 3) -> SpanField:
        """Weights with the highest penalised likelihood of the training sentences, by gradient steps."""
        number: dict[str, int] = {}
        lines, members, owner, gold = [], [], [], []
        for text, spans in _training_lines(seed):
            tokens, found = _candidates(text)
            start = len(gold)
            for i, j, names in found:
                members += [number.setdefault(n, len(number)) for n in names]
                owner += [len(gold)] * len(names)
                gold.append(spans.get((tokens[i].start(), tokens[j - 1].end()), -1))
            lines.append((len(tokens), [(i, j) for i, j, _ in found], start))
        members, owner, gold = np.array(members), np.array(owner), np.array(gold)
        truth = (gold[:, None] == np.arange(len(KINDS))).astype(float)
        weights, squares = np.zeros((len(number), len(KINDS))), 1e-6
        for _ in range(STEPS):
            scores = np.zeros(truth.shape)
            np.add.at(scores, owner, weights[members])
            expected = np.concatenate([_marginals(n, spans, scores[at : at + len(spans)]) for n, spans, at in lines])
            gradient = np.zeros(weights.shape)
            np.add.at(gradient, members, (truth - expected)[owner])
            gradient -= 0.05 * weights
            squares = squares + gradient**2
            weights = weights + 0.5 * gradient / np.sqrt(squares)
        return cls(number, weights)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, kind, end)`` of the best segmentation of a stretch of text."""
        tokens, found = _candidates(text)
        best: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(tokens) + 1)
        ending: dict[int, list[tuple[int, int, float]]] = {}
        for i, j, names in found:
            scores = self.weights[[self.number[n] for n in names if n in self.number]].sum(0)
            kind = int(scores.argmax())
            if scores[kind] > 0:
                ending.setdefault(j, []).append((i, kind, float(scores[kind])))
        for j in range(1, len(tokens) + 1):
            best[j] = (best[j - 1][0], None)
            for i, kind, score in ending.get(j, ()):
                if best[i][0] + score > best[j][0]:
                    best[j] = (best[i][0] + score, (i, kind))
        out, j = [], len(tokens)
        while j > 0:
            step = best[j][1]
            if step is None:
                j -= 1
            else:
                out.append((tokens[step[0]].start(), step[1], tokens[j - 1].end()))
                j = step[0]
        return out[::-1]


def _marginals(n_tokens: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of each span and kind over all segmentations, by the forward-backward sums."""
    if not spans:
        return scores
    total = np.logaddexp.reduce(scores, axis=1)
    forward, backward = np.zeros(n_tokens + 1), np.zeros(n_tokens + 1)
    ends: dict[int, list[int]] = {}
    starts: dict[int, list[int]] = {}
    for k, (i, j) in enumerate(spans):
        ends.setdefault(j, []).append(k)
        starts.setdefault(i, []).append(k)
    for j in range(1, n_tokens + 1):
        forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[spans[k][0]] + total[k] for k in ends.get(j, ()))])
    for i in range(n_tokens - 1, -1, -1):
        backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[spans[k][1]] + total[k] for k in starts.get(i, ()))])
    at = np.array(spans)
    return np.exp(forward[at[:, 0], None] + scores + backward[at[:, 1], None] - forward[-1])


def _stretches(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Stretches of text around digits and at-signs outside the patterns' spans, whole words at both ends."""
    start = end = -1
    known = iter(taken)
    span = next(known, None)
    for m in _SEED.finditer(text):
        at = m.start()
        while span and span[2] <= at:
            span = next(known, None)
        if span and span[0] <= at:
            continue
        if end >= 0 and at > end:
            yield start, end
            start = -1
        if start < 0:
            start = max(text.rfind(" ", 0, max(at - 40, 0)) + 1, at - 80, 0)
        after = text.find(" ", at + 40, at + 80)
        end = after if after >= 0 else min(at + 80, len(text))
    if start >= 0:
        yield start, end


def added_spans(text: str, taken: list[tuple[int, int, int]], model: SpanField) -> list[tuple[int, int, int]]:
    """Spans that only the field finds."""
    out = []
    for start, end in _stretches(text, taken):
        part = text[start:end]
        if sum(c.isdecimal() for c in part) < 4 and "@" not in part and "at" not in part.lower():
            continue
        for a, kind, b in model.spans(part):
            a, b = a + start, b + start
            if not any(x < b and a < y for x, _, y in taken) and not any(x < b and a < y for x, _, y in out):
                out.append((a, kind, b))
    return out


def find_personal_data(text: str | Column) -> Column:
    """Spans of personal data: a struct of two arrays, ``base`` (patterns) and ``added`` (the field).

    Each span is ``kind, start, end`` in code points, end exclusive, sorted by
    start and then in the order of :data:`KINDS`. Null and empty texts have none.
    """
    model = SpanField.fit()

    @F.pandas_udf("base array<struct<kind:string,start:int,end:int>>, added array<struct<kind:string,start:int,end:int>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        name = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(spans)]
        rows = []
        for text in texts:
            base = pattern_spans(text) if text else []
            rows.append((name(base), name(added_spans(text, base, model)) if text else []))
        return pd.DataFrame(rows, columns=["base", "added"])

    return find(text)
