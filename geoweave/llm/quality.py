"""Quality rules for documents: fixed limits, and an isolation forest over rule statistics.

Every text is reduced to a few counts, such as symbols, repeated phrases and
capitals. Two fixed limits reject texts that are too short or mostly repeat
themselves. For the others, an isolation forest (Liu, Ting and Zhou, 2008)
measures how unusual the mix of statistics is: random splits separate an odd
document from the rest after few steps. Labelled documents set the path length
below which a document is rejected.

Each tree splits a few hundred rows of its own, as the method asks; the threshold
comes from the scores of all labelled documents, and every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import ensure_checkpoint_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES, TREE_ROWS, TREE_DEPTH = 200, 512, 12
MAX_GOOD_LOSS = 0.002  # share of the good labelled documents that the threshold may reject

STATISTICS = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lines bigint, n_upper bigint, n_digits bigint, n_marks bigint"
)
_SPACE, _SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"
_UPPER, _DIGITS, _MARKS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?=_~^\\{}[]@+/"


def _repeat_words(words: list[bytes]) -> int:
    """Words inside three-word windows that come at least twice."""
    if len(words) < 4:
        return 0
    number = dict(zip(words, range(len(words))))  # the place where each word comes last
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    if len(words) < 1 << 21:
        windows = (ids[:-2] << 42) | (ids[1:-1] << 21) | ids[2:]
    else:
        pairs = np.unique(ids[:-1] * len(words) + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * len(words) + ids[2:]
    in_order = np.sort(windows)
    repeated = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(repeated):
        return 0
    again = np.isin(windows, repeated)
    inside = np.zeros(len(words), bool)
    for i in range(3):
        inside[i : i + len(again)] |= again
    return int(inside.sum())


def _statistics(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    count = lambda chars: len(data) - len(data.translate(None, chars))
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words), len(text or "") - count(_SPACE), count(_SYMBOLS), len(lines) - len(set(lines)),
        _repeat_words(words), len(lines), count(_UPPER), count(_DIGITS), count(_MARKS),
    )


def rule_statistics(text: str | Column) -> Column:
    """Counts of a text, all 0 for null; the fields of :data:`STATISTICS`."""

    @F.pandas_udf(STATISTICS)
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_statistics(t) for t in texts], columns=[c.split()[0] for c in STATISTICS.split(", ")])

    return count(text)


# How much of a text ordinary writing gives to each statistic, as a share of its
# characters, lines or words. The forest sees what lies above, so that small
# differences between ordinary texts do not look unusual.
ORDINARY = {"n_symbols": 0.02, "n_upper": 0.15, "n_digits": 0.25, "n_marks": 0.1, "n_dup_lines": 0.5}


def features(s: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: shares above the ordinary ones, whatever a text's length."""
    of = {"n_dup_lines": "n_lines", "n_repeat_words": "n_words"}
    shares = [s[c] / s[of.get(c, "word_chars")].clip(lower=1) for c in ORDINARY]
    return np.stack([(x - usual).clip(lower=0).to_numpy(np.float64) for x, usual in zip(shares, ORDINARY.values())], axis=1)


def _mean_path(n: np.ndarray | float) -> np.ndarray:
    """Mean steps to separate one of ``n`` rows in a random tree."""
    n = np.maximum(np.asarray(n, np.float64), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, np.where(n > 1, 1.0, 0.0))


@dataclass
class Forest:
    """Random trees as arrays: a node's feature (-1: leaf), its split, its left child (the right one follows), its path."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    path: np.ndarray
    scale: float

    @classmethod
    def fit(cls, x: np.ndarray, seed: int = 1) -> Forest:
        rng = np.random.default_rng(seed)
        trees = []
        for _ in range(TREES):
            rows = x[rng.choice(len(x), min(TREE_ROWS, len(x)), replace=False)]
            nodes, todo = [[-1, 0.0, 0, 0.0]], [(0, rows, 0)]
            while todo:
                at, part, depth = todo.pop()
                low, high = part.min(0), part.max(0)
                usable = np.flatnonzero(high > low)
                if depth == TREE_DEPTH or len(part) < 2 or not len(usable):
                    nodes[at][3] = depth + float(_mean_path(len(part)))
                    continue
                f = rng.choice(usable)
                cut = rng.uniform(low[f], high[f])
                left = part[:, f] <= cut
                nodes[at] = [f, cut, len(nodes), 0.0]
                todo += [(len(nodes), part[left], depth + 1), (len(nodes) + 1, part[~left], depth + 1)]
                nodes += [[-1, 0.0, 0, 0.0], [-1, 0.0, 0, 0.0]]
            trees.append(nodes)
        size = max(map(len, trees))
        table = np.array([t + [[-1, 0.0, 0, 0.0]] * (size - len(t)) for t in trees])
        scale = float(_mean_path(min(TREE_ROWS, len(x)))) or 1.0
        return cls(table[..., 0].astype(np.int64), table[..., 1], table[..., 2].astype(np.int64), table[..., 3], scale)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1 of each row: high when few splits isolate it.

        Ordinary texts have no share above the usual ones, so many rows are equal; each kind goes through the trees once.
        """
        x, kind = np.unique(x, axis=0, return_inverse=True)
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, split, child, path in zip(self.feature, self.split, self.child, self.path):
            at = np.zeros(len(x), np.int64)
            for _ in range(TREE_DEPTH):
                f = feature[at]
                at = np.where(f < 0, at, child[at] + (x[rows, f] > split[at]))
            total += path[at]
        return (2.0 ** (-total / len(self.feature) / self.scale))[kind]


def threshold(scored: DataFrame, max_good_loss: float = MAX_GOOD_LOSS) -> float:
    """Score above which to reject; infinite without rows of both kinds or a bad row to catch.

    ``scored``: ``quality`` (1 good), ``score``. At most that share of the good rows
    lies above. The threshold stands half-way between the highest good row that is
    kept and the next bad one.
    """
    good = F.coalesce(F.col("quality") == 1, F.lit(False))
    n_good = scored.where(good).count()
    if not n_good:
        return float("inf")
    above = scored.where(good).orderBy(F.desc("score")).limit(int(n_good * max_good_loss) + 1)
    highest = above.agg(F.min("score")).first()[0]
    caught = scored.where(~good & (F.col("score") > highest)).agg(F.min("score")).first()[0]
    return float("inf") if caught is None else (highest + caught) / 2


def fit(docs: DataFrame, labels: DataFrame, tree_rows: int = TREES * TREE_ROWS) -> tuple[Forest | None, float]:
    """Forest and rejection threshold from the labelled documents.

    ``labels``: ``doc_id, quality`` (1 good, 0 bad). The trees draw their rows from the
    first ``tree_rows`` by a hash of their id, by default as many as all trees take
    together; the threshold counts every labelled row. A document with several labels
    counts as bad if one of them is. Without labelled documents nothing is rejected.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    # Only the statistics are joined to the labels, so no text is shuffled.
    # Short texts go after the checkpoint: a filter before it would count every text a second time.
    counted = docs.select("doc_id", rule_statistics("text").alias("s")).select("doc_id", "s.*")
    counted = counted.join(known, "doc_id").checkpoint().where(F.col("n_words") >= MIN_WORDS)
    found = counted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(tree_rows).toPandas().sort_values("doc_id", kind="stable")
    if found.empty:
        return None, float("inf")
    forest = Forest.fit(features(found))
    names = [c.split()[0] for c in STATISTICS.split(", ")]

    @F.pandas_udf("double")
    def score(s: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.score(features(s)))

    return forest, threshold(counted.select("quality", score(F.struct(*names)).alias("score")))


def _verdict(docs: DataFrame, labels: DataFrame) -> Column:
    """Statistics of ``text`` and the verdict on it, by limits learned from the labelled rows of ``docs``."""
    forest, limit = fit(docs, labels)

    @F.pandas_udf(STATISTICS + ", base_failed boolean, score double, kept boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        s = pd.DataFrame([_statistics(t) for t in texts], columns=[c.split()[0] for c in STATISTICS.split(", ")])
        s["base_failed"] = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
        s["score"] = forest.score(features(s)) if forest is not None and len(s) else 0.0
        s["kept"] = ~s["base_failed"] & (s["score"] <= limit)
        return s

    return judge("text")


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``rules``: the text's statistics, ``base_failed``, the anomaly ``score`` and the verdict ``kept``.

    A text fails the fixed limits with fewer than 50 words or when more than half of
    its words lie in repeated three-word windows. Others are kept unless the forest
    scores them above the threshold. Null texts have no words and fail. Every row is
    judged by itself, so repeated rows agree. All columns pass unchanged, but for one
    named ``rules``, which gives way.
    """
    return docs.withColumn("rules", _verdict(docs, labels))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return docs.where(_verdict(docs, labels)["kept"])
