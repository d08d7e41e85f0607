"""Word counts under the project's exact tokenising rule.

Lines are split on single U+0020 spaces after trailing spaces are removed
(see :func:`geoweave.functions.text.space_tokens`); tokens keep case,
punctuation, tabs and no-break spaces. Counting is one grouped count,
combined map-side, so frequent words never pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions.text import space_tokens


def tokens(lines: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``keep..., word``."""
    return lines.select(*keep, F.explode(space_tokens(F.col(line))).alias("word"))


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, n`` for every distinct token."""
    return tokens(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_counts_by(lines: DataFrame, by: str, line: str = "line") -> DataFrame:
    """``by, word, n`` for every token of every group."""
    return tokens(lines, line, (by,)).groupBy(by, "word").agg(F.count(F.lit(1)).alias("n"))


def vocabulary_size(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: the number of distinct tokens, the empty token included."""
    return word_counts(lines, line).agg(F.count(F.lit(1)).alias("n"))


def approx_vocabulary_size(lines: DataFrame, line: str = "line", rsd: float = 0.01) -> DataFrame:
    """One row: a HyperLogLog++ estimate of the number of distinct tokens."""
    return tokens(lines, line).agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("n_estimate"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in binary order, with ``position`` from 1."""
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("int").alias("position"), "word", "n"
    )
