"""Queries over the text corpus: exact word counts and vocabulary."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import text as T
from geoweave.session import load_table, output_path
from geoweave.sources.edge_lists import write_table

log = logging.getLogger(__name__)


def _lines(spark, folder) -> DataFrame:
    return load_table(spark, folder, "corpus_lines")


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count every space-separated token, write the counts and report the vocabulary size."""
    counts = write_table(T.word_counts(_lines(spark, folder)), output_path(spark, "word_counts"))
    log.info("Total words: %d", counts.count())
    return counts


def vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct tokens."""
    return T.vocabulary_size(_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent tokens."""
    return T.top_words(T.word_counts(_lines(spark, folder)))


def word_counts_by_work(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per work."""
    return T.word_counts_by(_lines(spark, folder), "work_id")


def word_counts_by_line_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of speaker lines (capitals and no small letters) and of all other lines."""
    speaker = F.regexp_like("line", F.lit(r"\p{Lu}")) & ~F.regexp_like("line", F.lit(r"\p{Ll}"))
    lines = _lines(spark, folder).select("line", F.when(speaker, "speaker").otherwise("other").alias("kind"))
    return T.word_counts_by(lines, "kind")


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tokens, within about one percent."""
    return T.approx_vocabulary_size(_lines(spark, folder))


# ---------------------------------------------------------------------------
# The same results in plain SQL over the raw tables (DuckDB dialect).

_TOKENS = """
tok AS (
  SELECT work_id, line, unnest(CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM corpus_lines
)"""

TOKEN_COUNTS_SQL = f"WITH {_TOKENS} SELECT word, count(*) AS n FROM tok GROUP BY word"

DISTINCT_TOKENS_SQL = f"WITH {_TOKENS} SELECT count(DISTINCT word) AS n FROM tok"

TOP_TOKENS_SQL = f"""
WITH {_TOKENS}, c AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS position, word, n
FROM c ORDER BY n DESC, word LIMIT 100
"""

TOKEN_COUNTS_BY_WORK_SQL = f"WITH {_TOKENS} SELECT work_id, word, count(*) AS n FROM tok GROUP BY work_id, word"

TOKEN_COUNTS_BY_LINE_KIND_SQL = f"""
WITH {_TOKENS}
SELECT CASE WHEN regexp_matches(line, '\\p{{Lu}}') AND NOT regexp_matches(line, '\\p{{Ll}}')
            THEN 'speaker' ELSE 'other' END AS kind, word, count(*) AS n
FROM tok GROUP BY ALL
"""
