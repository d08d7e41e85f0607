"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch holds signed document rows: ``+1`` inserts a document, ``-1`` takes
one away, and a revised document is its old row with ``-1`` and its new one
with ``+1``. Only additive totals of the batch are stored, so the state stays
small however many documents come, and current totals are the sum over all
committed batches.

A batch's totals are written to a folder of their own first. One small
marker file, created atomically under the batch's name, then makes them count.
A batch that failed half-way has no marker and is invisible; a batch that is
sent again finds its marker and changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm.encoding import encoder
from geoweave.session import fs_list, fs_touch

KEYS = ("source", "lang", "tokenizer")
TOTALS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def token_count(text: str | Column, tokenizer: Broadcast) -> Column:
    """Number of token ids of a text; 0 for null."""

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        ids = encoder(tokenizer).ids
        return pd.Series([len(ids(t)) // 4 if t else 0 for t in texts], dtype="int64")

    return count(text)


class TokenRollup:
    """Additive token totals under ``path``, a folder on shared storage."""

    def __init__(self, spark: SparkSession, path: str, tokenizers: Mapping[str, Broadcast]):
        self.spark, self.path, self.tokenizers = spark, path.rstrip("/"), dict(tokenizers)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Add a batch of ``source, lang, text`` rows with an optional ``sign``; False if it was committed before.

        Without ``sign`` every row is an insert. Null texts count as documents
        without tokens, null sources and languages are groups of their own,
        repeated rows count as often as they come, other columns are ignored,
        and an empty batch is committed without changing anything.
        """
        if not batch_id or "/" in batch_id or "@" in batch_id:
            raise ValueError("batch_id names a file: it may not be empty or hold / or @")
        if batch_id in self._committed():
            return False
        sign = F.col("sign") if "sign" in changes.columns else F.lit(1)
        parts = None
        for version, tokenizer in self.tokenizers.items():
            part = (
                changes.select("source", "lang", sign.cast("bigint").alias("sign"), token_count("text", tokenizer).alias("n"))
                .groupBy("source", "lang", F.lit(version).alias("tokenizer"))
                .agg(F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n")).alias("n_tokens"))
            )
            parts = part if parts is None else parts.unionByName(part)
        data = uuid.uuid4().hex
        parts.write.parquet(f"{self.path}/data/{data}")
        return self._mark(batch_id, data)

    def _committed(self) -> dict[str, str]:
        """Data folder of each committed batch: the first marker of a batch counts."""
        found: dict[str, str] = {}
        for name in sorted(fs_list(self.spark, f"{self.path}/commits")):
            batch, _, data = name.partition("@")
            found.setdefault(batch, data)
        return found

    def _mark(self, batch_id: str, data: str) -> bool:
        fs_touch(self.spark, f"{self.path}/commits/{batch_id}@{data}")
        return self._committed()[batch_id] == data

    def totals(self) -> DataFrame:
        """Current ``source, lang, tokenizer, n_docs, n_tokens``; groups that fell to zero are left out."""
        folders = [f"{self.path}/data/{d}" for d in self._committed().values()]
        if not folders:
            return self.spark.createDataFrame([], TOTALS)
        out = self.spark.read.schema(TOTALS).parquet(*folders).groupBy(*KEYS).agg(
            F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")
        )
        return out.where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0))
