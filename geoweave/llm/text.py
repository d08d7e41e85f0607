"""What the operators agree on about texts, and the columns they read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space; everything else belongs to a word. ``bytes.split()`` and
# ``bytes.strip()`` of Python use the same six characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def document_key(docs: DataFrame) -> dict[str, Column]:
    """Columns ``doc key`` and ``by text``, never null, that tell documents apart.

    A document is known by its ``doc_id``, and ``by text`` is 0. One whose id is
    null is known by two hashes of its text, so such documents with equal texts
    count as repeated rows of one document.
    """
    kind = "string" if docs.schema["doc_id"].dataType.typeName() == "string" else "bigint"
    text = F.coalesce("text", F.lit(""))
    again = F.xxhash64(F.lit(1), text).bitwiseOR(F.lit(1))
    return {
        "doc key": F.coalesce(F.col("doc_id").cast(kind), F.xxhash64(text).cast(kind)),
        "by text": F.when(F.col("doc_id").isNull(), again).otherwise(F.lit(0)).cast("bigint"),
    }
