"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents. All but the last
return the columns of the ``documents`` table. ``folder`` holds the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import line_dedup, mixing, packing, quality, simhash
from geoweave.llm.encoding import read_tokenizer
from geoweave.session import load_table, output_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, load_table(spark, folder, "labels"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that other documents keep, and their new length."""
    out = line_dedup.drop_shared_lines(docs, with_counts=False)
    return out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: three-word shingles, at most two bits apart."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the sources' target proportions; a document may come up to three times."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their token ids, laid out in training sequences."""
    return packing.pack(docs, read_tokenizer(spark))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table under ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = output_path(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
