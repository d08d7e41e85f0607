"""The corpus operators applied to whole tables of a folder.

Each function takes ``(spark, folder)``, reads ``{folder}/{table}.parquet`` and
returns one row per result of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import (
    line_dedup,
    main_text,
    mixing,
    neighbours,
    packing,
    personal_data,
    phrases,
    quality,
    sharding,
    simhash,
    similar_texts,
    token_alignment,
    token_counts,
)
from geoweave.llm.encoding import BYTE_BPE, read_tokenizer
from geoweave.session import load_table, output_path


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words the weighted mix takes from each document, beside its source's size and target."""
    plan = mixing.mix_plan(load_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version, after all documents are committed as one batch."""
    rollup = token_counts.TokenRollup(spark, output_path(spark, "token_totals"), {BYTE_BPE: read_tokenizer(spark)})
    rollup.commit("documents", load_table(spark, folder, "documents"))
    return rollup.totals()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packing.pack(load_table(spark, folder, "documents"), read_tokenizer(spark), with_ids=False).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(load_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines each document had and lost to other documents, with a digest of the text it keeps."""
    out = line_dedup.drop_shared_lines(load_table(spark, folder, "documents"))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with shards of near-equal bytes and equal texts together."""
    out = sharding.shard(load_table(spark, folder, "documents"))
    return out.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector id."""
    vectors = load_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, is_query="vec_id % 20 = 0", k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    judged = quality.apply_rules(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
    return judged.select("doc_id", *[f"rules.{c}" for c in columns])


def _span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the patterns find, and all spans as text."""
    kinds = F.array(*[F.lit(k) for k in personal_data.KINDS])

    def sortable(s: Column) -> Column:
        at = F.array_position(kinds, s["kind"])
        return F.struct(s["start"].alias("start"), at.alias("at"), s["end"].alias("end"), s["kind"].alias("kind"))

    found = load_table(spark, folder, "documents").select("doc_id", personal_data.find_personal_data("text").alias("f"))
    every = F.array_sort(F.transform(F.concat("f.base", "f.added"), sortable))
    return found.select(
        "doc_id",
        *[F.size(F.filter("f.base", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS],
        F.sha2(_span_list(F.col("f.base")), 256).alias("base_sha256"),
        _span_list(every).alias("spans"),
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    pages = load_table(spark, folder, "pages").select("page_id", "url", main_text.extract("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("bigint"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most."""
    return phrases.top_collocations(load_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared three-word shingles, nine tenths or more of those two texts have."""
    return similar_texts.similar_text_groups(load_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie over each other in every document."""
    return token_alignment.align(load_table(spark, folder, "documents"))
