"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.llm.decontaminate import contaminated
from bourse.llm.private import personal_data
from bourse.llm.quality import quality_score
from bourse.llm.queries import QUALITY_THRESHOLD, packed_digest, quality_model, table
from bourse.llm.simhash import simhash_groups
from bourse.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_score(F.col("text"), quality_model(spark, folder)) >= QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id, NULL last.

    Rows are told apart by a key of their own, since ids can be NULL or repeated.
    It is stored with them, so that it stays the same in both reads.
    """
    key = "row_key" + "_" * max(map(len, docs.columns))  # longer than any column's name
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    groups = simhash_groups(keyed, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))
    kept = groups.join(keyed.select(key, "doc_id"), key).groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select(f"first.{key}"), key, "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Texts are told apart by their hash, since ids can be NULL or repeated.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = contaminated(texts, table(spark, folder, "benchmark")).select(F.col("doc_id").alias("leaking_text"))
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leaking_text"], "left_anti")


def redact_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    clean = personal_data(docs).withColumn("text", F.col("redacted_text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packed_digest(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_leaks),
    ("personal_data", redact_private),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written and read again before the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
