"""The text operators applied to the corpus tables of a folder: ``f(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.llm.alignment import aligned
from bourse.llm.byte_pairs import decoded, encoded
from bourse.llm.chat import conversations, read_loss, read_turns
from bourse.llm.decontaminate import contaminated
from bourse.llm.embeddings import linked_vectors
from bourse.llm.language_model import scored
from bourse.llm.main_text import extracted
from bourse.llm.packing import packed
from bourse.llm.private import KINDS, personal_data
from bourse.llm.quality import CompressionModel, fit_compression_model, quality_score
from bourse.llm.ranked_search import ranked
from bourse.llm.simhash import simhash_groups
from bourse.llm.token_counts import token_counts

QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 4096
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from learning, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_model(spark: SparkSession, folder: str) -> CompressionModel:
    """The quality classifier, learnt from the labels outside the held-out fifth."""
    labels = table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out(5, 0))
    return fit_compression_model(table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learnt from the labels outside the held-out fifth."""
    score = quality_score(F.col("text"), quality_model(spark, folder))
    scored = table(spark, folder, "documents").select("doc_id", held_out(5, 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def document_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents by fingerprint, shown as 16 hexadecimal digits."""
    groups = simhash_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document contains."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    by_pattern = F.filter("private_spans", lambda s: s.by_pattern)

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter(by_pattern, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("private_spans")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    path = tokenizer_file("byte_bpe_50k.json")
    back = decoded(encoded(table(spark, folder, "documents"), path), path)
    return back.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, with a checksum of the groups."""
    found = aligned(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def packed_digest(docs: DataFrame) -> DataFrame:
    """Pieces of packed documents with a checksum in place of their token ids."""
    pieces = packed(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_digest(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extracted(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-identical embeddings of one label: links of each and the group it belongs to."""
    return linked_vectors(table(spark, folder, "embeddings"))


def linear_replies(turns: DataFrame) -> DataFrame:
    """Rows by turn as reply trees in which each message answers the one before it."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.withColumn("n", F.row_number().over(order))
    node = F.struct("conv_id", "n")
    above = F.when(F.col("n") > 1, F.struct("conv_id", (F.col("n") - 1).alias("n")))
    return rows.select(F.col("conv_id").alias("tree"), node.alias("node"), above.alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digest(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: turns, and text under the loss mask."""
    made = conversations(linear_replies(turns))
    read = made.select(F.col("tree").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
                       read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of those outside the held-out seventh."""
    scores = scored(table(spark, folder, "documents"), ~held_out(7, 2))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
