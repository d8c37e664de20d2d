"""Token counts of whole texts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.storage import stored
from bourse.llm.text import bounded

CHUNK = 50_000
OVERLAP = 256
CHUNKS_AT_ONCE = 64
SPACE = "▁"


@lru_cache(maxsize=2)
def model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(maxsize=2)
def joined_pairs(path: str) -> frozenset[str]:
    """All pairs of neighbouring characters inside any piece of the vocabulary.

    Two characters that are no such pair are never in one token, so the text can
    be cut between them without changing a token on either side.
    """
    known = model(path)
    pieces = (known.id_to_piece(i).replace(SPACE, " ") for i in range(known.get_piece_size()) if not known.is_byte(i))
    return frozenset(p[k: k + 2] for p in pieces for k in range(len(p) - 1))


def boundaries(text: str, path: str, head: int, tail: int) -> tuple[list[int], list[int], int]:
    """Offsets of token boundaries proven stable before ``head`` or from ``tail`` on, the tokens before each, and all tokens."""
    tokens = model(path).encode(text, return_type="proto").pieces
    pairs, at, before = joined_pairs(path), [], []
    starts = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
    characters = np.cumsum(starts) - 1  # the tokens' offsets are in bytes
    for i, token in enumerate(tokens):
        if not 0 < token.begin < token.end or tokens[i - 1].end != token.begin:
            continue
        k = int(characters[token.begin])
        if (k < head or k >= tail) and text[k - 1: k + 1] not in pairs:
            at.append(k)
            before.append(i)
    return at, before, len(tokens)


def count_chunks(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens`` of each text by chunks that share ``overlap`` characters; NULL where two don't align."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begins = batch.column(1).to_pylist()
            found = [boundaries(t, path, overlap, chunk) for t in batch.column(2).to_pylist()]
            yield pa.record_batch([
                batch.column(0), batch.column(1),
                pa.array([[b + k for k in at] for b, (at, _, _) in zip(begins, found, strict=True)], pa.list_(pa.int64())),
                pa.array([before for _, before, _ in found], pa.list_(pa.int64())),
                pa.array([n for *_, n in found], pa.int64())], ["key", "begin", "at", "before", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            for key, text in zip(*batch.to_pydict().values(), strict=True):
                begins = range(0, max(len(text) - overlap, 1), chunk)
                for some in (begins[k: k + CHUNKS_AT_ONCE] for k in range(0, len(begins), CHUNKS_AT_ONCE)):
                    yield pa.record_batch([pa.array([key] * len(some)), pa.array(some, pa.int64()),
                                           pa.array([text[b: b + chunk + overlap] for b in some])], ["key", "begin", "text"])

    chunks = texts.select("key", "text").mapInArrow(cut, "key string, begin long, text string")
    marks = chunks.repartition("key", "begin").mapInArrow(run, "key string, begin long, at array<long>, before array<long>, n long")
    order = Window.partitionBy("key").orderBy("begin")
    ahead, behind = F.lead("at").over(order), F.lag("at").over(order)
    cuts = marks.select("key", "at", "before", "n", ahead.isNull().alias("last"), behind.isNull().alias("first"),
                        F.array_min(F.array_intersect("at", ahead)).alias("stop"),
                        F.array_min(F.array_intersect("at", behind)).alias("start"))

    def tokens_before(cut: str) -> F.Column:
        return F.element_at("before", F.array_position("at", F.col(cut)).cast("int"))

    stop = F.when(F.col("last"), F.col("n")).when(F.col("stop").isNotNull(), tokens_before("stop"))
    start = F.when(F.col("first"), F.lit(0)).when(F.col("start").isNotNull(), tokens_before("start"))
    counts = cuts.select("key", (stop - start).alias("n"))
    return counts.groupBy("key").agg(F.when(F.count("n") == F.count("*"), F.sum("n")).alias("n_tokens"))


def huge_counts(texts: DataFrame, path: str, chunk: int, overlap: int) -> DataFrame:
    """``key`` and ``n_tokens``; texts whose chunks do not align are done again with 16 times the overlap."""
    done = None
    while True:
        counts = stored(count_chunks(texts, path, chunk, overlap), "token-counts")
        whole = counts.where("n_tokens is not null")
        done = whole if done is None else done.union(whole)
        failed = counts.where("n_tokens is null").select("key")
        if failed.isEmpty():
            return done
        texts, overlap = texts.join(failed, "key", "left_semi"), 16 * overlap
        chunk = max(chunk, 2 * overlap)


def token_counts(docs: DataFrame, model_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text, one row per input row; a NULL text counts as empty.

    Texts of up to two chunks are encoded as they are.  Longer ones are cut into
    chunks that overlap, so that many tasks share a huge text.  Neighbouring chunks
    are joined at a place in their overlap where both end a token and no piece of the
    vocabulary could span it; where there is none, the text gets wider overlaps, until
    one chunk holds it whole.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    huge = F.length("text") > 2 * chunk

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts = batch.column(1)
            ids = model(model_path).encode(texts.to_pylist(), num_threads=1)
            yield pa.record_batch([batch.column(0), pc.cast(pc.binary_length(texts), pa.int64()),
                                   pa.array(np.fromiter(map(len, ids), np.int64, len(ids)))], ["doc_id", "n_bytes", "n_tokens"])

    short = docs.where(~huge).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
    keyed = docs.where(huge).withColumn("key", F.sha2("text", 256))
    counts = huge_counts(keyed.select("key", "text").dropDuplicates(["key"]), model_path, chunk, overlap)
    return short.union(keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "key")
                       .join(counts, "key").select("doc_id", "n_bytes", "n_tokens"))
