"""Rank all documents for each of many queries, from posting lists in blocks of similar documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.storage import stored
from bourse.llm.text import bounded, words_of
from bourse.llm.word_ids import runs

BLOCK = 64
SEGMENT_POSTINGS = 1_500_000
SEGMENT_DOCS = 16_384
QUERY_BLOCK = 1_000
SHARD_BYTES = 32_000_000
DIRECTIONS = 16
RESULT = "item_id long, doc_id long, score long"

#: Letters and digits of ASCII, and all other characters as they are; the rest become spaces.
KEPT = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


def terms_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of the texts in order, and where each text's terms start (one more entry than texts).

    A term is a run of ASCII letters, digits and characters beyond ASCII; only A to Z are lower-cased.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    texts = pa.concat_arrays([texts, texts[:0]])
    _, offsets, data = texts.buffers()
    if not data:
        return words_of(texts)
    spaced = pa.py_buffer(KEPT[np.frombuffer(data, np.uint8)])
    return words_of(pa.LargeStringArray.from_buffers(len(texts), offsets, spaced))


@dataclass
class Rows:
    """Sparse rows: the terms of row i and their values are at ``at[i]`` to ``at[i + 1]``."""

    at: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the chosen rows, and the places of all that they hold."""
        size = self.at[rows + 1] - self.at[rows]
        return size, runs(self.at[rows], size)

    def only(self, column: np.ndarray) -> Rows:
        """The rows with just the terms that have a column (not -1), numbered by it."""
        kept = column[self.term] >= 0
        return Rows(np.concatenate([[0], np.cumsum(kept)])[self.at], column[self.term[kept]], self.value[kept])


def counted(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, Rows]:
    """How many terms each text has, and how often it has each term of the vocabulary."""
    starts, words = terms_of(texts)
    coded = words.dictionary_encode()
    known = pc.fill_null(pc.index_in(coded.dictionary, value_set=vocabulary), -1).to_numpy().astype(np.int64)
    term = known[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
    n = np.diff(starts)
    text = np.repeat(np.arange(len(n)), n)
    key, tf = np.unique((text << 32 | term)[term >= 0], return_counts=True)
    return n, Rows(np.searchsorted(key >> 32, np.arange(len(n) + 1)), key & 0xFFFFFFFF, tf)


class Best:
    """The ``k`` best documents of each query so far: the highest scores, equal ones by the least id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * queries
        self.ids = [np.zeros(0, np.int64)] * queries

    def least(self, query: int) -> int:
        """The score that a document needs to be among them."""
        return int(self.scores[query][-1]) if len(self.scores[query]) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least(query)
        scores, ids = np.append(self.scores[query], scores[good]), np.append(self.ids[query], ids[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.scores[query], self.ids[query] = scores[order], ids[order]


def search(ids: np.ndarray, docs: Rows, queries: Rows, best: Best, first: int) -> None:
    """Add what a segment of documents holds for queries (numbered from ``first``) to their best.

    ``docs`` has what each term adds to a document's score and ``queries`` how often a
    query has it.  Posting lists are read from the greatest addition to the least.  A list is
    clustered: every document goes to the most similar of some leaders, by random
    projections of all additions.  Each block keeps the greatest addition of every term in
    it, so no document can exceed the sum over a query's terms; the blocks that reach the
    query's least score are scored in full.  A query ends when its remaining lists cannot reach it.
    """
    width = int(max(docs.term.max(initial=-1), queries.term.max(initial=-1))) + 1
    doc = np.repeat(np.arange(len(ids)), np.diff(docs.at))
    by_term = np.argsort(docs.term, kind="stable")
    list_at = np.searchsorted(docs.term[by_term], np.arange(width + 1))
    most = np.zeros(width, np.int64)
    np.maximum.at(most, docs.term, docs.value)
    place = np.empty(width, np.int64)
    place[np.argsort(-most, kind="stable")] = np.arange(width)
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (DIRECTIONS, width))
    sketch = np.stack([np.bincount(doc, docs.value * s[docs.term], len(ids)) for s in signs], axis=1).astype(np.float32)
    sketch /= np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    query = np.repeat(np.arange(len(queries.at) - 1), np.diff(queries.at))
    order = np.lexsort((place[queries.term], query))
    adds = (queries.value * most[queries.term])[order]
    upto = np.cumsum(adds)
    total = np.concatenate([[0], upto])[queries.at[1:]]
    rest = np.empty(len(adds), np.int64)
    rest[order] = total[query] - upto + adds
    askers = np.argsort(place[queries.term], kind="stable")
    bounds = np.flatnonzero(np.diff(queries.term[askers], prepend=-1, append=-1))
    seen = np.zeros((len(queries.at) - 1, len(ids)), bool)

    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        term = int(queries.term[askers[a]])
        asking = [int(query[p]) for p in askers[a:b] if most[term] and rest[p] >= best.least(first + int(query[p]))]
        if not asking:
            continue
        members = doc[by_term[list_at[term]: list_at[term + 1]]]
        leaders = members[::BLOCK]
        block = np.argmax(sketch[members] @ sketch[leaders].T, axis=1) if len(leaders) > 1 else np.zeros(len(members), np.int64)
        size, held = docs.take(members)
        summary = np.zeros((len(leaders), width), np.int64)
        np.maximum.at(summary.reshape(-1), np.repeat(block * width, size) + docs.term[held], docs.value[held])
        for q in asking:
            mine = slice(queries.at[q], queries.at[q + 1])
            most_in = summary[:, queries.term[mine]] @ queries.value[mine]
            chosen = members[(most_in >= best.least(first + q))[block] & ~seen[q, members]]
            if not len(chosen):
                continue
            seen[q, chosen] = True
            times = np.zeros(width, np.int64)
            times[queries.term[mine]] = queries.value[mine]
            size, held = docs.take(chosen)
            best.add(first + q, np.add.reduceat(docs.value[held] * times[docs.term[held]], np.cumsum(size) - size), ids[chosen])


@dataclass
class Queries:
    """Queries with text: their ids, the distinct terms of all, and how often each has which."""

    ids: list[int]
    vocabulary: pa.Array
    rows: Rows


def query_shards(items: DataFrame) -> Iterator[Queries]:
    """All queries with an id and text, in shards of about ``SHARD_BYTES`` of text; the texts of one id are one query."""
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text != ''")
    items = items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    shards = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES)
    for k in range(shards):
        mine = items.where(F.pmod(F.xxhash64("item_id"), F.lit(shards)) == k).toArrow().sort_by("item_id")
        texts = mine["text"].combine_chunks()
        vocabulary = terms_of(texts)[1].unique()
        yield Queries(mine["item_id"].to_pylist(), vocabulary, counted(texts, vocabulary)[1])


def postings(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id``, ``n_terms``, and the ``terms`` of the queries in each document with their ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            n, rows = counted(batch.column(1), shared.value)
            at = pa.array(rows.at, pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(v, pa.int32())) for v in (rows.term, rows.value)]
            yield pa.record_batch([batch.column(0), pa.array(n), *lists], ["doc_id", "n_terms", "terms", "counts"])

    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(run, schema)


def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, Rows]]:
    """Ids, numbers of terms and postings of consecutive documents, as many as fit a segment."""
    held: list[pa.RecordBatch] = []

    def joined() -> tuple[np.ndarray, np.ndarray, Rows]:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, counts = table["terms"].combine_chunks(), table["counts"].combine_chunks()
        at = np.concatenate([[0], np.cumsum(pc.list_value_length(terms).to_numpy())]).astype(np.int64)
        flat = [x.flatten().to_numpy().astype(np.int64) for x in (terms, counts)]
        return table["doc_id"].to_numpy(), table["n_terms"].to_numpy(), Rows(at, *flat)

    docs = size = 0
    for batch in batches:
        sizes = pc.list_value_length(batch.column(2)).to_numpy()
        for k in range(0, batch.num_rows, 1024):
            part = batch.slice(k, 1024)
            n = int(sizes[k: k + 1024].sum())
            if held and (size + n > SEGMENT_POSTINGS or docs + part.num_rows > SEGMENT_DOCS):
                yield joined()
                held, docs, size = [], 0, 0
            held.append(part)
            docs, size = docs + part.num_rows, size + n
    if held:
        yield joined()


def ranked(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    With N documents that have terms and L terms in all, a term in df of them weighs
    ``floor(1000 ln((2N + 2) / (2df + 1)))``.  Occurring tf times in a document of n terms, it adds
    that weight times ``10^9 tf / (1000 tf + 8m)``, where ``m`` is ``25 + 75nN / L``, in whole numbers.
    A query's repeated terms add repeatedly.  Only scores above 0 are ranked, equal ones by ``doc_id``.

    Each task indexes its own documents and keeps the best of them for every query.
    Documents and queries without an id or without terms match nothing.  A repeated
    document ranks repeatedly; queries that share an id are one, of all their distinct texts.
    """
    spark = docs.sparkSession

    def found(queries: Queries) -> DataFrame:
        rows = stored(postings(docs, queries), "query-postings")
        total = rows.where("n_terms > 0").agg(F.count("*").alias("docs"), F.sum("n_terms").alias("terms")).first()
        weight = np.zeros(len(queries.vocabulary), np.int64)
        for row in rows.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weight[row.term] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * row["count"] + 1)))
        shared = spark.sparkContext.broadcast((queries.ids, queries.rows, weight))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, asked, weight = shared.value
            best = Best(len(query_ids), k)
            for ids, n, held in segments(batches):
                m = np.repeat(25 + 75 * n * total.docs // max(total.terms or 0, 1), np.diff(held.at))
                held.value = weight[held.term] * (1_000_000_000 * held.value // (1000 * held.value + 8 * m))
                for first in range(0, len(query_ids), QUERY_BLOCK):
                    at = asked.at[first: first + QUERY_BLOCK + 1]
                    part = slice(at[0], at[-1])
                    column = np.full(len(weight), -1)
                    used = np.unique(asked.term[part])
                    column[used] = np.arange(len(used))
                    search(ids, held.only(column), Rows(at - at[0], column[asked.term[part]], asked.value[part]), best, first)
            n = [len(x) for x in best.ids]
            columns = np.repeat(np.array(query_ids, np.int64), n), np.concatenate(best.ids), np.concatenate(best.scores)
            yield pa.record_batch(list(map(pa.array, columns)), ["item_id", "doc_id", "score"])

        return rows.where(F.size("terms") > 0).mapInArrow(run, RESULT)

    parts = [found(queries) for queries in query_shards(items)]
    every = reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], RESULT)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
