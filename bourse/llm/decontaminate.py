"""Find benchmark items inside training documents: BM25 retrieval by block-max WAND, then an overlap check."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.text import bounded, words_of

K1, B = 1.2, 0.75
BLOCK = 8
COMMON = 0.02
SHARD_BYTES = 32_000_000
SHINGLE = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@dataclass
class Postings:
    """One term's items in order, its weight in each, and the largest weight of every block of them."""

    items: list[int]
    weights: list[float]
    blocks: list[float]
    most: float


class ItemIndex:
    """Inverted index of test items.  A term's weight in an item is its share of the item's BM25 score for itself.

    Items lie in blocks of ``BLOCK``.  Every block has the largest weight of each
    rarer term in it, and in ``needed`` the most that the common terms, those of
    over a ``COMMON`` share of the items, can bring any of its items together.
    """

    def __init__(self, items: list[tuple[int, str]], frequency: dict[str, int], n_items: int, mean_words: float) -> None:
        self.ids = [i for i, _ in items]
        self.words = [WORD.findall(t.translate(str.maketrans(UPPER, LOWER))) for _, t in items]
        found: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, words in enumerate(self.words):
            counts: dict[str, int] = defaultdict(int)
            for w in words:
                counts[w] += 1
            norm = K1 * (1 - B + B * len(words) / max(mean_words, 1))
            own = {w: np.log(1 + (n_items - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c * (K1 + 1) / (c + norm)
                   for w, c in counts.items()}
            for w, x in own.items():
                found[w].append((i, float(x / sum(own.values()))))
        self.terms = pa.array(list(found), pa.large_string())
        self.lists = []
        for entries in found.values():
            weights = [x for _, x in entries]
            blocks = [max(weights[k: k + BLOCK]) for k in range(0, len(weights), BLOCK)]
            self.lists.append(Postings([i for i, _ in entries], weights, blocks, max(weights)))
        self.most = np.array([p.most for p in self.lists] + [0.0])
        self.n_blocks = -(-len(items) // BLOCK)
        self.needed = np.zeros(self.n_blocks * BLOCK)
        blocks, sizes = [], []
        for w, entries in found.items():
            rare: dict[int, float] = {}
            for i, x in entries:
                if frequency[w] > COMMON * n_items:
                    self.needed[i] += x
                else:
                    rare[i // BLOCK] = max(rare.get(i // BLOCK, 0.0), x)
            blocks += rare.items()
            sizes.append(len(rare))
        self.needed = self.needed.reshape(-1, BLOCK).max(axis=1, initial=0)
        self.block, self.block_most = np.array([k for k, _ in blocks], np.int64), np.array([x for _, x in blocks])
        self.sizes = np.array([*sizes, 0], np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        self.longest = max(map(len, self.words), default=1)

    def hopeful(self, term: np.ndarray, part: np.ndarray, n_parts: int, least: float) -> np.ndarray:
        """Whether parts k and k+1 of a text together could reach ``least`` in any block, for every k."""
        out = np.zeros(max(0, n_parts), bool)
        run = max(2, 4_000_000 // max(1, self.n_blocks))
        for k in range(0, n_parts, run - 1):
            a, b = np.searchsorted(part, [k, k + run])
            n = self.sizes[term[a:b]]
            at = np.repeat(self.first[term[a:b]] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            cell = np.repeat(part[a:b] - k, n) * self.n_blocks + self.block[at]
            most = np.bincount(cell, self.block_most[at], run * self.n_blocks).reshape(run, -1)
            both = ((most[:-1] + most[1:] + self.needed) >= least - 1e-9).any(axis=1)
            out[k: k + run - 1] = both[: n_parts - k]
        return out

    def search(self, terms: list[int], least: float) -> Iterator[tuple[int, float]]:
        """Items whose weights over distinct ``terms`` sum to ``least`` or more, by block-max WAND."""
        cursors = [[self.lists[t], 0] for t in terms]
        while cursors := [c for c in cursors if c[1] < len(c[0].items)]:
            cursors.sort(key=lambda c: c[0].items[c[1]])
            bound, pivot = 0.0, -1
            for k, (p, _) in enumerate(cursors):
                bound += p.most
                if bound >= least:
                    pivot = k
                    break
            if pivot < 0:
                return
            item = cursors[pivot][0].items[cursors[pivot][1]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0].items[cursors[pivot + 1][1]] == item:
                pivot += 1
            bound, after = 0.0, cursors[pivot + 1][0].items[cursors[pivot + 1][1]] if pivot + 1 < len(cursors) else len(self.ids)
            for c in cursors[: pivot + 1]:
                c[1] = bisect_left(c[0].items, item, c[1])
                block = c[1] // BLOCK
                if block < len(c[0].blocks):
                    bound += c[0].blocks[block]
                    last = min((block + 1) * BLOCK, len(c[0].items)) - 1
                    after = min(after, c[0].items[last] + 1)
            if bound < least:
                for c in cursors[: pivot + 1]:
                    c[1] = bisect_left(c[0].items, max(after, item + 1), c[1])
                continue
            score = 0.0
            for c in cursors[: pivot + 1]:
                if c[1] < len(c[0].items) and c[0].items[c[1]] == item:
                    score += c[0].weights[c[1]]
                    c[1] += 1
            if score >= least:
                yield item, score


def shingles(words: list[str], size: int = SHINGLE) -> set[tuple[str, ...]]:
    return {tuple(words[k: k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def overlaps(item: list[str], passage: list[str]) -> tuple[float, float, float]:
    """Shares of the item's shingles, question words and answer words that the passage has.

    The answer is the last quarter of an item's words, five at least, and the
    question is what stands before it.  An item of fewer words than a shingle is one
    shingle of its own length.
    """
    cut = max(0, len(item) - max(5, len(item) // 4))
    there, known = shingles(passage, min(SHINGLE, len(item))), set(passage)

    def share(part: set, whole: set) -> float:
        return len(part & whole) / len(part) if part else 1.0

    return share(shingles(item), there), share(set(item[:cut]), known), share(set(item[cut:]), known)


def matches(texts: pa.Array, index: ItemIndex, min_score: float, min_overlap: float) -> Iterator[tuple[int, int, float, float, float, float]]:
    """(text number, item number, score, overlaps) of every item found in a text, by its best passage."""
    starts, words = words_of(texts)
    if not len(words) or not index.ids:
        return
    coded = words.dictionary_encode()
    terms = pc.fill_null(pc.index_in(coded.dictionary, value_set=index.terms), -1).to_numpy()
    term = terms[coded.indices.to_numpy()]
    stride = index.longest
    n = np.maximum(1, -(-np.diff(starts) // stride))
    text = np.repeat(np.arange(len(n)), n)
    begin = starts[text] + stride * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    end = np.minimum(begin + 2 * stride, starts[text + 1])
    part = np.repeat(np.arange(len(begin)), np.minimum(begin + stride, starts[text + 1]) - begin)
    best: dict[tuple[int, int], tuple[float, float, float, float]] = {}
    for k in np.flatnonzero(index.hopeful(term, part, len(begin), min_score)).tolist():
        there = np.unique(term[begin[k]: end[k]])
        there = there[there >= 0]
        passage = None
        for item, score in index.search(there.tolist(), min_score):
            passage = passage or words[int(begin[k]): int(end[k])].to_pylist()
            found = overlaps(index.words[item], passage)
            if min(found) >= min_overlap:
                key = (int(text[k]), item)
                best[key] = max(best.get(key, (0.0, 0.0, 0.0, 0.0)), (score, *found))
    for (i, item), values in best.items():
        yield i, item, *values


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all items with text, each of about ``SHARD_BYTES`` of text, with word counts taken over all items."""
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    words = F.filter(F.split(F.translate("text", UPPER, LOWER), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    sized = items.select("item_id", "text", words.alias("words")).where(F.size("words") > 0)
    total = sized.agg(F.count("*").alias("n"), F.avg(F.size("words")).alias("mean"), F.sum(F.octet_length("text")).alias("b")).first()
    shards = -(-(total.b or 0) // SHARD_BYTES)
    terms = sized.select("item_id", F.explode(F.array_distinct("words")).alias("word"))
    counts = terms.groupBy("word").agg(F.count("*").alias("n"))
    for k in range(shards):
        mine = F.pmod(F.xxhash64("item_id"), F.lit(shards)) == k
        rows = sized.where(mine).select("item_id", "text").orderBy("item_id", "text").collect()
        frequency = {r.word: r.n for r in counts.join(terms.where(mine).select("word").distinct(), "word").collect()}
        yield ItemIndex([tuple(r) for r in rows], frequency, total.n, total.mean)


def contaminated(docs: DataFrame, items: DataFrame, min_score: float = 0.7, min_overlap: float = 0.8) -> DataFrame:
    """Every test item that a document holds: one row per pair of ``doc_id`` and ``item_id``.

    Documents are cut into passages of twice the longest item's length, each half
    over the next, so any item lies whole in one of them.  Every passage is a query
    against a BM25 index of the items.  All items that reach ``min_score`` of the
    score they get for their own text are retrieved, and kept if the passage has
    ``min_overlap`` of their five-word shingles, of their question's words and of
    their answer's words.  ``score``, ``shingle_overlap``, ``question_overlap`` and
    ``answer_overlap`` are those of the best passage.

    Items go to the tasks in indexes of bounded size, and the documents are read
    once for each.  NULL or blank texts and items match nothing; repeated rows repeat
    their matches; repeated items count once.
    """
    schema = "doc_id long, item_id long, score double, shingle_overlap double, question_overlap double, answer_overlap double"
    names = [c.split()[0] for c in schema.split(", ")]

    def search(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches):
                ids = batch.column(0).to_pylist()
                rows = [(ids[i], shared.value.ids[item], *v) for i, item, *v in matches(batch.column(1), shared.value, min_score, min_overlap)]
                kinds = [pa.int64()] * 2 + [pa.float64()] * 4
                yield pa.record_batch([pa.array([r[c] for r in rows], t) for c, t in enumerate(kinds)], names)

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)

    found = [search(index) for index in item_indexes(items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], schema)
