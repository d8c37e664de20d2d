"""Token alignment between two tokenizers: which ids of one stand for which of the other."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.byte_pairs import byte_pairs
from bourse.llm.storage import stored
from bourse.llm.text import bounded
from bourse.llm.token_counts import SPACE, model
from bourse.llm.word_ids import joined_ids, runs, word_places

PIECE = 512
SLICE_BYTES = 4_000_000
KNOWN_PIECES = 400_000
TABLE_PAIRS = 4_000_000
ID_BITS = 20
ID, PAIR = (1 << ID_BITS) - 1, (1 << 2 * ID_BITS) - 1
LAST = np.iinfo(np.int64).max


class PieceIds:
    """A piece vocabulary that marks spaces and sets one before each text."""

    def __init__(self, path: str) -> None:
        self.model = model(path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode()
                      for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        return [array("I", ids).tobytes() for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=2)
def piece_ids(path: str) -> PieceIds:
    return PieceIds(path)


def merge_path(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the rising end offsets of two tokenizations of the same bytes.

    Merging both lists of ends takes one step per end.  The steps are divided into
    pieces of equal work: a binary search along each diagonal of the merge finds how
    many ends of either list come before it.  All pieces are then merged side by side.
    Each step tells which two tokens overlap, or that both lists end at the same
    place, which closes a group.  Counting the closings over all pieces in order joins
    groups that reach from one piece into the next.
    """
    steps = len(a) + len(b)
    begin = np.arange(0, steps, piece)
    low, high = np.maximum(begin - len(b), 0), np.minimum(begin, len(a))
    a, b = np.append(a, [LAST, -1]), np.append(b, LAST)  # a[-1] is read before the first token
    while (open_ := low < high).any():
        middle = (low + high) // 2
        before = open_ & (a[middle] <= b[np.maximum(begin - 1 - middle, 0)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, begin - low
    left, right = np.zeros((piece, len(begin)), np.int64), np.zeros((piece, len(begin)), np.int64)
    overlap, closed = np.zeros((piece, len(begin)), bool), np.zeros((piece, len(begin)), bool)
    for step in range(min(piece, steps)):
        end_a, end_b = a[i], b[j]
        from_a = end_a <= end_b
        shut = ~from_a & (end_b == a[i - 1])
        left[step], right[step], closed[step], overlap[step] = i, j, shut, ~shut
        i, j = np.minimum(i + from_a, len(a) - 2), np.minimum(j + ~from_a, len(b) - 1)
    overlap, closed, left, right = (x.T.ravel()[:steps] for x in (overlap, closed, left, right))
    group = np.cumsum(closed)[overlap]
    groups = np.zeros(len(a) - 2, np.int64), np.zeros(len(b) - 1, np.int64)
    groups[0][left[overlap]], groups[1][right[overlap]] = group, group
    return groups


@dataclass
class Aligned:
    """Distinct words as two tokenizers cut them; either puts a space before each.

    ``ids``, ``group`` and ``at`` hold, for either tokenizer, all token ids, their groups and
    where each word's tokens start.  ``groups`` counts the groups of each word, and ``spelt``
    says whether the second tokenizer spells it in full, as the first always does.  ``pair`` are the distinct linked id pairs of
    each word, the first id above the second, with the number of ``links``; those of a word
    start at ``pair_at``.
    """

    ids: list[np.ndarray]
    group: tuple[np.ndarray, np.ndarray]
    at: list[np.ndarray]
    groups: np.ndarray
    spelt: np.ndarray
    pair: np.ndarray
    links: np.ndarray
    pair_at: np.ndarray


def distinct(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys and the sum of each one's weights."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def align(words: list[str], a_path: str, b_path: str) -> Aligned:
    """Align the tokens of words; those that a tokenizer does not spell in full get none."""
    spaced = [f" {w}" for w in words]
    coders = byte_pairs(a_path, specials=False, keep=KNOWN_PIECES), piece_ids(b_path)
    coded = [joined_ids(coder.encode(texts)) for coder, texts in zip(coders, (spaced, words), strict=True)]
    sizes = [np.fromiter(map(len, coder.bytes), np.int64, len(coder.bytes)) for coder in coders]
    ids, at = coded[1]  # a byte-level vocabulary spells everything, a piece vocabulary may not
    told = memoryview(pa.array(coders[1].bytes, pa.large_binary()).take(pa.array(ids)).buffers()[2] or b"").cast("B")
    ends = np.concatenate([[0], np.cumsum(sizes[1][ids])])[at].tolist()
    spelt = np.array([told[a:b] == text.encode() for a, b, text in zip(ends[:-1], ends[1:], spaced, strict=True)], bool)
    ids = [ids[np.repeat(spelt, np.diff(at))] for ids, at in coded]
    at = [np.concatenate([[0], np.cumsum(np.where(spelt, np.diff(at), 0))]) for _, at in coded]
    group = merge_path(*(np.cumsum(size[i]) for i, size in zip(ids, sizes, strict=True)))
    (a, n_a), (b, n_b) = (distinct(g << ID_BITS | i, np.ones(len(i), np.int64)) for g, i in zip(group, ids, strict=True))
    groups = int(group[0][-1]) + 1 if len(group[0]) else 0
    in_b = np.bincount(b >> ID_BITS, minlength=groups)
    times = in_b[a >> ID_BITS]
    which = runs((np.cumsum(in_b) - in_b)[a >> ID_BITS], times)
    word = np.zeros(groups, np.int64)
    word[group[0]] = np.repeat(np.arange(len(words)), np.diff(at[0]))
    key = np.repeat(word[a >> ID_BITS] << 2 * ID_BITS | (a & ID) << ID_BITS, times) | b[which] & ID
    key, links = distinct(key, np.repeat(n_a, times) * n_b[which])
    pair_at = np.searchsorted(key >> 2 * ID_BITS, np.arange(len(words) + 1))
    return Aligned(ids, group, at, np.bincount(word, minlength=len(words)), spelt, key & PAIR, links, pair_at)


@dataclass
class AlignedTexts:
    """Texts as sequences of aligned words: those of a text, by number, start at ``starts``; texts not ``spelt`` have none.

    ``pair``, ``links`` and ``text`` are the distinct linked pairs of each text, how often each occurs, and where.
    """

    words: Aligned
    which: np.ndarray
    starts: np.ndarray
    pair: np.ndarray
    links: np.ndarray
    text: np.ndarray

    def total(self, of_words: np.ndarray) -> np.ndarray:
        """The sum over each text's words."""
        return np.diff(np.concatenate([[0], np.cumsum(of_words[self.which])])[self.starts])


def align_texts(texts: pa.Array, a_path: str, b_path: str) -> AlignedTexts:
    """Align whole texts, each distinct word once: no token of either vocabulary reaches over a space into the next word."""
    words, which, starts = word_places(texts, space_first=True)
    found = align(words.to_pylist(), a_path, b_path)
    bad = np.concatenate([[0], np.cumsum(~found.spelt[which])])[starts]
    kept = (np.diff(bad) == 0) & pc.fill_null(pc.not_equal(texts, ""), False).to_numpy(zero_copy_only=False)
    sizes = np.diff(starts)
    which = which[np.repeat(kept, sizes)]
    starts = np.concatenate([[0], np.cumsum(np.where(kept, sizes, 0))])
    place, times = distinct(np.repeat(np.arange(len(texts)), np.diff(starts)) << 32 | which, np.ones(len(which), np.int64))
    word = place & 0xFFFFFFFF
    n = np.diff(found.pair_at)[word]
    at = runs(found.pair_at[word], n)
    key, links = distinct(np.repeat(place >> 32, n) << 2 * ID_BITS | found.pair[at], np.repeat(times, n) * found.links[at])
    return AlignedTexts(found, which, starts, key & PAIR, links, key >> 2 * ID_BITS)


def pair_counts(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How many texts hold each linked pair of ids: ``pair`` (the first id above the second) and ``texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, limit=SLICE_BYTES):
            pair = align_texts(batch.column(0), a_path, b_path).pair
            pair, n = distinct(pair, np.ones(len(pair), np.int64))
            yield pa.record_batch([pa.array(pair), pa.array(n)], ["pair", "texts"])

    return docs.select("text").mapInArrow(run, "pair long, texts long").groupBy("pair").agg(F.sum("texts").alias("texts"))


def written_groups(texts: AlignedTexts) -> list[str]:
    """The groups of each text: ids of the first tokenizer, a bar, ids of the second; a semicolon between groups."""
    found = texts.words
    n = [np.bincount(g) for g in found.group]
    before = np.cumsum(n[1]) - n[1], np.cumsum(n[0])
    codes = np.zeros(sum(map(len, found.ids)), np.int64)
    for side, (ids, group) in enumerate(zip(found.ids, found.group, strict=True)):
        last = np.diff(group, append=-1) != 0
        codes[np.arange(len(ids)) + before[side][group]] = np.where(last, 2 + side, 1) << ID_BITS | ids
    coded = pa.array(codes).dictionary_encode()
    names = pa.array([f"{c & ID}{' ,|;'[c >> ID_BITS]}" for c in coded.dictionary.to_pylist()], pa.large_string())
    told = names.take(coded.indices)
    at = np.concatenate([[0], np.cumsum(pc.binary_length(told).to_numpy())])[found.at[0] + found.at[1]]
    of_words = pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at), told.buffers()[2] or pa.py_buffer(b""))
    data = memoryview(of_words.take(pa.array(texts.which)).buffers()[2] or b"")
    ends = np.concatenate([[0], np.cumsum(texts.total(np.diff(at)))]).tolist()
    return [str(data[a: max(a, b - 1)], "ascii") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def aligned(docs: DataFrame, a_path: str, b_path: str, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and of a piece vocabulary (B) in every text.

    Both tokenizers read a space and the text, special strings as ordinary text.  Where an
    A and a B token end at the same byte, a group ends.  Every A token is linked with every
    B token of its group, and a pair of ids counts once for each text that links it.

    One row per input row: ``doc_id``; tokens ``n_a`` and ``n_b``; ``n_groups``; ``n_links``;
    ``n_best``, the links whose pair no other pair of the same A id exceeds in count;
    ``count_sum``, the counts of all links; and ``groups`` as text (``a1,a2|b1;a3|b2``).  Texts that
    are NULL or empty, or that a tokenizer does not spell in full, have no tokens.

    The counts are looked up in tables of about ``table_pairs`` pairs at most, divided by A id.
    The texts are read again for every table; pairs grow with the vocabularies, so
    one table is the rule.
    """
    spark = docs.sparkSession
    counts = stored(pair_counts(docs, a_path, b_path), "pair-counts")
    tables = max(1, -(-counts.count() // table_pairs))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = ", ".join(["doc_id long, text string, groups string", *(f"{n} long" for n in names)])

    def looked_up(rows: DataFrame, k: int) -> DataFrame:
        mine = counts.where(F.shiftright("pair", ID_BITS) % tables == k).toArrow().sort_by("pair")
        pairs, texts = mine["pair"].to_numpy(), mine["texts"].to_numpy()
        first = np.flatnonzero(np.diff(pairs >> ID_BITS, prepend=-1))
        most = np.repeat(np.maximum.reduceat(texts, first), np.diff(first, append=len(pairs))) if len(pairs) else texts
        shared = spark.sparkContext.broadcast((pairs, texts, texts == most))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pairs, texts, best = shared.value
            for batch in bounded(batches, limit=SLICE_BYTES):
                found = align_texts(batch.column("text"), a_path, b_path)
                here = (found.pair >> ID_BITS) % tables == k
                text, links = found.text[here], found.links[here]
                at = np.searchsorted(pairs, found.pair[here])

                def total(of: np.ndarray, values: np.ndarray) -> np.ndarray:
                    return np.bincount(of, values, batch.num_rows).astype(np.int64)

                values = [*(found.total(np.diff(at)) for at in found.words.at), found.total(found.words.groups),
                          total(found.text, found.links),
                          batch.column("n_best").to_numpy() + total(text, links * best[at]),
                          batch.column("count_sum").to_numpy() + total(text, links * texts[at])]
                kept = batch.column("text") if k + 1 < tables else pa.nulls(batch.num_rows, pa.string())
                told = pa.array(written_groups(found) if k + 1 == tables else [None] * batch.num_rows, pa.string())
                yield pa.record_batch([batch.column("doc_id"), kept, told, *map(pa.array, values)], ["doc_id", "text", "groups", *names])

        return rows.mapInArrow(run, schema)

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for k in range(tables):
        rows = looked_up(rows if k == 0 else stored(rows, "aligned-texts"), k)
    return rows.drop("text")
