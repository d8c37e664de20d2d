"""Byte-level BPE: texts to token ids and back, each merge found at the root of a segment tree."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse.llm.packing import SPLIT
from bourse.llm.text import bounded
from bourse.llm.word_ids import joined_ids, runs, word_places

KNOWN_PIECES = 200_000
SHORT = 63
LANES = 10_000
SLICE_BYTES = 2_000_000
NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The byte behind each letter of a byte-level vocabulary.

    Printing characters of Latin-1 stand for themselves, and the letters from U+0100
    on for the other bytes in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(0x100) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """A vocabulary file with its ranked merges.

    With ``specials``, the strings of added tokens are found in texts and become their
    ids; otherwise they are ordinary text.  About ``keep`` pieces are remembered.
    """

    def __init__(self, path: str, specials: bool = True, keep: int = KNOWN_PIECES) -> None:
        self.keep = keep
        with open(path, encoding="utf-8") as lines:
            spec = json.load(lines)
        letters, ids = byte_letters(), spec["model"]["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = added if specials else {}
        self.found = regex.compile("|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True)))) if self.specials else None
        self.bytes = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, i in ids.items():
            self.bytes[i] = bytes(letters[c] for c in token)
        for token, i in added.items():
            self.bytes[i] = token.encode()
        self.single = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.single[b] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {ids[a] << 32 | ids[b]: n << 32 for n, (a, b) in enumerate(merges)}
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.pairs = np.array(sorted(self.rank), np.int64)
        self.ranks = np.array([self.rank[p] for p in self.pairs.tolist()], np.int64)
        self.split = regex.compile(SPLIT)
        self.known: dict[str | int, bytes] = {}

    def merge(self, piece: bytes) -> array:
        """The ids of one piece, by merging its lowest-ranked pair, the leftmost of equals, until none is left.

        A leaf of the tree holds the rank and place of one pair of neighbours, and each
        node the least of its two below.  A merge changes three leaves.
        """
        ids = array("q", self.single[np.frombuffer(piece, np.uint8)].tobytes())
        pairs = len(ids) - 1
        if pairs < 1:
            return ids
        leaves = 1 << (pairs - 1).bit_length()
        tree = array("q", [NO_MERGE]) * (2 * leaves)
        rank = self.rank.get
        for i in range(pairs):
            tree[leaves + i] = rank(ids[i] << 32 | ids[i + 1], NO_MERGE) | i
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = array("q", range(1, pairs + 2)), array("q", range(-1, pairs))

        def put(place: int, value: int) -> None:
            node = leaves + place
            tree[node] = value
            while node > 1:
                node >>= 1
                least = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == least:
                    return
                tree[node] = least

        while (best := tree[1]) < NO_MERGE:
            i = best & 0xFFFFFFFF
            gone = after[i]
            right, left = after[gone], before[i]
            ids[i], ids[gone] = int(self.merged[best >> 32]), -1
            after[i] = right
            if gone < pairs:
                put(gone, NO_MERGE)
            if right <= pairs:
                before[right] = i
                put(i, rank(ids[i] << 32 | ids[right], NO_MERGE) | i)
            else:
                put(i, NO_MERGE)
            if left >= 0:
                put(left, rank(ids[left] << 32 | ids[i], NO_MERGE) | left)
        return array("q", [t for t in ids if t >= 0])

    def ranked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours as ``merge`` keeps it; -1 is no neighbour."""
        pair = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NO_MERGE)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """``merge`` for many short pieces of about one length: each step does the next merge of all of them."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        end = int(sizes.max())
        leaves = 1 << end.bit_length()  # a place after the last byte stands for no neighbour
        ids = np.full((len(pieces), leaves), -1)
        ids[np.arange(leaves) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        tree = np.full((len(pieces), 2 * leaves), NO_MERGE)
        tree[:, leaves: -1] = self.ranked(ids[:, :-1], ids[:, 1:]) | np.arange(leaves - 1)
        node = leaves
        while node > 1:
            below = tree[:, node: 2 * node]
            node //= 2
            tree[:, node: 2 * node] = np.minimum(below[:, ::2], below[:, 1::2])
        after = np.tile(np.minimum(np.arange(leaves) + 1, end), (len(pieces), 1))
        before = np.tile(np.append(end, np.arange(leaves - 1)), (len(pieces), 1))
        lane = np.flatnonzero(tree[:, 1] < NO_MERGE)
        while len(lane):
            best = tree[lane, 1]
            i = best & 0xFFFFFFFF
            gone, left = after[lane, i], before[lane, i]
            right = after[lane, gone]
            new = self.merged[best >> 32]
            ids[lane, i], ids[lane, gone] = new, -1
            after[lane, i], before[lane, right] = right, i
            node = leaves + np.stack([gone, i, left])
            tree[lane, node[0]] = NO_MERGE
            tree[lane, node[1]] = self.ranked(new, ids[lane, right]) | i
            tree[lane, node[2]] = self.ranked(ids[lane, left], new) | left
            for _ in range(leaves.bit_length() - 1):
                node >>= 1
                tree[lane, node] = np.minimum(tree[lane, 2 * node], tree[lane, 2 * node + 1])
            lane = lane[tree[lane, 1] < NO_MERGE]
        live = ids >= 0
        data, ends = ids[live].astype("<u4").tobytes(), 4 * np.cumsum(live.sum(axis=1))
        return [data[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def learn(self, pieces: set[str | int]) -> None:
        """Encode new pieces, those of similar length together."""
        if not self.known or len(self.known) > self.keep:
            self.known = {i: array("I", [i]).tobytes() for i in self.specials.values()}
        new = list(pieces.difference(self.known))
        coded = [p.encode() for p in new]
        alike: dict[int, list[int]] = {}
        for i, data in enumerate(coded):
            alike.setdefault(min(len(data), SHORT + 1).bit_length(), []).append(i)
        for size, mine in alike.items():
            for k in range(0, len(mine), LANES):
                part = mine[k: k + LANES]
                data = [coded[i] for i in part]
                ids = self.merge_many(data) if size <= SHORT.bit_length() else [array("I", self.merge(d)).tobytes() for d in data]
                self.known.update(zip([new[i] for i in part], ids, strict=True))

    def pieces(self, text: str) -> list[str | int]:
        """A text cut into pieces that merge on their own, with special strings as their ids."""
        if not self.specials or not any(s in text for s in self.specials):
            return self.split.findall(text)
        out, at = [], 0
        for special in self.found.finditer(text):
            out += [*self.split.findall(text[at: special.start()]), self.specials[special[0]]]
            at = special.end()
        return out + self.split.findall(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit integers."""
        cut = [self.pieces(t) for t in texts]
        self.learn({p for pieces in cut for p in pieces})
        known = self.known
        return [known[pieces[0]] if len(pieces) == 1 else b"".join([known[p] for p in pieces]) for pieces in cut]

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids start (one more entry than texts)."""
        words, which, starts = word_places(texts)
        words = words.to_pylist()
        heads, first = np.unique(which[starts[:-1]], return_inverse=True)
        inner = np.unique(np.delete(which, starts[:-1]))  # each follows a space, heads do not
        place = np.zeros(len(words), np.int64)
        place[inner] = np.arange(len(inner))
        which = place[which]
        which[starts[:-1]] = len(inner) + first
        ids, at = joined_ids(self.encode([*(f" {words[i]}" for i in inner.tolist()), *(words[i] for i in heads.tolist())]))
        size = np.diff(at)[which]
        return ids[runs(at[which], size)], np.concatenate([[0], np.cumsum(size)])[starts]


@lru_cache(maxsize=2)
def byte_pairs(path: str, specials: bool = True, keep: int = KNOWN_PIECES) -> BytePairs:
    return BytePairs(path, specials, keep)


def encoded(docs: DataFrame, tokenizer_path: str, specials: bool = True) -> DataFrame:
    """``doc_id``, ``token_ids`` (binary, 32-bit little-endian) and ``n_tokens`` of every text, one row per input row.

    A NULL or empty text has no tokens.  With ``specials``, the vocabulary's special
    strings inside texts become their ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pairs(tokenizer_path, specials)
        for batch in bounded(batches, limit=SLICE_BYTES):
            ids, at = encode.ids_of(batch.column(1))
            data, n = memoryview(ids.astype("<u4", copy=False)).cast("B"), np.diff(at)
            rows = [bytes(data[4 * a: 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.binary()), pa.array(n)], ["doc_id", "token_ids", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, token_ids binary, n_tokens long")


def decoded(tokens: DataFrame, tokenizer_path: str) -> DataFrame:
    """``tokens`` with the text of their ``token_ids``; bytes that are no character become U+FFFD, and NULL is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(byte_pairs(tokenizer_path).bytes, pa.large_binary())
        for batch in bounded(batches, "token_ids", SLICE_BYTES):
            rows = pc.fill_null(batch.column("token_ids"), b"")
            at = np.concatenate([[0], np.cumsum(pc.binary_length(rows).to_numpy())]) // 4
            ids = np.frombuffer(b"".join(rows.to_pylist()), "<u4")
            told = known.take(pa.array(ids))
            ends = np.concatenate([[0], np.cumsum(pc.binary_length(told).to_numpy())])[at].tolist()
            data = memoryview(told.buffers()[2] or b"")
            texts = [str(data[a:b], "utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return tokens.mapInArrow(run, T.StructType([*tokens.schema.fields, T.StructField("text", T.StringType())]))
