"""Pack tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.text import bounded

GROUP_PIECES = 2048
BYTES_PER_TOKEN = 2
KNOWN_WORDS = 500_000
END = "<|endoftext|>"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = "doc_id long, start long, length long, doc_tokens long, token_ids binary"


class WordEncoder:
    """Token ids of whole texts for a byte-level BPE vocabulary (a rank file) that splits words at spaces.

    Such a vocabulary never joins what stands before a space with what follows, so
    each distinct word is encoded once and looked up afterwards.  Texts in which
    spaces meet, or that hold the end-of-text string, are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END: len(ranks)})
        self.spaced = np.zeros(len(ranks) + 1, bool)
        self.spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        ids = self.encoding.encode(text, allowed_special="all") if END in text else self.encoding.encode_ordinary(text)
        return array("I", ids).tobytes()

    def learn(self, words: list[str]) -> None:
        """Encode new words, those without inner white space in one go: each then starts at an id that starts with a space."""
        plain = [w for w in words if w.split() == [w]]
        ids = self.encoding.encode_to_numpy("".join(f" {w}" for w in plain), disallowed_special=())
        starts = np.flatnonzero(self.spaced[ids])
        if len(starts) == len(plain):
            data, at = ids.tobytes(), [*(4 * starts).tolist(), 4 * len(ids)]
            self.known.update((w, data[at[i]: at[i + 1]]) for i, w in enumerate(plain))
        for word in words:
            if word not in self.known:
                self.known[word] = self.encode(f" {word}")

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word after a space."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        self.learn([w for w in words if w not in self.known])
        return [self.known[w] for w in words]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and where each text's ids start (one more entry than texts)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.or_(pc.match_substring(texts, "  "), pc.or_(pc.ends_with(texts, " "), pc.match_substring(texts, END)))
        odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        flat, starts = split.flatten(), split.offsets.to_numpy().astype(np.int64)
        starts = starts - starts[0]
        coded = flat.dictionary_encode()
        ids = self.encode_words(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        first = [self.encode(w) for w in flat.take(pa.array(starts[:-1])).to_pylist()]
        for i, text in zip(odd.tolist(), texts.take(pa.array(odd)).to_pylist(), strict=True):
            first[i] = self.encode(text)
        which = coded.indices.to_numpy().astype(np.int32)
        which[starts[:-1]] = len(ids) + np.arange(len(texts))
        ids += first
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        pool, at = np.frombuffer(b"".join(ids), np.uint32), np.cumsum(sizes) - sizes
        n = sizes[which]
        ends = np.cumsum(n)
        flat_ids = pool[np.repeat(at[which] - (ends - n), n) + np.arange(ends[-1])]
        return flat_ids, np.concatenate([[0], ends])[starts]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """Every document's token ids and ``end_id``, cut after each ``length`` ids.

    ``token_ids`` holds little-endian unsigned 32-bit ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer_path)
        for batch in bounded(batches):
            ids, at = encode(batch.column(1))
            out: tuple[list, ...] = ([], [], [], [], [])
            for doc, a, b in zip(batch.column(0).to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                mine = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                for k in range(0, len(mine), length):
                    cut = mine[k: k + length]
                    for column, value in zip(out, (doc, k, len(cut), len(mine), cut.tobytes()), strict=True):
                        column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(out, kinds, strict=True)],
                                  ["doc_id", "start", "length", "doc_tokens", "token_ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: the longest first, each into the first bin with room.

    A tournament tree holds at each node the most room of any bin below it, so
    the first bin that fits is found in a logarithmic number of steps.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def packed(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
           group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack documents (``doc_id``, ``text``) into sequences of at most ``length`` tokens.

    One row per piece: ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``doc_tokens``, ``token_ids`` (binary, 32-bit little-endian),
    ``sequence_id`` and ``offset`` in that sequence.  Pieces fall at random, by their
    hashed id, start and tokens, into groups of at most about ``group_pieces``, and each
    group is packed on its own by first-fit decreasing.  So the pieces of a huge document
    are shared by all groups.  A NULL or empty text is one end token.
    """
    most_pieces = F.sum(1 + F.floor(F.coalesce(F.octet_length("text"), F.lit(0)) / (BYTES_PER_TOKEN * length)))
    groups = max(1, -(-(docs.agg(most_pieces.alias("n")).first().n or 0) // group_pieces))
    dealt = pieces(docs, tokenizer_path, length, end_id).withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start", "token_ids"), F.lit(groups)))

    def pack(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group, [("doc_id", "ascending"), ("start", "ascending")])
        group = group.take(order)
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), length)
        number = pa.array(bins + (group["bucket"][0].as_py() << 32))
        return group.drop(["bucket"]).append_column("sequence_id", number).append_column("offset", pa.array(offsets))

    return dealt.groupBy("bucket").applyInArrow(pack, PIECES + ", sequence_id long, offset long")
