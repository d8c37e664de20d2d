"""Near-duplicate texts by SimHash, with a table of distances to pivot fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.components import connected, unite
from bourse.llm.storage import stored
from bourse.llm.text import bounded, whole_keys, words_of

SEED = 42
PIVOTS = 16
DENSE = 4096
FINE_BLOCKS = 16


def pivot_fingerprints(n: int = PIVOTS) -> np.ndarray:
    """The reference fingerprints: hashes of the numbers 0 to n-1, so about half their bits differ pairwise."""
    return np.array([xxhash.xxh64_intdigest(str(i), SEED) for i in range(n)], np.uint64)


def simhash(texts: pa.Array, shingle: int) -> np.ndarray:
    """One 64-bit fingerprint per text: a bit is set if over half of its shingles' hashes have it."""
    starts, words = words_of(texts)
    joined = pc.binary_join_element_wise(words, *pa.array(["", " "], pa.large_string()))
    if isinstance(joined, pa.ChunkedArray):
        joined = joined.combine_chunks()
    out = np.zeros(len(texts), np.uint64)
    if not len(words):
        return out
    at = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset: joined.offset + len(joined) + 1]
    data = joined.buffers()[2].to_pybytes()
    n_words = np.diff(starts)
    n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
    first = np.repeat(starts[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    last = np.minimum(first + shingle, np.repeat(starts[1:], n))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(at[first].tolist(), (at[last] - 1).tolist(), strict=True)),
                         np.uint64, len(first))
    full = np.flatnonzero(n)
    ends = np.cumsum(n)
    for i in full:
        mine = hashes[ends[i] - n[i]: ends[i]]
        ones = np.zeros(64, np.int64)
        for k in range(0, len(mine), 65536):
            bits = np.unpackbits(mine[k: k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.uint32)
        out[i] = np.packbits(2 * ones > n[i], bitorder="little").view(np.uint64)[0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (long).  A NULL or blank text has fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            yield pa.record_batch([batch.column(0), pa.array(simhash(batch.column(1), shingle).view(np.int64))],
                                  ["doc_id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def block_keys(fingerprint: Column, blocks: int, equal: int) -> Column:
    """Keys of which two fingerprints share one at least if ``equal`` of their ``blocks`` agree."""
    edges, keys = [64 * i // blocks for i in range(blocks + 1)], []
    for i, chosen in enumerate(combinations(range(blocks), equal)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(blocks), F.lit(i), fingerprint.bitwiseAND(F.lit(signed))))
    return F.array(*keys)


def linked(max_bits: int):
    """A function over batches of (key, p0, pivots, fingerprint, rep), sorted by key and p0, that yields links.

    Rows of one key are compared by growing distance in the sorted order.  A
    pair goes on only while its pivot distances differ by ``max_bits`` at most;
    then the differing bits are counted.  What a key links is returned as one
    star a group, not as pairs.
    """

    def compare(t: pa.Table) -> pa.RecordBatch:
        key, p0, fp, rep = (t.column(c).to_numpy() for c in ("key", "p0", "fingerprint", "rep"))
        table = np.frombuffer(b"".join(t.column("pivots").to_pylist()), np.int8).reshape(len(key), -1)
        labels, fp = np.arange(len(key)), fp.view(np.uint64)
        left, step = np.arange(len(key)), 0
        while len(left):
            step += 1
            left = left[left + step < len(key)]
            right = left + step
            near = (key[left] == key[right]) & (p0[right] - p0[left] <= max_bits)
            left, right = left[near], right[near]
            near = np.abs(table[left] - table[right]).max(axis=1, initial=0) <= max_bits
            a, b = left[near], right[near]
            near = np.bitwise_count(fp[a] ^ fp[b]) <= max_bits
            unite(labels, a[near], b[near])
        moved = labels != np.arange(len(key))
        return pa.record_batch([pa.array(rep[moved]), pa.array(rep[labels[moved]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(compare, whole_keys(batches, "key"))

    return run


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    doc_id of the group; one row per input row.  Equal fingerprints count as one
    point.  NULL and blank texts all have fingerprint zero and form a group.
    Rows with a NULL id keep a NULL component unless others share their group.

    Every distinct fingerprint is cut into ``max_bits + 3`` blocks, and two that
    are near agree on three of them at least, so candidates meet under a key of
    three blocks.  The fingerprints of keys that hold more than ``DENSE`` meet under
    finer keys instead, of all but ``max_bits`` of 16 blocks, which leave so few
    bits free that a key can hold 4096 at most.  No candidate is skipped.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    points = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")).where("rep is not null")
    pivots = [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(int(p)))) for p in pivot_fingerprints().view(np.int64)]
    table = stored(points.select("fingerprint", "rep", pivots[0].cast("int").alias("p0"), F.unhex(
        F.concat(*[F.lpad(F.hex(p.cast("long")), 2, "0") for p in pivots])).alias("pivots")), "pivot-table")

    fp = F.col("fingerprint")
    coarse = table.withColumn("key", F.explode(block_keys(fp, max_bits + 3, 3)))
    dense = coarse.groupBy("key").count().where(F.col("count") > DENSE).select("key")
    fine = coarse.join(dense, "key", "left_semi").drop("key").distinct().withColumn(
        "key", F.explode(block_keys(fp, FINE_BLOCKS, FINE_BLOCKS - max_bits)))
    keyed = coarse.join(dense, "key", "left_anti").unionByName(fine)
    links = keyed.repartition("key").sortWithinPartitions("key", "p0").mapInArrow(linked(max_bits), "a long, b long")
    groups = connected(links).withColumnRenamed("id", "rep")
    named = points.join(groups, "rep", "left").select("fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
