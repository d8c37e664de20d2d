"""Near-duplicate vectors by a pivot-permutation index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from bourse.llm.components import connected, unite
from bourse.llm.storage import stored
from bourse.llm.text import whole_keys

NEAREST = 8
PIVOTS = (128, 4096)
LIST_ROWS = 2048
PIVOT_COSINE = 0.8


def nearest_pivots(unit: np.ndarray, pivots: np.ndarray, nearest: int = NEAREST) -> np.ndarray:
    """The numbers of each vector's nearest pivots, ascending."""
    close = np.argsort(-(unit @ pivots.T), axis=1, kind="stable")[:, :nearest]
    return np.sort(close, axis=1).astype(np.int16)


def spread(pivots: np.ndarray, most: float = PIVOT_COSINE) -> np.ndarray:
    """The unit vectors in order, without those whose cosine with an earlier one that stays is ``most`` or more.

    A large group of near vectors would otherwise supply so many pivots that its
    members' nearest ones are nearly random, and hardly ever the same.
    """
    stays = np.ones(len(pivots), bool)
    for i in range(len(pivots)):
        if stays[i]:
            stays[i + 1:] &= pivots[i + 1:] @ pivots[i] < most
    return pivots[stays]


def first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The two smallest pivots that rows of ``a`` and ``b`` share, as one number, -1 where they share fewer."""
    shared = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a.astype(np.int64), 1 << 15)
    shared[a < 0] = 1 << 15
    two = np.sort(shared, axis=1)[:, :2]
    return np.where(two[:, 1] < 1 << 15, two[:, 0] * 32768 + two[:, 1], -1)


def unit(v: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, without overflow."""
    v = v / np.abs(v).max(axis=-1, keepdims=True)
    return v / np.linalg.norm(v, axis=-1, keepdims=True)


def compare(t: pa.Table, least: float, kind: str) -> pa.RecordBatch:
    """Links inside posting lists: each vector's number of links, and what it is joined to.

    A pair counts only in the list of the first two pivots that it shares, and in
    the part of that list made for its two chunks, so it counts once overall.
    """
    key, rep, copies, chunk, low, high, pivots = (
        t[c].to_numpy() for c in ("key", "rep", "copies", "chunk", "low", "high", "pivots"))
    near = np.frombuffer(b"".join(t["near"].to_pylist()), np.int16).reshape(len(key), -1)
    alike = np.flatnonzero(np.diff(key, prepend=~key[0]) == 0)
    busy = np.union1d(alike, alike - 1)
    place = np.zeros(len(key), np.int64)
    place[busy] = np.arange(len(busy))
    raw = [np.frombuffer(v, kind) for v in t["vector"].take(pa.array(busy)).to_pylist()]
    widest = max(map(len, raw), default=1)
    x = unit(np.array([np.pad(v, (0, widest - len(v))) if len(v) < widest else v for v in raw], np.float64).reshape(-1, widest))
    links, labels = np.zeros(len(key), np.int64), np.arange(len(key))
    left, step = busy, 0
    while len(left):
        step += 1
        left = left[left + step < len(key)]
        left = left[key[left] == key[left + step]]
        a, b = left, left + step
        kept = (np.minimum(chunk[a], chunk[b]) == low[a]) & (np.maximum(chunk[a], chunk[b]) == high[a])
        a, b = a[kept], b[kept]
        kept = np.einsum("ij,ij->i", x[place[a]], x[place[b]]) >= least
        a, b = a[kept], b[kept]
        own = first_shared(near[a], near[b]) == pivots[a]
        a, b = a[own], b[own]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        unite(labels, a, b)
    some = links > 0
    return pa.record_batch([pa.array(rep[some]), pa.array(rep[labels[some]]), pa.array(links[some])], ["a", "b", "links"])


def linked_vectors(vectors: DataFrame, least: float = 0.93, nearest: int = NEAREST) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) of one label whose cosine is ``least`` or more.

    Returns, for every row, ``vec_id``, ``n_links`` (rows linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (whether
    that is its own).  Vectors that are NULL, empty, zero, or hold NULL, NaN or
    infinite components, and rows without a label, link with nothing; so do vectors
    of different lengths.

    Equal vectors are compared once.  Each vector is described by its ``nearest``
    reference points, drawn from the vectors themselves, about two per square root
    of their number, no two of them near each other.  A posting list for every two points and label holds the vectors
    that have both among their nearest; those that share two points or more meet and
    are compared in double precision.  Long lists are split into chunk pairs.  Near
    vectors that share fewer than two points are missed.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), "label")
    sound = F.col("label").isNotNull() & (F.size("v") > 0) & F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    sound &= F.exists("v", lambda c: c != 0)
    rows = rows.withColumn("key", F.when(sound, F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.transform("v", lambda c: (c + 0.0).cast("string"))), 256)))
    rows = stored(rows, "vectors")
    points = rows.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"), F.first("v").alias("v"), F.first("label").alias("label"))
    points = stored(points.where("rep is not null"), "points")
    n = points.count()
    if not n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = int(np.clip(2 * n**0.5, *PIVOTS))
    drawn = points.orderBy(F.xxhash64("key")).limit(size).select("v").collect()
    references: dict[int, list[list[float]]] = {}
    for r in drawn:
        references.setdefault(len(r.v), []).append(r.v)
    pivots_of = {d: spread(unit(np.array(v))) for d, v in references.items()}
    kind = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v) for v in batch.column(0).to_pylist()]
            close = [np.array([0, 1], np.int16)] * len(vectors)
            for d in {len(v) for v in vectors} & {d for d, p in pivots_of.items() if len(p) > nearest}:
                mine = [i for i, v in enumerate(vectors) if len(v) == d]
                for i, c in zip(mine, nearest_pivots(unit(np.array([vectors[i] for i in mine])), pivots_of[d], nearest), strict=True):
                    close[i] = c
            close = [np.pad(c, (0, nearest - len(c)), constant_values=-1) if len(c) < nearest else c for c in close]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([v.astype(kind).tobytes() for v in vectors], pa.binary()),
                 pa.array([c.tobytes() for c in close], pa.binary()), pa.array([[int(p) for p in c if p >= 0] for c in close], pa.list_(pa.int64()))],
                ["rep", "copies", "family", "vector", "near", "nearest"])

    family = F.xxhash64("label", F.size("v"))
    index = points.select("v", "rep", "copies", family.alias("family")).mapInArrow(
        describe, "rep long, copies long, family long, vector binary, near binary, nearest array<long>")
    pairs = F.flatten(F.transform("nearest", lambda p: F.transform(F.filter("nearest", lambda q: q > p), lambda q: p * 32768 + q)))
    lists = index.withColumn("pivots", F.explode(pairs)).withColumn("key", F.xxhash64("family", "pivots")).drop("nearest", "family")
    long_lists = lists.groupBy("key").agg(F.ceil(F.count("*") / LIST_ROWS).alias("chunks")).where("chunks > 1")
    parts = lists.join(long_lists, "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    parts = parts.withColumn("chunk", F.pmod(F.xxhash64("rep"), F.col("chunks")))
    parts = parts.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
    parts = parts.withColumn("low", F.least("chunk", "other")).withColumn("high", F.greatest("chunk", "other")).drop("other", "chunks")
    parts = parts.withColumn("key", F.xxhash64("key", "low", "high")).repartition("key").sortWithinPartitions("key")
    found = stored(parts.mapInArrow(lambda b: (compare(t, least, kind) for t in whole_keys(b, "key")), "a long, b long, links long"), "vector-links")

    counts = found.groupBy(F.col("a").alias("rep")).agg(F.sum("links").alias("links"))
    groups = connected(found.select("a", "b")).withColumnRenamed("id", "rep")
    known = points.select("key", "rep", "copies").join(counts, "rep", "left").join(groups, "rep", "left")
    known = known.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "rep").alias("component"))
    out = rows.select("vec_id", "key").join(known, "key", "left")
    out = out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
