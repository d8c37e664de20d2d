"""Connected components: inside one task's arrays, and over a whole table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.storage import stored


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of positions ``a[i]`` and ``b[i]``; every label stays its group's smallest position."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low != high
        a, b = a[apart], b[apart]
        if len(a):
            np.minimum.at(labels, high[apart], low[apart])
            while (labels[labels] != labels).any():
                labels[:] = labels[labels]


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: columns ``id`` and ``component``.

    ``links`` has long columns ``a`` and ``b``; NULLs and self-links count for
    nothing, and ids without a link are absent from the result.  Each pass ties
    every id's larger neighbours, then its smaller ones, to the smallest of
    them, until nothing changes.  The number of passes grows with the logarithm
    of the longest chain.  Only aggregates and joins run, so no component has to
    fit in one task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        tied = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
        edges = stored(tied.union(least.select("a", "m")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("a")).distinct()
    return edges.union(roots.select("a", F.col("a").alias("b"))).toDF("id", "component")
