"""Text quality by compression: which of two Zstandard dictionaries shortens a text more."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = 512
DICTIONARY_BYTES = 65536
SAMPLE_PER_CLASS = 1500
SAMPLE_TEXT_BYTES = 100_000
LEVEL = 3


@dataclass(frozen=True)
class CompressionModel:
    """Two trained dictionaries, and the logistic curve from size difference to probability."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def difference(self, texts: list[str | None]) -> np.ndarray:
        """(size with the bad dictionary - size with the good one) / bytes, over each whole text in short pieces."""
        tools = []
        for content in (self.good, self.bad):
            known = zstd.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            tools.append(zstd.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            good, bad = (sum(len(t.compress(data[k: k + PIECE])) for k in range(0, len(data), PIECE)) for t in tools)
            out[i] = (bad - good) / max(1, len(data))
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.difference(texts) + self.offset, -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak pull of the slope towards zero."""
    scale = x.std() or 1.0
    design, w = np.column_stack([x / scale, np.ones(len(x))]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        pull = np.array([1e-2, 1e-6])
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.diag(pull), design.T @ (y - p) - pull * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def trained_dictionary(texts: list[str], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary from the texts' pieces; their plain content where there is too little to train on."""
    data = [t.encode("utf-8", "replace") for t in texts]
    pieces = [d[k: k + PIECE] for d in data for k in range(0, len(d), PIECE)]
    try:
        return zstd.train_dictionary(size, pieces, level=LEVEL).as_bytes()
    except zstd.ZstdError:
        return b" ".join(pieces)[-size:] or b" "


def fit_compression_model(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> CompressionModel:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 good, 0 bad, others left out).

    Draws ``sample_per_class`` ids of each label, those with the smallest hashes, and
    reads only their texts, if they have 1 to ``SAMPLE_TEXT_BYTES`` bytes, so the driver
    holds a bounded sample.  Half of it fills the dictionaries, the other half, weighted
    to the labels' true shares, sets the curve.  With one label missing, every text
    gets the same score.
    """
    labels = labels.select("doc_id", "label").where("doc_id is not null and label in (0, 1)")
    totals = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    drawn = [labels.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class) for c in (0, 1)]
    sample = docs.select("doc_id", "text").where(F.octet_length("text").between(1, SAMPLE_TEXT_BYTES)).join(
        F.broadcast(drawn[0].union(drawn[1]).distinct()), "doc_id")
    rows = sorted((xxhash.xxh64_intdigest(r.text.encode()), r.text, r.label) for r in sample.select("text", "label").collect())
    texts = {c: [text for _, text, label in rows if label == c] for c in (0, 1)}
    share = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    prior = float(np.log(share / (1 - share)))
    if min(map(len, texts.values())) < 2:
        return CompressionModel(b" ", b" ", 0.0, prior)
    model = CompressionModel(trained_dictionary(texts[1][::2]), trained_dictionary(texts[0][::2]), 1.0, 0.0)
    held = {c: t[1::2] for c, t in texts.items()}
    x = model.difference(held[0] + held[1])
    slope, offset = logistic(x, np.repeat([0.0, 1.0], [len(held[0]), len(held[1])]))
    return CompressionModel(model.good, model.bad, slope, offset + prior - float(np.log(len(held[1]) / len(held[0]))))


def quality_score(text: Column, model: CompressionModel) -> Column:
    """Probability that a text is good; a NULL or empty text is scored as one that neither dictionary shortens."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()))

    return score(text)
