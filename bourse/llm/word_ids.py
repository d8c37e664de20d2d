"""Texts as sequences of distinct words, for tokenizers that never join what stands before a space with what follows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def runs(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of all runs one after another: ``size`` places from each ``begin`` on."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


def word_places(texts: pa.Array, space_first: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words, which of them follow each other in the texts, and where each text starts (one more entry than texts).

    Texts in which spaces meet, or that end in one, are one word each, with the spaces in
    it; so are those that begin with one where ``space_first`` puts another before it.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    whole = pc.or_(pc.match_substring(texts, "  "), pc.ends_with(texts, " "))
    if space_first:
        whole = pc.or_(whole, pc.starts_with(texts, " "))
    split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    starts = split.offsets.to_numpy().astype(np.int64)
    coded = split.flatten().dictionary_encode()
    which = coded.indices.to_numpy().astype(np.int64)
    odd = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    which[(starts - starts[0])[odd]] = len(coded.dictionary) + np.arange(len(odd))
    return pa.concat_arrays([coded.dictionary, texts.take(pa.array(odd))]), which, starts - starts[0]


def joined_ids(coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All 32-bit ids in order, and where those of each entry start (one more than entries)."""
    ends = np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded))) // 4
    return np.frombuffer(b"".join(coded), np.uint32), np.concatenate([[0], ends])
