"""Helpers over Arrow batches of text: bounded slices and whitespace words.

A word is a run of characters other than the six ASCII white-space
characters; ``A`` to ``Z`` are lower-cased, other letters stay as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KEYED_ROWS = 20_000
SLICE_BYTES = 8_000_000


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of text, and at least one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        edges = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in order, and where each text's words start (one more entry than texts)."""
    whole = texts.cast(pa.large_string())
    whole = pa.concat_arrays([whole, whole[:0]])  # Arrow lower-cases a slice with an offset wrongly
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(whole, "")))
    flat = split.flatten()
    real = pc.not_equal(pc.binary_length(flat), 0)
    starts = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = split.offsets.to_numpy().astype(np.int64)
    return starts[offsets - offsets[0]].astype(np.int64), flat.filter(real)


def whole_keys(batches: Iterator[pa.RecordBatch], column: str, limit: int = KEYED_ROWS) -> Iterator[pa.Table]:
    """Tables of about ``limit`` rows from batches sorted by ``column``, never with a key's rows in two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(column).to_numpy()
        cut = int(np.flatnonzero(key == key[-1])[0])
        new = cut or (held and held[-1].column(column)[-1].as_py() != key[0])
        if new and sum(b.num_rows for b in held) + cut >= limit:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
            batch = batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
