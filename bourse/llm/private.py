"""Personal data in texts: exact patterns, and a skip-chain random field for what they miss."""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bourse.llm.storage import sampled_texts
from bourse.llm.text import bounded

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
SAMPLE_DOCS = 3000
SAMPLE_TEXT_BYTES = 100_000
EDGES_AT_ONCE = 100_000
Span = tuple[int, int, int]

HOT = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
EDGE = "!\"#$%&'*,.:;<=>?[]^_`{|}~"


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from each ``@`` outwards so that long runs cost linear time."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything that the patterns and their checks accept, by kind and position."""
    if not HOT.search(text):
        return []
    found = [(0, a, b) for a, b in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (d.lstrip("0") for d in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def shape_of(text: str) -> str:
    """A token's letters as one sign and its runs of digits as their lengths."""
    runs = re.sub(r"[^\W\d_]+", "a", text)
    return re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", runs)[:60]


def features_of(text: str, shape: str) -> tuple[str, ...]:
    digits = re.sub(r"[^0-9]", "", text)
    kind = "letters" if re.search(r"[^\W\d_]", text) else "digits"
    checked = 16 <= len(digits) <= 19 and luhn(digits)
    return ("bias", f"shape {shape}", f"{kind} {min(len(digits), 20)} {checked}", f"dots {min(text.count('.'), 4)} {'@' in text}")


@dataclass(frozen=True)
class Tokens:
    """A text's words with a digit or ``@``, without punctuation at their edges.

    ``start``, ``end`` and ``position`` (the word's number in the text) have an entry
    per token, as have ``word``, ``shape`` and ``kind``: numbers of its lower-case
    text, its shape and its place in ``kinds``, the distinct sets of features.
    """

    start: np.ndarray
    end: np.ndarray
    position: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    kind: np.ndarray
    kinds: list[tuple[str, ...]]


def tokens(text: str) -> Tokens:
    places = tuple(array("i") for _ in range(6))
    words: dict[str, tuple[int, int, int]] = {}
    lowered, shapes, kinds = ({} for _ in range(3))
    for position, m in enumerate(WORD.finditer(text)):
        word = m[0]
        if not HOT.search(word):
            continue
        core = word.strip(EDGE)
        if not core:
            continue
        known = words.get(core)
        if known is None:
            shape = shape_of(core)
            known = words[core] = (lowered.setdefault(core.lower(), len(lowered)), shapes.setdefault(shape, len(shapes)),
                                   kinds.setdefault(features_of(core, shape), len(kinds)))
        start = m.start() + word.index(core)
        for column, value in zip(places, (start, start + len(core), position, *known), strict=True):
            column.append(value)
    return Tokens(*[np.array(c, np.int32) for c in places], list(kinds))


def labels_of(nodes: Tokens, spans: list[Span]) -> np.ndarray:
    """Each token's label from the spans over it, 0 where none is."""
    out = np.zeros(len(nodes.start), np.int64)
    for kind, a, b in spans:
        out[np.searchsorted(nodes.end, a, "right"): np.searchsorted(nodes.start, b, "left")] = kind + 1
    return out


def edges(nodes: Tokens) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs of tokens that are neighbours in the text, a token and its next repetition, and one and the next of like shape."""
    beside = np.flatnonzero(np.diff(nodes.position) == 1)
    out = [(beside, beside + 1)]
    for alike in (nodes.word, nodes.shape):
        order = np.argsort(alike, kind="stable").astype(np.int32)
        a, b = order[:-1], order[1:]
        met = alike[a] == alike[b]
        if alike is nodes.shape:
            met &= nodes.word[a] != nodes.word[b]
        out.append((a[met], b[met]))
    return out


@dataclass(frozen=True)
class SkipChainField:
    """Log potentials: of labels by a token's features, and of label pairs by the type of their edge."""

    unary: dict[str, np.ndarray]
    pairs: np.ndarray

    def beliefs(self, nodes: Tokens, passes: int = 12, damping: float = 0.3) -> np.ndarray:
        """Label probabilities of every token, by loopy message passing over all edges at once.

        Each type of edge has an array of messages for either direction, which are renewed
        ``EDGES_AT_ONCE`` at a time: a long text needs little more memory than its messages.
        """
        none = np.zeros(len(LABELS))
        own = np.array([sum((self.unary.get(f, none) for f in fs), none) for fs in nodes.kinds], np.float32).reshape(-1, len(LABELS))[nodes.kind]
        ways = [(np.exp(table).astype(np.float32), source, target) for pair, (a, b) in zip(self.pairs, edges(nodes), strict=True)
                for table, source, target in ((pair, a, b), (pair.T, b, a))]
        sent = [np.zeros((len(source), len(LABELS)), np.float32) for _, source, _ in ways]

        def gathered() -> np.ndarray:
            total = own.copy()
            for (_, _, target), messages in zip(ways, sent, strict=True):
                total[target] += messages  # a token has at most one edge of each type and direction
            return total

        for _ in range(passes if any(map(len, sent)) else 0):
            total = gathered()
            for k in range(0, len(ways), 2):
                for at in range(0, len(sent[k]), EDGES_AT_ONCE):
                    part = slice(at, at + EDGES_AT_ONCE)
                    old = [sent[k][part], sent[k + 1][part]]
                    new = []
                    for (table, source, _), back in zip(ways[k: k + 2], old[::-1], strict=True):
                        known = total[source[part]] - back
                        message = np.log(np.exp(known - known.max(axis=1, keepdims=True)) @ table)
                        new.append(message - message.max(axis=1, keepdims=True))
                    for way, (before, after) in enumerate(zip(old, new, strict=True)):
                        sent[k + way][part] = damping * before + (1 - damping) * after
        total = gathered()
        total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / total.sum(axis=1, keepdims=True)


def fit_field(texts: list[str], steps: int = 300, rate: float = 0.5) -> SkipChainField:
    """Learn from the labels that the patterns give: features by logistic regression, edges by how often labels meet."""
    n = len(LABELS)
    names: dict[str, int] = defaultdict(lambda: len(names))
    rows, gold = [], []
    together = np.full((3, n, n), 0.1) + np.eye(n)
    for text in texts:
        nodes = tokens(text)
        given = labels_of(nodes, pattern_spans(text))
        kinds = [tuple(names[f] for f in fs) for fs in nodes.kinds]
        rows += [kinds[k] for k in nodes.kind.tolist()]
        gold += given.tolist()
        for kind, (a, b) in enumerate(edges(nodes)):
            np.add.at(together[kind], (given[a], given[b]), 0.5)
            np.add.at(together[kind], (given[b], given[a]), 0.5)
    weights = np.zeros((len(names), n))
    if rows:
        counted = Counter(zip(rows, gold, strict=True))
        x = np.array([r for r, _ in counted])
        y = np.eye(n)[[g for _, g in counted]]
        size = np.array(list(counted.values()), float)[:, None]
        seen = np.zeros(len(names))
        np.add.at(seen, x, size)
        for _ in range(steps):
            z = weights[x].sum(axis=1)
            p = np.exp(z - z.max(axis=1, keepdims=True))
            slope = np.zeros_like(weights)
            np.add.at(slope, x, ((y - p / p.sum(axis=1, keepdims=True)) * size)[:, None, :])
            weights += rate * (slope - 0.01 * weights) / (seen[:, None] + 1)
    joint = together / together.sum(axis=(1, 2), keepdims=True)
    alone = joint.sum(axis=2)
    pairs = np.clip(np.log(joint / (alone[:, :, None] * alone[:, None, :])), -2, 2)
    return SkipChainField({f: weights[i] for f, i in names.items()}, pairs)


def field_spans(text: str, base: list[Span], field: SkipChainField, least: float) -> list[Span]:
    """What the field adds: tokens outside all pattern spans that have one label with probability ``least``."""
    nodes = tokens(text)
    free = labels_of(nodes, base) == 0
    if not free.any():
        return []
    beliefs = field.beliefs(nodes)
    label = beliefs.argmax(axis=1)
    sure = np.flatnonzero(free & (label > 0) & (beliefs.max(axis=1) >= least))
    out: list[Span] = []
    last = -2
    for i in sure.tolist():
        if label[i] == 4 and last == i - 1 and out[-1][0] == 3 and nodes.position[i] - nodes.position[last] == 1:
            out[-1] = (3, out[-1][1], int(nodes.end[i]))
        else:
            out.append((int(label[i]) - 1, int(nodes.start[i]), int(nodes.end[i])))
        last = i
    return out


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in square brackets; overlapping spans count as the first."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"[{KINDS[kind].upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def personal_data(docs: DataFrame, least: float = 0.9, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """All columns of ``docs`` with ``private_spans`` and ``redacted_text``; ``text`` is the column searched.

    ``private_spans`` is an array of (kind, start, end, by_pattern), by kind (email,
    ip, card, phone) and start, in code points with the end exclusive.  Pattern
    matches always stay; the field adds tokens of probability ``least`` or more.
    The field is learnt from at most ``sample_docs`` texts with a digit or ``@``, of
    up to ``SAMPLE_TEXT_BYTES`` bytes, those with the smallest hashes.  A NULL text
    has no spans and stays NULL; columns of the two new names are replaced.
    """
    candidates = docs.where(F.col("text").rlike("[0-9@]") & (F.octet_length("text") <= SAMPLE_TEXT_BYTES))
    field = docs.sparkSession.sparkContext.broadcast(fit_field(sampled_texts(candidates, "text", sample_docs)))
    kept = [c for c in docs.columns if c.lower() not in ("private_spans", "redacted_text")]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    at = [c.lower() for c in kept].index("text")
    span = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    schema = StructType([*docs.schema, *StructType.fromDDL(f"private_spans {span}, redacted_text string")])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, kept[at]):
            spans, clean = [], []
            for text in batch.column(at).to_pylist():
                base = pattern_spans(text or "")
                more = field_spans(text, base, field.value, least) if text and HOT.search(text) else []
                rows = sorted([(*s, True) for s in base] + [(*s, False) for s in more])
                spans.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for k, a, b, p in rows])
                clean.append(redact(text, base + more) if rows else text)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind), pa.array(clean, pa.string())],
                                             [*batch.schema.names, "private_spans", "redacted_text"])

    return docs.mapInArrow(run, schema)
