"""Ranked search against a plain scoring of every document, on small made-up texts."""

import collections
import math
import random
import re

import pytest

from bourse.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranking(docs, items, k):
    terms = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    n_docs, n_terms = sum(bool(w) for _, w in terms), sum(len(w) for _, w in terms)
    df = collections.Counter(w for _, words in terms for w in set(words))
    out = []
    for item, text in items:
        scores = []
        for i, words in terms:
            tf, score = collections.Counter(words), 0
            for w in TERM.findall((text or "").translate(LOWER)):
                if tf[w]:
                    m = 25 + 75 * len(words) * n_docs // n_terms
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m))
            if score > 0:
                scores.append((-score, i))
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def words():
    return [f"w{i}" for i in range(300)] + ["É", "漢字", "A1"]


@pytest.mark.parametrize("limits", [{}, {"BLOCK": 3, "SEGMENT_DOCS": 150, "QUERY_BLOCK": 7, "SHARD_BYTES": 900}])
def test_ranking_equals_plain_scoring(spark, words, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(4)
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [rng.choice([" ", ", ", "\n-"]).join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(900)]
    docs = [*enumerate([None, "", "...", "W1 w1 W2", "w299 " * 5000, *texts, *texts[:40]])]
    items = [*enumerate([None, "", "!?", "nowhere", "w1", "w299 W299", *[" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(20)], *texts[:10]])]
    frames = [spark.createDataFrame([(i, t, "x") for i, t in rows], f"{name} long, text string, score string") for name, rows in (("doc_id", docs), ("item_id", items))]
    for k in (1, 10):
        assert sorted(map(tuple, ranked_search.ranked(*frames, k).collect())) == plain_ranking(docs, items, k)


def test_nothing_to_search_or_to_ask(spark):
    docs, items = (spark.createDataFrame([], f"{name} long, text string") for name in ("doc_id", "item_id"))
    one = [spark.createDataFrame([(None, "a"), (1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id")]
    assert ranked_search.ranked(docs, one[1]).count() == ranked_search.ranked(one[0], items).count() == 0
    assert [r.doc_id for r in ranked_search.ranked(*one).collect()] == [1]


def test_queries_that_share_an_id_are_one(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c"), (3, "d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c"), (1, "a")], "item_id long, text string")
    assert [(r.rank, r.doc_id) for r in ranked_search.ranked(docs, items).collect()] == [(1, 1), (2, 2)]
