"""Token operators against the tokenizer libraries and brute force, on small made-up texts."""

import collections
import itertools
import os
import random
from array import array

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from bourse.llm import alignment, byte_pairs

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the ", "of", "  ", " ", "\n", "\t", "tion", "é", "漢字", "\U0001f600", "'s", "123", ",", "<|endoftext|>", "</s>", "▁", "\0", "A", "xx"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(300)]
    plain = ["".join(rng.choices(PARTS[:1] + PARTS[6:8], k=rng.randint(1, 60))).strip() for _ in range(60)]
    return [None, "", " ", "ab" * 3000, "x" * 64, "漢" * 500, *made, *plain, *plain[:5]]


def frame(spark, texts):
    """Documents with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], "doc_id long, text string, groups string, n_a long")


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(A)


def test_ids_and_decoded_texts_equal_the_library(spark, library, texts):
    coded = byte_pairs.encoded(frame(spark, texts), A)
    got = {r.doc_id: r for r in byte_pairs.decoded(coded, A).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert array("I", got[i].token_ids).tolist() == ids
        assert got[i].n_tokens == len(ids)
        assert got[i].text == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.decoded(byte_pairs.encoded(frame(spark, []), A), A).count() == 0


def test_ids_that_break_a_character_decode_like_the_library(spark, library):
    ids = library.encode("漢字 é", add_special_tokens=False).ids
    rows = [array("I", part).tobytes() for part in (ids[1:], ids[:1], [])] + [None]
    made = spark.createDataFrame(list(enumerate(map(lambda r: r and bytearray(r), rows))), "n long, token_ids binary")
    got = {r.n: r.text for r in byte_pairs.decoded(made, A).collect()}
    assert got == {0: library.decode(ids[1:]), 1: library.decode(ids[:1]), 2: "", 3: ""}


def test_long_and_short_pieces_merge_alike():
    rng, coder = random.Random(1), byte_pairs.BytePairs(A)
    pieces = ["".join(rng.choices("theindo", k=rng.randint(1, 60))).encode() for _ in range(500)]
    assert coder.merge_many(pieces) == [array("I", coder.merge(p)).tobytes() for p in pieces]


def test_merge_path_equals_sorted_search():
    rng = np.random.default_rng(1)
    for n in range(200):
        ends = np.arange(1, n + 2)
        a, b = (np.append(ends[:-1][rng.random(n) < rng.random()], n + 1) for _ in range(2))
        both = np.intersect1d(a, b)
        for got, own in zip(alignment.merge_path(a, b, int(rng.integers(1, 40))), (a, b), strict=True):
            assert got.tolist() == np.searchsorted(both, own).tolist()


def plain_alignment(library, pieces, texts):
    """Alignment of each text by plain loops."""
    spelt = byte_pairs.BytePairs(A).bytes
    found = []
    for text in texts:
        library.encode_special_tokens = True
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        library.encode_special_tokens = False
        b = pieces.encode(text) if text else []
        told = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(told) != f" {text}".encode():
            a, b, told = [], [], []
        ends = [list(itertools.accumulate(map(len, side))) for side in ([spelt[i] for i in a], told)]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        found.append((a, b, groups))
    linked = [[pair for group in groups for pair in itertools.product(*group)] for *_, groups in found]
    counts = collections.Counter(pair for pairs in linked for pair in set(pairs))
    most = collections.defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(len(a), len(b), len(groups), len(pairs), sum(counts[p] == most[p[0]] for p in pairs), sum(counts[p] for p in pairs),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups))
            for (a, b, groups), pairs in zip(found, linked, strict=True)]


@pytest.mark.parametrize("table_pairs", [alignment.TABLE_PAIRS, 100])
def test_alignment_equals_brute_force(spark, library, texts, table_pairs):
    pieces = sentencepiece.SentencePieceProcessor(model_file=B)
    chosen = texts[:3] + texts[6:]
    expected = plain_alignment(library, pieces, chosen)
    rows = alignment.aligned(frame(spark, chosen), A, B, table_pairs).collect()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows}
    assert [got[i] for i in range(len(chosen))] == expected
    assert alignment.aligned(frame(spark, []), A, B).count() == 0
