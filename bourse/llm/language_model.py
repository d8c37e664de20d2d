"""Score texts with a hierarchical Pitman-Yor language model learnt from a corpus.

Every previous word is a restaurant whose customers are the words that follow it.
The first customer of each table took its word from the level below, one restaurant
of all the corpus' words, and that in turn from the words' spelling: every context
of three letters is a restaurant whose parent is the context without its furthest
letter, shared with all contexts that end alike.  So any word, known or not, has a
probability after any other, and they sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.storage import stored
from bourse.llm.text import bounded, words_of

LETTERS = 36
ORDER = 4
SHAPE = (LETTERS,) * ORDER
DISCOUNT, STRENGTH = 0.5, 1.0
WORD_STRENGTH = 10.0
CHAINS, SWEEPS, BURN_IN = 3, 9, 4
SEATINGS = 4
FREQUENT = 65_536
CONTEXTS, ENDINGS = 65_536, 1_024
CONTEXT_DISCOUNT, CONTEXT_STRENGTH = 0.75, 1.0
GROUP_TOKENS = 3_000_000
END = ""


def seat(customers: np.ndarray, others: np.ndarray | float, parent: np.ndarray, discount: float, strength: float,
         rng: np.random.Generator | None) -> np.ndarray:
    """Tables taken when all customers of each dish leave their restaurant and sit down again one after another.

    Without ``rng`` these are the expected tables, which are the same each time.

    ``others`` are the restaurant's tables with other dishes and ``parent`` the
    dish's probability one level below.  From the 32nd customer on, groups of a
    sixteenth of those seated choose by the same odds.
    """
    tables, seated = np.minimum(customers, 1).astype(np.float64), 1
    others = np.broadcast_to(others, customers.shape)
    active = np.flatnonzero(customers > 1)
    while len(active):
        step = max(1, seated // 16)
        new = (strength + discount * (others[active] + tables[active])) * parent[active]
        odds = new / (new + seated - discount * tables[active])
        sitting, odds = np.minimum(step, customers[active] - seated), np.clip(odds, 0, 1)
        tables[active] += sitting * odds if rng is None else rng.binomial(sitting.astype(np.int64), odds)
        seated += step
        active = active[customers[active] > seated]
    return tables


def predictive(customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """Probability of each letter (last axis) after each context."""
    total, taken = customers.sum(axis=-1, keepdims=True), tables.sum(axis=-1, keepdims=True)
    return (np.maximum(customers - DISCOUNT * tables, 0) + (STRENGTH + DISCOUNT * taken) * parent) / (STRENGTH + total)


def spelling_chain(counts: np.ndarray, seed: int) -> np.ndarray:
    """The mean probability of a letter after each context over one Gibbs chain's sweeps past the burn-in.

    A sweep reseats the restaurants of the longest contexts, whose tables are the
    customers of the next shorter ones, down to the one without context, and then
    renews the probabilities upwards.
    """
    rng = np.random.default_rng(seed)
    chances = [np.full((LETTERS,) * (k + 1), 1 / LETTERS) for k in range(ORDER)]
    mean, seen = np.zeros(SHAPE), []
    for sweep in range(SWEEPS):
        customers, levels = counts.reshape(SHAPE).astype(np.float64), []
        for k in reversed(range(ORDER)):
            parent = np.broadcast_to(chances[k - 1] if k else 1 / LETTERS, customers.shape)
            there = np.nonzero(customers)
            tables = np.zeros(customers.shape)
            tables[there] = 1
            before = seen[k] if seen else tables
            others = (before.sum(axis=-1, keepdims=True) - before)[there]
            tables[there] = seat(customers[there], others, parent[there], DISCOUNT, STRENGTH, rng)
            levels.append((customers, tables))
            customers = tables.sum(axis=0)
        levels.reverse()
        seen = [tables for _, tables in levels]
        for k, (customers, tables) in enumerate(levels):
            chances[k] = predictive(customers, tables, chances[k - 1] if k else np.float64(1 / LETTERS))
        if sweep >= BURN_IN:
            mean += chances[-1] / (SWEEPS - BURN_IN)
    return mean


class Speller:
    """Words as letters: the commonest bytes each, one letter for all other bytes, and 0 for a word's start and end."""

    def __init__(self, byte_counts: dict[int, float]) -> None:
        common = sorted(byte_counts, key=lambda b: (-byte_counts[b], b))[: LETTERS - 2]
        self.letter = np.full(256, LETTERS - 1)
        self.letter[common] = np.arange(1, len(common) + 1)
        self.letter[10] = 0
        self.rare = -np.log10(255 - len(common))

    def events(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word: the cell of every letter in its context, whether its byte is a rare one, and where words start."""
        spaced = pc.binary_join_element_wise(words.cast(pa.large_string()), *pa.array(["\n\n\n", ""], pa.large_string()))
        size = pc.binary_length(spaced).to_numpy()
        data = np.frombuffer("".join(spaced.to_pylist()).encode(), np.uint8)
        letters = np.concatenate([np.zeros(ORDER - 1, np.int64), self.letter[data]])
        cell = np.zeros(len(data), np.int64)
        for k in range(ORDER):
            cell = cell * LETTERS + letters[k: k + len(data)]
        ends = np.cumsum(size)
        real = np.ones(len(data), bool)
        real[ends - 1] = real[ends - 2] = False
        return cell[real], letters[ORDER - 1:][real] == LETTERS - 1, (ends - size) - 2 * np.arange(len(size))

    def log10(self, words: pa.Array, table: np.ndarray) -> np.ndarray:
        """log10 probability of spelling each word, its end included."""
        cells, rare, starts = self.events(words)
        return np.add.reduceat(table[cells] + self.rare * rare, starts) if len(starts) else np.zeros(0)


def word_counts(docs: DataFrame, learn: Column) -> DataFrame:
    """``word`` and ``n``, its count in the texts to learn from; every text ends with the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            starts, words = words_of(batch.column(0))
            coded = words.dictionary_encode()
            learnt = pc.fill_null(batch.column(1), False).to_numpy(zero_copy_only=False)
            n = np.bincount(coded.indices.to_numpy(), np.repeat(learnt, np.diff(starts)), len(coded.dictionary))
            yield pa.record_batch([pa.concat_arrays([coded.dictionary, pa.array([END], pa.large_string())]).cast(pa.string()),
                                   pa.array(np.append(n, learnt.sum()).astype(np.int64))], ["word", "n"])

    return docs.select("text", learn.alias("learn")).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def fit_spelling(words: DataFrame, speller: Speller) -> np.ndarray:
    """log10 probability of every letter after every context, from ``words`` and their ``tables``.

    The counts have a fixed number of cells, so the driver and every chain hold a bounded table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LETTERS**ORDER)
        for batch in batches:
            cells, _, starts = speller.events(batch.column(0))
            tables = np.repeat(batch.column(1).to_numpy(), np.diff(np.append(starts, len(cells))))
            total += np.bincount(cells, tables, len(total))
        there = np.flatnonzero(total)
        yield pa.record_batch([pa.array(there), pa.array(total[there])], ["cell", "n"])

    spark = words.sparkSession
    counted = words.where("tables > 0").select("word", "tables").mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    counts = np.zeros(LETTERS**ORDER, np.float32)
    counts[rows["cell"].to_numpy(np.int64)] = np.round(rows["n"].to_numpy(float))
    shared = spark.sparkContext.broadcast(counts)

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                yield pd.DataFrame({"means": [spelling_chain(shared.value, int(seed)).astype(np.float32).tobytes()]})

    means = spark.range(0, CHAINS, 1, CHAINS).mapInPandas(chain, "means binary")
    total = sum(np.frombuffer(r.means, np.float32) for r in means.toLocalIterator())
    shared.unpersist()
    return np.log10(total / CHAINS)


def fit_words(docs: DataFrame, learn: Column, rounds: int = 2) -> tuple[DataFrame, int, int]:
    """Every word's count ``n`` and log10 probability ``score``, with the number of tokens and of distinct ones learnt from.

    Word seatings and the spelling model are sampled in turn: each round learns
    spelling from the words at the tables, then seats the words anew.
    """
    words = stored(word_counts(docs, learn), "words")
    sizes = words.agg(F.sum("n").alias("n"), *[F.count_if(c).alias(a) for a, c in (
        ("v", F.col("n") > 0), ("once", F.col("n") == 1), ("twice", F.col("n") == 2))]).first()
    tokens, distinct = int(sizes.n or 0), int(sizes.v)
    discount = (sizes.once + 1) / (sizes.once + 2 * sizes.twice + 2)

    def read_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer("".join(batch.column(0).to_pylist()).encode(), np.uint8), minlength=256)
        yield pa.record_batch([pa.array(np.arange(256)), pa.array(total)], ["byte", "n"])

    letters = words.where("n > 0").select("word").mapInArrow(read_bytes, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n"))
    speller = Speller({r.byte: r.n for r in letters.where("n > 0").collect()})
    seated = words.withColumn("tables", F.least("n", F.lit(1)).cast("double"))
    total = float(distinct)
    for k in range(rounds):
        table = words.sparkSession.sparkContext.broadcast(fit_spelling(seated, speller))

        def sit(batches: Iterator[pa.RecordBatch], k: int = k, total: float = total) -> Iterator[pa.RecordBatch]:
            context = TaskContext.get()
            rng = np.random.default_rng([k, context.partitionId() if context else 0])
            for batch in batches:
                spelt = speller.log10(batch.column(0), table.value)
                n = batch.column(1).to_numpy()
                tables = np.mean([seat(n, total, 10.0**spelt, discount, WORD_STRENGTH, rng) for _ in range(SEATINGS)], axis=0)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tables), pa.array(spelt.astype(np.float64))], ["word", "n", "tables", "spelt"])

        seated = stored(words.mapInArrow(sit, "word string, n long, tables double, spelt double"), "seated-words")
        spelt = F.pow(F.lit(10.0), "spelt")
        now = seated.where("n > 0").agg(F.sum("tables").alias("tables"), F.sum(spelt).alias("spelt")).first()
        total = float(now.tables or 0)
    new = WORD_STRENGTH + discount * total
    unknown = float(np.log10(new * max(1 - (now.spelt or 0), 1e-9)))
    known = F.log10(F.col("n") - discount * F.col("tables") + new * spelt)
    score = F.when(F.col("n") > 0, known).otherwise(unknown) - float(np.log10(WORD_STRENGTH + tokens))
    return seated.select("word", "n", score.alias("score")), tokens, distinct


class Lexicon:
    """The commonest words, by falling count, with their keys, counts and log10 probabilities without context."""

    def __init__(self, words: pd.DataFrame) -> None:
        self.words = pa.array(words["word"], pa.large_string())
        self.n, self.score = words["n"].to_numpy(float), words["score"].to_numpy(float)
        keys = word_keys(self.words)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key's word, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def pair_keys(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    return words + (contexts.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


class Tokens:
    """The words of some texts and one end for each: their text, their word and what stands before them.

    The context of a token is the word before it, or the end of the last text.  Words that
    are not among the commonest share a context with those of the same last two letters.
    """

    def __init__(self, texts: pa.Array, lexicon: Lexicon) -> None:
        starts, words = words_of(texts)
        self.texts, n = len(starts) - 1, len(words)
        coded = pa.concat_arrays([words, pa.array([END] * self.texts, pa.large_string())]).dictionary_encode()
        self.code = coded.indices.to_numpy().astype(np.int64)
        self.text = np.concatenate([np.repeat(np.arange(self.texts), np.diff(starts)), np.arange(self.texts)])
        self.keys = word_keys(coded.dictionary)
        self.place = pc.fill_null(pc.index_in(coded.dictionary, value_set=lexicon.words), -1).to_numpy().astype(np.int64)
        before = np.full(n + self.texts, self.code[-1])
        before[1:n] = self.code[: max(n - 1, 0)]
        full = np.flatnonzero(np.diff(starts))
        before[starts[full]] = self.code[-1]
        before[n + full] = self.code[starts[full + 1] - 1]
        named = CONTEXTS - ENDINGS
        ending = word_keys(pc.utf8_slice_codeunits(coded.dictionary, -2)) % np.uint64(ENDINGS)
        self.context = np.where((self.place >= 0) & (self.place < named), self.place, named + ending.astype(np.int64))[before]


def by_group(group: np.ndarray, code: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """The columns' values of each group as bytes, those of a word together."""
    order = np.lexsort((code, group))
    edges = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield int(group[order[a]]), [c[order[a:b]].tobytes() for c in columns]


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


class Contexts:
    """Customers and tables of every context's restaurant, and the pairs so common that each task knows them."""

    def __init__(self, docs: DataFrame, learn: Column, lexicon: Lexicon, tokens: int, groups: int) -> None:
        """Count the words after each context, in groups of words, and seat them.

        The seating starts from the tables that the process expects of so many customers.
        """
        spark = docs.sparkSession
        named = CONTEXTS - ENDINGS
        customers = np.full(CONTEXTS, max(tokens - lexicon.n[:named].sum(), 0) / ENDINGS)
        customers[:named] = 0
        customers[: len(lexicon.n[:named])] = lexicon.n[:named]
        self.expected = customers**CONTEXT_DISCOUNT / CONTEXT_DISCOUNT
        shared = spark.sparkContext.broadcast((lexicon, self.expected))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches):
                t = Tokens(batch.column(0), shared.value[0])
                learnt = pc.fill_null(batch.column(1), False).to_numpy(zero_copy_only=False)[t.text]
                pairs, n = np.unique(t.code[learnt] * CONTEXTS + t.context[learnt], return_counts=True)
                code = pairs // CONTEXTS
                rows = [(g, *c) for g, c in by_group((t.keys[code] % np.uint64(groups)).astype(np.int64), code, t.keys[code],
                                                     (pairs % CONTEXTS).astype(np.uint16), n.astype(np.uint32))]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), *[pa.binary()] * 3), strict=True)]
                                      if rows else [pa.array([], pa.int64()), *[pa.array([], pa.binary())] * 3], ["bucket", "words", "contexts", "n"])

        def seated(group: pa.Table) -> pa.Table:
            lexicon, expected = shared.value
            words, contexts = joined(group["words"], np.uint64), joined(group["contexts"], np.uint16)
            _, first, pair = np.unique(pair_keys(words, contexts), return_index=True, return_inverse=True)
            n = np.bincount(pair, joined(group["n"], np.uint32))
            words, contexts = words[first], contexts[first].astype(np.int64)
            tables = pair_tables(n, contexts, lexicon.find(words), lexicon, expected)
            sums = [np.bincount(contexts, x, CONTEXTS) for x in (n, tables)]
            there, common = np.flatnonzero(sums[0]), np.flatnonzero(n > GROUP_TOKENS / 64)
            return pa.table({"word": pa.concat_arrays([pa.nulls(len(there), pa.int64()), pa.array(words[common].view(np.int64))]),
                             "context": np.concatenate([there, contexts[common]]),
                             "n": np.concatenate([sums[0][there], n[common]]), "tables": np.concatenate([sums[1][there], tables[common]])})

        dealt = docs.select("text", learn.alias("learn")).mapInArrow(count, "bucket long, words binary, contexts binary, n binary")
        found = dealt.groupBy("bucket").applyInArrow(seated, "word long, context long, n double, tables double")
        rows = found.groupBy("word", "context").agg(F.sum("n").alias("n"), F.sum("tables").alias("tables")).toPandas()
        whole, pairs = rows[rows["word"].isna()], found_pairs(rows, lexicon)
        self.customers, self.tables = np.zeros(CONTEXTS), np.zeros(CONTEXTS)
        self.customers[whole["context"].to_numpy(np.int64)] = whole["n"]
        self.tables[whole["context"].to_numpy(np.int64)] = whole["tables"]
        self.pairs = pairs["pair"].to_numpy(np.int64)
        at = self.pairs // CONTEXTS
        self.pair_scores = self.log10(pairs["n"].to_numpy(float), pairs["tables"].to_numpy(float), self.pairs % CONTEXTS, lexicon.score[at])

    def log10(self, n: np.ndarray, tables: np.ndarray, contexts: np.ndarray, score: np.ndarray) -> np.ndarray:
        """log10 probability of words seen ``n`` times after their contexts, at ``tables``, from ``score``, that without context."""
        new = CONTEXT_STRENGTH + CONTEXT_DISCOUNT * self.tables[contexts]
        return np.log10(n - CONTEXT_DISCOUNT * tables + new * 10.0**score) - np.log10(CONTEXT_STRENGTH + self.customers[contexts])

    def known_pairs(self, pairs: np.ndarray) -> np.ndarray:
        """The place of each pair among the common ones, or -1."""
        if not len(self.pairs):
            return np.full(len(pairs), -1)
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, at, -1)


def found_pairs(rows: pd.DataFrame, lexicon: Lexicon) -> pd.DataFrame:
    """The common pairs of the commonest words, by ``pair``: the word's place and the context in one number."""
    pairs = rows[rows["word"].notna()]
    place = lexicon.find(np.array([int(w) for w in pairs["word"]], np.int64).view(np.uint64))
    return pairs.assign(pair=place * CONTEXTS + pairs["context"].to_numpy(np.int64))[place >= 0].sort_values("pair")


def pair_tables(n: np.ndarray, contexts: np.ndarray, place: np.ndarray, lexicon: Lexicon, expected: np.ndarray) -> np.ndarray:
    """Expected tables of words seen ``n`` times after their contexts; those beyond the commonest words share one."""
    parent = np.where(place >= 0, 10.0 ** lexicon.score[place], 0) if len(lexicon.score) else np.zeros(len(n))
    return seat(n, expected[contexts], parent, CONTEXT_DISCOUNT, CONTEXT_STRENGTH, None)


def scored(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text of ``docs`` (``doc_id``, ``text``) with a model of those for which ``learn`` holds.

    Returns, one row per input row, ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in learning), ``train_tokens``, ``base_score`` (log10
    probability under add-one unigram counts) and ``score`` (under the model).  A NULL
    text is an empty one, of one token.  Perplexity is 10 to the power of
    ``-score / n_tokens``.

    Tokens meet the others of their word, or of their word and context where the word is
    one of the commonest, in groups that grow in number with the corpus.  Each group
    adds up what it knows of every text, and a text's sums meet again at the end.
    """
    words, tokens, distinct = fit_words(docs, learn)
    lexicon = Lexicon(words.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas())
    groups = 1 + tokens // GROUP_TOKENS
    model = Contexts(docs, learn, lexicon, tokens, groups)
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, model))
    kinds = {"bucket": pa.int64(), "part": pa.int64(), "ids": pa.list_(pa.int64()), "words": pa.binary(), "contexts": pa.binary(), "texts": pa.binary()}
    dealt_schema = "bucket long, part long, ids array<long>, words binary, contexts binary, texts binary"

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], list(kinds))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, model = shared.value
        part = TaskContext.get().partitionId() << 32
        for batch in bounded(batches):
            t = Tokens(batch.column(1), lexicon)
            learnt = pc.fill_null(batch.column(2), False).to_numpy(zero_copy_only=False)
            place = t.place[t.code]
            common = place >= 0
            pair = model.known_pairs(np.where(common, place * CONTEXTS + t.context, -1))
            n = lexicon.n[place[common]]
            sums = [np.bincount(t.text, minlength=t.texts), np.bincount(t.text[common], n > 0, t.texts),
                    np.bincount(t.text[common], np.log10(n + 1), t.texts), np.bincount(t.text[pair >= 0], model.pair_scores[pair[pair >= 0]], t.texts)]
            yield rows_of([(part % groups, part, batch.column(0).to_pylist(), None, None, np.stack(sums).astype(float).tobytes())])
            left = pair < 0
            code, context, text = t.code[left], t.context[left], t.text[left]
            keys = t.keys[code]
            spread = np.where(common[left], pair_keys(keys, context) >> np.uint64(20), keys)
            marked = (text * 2 + learnt[text]).astype(np.uint32 if t.texts > 32_768 else np.uint16)
            yield rows_of([(g, part, None, *c) for g, c in by_group(
                (spread % np.uint64(groups)).astype(np.int64), code, keys, context.astype(np.uint16), marked)])
            part += 1

    def deal_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = word_keys(batch.column(0).cast(pa.large_string()))
            yield rows_of([(g, None, None, *c) for g, c in by_group(
                (keys % np.uint64(groups)).astype(np.int64), keys, keys, batch.column(1).to_numpy(), batch.column(2).to_numpy())])

    def add_up(group: pa.Table) -> pa.Table:
        lexicon, model = shared.value
        given = group.filter(pc.is_valid(group["ids"]))
        parts = group.filter(pc.and_(pc.is_valid(group["part"]), pc.is_null(group["ids"])))
        rare = group.filter(pc.is_null(group["part"]))
        known = joined(rare["words"], np.uint64)
        order = np.argsort(known)
        counts, scores = joined(rare["contexts"], np.int64)[order], joined(rare["texts"], np.float64)[order]
        words, contexts = joined(parts["words"], np.uint64), joined(parts["contexts"], np.uint16)
        sizes = pc.binary_length(parts["contexts"]).to_numpy() // 2
        marked = [np.frombuffer(x, np.uint16 if len(x) == 2 * n else np.uint32) for x, n in zip(parts["texts"].to_pylist(), sizes, strict=True)]
        learnt = np.concatenate([m % 2 for m in marked]) if marked else np.zeros(0)
        _, first, pair = np.unique(pair_keys(words, contexts), return_index=True, return_inverse=True)
        n = np.bincount(pair, learnt, len(first))
        words, contexts = words[first], contexts[first].astype(np.int64)
        place = lexicon.find(words)
        other = place < 0
        at = np.searchsorted(known[order], words[other])
        seen, score = np.zeros(len(words)), np.zeros(len(words))
        seen[other], score[other] = counts[at], scores[at]
        score[~other] = lexicon.score[place[~other]]
        tables = np.where(n > 0, pair_tables(n, contexts, place, lexicon, model.expected), 0)
        values = [(other & (seen > 0)).astype(float), np.where(other, np.log10(seen + 1), 0), model.log10(n, tables, contexts, score)]
        sums, start = [], 0
        for m, size in zip(marked, sizes.tolist(), strict=True):
            mine = pair[start: start + size]
            sums.append(np.stack([np.zeros(m.max() // 2 + 1), *[np.bincount(m // 2, v[mine]) for v in values]]).tobytes())
            start += size
        return pa.table({"part": pa.concat_arrays([*given["part"].chunks, *parts["part"].chunks]),
                         "ids": pa.array(given["ids"].to_pylist() + [None] * len(sums), pa.list_(pa.int64())),
                         "sums": pa.array(given["texts"].to_pylist() + sums, pa.binary())})

    def meet(group: pa.Table) -> pa.Table:
        ids = next(x for x in group["ids"].to_pylist() if x is not None)
        total = np.zeros((4, len(ids)))
        for sums in group["sums"].to_pylist():
            found = np.frombuffer(sums).reshape(4, -1)
            total[:, : found.shape[1]] += found
        return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_tokens": total[0].astype(np.int64), "n_known": np.round(total[1]).astype(np.int64),
                         "base": total[2], "score": total[3]})

    dealt = docs.select(F.col("doc_id").cast("long"), "text", learn.alias("learn")).mapInArrow(deal, dealt_schema)
    dealt = dealt.union(words.select("word", "n", "score").mapInArrow(deal_words, dealt_schema))
    sums = dealt.groupBy("bucket").applyInArrow(add_up, "part long, ids array<long>, sums binary")
    found = sums.groupBy("part").applyInArrow(meet, "doc_id long, n_tokens long, n_known long, base double, score double")
    share = float(np.log10(tokens + distinct + 1))
    return found.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                        (F.col("base") - F.col("n_tokens") * share).alias("base_score"), "score")
