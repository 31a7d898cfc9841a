"""Scoring texts with a hierarchical Pitman-Yor model of word pairs, words and letters.

A word is served in the restaurant of the word before it (the end token before a text's first
word). Every frequent word has a restaurant of its own; rarer ones share one with words of the
same last two letters. New tables of all of them are served from one restaurant of words, and
its new tables from a model of letters: one restaurant for each context of three letters, which
shares its parent with all contexts that have the same last two, and so on up to the root.
Restaurants and letters are fixed in number, so what all tasks must know has a fixed size; the
table of words, each with its counts in every restaurant, grows with the corpus and stays distributed.

Seating is sampled by Gibbs sweeps. A sweep seats each word's customers anew, first after every
preceding word, then their tables as customers of the word restaurant; the letter model is then
seated anew from the tables opened there. Predictive probabilities are averaged over the sweeps
after the first. All words never seen in training are one event, "unknown", with all the
probability that known words leave, so probabilities sum to 1 in every restaurant, over the same
events as those of the smoothed word counts beside them.

Texts are scored in blocks: each block looks its distinct word pairs up once. A null or empty text
is the end token alone. Without training texts every token is unknown, hence certain: score 0.
Rows with a null id are scored like any other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tessera.llm.common import crc_fold, discard, in_bytes, read_corpus, staged, texts_of

END = b" "  # no word holds a space, so it can stand for the end of a text and of a word
LETTERS = 64
CONTEXTS = (1, LETTERS, LETTERS, 16)  # how many contexts each further letter tells apart
OWN, SHARED = 4096, 1024  # restaurants of one frequent word each (from 1), and those that rarer words share
RESTAURANTS = OWN + SHARED
BLOCK_CHARS = 32 << 20
BLOCKS_PER_COPY = 1024
STRENGTH = 1.0
LETTER_DISCOUNT = 0.5


class _Numbers(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_blocks(docs: DataFrame) -> DataFrame:
    """Texts of ``docs`` (id, text, training) in blocks of word numbers, with each block's distinct words."""
    packed = "block long, ids array<long>, training binary, sizes binary, numbers binary, words binary"
    schema = pa.schema([("block", pa.int64()), ("ids", pa.list_(pa.int64())), *((c, pa.binary()) for c in ("training", "sizes", "numbers", "words"))])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        rows = (r for b in batches for r in zip(b.column("id").to_pylist(), texts_of(b.column("text")), b.column("training").to_pylist()))
        for part in in_bytes(rows, lambda r: len(r[1]) + 8, BLOCK_CHARS):
            table, sizes, texts = _Numbers(), [], []
            for _, text, _ in part:
                words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
                words.append(END)
                sizes.append(len(words))
                texts.append(np.fromiter(map(table.__getitem__, words), np.int32, len(words)))
            yield pa.RecordBatch.from_pylist([{"block": block, "ids": [r[0] for r in part], "training": np.array([r[2] for r in part], bool).tobytes(),
                                               "sizes": np.array(sizes, np.int64).tobytes(), "numbers": pa.compress(np.concatenate(texts).tobytes(), "zstd", asbytes=True),
                                               "words": b"\n".join(table)}], schema)
            block += 1

    return staged(docs.mapInArrow(number, packed), "word_blocks")


def _numbers(row: dict) -> np.ndarray:
    """The word numbers of a block's texts, one after another."""
    size = 4 * int(np.frombuffer(row["sizes"], np.int64).sum())
    return np.frombuffer(pa.decompress(row["numbers"], size, "zstd", asbytes=True), np.int32)


def _training_tokens(row: dict) -> np.ndarray:
    return np.repeat(np.frombuffer(row["training"], bool), np.frombuffer(row["sizes"], np.int64))


def frequent_words(blocks: DataFrame) -> dict[bytes, int]:
    """The words with a restaurant of their own, numbered from 1: at most ``OWN`` - 1, the most frequent first.

    A block names its words with at least one in ``OWN`` of its training tokens. A word that is as
    frequent in the whole corpus is so in some block.
    """

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            words = row["words"].split(b"\n")
            seen = np.bincount(_numbers(row)[_training_tokens(row)], minlength=len(words))
            often = np.flatnonzero(seen * OWN >= max(1, seen.sum()))
            yield pa.RecordBatch.from_arrays([pa.array([words[i] for i in often], pa.binary()), pa.array(seen[often])], ["word", "n"])

    named = blocks.select("training", "sizes", "numbers", "words").mapInArrow(name, "word binary, n long")
    top = named.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(OWN - 1).collect()
    return {bytes(r["word"]): i for i, r in enumerate(top, 1)}


def _pairs(numbers: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Each token's word and restaurant as one number. The token before a text's first is the end of another."""
    return numbers.astype(np.int64) * RESTAURANTS + context[np.roll(numbers, 1)]


def _pack(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values`` cut at ``ends`` (from the first value on) as one binary value per piece."""
    at = ((ends - ends[0]) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(at), pa.py_buffer(np.ascontiguousarray(values[ends[0]:ends[-1]]))])


def _unpack(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of packed pieces, and the row of each."""
    sizes = pc.binary_length(column).to_numpy(zero_copy_only=False) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), kind), np.repeat(np.arange(len(column)), sizes)


def block_words(blocks: DataFrame, frequent: dict[bytes, int], copies: int) -> DataFrame:
    """One row per block and distinct word: ``context`` is the restaurant of what follows it, ``after``
    lists the restaurants in which the block has the word, ``n`` how often in training texts.

    ``copy`` deals the rows of a frequent word out, so that not all blocks meet in one task.
    """
    known = blocks.sparkSession.sparkContext.broadcast(frequent)  # fewer than OWN words

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = known.value
        for row in (r for b in batches for r in b.to_pylist()):
            words = row["words"].split(b"\n")
            context = np.fromiter((own.get(w) or OWN + zlib.crc32(w[-2:]) % SHARED for w in words), np.int16, len(words))
            # sorting plain numbers takes a fraction of the time of sorting their places
            tokens = np.sort(_pairs(_numbers(row), context) * 2 + _training_tokens(row))
            first = np.flatnonzero(np.diff(tokens >> 1, prepend=-1))
            pairs, n = tokens[first] >> 1, np.add.reduceat(tokens & 1, first)
            after, ends = (pairs % RESTAURANTS).astype(np.int16), np.searchsorted(pairs, np.arange(len(words) + 1) * RESTAURANTS)
            copy = np.where(context < OWN, (row["block"] + (row["block"] >> 32)) % copies, 0).astype(np.int32)
            for at in range(0, len(words), 50_000):
                to = min(at + 50_000, len(words))
                cut = ends[at:to + 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(to - at, row["block"])), pa.array(np.arange(at, to, dtype=np.int32)), pa.array(words[at:to], pa.binary()),
                     pa.array(context[at:to]), pa.array(copy[at:to]), _pack(after, cut), _pack(n, cut)],
                    ["block", "number", "word", "context", "copy", "after", "n"])

    return blocks.select("block", "training", "sizes", "numbers", "words").mapInArrow(
        spread, "block long, number int, word binary, context short, copy int, after binary, n binary")


def add_up(words: DataFrame, *keys: str) -> DataFrame:
    """One row per word and task, its counts ``n`` in each restaurant of ``after`` summed. Counts of 0 go, their words stay."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not len(batch):
                continue
            if held:
                batch = pa.Table.from_batches([held, batch.select(held.schema.names)]).combine_chunks().to_batches()[0]
            word = batch.column("word")
            new = np.append(True, pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False))
            after, row = _unpack(batch.column("after"), np.int16)
            n, _ = _unpack(batch.column("n"), np.int64)
            pairs, place = np.unique(((np.cumsum(new) - 1)[row] * RESTAURANTS + after)[n > 0], return_inverse=True)
            total = np.bincount(place, n[n > 0], len(pairs)).astype(np.int64)
            ends = np.searchsorted(pairs, np.arange(new.sum() + 1) * RESTAURANTS)
            out = pa.RecordBatch.from_arrays([word.filter(pa.array(new)), _pack((pairs % RESTAURANTS).astype(np.int16), ends), _pack(total, ends)],
                                             ["word", "after", "n"])
            yield out[:-1]
            held = out[-1:]
        if held:
            yield held

    rows = words.select("word", "after", "n", *(k for k in keys if k != "word")).repartition(*keys).sortWithinPartitions("word")
    return rows.select("word", "after", "n").mapInArrow(add, "word binary, after binary, n binary")


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers open when they sit down one after another.

    ``fresh`` is the weight of a new table of the dish. The first 16 customers choose one by
    one; later ones in groups of an eighth of those seated, whose choices hardly affect one another.
    """
    tables = (customers > 0).astype(np.int64)
    open_ = np.flatnonzero(customers > 1)
    seated = 1
    while len(open_):
        group = np.minimum(max(1, seated // 8) if seated >= 16 else 1, customers[open_] - seated)
        share = fresh[open_] / (fresh[open_] + seated + (group - 1) / 2 - discount * tables[open_])
        tables[open_] += draw.binomial(group, np.clip(share, 0, 1))
        seated += max(1, seated // 8) if seated >= 16 else 1
        open_ = open_[customers[open_] > seated]
    return tables


class Letters:
    """Predictive probabilities of a letter after up to three others, in a table of fixed size.

    The most frequent bytes are letters of their own; the others share one letter and are told
    apart by how frequent they are.
    """

    def __init__(self, frequency: np.ndarray):
        order = np.argsort(-frequency, kind="stable")
        self.letter = np.full(256, LETTERS - 1)
        self.letter[order[:LETTERS - 1]] = np.arange(LETTERS - 1)
        self.letter[END[0]], self.letter[order[LETTERS - 2]] = self.letter[order[LETTERS - 2]], self.letter[END[0]]
        rest = (frequency + 0.5) * (self.letter == LETTERS - 1)
        self.rest = np.where(rest > 0, np.log(np.maximum(rest, 1e-9) / rest.sum()), 0).astype(np.float32)
        rows = np.cumprod(CONTEXTS)
        self.tables = [np.zeros((n, LETTERS), np.int32) for n in rows]
        self.chance = [np.full((n, LETTERS), 1 / LETTERS, np.float32) for n in rows]
        self.log = np.log(self.chance[-1]).ravel()

    def _above(self, level: int) -> np.ndarray:
        """What each restaurant's parent predicts."""
        if not level:
            return np.full((1, LETTERS), 1 / LETTERS, np.float32)
        return np.repeat(self.chance[level - 1], CONTEXTS[level], 0)

    def sweep(self, customers: np.ndarray, draw: np.random.Generator) -> None:
        """Seat all levels anew, the longest contexts first: their tables are the parents' customers."""
        counts = {len(CONTEXTS) - 1: customers.reshape(-1, LETTERS)}
        for level in reversed(range(len(CONTEXTS))):
            fresh = (STRENGTH + LETTER_DISCOUNT * self.tables[level].sum(1, keepdims=True, dtype=np.float32)) * self._above(level)
            self.tables[level] = seat(counts[level].ravel(), fresh.ravel(), LETTER_DISCOUNT, draw).astype(np.int32).reshape(-1, LETTERS)
            counts[level - 1] = self.tables[level].reshape(-1, CONTEXTS[level], LETTERS).sum(1)
        for level in range(len(CONTEXTS)):
            tables = self.tables[level]
            new = STRENGTH + LETTER_DISCOUNT * tables.sum(1, keepdims=True)
            chance = counts[level] - LETTER_DISCOUNT * tables + new * self._above(level)
            self.chance[level] = (chance / (counts[level].sum(1, keepdims=True) + STRENGTH)).astype(np.float32)
        self.log = np.log(self.chance[-1]).ravel()

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Table cells that spell the words, each with its end; every word's first cell; the bytes."""
        data = np.frombuffer(END * 3 + END.join(words) + END, np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        first = np.cumsum(sizes) - sizes
        letters, end = self.letter[data], self.letter[END[0]]
        one, two, three = letters[2:-1].copy(), letters[1:-2].copy(), letters[:-3].copy()
        second = (first + 1)[sizes > 1]
        one[first] = two[first] = three[first] = two[second] = three[second] = end
        three[(first + 2)[sizes > 2]] = end
        return ((one * CONTEXTS[2] + two) * CONTEXTS[3] + three % CONTEXTS[3]) * LETTERS + letters[3:], first, data[3:]


def _discount(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _sums(df: DataFrame, add, size: int) -> np.ndarray:
    """Sums of ``size`` fixed counters, to which ``add(batch, counters)`` adds in every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int64)
        for batch in batches:
            if len(batch):
                add(batch, counters)
        at = np.flatnonzero(counters)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counters[at])], ["counter", "n"])

    found = df.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()  # at most ``size`` rows
    sums = np.zeros(size, np.int64)
    sums[found["counter"].to_numpy(int)] = found["n"]
    return sums


class Pairs:
    """What all tasks know of the restaurants after a word: customers, and new tables in each averaged sweep."""

    def __init__(self, customers: np.ndarray, discount: float):
        self.customers, self.discount = customers, discount
        self.tables, self.fresh = np.zeros(RESTAURANTS), []

    def chances(self, asked: pa.Array, model: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Averaged probability of each row's word in each of the restaurants ``asked`` for, and their rows."""
        asked, row = _unpack(asked, np.int16)
        after, at = _unpack(model.column("after"), np.int16)
        n, tables = _unpack(model.column("n"), np.int64)[0], _unpack(model.column("tables_after"), np.int32)[0]
        sweeps = len(self.fresh)
        words = model.column("chances").flatten().to_numpy().reshape(-1, sweeps)
        chance = sum(self.fresh[s][asked] * words[row, s] for s in range(sweeps))
        have, want = at * RESTAURANTS + after, row * RESTAURANTS + asked
        place = np.searchsorted(have, want)
        hit = np.flatnonzero(np.append(have, -1)[place] == want)
        place = place[hit]
        chance[hit] += (sweeps * n[place] - self.discount * tables[place]) / (self.customers[after[place]] + STRENGTH)
        return chance / sweeps, row


def learn_words(vocabulary: DataFrame, sweeps: int, seed: int) -> tuple[DataFrame, Pairs]:
    """Seat ``vocabulary`` (word, after, n) in ``sweeps`` of 2 or more.

    Returns it with ``tables_after`` (each word's tables in each restaurant, summed over the averaged
    sweeps) and ``chances`` (its probability in the word restaurant in each of them), and the ``Pairs``.
    """
    spark = vocabulary.sparkSession

    def describe(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        after, row = _unpack(batch.column("after"), np.int16)
        n, _ = _unpack(batch.column("n"), np.int64)
        counters[:RESTAURANTS] += np.bincount(after, n, RESTAURANTS).astype(np.int64)
        kinds = np.bincount(row, minlength=len(batch))
        known = batch.column("word").filter(pa.array(kinds > 0)).to_pylist()
        counters[RESTAURANTS:-4] += np.bincount(np.frombuffer(b"".join(known), np.uint8), minlength=256)
        counters[-4:] += [(n == 1).sum(), (n == 2).sum(), (kinds == 1).sum(), (kinds == 2).sum()]

    sums = _sums(vocabulary, describe, RESTAURANTS + 256 + 4)
    pairs, discount = Pairs(sums[:RESTAURANTS], _discount(*sums[-4:-2])), _discount(*sums[-2:])
    total, tables = max(1, int(sums[:RESTAURANTS].sum())), int(sums[-2:].sum())
    letters, draw = Letters(sums[RESTAURANTS:-4]), np.random.default_rng(seed)
    before = None
    now = vocabulary.select("*", F.lit(b"").alias("tables_after"), F.lit(-1.0).alias("chance"), F.array().cast("array<double>").alias("chances"))
    schema = pa.schema([*((c, pa.binary()) for c in ("word", "after", "n", "tables_after")), ("chances", pa.list_(pa.float64())),
                        ("customers", pa.int64()), ("tables", pa.int64()), ("spelled", pa.float64())])
    for sweep in range(sweeps):
        # the letter model and one number per restaurant: 16 MB, whatever the corpus
        shared = spark.sparkContext.broadcast((letters.letter, letters.rest, letters.log, STRENGTH + pairs.discount * pairs.tables))
        new_table = STRENGTH + discount * tables

        def sit(batches: Iterator[pa.RecordBatch], shared=shared, new_table=new_table, sweep=sweep) -> Iterator[pa.RecordBatch]:
            own = np.random.default_rng([seed, sweep, TaskContext.get().partitionId()])
            letters = Letters.__new__(Letters)
            letters.letter, letters.rest, letters.log, new_after = shared.value
            opened_after, served = np.zeros(RESTAURANTS, np.int64), np.zeros(len(letters.log), np.int64)
            for batch in batches:
                if not len(batch):
                    continue
                after, row = _unpack(batch.column("after"), np.int16)
                n, _ = _unpack(batch.column("n"), np.int64)
                chance = batch.column("chance").to_numpy() if sweep else np.bincount(row, n, len(batch)) / total
                opened = seat(n, new_after[after] * chance[row], pairs.discount, own)
                opened_after += np.bincount(after, opened, RESTAURANTS).astype(np.int64)
                customers = np.bincount(row, opened, len(batch)).astype(np.int64)
                cells, first, data = letters.spell(batch.column("word").to_pylist())
                spelled = np.exp(np.add.reduceat(letters.log[cells] + letters.rest[data], first, dtype=np.float64))
                tables = seat(customers, new_table * spelled, discount, own)
                np.add.at(served, cells, np.repeat(tables, np.diff(np.append(first, len(cells)))))
                if sweep > 1:
                    opened = opened + _unpack(batch.column("tables_after"), np.int32)[0]
                ends = np.searchsorted(row, np.arange(len(batch) + 1))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("word", "after", "n")), _pack(opened.astype(np.int32), ends), batch.column("chances"),
                     pa.array(customers), pa.array(tables), pa.array(spelled)], schema.names)
            sums = np.append(opened_after, served)  # one more row, without a word, holds this task's sums
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pylist([{"after": at.tobytes(), "n": sums[at].tobytes()}], schema)

        seated = staged(now.mapInArrow(sit, from_arrow_schema(schema)), "seating")
        if before:
            discard(before)
        before = seated
        customers, tables, spelled = (x or 0 for x in seated.where("customers > 0").agg(F.sum("customers"), F.sum("tables"), F.sum("spelled")).first())

        def gather(batch: pa.RecordBatch, counters: np.ndarray) -> None:
            for at, n in zip(batch.column("after").to_pylist(), batch.column("n").to_pylist()):
                counters[np.frombuffer(at, np.int64)] += np.frombuffer(n, np.int64)

        served = _sums(seated.where("word IS NULL").select("after", "n"), gather, RESTAURANTS + len(letters.log))
        pairs.tables = served[:RESTAURANTS]
        letters.sweep(served[RESTAURANTS:], draw)
        new = F.when(F.col("customers") > 0, F.col("spelled")).otherwise(max(1 - spelled, 1e-9))
        chance = (F.col("customers") - discount * F.col("tables") + (STRENGTH + discount * tables) * new) / (customers + STRENGTH)
        now = seated.where("word IS NOT NULL").select("word", "after", "n", "tables_after", "chances", chance.alias("chance"))
        if sweep:  # the first sweep's spellings come from an even model
            pairs.fresh.append((STRENGTH + pairs.discount * pairs.tables) / (pairs.customers + STRENGTH))
            now = now.withColumn("chances", F.concat("chances", F.array("chance")))
    return now.drop("chance"), pairs


def score_texts(docs: DataFrame, training: Column, text_col: str = "text", id_col: str = "doc_id", sweeps: int = 4, seed: int = 1,
                blocks_per_copy: int = BLOCKS_PER_COPY) -> DataFrame:
    """One row per row of ``docs``: its log10 probability and that of a smoothed word-count model.

    ``training`` marks the rows to learn from. Also: ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` and ``perplexity`` per token. The entry of a frequent word is copied
    once for every ``blocks_per_copy`` blocks of texts that look it up.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks = word_blocks(rows)
    copies, frequent = blocks.count() // blocks_per_copy + 1, frequent_words(blocks)
    words = block_words(blocks, frequent, copies)
    vocabulary = add_up(words, "word", "copy")
    vocabulary = staged(add_up(vocabulary, "word") if copies > 1 else vocabulary, "vocabulary", free_shuffles=True)
    model, pairs = learn_words(vocabulary, sweeps, seed)
    total, kinds = int(pairs.customers.sum()), vocabulary.where(F.length("n") > 0).count()
    if copies > 1:
        often = F.broadcast(docs.sparkSession.createDataFrame([(w, copies) for w in frequent], "word binary, copies int"))  # fewer than OWN rows
        model = model.join(often, "word", "left").withColumn("copy", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1))).drop("copies")
    else:
        model = model.withColumn("copy", F.lit(0))
    shared = docs.sparkSession.sparkContext.broadcast(pairs)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            chance, row = shared.value.chances(batch.column("asked"), batch)
            n, at = _unpack(batch.column("n"), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("block", "number", "context")), pa.array(np.bincount(at, n, len(batch)).astype(np.int64)),
                 _pack(np.log10(chance).astype(np.float32), np.searchsorted(row, np.arange(len(batch) + 1)))], ["block", "number", "context", "c", "logs"])

    asked = words.select("block", "number", "context", "word", "copy", F.col("after").alias("asked"))
    looked_up = asked.join(model, ["word", "copy"]).drop("word", "copy").mapInArrow(answer, "block long, number int, context short, c long, logs binary")
    looked_up = staged(looked_up, "word_scores", free_shuffles=True)

    def score(block: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        found = found.take(np.argsort(found.column("number").to_numpy()))
        c, context = found.column("c").to_numpy(), found.column("context").to_numpy()
        logs = np.frombuffer(b"".join(found.column("logs").to_pylist()), np.float32).astype(np.float64)
        base = np.log10((c + 0.1) / (total + 0.1 * (kinds + 1)))
        for r in block.to_pylist():
            training, sizes = np.frombuffer(r["training"], bool), np.frombuffer(r["sizes"], np.int64)
            numbers, first = _numbers(r), np.cumsum(sizes) - sizes
            own = np.add.reduceat(logs[np.unique(_pairs(numbers, context), return_inverse=True)[1]], first)
            out.append(pa.table({"id": pa.array(r["ids"], pa.int64()), "training": training, "n_tokens": sizes,
                                 "n_known": np.add.reduceat((c > 0).astype(np.int64)[numbers], first),
                                 "base_score": np.add.reduceat(base[numbers], first), "score": own, "perplexity": 10 ** (-own / sizes)}))
        return pa.concat_tables(out)

    schema = "id long, training boolean, n_tokens long, n_known long, base_score double, score double, perplexity double"
    scored = blocks.drop("words").groupBy("block").cogroup(looked_up.groupBy("block")).applyInArrow(score, schema)
    return scored.withColumnRenamed("id", id_col).withColumn("train_tokens", F.lit(total).cast("long"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document scored by a model learned from nine of ten folds."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = score_texts(docs, crc_fold("doc_id", 10) != 0)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")
