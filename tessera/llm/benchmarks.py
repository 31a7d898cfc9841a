"""Finding benchmark items in documents, paraphrases included, by latent semantic retrieval.

Documents are cut into overlapping passages, weighted by TF-IDF over the benchmark's words. A
randomised singular value decomposition of all passages and the items gives a latent space;
items weigh more in it, so it always spans them. Passages whose cosine with an item is high
enough are candidates. A candidate counts if the longest common subsequence of words covers
most of the item, and of its last sentence, which holds the answer.

Items go through in blocks of fixed size, so what is broadcast doesn't grow with the
benchmark. Null and empty documents and items match nothing. Equal items each match.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import discard, in_bytes, read_corpus, staged, texts_of

STRIDE = 32  # words; a passage is two strides long
COMMON = 0.02  # words in a larger share of documents carry no weight,
RAREST = 8  # unless they are among the rarest of an item
MATCHES = "row long, item_id long, cosine double, overlap double, answer_overlap double"
_SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(_SPACES).split()


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence of word codes, 1 bit per word of ``item``."""
    places: dict[int, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in text:
        if m := places.get(w):
            u = row & m
            row = ((row + u) | (row - u)) & full
    return len(item) - row.bit_count()


def _entries(lists: list[np.ndarray], term_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, place and term of each word that has a term, in several texts of word codes."""
    sizes = np.array([len(x) for x in lists])
    terms = term_of[np.concatenate(lists)]
    at = np.flatnonzero(terms >= 0)
    ends = np.cumsum(sizes)
    text = np.searchsorted(ends, at, "right")
    return text, at - (ends - sizes)[text], terms[at]


def _passages(text: np.ndarray, at: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms grouped by passage: first place of each passage's terms, the terms, and each passage's text and number."""
    number = at // STRIDE
    key = np.concatenate([text << 32 | number, (text << 32 | number - 1)[number > 0]])
    terms = np.concatenate([terms, terms[number > 0]])
    order = np.argsort(key, kind="stable")
    key, terms = key[order], terms[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return first, terms, key[first] >> 32, key[first] & 0xFFFFFFFF


def _groups(first: np.ndarray, n_terms: int, most: int = 1 << 14) -> Iterator[tuple[int, int]]:
    """Passages (from, to) in groups of at most ``most`` terms, or a longer one alone: every term takes a row of floats in memory."""
    ends, at = np.append(first, n_terms), 0
    while at < len(first):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield at, to
        at = to


def _sum(rows: DataFrame) -> np.ndarray:
    """The sum of equally long float arrays, halving their number many times over on the executors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in batch.column("part"):
                part = np.frombuffer(x.as_buffer(), np.float32)
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    n = rows.rdd.getNumPartitions()
    while n > 4:
        n = -(-n // 16)
        rows = rows.repartition(n).mapInArrow(add, "part binary")
    parts = [np.frombuffer(r["part"], np.float32) for r in rows.collect()]
    return np.sum(parts, 0) if parts else np.zeros(0, np.float32)


def _coded(docs: DataFrame, codes: dict[bytes, int], dtype: np.dtype) -> DataFrame:
    """Each text as the codes of its words, 0 for words that no item has.

    Only this pass reads texts; all later ones take the codes, a fraction of their size.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = []
            for text in texts_of(batch.column("text")):
                words = words_of(text)
                coded.append(np.fromiter(map(codes.get, words, repeat(0)), dtype, len(words)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(coded, pa.binary())], ["row", "words"])

    return staged(docs.mapInArrow(encode, "row long, words binary"), "item_words")


def _parts(batch: pa.RecordBatch, dtype: np.dtype) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Rows and their word codes, in parts of bounded size."""
    rows = zip(batch.column("row").to_pylist(), (np.frombuffer(x.as_buffer(), dtype) for x in batch.column("words")))
    for part in in_bytes(rows, lambda x: len(x[1]), 1 << 18):
        yield [row for row, _ in part], [words for _, words in part]


def _per_task(coded: DataFrame, dtype: np.dtype, size: int, add: Callable[[list[np.ndarray], np.ndarray], None]) -> np.ndarray:
    """Let ``add`` gather figures of all texts into an array of ``size`` numbers."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.float32)
        for batch in batches:
            for _, lists in _parts(batch, dtype):
                add(lists, total)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    found = _sum(coded.mapInArrow(gather, "part binary"))
    return found if len(found) else np.zeros(size, np.float32)


def find_items(docs: DataFrame, items: list[tuple[int, str]], n_docs: int, cosine: float, overlap: float, extra: int = 32) -> DataFrame:
    """Matches of a block of items in ``docs`` (row, text)."""
    spark = docs.sparkSession
    texts = [words_of(t) for _, t in items]
    last = [([words_of(s) for s in re.split(r"[.?!\n]+", t) if words_of(s)] or [[]])[-1] for _, t in items]
    codes = {w: i for i, w in enumerate(sorted({w for x in texts for w in x}), 1)}
    words, answers = ([[codes[w] for w in x] for x in lists] for lists in (texts, last))
    dtype = np.min_scalar_type(len(codes))
    coded = _coded(docs, codes, dtype)

    every = np.arange(-1, len(codes))

    def count(lists: list[np.ndarray], total: np.ndarray) -> None:
        text, _, terms = _entries(lists, every)
        total += np.bincount(np.unique(text << 32 | terms) & 0xFFFFFFFF, minlength=len(total)).astype(np.float32)

    seen = np.append(np.float32(0), _per_task(coded, dtype, len(codes), count))
    rare = set((np.flatnonzero(seen[1:] <= COMMON * n_docs) + 1).tolist())
    for x in words:
        rare.update(sorted(set(x), key=lambda w: (seen[w], w))[:RAREST])
    vocabulary = np.array(sorted(rare))
    term_of = np.full(len(codes) + 1, -1)
    term_of[vocabulary] = np.arange(len(vocabulary))
    weight = np.log((n_docs + 1) / (seen[vocabulary] + 0.5)).clip(0.1).astype(np.float32)
    known = np.zeros((len(items), len(vocabulary)), np.float32)
    for i, x in enumerate(words):
        terms = term_of[x]
        np.add.at(known[i], terms[terms >= 0], 1)
    known *= weight
    known /= np.linalg.norm(known, axis=1, keepdims=True).clip(1e-9)

    # randomised range finder: (passages' transpose x passages) x a random matrix, summed over all passages
    rank = min(len(items) + extra, len(vocabulary))
    start = np.random.default_rng(0).normal(size=(len(vocabulary), rank)).astype(np.float32)

    def sketch(lists: list[np.ndarray], total: np.ndarray) -> None:
        places, every, *_ = _passages(*_entries(lists, term_of))
        for at, to in _groups(places, len(every)):
            end = places[to] if to < len(places) else len(every)
            first, terms = places[at:to] - places[at], every[places[at]:end]
            w = weight[terms]
            size = np.diff(np.append(first, len(terms)))
            scale = np.repeat(np.add.reduceat(w * w, first), size)
            seen_from = np.repeat(np.add.reduceat(start[terms] * w[:, None], first), size, 0) * (w / scale)[:, None]
            order = np.argsort(terms, kind="stable")
            begin = np.flatnonzero(np.diff(terms[order], prepend=-1))
            total.reshape(len(vocabulary), rank)[terms[order][begin]] += np.add.reduceat(seen_from[order], begin)

    corpus = _per_task(coded, dtype, start.size, sketch).reshape(start.shape)
    own = known.T @ (known @ start)
    heavier = 10 * np.linalg.norm(corpus) / max(np.linalg.norm(own), 1e-9) + 1
    basis = np.linalg.qr(corpus.astype(np.float64) + heavier * own)[0].astype(np.float32)
    latent = known @ basis
    latent /= np.linalg.norm(latent, axis=1, keepdims=True).clip(1e-9)
    shared = spark.sparkContext.broadcast((basis * weight[:, None], latent))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        project, latent = shared.value
        for batch in batches:
            found = []
            for rows, lists in _parts(batch, dtype):
                first, terms, text, number = _passages(*_entries(lists, term_of))
                best: dict[tuple[int, int], tuple] = {}
                for at, to in _groups(first, len(terms)):
                    own, last = first[at:to], first[to] if to < len(first) else len(terms)
                    places = np.add.reduceat(project[terms[own[0]:last]], own - own[0])
                    near = (places @ latent.T) / np.linalg.norm(places, axis=1, keepdims=True).clip(1e-9)
                    for p, i in np.argwhere(near >= cosine):
                        t, n = int(text[at + p]), int(number[at + p])
                        item, answer = words[i], answers[i]
                        region = lists[t][max(0, n * STRIDE - len(item)):(n + 2) * STRIDE + len(item)].tolist()
                        if (got := common_words(item, region) / len(item)) >= overlap and (
                                last_got := common_words(answer, region) / len(answer)) >= overlap:
                            best[t, i] = max(best.get((t, i), ()), (got, last_got, float(near[p, i])))
                found += [(rows[t], items[i][0], c, a, b) for (t, i), (a, b, c) in best.items()]
            kinds = [pa.int64()] * 2 + [pa.float64()] * 3
            columns = list(zip(*found)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["row", "item_id", "cosine", "overlap", "answer_overlap"])

    matches = staged(coded.mapInArrow(search, MATCHES), "matches")
    discard(coded)
    return matches


def contaminated(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.5, overlap: float = 0.8, block: int = 256,
                 text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(id, item_id, cosine, overlap, answer_overlap) for every item found in a row of ``docs``."""
    rows = docs.select(F.col(id_col).cast("long").alias("row"), F.col(text_col).alias("text"))
    n_docs = rows.count()
    items = ((r["item_id"], r["text"]) for r in benchmark.toLocalIterator() if r["text"] and words_of(r["text"]))
    found = rows.sparkSession.createDataFrame([], MATCHES)
    while part := list(islice(items, block)):
        found = found.unionByName(find_items(rows, part, n_docs, cosine, overlap))
    return found.withColumnRenamed("row", id_col)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
