"""Ranked lexical search: the best documents for each of many items, from one pass over the texts.

Items that are searched together share terms, and sets of terms. A plan finds the sets that
several items have in common and turns them into shared sums: each is added up once for a
document and then used by every item, or larger shared sum, that contains it. Sums are whole
numbers, so the order of adding changes nothing.

Documents are split into words once. Their counts of the items' terms are stored, which also
gives the corpus figures that the weights need. Each task then scores its documents against
all items and passes on only its own best ones; no list of a term's documents is built, so a
very frequent term is no burden for a single task.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. A
null or empty text has none. Each row of items is an item and each row of documents a
candidate of its own, also where rows or ids repeat; among equal scores the smaller id comes first, a null id last.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.llm.common import in_bytes, read_corpus, staged, texts_of

_KEPT = {*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)}
_TO_TERMS = bytes(b if b in _KEPT else 0x20 for b in range(256)).lower()
ITEM_BYTES = 8 << 20  # text of the items searched in one pass
PLANNED = 256  # items that look for shared sets together
NO_ID = np.iinfo(np.int64).max


def terms(text: str) -> list[bytes]:
    return text.encode().translate(_TO_TERMS).split()


def sharing_plan(items: list[np.ndarray], n_terms: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Shared sums of terms and what each item adds up.

    ``items`` are sets of term numbers below ``n_terms``. Shared sum k has the number
    ``n_terms + k`` and adds up terms and earlier sums. The largest set that two items have in
    common becomes the next sum, in all items that contain it, until no two items share two numbers.
    """
    held = np.zeros((len(items), n_terms), np.float32)
    for k, numbers in enumerate(items):
        held[k, numbers] = 1
    sums: list[np.ndarray] = []
    common = held @ held.T
    np.fill_diagonal(common, 0)
    while len(items) > 1 and common.max() >= 2:
        i, j = np.unravel_index(common.argmax(), common.shape)
        shared = np.flatnonzero(held[i] * held[j])
        users = np.flatnonzero(held[:, shared].all(1))
        if n_terms + len(sums) == held.shape[1]:
            held = np.pad(held, ((0, 0), (0, 256)))
        held[np.ix_(users, shared)] = 0
        held[users, n_terms + len(sums)] = 1
        sums.append(shared)
        common[users] = held[users] @ held.T
        common[:, users] = common[users].T
        np.fill_diagonal(common, 0)
    return sums, [np.flatnonzero(h) for h in held]


class _Best:
    """The ``k`` highest scores of each item so far, equal scores by smaller id."""

    def __init__(self, items: int, k: int):
        self.k, self.least = k, np.ones(items, np.int64)
        self.item, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        item, place = np.nonzero(scores >= self.least[first:first + len(scores), None])
        self.item = np.append(self.item, item + first)
        self.id, self.score = np.append(self.id, ids[place]), np.append(self.score, scores[item, place])
        order = np.lexsort((self.id, -self.score, self.item))
        item = self.item[order]
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        order = order[rank < self.k]
        self.item, self.id, self.score = self.item[order], self.id[order], self.score[order]
        full = rank == self.k - 1
        self.least[item[full]] = self.score[rank[rank < self.k] == self.k - 1]


def ranked(docs: DataFrame, items: DataFrame, k: int = 10, text_col: str = "text", id_col: str = "doc_id", item_text: str = "text",
           item_id: str = "item_id") -> DataFrame:
    """Each item's ``k`` highest-scoring documents: item id, ``rank`` from 1, document id, ``score``.

    The score is a whole number that follows BM25: a term counts for more the fewer documents
    hold it, each further occurrence adds less, and long documents need more of them. Documents
    that score 0 are left out. Items are read in blocks of bounded size, each one pass over ``docs``.
    """
    queries = items.select(F.col(item_id).alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    blocks = in_bytes(queries.toLocalIterator(), lambda r: len(r["text"]), ITEM_BYTES)
    found = [_ranked_block(rows, block, k, queries.schema["id"].dataType) for block in blocks]
    if not found:
        return queries.join(rows, F.lit(False)).select(queries["id"].alias(item_id), F.lit(0).alias("rank"), rows["id"].alias(id_col), F.lit(0).cast("long").alias("score"))
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    return whole.select(F.col("item_id").alias(item_id), "rank", F.col("id").alias(id_col), "score")


def _ranked_block(rows: DataFrame, block: list, k: int, id_type: T.DataType) -> DataFrame:
    spark = rows.sparkSession
    number: dict[bytes, int] = {}
    wanted = [np.unique([number.setdefault(t, len(number)) for t in terms(r["text"])]).astype(np.int64) for r in block]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, times = [], [], []
            for text in texts_of(batch.column("text")):
                words = terms(text)
                known = np.fromiter(map(number.get, words, itertools.repeat(-1)), np.int32, len(words))
                numbers, counts = np.unique(known[known >= 0], return_counts=True)
                sizes.append(len(words))
                held.append(numbers)
                times.append(counts)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int32()))], ["id", "size", "held", "times"])

    counted = staged(rows.mapInArrow(count, "id long, size long, held array<int>, times array<int>"), "term_counts")
    texts, words = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holders = np.zeros(len(number), np.int64)  # at most one row per term of the block
    for term, n in counted.select(F.explode("held").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    plans = []
    for first in range(0, len(wanted), PLANNED):
        part = wanted[first:first + PLANNED]
        own = np.unique(np.concatenate(part))
        local = np.full(len(number) + 1, -1)
        local[own] = np.arange(len(own))
        plans.append((first, local, len(own), *sharing_plan([local[p] for p in part], len(own))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(block), k)
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            ids = batch.column("id").fill_null(NO_ID).to_numpy()
            norm = np.array([10 + 90 * n * texts // max(words, 1) for n in batch.column("size").to_pylist()], np.int64)
            held, times = batch.column("held"), batch.column("times").flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(ids)), np.diff(held.offsets.to_numpy()))
            held = held.flatten().to_numpy()
            value = weights[held] * (1_000_000_000 * times // (1000 * times + 8 * norm[row]))
            for first, local, n_terms, sums, tops in plans:
                totals = np.zeros((n_terms + len(sums), len(ids)), np.int64)
                here = local[held] >= 0
                totals[local[held[here]], row[here]] = value[here]
                for n, parts in enumerate(sums, n_terms):
                    totals[parts].sum(0, out=totals[n])
                best.add(first, ids, np.array([totals[parts].sum(0) for parts in tops]))
        yield pa.RecordBatch.from_arrays([pa.array(best.item), pa.array(best.id, mask=best.id == NO_ID), pa.array(best.score)], ["item", "id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    top = counted.mapInArrow(score, "item long, id long, score long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(n, r["id"]) for n, r in enumerate(block)],
                                  T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", id_type)]))
    return top.join(F.broadcast(names), "item").select("item_id", "rank", "id", "score")  # names: one row per item of the block


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
