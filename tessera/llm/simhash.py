"""Near-duplicate documents by SimHash, joined through binary tries.

A text's fingerprint has a bit set where most of its word shingles' hashes have it set. Two
fingerprints within ``max_bits`` differing bits agree wholly in at least one of
``max_bits + 1`` blocks of bits, so each block deals the fingerprints out to tasks by its
value. A task joins its binary tries with themselves: pairs of nodes are followed downwards
together, their differing bits add up, and a pair is dropped once they exceed the budget.

Equal fingerprints are joined once, not per copy. Tasks return a spanning forest of what they
linked, which has the same components as all the links. A crowded block value is split into
parts that meet pair by pair in tasks of their own.

A text without words (null, empty, white space) has fingerprint 0 and links like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import discard, partitions, read_corpus, staged, texts_of
from tessera.llm.components import components


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """SimHash of the lower-cased words of a text, as an unsigned 64-bit number."""
    words = text.encode().lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - k + 1].tolist()
    digest, ends = xxhash.xxh64_intdigest, ends[k - 1:].tolist()
    ones, step = np.zeros(64, np.int64), 1 << 16
    for at in range(0, len(starts), step):
        hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts[at:at + step], ends[at:at + step])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t, shingle) for t in texts_of(batch.column("text"))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "print"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(hashed, "id long, print long")


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a[i] and b[i]; each set's label is its smallest member."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (jumped := labels[labels]).tobytes() != labels.tobytes():
            labels[:] = jumped


def trie_join(values: np.ndarray, roots: np.ndarray, top: int, budget: int, most: int = 1 << 20) -> np.ndarray:
    """Labels that join all values within ``budget`` bits of one another below the given roots.

    ``values`` is ascending within each trie; a node is a range of places in it. ``roots``
    has rows (from, to, from, to) of two tries, or of one trie twice; ``top`` is the highest
    bit in which they can differ.
    """
    labels = np.arange(len(values))
    ones = {}
    waiting = [(top, roots, np.zeros(len(roots), np.int8))]
    while waiting:
        bit, nodes, spent = waiting.pop()
        if len(nodes) > most:  # bounds memory: the rest waits
            waiting.append((bit, nodes[most:], spent[most:]))
            nodes, spent = nodes[:most], spent[:most]
        a0, a1, b0, b1 = nodes.T
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaf], b0[leaf]
        near = np.bitwise_count(values[i] ^ values[j]) <= budget
        merge(labels, i[near], j[near])
        nodes, spent = nodes[~leaf], spent[~leaf]
        if not len(nodes):
            continue
        if bit < 0:  # equal values that stood in two tries
            merge(labels, nodes[:, 0], nodes[:, 2])
            continue
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a0, a1, b0, b1 = nodes.T
        am, bm = a1 - (ones[bit][a1] - ones[bit][a0]), b1 - (ones[bit][b1] - ones[bit][b0])
        same = (a0 == b0) & (a1 == b1)
        children = [(a0, am, b0, bm, 0, None), (am, a1, bm, b1, 0, None), (a0, am, bm, b1, 1, None), (am, a1, b0, bm, 1, ~same)]
        kept, cost = [], []
        for x0, x1, y0, y1, more, only in children:
            live = (x1 > x0) & (y1 > y0) & (spent + more <= budget) & ~((x0 == y0) & (x1 - x0 == 1))
            live = live if only is None else live & only
            kept.append(np.stack([x0[live], x1[live], y0[live], y1[live]], 1))
            cost.append((spent + more)[live])
        if len(below := np.concatenate(kept)):
            waiting.append((bit - 1, below, np.concatenate(cost)))
    return labels


def near_links(prints: DataFrame, max_bits: int, crowded: int = 20_000) -> DataFrame:
    """Links (a, b) with the components of all pairs of distinct ``prints`` within ``max_bits`` bits."""
    spark = prints.sparkSession
    blocks = max_bits + 1
    width = 64 // blocks
    # turned so that the block stands on top: the rest of the number is what the trie branches on
    turned = [F.struct(F.lit(k).alias("block"), (F.shiftleft("print", k * width).bitwiseOR(
        F.shiftrightunsigned("print", 64 - k * width)) if k else F.col("print")).alias("turned")) for k in range(blocks)]
    rows = prints.select(F.explode(F.array(*turned)).alias("x")).select("x.*").withColumn("value", F.shiftrightunsigned("turned", 64 - width))
    parts = rows.groupBy("block", "value").count().where(F.col("count") > crowded).select(
        "block", "value", F.ceil(F.col("count") / crowded).cast("int").alias("parts"))
    rows = rows.join(parts, ["block", "value"], "left").withColumn("part", F.pmod(F.xxhash64("turned"), F.coalesce("parts", F.lit(1))).cast("int"))
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    rows = rows.withColumn("other", F.explode(others)).select(
        "block", "value", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "turned")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if not table.num_rows:
            return
        block, value, low, high, part, number = (table.column(c).to_numpy() for c in table.column_names)
        number = number.view(np.uint64)
        order = np.lexsort((number, part, high, low, value, block))
        block, value, low, high, part, number = (x[order] for x in (block, value, low, high, part, number))
        for k in np.unique(block):
            own = block == k
            keys = np.stack([value[own], low[own], high[own], part[own]])
            numbers = number[own]
            start = np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(0)))
            tries = np.stack([start, np.append(start[1:], len(numbers))], 1)
            v, lo, hi, p = keys[:, start]
            alone = lo == hi
            pair = np.flatnonzero(~alone[:-1] & ~alone[1:] & (v[:-1] == v[1:]) & (lo[:-1] == lo[1:]) & (hi[:-1] == hi[1:]) & (p[:-1] != p[1:]))
            roots = np.concatenate([np.hstack([tries[alone], tries[alone]]), np.hstack([tries[pair], tries[pair + 1]])])
            labels = trie_join(numbers, roots, 63 - width, max_bits)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            back = lambda x: ((x >> np.uint64(int(k) * width)) | (x << np.uint64(64 - int(k) * width)) if k else x).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back(numbers[moved])), pa.array(back(numbers[labels[moved]]))], ["a", "b"])

    dealt = rows.repartition(partitions(spark), "block", "value", "low", "high")
    return dealt.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` and ``component_id``, the smallest id that links reach."""
    found = staged(fingerprints(docs, shingle, text_col, id_col), "fingerprints")
    distinct = found.groupBy("print").agg(F.min("id").alias("first"))
    links = near_links(distinct.select("print"), max_bits)
    roots = components(links)
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    ids = staged(rooted.join(smallest, "root").select("print", "component_id"), "components")
    discard(roots)
    return found.join(ids, "print").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return near_duplicates(read_corpus(spark, data_dir, "documents"))
