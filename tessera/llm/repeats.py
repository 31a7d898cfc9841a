"""Removing every byte that lies in a long string which also starts elsewhere.

A suffix array of all positions would be many times the corpus. This one holds a few
positions per thousand bytes and loses nothing: in every window of ``length`` bytes, the
32-byte string with the smallest hash is its anchor, so equal windows have equal anchors at
equal places, and only anchors whose string occurs again can lie in a repeated window.

1. Anchors are counted by their string, and by the whole stretch that windows around them can
   reach. Where that stretch occurs again as a whole, all its windows do: nothing is left to
   compare. This settles the inside of copies, however long or many they are.
2. The other anchors lie near the ends of repeats. Their suffixes are sorted within each anchor
   string, and neighbours' common prefixes give the intervals of suffixes that agree for any
   given depth. An interval is split by what stands to the left of the anchor: members that
   also agree there share a whole window. So all members of a repeat are found, not only
   neighbours in the array.

Texts are judged as UTF-8 bytes, on the input: what one text loses does not change the others.
Null texts are empty. Equal rows count as separate texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import discard, in_bytes, partitions, read_corpus, staged

GRAM = 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)  # a random value for each byte


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, base)]))


_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class RollingHash:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _powers(_BASE, len(data))[:-1])])
        self.back = _powers(_INVERSE, len(data))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text number, place, string hash and reach hash of all anchors of several texts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    windows = length - GRAM + 1
    none = np.zeros(0, np.int64)
    if len(data) < length or sizes.max() < length:
        return none, none, none, none
    hashes = RollingHash(data)
    grams = hashes.of(np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
    least = (grams & ~np.uint64((1 << 26) - 1)) | np.arange(len(grams), dtype=np.uint64)  # ties: the first
    span = 1
    while span * 2 <= windows:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if windows > span:
        least = np.minimum(least[:len(least) - (windows - span)], least[windows - span:])
    inside = np.repeat(ends, sizes)[:len(least)] - np.arange(len(least)) >= length
    at = np.unique((least[inside] & np.uint64((1 << 26) - 1)).astype(np.int64))
    text = np.searchsorted(ends, at, "right")
    begin = ends[text] - sizes[text]
    left, right = np.maximum(at - (windows - 1), begin), np.minimum(at + length, ends[text])
    reach = mixed(hashes.of(left, right) + (at - left).astype(np.uint64) * np.uint64(1 << 20) + (right - at).astype(np.uint64))
    return text, at - begin, grams[at].view(np.int64), reach.view(np.int64)


def shared_windows(group: np.ndarray, left: list[bytes], right: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the windows around each anchor that another anchor of its group shares: the first's start
    and the last's end, relative to the anchor; 0, 0 if there is none."""
    n, windows = len(group), length - GRAM + 1
    after = np.array([x.ljust(length, b"\0") for x in right], f"S{length}").view(np.uint8).reshape(n, length)
    before = np.array([x[::-1].ljust(windows, b"\0") for x in left], f"S{windows}").view(np.uint8).reshape(n, windows)
    room_left, room_right = np.array([len(x) for x in left]), np.array([len(x) for x in right])
    order = np.array(sorted(range(n), key=lambda i: (group[i], right[i])))
    after, before, group, room_left, room_right = after[order], before[order], group[order], room_left[order], room_right[order]
    # common prefix of each suffix with the one above it; 0 where a new anchor string begins
    differ = after[1:] != after[:-1]
    common = np.where(differ.any(1), differ.argmax(1), length)
    common = np.concatenate([[0], np.where(group[1:] == group[:-1], common, 0)])
    start, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    prefix = np.zeros(n, np.uint64)
    for back in range(windows):
        if back:
            prefix = mixed(prefix * _BASE + _BYTES[before[:, back - 1]])
        fits = np.flatnonzero((room_left >= back) & (room_right >= length - back))
        if len(fits) < 2:
            continue
        interval = np.cumsum(common < length - back)[fits].astype(np.uint64)
        key = mixed(prefix[fits] ^ (interval * _BASE))
        by = np.argsort(key)
        same = key[by[1:]] == key[by[:-1]]
        again = fits[by[np.append(same, False) | np.insert(same, 0, False)]]
        start[again] = -back
        end[again] = np.where(end[again] == 0, length - back, end[again])
    out = np.empty((2, n), np.int64)
    out[:, order] = start, end
    return out[0], out[1]


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(row, start, end) of stretches of ``texts`` (row, text) made of strings that start elsewhere too.

    Every byte of such a string is covered; stretches can overlap.
    """
    windows = length - GRAM + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            numbered = enumerate((t or "").encode() for t in batch.column("text").to_pylist())
            for part in in_bytes(numbered, lambda x: len(x[1]), 2 << 20):
                text, at, gram, reach = anchors([t for _, t in part], length)
                own = rows[part[0][0]:part[-1][0] + 1][text]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own, at, gram, reach)], ["row", "at", "gram", "reach"])

    found = staged(texts.mapInArrow(find, "row long, at long, gram long, reach long"), "anchors")
    grams = staged(found.groupBy("gram").count().where("count > 1").select("gram"), "repeated_grams")
    repeated = staged(found.join(grams, "gram"), "repeated_anchors")
    discard(found)
    discard(grams)
    reaches = staged(repeated.groupBy("gram", "reach").agg(F.count("*").alias("n"), F.min("row").alias("one")), "reaches")
    kinds = reaches.groupBy("gram").agg((F.count("*") > 1).alias("mixed"))
    known = staged(reaches.join(kinds, "gram"), "known_reaches")
    again = staged(repeated.join(known, ["gram", "reach"]), "settled_anchors")
    discard(repeated)
    discard(reaches)
    discard(known)
    inside = again.where("n > 1").select("row", F.greatest(F.col("at") - (windows - 1), F.lit(0)).alias("start"), (F.col("at") + length).alias("end"))

    # ends of repeats: every anchor not settled, and one stretch for each that is
    asked = again.where("mixed and (n = 1 or row = one)").groupBy("row").agg(F.collect_list(F.struct("at", "gram")).alias("asked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, text, places in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "asked"))):
                data = text.encode()
                out += [(row, p["at"], p["gram"], data[max(0, p["at"] - windows + 1):p["at"]], data[p["at"]:p["at"] + length]) for p in places]
            kinds = [pa.int64()] * 3 + [pa.binary()] * 2
            for i in range(0, len(out), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out[i:i + 20_000]), kinds)], ["row", "at", "gram", "left", "right"])

    suffixes = texts.join(asked.hint("shuffle_hash"), "row").mapInArrow(cut, "row long, at long, gram long, left binary, right binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def done(table: pa.Table) -> pa.RecordBatch:
            row, at, gram = (table.column(c).to_numpy() for c in ("row", "at", "gram"))
            start, end = shared_windows(gram, table.column("left").to_pylist(), table.column("right").to_pylist(), length)
            hit = end > 0
            return pa.RecordBatch.from_arrays([pa.array(row[hit]), pa.array((at + start)[hit]), pa.array((at + end)[hit])], ["row", "start", "end"])

        for batch in batches:  # sorted by gram: a group ends where the next begins
            held.append(batch)
            size += batch.num_rows
            if size >= 40_000 and batch.num_rows:
                table = pa.Table.from_batches(held)
                gram = table.column("gram").to_numpy()
                last = int(np.searchsorted(gram, gram[-1]))
                if last:
                    yield done(table.slice(0, last))
                    held = table.slice(last).to_batches()
                    size -= last
        if size:
            yield done(pa.Table.from_batches(held))

    ordered = suffixes.repartition(partitions(texts.sparkSession), "gram").sortWithinPartitions("gram")
    return inside.unionByName(ordered.mapInArrow(compare, "row long, start long, end long"))


def remove_repeats(docs: DataFrame, length: int = 200, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``n_bytes``, ``removed`` (start and end of each removed run) and the ``kept`` bytes."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    texts = staged(texts, "numbered_texts")  # written once: another scan could be split, and so numbered, in another way
    spans = repeated_spans(texts.select("row", "text"), length).groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept, sizes = [], [], []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, own = text.encode(), []
                for s in sorted((s["start"], min(s["end"], len(data))) for s in spans or []):
                    if own and s[0] <= own[-1][1]:
                        own[-1][1] = max(own[-1][1], s[1])
                    else:
                        own.append(list(s))
                at = [0, *(x for s in own for x in s), len(data)]
                runs.append([{"start": a, "end": b} for a, b in own])
                kept.append(b"".join(data[a:b] for a, b in zip(at[::2], at[1::2])))
                sizes.append(len(data))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary())],
                                             ["id", "n_bytes", "removed", "kept"])

    joined = texts.join(spans.hint("shuffle_hash"), "row", "left")
    return joined.mapInArrow(remove, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses and keeps when strings of 200 bytes that occur again are removed."""
    found = remove_repeats(read_corpus(spark, data_dir, "documents"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
