"""Boosted trees with penalties on leaves and splits, grown from distributed gradient histograms.

Feature values are replaced once by the number of their range, at most 255 ranges per feature
plus one for nulls. To grow one level of a tree, each task adds up the gradients of its rows per
node, feature and range; only these sums meet, and their number depends on the model's settings,
not on the rows. The best split of each node follows from them, by the second-order gain

    left g^2 / (left h + leaf_penalty) + right g^2 / (right h + leaf_penalty) - g^2 / (h + leaf_penalty)

where g sums label - p and h sums p (1 - p). When a tree is grown, splits into two leaves that
gain no more than ``split_penalty`` are taken back, from the bottom up. Nulls go to the side
where they gain more. Log-odds start at 0.

Rows and features are drawn anew for each tree: rows by a hash of their key, so the same ones
are drawn on any cluster. Each row's log-odds are stored in the shared folder every few trees.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir

RANGES = 255  # also the number that stands for null
TREES = "tree int, node int, feature string, threshold double, nulls_low boolean, g double, h double, gain double, value double"


@dataclass(frozen=True)
class Settings:
    trees: int = 20
    depth: int = 4
    rate: float = 0.3
    leaf_penalty: float = 1.0
    split_penalty: float = 1.0
    row_share: float = 0.8
    feature_share: float = 0.8
    seed: int = 42


class Tree:
    """A tree by node number: 1 is the root, 2n and 2n + 1 are the children of n."""

    def __init__(self, depth: int, number: int = 0):
        size = 2 << depth
        self.number = number
        self.feature, self.upto = np.full(size, -1), np.zeros(size, np.int64)  # ranges up to ``upto`` go to 2n
        self.nulls_low = np.zeros(size, bool)
        self.g, self.h, self.gain, self.value = (np.full(size, np.nan) for _ in range(4))

    def places(self, ranges: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches."""
        node = np.ones(len(ranges), np.int64)
        while (inside := self.feature[node] >= 0).any():
            at = node[inside]
            value = ranges[inside, self.feature[at]]
            low = np.where(value == RANGES, self.nulls_low[at], value <= self.upto[at])
            node[inside] = 2 * at + ~low
        return node


def range_ends(rows: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Values that end the ranges of each feature, from its quantiles over all rows in one pass."""
    shares = F.array(*[F.lit(k / (RANGES - 1)) for k in range(RANGES)])
    found = rows.agg(*[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)), shares, F.lit(10_000)).alias(c) for c in features]).first()
    return [np.unique(found[c]) if found[c] else np.zeros(1) for c in features]


def _drawn(keys: np.ndarray, share: float, seed: int) -> np.ndarray:
    """Which rows a tree sees: a hash of key and seed below ``share``."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)).astype(np.float64) / 2.0 ** 53 < share


def _split(tree: Tree, node: int, sums: np.ndarray, settings: Settings) -> None:
    """Give ``node`` its best split, if any gains. ``sums`` holds g, h and rows per feature and range."""
    score = lambda s: s[0] ** 2 / (s[1] + settings.leaf_penalty)
    total, nulls = sums[0].sum(1), sums[:, :, RANGES]
    known = np.cumsum(sums[:, :, :RANGES], 2)
    best = (0.0,)
    for nulls_low in (True, False):
        low = np.moveaxis(known + nulls[:, :, None] * nulls_low, 1, 0)
        high = total[:, None, None] - low
        gain = np.where((low[2] > 0.5) & (high[2] > 0.5), score(low) + score(high) - score(total), -np.inf)
        k, upto = np.unravel_index(gain.argmax(), gain.shape)
        if gain[k, upto] > best[0] + 1e-12:
            best = (gain[k, upto], k, upto, nulls_low, low[:, k, upto], high[:, k, upto])
    if best[0] > 0:
        tree.gain[node], tree.feature[node], tree.upto[node], tree.nulls_low[node] = best[:4]
        for child, part in ((2 * node, best[4]), (2 * node + 1, best[5])):
            tree.g[child], tree.h[child] = part[:2]


def boosted_trees(rows: DataFrame, features: Sequence[str], label: str, key: str, settings: Settings = Settings()) -> DataFrame:
    """Train on ``rows`` and return the trees, one row per node.

    Splits have ``feature``, ``threshold`` (node 2n takes values up to it), ``nulls_low`` (nulls
    go to 2n) and ``gain``; leaves have ``value``, which adds to the log-odds. ``key`` is a whole number that draws the rows.
    """
    spark, width = rows.sparkSession, len(features)
    ends = range_ends(rows, features)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = np.empty((batch.num_rows, width), np.uint8)
            for k, e in enumerate(ends):
                values = batch.column(k + 2).to_numpy(zero_copy_only=False).astype(float)
                ranges[:, k] = np.where(np.isnan(values), RANGES, np.minimum(np.searchsorted(e, values), len(e) - 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([r.tobytes() for r in ranges], pa.binary()),
                                              pa.array(np.zeros(batch.num_rows))], ["key", "label", "ranges", "log_odds"])

    layout = "key long, label double, ranges binary, log_odds double"
    typed = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("double").alias("label"), *[F.col(c).cast("double") for c in features])

    def stored(df: DataFrame) -> DataFrame:
        path = f"{shared_dir(spark)}/tessera/boosting/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(layout).parquet(path)

    def read(batch: pa.RecordBatch, trees: list[Tree]) -> tuple[np.ndarray, np.ndarray]:
        ranges = np.frombuffer(b"".join(batch.column("ranges").to_pylist()), np.uint8).reshape(-1, width)
        return ranges, batch.column("log_odds").to_numpy() + sum(t.value[t.places(ranges)] for t in trees)

    def level_sums(data: DataFrame, added: list[Tree], tree: Tree, nodes: list[int], used: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shape = (len(nodes), len(used), RANGES + 1)
            sums, place = np.zeros((3, np.prod(shape))), np.full(len(tree.feature), -1)
            place[nodes] = np.arange(len(nodes))
            for batch in batches:
                ranges, log_odds = read(batch, added)
                node = place[tree.places(ranges)]
                mine = (node >= 0) & _drawn(batch.column("key").to_numpy(), settings.row_share, settings.seed + tree.number)
                p = 1 / (1 + np.exp(-log_odds[mine]))
                slots = ((node[mine, None] * len(used) + np.arange(len(used))) * (RANGES + 1) + ranges[mine][:, used]).T
                for part, value in zip(sums, (batch.column("label").to_numpy()[mine] - p, p * (1 - p), np.ones(len(p)))):
                    for s in slots:
                        part += np.bincount(s, value, len(part))
            held = np.flatnonzero(sums[2])
            yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(s[held]) for s in sums)], ["slot", "g", "h", "n"])

        # at most nodes x features x ranges rows reach the driver
        found = data.mapInArrow(add, "slot long, g double, h double, n double").groupBy("slot").agg(F.sum("g"), F.sum("h"), F.sum("n")).toPandas().to_numpy()
        whole = np.zeros((3, len(nodes) * len(used) * (RANGES + 1)))
        whole[:, found[:, 0].astype(np.int64)] = found[:, 1:].T
        return np.moveaxis(whole.reshape(3, len(nodes), len(used), RANGES + 1), 0, 2)

    data, trees, added = stored(typed.mapInArrow(encode, layout)), [], []
    draw = np.random.default_rng(settings.seed)
    for number in range(1, settings.trees + 1):
        tree, nodes = Tree(settings.depth, number), [1]
        used = np.sort(draw.choice(width, max(1, round(settings.feature_share * width)), replace=False))
        for level in range(settings.depth):
            sums = level_sums(data, added, tree, nodes, used)
            if level == 0:
                tree.g[1], tree.h[1] = sums[0, 0, :2].sum(1)
            for node, part in zip(nodes, sums):
                _split(tree, node, part, settings)
            split = [n for n in nodes if tree.feature[n] >= 0]
            tree.feature[split] = used[tree.feature[split]]
            nodes = [c for n in split for c in (2 * n, 2 * n + 1)]
            if not nodes:
                break
        for node in range(len(tree.feature) // 2 - 1, 0, -1):
            if tree.feature[node] >= 0 and max(tree.feature[2 * node:2 * node + 2]) < 0 and tree.gain[node] <= settings.split_penalty:
                tree.feature[node] = -1
                tree.g[2 * node:2 * node + 2] = np.nan
        tree.value = settings.rate * tree.g / (tree.h + settings.leaf_penalty)
        trees.append(tree)
        added.append(tree)
        if len(added) == 10 and number < settings.trees:
            done = added

            def advance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    yield batch.set_column(3, "log_odds", pa.array(read(batch, done)[1]))

            data, added = stored(data.mapInArrow(advance, layout)), []
    found = []
    for t in trees:
        for node in np.flatnonzero(~np.isnan(t.g)).tolist():
            f = int(t.feature[node])
            split = (features[f], float(ends[f][t.upto[node]]), bool(t.nulls_low[node])) if f >= 0 else (None,) * 3
            found.append((t.number, node, *split, float(t.g[node]), float(t.h[node]), float(t.gain[node]) if f >= 0 else None,
                          None if f >= 0 else float(t.value[node])))
    return spark.createDataFrame(found, TREES)


def log_odds(trees: DataFrame) -> Column:
    """The sum of all trees' leaf values as a column over the features; 1 / (1 + exp(-x)) is the probability."""
    nodes = {(r["tree"], r["node"]): r for r in trees.collect()}  # bounded by the model's settings

    def value(tree: int, node: int) -> Column:
        n = nodes[tree, node]
        if n["feature"] is None:
            return F.lit(n["value"])
        low = F.coalesce(F.nanvl(F.col(n["feature"]).cast("double"), F.lit(None)) <= n["threshold"], F.lit(n["nulls_low"]))
        return F.when(low, value(tree, 2 * node)).otherwise(value(tree, 2 * node + 1))

    return sum((value(tree, 1) for tree, node in sorted(nodes) if node == 1), F.lit(0.0))
