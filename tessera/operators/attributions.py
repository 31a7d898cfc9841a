"""Shapley values of a boosted-tree model's log-odds, per row and feature.

A feature's value is its mean effect on a row's log-odds over every order in which the
features could become known. Where a tree tests a feature that isn't known yet, both branches
count, weighted by how many training rows took each. Per row the values and the bias (the
model's mean over its training rows) add up exactly to the log-odds.

For one leaf, the mean over all orders is an integral over t from 0 to 1 of a product with one
factor per feature on the leaf's path: the feature is known with chance t. The product is a
polynomial in t, so a few Gauss-Legendre points give the integral exactly, and no subset is
ever listed. Slots of one source feature, such as the levels of a category, count as one.

The trees are read once on the driver from the fitted model; their size is set by
the model's parameters (trees x nodes), never by the data, and it is checked.
Rows are attributed in Arrow batches with numpy inside ``mapInPandas``: a leaf
takes a few vector operations per feature on its path for the whole batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_NODES = 2_000_000  # guard on the tree tables shipped to every task


@dataclass
class TreeTable:
    """One tree as flat arrays; leaves have ``feature == -1``."""
    feature: np.ndarray
    threshold: np.ndarray
    left_cats: list[frozenset | None]
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray  # training rows in each node
    weight: float


def _walk(root) -> tuple[list, list, list, list, list, list, list]:
    feature, threshold, cats, left, right, value, cover = [], [], [], [], [], [], []
    stack = [(root, -1, False)]
    while stack:
        node, parent, is_left = stack.pop()
        idx = len(feature)
        if parent >= 0:
            (left if is_left else right)[parent] = idx
        value.append(float(node.prediction()))
        cover.append(float(node.impurityStats().count()))
        left.append(-1)
        right.append(-1)
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            feature.append(int(split.featureIndex()))
            if split.getClass().getSimpleName() == "ContinuousSplit":
                threshold.append(float(split.threshold()))
                cats.append(None)
            else:
                threshold.append(np.nan)
                cats.append(frozenset(float(c) for c in split.leftCategories()))
            stack.append((node.rightChild(), idx, False))
            stack.append((node.leftChild(), idx, True))
        else:
            feature.append(-1)
            threshold.append(np.nan)
            cats.append(None)
    return feature, threshold, cats, left, right, value, cover


def tree_tables(model) -> list[TreeTable]:
    """Flat tables of every tree of a fitted ``GBTClassificationModel``."""
    weights = list(model.treeWeights)
    tables = []
    for tree, w in zip(model.trees, weights):
        f, t, c, lft, rgt, v, n = _walk(tree._java_obj.rootNode())
        tables.append(TreeTable(np.array(f), np.array(t), c, np.array(lft), np.array(rgt), np.array(v), np.array(n), float(w)))
    nodes = sum(len(tb.feature) for tb in tables)
    if nodes > MAX_NODES:
        raise ValueError(f"{nodes} tree nodes exceed the {MAX_NODES} shipped to tasks")
    return tables


def leaf_paths(table: TreeTable, player: np.ndarray) -> Iterator[tuple[float, dict[int, tuple[list, float]]]]:
    """Each leaf's value and, per player on its path, the (node, went left) tests and the share of rows that pass them.

    ``player`` gives the player that each feature slot belongs to.
    """
    waiting = [(0, {})]
    while waiting:
        node, path = waiting.pop()
        if table.feature[node] < 0:
            yield float(table.value[node]), path
            continue
        who = int(player[table.feature[node]])
        tests, share = path.get(who, ([], 1.0))
        for child, went_left in ((table.left[node], True), (table.right[node], False)):
            passed = share * table.cover[child] / table.cover[node]
            waiting.append((int(child), path | {who: ([*tests, (node, went_left)], passed)}))


@functools.lru_cache(maxsize=64)
def _quadrature(players: int) -> tuple[np.ndarray, np.ndarray]:
    """Points and weights on [0, 1] that integrate a product of ``players - 1`` linear factors exactly."""
    points, weights = np.polynomial.legendre.leggauss((players + 1) // 2)
    return (points[:, None] + 1) / 2, weights[:, None] / 2


def shapley_values(x: np.ndarray, tables: Sequence[TreeTable], player: np.ndarray, scale: float = 2.0) -> tuple[np.ndarray, float]:
    """(values [rows x players], bias) of ``scale`` x the tree sum.

    Spark's boosted classifier turns its tree sum m into P(1) = 1 / (1 + exp(-2m)),
    so its log-odds are 2m; ``scale=2`` explains the log-odds.
    """
    out, bias = np.zeros((int(player.max()) + 1, len(x))), 0.0
    for table in tables:
        goes_left = {}
        for node in np.flatnonzero(table.feature >= 0):
            values, among = x[:, table.feature[node]], table.left_cats[node]
            with np.errstate(invalid="ignore"):
                goes_left[node] = values <= table.threshold[node] if among is None else np.isin(values, list(among))
        for value, path in leaf_paths(table, player):
            value *= scale * table.weight
            bias += value * np.prod([share for _, share in path.values()])
            if not path:
                continue
            t, weights = _quadrature(len(path))
            passed = {who: np.logical_and.reduce([goes_left[n] == left for n, left in tests]) for who, (tests, _) in path.items()}
            factors = {who: np.where(passed[who], t, 0) + (1 - t) * share for who, (_, share) in path.items()}
            together = weights * np.prod(list(factors.values()), 0)
            for who, (_, share) in path.items():
                out[who] += value * (passed[who] - share) * (together / factors[who]).sum(0)
    return out.T, float(bias)


def attribute(rows: DataFrame, model, features_col: str, keys: Sequence[str], slot_names: Sequence[str],
              scale: float = 2.0) -> DataFrame:
    """Long table (keys..., feature, attribution) plus a ``bias`` row per key.

    ``slot_names`` names the source feature of every vector slot; slots of one
    source (for example the levels of a one-hot category) become known together.
    """
    tables = tree_tables(model)
    names = sorted(set(slot_names), key=list(slot_names).index)
    group = np.array([names.index(s) for s in slot_names])
    keys = list(keys)
    prepared = rows.select(*keys, vector_to_array(F.col(features_col)).alias("_x"))
    key_fields = [prepared.schema[k] for k in keys]
    schema = T.StructType(key_fields + [T.StructField("_attr", T.ArrayType(T.DoubleType())),
                                        T.StructField("_bias", T.DoubleType())])

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack([np.asarray(v, dtype=float) for v in pdf["_x"]])
            values, bias = shapley_values(x, tables, group, scale)
            out = pdf[keys].copy()
            out["_attr"] = list(values)
            out["_bias"] = bias
            yield out

    wide = prepared.mapInPandas(run, schema)
    pairs = F.arrays_zip(F.array(*[F.lit(n) for n in names]).alias("feature"), F.col("_attr").alias("attribution"))
    return (wide.select(*keys, "_bias", F.explode(pairs).alias("p"))
            .select(*keys, F.col("p.feature").alias("feature"), F.col("p.attribution").alias("attribution"),
                    F.col("_bias").alias("bias")))


def mean_abs_importance(attributions: DataFrame) -> DataFrame:
    """Features ranked by mean absolute attribution (a grouped aggregate per feature)."""
    per = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    # one row per feature: the ranking window runs over a handful of rows
    return per.withColumn("rank", F.rank().over(Window.orderBy(F.desc("mean_abs_attribution"), "feature")))

