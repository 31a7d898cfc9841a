import itertools
import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tessera.operators import attributions


def _made_up_rows(spark, n=400):
    # made up for the test: two numbers, one category and a label tied to them
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        a, b = float(rng.normal()), float(rng.uniform(0, 10))
        kind = ["red", "green", "blue"][i % 3]
        p = 1 / (1 + math.exp(-(1.5 * a - 0.3 * b + (1.0 if kind == "red" else 0.0))))
        rows.append((f"k{i}", a, b, kind, int(rng.uniform() < p)))
    return spark.createDataFrame(rows, "key string, a double, b double, kind string, label int")


def test_attributions_add_up_to_model_log_odds(spark):
    rows = _made_up_rows(spark)
    stages = [StringIndexer(inputCol="kind", outputCol="kind_i"),
              OneHotEncoder(inputCol="kind_i", outputCol="kind_o", dropLast=False),
              VectorAssembler(inputCols=["a", "b", "kind_o"], outputCol="features"),
              GBTClassifier(labelCol="label", maxIter=15, maxDepth=3, seed=1)]
    model = Pipeline(stages=stages).fit(rows)
    scored = model.transform(rows)
    slots = ["a", "b", "kind", "kind", "kind"]
    long = attributions.attribute(scored, model.stages[-1], "features", ["key"], slots)
    summed = long.groupBy("key").agg((F.sum("attribution") + F.first("bias")).alias("total"),
                                     F.count(F.lit(1)).alias("n"))
    probs = scored.select("key", vector_to_array("probability")[1].alias("p"))
    got = summed.join(probs, "key").toPandas()
    assert len(got) == 400 and (got.n == 3).all()
    logit = np.log(got.p / (1 - got.p))
    assert np.allclose(got.total, logit, atol=1e-6)


def _expected(table, x, player, known, node=0):
    """A tree's mean output for ``x`` when only the players in ``known`` are."""
    if table.feature[node] < 0:
        return table.value[node]
    slot, children = table.feature[node], (table.left[node], table.right[node])
    if player[slot] in known:
        among = table.left_cats[node]
        left = x[slot] <= table.threshold[node] if among is None else x[slot] in among
        return _expected(table, x, player, known, children[0] if left else children[1])
    return sum(table.cover[c] / table.cover[node] * _expected(table, x, player, known, c) for c in children)


def _grown(draw, depth, slots):
    """A made-up tree: random splits down to ``depth``, with random numbers of training rows."""
    feature, threshold, cats, left, right, value, cover = ([] for _ in range(7))

    def grow(level, rows):
        node = len(feature)
        split = level < depth and rows > 1 and draw.random() < 0.9
        feature.append(int(draw.integers(slots)) if split else -1)
        in_set = split and draw.random() < 0.3
        cats.append(frozenset({0.0, 2.0}) if in_set else None)
        threshold.append(float(draw.integers(3)) if split and not in_set else np.nan)
        value.append(float(draw.normal()))
        cover.append(float(rows))
        left.append(-1)
        right.append(-1)
        if split:
            part = int(draw.integers(1, rows))
            left[node], right[node] = grow(level + 1, part), grow(level + 1, rows - part)
        return node

    grow(0, 1000)
    arrays = [np.array(c) for c in (feature, threshold)]
    return attributions.TreeTable(*arrays, cats, *(np.array(c) for c in (left, right, value, cover)), float(draw.uniform(0.1, 1)))


def test_values_equal_brute_force_over_all_subsets():
    draw = np.random.default_rng(5)
    player = np.array([0, 1, 2, 2, 3, 4])  # slots 2 and 3 belong to one feature
    trees = [_grown(draw, depth, len(player)) for depth in (0, 1, 2, 4, 7)]
    x = draw.integers(0, 4, (6, len(player))).astype(float)
    x[3, 1] = np.nan
    got, bias = attributions.shapley_values(x, trees, player, scale=2.0)
    n = player.max() + 1
    worth = lambda row, known: sum(2 * t.weight * _expected(t, row, player, known) for t in trees)
    assert np.isclose(bias, worth(x[0], ()))
    for row, values in zip(x, got):
        for i in range(n):
            others = [j for j in range(n) if j != i]
            want = sum((worth(row, {*s, i}) - worth(row, s)) / (n * math.comb(n - 1, k)) for k in range(n) for s in itertools.combinations(others, k))
            assert np.isclose(values[i], want)
        assert np.isclose(values.sum() + bias, worth(row, range(n)))


def test_features_of_equal_effect_get_equal_shares():
    # output 1 only if both numbers exceed 0.5, each of which half of the training rows do
    tree = attributions.TreeTable(
        feature=np.array([0, -1, 1, -1, -1]), threshold=np.array([0.5, np.nan, 0.5, np.nan, np.nan]), left_cats=[None] * 5,
        left=np.array([1, -1, 3, -1, -1]), right=np.array([2, -1, 4, -1, -1]), value=np.array([0, 0, 0, 0, 1.0]),
        cover=np.array([8, 4, 4, 2, 2.0]), weight=1.0)
    got, bias = attributions.shapley_values(np.array([[1.0, 1.0], [1.0, 0.0]]), [tree], np.arange(2), scale=1.0)
    assert bias == 0.25 and np.allclose(got, [[0.375, 0.375], [0.125, -0.375]])
