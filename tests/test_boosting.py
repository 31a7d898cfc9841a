import math
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.boosting import Settings, boosted_trees, log_odds

PLAIN = Settings(trees=1, depth=1, rate=0.5, row_share=1.0, feature_share=1.0)


def test_a_hand_worked_split(spark):
    # p = 0.5: g = 0.5 or -0.5 and h = 0.25 for each row. Up to 2: g = 1, h = 0.5, so the gain is 2 x 1 / 1.5
    rows = spark.createDataFrame([(1, 1.0, 1), (2, 2.0, 1), (3, 3.0, 0), (4, 4.0, 0)], "id long, x double, y int")
    root, low, high = boosted_trees(rows, ["x"], "y", "id", PLAIN).orderBy("node").collect()
    assert (root["feature"], root["threshold"], root["g"], root["h"], root["value"]) == ("x", 2.0, 0.0, 1.0, None)
    assert math.isclose(root["gain"], 4 / 3) and math.isclose(low["value"], 0.5 / 1.5) and math.isclose(high["value"], -0.5 / 1.5)
    # with a higher price for a split the root stays a leaf
    (leaf,) = boosted_trees(rows, ["x"], "y", "id", replace(PLAIN, split_penalty=1.5)).collect()
    assert leaf["feature"] is None and leaf["value"] == 0


def test_trees_equal_a_plain_version(spark):
    draw = np.random.default_rng(2)
    x = draw.integers(0, 12, (500, 3)).astype(float)
    x[draw.random(x.shape) < 0.2] = np.nan
    y = (np.nan_to_num(x[:, 0], nan=9) + np.nan_to_num(x[:, 1]) * draw.random(500) > 9).astype(int)
    table = [(i, *(None if np.isnan(v) else v for v in r), int(t)) for i, (r, t) in enumerate(zip(x.tolist(), y))]
    rows = spark.createDataFrame(table, "id long, a double, b double, c double, y int").repartition(5)
    settings = replace(PLAIN, trees=12, depth=3)
    trees = boosted_trees(rows, ["a", "b", "c"], "y", "id", settings)
    nodes = {(r["tree"], r["node"]): r for r in trees.collect()}
    score = lambda g, h: g.sum() ** 2 / (h.sum() + 1)
    total = np.zeros(500)

    def follow(tree, node, mine, g, h):
        n = nodes[tree, node]
        assert np.isclose(n["g"], g[mine].sum()) and np.isclose(n["h"], h[mine].sum())
        gains = [score(g[low], h[low]) + score(g[mine & ~low], h[mine & ~low]) - score(g[mine], h[mine])
                 for v in x.T for cut in range(12) for low in (mine & (v <= cut), mine & ((v <= cut) | np.isnan(v)))] if node < 8 else [0]
        if n["feature"] is None:
            total[mine] += n["value"]
            assert np.isclose(n["value"], 0.5 * n["g"] / (n["h"] + 1))
            return
        v = x[:, "abc".index(n["feature"])]
        low = mine & ((v <= n["threshold"]) | (np.isnan(v) & n["nulls_low"]))
        assert np.isclose(n["gain"], max(gains))
        if all(nodes[tree, c]["feature"] is None for c in (2 * node, 2 * node + 1)):
            assert n["gain"] > 1
        follow(tree, 2 * node, low, g, h)
        follow(tree, 2 * node + 1, mine & ~low, g, h)

    for tree in range(1, 13):
        p = 1 / (1 + np.exp(-total))
        follow(tree, 1, np.ones(500, bool), y - p, p * (1 - p))
    got = [r[0] for r in rows.select("id", log_odds(trees).alias("s")).orderBy("id").select("s").collect()]
    assert np.allclose(got, total)
    drawn = boosted_trees(rows, ["a", "b", "c"], "y", "id", replace(settings, row_share=0.8, trees=3)).where("node = 1").collect()
    assert all(0.7 < r["h"] / (500 * 0.25) < 0.9 for r in drawn[:1]) and len(drawn) == 3
    assert boosted_trees(rows.where(F.lit(False)), ["a"], "y", "id", PLAIN).first()["value"] == 0
