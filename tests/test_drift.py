"""Distances between training and later visitors against a direct computation."""

import numpy as np
import pytest

from tessera.plans.drift import feature_drift

SCHEMA = "data_split_label string, x double, kind string"


def drift(spark, rows):
    found = feature_drift(spark.createDataFrame(rows, SCHEMA), ["x"], ["kind"])
    return {(r["feature"], r["split"]): (r["train_null_share"], r["split_null_share"], r["distance"]) for r in found.collect()}


def test_distances_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    train, later = rng.normal(0, 1, 900).round(2), rng.normal(0.4, 1.5, 700).round(2)
    kinds = rng.choice(["a", "b", "c"], 900), rng.choice(["b", "c", "d"], 700)
    rows = [("TRAIN", float(x), str(k)) for x, k in zip(train, kinds[0])] + [("VALIDATION", float(x), str(k)) for x, k in zip(later, kinds[1])]
    got = drift(spark, rows)
    gap = max(abs((train <= x).mean() - (later <= x).mean()) for x in np.concatenate([train, later]))
    share = sum(abs((kinds[0] == k).mean() - (kinds[1] == k).mean()) for k in "abcd") / 2
    assert set(got) == {("x", "VALIDATION"), ("kind", "VALIDATION")}
    assert got["x", "VALIDATION"][2] == pytest.approx(gap, abs=1e-12)
    assert got["kind", "VALIDATION"][2] == pytest.approx(share, abs=1e-12)
    assert drift(spark, rows + [r for r in rows if r[0] == "VALIDATION"]) == got


def test_equal_disjoint_and_missing_values(spark):
    rows = [("TRAIN", 1.0, "a"), ("TRAIN", None, "a"), ("VALIDATION", 1.0, "b"), ("TEST_HOLDOUT", None, "a")]
    assert drift(spark, rows) == {
        ("x", "VALIDATION"): (0.5, 0.0, 0.0), ("x", "TEST_HOLDOUT"): (0.5, 1.0, None),
        ("kind", "VALIDATION"): (0.0, 0.0, 1.0), ("kind", "TEST_HOLDOUT"): (0.0, 0.0, 0.0)}
    assert drift(spark, [("VALIDATION", 1.0, None)]) == {("x", "VALIDATION"): (None, 0.0, None), ("kind", "VALIDATION"): (None, 1.0, None)}
    assert drift(spark, []) == {}
