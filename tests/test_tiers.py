import pytest

from tessera.plans import tiers


def test_purchase_breakeven(spark):
    report = spark.createDataFrame([("medium", 0.27, 69.42), ("low", 0.1, 50.0)], "tier string, natural_rate double, aov double")
    got = {(r["tier"], r["margin"]): r for r in tiers.purchase_breakeven(report).collect()}
    assert set(got) == {(t, m) for t in ("high", "medium") for m in (0.3, 0.4, 0.5)}
    for margin, uplift in ((0.3, 0.1093), (0.4, 0.0744), (0.5, 0.0564)):
        row = got["medium", margin]
        assert row["required_uplift"] == pytest.approx(uplift, abs=5e-5)
        assert row["target_rate"] == pytest.approx(0.27 + row["required_uplift"])
        assert row["expected_subsidy"] == pytest.approx(1.62)
        free = got["high", margin]
        assert (free["action"], free["expected_subsidy"], free["required_uplift"], free["target_rate"]) == ("reminder", 0, 0, None)


def test_purchase_breakeven_is_null_where_an_order_earns_less_than_shipping(spark):
    report = spark.createDataFrame([("medium", 0.2, 12.0), ("high", 0.5, None)], "tier string, natural_rate double, aov double")
    got = {(r["tier"], r["margin"]): r for r in tiers.purchase_breakeven(report).collect()}
    assert all(got["medium", m]["required_uplift"] is None and got["medium", m]["target_rate"] is None for m in (0.3, 0.4, 0.5))
    assert got["high", 0.3]["target_rate"] == 0.5


def test_tiers_and_incentive_breakeven(spark):
    scored = spark.createDataFrame(
        [("a", 0.36, 1, 100.0), ("b", 0.9, 0, 0.0), ("c", 0.35, 0, None), ("d", 0.21, 1, 30.0), ("e", 0.2, 0, None), ("f", None, 0, None)],
        "user_pseudo_id string, score double, label int, purchase_revenue double")
    report = tiers.tier_report(scored)
    rows = {r["tier"]: r for r in report.collect()}
    assert {t: (r["visitors"], r["lost"], r["buyers"], r["aov"]) for t, r in rows.items()} == {
        "high": (2, 1, 1, 100.0), "medium": (2, 1, 1, 30.0), "low": (1, 1, 0, None)}
    uplift = {(r["tier"], r["margin"]): r["required_uplift"] for r in tiers.incentive_breakeven(report).collect()}
    assert uplift["high", 0.3] == pytest.approx(0.5 * 0.1 / 0.2) and uplift["medium", 0.5] == pytest.approx(0.5 * 6 / 9)
    actions = {r["user_pseudo_id"]: r["action"] for r in tiers.assign_actions(scored).collect()}
    assert actions == {"b": "discount_10pct", "c": "free_shipping", "e": "none"}
