"""Model comparisons, campaign lists and candidate features on small hand-worked rows."""

import pytest

from tessera.plans import comparisons, site_models, tiers


def test_stage_comparison_ranks_by_holdout_auc(spark):
    def scores(model, split, *pairs):
        return [("cart", model, split, s, y) for s, y in pairs]

    rows = (scores("good", "TEST_HOLDOUT", (0.9, 1), (0.2, 0)) + scores("good", "VALIDATION", (0.9, 1), (0.9, 0))
            + scores("bad", "TEST_HOLDOUT", (0.1, 1), (0.7, 0)) + scores("none", "TEST_HOLDOUT", (0.6, 1)))
    board = comparisons.compare_stages(spark.createDataFrame(rows, "stage string, model string, split string, score double, label int"))
    got = {(r["model"], r["split"]): (r["visitors"], r["positives"], r["auc"], r["holdout_rank"], r["auc_drop"]) for r in board.collect()}
    assert got == {("good", "TEST_HOLDOUT"): (2, 1, 1.0, 1, -0.5), ("good", "VALIDATION"): (2, 1, 0.5, 1, -0.5),
                   ("bad", "TEST_HOLDOUT"): (2, 1, 0.0, 2, None), ("none", "TEST_HOLDOUT"): (1, 1, None, None, None)}


def test_site_comparison_reads_margins_from_zero(spark):
    rows = [("random_forest", 0.6, 1), ("random_forest", 0.4, 0), ("linear_svm", 0.2, 1), ("linear_svm", -3.0, 0)]
    board = comparisons.compare_site_models(spark.createDataFrame(rows, "model string, score double, label int"))
    got = {r["model"]: r.asDict() for r in board.collect()}
    assert all(r["accuracy"] == r["auc"] == 1.0 and r["auc_rank"] == 1 and r["stores"] == 2 for r in got.values())
    assert got["linear_svm"]["log_loss"] is None and got["random_forest"]["log_loss"] == pytest.approx(0.5108256)


def test_campaign_names_tier_action_and_arm(spark):
    rows = [(f"v{i}", s, y) for i, (s, y) in enumerate([(0.6, 0), (0.5, 0), (0.3, 0), (0.29, 0), (0.9, 1)])]
    scored = spark.createDataFrame(rows, "user_pseudo_id string, score double, label int")
    for stage, high in (("cart", "discount_10pct"), ("purchase", "reminder")):
        got = {r["user_pseudo_id"]: r for r in tiers.campaign(scored, stage, 0.5, 0.3).collect()}
        assert {v: (r["tier"], r["action"]) for v, r in got.items()} == {
            "v0": ("high", high), "v1": ("medium", "free_shipping"), "v2": ("medium", "free_shipping"), "v3": ("low", "none")}
        assert got["v3"]["arm"] is None and all(got[v]["arm"] in ("control", "treatment") for v in ("v0", "v1", "v2"))


def test_candidate_features_are_measured_at_the_office(spark):
    villages = spark.createDataFrame([("c", "t", "near", 25.0, 121.0), ("c", "t", "none", None, None)],
                                     "county string, town string, village string, office_lat double, office_lon double")
    hotspots = spark.createDataFrame([(1, 25.0, 121.5), (2, 26.0, 121.0)], "hotspot_id long, lat double, lon double")
    rows = [("c", "t", "near", "brand", "convenience", 100, 0, 1, 2, 10.0, 4.0, None, 5.0, None),
            ("c", "t", "none", "brand", "drugstore", None, None, None, None, None, 4.0, 9.0, None, 1.0)]
    candidates = spark.createDataFrame(rows, "county string, town string, village string, company string, format string, population long, "
                                       "hotspot_count long, own_stores long, rival_stores long, weekday_day double, weekday_night double, "
                                       "median_income double, invoice_sales_index double, rent double")
    got = {r["village"]: r.asDict() for r in site_models.candidate_features(candidates, villages, hotspots).collect()}
    near, none = got["near"], got["none"]
    assert near["nearest_hotspot_m"] == pytest.approx(50_387, abs=5)
    assert (near["people_per_store"], near["competitive_pressure"], near["day_night_gap"], near["log_rent"]) == (25.0, 1.0, 6, 0.0)
    assert (none["nearest_hotspot_m"], none["people_per_store"], none["day_night_gap"], none["log_population"]) == (None, None, None, 0.0)
