"""Laws of the store survival models, recommendations and explanations (sf0.01)."""

from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.plans import site_models, sites


def _auc(frame, score, label):
    scored = frame.select(F.col(score).alias("score"), F.col(label).alias("label"), F.lit("all").alias("split"))
    return metrics.roc_auc(scored, ["split"]).first()["auc"]


@pytest.fixture(scope="module")
def held_out(spark, sf001):
    return site_models.site_model_training_job(spark, sf001).toPandas()


def test_held_out_fifth_is_scored_by_the_reloaded_model(spark, sf001, held_out):
    frame = sites.site_model_frame_job(spark, sf001)
    held = frame.where(site_models.is_held_out(F.col("store_id")))
    assert len(held_out) == held.count() == held_out.store_id.nunique()
    assert 0.1 < len(held_out) / frame.count() < 0.3
    assert held_out.probability.between(0, 1).all()
    assert _auc(spark.createDataFrame(held_out), "probability", "is_operating") >= 0.60
    model, _ = site_models.site_model(spark, sf001)
    again = model.transform(site_models.typed_frame(held)).select(
        "store_id", site_models.positive_probability().alias("p")).toPandas()
    merged = again.merge(held_out, on="store_id")
    assert np.allclose(merged.p, merged.probability, atol=1e-12)


def test_svm_prediction_follows_its_margin(spark, sf001):
    svm = site_models.train_svm_site_job(spark, sf001).toPandas()
    assert ((svm.margin > 0).astype(int) == svm.predicted).all()
    assert _auc(spark.createDataFrame(svm), "margin", "is_operating") >= 0.55


def test_recommendations_follow_the_format_thresholds(spark, sf001, held_out):
    rec = site_models.recommend_sites_job(spark, sf001).toPandas()
    assert len(rec) == sites.candidate_sites_job(spark, sf001).count()
    assert np.allclose(rec.score, 100 * rec.probability)
    cut = rec.format.map(site_models.THRESHOLDS)
    expected = (rec.probability > cut).fillna(False) & cut.notna()
    assert (rec.recommended == expected).all()


def test_store_attributions_add_up_to_log_odds(spark, sf001, held_out):
    attributed = site_models.site_feature_attributions_job(spark, sf001)
    totals = attributed.groupBy("store_id").agg((F.sum("attribution") + F.first("bias")).alias("t")).toPandas()
    merged = totals.merge(held_out, on="store_id")
    p = merged.probability.clip(1e-12, 1 - 1e-12)
    assert len(merged) == len(held_out)
    assert np.allclose(merged.t, np.log(p / (1 - p)), atol=1e-6)


def test_ratings_and_briefs(spark, sf001, held_out):
    ratings = site_models.site_attribution_ratings_job(spark, sf001).toPandas()
    assert ratings.rating.between(1, 5).all()
    assert len(ratings) == sites.candidate_sites_job(spark, sf001).count() * len(site_models.FEATURES)
    brief = site_models.site_brief_job(spark, sf001).toPandas()
    rec = site_models.recommend_sites_job(spark, sf001).toPandas()
    assert len(brief) == int(rec.recommended.sum())
    gap = brief.score - 100 * brief.format.map(site_models.THRESHOLDS)
    assert (brief.tone[gap >= 15] == "assertive").all() and (brief.tone[(gap > 0) & (gap < 15)] == "positive").all()
    assert (brief.driver_1 != brief.driver_2).all()


def test_rating_bands_on_made_up_attributions(spark):
    # made up for the test: one varying feature and one constant feature
    rows = [("s1", "x", 0.0), ("s2", "x", 1.0), ("s3", "x", 0.5), ("s4", "x", 0.79),
            ("s1", "y", 2.0), ("s2", "y", 2.0)]
    frame = spark.createDataFrame(rows, "site string, feature string, attribution double")
    got = {(r.site, r.feature): r.rating for r in site_models.attribution_ratings(frame, ["site"]).collect()}
    assert got == {("s1", "x"): 1, ("s2", "x"): 5, ("s3", "x"): 3, ("s4", "x"): 4, ("s1", "y"): 3, ("s2", "y"): 3}


def test_support_vectors_are_fitted_on_few_full_partitions(spark, sf001, monkeypatch):
    rows = sites.site_model_frame(spark, sf001).repartition(8)
    searched = []

    class Search(site_models.CrossValidator):
        def fit(self, dataset):
            searched.append((dataset.rdd.getNumPartitions(), dataset.count()))
            return SimpleNamespace(avgMetrics=[0.5, 0.9], stdMetrics=[0.0, 0.0])

    monkeypatch.setattr(site_models, "CrossValidator", Search)
    svm = site_models.svm_margins(rows, strengths=(0.01, 1.0)).toPandas()
    held = rows.where(site_models.is_held_out(F.col("store_id"))).count()
    assert searched == [(1, rows.count() - held)]
    assert len(svm) == svm.store_id.nunique() == held


def test_a_site_brief_measures_its_candidates_once(spark, sf001, held_out, monkeypatch):
    made, job = [], site_models.candidate_site_features_job
    monkeypatch.setattr(site_models, "candidate_site_features_job", lambda *where: made.append(where) or job(*where))
    assert site_models.site_brief_job(spark, sf001).count() > 0
    assert len(made) == 1
