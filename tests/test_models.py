"""Laws of the learned funnel models on the sf0.01 tables (scores are learned, so
the checks are the properties every run must have, not fixed values)."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.plans import funnel, models
from tessera.sources.tables import read_latest


def _auc(scored, label):
    frame = scored.select("score", F.col(label).alias("label"), F.lit("all").alias("split"))
    return metrics.roc_auc(frame, ["split"]).first()["auc"]


@pytest.fixture(scope="module")
def cart_holdout(spark, sf001):
    return models.cart_model_training_job(spark, sf001).toPandas()


def test_cart_model_scores_every_holdout_visitor_once(spark, sf001, cart_holdout):
    table = funnel.cart_feature_table_job(spark, sf001)
    expected = models.holdout_rows(table).count()
    assert len(cart_holdout) == expected == cart_holdout.user_pseudo_id.nunique()
    assert cart_holdout.score.between(0, 1).all()
    assert list(cart_holdout.columns) == ["user_pseudo_id", "score", "cart_label"]


def test_cart_model_separates_holdout_visitors(spark, cart_holdout):
    frame = spark.createDataFrame(cart_holdout)
    assert _auc(frame, "cart_label") >= 0.60


def test_tuning_records_twenty_trials_and_one_choice(spark, sf001, cart_holdout):
    trials = read_latest(spark, f"{models.model_name(models.CART_MODEL, sf001)}_trials").toPandas()
    assert len(trials) == 20 and trials.chosen.sum() == 1
    assert trials.loc[trials.chosen, "eval_auc"].iloc[0] == trials.eval_auc.max()
    assert trials.learning_rate.between(0.01, 0.3).all() and set(trials.max_depth) <= {4, 6, 8, 10}


def test_batch_scoring_reloads_the_registered_model(spark, sf001, cart_holdout):
    batch = models.batch_scoring_job(spark, sf001)
    table = funnel.cart_feature_table_job(spark, sf001)
    assert batch.count() == table.count()
    joined = batch.toPandas().merge(cart_holdout, on="user_pseudo_id")
    assert len(joined) == len(cart_holdout)
    assert (abs(joined.score_x - joined.score_y) < 1e-12).all()
    assert joined.model_version.str.contains("@xgb").all()


def test_logistic_and_forest_comparison_models(spark, sf001):
    logistic = models.train_logistic_cart_job(spark, sf001)
    assert logistic.where((F.col("score") <= 0) | (F.col("score") >= 1)).count() == 0
    assert _auc(logistic, "cart_label") >= 0.60
    forest = models.train_forest_cart_job(spark, sf001).toPandas()
    again = models.train_forest_cart_job(spark, sf001).toPandas()
    merged = forest.merge(again, on="user_pseudo_id")
    assert len(merged) == len(forest) and (merged.score_x == merged.score_y).all()
    assert _auc(spark.createDataFrame(forest), "cart_label") >= 0.60


def test_purchase_model_and_tier_reports(spark, sf001):
    scored = models.purchase_model_training_job(spark, sf001)
    table = funnel.purchase_feature_table_job(spark, sf001)
    assert scored.count() == table.where(F.col("data_split_label") == "TEST_HOLDOUT").count()
    assert scored.where(~F.col("score").between(0, 1)).count() == 0
    assert _auc(scored, "purchase_label") >= 0.55
    report = models.funnel_tier_reports_job(spark, sf001).toPandas()
    assert set(report.stage) == {"cart", "purchase"}
    for stage, rows in report.groupby("stage"):
        assert abs(rows.lost_share.sum() - 1) < 1e-9
        assert rows.cut.nunique() == 1
    cart_holdout = models.holdout_rows(funnel.cart_feature_table_job(spark, sf001)).count()
    assert report[report.stage == "cart"].visitors.sum() == cart_holdout


def test_cart_attributions_rank_every_input(spark, sf001, cart_holdout):
    ranked = models.cart_feature_attributions_job(spark, sf001).toPandas()
    assert set(ranked.feature) == set(models.SCALED + models.CATEGORIES + models.FLAGS)
    assert sorted(ranked["rank"]) == list(range(1, len(ranked) + 1))


def test_trials_run_on_few_full_partitions(spark):
    rows = spark.range(0, 1000, 1, 8)
    assert models.in_few_partitions(rows).rdd.getNumPartitions() == 1
    split = models.in_few_partitions(rows, 400)
    assert split.rdd.getNumPartitions() == 3 and split.count() == 1000
    assert models.in_few_partitions(rows, 10).rdd.getNumPartitions() == 8


def test_tuning_rows_take_no_more_partitions_than_cores(spark):
    rows = spark.range(0, 1000, numPartitions=40)
    cores = spark.sparkContext.defaultParallelism
    assert models.in_few_partitions(rows, 10).rdd.getNumPartitions() == cores
    assert models.in_few_partitions(rows, 10, most_rows=50).rdd.getNumPartitions() == max(cores, 20)
