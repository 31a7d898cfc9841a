"""Kinds of model side by side, judged on rows that none of them was trained on.

Each job saves the models it fits with their preprocessing, writes every row's score per
model as a table and measures all models from that table alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import metrics
from tessera.plans import models, site_models, sites
from tessera.plans.evaluation import SPLIT, union_models, with_model
from tessera.sources.tables import write_table

SVM = "linear_svm"


def compare_stages(scored: DataFrame, validation: str = "VALIDATION", holdout: str = "TEST_HOLDOUT") -> DataFrame:
    """Quality per stage, model and split; models ranked within a stage by AUC on ``holdout``.

    ``scored``: stage, model, split, score and label.
    """
    by = ["stage", "model", SPLIT]
    board = (metrics.roc_auc(scored, by).join(metrics.log_loss(scored, by).drop("rows"), by)
             .join(metrics.confusion_metrics(scored, 0.5, by), by))
    # a few rows: one per stage, model and split
    place = F.rank().over(Window.partitionBy("stage", SPLIT).orderBy(F.desc_nulls_last("auc")))
    same_model = Window.partitionBy("stage", "model")
    on_holdout = F.col(SPLIT) == holdout
    return (board.withColumn("_place", F.when(on_holdout & F.col("auc").isNotNull(), place))
            .select(*by, F.col("rows").alias("visitors"), "positives", "auc", "log_loss", "accuracy", "precision",
                    "recall", "f1", F.max("_place").over(same_model).alias("holdout_rank"),
                    (F.max(F.when(F.col(SPLIT) == validation, F.col("auc"))).over(same_model)
                     - F.max(F.when(on_holdout, F.col("auc"))).over(same_model)).alias("auc_drop")))


def funnel_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, logistic regression and random forest for the cart and purchase stages."""
    stages = models.stage_models(spark, data_dir)
    cart, cart_label, cart_boosted = stages["cart"]
    purchase, purchase_label, purchase_forest = stages["purchase"]
    train = purchase.where(F.col("data_split_label") == "TRAIN")
    boosted = GBTClassifier(featuresCol="features", labelCol=purchase_label, maxDepth=3, maxIter=40, stepSize=0.1,
                            subsamplingRate=0.8, minInstancesPerNode=5, seed=models.SEED)
    prepared = models.feature_pipeline(train, models.PURCHASE_SCALED, models.CATEGORIES, models.FLAGS)
    fitted = {
        ("cart", "logistic"): models.fit_logistic_cart(cart),
        ("cart", "random_forest"): models.fit_forest_cart(cart),
        ("purchase", "boosted_trees"): Pipeline(stages=[*prepared, boosted]).fit(train),
        ("purchase", "logistic"): models.fit_ridge(train, purchase.where(F.col("data_split_label") == "VALIDATION"),
                                                   models.PURCHASE_SCALED, purchase_label),
    }
    names = {"cart": models.model_name(models.CART_MODEL, data_dir), "purchase": models.model_name(models.PURCHASE_MODEL, data_dir)}
    for (stage, kind), model in fitted.items():
        models.save_registered(spark, model, names[stage], kind)
    fitted |= {("cart", "boosted_trees"): cart_boosted, ("purchase", "random_forest"): purchase_forest}
    scored = union_models([
        with_model(models.scored_split_rows(model, stages[stage][0], stages[stage][1]), kind).withColumn("stage", F.lit(stage))
        for (stage, kind), model in fitted.items()])
    return compare_stages(write_table(scored.drop("purchase_revenue"), "funnel_model_scores"))


def compare_site_models(scored: DataFrame) -> DataFrame:
    """Quality per model over the same stores. ``scored``: model, score and label.

    A probability is positive above 0.5, a support-vector margin above 0; margins have no log loss.
    """
    by = ["model"]
    centred = scored.withColumn("score", F.col("score") - F.when(F.col("model") == SVM, 0.0).otherwise(0.5))
    board = (metrics.roc_auc(scored, by).join(metrics.confusion_metrics(centred, 0.0, by), by)
             .join(metrics.log_loss(scored.where(F.col("model") != SVM), by).drop("rows"), by, "left"))
    # one row per model
    place = F.rank().over(Window.orderBy(F.desc_nulls_last("auc")))
    return board.select("model", F.col("rows").alias("stores"), F.col("positives").alias("operating"), "auc", "log_loss",
                        "accuracy", "precision", "recall", "f1", F.when(F.col("auc").isNotNull(), place).alias("auc_rank"))


def site_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees, random forest and linear support vectors for store survival on the held-out stores."""
    frame = sites.site_model_frame(spark, data_dir)
    boosted, _ = site_models.site_model(spark, data_dir, frame)
    forest = site_models.fit_site_forest(frame)
    models.save_registered(spark, forest, models.model_name(site_models.SITE_MODEL, data_dir), "random_forest")
    held = site_models.typed_frame(frame).where(site_models.is_held_out(F.col("store_id")))
    label = F.col("is_operating").alias("label")
    scored = [with_model(model.transform(held).select("store_id", models.positive_probability().alias("score"), label), kind)
              for kind, model in (("boosted_trees", boosted), ("random_forest", forest))]
    margins = site_models.svm_margins(frame).select("store_id", F.col("margin").alias("score"), label)
    return compare_site_models(write_table(union_models([*scored, with_model(margins, SVM)]), "site_model_scores"))
