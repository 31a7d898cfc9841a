"""Quality of visitor scores: curves, cuts, confusion metrics, log loss, AUC, leaderboards.

Every function takes scored rows with ``score`` in [0, 1], ``label`` (0/1) and a
``split`` column. Curves and AUC reduce the rows to one row per distinct score
first (see ``tessera.operators.metrics``), so the work after the first
partial aggregation is bounded by the number of distinct scores, not by visitors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import round_half_up
from tessera.operators import metrics

SPLIT = "split"


def engagement_score(seconds: str = "total_engaged_time_seconds", half_life: float = 120.0) -> F.Column:
    """t / (t + half_life) rounded to two places: a monotone score in [0, 1) of engaged time."""
    t = F.col(seconds).cast("double")
    return round_half_up(t / (t + F.lit(half_life)), 2)


def focus_score(ratio: str = "item_focus_ratio") -> F.Column:
    """f / (1 + f) of the item focus ratio, NULL as 0, rounded to two places."""
    f = F.coalesce(F.col(ratio).cast("double"), F.lit(0.0))
    return round_half_up(f / (F.lit(1.0) + f), 2)


def scored_rows(table: DataFrame, score: F.Column, label: str = "cart_label",
                split: str = "data_split_label") -> DataFrame:
    """(user, score, label, split) rows of the feature-table visitors with an item view."""
    return (table.where(F.col("view_item_count") > 0)
            .select("user_pseudo_id", score.alias("score"), F.col(label).cast("int").alias("label"),
                    F.col(split).alias(SPLIT), "purchase_revenue"))


def threshold_curve(scored: DataFrame, split: str = "VALIDATION") -> DataFrame:
    return metrics.threshold_curve(scored.where(F.col(SPLIT) == split))


def best_f1_threshold(scored: DataFrame, split: str = "VALIDATION") -> DataFrame:
    return metrics.best_cut(threshold_curve(scored, split))


def best_cut_value(scored: DataFrame, split: str = "VALIDATION") -> float | None:
    row = best_f1_threshold(scored, split).first()
    return None if row is None else float(row["cut"])


def confusion_metrics(scored: DataFrame, cut: float = 0.5) -> DataFrame:
    return metrics.confusion_metrics(scored, cut, [SPLIT])


def log_loss(scored: DataFrame) -> DataFrame:
    return metrics.log_loss(scored, [SPLIT])


def roc_auc(scored: DataFrame) -> DataFrame:
    return metrics.roc_auc(scored, [SPLIT])


def model_leaderboard(scored: DataFrame, cut: float = 0.5, holdout: str = "TEST_HOLDOUT",
                      validation: str = "VALIDATION") -> DataFrame:
    """AUC, log loss and cut metrics per model and split; models ranked by holdout AUC.

    ``scored`` carries a ``model`` column. The per-(model, split) results are a
    few rows, so the ranking window over them is small.
    """
    by = ["model", SPLIT]
    auc = metrics.roc_auc(scored, by).select(*by, "auc")
    loss = metrics.log_loss(scored, by).select(*by, "log_loss")
    cm = metrics.confusion_metrics(scored, cut, by).select(*by, "accuracy", "precision", "recall", "f1")
    board = auc.join(loss, by, "inner").join(cm, by, "inner")
    per_model = Window.partitionBy("model")
    holdout_auc = F.max(F.when(F.col(SPLIT) == holdout, F.col("auc"))).over(per_model)
    valid_auc = F.max(F.when(F.col(SPLIT) == validation, F.col("auc"))).over(per_model)
    board = board.withColumn("_hauc", holdout_auc).withColumn("auc_drop", valid_auc - F.col("_hauc"))
    ranks = (board.select("model", "_hauc").distinct()
             .withColumn("holdout_rank", F.rank().over(Window.orderBy(F.desc_nulls_last("_hauc"))).cast("int"))
             .drop("_hauc"))
    return (board.join(ranks, "model", "inner")
            .select("model", F.col(SPLIT).alias("split"), "auc", "log_loss", "accuracy", "precision", "recall",
                    "f1", "holdout_rank", "auc_drop"))


def with_model(scored: DataFrame, name: str) -> DataFrame:
    return scored.withColumn("model", F.lit(name))


def union_models(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
