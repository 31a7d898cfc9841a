"""Classifier quality from (score, label) rows: confusion counts, curves, AUC, log loss.

Rows are first reduced to one row per distinct score (positives and negatives), and
cumulative counts run per score band: band totals (a few thousand rows at most) get
their offsets in one small window, and each band's scores are summed in their own
partition. No window ever runs over raw rows or over all distinct scores at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS = 1024


def score_counts(scored: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per group and distinct score."""
    return scored.groupBy(*by, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def with_counts_above(counts: DataFrame, by: Sequence[str] = (), bands: int = BANDS) -> DataFrame:
    """Adds pos_above and neg_above: rows of the group with a strictly higher score.

    Scores are assumed to lie in [0, 1]; values outside fall into the end bands.
    """
    by = list(by)
    band = F.least(F.greatest(F.floor(F.col("score") * bands), F.lit(0)), F.lit(bands - 1)).cast("int")
    banded = counts.withColumn("_band", band)
    totals = banded.groupBy(*by, "_band").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    higher_bands = Window.partitionBy(*by).orderBy(F.desc("_band")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_band", F.coalesce(F.sum("_bp").over(higher_bands), F.lit(0)).alias("_op"),
                            F.coalesce(F.sum("_bn").over(higher_bands), F.lit(0)).alias("_on"))
    within = Window.partitionBy(*by, "_band").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    inner = banded.select("*", F.coalesce(F.sum("pos").over(within), F.lit(0)).alias("_ip"),
                          F.coalesce(F.sum("neg").over(within), F.lit(0)).alias("_in"))
    return (inner.join(offsets, by + ["_band"], "inner")
            .withColumn("pos_above", (F.col("_ip") + F.col("_op")).cast("long"))
            .withColumn("neg_above", (F.col("_in") + F.col("_on")).cast("long"))
            .drop("_band", "_ip", "_in", "_op", "_on"))


def _ratio(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), F.when(b != 0, b).cast("double"))


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Confusion counts, precision, recall and F1 at each distinct score as the cut
    (positive means a score strictly above the cut)."""
    counts = score_counts(scored, score, label)
    totals = counts.select(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    curve = with_counts_above(counts)
    p_total = totals.select("P").scalar()
    n_total = totals.select("N").scalar()
    tp, fp = F.col("pos_above"), F.col("neg_above")
    fn, tn = p_total - tp, n_total - fp
    return curve.select(
        F.col("score").alias("cut"), tp.alias("tp"), fp.alias("fp"), tn.cast("long").alias("tn"),
        fn.cast("long").alias("fn"), _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def best_cut(curve: DataFrame) -> DataFrame:
    """The cut with the highest F1 (ties to the higher cut); no row if every F1 is null."""
    return (curve.where(F.col("f1").isNotNull()).orderBy(F.desc("f1"), F.desc("cut")).limit(1)
            .select("cut", "f1", "precision", "recall"))


def confusion_metrics(scored: DataFrame, cut: float, by: Sequence[str], score: str = "score",
                      label: str = "label") -> DataFrame:
    pos = F.col(score) > F.lit(cut)
    y = F.col(label) == 1
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(pos & y).alias("tp"), F.count_if(pos & ~y).alias("fp"),
        F.count_if(~pos & ~y).alias("tn"), F.count_if(~pos & y).alias("fn"))
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return agg.select(*by, "rows", "tp", "fp", "tn", "fn", _ratio(tp + tn, F.col("rows")).alias("accuracy"),
                      _ratio(tp, tp + fp).alias("precision"), _ratio(tp, tp + fn).alias("recall"),
                      _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def log_loss(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label",
             eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(label).cast("double")
    nll = -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(nll).alias("log_loss"))


def roc_auc(scored: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Share of (positive, negative) pairs ranked correctly, ties counting half."""
    counts = with_counts_above(score_counts(scored, score, label, by), by)
    # a positive beats the negatives below its score: neg_total - neg_above - neg at the same score
    per_group = counts.groupBy(*by).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * F.col("neg_above").cast("double")).alias("_pos_below_neg"),
        F.sum(F.col("pos").cast("double") * F.col("neg").cast("double")).alias("_ties"))
    wrong = F.col("_pos_below_neg") + F.lit(0.5) * F.col("_ties")
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    auc = F.when(pairs > 0, F.lit(1.0) - wrong / pairs)
    return per_group.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))
