"""How far the cart model's inputs have moved since training.

Numbers are compared by the largest gap between two splits' cumulative shares, categories by
half the summed difference of their shares; both are 0 for equal and 1 for disjoint
distributions. Rows are reduced to one per distinct value first. Cumulative counts run within
bands of values, shifted by the totals of the bands below, so no task orders a whole column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans import funnel, models

SPLIT = "data_split_label"
BANDS = 256


def _value_counts(rows: DataFrame, values: dict[str, Column], splits: Sequence[str]) -> DataFrame:
    """Rows of each split (n0, n1, ...) per input and non-null value."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in values.items()])
    return (rows.select(SPLIT, F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("feature", "value")
            .agg(*[F.count_if(F.col(SPLIT) == s).alias(f"n{i}") for i, s in enumerate(splits)]))


def _cumulated(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``counts`` with each column replaced by its sum over the input's values up to this one."""
    cuts = [k / BANDS for k in range(1, BANDS)]
    bounds = counts.groupBy("feature").agg(F.percentile_approx("value", cuts).alias("bounds"))
    # one row per model input
    banded = counts.join(F.broadcast(bounds), "feature").withColumn(
        "band", F.size(F.filter("bounds", lambda b: b < F.col("value")))).drop("bounds")
    below = Window.partitionBy("feature").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = banded.groupBy("feature", "band").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        "feature", "band", *[F.coalesce(F.sum(f"_{c}").over(below), F.lit(0)).alias(f"_{c}") for c in columns])
    within = Window.partitionBy("feature", "band").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    inner = banded.select("feature", "band", *[F.sum(c).over(within).alias(c) for c in columns])
    return inner.join(offsets, ["feature", "band"]).select("feature", *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in columns])


def feature_drift(rows: DataFrame, numbers: Sequence[str], categories: Sequence[str], base: str = "TRAIN",
                  others: Sequence[str] = ("VALIDATION", "TEST_HOLDOUT")) -> DataFrame:
    """Null shares and distance to ``base`` of every input, per split of ``others`` that has rows.

    The distance is null if either split has no value. Numbers are rounded to 9 decimals.
    """
    splits = [base, *others]
    counted = [f"n{i}" for i in range(len(splits))]
    known = [F.count(F.when(F.col(SPLIT) == s, F.col(c))).alias(f"{c}__{i}") for c in [*numbers, *categories] for i, s in enumerate(splits)]
    sizes = rows.agg(*[F.count_if(F.col(SPLIT) == s).alias(f"rows{i}") for i, s in enumerate(splits)], *known)
    shares = sizes.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(s).alias("split"), F.col("rows0"), F.col(f"{c}__0").alias("known0"),
                 F.col(f"rows{i}").alias("rows"), F.col(f"{c}__{i}").alias("known"))
        for c in [*numbers, *categories] for i, s in enumerate(splits) if i]))).where(F.col("rows") > 0)

    def distances(counts: DataFrame, at: DataFrame, combine) -> DataFrame:
        totals = counts.groupBy("feature").agg(*[F.sum(c).alias(f"all_{c}") for c in counted])
        share = {c: F.try_divide(F.col(c).cast("double"), F.col(f"all_{c}")) for c in counted}
        # one row per model input
        gaps = at.join(F.broadcast(totals), "feature").groupBy("feature").agg(
            *[combine(F.abs(share[c] - share["n0"])).alias(c) for c in counted[1:]])
        return gaps.select("feature", F.inline(F.array(*[
            F.struct(F.lit(s).alias("split"), F.least(F.col(c), F.lit(1.0)).alias("distance")) for s, c in zip(others, counted[1:])])))

    values = _value_counts(rows, {c: F.round(F.col(c).cast("double"), 9) for c in numbers}, splits)
    levels = _value_counts(rows, {c: F.col(c) for c in categories}, splits)
    moved = distances(values, _cumulated(values, counted), F.max).unionByName(
        distances(levels, levels, lambda gap: F.sum(gap) / 2))
    # least skips nulls, so a missing side is told by its count
    distance = F.when((F.col("known0") > 0) & (F.col("known") > 0), F.col("distance"))
    return shares.join(moved, ["feature", "split"], "left").select(
        "feature", "split", (F.lit(1.0) - F.try_divide(F.col("known0").cast("double"), F.col("rows0"))).alias("train_null_share"),
        (F.lit(1.0) - F.col("known") / F.col("rows")).alias("split_null_share"), distance.alias("distance"))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the cart model's eleven inputs over visitors with an item view."""
    table = funnel.cart_feature_table(spark, data_dir).where(F.col("view_item_count") > 0)
    return feature_drift(table, models.SCALED + models.FLAGS, models.CATEGORIES)
