"""Feature diagnostics and preprocessing for the cart model.

Each diagnostic is one aggregation pass over the cart feature table (every
statistic combines map-side) followed by an ``inline`` of the single result row
into one row per feature. Fitted statistics (means, deviations, medians,
percentiles) are a handful of numbers per feature; they come back to the driver
and are applied as literal column expressions, so scaling, imputing and clipping
run as narrow projections without a join or shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.quantiles import clip, exact_percentiles
from tessera.plans import funnel

USER = funnel.USER

LIFT_FEATURES = ["unique_categories_viewed", "view_items_per_session", "total_engaged_time_seconds",
                 "is_returning_user", "item_focus_ratio", "session_frequency_per_day", "days_in_dataset",
                 "avg_price_viewed"]
# the eight numeric inputs of the cart model, in priority order (most important first)
MODEL_INPUTS = ["log_total_engaged_time_seconds", "log_unique_categories_viewed", "log_avg_price_viewed",
                "log_max_item_rep_views", "item_focus_ratio", "days_in_dataset", "session_frequency_per_day",
                "view_items_per_session"]
SKEW_FEATURES = ["historical_session_count", "total_engaged_time_seconds", "avg_session_engaged_time_seconds",
                 "unique_categories_viewed", "avg_price_viewed", "max_item_rep_sessions", "max_item_rep_views",
                 "item_focus_ratio", "session_frequency_per_day", "view_items_per_session", "purchase_revenue"]
IMPUTE_COLUMNS = ["item_focus_ratio", "session_frequency_per_day", "view_items_per_session",
                  "avg_session_engaged_time_seconds"]
CLIP_COLUMNS = ["total_engaged_time_seconds", "avg_price_viewed", "purchase_revenue"]


def _x(name: str) -> Column:
    return F.col(name).cast("double")


def _rows_per_feature(agg_row: DataFrame, fields: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Turn a one-row aggregate into one row per feature.

    ``fields`` maps each feature to (output name, aggregate column) pairs, in the
    same output order for every feature.
    """
    structs = [F.struct(F.lit(feature).alias("feature"), *[F.col(src).alias(out) for out, src in pairs])
               for feature, pairs in fields.items()]
    return agg_row.select(F.inline(F.array(*structs)))


def feature_lift(table: DataFrame, features: Sequence[str] = LIFT_FEATURES, label: str = "cart_label") -> DataFrame:
    """Mean of each feature among converters and the rest, and their ratio."""
    yes, no = F.col(label) == 1, F.col(label) == 0
    aggs, fields = [], {}
    for i, f in enumerate(features):
        aggs += [F.count(F.when(yes, _x(f))).alias(f"nc{i}"), F.count(F.when(no, _x(f))).alias(f"no{i}"),
                 F.avg(F.when(yes, _x(f))).alias(f"mc{i}"), F.avg(F.when(no, _x(f))).alias(f"mo{i}")]
        fields[f] = [("n_converted", f"nc{i}"), ("n_other", f"no{i}"), ("mean_converted", f"mc{i}"),
                     ("mean_other", f"mo{i}")]
    long = _rows_per_feature(table.agg(*aggs), fields)
    return long.withColumn("lift", F.try_divide(F.col("mean_converted"), F.col("mean_other")))


def feature_coverage(table: DataFrame, features: Sequence[str] = MODEL_INPUTS, floor: float = 0.0) -> DataFrame:
    """Share of rows whose value lies strictly above ``floor`` (NULL never does)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    fields = {}
    for i, f in enumerate(features):
        aggs.append(F.count_if(F.coalesce(_x(f) > F.lit(floor), F.lit(False))).alias(f"a{i}"))
        fields[f] = [("rows", "rows"), ("rows_above", f"a{i}")]
    long = _rows_per_feature(table.agg(*aggs), fields)
    return long.withColumn("coverage", F.try_divide(F.col("rows_above").cast("double"), F.col("rows")))


def skew_profile(rows: DataFrame, features: Sequence[str] = SKEW_FEATURES) -> DataFrame:
    """n, range, exact median and population skewness m3 / m2^1.5 of each feature."""
    aggs, fields = [], {}
    for i, f in enumerate(features):
        aggs += [F.count(_x(f)).alias(f"n{i}"), F.min(_x(f)).alias(f"lo{i}"), F.max(_x(f)).alias(f"hi{i}"),
                 F.when(F.var_pop(_x(f)) > 0, F.skewness(_x(f))).alias(f"s{i}")]
    medians = {f: exact_percentiles(rows, f, [0.5])[0] for f in features}
    for i, f in enumerate(features):
        aggs.append(F.lit(medians[f]).cast("double").alias(f"m{i}"))
        fields[f] = [("n", f"n{i}"), ("min", f"lo{i}"), ("max", f"hi{i}"), ("median", f"m{i}"),
                     ("skewness", f"s{i}")]
    return _rows_per_feature(rows.agg(*aggs), fields)


def standard_scale(rows: DataFrame, features: Sequence[str] = MODEL_INPUTS, split: str = "hpo_split_col",
                   fit_on: str = "TRAIN") -> DataFrame:
    """Z-scores with mean and sample deviation fitted on ``fit_on`` rows only.

    0 where the deviation is 0 or undefined; NULL stays NULL.
    """
    fit = rows.where(F.col(split) == fit_on)
    stats = fit.agg(*[F.avg(_x(f)).alias(f"m{i}") for i, f in enumerate(features)],
                    *[F.stddev_samp(_x(f)).alias(f"s{i}") for i, f in enumerate(features)]).first()
    scaled = {}
    for i, f in enumerate(features):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if sd is None or sd == 0 or mean is None:
            scaled[f] = F.when(F.col(f).isNotNull(), F.lit(0.0))
        else:
            scaled[f] = (_x(f) - F.lit(mean)) / F.lit(sd)
    return rows.withColumns(scaled)


def impute_missing(table: DataFrame, columns: Sequence[str] = IMPUTE_COLUMNS,
                   split: str = "data_split_label", fit_on: str = "TRAIN") -> DataFrame:
    """Replace NULLs with the exact ``fit_on`` median of the column (0 if it has none)."""
    fit = table.where(F.col(split) == fit_on)
    fills = {}
    for c in columns:
        median = exact_percentiles(fit, c, [0.5])[0]
        fills[c] = F.coalesce(_x(c), F.lit(0.0 if median is None else median))
    return table.withColumns(fills)


def clip_outliers(table: DataFrame, columns: Sequence[str] = CLIP_COLUMNS, low: float = 0.01,
                  high: float = 0.99, split: str = "data_split_label", fit_on: str = "TRAIN") -> DataFrame:
    """Limit each column to its ``fit_on`` percentiles (linear interpolation)."""
    fit = table.where(F.col(split) == fit_on)
    bounds = {c: exact_percentiles(fit, c, [low, high]) for c in columns}
    return table.withColumns({c: clip(F.col(c), *bounds[c]) for c in columns})


def oversample_minority(rows: DataFrame, copies: int = 3, label: str = "cart_label",
                        split: str = "hpo_split_col", fit_on: str = "TRAIN") -> DataFrame:
    """Repeat each ``fit_on`` row of the smaller class ``copies`` times (label 1 on a tie).

    The repetition is a narrow ``explode``; rows never move between partitions.
    """
    counts = {r[label]: r["count"] for r in rows.where(F.col(split) == fit_on).groupBy(label).count().collect()}
    ones, zeros = counts.get(1, 0), counts.get(0, 0)
    minority = 1 if ones <= zeros else 0
    repeat = (F.col(split) == fit_on) & (F.col(label) == minority)
    many = F.array(*[F.lit(i) for i in range(1, copies + 1)])
    return rows.withColumn("copy", F.explode(F.when(repeat, many).otherwise(F.array(F.lit(1)))))


def class_weights(rows: DataFrame, label: str = "cart_label", split: str = "hpo_split_col",
                  fit_on: str = "TRAIN") -> DataFrame:
    """weight = total rows / (classes x class rows), so weighted class totals are equal."""
    per_class = rows.where(F.col(split) == fit_on).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # the grouped result holds one row per class, so an unpartitioned window over it is tiny
    everything = Window.partitionBy()
    return per_class.select(
        F.col(label), F.col("rows"),
        (F.sum("rows").over(everything).cast("double")
         / (F.count(F.lit(1)).over(everything) * F.col("rows"))).alias("weight"))


def correlation_matrix(rows: DataFrame, features: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Pearson r of each unordered pair over rows where both are non-null.

    NULL when fewer than two such rows or when either column is constant on them.
    """
    aggs, structs = [], []
    k = 0
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            both = _x(a).isNotNull() & _x(b).isNotNull()
            xa, xb = F.when(both, _x(a)), F.when(both, _x(b))
            r = F.try_divide(F.covar_pop(xa, xb), F.stddev_pop(xa) * F.stddev_pop(xb))  # null if either is constant
            aggs += [F.count_if(both).alias(f"n{k}"), F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias(f"r{k}")]
            structs.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                                    F.col(f"n{k}").alias("n"), F.col(f"r{k}").alias("r")))
            k += 1
    return rows.agg(*aggs).select(F.inline(F.array(*structs)))


PRUNE_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("priority", T.IntegerType()),
    T.StructField("kept", T.BooleanType()), T.StructField("dropped_for", T.StringType())])


def prune_collinear(corr: DataFrame, priority: Sequence[str] = MODEL_INPUTS, limit: float = 0.85) -> DataFrame:
    """Greedy walk in priority order: drop a feature when |r| > ``limit`` with a kept one.

    The matrix has one row per feature pair, so it is bounded by the (fixed)
    feature count and is read on the driver for the sequential walk.
    """
    r = {}
    for row in corr.select("feature_a", "feature_b", "r").collect():
        r[(row["feature_a"], row["feature_b"])] = row["r"]
        r[(row["feature_b"], row["feature_a"])] = row["r"]
    kept: list[str] = []
    out = []
    for rank, f in enumerate(priority, start=1):
        cause = next((k for k in kept if r.get((f, k)) is not None and abs(r[(f, k)]) > limit), None)
        if cause is None:
            kept.append(f)
        out.append((f, rank, cause is None, cause))
    return corr.sparkSession.createDataFrame(out, PRUNE_SCHEMA)


# ----------------------------------------------------------------------------- jobs

def feature_lift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_lift(funnel.cart_feature_table(spark, data_dir))


def feature_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_coverage(funnel.cart_feature_table(spark, data_dir))


def skew_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = funnel.cart_feature_table(spark, data_dir)
    return skew_profile(table.where(F.col("data_split_label") == "TRAIN"))


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = standard_scale(funnel.cart_training_set_job(spark, data_dir))
    return scaled.select(USER, *[F.col(f).cast("double") for f in MODEL_INPUTS], "hpo_split_col")


def impute_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = impute_missing(funnel.cart_feature_table(spark, data_dir))
    return filled.select(USER, *IMPUTE_COLUMNS, "data_split_label")


def clip_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    clipped = clip_outliers(funnel.cart_feature_table(spark, data_dir))
    return clipped.select(USER, *CLIP_COLUMNS, "data_split_label")


def oversample_minority_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = oversample_minority(funnel.cart_training_set_job(spark, data_dir))
    return rows.select(USER, F.col("copy").cast("int"), F.col("cart_label").cast("int"), "hpo_split_col")


def class_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    weights = class_weights(funnel.cart_training_set_job(spark, data_dir))
    return weights.select(F.col("cart_label").cast("int"), F.col("rows").cast("long"), "weight")


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = funnel.cart_feature_table(spark, data_dir)
    return correlation_matrix(table.where(F.col("data_split_label").isin("TRAIN", "VALIDATION")))


def prune_collinear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return prune_collinear(correlation_matrix_job(spark, data_dir))
