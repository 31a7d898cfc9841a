"""Cheap summaries of the whole raw event table: distinct visitors, item-view leaders,
engagement quantiles.

All three are single-pass aggregations that combine map-side: a HyperLogLog++
sketch per group, partial counts per item key with a per-partition top-k, and a
quantile sketch per split. None of them sorts or collects raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import row_hashes
from tessera.plans import funnel
from tessera.sources.tables import read_table

USER = funnel.USER
SKETCH_RSD = 0.008  # HyperLogLog++ target error; Spark picks 2^15 registers per group (about 0.6%)
EXACT_BELOW = 200  # groups whose estimate is under this many visitors are counted exactly
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10_000  # sketch rank error about 1 / accuracy


def approx_daily_visitors(events: DataFrame, rsd: float = SKETCH_RSD, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct visitors per stored shard date and country.

    One sketch pass estimates every group. Groups estimated below ``exact_below``
    (a bounded set: at most one row per date and country) are then counted exactly
    over their own rows only, through a broadcast semi-join, so small groups are
    exact and large groups keep the sketch's error.
    """
    rows = events.where(F.col(USER).isNotNull()).select("event_date", F.col("geo.country").alias("country"), USER)
    estimated = rows.groupBy("event_date", "country").agg(F.approx_count_distinct(USER, rsd).alias("estimate"))
    small = estimated.where(F.col("estimate") < exact_below).select("event_date", "country")
    keys = ["event_date", "country"]
    exact = (rows.join(F.broadcast(small), [rows[k].eqNullSafe(small[k]) for k in keys], "left_semi")
             .groupBy(*keys).agg(F.count_distinct(USER).alias("exact")))
    joined = estimated.join(exact, [estimated[k].eqNullSafe(exact[k]) for k in keys], "left")
    return joined.select(estimated["event_date"], estimated["country"],
                         F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("visitors_approx"))


def item_view_leaders(events: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` item keys by views over distinct view_item rows.

    Rows are de-duplicated on the visitor, time, shard, name and a fingerprint of
    the whole row, carrying only the item keys; counts per key then combine
    map-side and the ordered limit keeps a per-partition top-k, so no stage sorts
    all keys. The counts are exact, well inside a heavy-hitter error budget.
    """
    views = events.where(F.col("event_name") == "view_item")
    keys = F.transform(F.col("items"), lambda x: F.coalesce(x["item_id"], x["item_name"]))
    distinct_rows = (views.select(USER, "event_timestamp", "event_date", "event_name",
                                  *row_hashes(views.columns), keys.alias("keys"))
                     .dropDuplicates(funnel.DEDUP_KEYS))
    counts = (distinct_rows.select(F.explode("keys").alias("item_key")).where(F.col("item_key").isNotNull())
              .groupBy("item_key").agg(F.count(F.lit(1)).alias("views_approx")))
    leaders = counts.orderBy(F.desc("views_approx"), F.asc("item_key")).limit(top)
    # the window runs over the ``top`` rows left after the limit
    rank = F.row_number().over(Window.orderBy(F.desc("views_approx"), F.asc("item_key")))
    return leaders.select(rank.cast("int").alias("rank"), "item_key", "views_approx")


def engagement_quantiles(table: DataFrame, probs=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of engaged time per data split (values taken from the column)."""
    sketch = table.groupBy("data_split_label").agg(
        F.percentile_approx(F.col("total_engaged_time_seconds").cast("double"), list(probs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("quantile"), F.col("v").alias("value"))
    return sketch.select("data_split_label", F.inline(pairs))


def approx_daily_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_daily_visitors(read_table(spark, data_dir, "web_events"))


def approx_item_view_leaders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_view_leaders(read_table(spark, data_dir, "web_events"))


def approx_engagement_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement_quantiles(funnel.cart_feature_table(spark, data_dir))
