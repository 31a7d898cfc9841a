from pyspark.sql import functions as F

from tessera.plans import funnel, monitoring


def test_daily_visitors_within_error(spark, sf001):
    events = spark.read.parquet(f"{sf001}/web_events.parquet")
    exact = (events.where(F.col("user_pseudo_id").isNotNull())
             .groupBy("event_date", F.col("geo.country").alias("country"))
             .agg(F.count_distinct("user_pseudo_id").alias("exact")).toPandas())
    got = monitoring.approx_daily_visitors_job(spark, sf001).toPandas()
    key = lambda df: df.fillna({"country": "\x00"}).set_index(["event_date", "country"])
    merged = key(got).join(key(exact), how="outer")
    assert merged.notna().all().all()
    rel = (merged["visitors_approx"] - merged["exact"]).abs() / merged["exact"]
    assert (rel <= 0.05).all()
    assert (merged.loc[merged["exact"] < 100, "visitors_approx"] == merged.loc[merged["exact"] < 100, "exact"]).all()


def test_daily_visitors_on_odd_rows(spark, odd):
    events = spark.read.parquet(f"{odd}/web_events.parquet")
    exact = (events.where(F.col("user_pseudo_id").isNotNull())
             .groupBy("event_date", F.col("geo.country").alias("country"))
             .agg(F.count_distinct("user_pseudo_id").alias("visitors_approx")))
    got = monitoring.approx_daily_visitors_job(spark, odd)
    as_set = lambda df: {tuple(r) for r in df.select("event_date", "country", "visitors_approx").collect()}
    assert as_set(got) == as_set(exact)


def test_item_view_leaders_match_brute_force(spark, sf001):
    events = spark.read.parquet(f"{sf001}/web_events.parquet").where(F.col("event_name") == "view_item")
    distinct = events.dropDuplicates()
    counts = (distinct.select(F.explode("items").alias("i"))
              .select(F.coalesce("i.item_id", "i.item_name").alias("item_key"))
              .where(F.col("item_key").isNotNull()).groupBy("item_key").count().toPandas())
    total = int(counts["count"].sum())
    exact = dict(zip(counts["item_key"], counts["count"]))
    twentieth = sorted(exact.values(), reverse=True)[:20][-1]
    got = monitoring.approx_item_view_leaders_job(spark, sf001).orderBy("rank").toPandas()
    assert list(got["rank"]) == list(range(1, len(got) + 1)) and len(got) == min(20, len(exact))
    assert list(got["views_approx"]) == sorted(got["views_approx"], reverse=True)
    for key, approx in zip(got["item_key"], got["views_approx"]):
        assert abs(approx - exact[key]) <= 0.001 * total
        assert exact[key] >= twentieth - 0.002 * total


def test_engagement_quantiles_within_rank_error(spark, sf001):
    table = funnel.cart_feature_table_job(spark, sf001).select("data_split_label", "total_engaged_time_seconds")
    values = table.toPandas()
    got = monitoring.engagement_quantiles(table).toPandas()
    assert len(got) == 5 * values["data_split_label"].nunique()
    for split, q, v in zip(got["data_split_label"], got["quantile"], got["value"]):
        col = values.loc[values["data_split_label"] == split, "total_engaged_time_seconds"]
        assert (col == v).any()
        assert (col < v).mean() <= q + 0.01
        assert (col <= v).mean() >= q - 0.01
