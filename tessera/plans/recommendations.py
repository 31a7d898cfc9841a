"""Items of other categories to show beside an item: what its viewers put in the cart or bought.

Events are first reduced to one row per visitor and item, so a visitor counts once per pair
however active. A visitor's pairs are formed by several tasks, each with a share of the items
viewed, and counted map-side before they are shuffled by item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans import funnel
from tessera.sources.tables import write_table

USER, NAME = funnel.USER, funnel.NAME
SPREAD = 16  # tasks that share one visitor's pairs


def cross_category_recommendations(market: DataFrame, top: int = 5) -> DataFrame:
    """Per viewed item, the ``top`` items of other categories with the most shared visitors.

    An item is known by its id, or its name without one; items with neither, or without a
    category in any event, are left out. Ties go to the smaller key.
    """
    items = (market.select(USER, NAME, F.inline("items"))
             .select(USER, NAME, F.coalesce("item_id", "item_name").alias("item"), "item_category")
             .where(F.col("item").isNotNull()))
    categories = items.groupBy("item").agg(F.min("item_category").alias("category")).where(F.col("category").isNotNull())

    def visitors_of(*events: str) -> DataFrame:
        return items.where(F.col(NAME).isin(*events)).select(USER, "item").distinct().join(categories, "item")

    viewed = visitors_of("view_item")
    chosen = visitors_of("add_to_cart", "purchase").select(
        USER, F.col("item").alias("recommended_item"), F.col("category").alias("recommended_category"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    pairs = (viewed.withColumn("part", F.pmod(F.hash("item"), F.lit(SPREAD))).join(chosen, [USER, "part"])
             .where(F.col("category") != F.col("recommended_category"))
             .groupBy("item", "category", "recommended_item", "recommended_category")
             .agg(F.count(F.lit(1)).alias("shared_visitors")))
    best = Window.partitionBy("item").orderBy(F.desc("shared_visitors"), "recommended_item")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    viewers = viewed.groupBy("item").agg(F.count(F.lit(1)).alias("viewers"))
    return ranked.join(viewers, "item").select(
        "item", "rank", F.col("category").alias("item_category"), "recommended_item", "recommended_category",
        "shared_visitors", (F.col("shared_visitors") / F.col("viewers")).alias("share"))


def cross_category_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five recommendations per viewed item of the market, written as a table."""
    return write_table(cross_category_recommendations(funnel.load_market(spark, data_dir)), "cross_category_recommendations")
