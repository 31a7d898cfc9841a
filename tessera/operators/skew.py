"""Joining a per-key table back onto a fact table whose keys are skewed.

A fact table (events) can hold one key with a large share of all rows, such as a
monitoring visitor. A plain shuffle join on that key sends all of its rows to one
task. ``salted_join`` finds the hot keys from per-key row counts, spreads a hot
key's fact rows over ``buckets`` salts and copies its per-key row to every salt.

The hot-key list is broadcast, and its size is bounded by construction: a key is hot
only if it holds at least ``total_rows / max_hot_keys`` rows, so at most
``max_hot_keys`` keys qualify, whatever the size of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def hot_keys(per_key: DataFrame, key: str, rows_col: str, max_hot_keys: int = 1000,
             min_hot_rows: int = 100_000) -> DataFrame:
    """Keys holding at least max(min_hot_rows, total / max_hot_keys) rows."""
    total = per_key.select(F.sum(rows_col)).scalar()
    floor = F.greatest(F.lit(min_hot_rows).cast("double"), total.cast("double") / F.lit(max_hot_keys))
    return per_key.where(F.col(rows_col) >= floor).select(key).withColumn("_hot", F.lit(True))


def salted_join(facts: DataFrame, per_key: DataFrame, key: str, rows_col: str, spread: Column,
                how: str = "inner", buckets: int = 64, max_hot_keys: int = 1000,
                min_hot_rows: int = 100_000) -> DataFrame:
    """Join ``per_key`` (one row per key, with a row count) onto ``facts``.

    ``spread`` is a deterministic per-row value (a row hash); equal fact rows get
    equal salts, so exact duplicates stay in one partition after the join.
    The salt column ``_salt`` is kept so later grouping can reuse the partitioning.
    """
    hot = F.broadcast(hot_keys(per_key, key, rows_col, max_hot_keys, min_hot_rows))
    facts_salted = (facts.join(hot, key, "left")
                    .withColumn(SALT, F.when(F.col("_hot"), F.pmod(spread, F.lit(buckets))).otherwise(F.lit(0)))
                    .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    keys_salted = (per_key.join(hot, key, "left")
                   .withColumn(SALT, F.explode(copies))
                   .drop("_hot"))
    return facts_salted.join(keys_salted, [key, SALT], how)
