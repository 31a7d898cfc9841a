"""Visitor funnel features: who adds to cart, and who then buys.

The plan, per stage:

1. ``market_events``: shard range, market and consent filters, pushed into the scan.
2. ``visitor_identity``: first known source and device and last active date, one
   partial-aggregated group-by over the full in-range history.
3. ``cutoff_times``: each visitor's first target event (add_to_cart for the cart
   stage, begin_checkout or purchase for the purchase stage), with row counts.
4. ``kept_events``: events before the cutoff, or at the cutoff instant without being
   a target. The cutoff is joined back with a salted join so a visitor holding a
   large share of all rows is spread over many tasks; exact repeated rows are then
   dropped inside the join's partitioning (no extra shuffle). The result is stored.
5. ``visitor_behaviour``: two-level aggregates (visitor-session, then visitor) and
   item-level aggregates (visitor-item-session, visitor-item, visitor). Every
   group-by combines map-side, so no single group ever travels to one task.
6. Joins of one-row-per-visitor tables, ratios, logs and the time split.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import (event_param_int, log1p0, parse_event_date, per_session_seconds, row_hashes,
                                       safe_ratio)
from tessera.operators.skew import SALT, salted_join
from tessera.sources.tables import scan_events, source_state, stored_table, write_table

USER = "user_pseudo_id"
TS = "event_timestamp"
DATE = "event_date"
NAME = "event_name"


@dataclass(frozen=True)
class FunnelConfig:
    """Dates, market and split boundaries of a funnel study."""
    start: str = "20201101"
    end: str = "20210131"
    country: str = "United States"
    train_end: str = "2020-12-31"
    validation_end: str = "2021-01-21"
    unknown: str = "Unknown"
    salt_buckets: int = 64


DEFAULT = FunnelConfig()
CART_TARGETS = ("add_to_cart",)
PURCHASE_TARGETS = ("begin_checkout", "purchase")

CART_FEATURE_COLUMNS = [
    "user_pseudo_id", "last_interaction_timestamp", "first_interaction_date", "last_interaction_date",
    "historical_session_count", "is_returning_user", "total_engaged_time_seconds",
    "avg_session_engaged_time_seconds", "view_item_count", "traffic_source", "device_category",
    "unique_categories_viewed", "avg_price_viewed", "max_item_rep_sessions", "max_item_rep_views",
    "item_focus_ratio", "log_historical_session_count", "log_total_engaged_time_seconds",
    "log_avg_session_engaged_time_seconds", "log_unique_categories_viewed", "log_avg_price_viewed",
    "log_max_item_rep_sessions", "log_max_item_rep_views", "days_in_dataset", "session_frequency_per_day",
    "view_items_per_session",
]
CART_TABLE_COLUMNS = CART_FEATURE_COLUMNS + ["cart_label", "purchase_revenue", "data_split_label"]
PURCHASE_TABLE_COLUMNS = CART_FEATURE_COLUMNS + [
    "cart_add_count", "distinct_cart_items", "cart_value", "avg_items_per_cart",
    "purchase_label", "purchase_revenue", "data_split_label"]


DEDUP_KEYS = [USER, TS, DATE, NAME, "_h1", "_h2"]


def market_events(events: DataFrame, config: FunnelConfig = DEFAULT) -> DataFrame:
    """In-range shards of the chosen market, consented visitors only."""
    return (events
            .where(F.col(DATE).between(config.start, config.end))
            .where(F.col("geo.country") == F.lit(config.country))
            .where(F.col(USER).isNotNull()))


def flatten_events(market: DataFrame) -> DataFrame:
    """The columns the features need, parameters lifted, plus the row fingerprint.

    Long URLs and titles in ``event_params`` are not carried past this point, nor are items of
    events whose items no feature reads.
    """
    h1, h2 = row_hashes(market.columns)
    return market.select(
        F.col(USER), F.col(TS), F.col(DATE), F.col(NAME),
        event_param_int("event_params", "ga_session_id").alias("session_id"),
        event_param_int("event_params", "engagement_time_msec").alias("engagement_ms"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"),
        F.when(F.col(NAME).isin("view_item", "add_to_cart"), F.col("items")).alias("items"),
        h1, F.unhex(h2).alias("_h2"))


def visitor_identity(market: DataFrame, unknown: str = DEFAULT.unknown) -> DataFrame:
    """One row per visitor: first known traffic source and device, last active date."""
    def pick(value: str) -> Column:
        picked = F.min(F.when(F.col(value).isNotNull(), F.struct(F.col(TS).alias("t"), F.col(value).alias("v"))))
        return F.coalesce(picked["v"], F.lit(unknown)).alias(value)

    return (market.groupBy(USER)
            .agg(pick("traffic_source"), pick("device_category"),
                 parse_event_date(F.max(DATE)).alias("user_last_active_date")))


def cutoff_times(flat: DataFrame, targets: tuple[str, ...]) -> DataFrame:
    """First target time per visitor (NULL if none), label flags and row counts."""
    return (flat.groupBy(USER)
            .agg(F.min(F.when(F.col(NAME).isin(*targets), F.col(TS))).alias("cutoff"),
                 F.max((F.col(NAME) == "add_to_cart").cast("int")).alias("has_cart"),
                 F.max((F.col(NAME) == "purchase").cast("int")).alias("has_purchase"),
                 F.count(F.lit(1)).alias("_rows")))


def kept_events(flat: DataFrame, cutoffs: DataFrame, targets: tuple[str, ...],
                buckets: int = DEFAULT.salt_buckets) -> DataFrame:
    """Distinct events before each visitor's cutoff (all events without one)."""
    joined = salted_join(flat, cutoffs.select(USER, "cutoff", "_rows"), USER, "_rows",
                         spread=F.col("_h1"), buckets=buckets)
    cut = F.col("cutoff")
    keep = cut.isNull() | (F.col(TS) < cut) | ((F.col(TS) == cut) & ~F.col(NAME).isin(*targets))
    return joined.where(keep).dropDuplicates([USER, SALT] + DEDUP_KEYS[1:])


def _items_sum(expr) -> Column:
    return F.aggregate(F.col("items"), F.lit(0.0), lambda acc, x: acc + expr(x))


def visitor_behaviour(kept: DataFrame) -> DataFrame:
    """Per-visitor aggregates over kept events (one row per visitor with a kept event)."""
    is_view = F.col(NAME) == "view_item"
    is_cart = F.col(NAME) == "add_to_cart"
    n_items = F.coalesce(F.size("items"), F.lit(0))
    per_session = (kept.groupBy(USER, "session_id").agg(
        F.max(TS).alias("last_ts"), F.min(DATE).alias("first_date"), F.max(DATE).alias("last_date"),
        F.sum(F.coalesce(F.col("engagement_ms"), F.lit(0))).alias("ms"),
        F.count_if(is_view).alias("views"),
        F.count_if(F.col(NAME) == "page_view").alias("page_views"),
        F.count_if(F.col(NAME) == "session_start").alias("session_starts"),
        F.count_if(F.col(NAME) == "user_engagement").alias("engagements"),
        F.count_if(is_cart).alias("carts"),
        F.sum(F.when(is_view, _items_sum(lambda x: F.coalesce(x["price"], F.lit(0.0))))).alias("price_sum"),
        F.max(F.when(is_view, F.array_max(F.transform("items", lambda x: x["price"])))).alias("price_max"),
        F.sum(F.when(is_view, n_items)).alias("view_item_rows"),
        F.sum(F.when(is_cart, _items_sum(
            lambda x: F.coalesce(x["price"], F.lit(0.0)) * F.coalesce(x["quantity"], F.lit(0)))))
        .alias("cart_value"),
        F.sum(F.when(is_cart, n_items)).alias("cart_item_rows")))
    per_user = per_session.groupBy(USER).agg(
        F.max("last_ts").alias("last_interaction_timestamp"),
        parse_event_date(F.min("first_date")).alias("first_interaction_date"),
        parse_event_date(F.max("last_date")).alias("last_interaction_date"),
        F.count("session_id").alias("historical_session_count"),
        F.sum("ms").alias("total_ms"),
        F.sum("views").alias("view_item_count"),
        F.sum("page_views").alias("page_view_count"),
        F.sum("session_starts").alias("session_start_count"),
        F.sum("engagements").alias("user_engagement_count"),
        F.sum("carts").alias("cart_add_count"),
        F.coalesce(F.sum("price_sum"), F.lit(0.0)).alias("total_price_viewed"),
        F.max("price_max").alias("max_price_viewed"),
        F.coalesce(F.sum("view_item_rows"), F.lit(0)).alias("view_item_rows"),
        F.coalesce(F.sum("cart_value"), F.lit(0.0)).alias("cart_value"),
        F.coalesce(F.sum("cart_item_rows"), F.lit(0)).alias("cart_item_rows"))

    item_rows = (kept.where(is_view).select(USER, "session_id", F.inline("items"))
                 .withColumn("item_key", F.coalesce("item_id", "item_name")))
    categories = item_rows.groupBy(USER).agg(F.count_distinct("item_category").alias("unique_categories_viewed"))
    reps = (item_rows.groupBy(USER, "item_key", "session_id").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(USER, "item_key").agg(F.sum("n").alias("views"), F.count("session_id").alias("sessions"))
            .groupBy(USER).agg(F.max("sessions").alias("max_item_rep_sessions"),
                               F.max("views").alias("max_item_rep_views")))
    cart_items = (kept.where(is_cart).select(USER, F.inline("items"))
                  .select(USER, F.coalesce("item_id", "item_name").alias("item_key"))
                  .groupBy(USER).agg(F.count_distinct("item_key").alias("distinct_cart_items")))
    return (per_user.join(categories, USER, "left").join(reps, USER, "left").join(cart_items, USER, "left"))


def purchase_revenue(flat: DataFrame) -> DataFrame:
    """Sum of revenue over each visitor's distinct purchase events."""
    purchases = flat.where(F.col(NAME) == "purchase").dropDuplicates(DEDUP_KEYS)
    return purchases.groupBy(USER).agg(F.sum("revenue").alias("revenue_sum"))


def split_label(last_active: Column, config: FunnelConfig = DEFAULT) -> Column:
    return (F.when(last_active <= F.lit(config.train_end).cast("date"), F.lit("TRAIN"))
            .when(last_active <= F.lit(config.validation_end).cast("date"), F.lit("VALIDATION"))
            .otherwise(F.lit("TEST_HOLDOUT")))


def feature_columns(config: FunnelConfig = DEFAULT) -> list[Column]:
    """Derived columns shared by both stages, over visitor_behaviour joined to identity."""
    zero = F.lit(0).cast("long")
    sessions = F.col("historical_session_count")
    seconds = (F.col("total_ms") / F.lit(1000.0)).alias("total_engaged_time_seconds")
    days = F.datediff("last_interaction_date", "first_interaction_date").cast("long")
    avg_price = F.coalesce(F.try_divide(F.col("total_price_viewed"), F.col("view_item_rows").cast("double")),
                           F.lit(0.0))
    cats = F.coalesce(F.col("unique_categories_viewed"), zero)
    rep_s = F.coalesce(F.col("max_item_rep_sessions"), zero)
    rep_v = F.coalesce(F.col("max_item_rep_views"), zero)
    per_session = per_session_seconds("total_ms", sessions)
    return [
        F.col(USER), F.col("last_interaction_timestamp"), F.col("first_interaction_date"),
        F.col("last_interaction_date"), sessions.alias("historical_session_count"),
        F.when(sessions > 1, 1).otherwise(0).alias("is_returning_user"),
        seconds, per_session.alias("avg_session_engaged_time_seconds"),
        F.col("view_item_count"), F.col("traffic_source"), F.col("device_category"),
        cats.alias("unique_categories_viewed"), avg_price.alias("avg_price_viewed"),
        rep_s.alias("max_item_rep_sessions"), rep_v.alias("max_item_rep_views"),
        safe_ratio(rep_v, "view_item_count").alias("item_focus_ratio"),
        log1p0(sessions).alias("log_historical_session_count"),
        log1p0(F.col("total_ms") / F.lit(1000.0)).alias("log_total_engaged_time_seconds"),
        log1p0(per_session).alias("log_avg_session_engaged_time_seconds"),
        log1p0(cats).alias("log_unique_categories_viewed"),
        log1p0(avg_price).alias("log_avg_price_viewed"),
        log1p0(rep_s).alias("log_max_item_rep_sessions"),
        log1p0(rep_v).alias("log_max_item_rep_views"),
        days.alias("days_in_dataset"),
        safe_ratio(sessions, days).alias("session_frequency_per_day"),
        safe_ratio("view_item_count", sessions).alias("view_items_per_session"),
    ]


@dataclass
class StageFrames:
    """Intermediate frames of one funnel stage, reused by the jobs built on it."""
    flat: DataFrame
    cutoffs: DataFrame
    kept: DataFrame
    behaviour: DataFrame


def stage_frames(market: DataFrame, targets: tuple[str, ...], config: FunnelConfig = DEFAULT) -> StageFrames:
    flat = flatten_events(market)
    cutoffs = cutoff_times(flat, targets)
    kept = kept_events(flat, cutoffs, targets, config.salt_buckets).select(
        USER, "session_id", TS, DATE, NAME, "engagement_ms", "items")
    # several aggregates read these rows: stored once, they aren't scanned and shuffled anew for each
    kept = write_table(kept, "kept_events")
    return StageFrames(flat, cutoffs, kept, visitor_behaviour(kept))


def _labelled(frames: StageFrames, identity: DataFrame, config: FunnelConfig) -> DataFrame:
    known = identity.where((F.col("traffic_source") != F.lit(config.unknown))
                           & (F.col("device_category") != F.lit(config.unknown)))
    return (frames.behaviour.join(known, USER, "inner")
            .join(frames.cutoffs.select(USER, "has_cart", "has_purchase"), USER, "left")
            .join(purchase_revenue(frames.flat), USER, "left"))


def cart_features(market: DataFrame, identity: DataFrame, config: FunnelConfig = DEFAULT) -> DataFrame:
    """Cart stage: behaviour before the first add_to_cart, label, revenue, split."""
    frames = stage_frames(market, CART_TARGETS, config)
    return _labelled(frames, identity, config).select(
        *feature_columns(config),
        F.coalesce(F.col("has_cart"), F.lit(0)).cast("int").alias("cart_label"),
        F.coalesce(F.col("revenue_sum"), F.lit(0.0)).alias("purchase_revenue"),
        split_label(F.col("user_last_active_date"), config).alias("data_split_label"))


def purchase_features(market: DataFrame, identity: DataFrame, config: FunnelConfig = DEFAULT) -> DataFrame:
    """Purchase stage: visitors whose cart add survives the checkout/purchase cutoff."""
    frames = stage_frames(market, PURCHASE_TARGETS, config)
    return (_labelled(frames, identity, config).where(F.col("cart_add_count") > 0).select(
        *feature_columns(config),
        F.col("cart_add_count"),
        F.coalesce(F.col("distinct_cart_items"), F.lit(0).cast("long")).alias("distinct_cart_items"),
        F.col("cart_value"),
        safe_ratio("cart_item_rows", "cart_add_count").alias("avg_items_per_cart"),
        F.coalesce(F.col("has_purchase"), F.lit(0)).cast("int").alias("purchase_label"),
        F.coalesce(F.col("revenue_sum"), F.lit(0.0)).alias("purchase_revenue"),
        split_label(F.col("user_last_active_date"), config).alias("data_split_label")))


def browse_depth(market: DataFrame, cart_table: DataFrame, config: FunnelConfig = DEFAULT) -> DataFrame:
    """Further pre-cutoff browsing features for the visitors of the cart table."""
    frames = stage_frames(market, CART_TARGETS, config)
    sessions = F.col("historical_session_count")
    return (cart_table.select(USER).join(frames.behaviour, USER, "left").select(
        F.col(USER),
        F.coalesce(F.col("total_price_viewed"), F.lit(0.0)).alias("total_price_viewed"),
        F.col("max_price_viewed"),
        F.coalesce(F.col("page_view_count"), F.lit(0).cast("long")).alias("page_view_count"),
        safe_ratio("page_view_count", sessions).alias("pages_per_session"),
        F.coalesce(F.col("session_start_count"), F.lit(0).cast("long")).alias("session_start_count"),
        F.coalesce(F.col("user_engagement_count"), F.lit(0).cast("long")).alias("user_engagement_count")))


def training_set(cart_table: DataFrame) -> DataFrame:
    """Rows the cart model trains and tunes on: a view, holdout removed, validation as EVAL."""
    inputs = ["log_total_engaged_time_seconds", "log_unique_categories_viewed", "log_avg_price_viewed",
              "log_max_item_rep_views", "item_focus_ratio", "days_in_dataset", "session_frequency_per_day",
              "view_items_per_session", "is_returning_user", "device_category", "traffic_source"]
    return (cart_table
            .where((F.col("view_item_count") > 0) & F.col("data_split_label").isin("TRAIN", "VALIDATION"))
            .select(USER, *inputs, "cart_label",
                    F.when(F.col("data_split_label") == "VALIDATION", "EVAL").otherwise("TRAIN")
                    .alias("hpo_split_col")))


def market_share(events: DataFrame, config: FunnelConfig = DEFAULT) -> DataFrame:
    """Traffic and purchase revenue per country, with shares, over distinct in-range rows."""
    rows = events.where(F.col(DATE).between(config.start, config.end)).where(F.col(USER).isNotNull())
    flat = rows.select(F.col(USER), F.col(TS), F.col(DATE), F.col(NAME), F.col("geo.country").alias("country"),
                       F.col("ecommerce.purchase_revenue_in_usd").alias("revenue"), *row_hashes(rows.columns))
    distinct = flat.dropDuplicates(DEDUP_KEYS)
    per_visitor = distinct.groupBy("country", USER).agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col(NAME) == "purchase", F.coalesce("revenue", F.lit(0.0))).otherwise(0.0)).alias("revenue"))
    per_country = per_visitor.groupBy("country").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("events").alias("events"), F.sum("revenue").alias("revenue"))
    total_visitors = per_country.select(F.sum("visitors")).scalar()
    total_revenue = per_country.select(F.sum("revenue")).scalar()
    return per_country.select(
        "country", "visitors", "events", "revenue",
        (F.col("visitors") / total_visitors).alias("visitor_share"),
        F.try_divide(F.col("revenue"), total_revenue).alias("revenue_share"))


FUNNEL_STAGES = ("visit", "view_item", "add_to_cart", "begin_checkout", "purchase")


def funnel_conversion(market: DataFrame) -> DataFrame:
    """Visitors reaching each stage (having it and every earlier stage, any order)."""
    per_visitor = market.groupBy(USER).agg(
        *[F.max((F.col(NAME) == s).cast("int")).alias(s) for s in FUNNEL_STAGES[1:]])
    reach = [F.lit(True)]
    for s in FUNNEL_STAGES[1:]:
        reach.append(reach[-1] & (F.col(s) == 1))
    totals = per_visitor.agg(*[F.count_if(r).alias(f"s{i}") for i, r in enumerate(reach)])
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.lit(i + 1).alias("stage_order"), F.col(f"s{i}").alias("visitors"),
                 F.col(f"s{i - 1}" if i else "s0").alias("prev"), F.col("s0").alias("base"))
        for i, s in enumerate(FUNNEL_STAGES)])).alias("r")).select("r.*")
    step = F.when(F.col("stage_order") > 1, F.try_divide(F.col("visitors").cast("double"), F.col("prev")))
    return stacked.select(
        "stage", F.col("stage_order").cast("int"), "visitors", step.alias("step_conversion"),
        F.try_divide(F.col("visitors").cast("double"), F.col("base")).alias("overall_conversion"),
        (F.lit(1.0) - step).alias("abandonment"))


# ----------------------------------------------------------------------------- jobs


def load_market(spark: SparkSession, data_dir: str, config: FunnelConfig = DEFAULT) -> DataFrame:
    return market_events(scan_events(spark, data_dir, config.start, config.end), config)


def visitor_identity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the identity table the feature jobs join."""
    return write_table(visitor_identity(load_market(spark, data_dir)), "visitor_identity")


def cart_feature_table_frame(spark: SparkSession, data_dir: str, config: FunnelConfig = DEFAULT) -> DataFrame:
    identity = visitor_identity_job(spark, data_dir)
    return cart_features(load_market(spark, data_dir, config), identity, config)


def cart_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: write the cart-stage feature table and return it."""
    state = source_state(spark, data_dir, ["web_events"], DEFAULT)
    return write_table(cart_feature_table_frame(spark, data_dir), "cart_feature_table", state=state)


def cart_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored cart feature table; written first if the events have changed since."""
    state = source_state(spark, data_dir, ["web_events"], DEFAULT)
    return stored_table(spark, "cart_feature_table", state, lambda: cart_feature_table_job(spark, data_dir))


def purchase_feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    state = source_state(spark, data_dir, ["web_events"], DEFAULT)
    identity = visitor_identity_job(spark, data_dir)
    table = purchase_features(load_market(spark, data_dir), identity)
    return write_table(table, "purchase_feature_table", state=state)


def purchase_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored purchase feature table; written first if the events have changed since."""
    state = source_state(spark, data_dir, ["web_events"], DEFAULT)
    return stored_table(spark, "purchase_feature_table", state, lambda: purchase_feature_table_job(spark, data_dir))


def cart_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_set(cart_feature_table(spark, data_dir))


def browse_depth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cart_table = cart_feature_table(spark, data_dir)
    return browse_depth(load_market(spark, data_dir), cart_table)


def market_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    events = scan_events(spark, data_dir, DEFAULT.start, DEFAULT.end)
    return market_share(events)


def funnel_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel_conversion(load_market(spark, data_dir))

