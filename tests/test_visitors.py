"""Funnel features of a few made-up visitors, with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.plans import funnel
from tessera.plans.prep import correlation_matrix, prune_collinear
from tessera.sources.schemas import WEB_EVENTS
from tessera.streaming.events import visitor_row_totals

SECOND = 1_000_000
START = int(dt.datetime(2020, 12, 1, tzinfo=dt.timezone.utc).timestamp()) * SECOND


def event(visitor, second, name, session=1, ms=None, items=(), revenue=None, day="20201201"):
    number = lambda key, v: {"key": key, "value": {"string_value": None, "int_value": v, "double_value": None}}
    params = [number("ga_session_id", session)] + ([number("engagement_time_msec", ms)] if ms is not None else [])
    return {"event_date": day, "event_timestamp": START + second * SECOND, "event_name": name, "event_params": params,
            "user_pseudo_id": visitor, "user_first_touch_timestamp": START, "device_category": "desktop", "traffic_source": "google",
            "geo": {"country": "United States", "city": None}, "items": [dict(zip(("item_id", "item_name", "item_category", "price", "quantity"), i)) for i in items],
            "ecommerce": {"total_item_quantity": None, "purchase_revenue_in_usd": revenue, "transaction_id": None}}


MUG, PEN = ("m", "Mug", "home", 10.0, None), ("p", "Pen", "office", None, None)
EVENTS = [
    event("a", 0, "session_start"), event("a", 1, "page_view", ms=1500), event("a", 2, "view_item", items=[MUG, PEN]),
    event("a", 2, "view_item", items=[MUG, PEN]),                                  # delivered twice: counts once
    event("a", 9, "view_item", session=2, ms=2500, items=[MUG], day="20201203"),
    event("a", 10, "add_to_cart", session=2, items=[("m", "Mug", "home", 10.0, 2)], day="20201203"),
    event("a", 10, "page_view", session=2, day="20201203"),                        # shares the cart's instant: kept
    event("a", 11, "view_item", session=2, items=[PEN], day="20201203"),           # after the first cart: not kept
    event("a", 12, "purchase", session=2, revenue=20.0, day="20201203"), event("a", 13, "purchase", session=2, revenue=5.0, day="20201203"),
    # four different views at one instant that only differ in where a null or an empty item stands
    event("b", 5, "view_item", items=[("x", None, None, None, None)]), event("b", 5, "view_item", items=[(None, "x", None, None, None)]),
    event("b", 5, "view_item", items=[(None, "x", None, None, None), (None,) * 5]), event("b", 5, "view_item", items=[(None, None, "x", None, None)]),
]


@pytest.fixture(scope="module")
def market(spark):
    return funnel.market_events(spark.createDataFrame(EVENTS, WEB_EVENTS))


def rows(table):
    return {r["user_pseudo_id"]: r.asDict() for r in table.collect()}


def test_cart_and_purchase_features(market):
    identity = funnel.visitor_identity(market)
    cart = rows(funnel.cart_features(market, identity))
    expected = {"historical_session_count": 2, "is_returning_user": 1, "total_engaged_time_seconds": 4.0, "avg_session_engaged_time_seconds": 2.0,
                "view_item_count": 2, "unique_categories_viewed": 2, "avg_price_viewed": pytest.approx(20 / 3), "max_item_rep_sessions": 2,
                "max_item_rep_views": 2, "item_focus_ratio": 1.0, "days_in_dataset": 2, "session_frequency_per_day": 1.0, "view_items_per_session": 1.0,
                "last_interaction_timestamp": START + 10 * SECOND, "cart_label": 1, "purchase_revenue": 25.0, "data_split_label": "TRAIN"}
    assert {k: cart["a"][k] for k in expected} == expected
    assert (cart["b"]["view_item_count"], cart["b"]["cart_label"], cart["b"]["session_frequency_per_day"]) == (4, 0, None)
    purchase = rows(funnel.purchase_features(market, identity))
    expected = {"view_item_count": 3, "cart_add_count": 1, "distinct_cart_items": 1, "cart_value": 20.0, "avg_items_per_cart": 1.0, "purchase_label": 1}
    assert set(purchase) == {"a"} and {k: purchase["a"][k] for k in expected} == expected


def test_all_behaviour_is_read_from_kept_events_that_are_stored_once(market):
    files = funnel.stage_frames(market, funnel.PURCHASE_TARGETS).behaviour.inputFiles()
    assert files and len({f.rsplit("/", 1)[0] for f in files}) == 1


def test_training_set_leaves_the_holdout_out(market):
    cart = funnel.cart_features(market, funnel.visitor_identity(market)).drop("data_split_label")
    for split, part in (("TRAIN", "TRAIN"), ("VALIDATION", "EVAL"), ("TEST_HOLDOUT", None)):
        chosen = rows(funnel.training_set(cart.withColumn("data_split_label", F.lit(split))))
        assert {v: r["hpo_split_col"] for v, r in chosen.items()} == ({"a": part, "b": part} if part else {})


def test_browse_depth(market):
    depth = rows(funnel.browse_depth(market, funnel.cart_features(market, funnel.visitor_identity(market))))
    assert depth["a"] == {"user_pseudo_id": "a", "total_price_viewed": 20.0, "max_price_viewed": 10.0, "page_view_count": 2, "pages_per_session": 1.0,
                          "session_start_count": 1, "user_engagement_count": 0}


def test_stream_totals_tell_rows_apart(market):
    assert {r["user_pseudo_id"]: r["events"] for r in visitor_row_totals(market).collect()} == {"a": 9, "b": 4}


def test_constant_columns_have_no_correlation(spark):
    table = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, None)], "a double, b double, c double")
    corr = correlation_matrix(table, ["a", "b", "c"])
    assert {(r["feature_a"], r["feature_b"]): (r["n"], r["r"]) for r in corr.collect()} == {
        ("a", "b"): (3, None), ("a", "c"): (2, pytest.approx(1.0)), ("b", "c"): (2, None)}
    assert [r["kept"] for r in prune_collinear(corr, ["a", "b", "c"]).collect()] == [True, True, False]
