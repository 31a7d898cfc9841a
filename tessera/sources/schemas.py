"""Explicit schemas of the raw tables.

Reading with a declared schema keeps ``event_date`` a string (so shard filters are
pushed into the scan), keeps nested pruning working and makes a drifted input fail
loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("double_value", T.DoubleType()),
])

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

ITEM = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
])

WEB_EVENTS = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("user_first_touch_timestamp", T.LongType()),
    T.StructField("device_category", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("geo", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ])),
    T.StructField("ecommerce", T.StructType([
        T.StructField("total_item_quantity", T.LongType()),
        T.StructField("purchase_revenue_in_usd", T.DoubleType()),
        T.StructField("transaction_id", T.StringType()),
    ])),
    T.StructField("items", T.ArrayType(ITEM)),
])

_S = T.StringType()

SUBSCRIBERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("gender", _S),
    T.StructField("senior_citizen", T.IntegerType()),
    T.StructField("partner", _S),
    T.StructField("dependents", _S),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("phone_service", _S),
    T.StructField("multiple_lines", _S),
    T.StructField("internet_service", _S),
    T.StructField("online_security", _S),
    T.StructField("online_backup", _S),
    T.StructField("device_protection", _S),
    T.StructField("tech_support", _S),
    T.StructField("streaming_tv", _S),
    T.StructField("streaming_movies", _S),
    T.StructField("contract", _S),
    T.StructField("paperless_billing", _S),
    T.StructField("payment_method", _S),
    T.StructField("monthly_charges", T.DoubleType()),
    T.StructField("total_charges", _S),
    T.StructField("churn", _S),
])

STORES = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("company", _S),
    T.StructField("format", _S),
    T.StructField("branch_name", _S),
    T.StructField("address", _S),
    T.StructField("opened_on", T.DateType()),
    T.StructField("closed_on", T.DateType()),
    T.StructField("is_operating", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("county", _S),
    T.StructField("district", _S),
    T.StructField("village", _S),
    T.StructField("weekday_night", T.LongType()),
    T.StructField("weekday_day", T.LongType()),
    T.StructField("holiday_night", T.LongType()),
    T.StructField("holiday_day", T.LongType()),
    T.StructField("median_income", T.DoubleType()),
    T.StructField("population", T.LongType()),
    T.StructField("invoice_count_index", T.DoubleType()),
    T.StructField("invoice_sales_index", T.DoubleType()),
    T.StructField("rent", T.DoubleType()),
])

STORE_GEOCODES = T.StructType([
    T.StructField("branch_name", _S),
    T.StructField("approved_on", T.DateType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("geocode_source", _S),
])

AREA_FIXES = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("county", _S),
    T.StructField("district", _S),
    T.StructField("village", _S),
])

FOOTFALL = T.StructType([
    T.StructField("county", _S),
    T.StructField("town", _S),
    T.StructField("stat_month", _S),
    T.StructField("weekday_night", T.LongType()),
    T.StructField("weekday_day", T.LongType()),
    T.StructField("holiday_night", T.LongType()),
    T.StructField("holiday_day", T.LongType()),
])

VILLAGE_INCOME = T.StructType([
    T.StructField("county", _S),
    T.StructField("town", _S),
    T.StructField("village", _S),
    T.StructField("tax_year", T.IntegerType()),
    T.StructField("households", T.LongType()),
    T.StructField("total_income", T.DoubleType()),
    T.StructField("mean_income", T.DoubleType()),
    T.StructField("median_income", T.DoubleType()),
    T.StructField("q1_income", T.DoubleType()),
    T.StructField("q3_income", T.DoubleType()),
])

VILLAGE_POPULATION = T.StructType([
    T.StructField("county", _S),
    T.StructField("town", _S),
    T.StructField("village", _S),
    T.StructField("households", T.LongType()),
    T.StructField("population", T.LongType()),
    T.StructField("male", T.LongType()),
    T.StructField("female", T.LongType()),
    T.StructField("office_lat", T.DoubleType()),
    T.StructField("office_lon", T.DoubleType()),
])

VILLAGE_SPEND = T.StructType([
    T.StructField("town", _S),
    T.StructField("village", _S),
    T.StructField("invoice_count_index", T.DoubleType()),
    T.StructField("invoice_sales_index", T.DoubleType()),
    T.StructField("period", _S),
])

RENT_LISTINGS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("county", _S),
    T.StructField("town", _S),
    T.StructField("village", _S),
    T.StructField("address", _S),
    T.StructField("floor_area_ping", T.DoubleType()),
    T.StructField("rent", T.DoubleType()),
    T.StructField("listed_on", T.DateType()),
])

HOTSPOTS = T.StructType([
    T.StructField("hotspot_id", T.LongType()),
    T.StructField("hotspot_type", _S),
    T.StructField("name", _S),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

SCHEMAS = {
    "web_events": WEB_EVENTS,
    "subscribers": SUBSCRIBERS,
    "stores": STORES,
    "store_geocodes": STORE_GEOCODES,
    "area_fixes": AREA_FIXES,
    "footfall": FOOTFALL,
    "village_income": VILLAGE_INCOME,
    "village_population": VILLAGE_POPULATION,
    "village_spend": VILLAGE_SPEND,
    "rent_listings": RENT_LISTINGS,
    "hotspots": HOTSPOTS,
}
