import pytest

from tessera.plans import funnel, load_sql
from tests.oracle import assert_frames_match, duck, spark_pandas

CASES = [
    ("visitor_identity", funnel.visitor_identity_job, ["user_pseudo_id"]),
    ("market_share", funnel.market_share_job, ["country"]),
    ("funnel_conversion", funnel.funnel_conversion_job, ["stage"]),
]


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, key):
    got = spark_pandas(job(spark, sf001))
    want = duck(sf001, load_sql(name))
    assert_frames_match(got, want, key)


@pytest.mark.parametrize("name,job,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, key):
    got = spark_pandas(job(spark, odd))
    want = duck(odd, load_sql(name))
    assert_frames_match(got, want, key)


def test_cart_columns(spark, sf0001):
    assert funnel.cart_feature_table_job(spark, sf0001).columns == funnel.CART_TABLE_COLUMNS
    assert funnel.purchase_feature_table_job(spark, sf0001).columns == funnel.PURCHASE_TABLE_COLUMNS
