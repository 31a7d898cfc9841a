"""Cross-category recommendations against their SQL."""

import pytest

from tessera.plans import load_sql, recommendations
from tests.oracle import assert_frames_match, duck, spark_pandas


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_recommendations_match_their_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    got = spark_pandas(recommendations.cross_category_recommendations_job(spark, data_dir))
    want = duck(data_dir, load_sql("cross_category_recommendations"))
    assert len(got) > 0
    assert_frames_match(got, want[list(got.columns)], ["item", "rank"])
