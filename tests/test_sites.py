import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tessera.operators.backfill import any_equals, any_null, backfill, null_or_zero
from tessera.plans import sites

CASES = [
    ("site_training_table", sites.site_training_table_job, ["store_id"]),
    ("join_audit", sites.join_audit_job, ["lookup"]),
    ("hotspots_within", sites.hotspots_within_job, ["store_id"]),
    ("nearest_hotspot", sites.nearest_hotspot_job, ["store_id"]),
    ("competitor_counts", sites.competitor_counts_job, ["store_id"]),
    ("competitors_at_opening", sites.competitors_at_opening_job, ["store_id"]),
    ("locate_stores", sites.locate_stores_job, ["store_id"]),
    ("candidate_sites", sites.candidate_sites_job, ["county", "town", "village", "company", "format"]),
    ("site_ratios", sites.site_ratios_job, ["store_id"]),
    ("site_model_frame", sites.site_model_frame_job, ["store_id"]),
    ("screen_features", sites.screen_features_job, ["column_name"]),
    ("label_separation", sites.label_separation_job, ["feature"]),
]


def test_row_count_unchanged(spark, sf001):
    stores = spark.read.parquet(f"{sf001}/stores.parquet")
    assert sites.site_training_table_job(spark, sf001).count() == stores.count()


def _fill(spark, before, lookup_rows, on, assign, guard, schema_t, schema_l):
    target = spark.createDataFrame(before, schema_t)
    lookup = spark.createDataFrame(lookup_rows, schema_l)
    return [tuple(r) for r in backfill(target, lookup, on, assign, guard).orderBy("id").collect()]


def test_backfill_block_rules(spark):
    schema_t = "id int, k string, a double, b double"
    schema_l = "k string, a double, b double"
    on, assign = [("k", "k")], [("a", "a"), ("b", "b")]
    guard = any_null(["a", "b"])
    rows = [(1, "x", 1.0, None), (2, "y", 1.0, None), (3, "z", 1.0, 2.0), (4, "w", 1.0, None), (5, None, None, None)]
    lookup = [("x", 7.0, 8.0), ("y", None, 8.0), ("z", 7.0, 8.0), (None, 9.0, 9.0)]
    got = _fill(spark, rows, lookup, on, assign, guard, schema_t, schema_l)
    assert got == [(1, "x", 7.0, 8.0), (2, "y", None, 8.0), (3, "z", 1.0, 2.0), (4, "w", 1.0, None),
                   (5, None, None, None)]


def test_backfill_area_guard_and_rent_ceiling(spark):
    schema_t = "id int, c string, d string, v string"
    got = _fill(spark, [(1, "C1", "找不到", "V1"), (2, "C1", None, "V1")],
                [("C1", "C2", "D2", "V2")], [("c", "k")], [("c", "c2"), ("d", "d2"), ("v", "v2")],
                any_equals(["c", "d", "v"], "找不到"), schema_t, "k string, c2 string, d2 string, v2 string")
    assert got == [(1, "C2", "D2", "V2"), (2, "C1", None, "V1")]
    got = _fill(spark, [(1, "a", 0.0), (2, "a", None), (3, "a", 50.0)], [("a", 100.0), ("a", 300.0), ("a", None)],
                [("k", "k")], [("rent", "rent")], null_or_zero("rent"), "id int, k string, rent double",
                "k string, rent double")
    assert got == [(1, "a", 300.0), (2, "a", 300.0), (3, "a", 50.0)]


def test_grid_join_equals_brute_force_near_antimeridian(spark):
    from tessera.operators.spatial import count_within, weighted_points
    # made-up points around the antimeridian and at a high latitude
    left = spark.createDataFrame([(1, 10.0, 179.999), (2, 10.0, -179.999), (3, 70.0, 0.0), (4, None, 0.0)],
                                 "id int, lat double, lon double")
    right = spark.createDataFrame([(10.0, -179.9995), (10.0, 179.9995), (70.0, 0.015), (70.0, 0.0)],
                                  "lat double, lon double")
    got = {r["id"]: r["count"] for r in count_within(left, weighted_points(right, "lat", "lon"), ["id"], 500.0).collect()}
    assert got == {1: 2, 2: 2, 3: 1, 4: None}


def test_distance_join_equals_brute_force_with_swapped_coordinates(spark):
    from tessera.functions.columns import distance_m
    from tessera.operators.spatial import pairs_within
    # made-up places: a dense town, points near a pole and the antimeridian, and one with latitude and longitude swapped
    town = [(24.9 + i * 0.013 % 0.2, 121.4 + i * 0.017 % 0.2) for i in range(150)]
    odd = [(89.99, 10.0), (89.995, -170.0), (-89.99, 0.0), (75.0, 179.99), (75.0, -179.98), (121.5, 25.0), (0.0, 180.0), (0.0, -180.0)]
    left = spark.createDataFrame([(i, *p) for i, p in enumerate(town + odd)], "id int, lat double, lon double")
    right = left.toDF("r_id", "r_lat", "r_lon")
    every = left.crossJoin(right).withColumn("m", distance_m(*map(F.col, ("lat", "lon", "r_lat", "r_lon")))).select("id", "r_id", "m").toPandas()
    for radius in (400.0, 2_500.0, 900_000.0, 15_000_000.0):
        got = sorted((r["id"], r["r_id"]) for r in pairs_within(left, right, radius).select("id", "r_id").collect())
        near = every[every["m"] <= radius]
        assert got == sorted(zip(near["id"], near["r_id"]))


def test_one_wrong_latitude_does_not_widen_other_cells(spark):
    from tessera.operators.spatial import band, band_height, cells_in_band
    points = spark.createDataFrame([(25.0,), (89.9999,)], "lat double")
    height = band_height(500.0)
    cells = [r[0] for r in points.select(cells_in_band(band("lat", height), 500.0, height)).collect()]
    assert cells[0] > 70_000 and cells[1] == 1


def test_competitors_at_opening_equal_brute_force_at_one_crowded_place(spark):
    draw = random.Random(3)
    day = lambda: draw.choice([None, *(date(2020, 1, 1) + timedelta(d) for d in range(12))])
    # made-up stores: half of them at one place, some closed by the day they opened
    rows = [(i, *((25.0, 121.5) if i % 2 else (25.0 + draw.randint(0, 9) * 0.002, 121.5)), draw.choice(["a", "a", "b", "c", None]), day(), day())
            for i in range(240)] + [(900, None, 121.5, "a", date(2020, 1, 5), None)]
    table = spark.createDataFrame(rows, "store_id int, lat double, lon double, company string, opened_on date, closed_on date")
    got = {r["store_id"]: (r["own_at_opening"], r["rival_at_opening"]) for r in sites.competitors_at_opening(table).collect()}
    want = {}
    for i, lat, _, company, opened, _ in rows[:-1]:
        near = [c for j, y, _, c, o, shut in rows[:-1] if j != i and abs(y - lat) < 0.0045 and None not in (c, o, opened, company)
                and o <= opened and (shut is None or shut > opened)]
        want[i] = (near.count(company), len(near) - near.count(company))
    assert got == want
