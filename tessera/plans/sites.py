"""Retail site selection: will a store at this location survive?

``site_training_table`` fills the store table in seven ordered steps, each one a
``backfill`` of a block of columns from one lookup, so later steps join on names the
earlier ones repaired. The spatial features are grid distance joins over the filled
coordinates; candidate sites are every village office point with every brand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import log1p0
from tessera.operators.backfill import any_equals, any_null, backfill, join_audit, null_or_zero
from tessera.operators.spatial import count_within, nearest, pairs_within, weighted_points
from tessera.operators.stats import pooled_t
from tessera.sources.tables import read_table, source_state, stored_table, write_table

NOT_FOUND = "找不到"  # the source's spelling of "area not found"
RADIUS_M = 500.0
HEAD_COUNTS = ["weekday_night", "weekday_day", "holiday_night", "holiday_day"]

LOOKUPS = ["area_fixes", "footfall", "village_income", "village_population", "village_spend", "store_geocodes",
           "rent_listings"]

# (lookup, join pairs (store column, lookup column), assigned pairs, guard) in the order they run.
FILLS = [
    ("area_fixes", [("lat", "lat"), ("lon", "lon")],
     [("county", "county"), ("district", "district"), ("village", "village")],
     any_equals(["county", "district", "village"], NOT_FOUND)),
    ("footfall", [("county", "county"), ("district", "town")], [(c, c) for c in HEAD_COUNTS], any_null(HEAD_COUNTS)),
    ("village_income", [("district", "town"), ("village", "village")], [("median_income", "median_income")],
     any_null(["median_income"])),
    ("village_population", [("district", "town"), ("village", "village")], [("population", "population")],
     any_null(["population"])),
    ("village_spend", [("district", "town"), ("village", "village")],
     [("invoice_count_index", "invoice_count_index"), ("invoice_sales_index", "invoice_sales_index")],
     any_null(["invoice_count_index", "invoice_sales_index"])),
    ("store_geocodes", [("branch_name", "branch_name"), ("opened_on", "approved_on")],
     [("lat", "lat"), ("lon", "lon")], any_null(["lat", "lon"])),
    ("rent_listings", [("district", "town"), ("village", "village")], [("rent", "rent")], null_or_zero("rent")),
]


def enrich(stores: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """The seven fills in order, as one lazy plan; the row count never changes."""
    out = stores
    for name, on, assign, guard in FILLS:
        out = backfill(out, lookups[name], on, assign, guard)
    return out


def audit(stores: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per lookup: duplicate keys, matched stores and the plain-join row count, on raw stores."""
    parts = [join_audit(name, stores, lookups[name], on) for name, on, _, _ in FILLS]
    return reduce(DataFrame.unionByName, parts)


def load_lookups(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in LOOKUPS}


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(read_table(spark, data_dir, "stores"), load_lookups(spark, data_dir))


# ----------------------------------------------------------------------------- spatial features


def hotspot_points(hotspots: DataFrame) -> DataFrame:
    return weighted_points(hotspots, "lat", "lon")


def hotspots_within(table: DataFrame, hotspots: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    counts = count_within(table, hotspot_points(hotspots), ["store_id"], radius_m)
    return counts.select("store_id", F.col("count").alias("hotspot_count"))


def nearest_hotspot(table: DataFrame, hotspots: DataFrame) -> DataFrame:
    right = hotspots.select(F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), "hotspot_id", "hotspot_type")
    found = nearest(table.select("store_id", "lat", "lon"), right, "store_id", ["hotspot_id", "hotspot_type"])
    return found.select("store_id", F.col("hotspot_id").alias("nearest_hotspot_id"),
                        F.col("hotspot_type").alias("nearest_hotspot_type"),
                        F.col("distance_m").alias("nearest_hotspot_m"))


def competitor_counts(table: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Same-company and other-company stores within the radius; a store never counts itself."""
    stores = table.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "store_id", "lat", "lon", "company")
    points = weighted_points(stores, "lat", "lon", ["company"])
    same = F.col("r_company") == F.col("company")
    counts = count_within(stores, points, ["store_id"], radius_m, extra=[("own", same), ("rival", ~same)])
    return counts.select("store_id", (F.col("own") - 1).alias("own_stores"), F.col("rival").alias("rival_stores"))


def competitors_at_opening(table: DataFrame, radius_m: float = RADIUS_M) -> DataFrame:
    """Competitor counts of neighbours already open, and not yet closed, on each opening date.

    Openings and closings around each place are added up per day, and a running sum over the days gives
    how many stores were open on each. So stores at one place are never paired with one another: the
    longest running sum has one row for each day on which something opened or closed.
    A store without an opening date or a company has no competitors; one that closed by its opening day never counts.
    """
    place = ["lat", "lon"]
    stores = table.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "store_id", *place, "company", "opened_on", "closed_on")
    was_open = F.col("opened_on").isNotNull() & (F.col("closed_on").isNull() | (F.col("closed_on") > F.col("opened_on")))
    counted = stores.where(was_open & F.col("company").isNotNull())
    change = F.explode(F.array(F.struct(F.col("opened_on").alias("day"), F.lit(1).alias("n")),
                               F.struct(F.col("closed_on").alias("day"), F.lit(-1).alias("n"))))
    changes = (counted.select("lat", "lon", "company", change.alias("c")).where("c.day IS NOT NULL")
               .groupBy(F.col("lat").alias("r_lat"), F.col("lon").alias("r_lon"), "company", F.col("c.day").alias("day")).agg(F.sum("c.n").alias("n")))
    places = stores.select(*place).distinct()
    near = pairs_within(places, places.toDF("r_lat", "r_lon"), radius_m).drop("distance_m")
    asked = stores.where("opened_on IS NOT NULL AND company IS NOT NULL").select(*place, "company", F.col("opened_on").alias("day"), F.lit(0).alias("n"))
    around = near.join(changes, ["r_lat", "r_lon"]).select(*place, "company", "day", "n").unionByName(asked)
    by_company = around.groupBy(*place, "company", "day").agg(F.sum("n").alias("n"))

    def running(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        return df.select(*keys, F.col("day").alias("opened_on"), F.sum("n").over(Window.partitionBy(*keys).orderBy("day")).alias(name))

    own = running(by_company, [*place, "company"], "_own")
    everyone = running(by_company.groupBy(*place, "day").agg(F.sum("n").alias("n")), place, "_all")
    counts = stores.join(own, [*place, "company", "opened_on"], "left").join(everyone, [*place, "opened_on"], "left")
    itself = F.when(was_open, 1).otherwise(0)
    return counts.select("store_id", F.coalesce(F.col("_own") - itself, F.lit(0)).cast("long").alias("own_at_opening"),
                         F.coalesce(F.col("_all") - F.col("_own"), F.lit(0)).cast("long").alias("rival_at_opening"))


def locate_stores(table: DataFrame, villages: DataFrame) -> DataFrame:
    """Nearest village office for each store with coordinates, checked against its recorded area."""
    right = villages.select(F.col("office_lat").alias("r_lat"), F.col("office_lon").alias("r_lon"),
                            F.col("county").alias("v_county"), F.col("town").alias("v_town"),
                            F.col("village").alias("v_village"))
    found = nearest(table.select("store_id", "lat", "lon"), right, "store_id", ["v_county", "v_town", "v_village"])
    recorded = table.select("store_id", F.col("county").alias("s_county"), F.col("district").alias("s_district"),
                            F.col("village").alias("s_village"))
    agrees = F.coalesce((F.col("s_county") == F.col("v_county")) & (F.col("s_district") == F.col("v_town"))
                        & (F.col("s_village") == F.col("v_village")), F.lit(False))
    return found.join(recorded, "store_id", "inner").select(
        "store_id", F.col("v_county").alias("county"), F.col("v_town").alias("town"),
        F.col("v_village").alias("village"), "distance_m", agrees.alias("area_agrees"))


def candidate_sites(table: DataFrame, villages: DataFrame, hotspots: DataFrame,
                    radius_m: float = RADIUS_M) -> DataFrame:
    """Every village office with every brand, with population and competition around the office."""
    keys = ["county", "town", "village"]
    offices = villages.select(*keys, "population", F.col("office_lat").alias("lat"), F.col("office_lon").alias("lon"))
    hot = count_within(offices, hotspot_points(hotspots), keys, radius_m).withColumnRenamed("count", "hotspot_count")
    store_points = weighted_points(table, "lat", "lon", ["company"])
    by_company = (pairs_within(offices, store_points, radius_m).groupBy(*keys, "r_company")
                  .agg(F.sum("r_n").alias("n")))
    totals = by_company.groupBy(*keys).agg(F.sum("n").alias("all_stores"))
    brands = table.select(F.collect_set(F.struct("company", "format"))).scalar()
    has_point = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rows = offices.select(*keys, "population", has_point.alias("_has"), F.explode(brands).alias("b")).select(
        *keys, "population", "_has", "b.company", "b.format")
    own = by_company.select(*keys, F.col("r_company").alias("company"), F.col("n").alias("own_n"))
    out = rows.join(hot, keys, "left").join(totals, keys, "left").join(own, keys + ["company"], "left")
    zero = F.lit(0).cast("long")
    own_stores = F.when(F.col("_has"), F.coalesce(F.col("own_n"), zero))
    all_stores = F.when(F.col("_has"), F.coalesce(F.col("all_stores"), zero))
    return out.select(*keys, "company", "format", "population", "hotspot_count",
                      own_stores.cast("long").alias("own_stores"),
                      (all_stores - own_stores).cast("long").alias("rival_stores"))


# ----------------------------------------------------------------------------- model frame


def site_ratios(table: DataFrame, competitors: DataFrame) -> DataFrame:
    joined = table.select("store_id", "population", "weekday_day", "weekday_night").join(
        competitors, "store_id", "left")
    return joined.select(
        "store_id",
        F.try_divide(F.col("population").cast("double"), F.lit(1) + F.col("own_stores") + F.col("rival_stores"))
        .alias("people_per_store"),
        F.try_divide(F.col("rival_stores").cast("double"), F.lit(1) + F.col("own_stores"))
        .alias("competitive_pressure"),
        (F.col("weekday_day") - F.col("weekday_night")).alias("day_night_gap"))


SITE_SOURCES = ["stores", "area_fixes", "footfall", "village_income", "village_population", "village_spend", "store_geocodes", "rent_listings",
                "hotspots"]
MODEL_FEATURES = ["is_convenience", "people_per_store", "competitive_pressure", "day_night_gap", "log_rent",
                  "log_population", "median_income", "weekday_day", "invoice_sales_index", "hotspot_count",
                  "nearest_hotspot_m", "own_stores", "rival_stores"]


def model_frame(table: DataFrame, hotspots: DataFrame) -> DataFrame:
    """One model-ready row per store; opening-time counts and closed_on are never included."""
    competitors = competitor_counts(table)
    ratios = site_ratios(table, competitors)
    out = (table.join(ratios, "store_id", "left").join(hotspots_within(table, hotspots), "store_id", "left")
           .join(nearest_hotspot(table, hotspots), "store_id", "left").join(competitors, "store_id", "left"))
    return out.select(
        "store_id", (F.col("format") == "convenience").cast("int").alias("is_convenience"),
        "people_per_store", "competitive_pressure", "day_night_gap",
        log1p0("rent").alias("log_rent"), log1p0("population").alias("log_population"),
        "median_income", "weekday_day", "invoice_sales_index", "hotspot_count", "nearest_hotspot_m",
        "own_stores", "rival_stores", "is_operating")


def screen_features(table: DataFrame, max_cardinality: int = 50, leaky: tuple[str, ...] = ("closed_on",)) -> DataFrame:
    spark = table.sparkSession
    cols = [c for c in table.columns if c not in ("store_id", "is_operating")]
    counts = table.agg(*[F.count_distinct(c).alias(c) for c in cols]).first()
    rows = []
    for c in cols:
        n = int(counts[c])
        high = isinstance(table.schema[c].dataType, T.StringType) and n > max_cardinality
        leak = c in leaky
        rows.append((c, n, high, leak, high or leak))
    return spark.createDataFrame(rows, "column_name string, distinct_values bigint, high_cardinality boolean, "
                                       "leaky boolean, drop boolean")


def label_separation(frame: DataFrame, label: str = "is_operating") -> DataFrame:
    """Standardised mean difference and pooled t of each feature, open against closed."""
    feats = [c for c in frame.columns if c not in ("store_id", label)]
    opened, closed = F.col(label) == 1, F.col(label) == 0

    def stats(c: str) -> list[Column]:
        x = F.col(c).cast("double")
        return [F.count(F.when(opened, x)).alias(f"{c}__n1"), F.avg(F.when(opened, x)).alias(f"{c}__m1"),
                F.var_samp(F.when(opened, x)).alias(f"{c}__v1"), F.count(F.when(closed, x)).alias(f"{c}__n0"),
                F.avg(F.when(closed, x)).alias(f"{c}__m0"), F.var_samp(F.when(closed, x)).alias(f"{c}__v0")]

    wide = frame.agg(*[a for c in feats for a in stats(c)])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), *[F.col(f"{c}__{s}").alias(s) for s in ("n1", "m1", "v1", "n0", "m0", "v0")])
        for c in feats])).alias("r")).select("r.*")
    t, df = pooled_t(F.col("n1"), F.col("m1"), F.col("v1"), F.col("n0"), F.col("m0"), F.col("v0"))
    s2 = F.try_divide((F.col("n1") - 1) * F.col("v1") + (F.col("n0") - 1) * F.col("v0"), df.cast("double"))
    smd = F.try_divide(F.col("m1") - F.col("m0"), F.when(s2 > 0, F.sqrt(s2)))
    return long.select("feature", F.col("n1").alias("n_open"), F.col("m1").alias("mean_open"),
                       F.col("n0").alias("n_closed"), F.col("m0").alias("mean_closed"), smd.alias("smd"),
                       t.alias("t"))


# ----------------------------------------------------------------------------- jobs


def site_training_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole enrichment, written as the store training table."""
    state = source_state(spark, data_dir, ["stores", *LOOKUPS])
    return write_table(training_table(spark, data_dir), "site_training_table", state=state)


def site_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored store training table; written first if one of its sources has changed since."""
    state = source_state(spark, data_dir, ["stores", *LOOKUPS])
    return stored_table(spark, "site_training_table", state, lambda: site_training_table_job(spark, data_dir))


def join_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit(read_table(spark, data_dir, "stores"), load_lookups(spark, data_dir))


def hotspots_within_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots_within(training_table(spark, data_dir), read_table(spark, data_dir, "hotspots"))


def nearest_hotspot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_hotspot(training_table(spark, data_dir), read_table(spark, data_dir, "hotspots"))


def competitor_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return competitor_counts(training_table(spark, data_dir))


def competitors_at_opening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return competitors_at_opening(training_table(spark, data_dir))


def locate_stores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate_stores(training_table(spark, data_dir), read_table(spark, data_dir, "village_population"))


def candidate_sites_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidate_sites(site_training_table(spark, data_dir), read_table(spark, data_dir, "village_population"),
                           read_table(spark, data_dir, "hotspots"))


def site_ratios_job(spark: SparkSession, data_dir: str) -> DataFrame:
    table = training_table(spark, data_dir)
    return site_ratios(table, competitor_counts(table))


def site_model_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model-ready store table and return it."""
    state = source_state(spark, data_dir, SITE_SOURCES)
    # several joins read the enriched stores: stored once, their seven lookups aren't joined anew for each
    frame = model_frame(site_training_table(spark, data_dir), read_table(spark, data_dir, "hotspots"))
    return write_table(frame, "site_model_frame", state=state)


def site_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model-ready store table; written first if one of its sources has changed since."""
    state = source_state(spark, data_dir, SITE_SOURCES)
    return stored_table(spark, "site_model_frame", state, lambda: site_model_frame_job(spark, data_dir))


def screen_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return screen_features(training_table(spark, data_dir))


def label_separation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_separation(site_model_frame(spark, data_dir))
