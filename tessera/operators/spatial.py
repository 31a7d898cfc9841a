"""Distance joins on latitude/longitude columns, as grid equi-joins.

A bare distance predicate between two tables plans as a nested loop. Here the globe is cut
into bands of latitude at least one radius high, and each band into cells wide enough for
its own latitude and that of its neighbours. One side is copied to the three nearest cells of its
own band and of the bands above and below (wrapping at the antimeridian), and the join is an
equi-join on the cell followed by the exact haversine filter. Any pair within the radius
shares a cell, so the result is exact; the candidate pairs are a small constant multiple
of the true pairs. A point with a wrong latitude, such as swapped coordinates, widens only
the cells of its own band.

Points at identical coordinates are pre-aggregated into weighted points before the
join, so a place holding a large share of all rows does not square the work.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import EARTH_RADIUS_M, distance_m
from tessera.session import shared_dir


def band_height(radius_m: float) -> float:
    """Height in degrees of a band of latitude for searches within ``radius_m``."""
    return math.degrees(radius_m / EARTH_RADIUS_M) * 1.000001


def band(lat: str, height: float) -> Column:
    return F.floor((F.col(lat) + F.lit(90.0)) / F.lit(height)).cast("long")


def cells_in_band(number: Column, radius_m: float, height: float) -> Column:
    """How many equal cells of longitude band ``number`` has: each spans the longitudes that two
    points within the radius can lie apart there or one band on. 1 if that leaves fewer than 3."""
    highest = F.greatest(F.abs((number - 1) * height - 90.0), F.abs((number + 2) * height - 90.0))
    narrowest = F.cos(F.radians(F.least(highest, F.lit(90.0))))
    half = math.sin(min(radius_m / EARTH_RADIUS_M, math.pi) / 2)
    width = F.degrees(2 * F.asin(F.least(F.lit(1.0), F.lit(half) / F.greatest(narrowest, F.lit(1e-12))))) * 1.000001
    cells = F.floor(F.lit(360.0) / width)
    return F.when(cells >= 3, cells).otherwise(1).cast("long")


def cell_in_band(lon: str, cells: Column, shift: int = 0) -> Column:
    """The cell of a longitude among ``cells`` of its band, or one ``shift`` cells further on."""
    return F.pmod(F.floor((F.col(lon) + F.lit(180.0)) * cells / F.lit(360.0)).cast("long") + shift, cells)


def pairs_within(left: DataFrame, right: DataFrame, radius_m: float, left_lat: str = "lat", left_lon: str = "lon",
                 right_lat: str = "r_lat", right_lon: str = "r_lon") -> DataFrame:
    """All (left row, right row) pairs at most ``radius_m`` apart, with ``distance_m``.

    Rows without coordinates never pair. Column names of the two sides must differ.
    """
    left = left.where(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull())
    right = right.where(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull())
    height = band_height(radius_m)
    lc = (left.withColumn("_band", band(left_lat, height)).withColumn("_cells", cells_in_band(F.col("_band"), radius_m, height))
          .withColumn("_cell", cell_in_band(left_lon, F.col("_cells"))).drop("_cells"))
    near = F.explode(F.array_distinct(F.array(*[cell_in_band(right_lon, F.col("_cells"), d) for d in (-1, 0, 1)])))
    rc = (right.withColumn("_band", F.explode(F.array(*[band(right_lat, height) + d for d in (-1, 0, 1)])))
          .withColumn("_cells", cells_in_band(F.col("_band"), radius_m, height)).withColumn("_cell", near).drop("_cells"))
    joined = lc.join(rc, ["_band", "_cell"], "inner").drop("_band", "_cell")
    d = distance_m(F.col(left_lat), F.col(left_lon), F.col(right_lat), F.col(right_lon))
    return joined.withColumn("distance_m", d).where(F.col("distance_m") <= F.lit(radius_m))


def weighted_points(df: DataFrame, lat: str, lon: str, by: Sequence[str] = (), prefix: str = "r_") -> DataFrame:
    """Identical (coordinates, by...) rows collapsed into one point with a count ``<prefix>n``."""
    return (df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
            .groupBy(F.col(lat).alias(f"{prefix}lat"), F.col(lon).alias(f"{prefix}lon"),
                     *[F.col(b).alias(f"{prefix}{b}") for b in by])
            .agg(F.count(F.lit(1)).alias(f"{prefix}n")))


def nearest(left: DataFrame, right: DataFrame, key: str, order: Sequence[str], start_radius_m: float = 500.0,
            left_lat: str = "lat", left_lon: str = "lon", right_lat: str = "r_lat", right_lon: str = "r_lon") -> DataFrame:
    """For each left row (unique ``key``), the nearest right row; ties by ``order``.

    Searches a radius, accepts a nearest match only if it lies within that radius
    (then nothing outside can be nearer), doubles the radius for the rest and repeats.
    Returns ``key``, ``distance_m`` and the ``order`` columns of the chosen right row.
    """
    spark = left.sparkSession
    shared_dir(spark)
    todo = left.where(F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull()).select(key, left_lat, left_lon)
    right = right.where(F.col(right_lat).isNotNull() & F.col(right_lon).isNotNull())
    if right.isEmpty():
        return spark.createDataFrame([], _nearest_schema(left, right, key, order))
    found = []
    radius = start_radius_m
    while True:
        best = F.min(F.struct(F.col("distance_m"), *[F.col(o) for o in order])).alias("_b")
        hits = (pairs_within(todo, right, radius, left_lat, left_lon, right_lat, right_lon)
                .groupBy(key).agg(best)
                .select(key, F.col("_b.distance_m").alias("distance_m"), *[F.col(f"_b.{o}").alias(o) for o in order])
                .checkpoint())
        found.append(hits)
        todo = todo.join(hits.select(key), key, "left_anti").checkpoint()
        if todo.isEmpty() or radius >= math.pi * EARTH_RADIUS_M:
            break
        radius *= 4.0
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return out


def _nearest_schema(left: DataFrame, right: DataFrame, key: str, order: Sequence[str]):
    from pyspark.sql import types as T
    fields = [left.schema[key], T.StructField("distance_m", T.DoubleType())] + [right.schema[o] for o in order]
    return T.StructType(fields)


def count_within(left: DataFrame, points: DataFrame, keys: Sequence[str], radius_m: float, weight: str = "r_n",
                 extra: Sequence[tuple[str, Column]] = (), left_lat: str = "lat", left_lon: str = "lon") -> DataFrame:
    """Per left row (unique, non-null ``keys``): weighted count of points within the radius,
    plus ``extra`` weighted counts of pairs meeting a condition over both sides' columns.

    0 where there are none; NULL for a left row without coordinates.
    """
    keys = list(keys)
    pairs = pairs_within(left, points, radius_m, left_lat, left_lon)
    aggs = [F.sum(weight).alias("_all")] + [F.sum(F.when(cond, F.col(weight)).otherwise(0)).alias(name)
                                            for name, cond in extra]
    counts = pairs.groupBy(*keys).agg(*aggs)
    has_point = F.col(left_lat).isNotNull() & F.col(left_lon).isNotNull()
    base = left.select(*keys, has_point.alias("_has"))
    out = base.join(counts, keys, "left")
    cols = [F.when(F.col("_has"), F.coalesce(F.col("_all"), F.lit(0))).cast("long").alias("count")]
    cols += [F.when(F.col("_has"), F.coalesce(F.col(name), F.lit(0))).cast("long").alias(name) for name, _ in extra]
    return out.select(*keys, *cols)
