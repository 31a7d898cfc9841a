"""Column expressions shared by the jobs. All are built-in Spark expressions, so they
stay inside whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8  # mean Earth radius in metres used for great-circle distances


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_param_int(params: Column | str, key: str) -> Column:
    """int_value of the first parameter named ``key``; NULL when absent.

    A higher-order ``filter`` over the array needs no join or shuffle, and ``get``
    (unlike ``[0]``) returns NULL on an empty result under ANSI mode.
    """
    first = F.get(F.filter(col_(params), lambda p: p["key"] == F.lit(key)), 0)
    return first["value"]["int_value"]


def parse_event_date(c: Column | str) -> Column:
    """``yyyyMMdd`` shard text to a date."""
    return F.to_date(col_(c), "yyyyMMdd")


def safe_ratio(a: Column | str, b: Column | str, scale: int | None = None) -> Column:
    """a / b, NULL for a zero or NULL divisor, optionally rounded."""
    r = F.try_divide(col_(a).cast("double"), col_(b).cast("double"))
    return F.round(r, scale) if scale is not None else r


def indicator(cond: Column) -> Column:
    """1 if true; 0 if false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def log1p0(c: Column | str) -> Column:
    """ln(1 + x) with NULL taken as 0."""
    return F.log1p(F.coalesce(col_(c).cast("double"), F.lit(0.0)))


def round_half_up(x: Column | str, places: int = 2) -> Column:
    """Round a non-negative double half up, robust to binary representation error.

    ``round`` on a double such as 0.145 (stored as 0.14499...) rounds down in some
    engines; adding a relative epsilon before flooring makes decimal halves round up.
    """
    scale = 10.0 ** places
    v = col_(x).cast("double")
    return F.floor(v * F.lit(scale) + F.lit(0.5) + F.lit(1e-9)) / F.lit(scale)


def per_session_seconds(total_ms: Column | str, sessions: Column | str) -> Column:
    """total_ms / 1000 / sessions rounded half up to 2 places in exact integer arithmetic;
    NULL when there is no session."""
    ms = col_(total_ms).cast("long")
    n = col_(sessions).cast("long")
    q = F.floor((ms + F.lit(5) * n) / (F.lit(10) * n))
    return F.when(n > 0, q.cast("double") / F.lit(100.0))


def encode_binary(c: Column | str, yes: str = "Yes", no: str = "No") -> Column:
    """Exactly ``yes`` is 1, exactly ``no`` is 0, anything else NULL."""
    v = col_(c)
    return F.when(v == F.lit(yes), F.lit(1)).when(v == F.lit(no), F.lit(0))


def count_flags(cols: list[str], value: str = "Yes") -> Column:
    """How many of ``cols`` equal ``value`` exactly; NULL counts as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).eqNullSafe(F.lit(value)).cast("int")
    return total.cast("int")


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))


def unit_hash(*parts: Column) -> Column:
    """A reproducible uniform number in [0, 1) from the md5 of the parts joined by ':'.

    The same inputs give the same value on any partitioning or engine that has md5.
    """
    text = F.concat_ws(":", *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2 ** 32))


def row_hashes(columns: list[str]) -> list[Column]:
    """Two hashes (192 bits) that are equal only for rows equal in every column.

    They are taken from the row's JSON text with all nulls written out: Spark's own hash
    functions skip nulls, so rows that differ in where a null or an empty item stands would
    share their hashes.
    """
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
    return [F.xxhash64(text).alias("_h1"), F.md5(text).alias("_h2")]


def normal_quantile(p: float) -> float:
    from statistics import NormalDist
    return NormalDist().inv_cdf(p)


def degrees_lat_for(metres: float) -> float:
    return math.degrees(metres / EARTH_RADIUS_M)
