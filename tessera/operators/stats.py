"""Statistical inference on Spark: moments are aggregated on the cluster, and only
results sized by the number of terms or groups are finished on the driver.

Spark SQL has no t, chi-square or normal tail function. The tails here are computed
directly (never as ``1 - cdf``), so p-values such as 1e-205 survive; they run as
vectorised pandas UDFs over the few result rows.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# ----------------------------------------------------------------------------- tails


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), evaluated in log space so tiny values do not underflow early."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or df <= 0:
        return float("nan")
    x = df / (df + t * t)
    # The two-sided tail equals I_x(df/2, 1/2), which is the small branch for large |t|.
    a, b = df / 2.0, 0.5
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
                 if 0.0 < x < 1.0 else None)
    if log_front is None:
        return 1.0 if x >= 1.0 else 0.0
    if x < (a + 1.0) / (a + b + 2.0):
        return min(1.0, math.exp(log_front) * _betacf(a, b, x) / a)
    return min(1.0, 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b)


def _gamma_series(a: float, x: float) -> float:
    total = term = 1.0 / a
    ap = a
    for _ in range(100000):
        ap += 1.0
        term *= x / ap
        total += term
        if abs(term) < abs(total) * 1e-16:
            break
    return total


def _gamma_cf(a: float, x: float) -> float:
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 100000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def chi2_upper_p(stat: float, df: float) -> float:
    """P(X >= stat) for a chi-square variable with ``df`` degrees of freedom."""
    if stat is None or df is None or math.isnan(stat) or df <= 0:
        return float("nan")
    if stat <= 0:
        return 1.0
    a, x = df / 2.0, stat / 2.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        return max(0.0, 1.0 - math.exp(log_front) * _gamma_series(a, x))
    return math.exp(log_front) * _gamma_cf(a, x)


def _vectorise(fn, *series: pd.Series) -> pd.Series:
    out = [None if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals) else fn(*vals)
           for vals in zip(*series)]
    return pd.Series(out, dtype="float64")


@pandas_udf(T.DoubleType())
def normal_p_udf(z: pd.Series) -> pd.Series:
    return _vectorise(normal_two_sided_p, z)


@pandas_udf(T.DoubleType())
def student_t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(student_t_two_sided_p, t, df.astype("float64"))


@pandas_udf(T.DoubleType())
def chi2_p_udf(stat: pd.Series, df: pd.Series) -> pd.Series:
    return _vectorise(chi2_upper_p, stat, df.astype("float64"))


# ----------------------------------------------------------------------------- moments


def pooled_t(n1: Column, m1: Column, v1: Column, n0: Column, m0: Column, v0: Column) -> tuple[Column, Column]:
    """Pooled two-sample t and its degrees of freedom from group moments."""
    df = n1 + n0 - F.lit(2)
    s2 = F.try_divide((n1 - 1) * v1 + (n0 - 1) * v0, df.cast("double"))
    se = F.sqrt(s2 * (F.lit(1.0) / n1 + F.lit(1.0) / n0))
    return F.try_divide(m1 - m0, F.when(se > 0, se)), df


def least_squares_line(x: str, y: str) -> list[Column]:
    """Aggregates giving slope, intercept and r2 of y on x (NULL where undefined)."""
    sxx = F.var_samp(x)
    syy = F.var_samp(y)
    sxy = F.covar_samp(y, x)
    slope = F.try_divide(sxy, F.when(sxx > 0, sxx))
    intercept = F.avg(y) - slope * F.avg(x)
    r2 = F.try_divide(sxy * sxy, F.when((sxx > 0) & (syy > 0), sxx * syy))
    return [slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2")]


def centred_gram(df: DataFrame, cols: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, means and the covariance matrix of ``cols`` over complete rows.

    One aggregation; the result is k + k(k+1)/2 numbers, whatever the row count.
    """
    complete = df.where(reduce(lambda acc, c: acc & F.col(c).isNotNull(), cols, F.lit(True)))
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"c{i}_{j}"))
    row = complete.agg(*aggs).first()
    k = len(cols)
    means = np.array([row[f"m{i}"] or 0.0 for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"c{i}_{j}"] or 0.0
    return int(row["n"]), means, cov


def vif_from_cov(cov: np.ndarray) -> list[tuple[float | None, float | None]]:
    """(r2, vif) of each variable regressed on the others, from their covariance."""
    out = []
    k = cov.shape[0]
    for j in range(k):
        others = [i for i in range(k) if i != j]
        syy = cov[j, j]
        if syy <= 0:
            out.append((None, None))
            continue
        beta, *_ = np.linalg.lstsq(cov[np.ix_(others, others)], cov[others, j], rcond=None)
        r2 = float(cov[j, others] @ beta / syy)
        r2 = min(max(r2, 0.0), 1.0)
        out.append((r2, None if r2 >= 1.0 - 1e-12 else 1.0 / (1.0 - r2)))
    return out
