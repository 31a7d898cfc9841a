"""Exact percentiles with linear interpolation, without gathering a column in one place.

Spark's exact ``percentile`` keeps every value of a group in one aggregation buffer,
so a global median would pull the whole column into one task. Here an approximate
quantile sketch (which combines map-side) brackets each wanted rank, one counting
pass places the brackets, and only the distinct values inside the brackets, with
their counts, reach the driver. A bracket holds a fixed small share of the rows,
set by the sketch's accuracy, and repeated values collapse into one row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 100_000
MAX_BRACKET_VALUES = 1_000_000


def exact_percentiles(df: DataFrame, column: str, probs: Sequence[float],
                      accuracy: int = ACCURACY) -> list[float | None]:
    """Percentiles at position p(n - 1) of the sorted non-null values, interpolated
    linearly between the two neighbouring order statistics (p = 0.5 is the median:
    the middle value or the mean of the two middle values). None when n is 0."""
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    n = values.count()
    if n == 0:
        return [None for _ in probs]
    ranks: list[int] = []
    for p in probs:
        lo = math.floor(p * (n - 1))
        ranks += [lo, min(lo + 1, n - 1)]
    picked = _order_statistics(values, n, sorted(set(ranks)), accuracy)
    out = []
    for p in probs:
        pos = p * (n - 1)
        lo = math.floor(pos)
        a, b = picked[lo], picked[min(lo + 1, n - 1)]
        out.append(a + (b - a) * (pos - lo))
    return out


def _order_statistics(values: DataFrame, n: int, ranks: list[int], accuracy: int) -> dict[int, float]:
    """Values at 0-based ranks of the sorted column, exactly."""
    found: dict[int, float] = {}
    slack = 2.0 / accuracy
    pending = list(ranks)
    while pending:
        shares = [r / max(n - 1, 1) for r in pending]
        bounds = []
        for s in shares:
            bounds += [max(0.0, s - slack), min(1.0, s + slack)]
        approx = values.agg(F.percentile_approx("x", bounds, accuracy).alias("q")).first()["q"]
        brackets = [(float(approx[2 * i]), float(approx[2 * i + 1])) for i in range(len(pending))]
        below = values.agg(*[F.count_if(F.col("x") < F.lit(lo)).alias(f"b{i}")
                             for i, (lo, _) in enumerate(brackets)]).first()
        inside = F.lit(False)
        for lo, hi in brackets:
            inside = inside | F.col("x").between(lo, hi)
        counts = values.where(inside).groupBy("x").count()
        if counts.count() > MAX_BRACKET_VALUES:
            accuracy *= 10
            slack /= 10
            continue
        rows = sorted((r["x"], r["count"]) for r in counts.collect())
        retry = []
        for i, rank in enumerate(pending):
            lo, hi = brackets[i]
            seen = below[f"b{i}"]
            value = None
            if seen <= rank:
                for x, c in rows:
                    if x < lo or x > hi:
                        continue
                    seen += c
                    if rank < seen:
                        value = x
                        break
            if value is None:
                retry.append(rank)
            else:
                found[rank] = value
        if retry and slack >= 1.0:
            raise RuntimeError("percentile bracket did not converge")
        pending = retry
        slack *= 4
    return found


def clip(c: Column, low: float | None, high: float | None) -> Column:
    """min(max(x, low), high), keeping NULL as NULL (``least``/``greatest`` skip NULLs)."""
    v = c.cast("double")
    if low is not None:
        v = F.greatest(v, F.lit(low))
    if high is not None:
        v = F.least(v, F.lit(high))
    return F.when(c.isNotNull(), v)
