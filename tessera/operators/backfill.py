"""Filling a table's missing blocks from a lookup, and auditing a join before it runs.

``backfill`` is the one operator behind every enrichment step of the site study. If a
row matches the lookup and its guard holds, *all* assigned columns take the lookup's
values (nulls included); other rows are unchanged, and the row count never changes.
Per-column ``coalesce`` would be wrong: a block is replaced as a whole.

The lookup is first reduced to one row per key (the greatest by its assigned values
in listed order, nulls lowest), so the left join cannot duplicate rows. The
reduction is a map-side-combined ``max`` over a struct, and the left join's
strategy is left to adaptive execution, which broadcasts the reduced lookup only
when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Pair = tuple[str, str]


def reduce_lookup(lookup: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per non-null key: the greatest row by ``values`` in order (nulls lowest)."""
    complete = lookup
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    best = F.max(F.struct(*[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])).alias("_best")
    reduced = complete.groupBy(*keys).agg(best)
    return reduced.select(*keys, *[F.col(f"_best.v{i}").alias(v) for i, v in enumerate(values)])


def backfill(target: DataFrame, lookup: DataFrame, on: Sequence[Pair], assign: Sequence[Pair],
             guard: Callable[[Callable[[str], Column]], Column]) -> DataFrame:
    """Replace the ``assign`` block of matching rows whose guard holds.

    ``on`` pairs (target column, lookup column); ``assign`` pairs (target column,
    lookup column). ``guard`` receives an accessor for the target's current columns.
    """
    lookup_keys = [lk for _, lk in on]
    lookup_values = [lv for _, lv in assign]
    reduced = reduce_lookup(lookup, lookup_keys, lookup_values)
    renamed = reduced.select(*[F.col(lk).alias(f"_k_{i}") for i, (_, lk) in enumerate(on)],
                             *[F.col(lv).alias(f"_n_{i}") for i, (_, lv) in enumerate(assign)],
                             F.lit(True).alias("_matched"))
    cond = None
    for i, (tk, _) in enumerate(on):
        c = target[tk] == renamed[f"_k_{i}"]
        cond = c if cond is None else cond & c
    joined = target.join(renamed, cond, "left")
    replace = F.coalesce(F.col("_matched"), F.lit(False)) & F.coalesce(guard(lambda c: target[c]), F.lit(False))
    new_cols = {tc: F.when(replace, F.col(f"_n_{i}").cast(target.schema[tc].dataType)).otherwise(target[tc])
                for i, (tc, _) in enumerate(assign)}
    return joined.select(*[new_cols.get(c, target[c]).alias(c) for c in target.columns])


def any_null(cols: Sequence[str]) -> Callable[[Callable[[str], Column]], Column]:
    def guard(get):
        out = None
        for c in cols:
            out = get(c).isNull() if out is None else out | get(c).isNull()
        return out
    return guard


def null_or_zero(col: str) -> Callable[[Callable[[str], Column]], Column]:
    return lambda get: get(col).isNull() | (get(col) == 0)


def any_equals(cols: Sequence[str], value: str) -> Callable[[Callable[[str], Column]], Column]:
    def guard(get):
        out = None
        for c in cols:
            out = (get(c) == value) if out is None else out | (get(c) == value)
        return out
    return guard


def join_audit(name: str, target: DataFrame, lookup: DataFrame, on: Sequence[Pair]) -> DataFrame:
    """Duplicate keys, matched and unmatched rows, and the row count of a plain inner join.

    The join's row count is computed from key multiplicities, never by running it.
    """
    tkeys = [t for t, _ in on]
    lkeys = [lk for _, lk in on]
    complete = lookup
    for k in lkeys:
        complete = complete.where(F.col(k).isNotNull())
    key_counts = complete.groupBy(*lkeys).agg(F.count(F.lit(1)).alias("_n"))
    renamed = key_counts.select(*[F.col(lk).alias(f"_k_{i}") for i, lk in enumerate(lkeys)], "_n")
    cond = None
    for i, tk in enumerate(tkeys):
        c = target[tk] == renamed[f"_k_{i}"]
        cond = c if cond is None else cond & c
    matched = target.select(*tkeys).join(renamed, cond, "left").agg(
        F.count_if(F.col("_n").isNotNull()).alias("stores_matched"),
        F.count_if(F.col("_n").isNull()).alias("stores_unmatched"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("join_rows"))
    return matched.select(
        F.lit(name).alias("lookup"),
        lookup.select(F.count(F.lit(1))).scalar().alias("lookup_rows"),
        key_counts.select(F.count(F.lit(1))).scalar().alias("distinct_keys"),
        key_counts.select(F.count_if(F.col("_n") > 1)).scalar().alias("duplicate_keys"),
        "stores_matched", "stores_unmatched", "join_rows")
