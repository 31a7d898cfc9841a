"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9,
                        abs_: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"
    a = actual.copy()
    e = expected.copy()
    for k in key:
        a[k] = a[k].map(lambda v: "\x00" if _norm(v) is None else str(_norm(v)))
        e[k] = e[k].map(lambda v: "\x00" if _norm(v) is None else str(_norm(v)))
    a = a.sort_values(key).reset_index(drop=True)
    e = e.sort_values(key).reset_index(drop=True)
    assert a[key].equals(e[key]), "keys differ"
    bad = []
    for col in actual.columns:
        for i, (x, y) in enumerate(zip(a[col], e[col])):
            if not _same(x, y, rel, abs_):
                bad.append((col, a.loc[i, key].tolist(), x, y))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def spark_pandas(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)
