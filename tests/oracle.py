"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return str(x)
    if isinstance(x, (int, float, Decimal)):
        f = float(x)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        if abs(f) < 1e6:
            r = round(f, 6)
            return f"{0.0 if r == 0 else r:.6f}"
        return f"{f:.9g}"
    if isinstance(x, dt.datetime):
        return x.replace(tzinfo=None).isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    if isinstance(x, (list, tuple)):
        return "[" + ",".join(_norm(v) for v in x) + "]"
    if isinstance(x, dict):
        return "{" + ",".join(f"{k}:{_norm(v)}" for k, v in sorted(x.items())) + "}"
    return str(x)


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """(equal, message) after normalising values and sorting rows."""
    got_cols = list(spark_df.columns)
    got = normalise(spark_df.collect())
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = normalise(res.fetchall())
    if got_cols != want_cols:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        if g != w:
            return False, f"first differing row {i}: {g} vs {w}"
    return True, f"{len(got)} rows equal"
