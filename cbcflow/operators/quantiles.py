"""Exact order statistics without collecting the values.

`median`/`percentile` hold every distinct value of a group in memory. Here
the range of the column is cut into equal-width bins, one small aggregate
counts the rows per bin, and only the bin holding the wanted rank is kept;
after a few rounds that bin is small (or holds one repeated value) and is
ranked directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.functions.missing import nan_to_null


def values_at_ranks(df: DataFrame, col: str, ranks: list[int], bins: int = 1024,
                    small: int = 200_000, max_rounds: int = 8) -> dict[int, float]:
    """The values at the given 1-based ascending ranks among non-missing `col`."""
    base = df.select(nan_to_null(col).alias("v")).filter(F.col("v").isNotNull())
    return _select(base, sorted(set(ranks)), 0, bins, small, max_rounds)


def _select(part: DataFrame, ranks: list[int], below: int, bins: int, small: int,
            rounds_left: int) -> dict[int, float]:
    st = part.agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("mn"), F.max("v").alias("mx")).first()
    n, mn, mx = st["n"], st["mn"], st["mx"]
    if mn == mx:
        return {k: float(mn) for k in ranks}
    if n <= small or rounds_left == 0:
        wanted = [k - below for k in ranks]
        w = Window.orderBy("v")
        got = part.withColumn("_r", F.row_number().over(w)).filter(F.col("_r").isin(wanted)).collect()
        by_rank = {r["_r"]: float(r["v"]) for r in got}
        return {k: by_rank[k - below] for k in ranks}
    width = (mx - mn) / bins
    b = F.least(F.floor((F.col("v") - F.lit(mn)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = sorted((r[0], r[1]) for r in part.groupBy(b.alias("b")).count().collect())
    out: dict[int, float] = {}
    groups: dict[int, tuple[int, list[int]]] = {}
    run = below
    for bin_id, c in counts:
        hits = [k for k in ranks if run < k <= run + c]
        if hits:
            groups[bin_id] = (run, hits)
        run += c
    for bin_id, (start, hits) in groups.items():
        out.update(_select(part.filter(b == bin_id), hits, start, bins, small, rounds_left - 1))
    return out


def exact_median(df: DataFrame, col: str) -> float | None:
    """The exact median (mean of the two middle values when the count is even)."""
    m = df.select(nan_to_null(col).alias("v")).filter(F.col("v").isNotNull()).count()
    if m == 0:
        return None
    k1, k2 = (m + 1) // 2, m // 2 + 1
    vals = values_at_ranks(df, col, [k1, k2])
    return (vals[k1] + vals[k2]) / 2.0
