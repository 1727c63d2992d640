"""Table extents and value counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bound(value) -> Column:
    """A bound as a timestamp without zone; whole numbers are milliseconds since 1970 in UTC."""
    if isinstance(value, int) or (isinstance(value, str) and value.strip().lstrip("-").isdigit()):
        value = (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(value))).isoformat(" ")
    return F.lit(value).cast("timestamp_ntz")


def time_filter(df: DataFrame, time_col: str, start=None, end=None) -> DataFrame:
    """Keep start <= time <= end; no filter at all if either bound is empty, "0" or NULL.

    Bounds are timestamps, their text, or milliseconds since 1970 (UTC). The range reaches the Parquet scan as pushed filters.
    """
    def unset(v):
        return v is None or (isinstance(v, str) and v.strip() in ("", "0")) or v == 0

    if unset(start) or unset(end):
        return df
    c = F.col(time_col)
    return df.filter((c >= _bound(start)) & (c <= _bound(end)))


def table_extent(df: DataFrame, table_name: str, time_col: str, start=None, end=None) -> DataFrame:
    """One row: table_name, row_count, min_time, max_time after the time filter."""
    kept = time_filter(df, time_col, start, end)
    return kept.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.min(time_col).alias("min_time"),
        F.max(time_col).alias("max_time"),
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """column_name, value, n for every distinct raw value (NULL is one group)."""
    out = None
    for c in cols:
        part = df.groupBy(F.col(c).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("n")).select(F.lit(c).alias("column_name"), "value", "n")
        out = part if out is None else out.unionByName(part)
    return out
