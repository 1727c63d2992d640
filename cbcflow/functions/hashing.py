"""Repeatable pseudo-random numbers from keys, independent of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed, key: Column | str) -> Column:
    """u(seed, key) in [0, 1): the first 8 hex digits of md5("seed:key") / 2^32.

    The key is rendered in decimal, so the same value gives the same draw in
    any engine; rows with one key always get one draw.
    """
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long") / F.lit(4294967296.0)


def unit_hash_sql(seed, key_sql: str) -> str:
    """The same draw as DuckDB SQL text, for oracle queries."""
    return f"(('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0)"
