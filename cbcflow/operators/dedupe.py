"""Keeping one row per key, chosen by an ordering, with map-side combining.

`max(struct(order..., row))` per key is a partial aggregate: each task keeps
only its best row per key before the shuffle, so a key holding a third of
all rows costs one row per task on the wire instead of a third of the data
in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column],
                   largest: bool = True) -> DataFrame:
    """One row per key: the row whose `order` tuple is largest (or smallest).

    All columns are copied unchanged. Ties on the whole tuple pick the row
    whose remaining columns compare largest, so the choice is deterministic.
    """
    cols = df.columns
    payload = F.struct(*[F.col(c) for c in cols]).alias("row")
    best = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], payload)
    agg = F.max(best) if largest else F.min(best)
    return df.groupBy(*keys).agg(agg.alias("_best")).select(
        *[F.col(f"_best.row.{c}").alias(c) for c in cols]
    )
