"""Lineage entries describing a table: columns, types, key flags and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINEAGE_SCHEMA = ("table_name string, column_name string, position int, data_type string, "
                  "is_key boolean, row_count bigint, null_count bigint")


def describe_table(df: DataFrame, table_name: str, keys: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per column of `df`, with the row count and NULL count (NaN is not NULL).

    All counts come from a single aggregate pass; only that one row reaches
    the driver.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_z{i}") for i, c in enumerate(cols)],
    ).first()
    rows = [
        (table_name, c, i + 1, df.schema[c].dataType.simpleString(), c in keys,
         int(counts["_n"]), int(counts[f"_z{i}"]))
        for i, c in enumerate(cols)
    ]
    return df.sparkSession.createDataFrame(rows, LINEAGE_SCHEMA)
