"""The stored label dictionary: codes that training and serving share.

The dictionary only grows. A label that was never seen gets the next free code;
codes that models and tables already use never change. Each growth is one file,
so a stopped write leaves the dictionary as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cbcflow.sources.sinks import path_exists

CODES_SCHEMA = "label string, code double"


def read_label_codes(spark: SparkSession, path: str) -> dict[str, float]:
    """The code of each label in the dictionary at `path`; empty if there is none yet."""
    return dict(map(tuple, spark.read.schema(CODES_SCHEMA).parquet(path).collect())) if path_exists(spark, path) else {}


def grow_label_codes(counts: DataFrame, path: str) -> dict[str, float]:
    """Give the labels of `counts` (label, n) that have no code the next ones, by n descending, then label.

    Returns the whole dictionary, which has one entry per class.
    """
    spark = counts.sparkSession
    codes = read_label_codes(spark, path)
    new = sorted((-r["n"], r["label"]) for r in counts.collect() if r["label"] not in codes)
    if new:
        free = int(max(codes.values(), default=-1)) + 1
        rows = [(label, float(free + i)) for i, (_, label) in enumerate(new)]
        spark.createDataFrame(rows, CODES_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        codes |= dict(rows)
    return codes


def codes_table(spark: SparkSession, codes: dict[str, float]) -> DataFrame:
    """The dictionary as a table of label, code."""
    return spark.createDataFrame(list(codes.items()), CODES_SCHEMA)
