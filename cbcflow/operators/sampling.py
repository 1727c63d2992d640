"""Splits and samples drawn from a seeded key hash, so they do not depend on
partitioning, row order or task retries (unlike `randomSplit` / `sample`)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.functions.hashing import unit_hash
from cbcflow.sources.workspace import new_run_dir


def hash_split(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42,
               tag_col: str = "dataset_type") -> DataFrame:
    """Tag rows "test" when u(seed, key) < fraction, else "train"; one side per key."""
    u = unit_hash(seed, key)
    return df.withColumn(tag_col, F.when(u < fraction, "test").otherwise("train"))


def bernoulli_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """Rows whose u(seed, key) < fraction; membership depends only on the key."""
    return df.filter(unit_hash(seed, key) < fraction)


def smallest_by(df: DataFrame, n: int, order: list) -> DataFrame:
    """The min(n, rows) rows first in `order` (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)


def sample_exact_n(df: DataFrame, key: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) rows without replacement: smallest u(seed, key), ties by key."""
    u = unit_hash(seed, key)
    return smallest_by(df.withColumn("_u", u), n, [F.col("_u"), F.col(key)]).drop("_u")


def first_rows_by_key(df: DataFrame, key: str, n: int = 500) -> DataFrame:
    """The min(n, rows) rows with the smallest key, the same however partitioned."""
    return smallest_by(df, n, [F.col(key)])


def exact_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 0,
                     tag_col: str = "dataset_type", rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Exactly ceil(test_size * n) rows tagged "test": the first by (u(seed, key), key).

    The cut-off is found without a global sort: u is split into equal-width
    buckets, bucket counts (a small aggregate) locate the bucket holding the
    cut-off, and only that bucket is ranked by a window. The input is read
    several times, so it is first written to the shared working folder.
    """
    path = new_run_dir(df.sparkSession, "split-input")
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    n = df.count()
    n_test = math.ceil(test_size * n)
    u = unit_hash(seed, key)
    n_buckets = max(1, min(1_000_000, math.ceil(n / max(1, rows_per_bucket)) * 16))
    x = df.withColumn("_u", u).withColumn(
        "_ub", F.least(F.floor(F.col("_u") * n_buckets), F.lit(n_buckets - 1)).cast("long"))
    counts = sorted((r[0], r[1]) for r in x.groupBy("_ub").count().collect())
    before, cut_bucket, need = 0, None, 0
    for b, c in counts:
        if before + c >= n_test:
            cut_bucket, need = b, n_test - before
            break
        before += c
    if n_test == 0 or cut_bucket is None:
        tag = F.lit("test") if n_test >= n and n > 0 else F.lit("train")
        return x.withColumn(tag_col, tag).drop("_u", "_ub")
    edge = x.filter(F.col("_ub") == cut_bucket).withColumn(
        "_r", F.row_number().over(Window.orderBy(F.col("_u"), F.col(key))))
    edge = edge.withColumn(tag_col, F.when(F.col("_r") <= need, "test").otherwise("train")).drop("_r")
    rest = x.filter(F.col("_ub") != cut_bucket).withColumn(
        tag_col, F.when(F.col("_ub") < cut_bucket, "test").otherwise("train"))
    return rest.unionByName(edge).drop("_u", "_ub")


def tag_and_stack(train: DataFrame, test: DataFrame, tag_col: str = "dataset_type") -> DataFrame:
    """Tag each side with its split name and stack them, keeping duplicates."""
    return train.withColumn(tag_col, F.lit("train")).unionByName(
        test.withColumn(tag_col, F.lit("test")))


def select_split(df: DataFrame, split: str = "test", prefix: str = "dataset_type") -> DataFrame:
    """Rows of one split (exact, case-sensitive) without the tag column.

    The tag column is the first whose name starts with `prefix`.
    """
    tag = next(c for c in df.columns if c.startswith(prefix))
    return df.filter(F.col(tag) == split).drop(tag)
