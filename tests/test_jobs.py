"""Incremental jobs: markers, retries, ingest idempotence and by-name appends."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cbcflow.sources.sinks import create_or_append

RUN = dt.datetime(2026, 1, 2, 3, 4, 5)


def _ids_table(spark, n):
    return spark.range(1, n + 1).select(F.col("id"), (F.col("id") * 10).alias("v"))


def test_append_matches_columns_by_name(spark):
    d = tempfile.mkdtemp(prefix="cbc-append-")
    path = os.path.join(d, "t")
    create_or_append(spark.createDataFrame([(1, "a")], "k int, s string"), path)
    create_or_append(spark.createDataFrame([("b", 2)], "s string, k int"), path)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError):
        create_or_append(spark.createDataFrame([(3,)], "k int"), path)


def _until_nothing_is_left(job, spark, folder, state):
    parts = []
    while True:
        part = job(spark, folder, batch_size=400, run_at=RUN, state_dir=state)
        rows = part.collect()
        if not rows:
            return parts
        parts += rows
