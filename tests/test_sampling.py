"""Hash splits and samples: exact sizes and independence from partitioning."""

from __future__ import annotations

import math

from cbcflow.operators import sampling


def test_exact_split_size_and_stability(spark):
    df = spark.range(0, 5003).withColumnRenamed("id", "index")
    a = sampling.exact_test_split(df, "index", 0.2, 0, rows_per_bucket=100)
    b = sampling.exact_test_split(df.repartition(7), "index", 0.2, 0, rows_per_bucket=100)
    ta = {r[0] for r in a.filter("dataset_type = 'test'").select("index").collect()}
    tb = {r[0] for r in b.filter("dataset_type = 'test'").select("index").collect()}
    assert len(ta) == math.ceil(0.2 * 5003) and ta == tb
    assert a.count() == 5003


def test_sample_exact_n_small_input(spark):
    df = spark.range(0, 37).withColumnRenamed("id", "index")
    assert sampling.sample_exact_n(df, "index", 500, 42).count() == 37
    assert sampling.sample_exact_n(df, "index", 10, 42).count() == 10


def test_bernoulli_membership_depends_on_key_only(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "index")
    dup = df.unionByName(df)
    s1 = sampling.bernoulli_sample(dup, "index", 0.1, 123).groupBy("index").count().collect()
    assert all(r["count"] == 2 for r in s1)


def test_time_filter_reads_epoch_milliseconds(spark):
    from cbcflow.operators.extent import time_filter

    rows = spark.sql("SELECT id, timestamp_ntz '2024-01-01 00:00:00' + make_dt_interval(id) AS t FROM range(10)")
    for start, end in ((1704153600000, 1704326400000), ("1704153600000", "1704326400000"), ("2024-01-02", "2024-01-04")):
        assert [r.id for r in time_filter(rows, "t", start, end).orderBy("id").collect()] == [1, 2, 3]
