"""Streaming jobs: files arriving over time, stops and restarts, exactly once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from cbcflow.sources.tables import read_input
from cbcflow.streaming import jobs as streams


def _arrivals(spark, folder, parts):
    """Split the panel table into `parts` files by arrival order, in a fresh folder."""
    src = tempfile.mkdtemp(prefix="cbc-arrivals-")
    panels = read_input(spark, folder, "blood_panels")
    tagged = panels.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("received_at", "index")))
    return src, tagged


def test_ingest_stream_exactly_once_with_restarts(spark, sf0001):
    src, tagged = _arrivals(spark, sf0001, 4)
    run = tempfile.mkdtemp(prefix="cbc-stream-")
    sink, ledger, ck = (os.path.join(run, x) for x in ("sink", "ledger", "ck"))
    total = 0
    for part in range(1, 5):
        tagged.filter(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(
            os.path.join(src, f"arrival-{part}"))
        for _ in range(2):  # a restart without new files must add nothing
            streams.run_available(streams.panel_stream(spark, os.path.join(src, "arrival-*"), "*.parquet"),
                                  streams.ingest_handler(sink, ledger), ck)
    out = spark.read.parquet(sink)
    n = tagged.count()
    assert out.count() == n
    assert sorted(r[0] for r in out.select("id").collect()) == list(range(1, n + 1))
    src_rows = tagged.drop("_part")
    assert out.select(*src_rows.columns).exceptAll(src_rows).count() == 0


def test_replayed_micro_batch_replaces_its_partition(spark, sf0001):
    run = tempfile.mkdtemp(prefix="cbc-replay-")
    sink, ledger = os.path.join(run, "sink"), os.path.join(run, "ledger")
    batch = read_input(spark, sf0001, "blood_panels")
    handle = streams.ingest_handler(sink, ledger)
    handle(batch, 0)
    handle(batch, 0)  # replay of epoch 0 after a crash before the checkpoint commit
    handle(batch, 1)
    out = spark.read.parquet(sink)
    n = batch.count()
    assert out.count() == 2 * n
    assert sorted(r[0] for r in out.select("id").collect()) == list(range(1, 2 * n + 1))


def test_table_stored_as_folder_streams_the_same_rows(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="cbc-parts-")
    panels = read_input(spark, sf0001, "blood_panels")
    panels.repartition(3).write.parquet(os.path.join(folder, "blood_panels.parquet"))
    whole, parts = streams.stream_prepare_features(spark, sf0001), streams.stream_prepare_features(spark, folder)
    assert parts.count() == panels.count()
    assert parts.exceptAll(whole.select(*parts.columns)).count() == 0
