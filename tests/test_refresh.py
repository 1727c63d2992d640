"""Scheduled runs on catalog tables: stops, restarts, new sessions and quarters without rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cbcflow.plans import refresh
from cbcflow.sources.catalog import create_or_replace_partitions, open_table
from cbcflow.sources.tables import TableRef, read_input


def test_stopped_and_repeated_runs_change_nothing(spark, sf0001, tmp_path, monkeypatch):
    state = str(tmp_path)
    panels = read_input(spark, sf0001, "blood_panels")
    (start, end), (_, last), *_ = refresh.quarters(panels, "received_at")
    commit, calls = refresh.commit_marker, []

    def stopped(spark, log, table, *rest):
        if table not in calls:
            calls.append(table)
            raise ConnectionError("stopped between write and commit")
        commit(spark, log, table, *rest)

    monkeypatch.setattr(refresh, "commit_marker", stopped)
    for _ in refresh.PANEL_TABLES:
        with pytest.raises(ConnectionError):
            refresh.refresh_panels(spark, sf0001, state, start, end)
    for _ in range(2):
        refresh.refresh_panels(spark, sf0001, state, start, end)
        refresh.refresh_panels(spark, sf0001, state, end, last)
    assert calls == list(refresh.PANEL_TABLES)
    run = refresh.Run(spark, state, refresh.PANEL_TABLES, last)
    n = panels.where(F.col("received_at") < F.lit(last)).count()
    for table in refresh.PANEL_TABLES:
        # A session that never saw the tables finds them in their folder.
        spark.sql(f"DROP TABLE {run.tables[table].name}")
        assert sorted(r.id for r in open_table(spark, run.tables[table], run.folder).select("id").collect()) == list(range(1, n + 1))


def test_a_run_reads_only_its_quarter(spark, sf0001):
    source = read_input(spark, sf0001, "blood_panels")
    rows = refresh._arrived(source, "received_at", dt.datetime(2024, 4, 1), dt.datetime(2024, 7, 1))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at" in plan.split("PushedFilters")[1]
    assert refresh._arrived(source, "received_at", dt.datetime(2001, 1, 1), dt.datetime(2001, 4, 1)) is None


def test_no_rows_no_tables(spark, sf0001, tmp_path):
    for name in ("blood_panels", "diagnoses"):
        read_input(spark, sf0001, name).limit(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    for job in (refresh.scheduled_refresh, refresh.scheduled_label_refresh):
        assert job(spark, str(tmp_path), state_dir=str(tmp_path / "state")).collect() == []
    refresh.refresh_panels(spark, sf0001, str(tmp_path / "state"), dt.datetime(2001, 1, 1), dt.datetime(2001, 4, 1))
    assert not os.path.exists(tmp_path / "state")


def test_catalog_tables_match_columns_by_name(spark, tmp_path):
    ref, folder = TableRef("t", "cbcflow_by_name", "none", partitions=("run",)), str(tmp_path / "it's here")
    create_or_replace_partitions(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "k int, v string, run int"), ref, folder)
    create_or_replace_partitions(spark.createDataFrame([("c", 2, 3)], "v string, run int, k int"), ref, folder)
    assert sorted(tuple(r) for r in spark.table("cbcflow_by_name.t").select("k", "v", "run").collect()) == [(1, "a", 1), (3, "c", 2)]
    with pytest.raises(ValueError):
        create_or_replace_partitions(spark.createDataFrame([(1, 1)], "k int, run int"), ref, folder)
