"""Learners: objective optimality, quality thresholds, search laws, plan shape."""

from __future__ import annotations

import math

import numpy as np
from cbcflow.plans.training_data import training_set
from cbcflow.sources.tables import read_input


def test_time_filter_reaches_scan(spark, sf001):
    from cbcflow.operators.extent import table_extent

    panels = read_input(spark, sf001, "blood_panels")
    df = table_extent(panels, "blood_panels", "received_at", "2024-03-01 00:00:00", "2024-06-30 00:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "received_at" in plan.split("PushedFilters")[1][:300]
    assert "ReadSchema: struct<received_at" in plan
