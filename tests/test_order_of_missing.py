"""NULL, NaN and numbers in otherwise equal rows: row ids and the version of a panel that trains."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from cbcflow.plans.training_data import build_training_set
from cbcflow.sources.schemas import MEASUREMENTS, SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def panel(index: int = 1, **values) -> tuple:
    """A made-up panel, all measurements 5.0 unless given."""
    row = {"index": index, "received_at": T0, "site_id": 1, **dict.fromkeys(MEASUREMENTS, 5.0), **values}
    return tuple(row.get(f.name) for f in SCHEMAS["blood_panels"].fields)


def test_a_missing_value_never_beats_a_number(spark):
    nan = float("nan")
    rows = [panel(1, WBC=nan), panel(1, WBC=4.0), panel(1, WBC=None), panel(2, PCT=nan), panel(2, PCT=-1.0), panel(3, HGB=nan, WBC=9.0), panel(3)]
    diagnoses = spark.createDataFrame([(i, "Healthy", "x", T0) for i in (1, 2, 3)], "index long, Diagnosis string, coded_by string, recorded_at timestamp_ntz")
    out = build_training_set(spark.createDataFrame(rows, SCHEMAS["blood_panels"]), diagnoses)
    assert [tuple(r) for r in out.orderBy("index").select("index", "WBC", "PCT", F.col("HGB")).collect()] == [(1, 4.0, 5.0, 5.0), (2, 5.0, -1.0, 5.0), (3, 5.0, 5.0, 5.0)]
