"""Retraining as of a date, the lasting registry and the growing label codes."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from cbcflow.plans.retraining import  rolling_retrain
from cbcflow.plans.training_data import build_training_set, label_dictionary, training_sets_at
from cbcflow.sources.label_codes import grow_label_codes, read_label_codes
from cbcflow.sources.tables import read_input


@pytest.fixture(scope="module")
def feeds(spark, sf001):
    return read_input(spark, sf001, "blood_panels"), read_input(spark, sf001, "diagnoses")


def test_training_sets_at_equal_filtered_tables(feeds):
    panels, diagnoses = feeds
    instants = [dt.datetime(2024, 5, 1), dt.datetime(2025, 2, 1), dt.datetime(2030, 1, 1)]
    found = training_sets_at(panels, diagnoses, instants)
    for t in instants:
        want = build_training_set(panels.where(F.col("received_at") < F.lit(t)), diagnoses.where(F.col("recorded_at") < F.lit(t)))
        got = found.where(F.col("as_of") == F.lit(t)).drop("as_of")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_label_codes_only_grow(spark, sf0001, tmp_path):
    path = str(tmp_path / "label_codes")
    assert read_label_codes(spark, path) == {}
    for counts, want in (
        ([("b", 2), ("a", 2), ("c", 9)], {"c": 0, "a": 1, "b": 2}),
        ([("d", 1), ("e", 50), ("c", 1)], {"c": 0, "a": 1, "b": 2, "e": 3, "d": 4}),
        ([], {"c": 0, "a": 1, "b": 2, "e": 3, "d": 4}),
    ):
        out = grow_label_codes(spark.createDataFrame(counts, "label string, n long"), path)
        assert out == want == read_label_codes(spark, path)
    first = label_dictionary(spark, sf0001, state_dir=str(tmp_path / "state"))
    assert sorted(first.collect()) == sorted(label_dictionary(spark, sf0001, state_dir=str(tmp_path / "state")).collect())
