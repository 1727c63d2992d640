"""Retraining on a schedule: each version learns from what was known when it was trained."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.functions.missing import nan_to_null
from cbcflow.operators import sampling
from cbcflow.operators.labels import latest_valid_diagnosis
from cbcflow.plans.learning import FEATURES, MODEL_NAME, score_with, train
from cbcflow.plans.training_data import training_sets_at
from cbcflow.sources.label_codes import grow_label_codes
from cbcflow.sources.registry import load_model, model_versions, register_model
from cbcflow.sources.schemas import MEASUREMENTS
from cbcflow.sources.sinks import overwrite_partitions
from cbcflow.sources.tables import read_input
from cbcflow.sources.workspace import new_run_dir

#: The first instant of each quarter of 2025.
QUARTERS = tuple(dt.datetime(2025, month, 1) for month in (1, 4, 7, 10))


def retrain_at(panels: DataFrame, diagnoses: DataFrame, state_dir: str, instants: Sequence[dt.datetime],
               search_evals: int = 0) -> dict[dt.datetime, int]:
    """The registered version for each instant, trained now where the registry has none.

    A version sees only panels received and diagnoses recorded before its
    instant, and label codes stored by then. The fits are independent, so they
    run side by side; versions are registered in the order of their instants.
    """
    spark = panels.sparkSession
    registry = os.path.join(state_dir, "registry")
    versions = {dt.datetime.fromisoformat(v["details"]["as_of"]): v["version"] for v in model_versions(spark, registry, MODEL_NAME)}
    missing = sorted(set(instants) - set(versions))
    if not missing:
        return versions
    path = new_run_dir(spark, "training-sets")
    training_sets_at(panels, diagnoses, missing).write.parquet(path)
    known = spark.read.parquet(path)

    def rows_at(instant: dt.datetime) -> DataFrame:
        return known.where(F.col("as_of") == F.lit(instant)).drop("as_of")

    codes = {}
    for instant in missing:
        counts = rows_at(instant).groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        codes[instant] = grow_label_codes(counts, os.path.join(state_dir, "label_codes"))

    def fit(instant: dt.datetime):
        tagged = sampling.exact_test_split(rows_at(instant), "index")
        return train(tagged, codes[instant], new_run_dir(spark, "training"), search_evals=search_evals)

    extent = {r["as_of"]: r for r in known.groupBy("as_of").agg(F.count(F.lit(1)).alias("rows")).collect()}
    with ThreadPool(len(missing)) as pool:
        for instant, trained in zip(missing, pool.imap(fit, missing)):
            details = {"as_of": instant.isoformat(), "training_rows": extent[instant]["rows"], **trained.params}
            versions[instant] = register_model(spark, registry, MODEL_NAME, trained.model, trained.metrics, FEATURES,
                                               codes[instant], details)
    return versions


def rolling_retrain(spark: SparkSession, folder: str, state_dir: str | None = None,
                    instants: Sequence[dt.datetime] = QUARTERS, search_evals: int = 0) -> DataFrame:
    """Retrain at each instant and score the panels received until the next one with that version.

    Returns every scored panel row with its version, prediction and, where one
    is known by now, its latest valid diagnosis. With the same `state_dir` a
    later run keeps the versions that are there, trains only what is missing
    and replaces scores with equal ones.
    """
    run = state_dir or new_run_dir(spark, "rolling_retrain")
    panels, diagnoses = read_input(spark, folder, "blood_panels"), read_input(spark, folder, "diagnoses")
    versions = retrain_at(panels, diagnoses, run, instants, search_evals)
    table = os.path.join(run, "quarterly_scores")
    ordered = sorted(instants)
    for start, end in zip(ordered, [*ordered[1:], None], strict=True):
        model = load_model(spark, os.path.join(run, "registry"), MODEL_NAME, versions[start])
        arrived = panels.where(F.col("received_at") >= F.lit(start))
        if end:
            arrived = arrived.where(F.col("received_at") < F.lit(end))
        scored = score_with(model, arrived.select("index", "received_at", *[nan_to_null(m).alias(m) for m in MEASUREMENTS]))
        overwrite_partitions(
            scored.select("index", "received_at", "prediction", F.lit(model.version).alias("model_version")), table, ["model_version"])
    scores = spark.read.schema("index long, received_at timestamp_ntz, prediction string, model_version int").parquet(table)
    return scores.join(latest_valid_diagnosis(diagnoses), "index", "left").select(
        "index", "received_at", "model_version", "label", "prediction")
