"""A model registry: saved Spark ML pipelines plus a versions table.

The registry is a folder that outlives runs. A model is saved first and
recorded after, so a stop in between leaves no version that can't be loaded.
Everything a caller needs to score with a model is recorded with it: its input
columns and its label codes.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cbcflow.sources.sinks import read_table

VERSIONS_SCHEMA = ("model_name string, version int, path string, registered_at timestamp_ntz, "
                   "metrics map<string,double>, features array<string>, label_codes map<string,double>, "
                   "details map<string,string>")


@dataclass(frozen=True)
class StoredModel:
    """A registered model with what was recorded about it."""

    name: str
    version: int
    pipeline: PipelineModel
    features: list[str]
    label_codes: dict[str, float]
    metrics: dict[str, float]
    details: dict[str, str]


def model_versions(spark: SparkSession, registry: str, name: str) -> list:
    """The recorded versions of `name`, oldest first."""
    table = read_table(spark, os.path.join(registry, "versions"))
    return [] if table is None else table.where(F.col("model_name") == name).orderBy("version").collect()


def register_model(spark: SparkSession, registry: str, name: str, model: PipelineModel, metrics: Mapping,
                   features: Sequence[str], label_codes: Mapping[str, float] | None = None,
                   details: Mapping | None = None) -> int:
    """Save `model` as the next version of `name` and record it; returns the version."""
    known = model_versions(spark, registry, name)
    version = known[-1]["version"] + 1 if known else 1
    path = os.path.join(registry, name, f"v{version}-{uuid.uuid4().hex[:8]}")
    model.write().save(path)
    row = (name, version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
           {k: float(v) for k, v in metrics.items() if v is not None}, list(features),
           {k: float(v) for k, v in (label_codes or {}).items()}, {k: str(v) for k, v in (details or {}).items()})
    spark.createDataFrame([row], VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(registry, "versions"))
    return version


def load_model(spark: SparkSession, registry: str, name: str, version: int | None = None) -> StoredModel:
    """A registered version of `name`, the latest unless one is given."""
    known = [v for v in model_versions(spark, registry, name) if version in (None, v["version"])]
    if not known:
        raise LookupError(f"model {name} {'' if version is None else f'version {version} '}is not registered at {registry}")
    v = known[-1]
    return StoredModel(name, v["version"], PipelineModel.load(v["path"]), v["features"], v["label_codes"], v["metrics"], v["details"])
