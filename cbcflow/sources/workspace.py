"""Where jobs keep their own tables, markers and stream checkpoints.

On a cluster this is the shared folder named by `spark.checkpoint.dir`; a job
never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared working folder of the session (from `spark.checkpoint.dir`)."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the working folder for one run."""
    return os.path.join(work_dir(spark), "cbcflow", f"{label}-{uuid.uuid4().hex[:12]}")
