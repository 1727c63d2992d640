"""Intermediate tables that several later steps read.

A step that is read twice is written once as Parquet under the shared folder
named by `spark.checkpoint.dir`, so a lost executor costs a re-read and not a
recomputation. The result of an operator may still read these tables; the
folder can be emptied once the results have been written.
"""

from __future__ import annotations

import ctypes
import os
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from cbcflow.sources.workspace import new_run_dir

#: Arrow batches handed to Python stay below this many bytes, however long the texts.
BATCH_BYTES = 4 << 20


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh shared folder and return it read back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Limit the session's Arrow batches by bytes; a lower limit stays."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(spark.conf.get(key).lower().rstrip("b")) > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers serve one step after another. Without this, each keeps the
    most that any batch of any step has taken.
    """
    with suppress(OSError, AttributeError):  # only glibc has it
        ctypes.CDLL(None).malloc_trim(0)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table of a folder of tables."""
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))
