"""Table references and scans.

A table is either a catalog name (optionally catalog.schema.table) or a
folder/file of Parquet. Reads declare their schema where one is known, so
a malformed file fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cbcflow.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class TableRef:
    """A table named by optional catalog, schema and table, with its key and partition columns."""

    table: str
    schema: str | None = None
    catalog: str | None = None
    keys: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """Two- or three-part name; a null, empty or "none" catalog is left out."""
        parts = []
        if self.catalog and self.catalog.strip().lower() != "none":
            parts.append(self.catalog)
        if self.schema:
            parts.append(self.schema)
        parts.append(self.table)
        return ".".join(parts)


def scan_table(spark: SparkSession, ref: TableRef) -> DataFrame:
    """Read a whole catalog table by its qualified name."""
    return spark.table(ref.name)


def read_input(spark: SparkSession, folder: str, name: str, declared: bool = True) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet` (file or folder).

    With `declared`, the known schema of a raw feed is enforced on read.
    """
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(path)


def read_scored(spark: SparkSession, path: str, fmt: str = "parquet",
                cols: list[str] | None = None) -> DataFrame:
    """Read scored rows from a path in any installed format, projecting `cols`.

    The projection reaches the scan, so only the needed columns are read.
    """
    df = spark.read.format(fmt).load(path)
    return df.select(*cols) if cols else df
