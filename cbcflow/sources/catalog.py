"""Catalog tables that outlive a session.

Tables live in a database of Spark's catalog, with their files in a folder that
the caller names. A session that doesn't know them yet registers them again
from that folder, so it makes no difference whether the catalog is kept in
memory or in a metastore.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cbcflow.sources.sinks import align_by_name, read_table
from cbcflow.sources.tables import TableRef, scan_table


def _files(ref: TableRef, folder: str) -> str:
    return os.path.join(folder, ref.table)


def create_database(spark: SparkSession, ref: TableRef, folder: str) -> None:
    """Create the database of a table, with its files in `folder`, unless it exists."""
    name, location = TableRef(ref.schema, catalog=ref.catalog).name, folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def open_table(spark: SparkSession, ref: TableRef, folder: str) -> DataFrame | None:
    """The table by its name, registered again from its files if this session doesn't know it; None if never written."""
    if not spark.catalog.tableExists(ref.name):
        stored = read_table(spark, _files(ref, folder))
        if stored is None:
            return None
        create_database(spark, ref, folder)
        spark.catalog.createTable(ref.name, path=_files(ref, folder), source="parquet")
        if ref.partitions:
            spark.catalog.recoverPartitions(ref.name)
    return scan_table(spark, ref)


def create_or_replace_partitions(df: DataFrame, ref: TableRef, folder: str) -> int:
    """Write rows to a table, matching columns by name, and replace the partitions they belong to.

    The first write creates the database and the table. A write that is
    repeated after a stop replaces what the first attempt left. Returns the
    number of rows written.
    """
    spark, written = df.sparkSession, Observation()
    rows = df.observe(written, F.count(F.lit(1)).alias("rows"))
    if (known := open_table(spark, ref, folder)) is None:
        create_database(spark, ref, folder)
        rows.write.partitionBy(*ref.partitions).option("path", _files(ref, folder)).saveAsTable(ref.name)
        return written.get["rows"]
    writer = align_by_name(rows, known.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*ref.partitions).parquet(_files(ref, folder))
    spark.catalog.recoverPartitions(ref.name)
    spark.catalog.refreshTable(ref.name)
    return written.get["rows"]


def table_refs(schema: str, names: Sequence[str], partitions: Sequence[str]) -> dict[str, TableRef]:
    """References to several tables of one database with the same partition columns."""
    return {name: TableRef(name, schema, partitions=tuple(partitions)) for name in names}
