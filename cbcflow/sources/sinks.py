"""Writing tables: create-or-append by column name, replaceable batches, lineage.

Tables are Parquet folders under a path. Appends match columns by name
(never by position) and refuse a schema that does not fit the table.
Batch jobs write each batch into its own partition with dynamic partition
overwrite, so a retried batch replaces its earlier attempt instead of
adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _located(spark: SparkSession, path: str):
    """The path and the file system that holds it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    p, fs = _located(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    p, fs = _located(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """The data files at `path` (a file or a folder) with the time of their last change."""
    p, fs = _located(spark, path)
    found, files = fs.listFiles(p, True), {}
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files[status.getPath().toString()] = status.getModificationTime()
    return files


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at `path`, or None when nothing was written there yet.

    A partitioned write without rows leaves a folder without data files, which
    counts as absent too.
    """
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def align_by_name(df: DataFrame, target_columns: list[str]) -> DataFrame:
    """`df` with its columns in the target's order; any missing or extra column is an error."""
    have, want = set(df.columns), set(target_columns)
    if have != want:
        raise ValueError(f"columns do not match the table: missing {sorted(want - have)}, extra {sorted(have - want)}")
    return df.select(*target_columns)


def create_or_append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Create the table on first write, append by column name afterwards."""
    spark = df.sparkSession
    existing = read_table(spark, path)
    if existing is not None:
        df = align_by_name(df, existing.columns)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write `df`, replacing exactly the partitions it holds (a retry replaces, never adds)."""
    spark = df.sparkSession
    existing = read_table(spark, path)
    if existing is not None:
        df = align_by_name(df, existing.columns)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_observed(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None,
                   extra: dict | None = None) -> dict:
    """Write `df` and return its row count (and `extra` aggregates) measured during the write."""
    obs = Observation("write")
    aggs = [F.count(F.lit(1)).alias("rows")] + [v.alias(k) for k, v in (extra or {}).items()]
    observed = df.observe(obs, *aggs)
    spark = df.sparkSession
    existing = read_table(spark, path) if mode == "append" else None
    if existing is not None:
        observed = align_by_name(observed, existing.columns)
    w = observed.write.mode(mode)
    if mode == "overwrite" and partition_by:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return obs.get


LINEAGE_COLUMNS = ("table_name string, written_at timestamp_ntz, row_count bigint, "
                   "columns array<struct<name:string,type:string>>, keys array<string>, inputs array<string>, "
                   "details map<string,string>")


def record_lineage(spark: SparkSession, lineage_path: str, table_name: str, df: DataFrame, row_count: int,
                   keys: list[str] = (), inputs: list[str] = (), details: dict | None = None,
                   now: dt.datetime | None = None) -> None:
    """Append one lineage row: the table, its row count, columns and types, keys and inputs."""
    cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    row = (table_name, (now or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None), int(row_count),
           [{"name": n, "type": t} for n, t in cols], list(keys), list(inputs),
           {k: str(v) for k, v in (details or {}).items()})
    spark.createDataFrame([row], LINEAGE_COLUMNS).write.mode("append").parquet(lineage_path)
