"""Running sums over sorted values, without a task that holds a whole group."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.sources.workspace import new_run_dir

#: Rows that one task sorts, about.
RANGE_ROWS = 100_000


def running_sums(rows: DataFrame, group: str, value: str, sums: Sequence[str]) -> DataFrame:
    """`rows` with `upto_<column>` for each column of `sums`: its sum over the group's rows up to this value.

    Values are unique within a group. Each group is cut into ranges of values;
    rows are summed up within their range and raised by the sums of the ranges
    before it.
    """
    path = os.path.join(new_run_dir(rows.sparkSession, "running-sums"), "rows")
    rows.write.parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    ranges = math.ceil(stored.count() / RANGE_ROWS)
    cuts = F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 100 * ranges) if ranges > 1 else F.array()
    edges = stored.groupBy(group).agg(cuts.cast("array<double>").alias("_edges"))
    placed = stored.join(F.broadcast(edges), group).withColumn(
        "_range", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(group, "_range").agg(*[F.sum(s).alias(f"_{s}") for s in sums]).select(
        group, "_range", *[F.coalesce(F.sum(f"_{s}").over(before), F.lit(0)).alias(f"_{s}") for s in sums])
    within = Window.partitionBy(group, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.join(F.broadcast(offsets), [group, "_range"]).select(
        *rows.columns, *[(F.sum(s).over(within) + F.col(f"_{s}")).alias(f"upto_{s}") for s in sums])
