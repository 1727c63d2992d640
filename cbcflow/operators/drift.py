"""Drift of measurements: how far each month has moved from a baseline."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cbcflow.functions.missing import nan_to_null
from cbcflow.operators.running import running_sums

#: Parts of equal size that the baseline's values are cut into, and the least share a part counts with.
PARTS, LEAST_SHARE = 10, 0.0001


def decile_edges(values: DataFrame) -> DataFrame:
    """measurement, edges: per measurement the smallest values with a tenth, two tenths, ... of the values at or below them.

    `values` has one row per (measurement, value) with its number of rows n.
    """
    upto = running_sums(values, "measurement", "value", ["n"])
    totals = values.groupBy("measurement").agg(F.sum("n").alias("total"))
    reached = [F.min(F.when(PARTS * F.col("upto_n") >= i * F.col("total"), F.col("value"))) for i in range(1, PARTS)]
    return upto.join(F.broadcast(totals), "measurement").groupBy("measurement").agg(F.array(*reached).alias("edges"))


def measurement_drift(df: DataFrame, columns: Sequence[str], time_col: str, cut: dt.datetime) -> DataFrame:
    """month, measurement, n, missing_share, psi (population stability index against the rows before `cut`).

    Deciles of the baseline and missing values make eleven classes; psi adds
    up (c - b) * ln(c / b) over their shares b of the baseline and c of the
    month. It is NULL for a measurement without a baseline value.
    """
    month = F.when(F.col(time_col) >= F.lit(cut), F.trunc(F.col(time_col).cast("date"), "month"))
    each = F.array(*[F.struct(F.lit(c).alias("measurement"), nan_to_null(c).alias("value")) for c in columns])
    # Read once: afterwards there is one row per month and distinct value.
    counts = df.select(month.alias("month"), F.explode(each).alias("m")).groupBy("month", "m.measurement", "m.value").agg(
        F.count(F.lit(1)).alias("n"))
    edges = decile_edges(counts.where("month IS NULL AND value IS NOT NULL").select("measurement", "value", "n"))
    known = counts.join(F.broadcast(edges), "measurement", "left")
    part = F.when(F.col("value").isNull(), PARTS).otherwise(F.size(F.filter("edges", lambda e: e < F.col("value"))))
    shares = known.groupBy("month", "measurement").agg(
        F.sum("n").alias("n"), F.count("edges").alias("has_edges"),
        F.array(*[F.sum(F.when(part == i, F.col("n")).otherwise(0)) for i in range(PARTS + 1)]).alias("parts"),
    ).withColumn("shares", F.transform("parts", lambda p: p / F.col("n")))
    baseline = shares.where("month IS NULL AND has_edges > 0").select("measurement", F.col("shares").alias("baseline"))
    moved = F.aggregate(
        F.zip_with("shares", "baseline", lambda c, b: F.struct(F.greatest(c, F.lit(LEAST_SHARE)).alias("c"), F.greatest(b, F.lit(LEAST_SHARE)).alias("b"))),
        F.lit(0.0), lambda total, s: total + (s["c"] - s["b"]) * F.log(s["c"] / s["b"]))
    return shares.where("month IS NOT NULL").join(F.broadcast(baseline), "measurement", "left").select(
        "month", "measurement", "n", F.element_at("shares", PARTS + 1).alias("missing_share"), moved.alias("psi"))
