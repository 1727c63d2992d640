"""Diagnosis labels: the truth per panel and the stored label code dictionary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.functions.dates import ntz_micros
from cbcflow.functions.labels import canonical_diagnosis


def with_canonical_label(diagnoses: DataFrame, src: str = "Diagnosis",
                         out: str = "label") -> DataFrame:
    """Add the canonical label (NULL when the text is not a valid condition)."""
    return diagnoses.withColumn(out, canonical_diagnosis(src))


def newest_diagnosis(before: dt.datetime | None = None, time_col: str = "recorded_at") -> Column:
    """Aggregate over valid labels: the latest one (recorded before an instant, if given; ties: alphabetical first).

    It is combined map-side, so a key recoded many times never gathers its rows in one task.
    """
    coded = F.struct((-ntz_micros(time_col)).alias("age"), "label")
    return F.min(coded if before is None else F.when(F.col(time_col) < F.lit(before), coded))


def latest_valid_diagnosis(diagnoses: DataFrame, key: str = "index",
                           time_col: str = "recorded_at") -> DataFrame:
    """Per key, the label of the latest row with a valid label (ties: alphabetical first)."""
    d = with_canonical_label(diagnoses).filter(F.col("label").isNotNull())
    return d.groupBy(key).agg(newest_diagnosis(time_col=time_col).alias("_b")).select(key, "_b.label")


def count_labels(diagnoses: DataFrame, src: str = "Diagnosis") -> DataFrame:
    """label, n of the valid canonical labels, repeated rows counted each time."""
    valid = with_canonical_label(diagnoses, src).filter(F.col("label").isNotNull())
    return valid.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def fit_label_dictionary(diagnoses: DataFrame, src: str = "Diagnosis") -> DataFrame:
    """label, n, code: codes 0, 1, ... (as doubles) by n descending, then label.

    The count is a distributed aggregate; the ranking runs on the handful of
    distinct labels only.
    """
    w = Window.orderBy(F.col("n").desc(), F.col("label"))
    return count_labels(diagnoses, src).withColumn("code", (F.row_number().over(w) - 1).cast("double"))


def encode_labels(df: DataFrame, dictionary: DataFrame, src: str = "Diagnosis",
                  out: str = "Diagnosis") -> DataFrame:
    """Replace the label text by its stored code; rows without a valid label get NULL.

    The dictionary has one row per class, so it is broadcast.
    """
    d = F.broadcast(dictionary.select(F.col("label").alias("_dict_label"), F.col("code").alias("_dict_code")))
    x = df.withColumn("_dict_label", canonical_diagnosis(src))
    return (x.join(d, "_dict_label", "left").withColumn(out, F.col("_dict_code"))
            .drop("_dict_label", "_dict_code"))
