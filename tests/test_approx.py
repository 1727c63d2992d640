"""Approximate queries stay within their stated error bounds; table names assemble."""

from __future__ import annotations

from pyspark.sql import functions as F

from cbcflow.functions.missing import nan_to_null
from cbcflow.plans import scores
from cbcflow.sources.tables import TableRef, read_input


def test_approx_median_threshold_rank(spark, sf001):
    out = scores.approx_binarize_at_median(spark, sf001)
    thr = out.select("threshold").first()[0]
    vals = read_input(spark, sf001, "panel_scores").dropDuplicates(["score_id"]).select(
        nan_to_null("p_anemia").alias("v")).filter(F.col("v").isNotNull())
    m = vals.count()
    below = vals.filter(F.col("v") < thr).count()
    at_or_below = vals.filter(F.col("v") <= thr).count()
    # Some 1-based rank r of the threshold value satisfies |r - m/2| <= 0.01 m.
    assert below + 1 - 0.01 * m <= m / 2 <= at_or_below + 0.01 * m
    assert out.filter((F.col("p_anemia") >= thr) != (F.col("high") == 1)).count() == 0


def test_table_names_skip_empty_catalogs():
    assert TableRef("t", "s", "None").name == "s.t"
    assert TableRef("t", "s", "").name == "s.t"
    assert TableRef("t", "s", "main").name == "main.s.t"
    assert TableRef("t").name == "t"
