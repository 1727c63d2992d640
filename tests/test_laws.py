"""Laws of the scored-table jobs: review merges and the audit's projection."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from cbcflow.plans.scores import REVIEW_COLUMNS, merge_reviews
from cbcflow.sources.tables import read_input, read_scored


def _scores(spark, folder):
    return read_input(spark, folder, "panel_scores").select(
        "score_id", "index", "model_version", "predicted_label").dropDuplicates(["score_id"])


def _rows(df):
    return sorted(tuple(r) for r in df.select("score_id", *REVIEW_COLUMNS).collect())


def test_review_merge_is_idempotent_and_order_free(spark, odd):
    scores = _scores(spark, odd)
    reviews = read_input(spark, odd, "panel_reviews")
    once = merge_reviews(scores, reviews)
    twice = merge_reviews(once, reviews)
    assert _rows(once) == _rows(twice)
    early = reviews.filter(F.col("review_id") % 2 == 0)
    late = reviews.filter(F.col("review_id") % 2 == 1)
    a = merge_reviews(merge_reviews(scores, early), late)
    b = merge_reviews(merge_reviews(scores, late), early)
    assert _rows(a) == _rows(b) == _rows(once)
    assert once.count() == scores.count()


def test_scored_rows_read_only_needed_columns(spark, sf001):
    path = os.path.join(sf001, "panel_scores.parquet")
    df = read_scored(spark, path, "parquet", ["score_id", "index", "model_version", "predicted_label"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<score_id:bigint,index:bigint,model_version:int,predicted_label:string>" in plan
