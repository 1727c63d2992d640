"""Reviews merged into a stored table, in parts and at once."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from cbcflow.plans.scores import review_upsert, store_reviews
from cbcflow.sources.tables import read_input


def _files(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/bucket=*/*.parquet")}


def test_reviews_in_parts_equal_all_at_once(spark, odd, tmp_path):
    scores = read_input(spark, odd, "panel_scores").select("score_id", "index").dropDuplicates(["score_id"])
    reviews = read_input(spark, odd, "panel_reviews")
    path = str(tmp_path / "parts")
    early = (F.xxhash64("review_id") % 3 == 0) & (F.col("score_id") % 5 > 0)
    # Reviews come in any order, and a fifth of the scores is not there at first.
    store_reviews(scores.where("score_id % 5 > 0"), reviews.where(early), path)
    store_reviews(scores, reviews.where(~early), path)
    whole = store_reviews(scores, reviews, str(tmp_path / "whole"))
    assert sorted(map(str, spark.read.parquet(path).select(*whole.columns).collect())) == sorted(map(str, whole.collect()))

    before = _files(path)
    store_reviews(scores, reviews, path)
    assert _files(path) == before
    # Made-up review of one score: only its partition is written again.
    one = reviews.limit(1).withColumns({
        "score_id": F.lit(scores.first()["score_id"]), "reviewed_at": F.lit("2031-01-01").cast("timestamp_ntz"), "status": F.lit(" REJECTED ")})
    out = store_reviews(scores, one, path)
    after = _files(path)
    assert len({os.path.dirname(f) for f in set(before) ^ set(after)}) == 1
    assert [r.acceptance_status for r in out.where("accepted_time > 1900000000000").collect()] == ["rejected"]


def test_a_second_run_goes_on_with_the_stored_table(spark, sf0001, tmp_path):
    first = review_upsert(spark, sf0001, state_dir=str(tmp_path)).collect()
    files = _files(str(tmp_path / "reviewed_scores"))
    assert sorted(map(str, review_upsert(spark, sf0001, state_dir=str(tmp_path)).collect())) == sorted(map(str, first))
    assert _files(str(tmp_path / "reviewed_scores")) == files
