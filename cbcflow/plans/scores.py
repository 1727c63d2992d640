"""Scored-table maintenance: human reviews and binarised model probabilities."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.functions.dates import ntz_micros
from cbcflow.functions.missing import nan_to_null, trim_blank
from cbcflow.operators.labels import latest_valid_diagnosis, with_canonical_label
from cbcflow.operators.quantiles import exact_median
from cbcflow.plans._sql import canonical
from cbcflow.sources.sinks import read_table
from cbcflow.sources.tables import read_input
from cbcflow.sources.workspace import new_run_dir

REVIEW_COLUMNS = ("acceptance_status", "accepted_time", "accepted_by_id", "accepted_by_name", "moderated_label")


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per score_id, its latest review (greatest reviewed_at, then review_id), map-side combined."""
    best = F.max(F.struct(
        "reviewed_at", "review_id",
        F.lower(F.trim(F.col("status"))).alias("acceptance_status"),
        F.floor(ntz_micros("reviewed_at") / 1000).cast("long").alias("accepted_time"),
        F.col("reviewer_id").alias("accepted_by_id"), F.col("reviewer_name").alias("accepted_by_name"),
        "moderated_label"))
    return reviews.groupBy("score_id").agg(best.alias("r")).select(
        "score_id", F.col("r.reviewed_at").alias("_reviewed_at"), F.col("r.review_id").alias("_review_id"),
        *[F.col(f"r.{c}").alias(c) for c in REVIEW_COLUMNS])


STORED_REVIEW = (("_reviewed_at", "timestamp_ntz"), ("_review_id", "long"), ("acceptance_status", "string"), ("accepted_time", "long"),
                 ("accepted_by_id", "string"), ("accepted_by_name", "string"), ("moderated_label", "string"))


def _later(new: str, old: str) -> Column:
    """Whether the review in columns with prefix `new` is later than the one with prefix `old`, if there is any."""
    latest = F.struct(f"{new}_reviewed_at", f"{new}_review_id") > F.struct(f"{old}_reviewed_at", f"{old}_review_id")
    return F.col(f"{new}_reviewed_at").isNotNull() & (F.col(f"{old}_reviewed_at").isNull() | latest)


def merge_reviews(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """The scored table with each score's acceptance columns from its latest review.

    `scored` may already hold merged reviews (with their `_reviewed_at` and
    `_review_id`); an incoming review replaces the stored one only if it is
    later, so re-applying the same reviews changes nothing and the arrival
    order of reviews does not matter. Reviews of unknown scores are ignored.
    """
    if "_reviewed_at" not in scored.columns:
        scored = scored.withColumns({name: F.lit(None).cast(kind) for name, kind in STORED_REVIEW})
    incoming = latest_reviews(reviews)
    joined = scored.join(incoming.select("score_id", *[F.col(c).alias(f"_new{c}") for c, _ in STORED_REVIEW]), "score_id", "left")
    return joined.select(*[
        F.when(_later("_new", ""), F.col(f"_new{c}")).otherwise(F.col(c)).alias(c) if c in dict(STORED_REVIEW) else F.col(c)
        for c in scored.columns])


#: A stored score table is dealt to so many partitions by its key.
BUCKETS = 64


def store_reviews(scores: DataFrame, reviews: DataFrame, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge scores and their reviews into the table at `path`; returns the table.

    The table is partitioned by a hash of score_id, and only partitions with a
    new score or a later review are written again; the others keep their files.
    `buckets` must be the same for all calls on one table.
    """
    spark = scores.sparkSession
    bucket = F.pmod(F.xxhash64("score_id"), F.lit(buckets)).cast("int")
    stored = read_table(spark, path)
    if stored is None:
        merged = merge_reviews(scores, reviews).withColumn("bucket", bucket)
        merged.repartition("bucket").write.partitionBy("bucket").mode("append").parquet(path)
        return spark.read.parquet(path)
    known = stored.select("score_id", "_reviewed_at", "_review_id")
    new = scores.join(known, "score_id", "left_anti")
    incoming = latest_reviews(reviews).select("score_id", *[F.col(c).alias(f"_new{c}") for c in ("_reviewed_at", "_review_id")])
    changed = new.select("score_id").union(known.join(incoming, "score_id").where(_later("_new", "")).select("score_id"))
    touched = [r[0] for r in changed.select(bucket).distinct().collect()]
    if touched:
        old = stored.where(F.col("bucket").isin(touched))
        rows = old.unionByName(new.withColumn("bucket", bucket), allowMissingColumns=True)
        merged = merge_reviews(rows, reviews.where(bucket.isin(touched)))
        merged.repartition("bucket").write.partitionBy("bucket").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.parquet(path)


def review_upsert(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """The scored table keyed by score_id with all reviews merged in.

    With the same `state_dir`, each run merges into the table that is there.
    """
    scores = read_input(spark, folder, "panel_scores").select(
        "score_id", "index", "model_version", "predicted_label").dropDuplicates(["score_id"])
    path = os.path.join(state_dir or new_run_dir(spark, "review_upsert"), "reviewed_scores")
    return store_reviews(scores, read_input(spark, folder, "panel_reviews"), path).select(
        "score_id", "index", "model_version", "predicted_label", *REVIEW_COLUMNS)


REVIEW_UPSERT_SQL = """WITH s AS (SELECT DISTINCT ON (score_id) score_id, "index", model_version, predicted_label FROM panel_scores),
r AS (SELECT score_id, lower(trim(status)) AS acceptance_status, epoch_ms(reviewed_at) AS accepted_time,
             reviewer_id AS accepted_by_id, reviewer_name AS accepted_by_name, moderated_label
      FROM panel_reviews QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT s.score_id, s."index", s.model_version, s.predicted_label, r.acceptance_status, r.accepted_time,
       r.accepted_by_id, r.accepted_by_name, r.moderated_label
FROM s LEFT JOIN r USING (score_id)"""


def _scores(spark, folder):
    return read_input(spark, folder, "panel_scores").select("score_id", "p_anemia").dropDuplicates(["score_id"])


def binarize(df: DataFrame, col: str, threshold: float | None, out: str = "high") -> DataFrame:
    """1 when the value is at or above the threshold, else 0 (missing gives 0)."""
    v = nan_to_null(col)
    if threshold is None:
        return df.withColumn(out, F.lit(0))
    return df.withColumn(out, F.when(v >= F.lit(threshold), 1).otherwise(0))


def binarize_at_median(spark: SparkSession, folder: str) -> DataFrame:
    """The anemia probability cut at its exact median."""
    s = _scores(spark, folder)
    med = exact_median(s, "p_anemia")
    return binarize(s.withColumn("median", F.lit(med).cast("double")), "p_anemia", med).select(
        "score_id", "p_anemia", "median", "high")


BINARIZE_AT_MEDIAN_SQL = """WITH s AS (SELECT DISTINCT ON (score_id) score_id, p_anemia FROM panel_scores),
m AS (SELECT median(CASE WHEN isnan(p_anemia) THEN NULL ELSE p_anemia END) AS median FROM s)
SELECT score_id, p_anemia, m.median, CASE WHEN p_anemia >= m.median THEN 1 ELSE 0 END AS high FROM s, m"""


def approx_binarize_at_median(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """The anemia probability cut at an approximate median (rank error at most 1/accuracy)."""
    s = _scores(spark, folder)
    thr = s.agg(F.percentile_approx(nan_to_null("p_anemia"), 0.5, accuracy).alias("t")).first()["t"]
    return binarize(s.withColumn("threshold", F.lit(thr).cast("double")), "p_anemia", thr).select(
        "score_id", "p_anemia", "threshold", "high")


def reviewed_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One label per panel for the next training: the latest review's, else the coded diagnosis.

    An amended review gives its own label, an accepted one the label that the
    model predicted; reviews without a valid label don't count.
    """
    reviews = read_input(spark, folder, "panel_reviews").withColumn("status", F.lower(trim_blank("status"))).where("status IN ('amended', 'accepted')")
    predicted = read_input(spark, folder, "panel_scores").groupBy("score_id").agg(F.first("predicted_label").alias("predicted_label"))
    given = F.when(F.col("status") == "amended", F.col("moderated_label")).otherwise(F.col("predicted_label"))
    valid = with_canonical_label(reviews.join(predicted, "score_id", "left").withColumn("given", given), "given").where("label IS NOT NULL")
    latest = valid.groupBy("index").agg(F.max(F.struct("reviewed_at", "review_id", "label")).alias("r")).select("index", F.col("r.label").alias("reviewed"))
    coded = latest_valid_diagnosis(read_input(spark, folder, "diagnoses")).withColumnRenamed("label", "coded_label")
    return latest.join(coded, "index", "full").select(
        "index", F.coalesce("reviewed", "coded_label").alias("label"), "coded_label",
        F.when(F.col("reviewed").isNotNull(), "review").otherwise("coded").alias("source"),
        F.coalesce(F.col("reviewed") != F.col("coded_label"), F.lit(False)).alias("changed"))


REVIEWED_LABELS_SQL = f"""WITH g AS (
  SELECT r."index", r.reviewed_at, r.review_id, {canonical("CASE WHEN lower(trim(r.status)) = 'amended' THEN r.moderated_label ELSE s.predicted_label END")} AS label
  FROM panel_reviews r LEFT JOIN (SELECT DISTINCT ON (score_id) score_id, predicted_label FROM panel_scores) s USING (score_id)
  WHERE lower(trim(r.status)) IN ('amended', 'accepted')),
r AS (SELECT * FROM g WHERE label IS NOT NULL QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY reviewed_at DESC, review_id DESC) = 1),
d AS (SELECT "index", {canonical('Diagnosis')} AS label, recorded_at FROM diagnoses),
c AS (SELECT * FROM d WHERE label IS NOT NULL QUALIFY row_number() OVER (PARTITION BY "index" ORDER BY recorded_at DESC, label) = 1)
SELECT "index", coalesce(r.label, c.label) AS label, c.label AS coded_label,
       CASE WHEN r.label IS NOT NULL THEN 'review' ELSE 'coded' END AS source, coalesce(r.label <> c.label, false) AS changed
FROM r FULL JOIN c USING ("index")"""
