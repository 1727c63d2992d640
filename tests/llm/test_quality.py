"""The co-trained quality classifier on made-up good and bad texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from cbcflow.llm.quality import score_quality


def test_quality_of_held_out_documents(spark, docs, texts):
    good = [(i, f"people sold bread and fish near the old bridge {i}" if i % 2 else f"### $$$ buy%% now&& {i}", "s", "en") for i in range(300)]
    table = spark.createDataFrame(good, "doc_id long, text string, source string, lang string")
    labels = table.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    rows = score_quality(table, labels).where("doc_id >= 150").collect()
    assert sum((r.score > 0.5) == (r.doc_id % 2 == 1) for r in rows) > 0.95 * len(rows)
    scores = score_quality(docs.withColumn("lang", F.lit(None).cast("string")), labels.limit(0)).collect()
    assert len(scores) == len(texts) and {r.score for r in scores} == {0.5}
