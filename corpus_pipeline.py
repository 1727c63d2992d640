"""From raw documents to token files: the corpus operators one after another.

Each stage takes (spark, docs, folder) and returns what it kept, with the
columns of `docs`; the last one returns an entry for each document written.
`run` applies the stages to the `documents` table of a folder of tables and
writes what each one kept before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.llm.contamination import contamination, is_contaminated
from cbcflow.llm.language import UNKNOWN, fit_language_model, language_of
from cbcflow.llm.mixture import mix_sources
from cbcflow.llm.near_dedup import near_duplicates, text_digest
from cbcflow.llm.storage import read_documents, stored
from cbcflow.llm.token_files import read_token_checksums, write_token_files
from cbcflow.sources.workspace import new_run_dir

#: A text whose likeliest language is less likely than this is in no known language. Texts that mix
#: known languages score near one half and stay.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts in none of the labelled languages.

    Without a labelled text there is nothing to judge by, and only texts
    without letters go.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_of(F.col("text"), model, docs)
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where(
        (F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_SCORE)).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of least id of each group of near duplicates.

    Rows are told apart by id and text, so a dropped row takes no other text
    with it that has the same id or none.
    """
    dropped = near_duplicates(docs, with_digest=True).where("NOT kept").select(F.col("doc_id").alias("dropped"), "digest")
    same = F.col("doc_id").eqNullSafe(F.col("dropped")) & (text_digest(F.col("text")) == F.col("digest"))
    return docs.join(dropped, same, "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    found = contamination(F.col("text"), items)
    return docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found")).where(
        ~is_contaminated(F.col("found.n_words"), F.col("found.n_hit"))).select("doc.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as its source's target asks: not at all, once or twice.

    A document taken twice is two equal rows. Rows that already repeat an id
    are all taken as often as the one of them that is taken most.
    """
    taken = mix_sources(docs).where("repeats > 0").groupBy(F.col("doc_id").alias("taken")).agg(F.max("repeats").alias("repeats"))
    times = F.explode(F.array_repeat(F.lit(1), F.col("repeats")))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col("taken"))).select(*docs.columns, times.alias("_time")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's place in them, with its checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(docs, path)
    return read_token_checksums(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixture", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of `folder`."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
