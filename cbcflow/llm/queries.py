"""The operators applied to the tables of a folder, each reduced to its key figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.llm.contamination import contaminated_documents, is_contaminated
from cbcflow.llm.exact_dedup import exact_duplicates
from cbcflow.llm.language import identify_languages
from cbcflow.llm.mixture import mix_sources
from cbcflow.llm.near_dedup import near_duplicates
from cbcflow.llm.phrases import mine_phrases
from cbcflow.llm.quality import score_quality
from cbcflow.llm.repeated_lines import remove_repeated_lines
from cbcflow.llm.repeated_text import remove_repeated_text
from cbcflow.llm.storage import read_documents
from cbcflow.llm.token_counts import token_counts
from cbcflow.llm.token_files import read_token_checksums, write_token_files
from cbcflow.sources.workspace import new_run_dir

#: A document of more tokens does not fit one training sequence.
CONTEXT_TOKENS = 4096


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items found and the verdict."""
    items = spark.read.parquet(os.path.join(folder, "benchmark.parquet"))
    found = contaminated_documents(read_documents(spark, folder), items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"), "spans",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, SentencePiece tokens, and whether it exceeds one training sequence."""
    counts = token_counts(read_documents(spark, folder))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its predicted language, learnt from four fifths of the documents by a hash of their id."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, learn_from=docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the words a mixture takes from it, with sources weighed 5, 2, 1 in turn."""
    return mix_sources(read_documents(spark, folder))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_documents(spark, folder), path)
    return read_token_checksums(spark, path).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the bytes that repeat 100 earlier ones, and a digest of what is left without them."""
    found = remove_repeated_text(read_documents(spark, folder))
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", length.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the lines and passages that repeat earlier ones, as byte offsets, and the text without them."""
    return remove_repeated_lines(read_documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the probability that it is of good quality, and whether it is likelier good than not."""
    scores = score_quality(read_documents(spark, folder), spark.read.parquet(os.path.join(folder, "labels.parquet")))
    return scores.withColumn("kept", F.col("score") >= 0.5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the near-duplicate group it belongs to, the group's size, and whether it stays."""
    return near_duplicates(read_documents(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays, the size of its group of equal texts, and its digest."""
    return exact_duplicates(read_documents(spark, folder)).drop("recipe")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: its 2,000 strongest phrases of two or three words."""
    return mine_phrases(read_documents(spark, folder))
