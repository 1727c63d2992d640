"""Exact duplicate documents by content-defined chunk recipes.

Each text is cut where its own content says so: at the first sentence or line
end after a minimum length. A chunk is known by a short 64-bit identifier; a
chunk dictionary verifies with SHA-256 digests that one identifier stands for
one content and numbers the contents apart where it does not. A document then
becomes a recipe, the ordered list of its verified identifiers, and documents
with equal recipes are equal. Texts are read once and never shuffled: only
digests, identifiers and recipes move.

Everything here is DataFrame functions, so the work stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.llm.storage import stored

#: Shortest and longest chunk, in characters (the last chunk may be shorter).
MIN_CHUNK, MAX_CHUNK = 512, 16384


def content_chunks(text: Column, shortest: int = MIN_CHUNK, longest: int = MAX_CHUNK) -> Column:
    """The text as an array of chunks that end at a full stop or line end where possible."""
    pattern = rf"(?s).{{{shortest},{longest}}}?[.\n]|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def chunk_dictionary(chunks: DataFrame) -> DataFrame:
    """One row per distinct chunk content: (short, digest, version, uses).

    `short` is the 64-bit identifier and `version` numbers the contents that
    share it, from 1; (short, version) is the verified identifier. Contents
    are counted before they are numbered, so a chunk that fills a third of the
    corpus still is one row per task when it is shuffled.
    """
    distinct = chunks.groupBy("short", "digest").agg(F.count(F.lit(1)).alias("uses"))
    return distinct.withColumn(
        "version", F.row_number().over(Window.partitionBy("short").orderBy("digest"))
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept, text_sha256, recipe.

    Texts are equal when their bytes are equal; NULL counts as the empty text.
    Of a group of equal texts the greatest id stays (`keep_id`). Rows that
    repeat an id with the same text are counted in `group_size` and share the
    verdict; a NULL id is kept only if its whole group has no other. An empty
    table gives an empty result. Other columns of `docs` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.sha2(text, 256).alias("text_sha256"),
            F.transform(
                content_chunks(text),
                lambda c: F.struct(F.xxhash64(c).alias("short"), F.unhex(F.sha2(c, 256)).alias("digest")),
            ).alias("chunks"),
        ),
        "chunked-texts",
    )
    used = read.select("row", "id", "text_sha256", F.posexplode_outer("chunks").alias("at", "chunk")).select(
        "row", "id", "text_sha256", "at", "chunk.short", "chunk.digest"
    )
    # Almost no identifier stands for two contents: only later versions have to be joined back.
    again = (
        chunk_dictionary(used.where("at IS NOT NULL"))
        .where("version > 1")
        .select(F.col("short").alias("s"), F.col("digest").alias("d"), "version")
    )
    step = F.struct("at", "short", F.coalesce("version", F.lit(1)).alias("version"))
    recipes = stored(
        used.join(again, (F.col("short") == F.col("s")) & (F.col("digest") == F.col("d")), "left")
        .groupBy("row", "id", "text_sha256")
        .agg(F.sort_array(F.collect_list(F.when(F.col("at").isNotNull(), step))).alias("steps"))
        .select(
            "id", "text_sha256",
            F.transform("steps", lambda s: F.struct(s["short"].alias("short"), s["version"].alias("version"))).alias("recipe"),
        ),
        "recipes",
    )
    # The digest beside the recipe keeps strings apart that are not valid UTF-8.
    # Groups are written first, so that Spark may split the rows of a large one in the join.
    groups = stored(
        recipes.groupBy(F.col("recipe").alias("r"), F.col("text_sha256").alias("t")).agg(
            F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        ),
        "equal-texts",
    )
    same = (F.col("recipe") == F.col("r")) & (F.col("text_sha256") == F.col("t"))
    return recipes.join(groups, same).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256", "recipe",
    )
