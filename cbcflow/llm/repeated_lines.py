"""Removing lines and passages inside lines that repeat earlier ones.

Lines are cut into pieces at punctuation, so a passage is found wherever it
stands in a line. Pieces are normalised (lower case, words only) and known by
their digest. Digests are grouped over the whole corpus; the occurrence in the
document of least id, and the first one there, stays. A single phrase repeats by
chance, so others are removed only where pieces that all repeat follow one
another for LEAST_BYTES or more, at their offsets in the original text. Only
digests and offsets are grouped, and the earliest occurrence is found before the
shuffle in every task, so a line that a third of all documents share is one row
per task.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cbcflow.llm.repeated_text import _cut_runs, _keyed
from cbcflow.llm.spans import FOLD
from cbcflow.llm.storage import bound_batches, stored

#: Shorter runs of repeated pieces stay; about 30 words.
LEAST_BYTES = 200
#: Ends a piece: a line end, punctuation before a blank, or a full-width comma, full stop, exclamation or question mark.
_END = re.compile(rb"(?:[.,;:!?]+[ \t\r]|\n|\xe3\x80[\x81\x82]|\xef\xbc[\x81\x8c\x9f])\s*")


def _piece_digests(texts: pa.Array) -> pa.Array:
    """Per text its pieces, which follow one another: start and length in bytes as one number, and a digest of the words."""
    places, digests, counts = [], [], [0]
    for text in texts.cast(pa.binary()).fill_null(b"").to_pylist():
        start, folded = 0, text.translate(FOLD)
        for end in [*(m.end() for m in _END.finditer(text)), len(text)]:
            if words := folded[start:end].split():  # blanks without words go with the next piece
                places.append(start << 32 | end - start)
                digests.append(hashlib.blake2b(b" ".join(words), digest_size=8).digest())
                start = end
        counts.append(len(places))
    columns = [pa.array(places, pa.int64()), pa.array(np.frombuffer(b"".join(digests), np.int64))]
    return pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(columns, ["place", "digest"]))


def _long_runs(places: list[int] | None) -> list[int]:
    """The places that belong to a run of LEAST_BYTES or more."""
    kept, run, end = [], [], -1
    for place in [*sorted(places or []), None]:
        if run and (place is None or place >> 32 != end):
            if end - (run[0] >> 32) >= LEAST_BYTES:
                kept += run
            run = []
        if place is not None:
            run.append(place)
            end = (place >> 32) + (place & 0xFFFFFFFF)
    return kept


def _cut_long_runs(texts: pa.Array, places: pa.Array) -> pa.Array:
    return _cut_runs(texts, pa.array([_long_runs(p) for p in places.to_pylist()], pa.list_(pa.int64())))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, n_bytes, n_removed, removed (runs of [start, end) bytes), kept (the text without them).

    NULL counts as the empty text. Ids order the documents; of rows that repeat
    an id, the one with the smaller text comes first. Other columns are not read.
    """
    bound_batches(docs.sparkSession)
    texts, given_id = _keyed(docs, id_col, text_col)
    digests = F.arrow_udf(_piece_digests, "array<struct<place long, digest long>>")
    pieces = stored(texts.select("key", F.explode(digests("text")).alias("piece")).select("key", "piece.*"), "piece-digests")
    at = F.struct("key", "place")
    first = stored(pieces.groupBy("digest").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "first-pieces")
    again = pieces.join(first, "digest").where(at != F.col("first"))
    cut = F.arrow_udf(_cut_long_runs, "struct<removed array<struct<start long, end long>>, kept binary>")
    return (
        texts.join(again.groupBy("key").agg(F.collect_list("place").alias("runs")), "key", "left")
        .select(given_id.alias(id_col), F.octet_length("text").cast("long").alias("n_bytes"), cut("text", "runs").alias("cut"))
        .select(id_col, "n_bytes", (F.col("n_bytes") - F.octet_length("cut.kept")).alias("n_removed"), "cut.removed",
                F.col("cut.kept").cast("string").alias("kept"))
    )
