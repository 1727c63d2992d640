"""Document quality by co-training a text and a metadata classifier.

Two classifiers see different things: one the words and characters of a text,
the other its source, language and length. Both learn from labelled documents;
over several rounds each labels the unlabelled ones it is surest of for the
other. Given the label, the views count as independent: their calibrated
log-odds add up, less the log-odds of the label itself that both contain.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cbcflow.llm.language import BUCKETS, fit_temperature, softmax, train_ftrl
from cbcflow.llm.spans import FOLD
from cbcflow.llm.storage import bound_batches

#: About this many documents with and without a label are used for training.
TRAIN_DOCS = 3_000
#: Rounds of exchange, and the share of unlabelled documents each view labels for the other per class and round.
ROUNDS, SHARE = 3, 0.05
METADATA = ("source", "lang")
#: The bucket of repetitions: a byte that UTF-8 never uses.
REPEATED = 0xFF

Row = tuple[np.ndarray, np.ndarray]


def text_view(text: bytes) -> Row:
    """Hashed words, raw bytes and repetitions of the word before, each as a share."""
    words = [256 + zlib.crc32(w) % (BUCKETS - 256) for w in text.translate(FOLD).split()]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=BUCKETS) / max(1, len(text)) * 10
    counts += np.bincount(np.array(words, np.int64), minlength=BUCKETS) / max(1, len(words)) * 10
    counts[REPEATED] = sum(a == b for a, b in zip(words, words[1:])) / max(1, len(words)) * 10
    used = np.flatnonzero(counts)
    return used, counts[used]


def metadata_view(size: int, values: tuple) -> Row:
    """The size of a text, in powers of two, and its metadata, one bucket each."""
    marks = [f"size={size.bit_length()}", *(f"{i}={v}" for i, v in enumerate(values))]
    used = np.unique([zlib.crc32(m.encode()) % BUCKETS for m in marks])
    return used, np.ones(len(used))


def _logits(model: tuple[np.ndarray, np.ndarray], rows: list[Row]) -> np.ndarray:
    return np.array([model[1] + v @ model[0][b] for b, v in rows]).reshape(-1, 2)


def co_train(labelled: list[tuple[Row, Row]], labels: np.ndarray, others: list[tuple[Row, Row]],
             rounds: int = ROUNDS, share: float = SHARE) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Weights, biases and temperature of each view; a fifth of the labels only calibrates."""
    apart = np.arange(len(labels)) % 5 == 4
    own = [[r[v] for r, a in zip(labelled, apart, strict=True) if not a] for v in (0, 1)]
    known = [list(labels[~apart]) for _ in (0, 1)]
    free = [set(range(len(others))) for _ in (0, 1)]  # not yet labelled for this view
    for turn in range(rounds + 1):
        models = [train_ftrl(own[v], np.array(known[v]), 2) for v in (0, 1)]
        if turn == rounds or not others:
            break
        for v in (0, 1):
            p = softmax(_logits(models[v], [o[v] for o in others]))
            for label in (0, 1):
                for i in np.argsort(-p[:, label], kind="stable")[: int(share * len(others))]:
                    if p[i, label] > 0.9 and i in free[1 - v]:
                        free[1 - v].remove(i)
                        own[1 - v].append(others[i][1 - v])
                        known[1 - v].append(label)
    held = [r for r, a in zip(labelled, apart, strict=True) if a]
    return [(*m, fit_temperature(_logits(m, [r[v] for r in held]), labels[apart])) for v, m in enumerate(models)]


def _views(text: bytes, metadata: list) -> tuple[Row, Row]:
    return text_view(text), metadata_view(len(text), tuple(metadata))


def _features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    """Both views of each document."""
    pairs = zip(texts.cast(pa.binary()).fill_null(b"").to_pylist(), metadata.to_pylist(), strict=True)
    rows = [[{"buckets": b, "values": v} for b, v in _views(text, meta)] for text, meta in pairs]
    return pa.array(rows, pa.list_(pa.struct([("buckets", pa.list_(pa.int32())), ("values", pa.list_(pa.float64()))])))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", metadata: tuple[str, ...] = METADATA, train_docs: int = TRAIN_DOCS) -> DataFrame:
    """One row per input row: id, score (0 to 1, the probability of label 1).

    `labels` holds ids and labels 0 or 1; other labels are ignored. About
    `train_docs` documents with a label and as many without train the
    classifiers; of rows that repeat an id one is used. NULL counts as the empty
    text and as a metadata value of its own. Without labels all scores are 0.5.
    Repeated rows stay apart.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    about = F.array(*(F.col(m).cast("string") for m in metadata))
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("of")).agg(F.max(label_col).cast("int").alias("label"))
    ids = docs.select(F.col(id_col).alias("id")).join(known, F.col("id") == F.col("of"), "left")
    n = ids.agg(F.count("label").alias("labelled"), F.count(F.lit(1)).alias("all"), F.avg("label").alias("good")).first()
    if not n["labelled"]:
        return docs.select(id_col, F.lit(0.5).alias("score"))
    share = F.when(F.col("label").isNotNull(), train_docs / n["labelled"]).otherwise(train_docs / max(1, n["all"] - n["labelled"]))
    draw = F.pmod(F.xxhash64(F.lit(9), "id"), F.lit(1_000_000))
    chosen = ids.where(draw < share * 1_000_000).groupBy(F.col("id").alias("chosen")).agg(F.max("label").alias("label"))
    features = F.arrow_udf(_features, "array<struct<buckets array<int>, values array<double>>>")
    sample = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), about.alias("about"))
        .join(chosen, F.col("id") == F.col("chosen")).select("id", "label", features("text", "about").alias("views"))
        .groupBy("id").agg(F.min(F.struct("label", "views")).alias("row")).orderBy(F.xxhash64("id"), "id").select("row.*").collect()
    )
    rows = [(r["label"], tuple((np.array(v["buckets"], np.int64), np.array(v["values"])) for v in r["views"])) for r in sample]
    known_rows = [(y, v) for y, v in rows if y is not None]
    models = spark.sparkContext.broadcast(
        co_train([v for _, v in known_rows], np.array([y for y, _ in known_rows], np.int64), [v for y, v in rows if y is None]))
    prior = np.log((n["good"] * n["labelled"] + 1) / ((1 - n["good"]) * n["labelled"] + 1))

    @F.arrow_udf("double")
    def scored(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        out = []
        for text, meta in zip(texts.cast(pa.binary()).fill_null(b"").to_pylist(), metadata.to_pylist(), strict=True):
            odds = [np.diff(_logits(m[:2], [view])[0])[0] / m[2] for m, view in zip(models.value, _views(text, meta), strict=True)]
            out.append(float(softmax(np.array([0.0, sum(odds) - prior]))[1]))
        return pa.array(out, pa.float64())

    return docs.select(id_col, scored(text_col, about).alias("score"))
