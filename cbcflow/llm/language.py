"""Language identification by sparse multinomial logistic regression.

A text is its hashed character 1- to 3-grams, weighed by TF-IDF with document
frequencies of the whole labelled corpus. The weights are trained online with
follow-the-regularised-leader (FTRL-proximal) under an elastic-net penalty,
which leaves most of them at zero, on a bounded sample of labelled documents.
A temperature fitted on documents kept out of training calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cbcflow.llm.storage import bound_batches

#: n-grams are hashed into this many buckets.
BUCKETS = 1 << 15
#: About this many labelled documents are used for training, in so many passes.
TRAIN_DOCS, PASSES = 4_000, 3
#: Term frequencies are shares of a text's n-grams; this brings them near 1 for common ones.
SCALE = 100.0
#: The answer for a text without letters.
UNKNOWN = "und"


@cache
def _folds() -> np.ndarray:
    """Each code point of the basic plane in lower case if it is a letter, else a space."""
    chars = map(chr, range(1 << 16))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in chars], np.uint32)


def ngram_counts(text: bytes) -> np.ndarray | None:
    """Occurrences of each bucket's n-grams in a UTF-8 text; None if it has no letters."""
    points = np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    c = np.where(points < 1 << 16, _folds()[points & 0xFFFF], points)
    if (beyond := points >= 1 << 16).any():
        c[beyond & np.isin(points, [p for p in np.unique(points[beyond]).tolist() if not chr(p).isalpha()])] = 32
    blank = c == 32
    if blank.all():
        return None
    c = np.concatenate(([32], c[~(blank & np.append(blank[1:], True))], [32])).astype(np.uint32)
    two = c[:-1] * np.uint32(0x01000193) + c[1:]
    three = two[:-1] * np.uint32(0x01000193) + c[2:]
    grams = np.concatenate((c[1:-1], two, three)) * np.uint32(0x9E3779B1)
    return np.bincount(grams >> np.uint32(17), minlength=BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, their weights per bucket (IDF included), biases and the temperature."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        used = np.flatnonzero(counts)
        return self.bias + (counts[used] * (SCALE / counts.sum())) @ self.weights[used]

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        counts = ngram_counts(text) if self.languages else None
        if counts is None:
            return UNKNOWN, 0.0
        p = softmax(self.logits(counts) / self.temperature)
        return self.languages[int(p.argmax())], float(min(1.0, p.max()))


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int, passes: int = PASSES,
               rate: float = 0.1, smooth: float = 1.0, l1: float = 0.02, l2: float = 0.02,
               seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Weights (BUCKETS x classes) and biases of a multinomial logistic regression.

    Each row is (buckets, values). Gradients are summed per coordinate in `z`;
    a weight leaves zero only once its sum exceeds `l1`.
    """
    z, n = np.zeros((BUCKETS + 1, n_classes)), np.zeros((BUCKETS + 1, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            used, values = np.append(rows[i][0], BUCKETS), np.append(rows[i][1], 1.0)
            w = weights(z[used], n[used])
            error = softmax(values @ w)
            error[labels[i]] -= 1.0
            g = values[:, None] * error
            z[used] += g - (np.sqrt(n[used] + g * g) - np.sqrt(n[used])) / rate * w
            n[used] += g * g
    w = weights(z, n)
    return w[:-1], w[-1]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest.

    As in Platt scaling, each label counts as slightly uncertain, by one case
    in the number of labels: else faultless predictions would call for 0.
    """
    if not len(labels):
        return 1.0
    doubt, n_classes = 1 / (len(labels) + 2), logits.shape[1]
    target = np.full(logits.shape, doubt / n_classes)
    target[np.arange(len(labels)), labels] += 1 - doubt
    tried = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    loss = [-(target * np.log(softmax(logits / t) + 1e-300)).sum() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_language_model(docs: DataFrame, text_col: str = "text", label_col: str = "lang", key_col: str = "doc_id",
                       train_docs: int = TRAIN_DOCS) -> LanguageModel:
    """Learn from the labelled rows of `docs`.

    Document frequencies cover every labelled row; the weights are trained on
    about `train_docs` of them, chosen by a hash of `key_col`, of which a fifth
    only sets the temperature. Without labelled text the model knows no language.
    """
    bound_batches(docs.sparkSession)
    labelled = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).alias("label"), F.xxhash64(F.lit(3), F.col(key_col)).alias("draw"))

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                if (counts := ngram_counts(text)) is not None:
                    total[:-1] += counts > 0
                    total[-1] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS + 1)), pa.array(total)], ["bucket", "n"])

    sums = labelled.select("text").mapInArrow(document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    frequency = np.zeros(BUCKETS + 1)
    for r in sums.collect():
        frequency[r["bucket"]] = r["n"]
    idf = np.log((1 + frequency[-1]) / (1 + frequency[:-1])) + 1

    @F.arrow_udf("struct<buckets array<int>, counts array<int>>")
    def sparse(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.cast(pa.binary()).to_pylist():
            counts = ngram_counts(text)
            used = np.flatnonzero(counts) if counts is not None else []
            rows.append({"buckets": used, "counts": counts[used] if len(used) else []})
        return pa.array(rows, pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    share = min(1.0, train_docs / max(1.0, frequency[-1]))
    chosen = labelled.where(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = chosen.select("label", "draw", sparse("text").alias("x")).select("label", "draw", "x.*").toPandas()
    return _fit_sample(sample[sample["counts"].map(len) > 0].sort_values("draw"), idf)


def _fit_sample(sample: pd.DataFrame, idf: np.ndarray) -> LanguageModel:
    languages = tuple(sorted(set(sample["label"])))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0))
    label = sample["label"].map(languages.index).to_numpy()
    sparse = zip(map(np.asarray, sample["buckets"]), map(np.asarray, sample["counts"]), strict=True)
    rows = [(b, c * (SCALE / c.sum()) * idf[b]) for b, c in sparse]
    apart = np.arange(len(rows)) % 5 == 4
    weights, bias = train_ftrl([r for r, a in zip(rows, apart, strict=True) if not a], label[~apart], len(languages))
    logits = np.array([bias + v @ weights[b] for (b, v), a in zip(rows, apart, strict=True) if a])
    return LanguageModel(languages, (weights * idf[:, None]).astype(np.float32), bias, fit_temperature(logits, label[apart]))


def language_of(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """struct(lang, score) of a text. The broadcast model has BUCKETS weights per language."""
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang string, score double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.cast(pa.binary()).fill_null(b"").to_pylist()]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return predicted(text)


def identify_languages(docs: DataFrame, learn_from: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "lang", train_docs: int = TRAIN_DOCS) -> DataFrame:
    """One row per input row: id, lang_pred, score.

    The model is fitted on `learn_from`, which has the same columns and a
    label. Only the text decides the prediction. A NULL text or one without
    letters is `und` with score 0, as is every text if nothing was labelled.
    Repeated rows stay apart; other columns are not read.
    """
    model = fit_language_model(learn_from, text_col, label_col, id_col, train_docs)
    found = docs.select(F.col(id_col), language_of(F.col(text_col), model, docs).alias("found"))
    return found.select(id_col, F.col("found.lang").alias("lang_pred"), "found.score")
