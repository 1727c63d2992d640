"""Scoring with stored linear multi-class models (one weight per class and term).

A model is a bounded artifact (classes x terms rows), so its weights are
read once and inlined as literals: scoring stays a JVM projection inside
whole-stage code generation, with no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cbcflow.functions.missing import is_missing

INTERCEPT = "(intercept)"


def load_linear_model(weights: DataFrame, model_name: str, version: int,
                      max_rows: int = 100_000) -> dict[str, dict[str, float]]:
    """{class_label: {term: weight}} of one stored model version (size-checked)."""
    rows = (weights.filter((F.col("model_name") == model_name) & (F.col("version") == version))
            .select("class_label", "term", "weight").distinct().limit(max_rows + 1).collect())
    if len(rows) > max_rows:
        raise ValueError(f"model {model_name} v{version} has more than {max_rows} weights")
    if not rows:
        raise ValueError(f"no weights for model {model_name} version {version}")
    model: dict[str, dict[str, float]] = {}
    for r in rows:
        model.setdefault(r["class_label"], {})[r["term"]] = float(r["weight"])
    return model


def model_terms(model: dict[str, dict[str, float]]) -> list[str]:
    return sorted({t for w in model.values() for t in w if t != INTERCEPT})


def score_linear(df: DataFrame, model: dict[str, dict[str, float]], prediction: str = "prediction",
                 probability: str = "probability") -> DataFrame:
    """Rows with every input present get prediction (argmax, ties alphabetical) and softmax probabilities.

    Probabilities are in class_label ascending order.
    """
    classes = sorted(model)
    terms = model_terms(model)
    complete = ~F.greatest(*[is_missing(t) for t in terms])
    scores: list[Column] = []
    for c in classes:
        w = model[c]
        s = F.lit(w.get(INTERCEPT, 0.0))
        for t in terms:
            if w.get(t, 0.0) != 0.0:
                s = s + F.lit(w[t]) * F.col(t)
        scores.append(s)
    x = df.filter(complete).withColumns({f"_s{i}": s for i, s in enumerate(scores)})
    names = [F.col(f"_s{i}") for i in range(len(classes))]
    top = F.greatest(*names) if len(names) > 1 else names[0]
    x = x.withColumn("_m", top)
    exps = [F.exp(n - F.col("_m")) for n in names]
    total = exps[0]
    for e in exps[1:]:
        total = total + e
    x = x.withColumn("_z", total)
    pred = None
    for c, n in zip(classes, names):
        pred = F.when(n == F.col("_m"), F.lit(c)) if pred is None else pred.when(n == F.col("_m"), F.lit(c))
    x = x.withColumn(prediction, pred).withColumn(
        probability, F.array(*[F.exp(n - F.col("_m")) / F.col("_z") for n in names]))
    return x.drop(*[f"_s{i}" for i in range(len(classes))], "_m", "_z")
