"""Stored linear diagnosis models: versions and scoring of panel rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.operators import features
from cbcflow.operators.linear import load_linear_model, score_linear
from cbcflow.plans._sql import mean2, std2
from cbcflow.sources.schemas import MEASUREMENTS
from cbcflow.sources.tables import read_input


def model_versions(weights: DataFrame) -> DataFrame:
    """Per model name: latest version, its stage and registration, production version, sizes."""
    per_version = weights.groupBy("model_name", "version").agg(
        F.max("stage").alias("stage"), F.max("registered_at").alias("registered_at"),
        F.count_distinct("class_label").alias("n_classes"), F.count_distinct("term").alias("n_terms"),
        F.max((F.col("stage") == "Production").cast("int")).alias("_prod"))
    latest = F.max(F.struct("version", "stage", "registered_at", "n_classes", "n_terms"))
    prod = F.max(F.when(F.col("_prod") == 1, F.col("version")))
    return per_version.groupBy("model_name").agg(latest.alias("l"), prod.alias("production_version")).select(
        "model_name", F.col("l.version").alias("latest_version"), F.col("l.stage").alias("stage"),
        F.col("l.registered_at").alias("registered_at"), "production_version",
        F.col("l.n_classes").alias("n_classes"), F.col("l.n_terms").alias("n_terms"))


def latest_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Latest registered and production version of every stored model."""
    return model_versions(read_input(spark, folder, "model_weights"))


LATEST_MODEL_VERSION_SQL = """WITH v AS (SELECT model_name, version, max(stage) AS stage, max(registered_at) AS registered_at,
         count(DISTINCT class_label) AS n_classes, count(DISTINCT term) AS n_terms FROM model_weights GROUP BY ALL)
SELECT model_name, version AS latest_version, stage, registered_at,
       (SELECT max(version) FROM model_weights w WHERE w.model_name = v.model_name AND w.stage = 'Production') AS production_version,
       n_classes, n_terms
FROM v QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY version DESC) = 1"""


def production_version(weights: DataFrame, model_name: str) -> int:
    """The highest version of `model_name` staged as Production."""
    r = weights.filter((F.col("model_name") == model_name) & (F.col("stage") == "Production")).agg(
        F.max("version").alias("v")).first()
    if r["v"] is None:
        raise ValueError(f"{model_name} has no Production version")
    return int(r["v"])


def score_rows(panels: DataFrame, weights: DataFrame, model_name: str, version: int) -> DataFrame:
    """Panels with row statistics, prediction and class probabilities (complete rows only)."""
    model = load_linear_model(weights, model_name, version)
    return score_linear(features.add_row_statistics(panels), model)


def score_panels(spark: SparkSession, folder: str, model_name: str = "cbc_diagnosis",
                 version: int = 3) -> DataFrame:
    """Every complete panel row scored with a stored linear model version."""
    scored = score_rows(read_input(spark, folder, "blood_panels"), read_input(spark, folder, "model_weights"),
                        model_name, version)
    return scored.select("index", "received_at", "prediction", "probability")


_INPUT_TERMS = list(MEASUREMENTS) + ["mean_WBC_RBC", "std_WBC_RBC"]



def linear_score_sql(rows_sql: str, version_sql: str, model_name: str = "cbc_diagnosis") -> str:
    """DuckDB: (rid, prediction, probability) for the complete rows of `rows_sql` (with rid and inputs)."""
    complete = " AND ".join(f"{t} IS NOT NULL AND NOT isnan({t})" for t in _INPUT_TERMS)
    return f"""WITH c AS (SELECT * FROM ({rows_sql}) WHERE {complete}),
l AS (UNPIVOT (SELECT rid, {", ".join(_INPUT_TERMS)} FROM c) ON {", ".join(_INPUT_TERMS)} INTO NAME term VALUE x),
w AS (SELECT class_label, term, weight FROM model_weights WHERE model_name = '{model_name}' AND version = ({version_sql})),
s AS (SELECT l.rid, w.class_label, sum(w.weight * l.x) AS s FROM l JOIN w USING (term) GROUP BY ALL),
k AS (SELECT c.rid, cl.class_label, coalesce(s.s, 0) + coalesce(i.weight, 0) AS s
      FROM c CROSS JOIN (SELECT DISTINCT class_label FROM w) cl
      LEFT JOIN s ON s.rid = c.rid AND s.class_label = cl.class_label
      LEFT JOIN (SELECT class_label, weight FROM w WHERE term = '(intercept)') i ON i.class_label = cl.class_label),
e AS (SELECT rid, class_label, s, exp(s - max(s) OVER (PARTITION BY rid)) AS e FROM k)
SELECT e.rid, first(e.class_label ORDER BY e.s DESC, e.class_label) AS prediction,
       list(e.e / t.z ORDER BY e.class_label) AS probability
FROM e JOIN (SELECT rid, sum(e) AS z FROM e GROUP BY rid) t USING (rid) GROUP BY e.rid"""


_PANEL_ROWS_SQL = f"""SELECT row_number() OVER () AS rid, *, {mean2('WBC', 'RBC')} AS mean_WBC_RBC,
       {std2('WBC', 'RBC')} AS std_WBC_RBC FROM blood_panels"""

SCORE_PANELS_SQL = f"""WITH p AS ({_PANEL_ROWS_SQL}), sc AS ({linear_score_sql("SELECT * FROM p", "3")})
SELECT p."index", p.received_at, sc.prediction, sc.probability FROM sc JOIN p USING (rid)"""
