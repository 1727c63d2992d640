"""Bias audits of deployed diagnosis scores against the coded diagnoses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.functions.labels import canonical_diagnosis, is_anemia
from cbcflow.functions.missing import trim_blank
from cbcflow.operators import fairness
from cbcflow.operators.labels import latest_valid_diagnosis
from cbcflow.operators.metrics import accuracy_by, weighted_metrics
from cbcflow.plans._sql import ANEMIA_LIST, canonical
from cbcflow.plans.training_data import _TRUTH_SQL
from cbcflow.sources.tables import read_input, read_scored
from cbcflow.sources.workspace import new_run_dir

ATTRIBUTES = ["sex", "ethnic_group"]
SCORE_COLUMNS = ["score_id", "index", "model_version", "predicted_label"]


def distinct_scores(scores: DataFrame, model_version: int | None = None) -> DataFrame:
    """One row per score_id with a prediction (rows equal in score_id are copies)."""
    if model_version is not None:
        scores = scores.filter(F.col("model_version") == model_version)
    return scores.filter(F.col("predicted_label").isNotNull()).dropDuplicates(["score_id"])


def panel_patients(panels: DataFrame) -> DataFrame:
    """index -> the smallest non-NULL patient_id seen for it."""
    return panels.groupBy("index").agg(F.min("patient_id").alias("patient_id")).filter(
        F.col("patient_id").isNotNull())


def build_audit_frame(scores: DataFrame, diagnoses: DataFrame, panels: DataFrame,
                      patients: DataFrame, model_version: int = 3) -> DataFrame:
    """score_id, index, label_value, score, sex, ethnic_group: one row per scored panel.

    Binary truth and prediction are "is one of the four anemias". Scores whose
    panel lacks a valid diagnosis or a registered patient are left out.
    """
    s = distinct_scores(scores.select(*SCORE_COLUMNS), model_version)
    truth = latest_valid_diagnosis(diagnoses)
    who = panel_patients(panels.select("index", "patient_id"))
    pat = patients.select("patient_id", "sex", "ethnic_group")
    rows = s.join(truth, "index").join(who, "index").join(pat, "patient_id")
    return rows.select(
        "score_id", "index",
        is_anemia(F.col("label")).cast("int").alias("label_value"),
        is_anemia(canonical_diagnosis("predicted_label")).cast("int").alias("score"),
        F.coalesce(F.substring(F.upper(trim_blank("sex")), 1, 1), F.lit("None")).alias("sex"),
        F.coalesce(trim_blank("ethnic_group"), F.lit("None")).alias("ethnic_group"),
    )


def audit_frame(spark: SparkSession, folder: str, model_version: int = 3) -> DataFrame:
    """The audit table for one deployed model version."""
    return build_audit_frame(
        read_input(spark, folder, "panel_scores"), read_input(spark, folder, "diagnoses"),
        read_input(spark, folder, "blood_panels"), read_input(spark, folder, "patients"),
        model_version)


_AUDIT_SQL = f"""SELECT s.score_id, s."index",
       CAST(CASE WHEN t.label IN {ANEMIA_LIST} THEN 1 ELSE 0 END AS INTEGER) AS label_value,
       CAST(CASE WHEN {canonical('s.predicted_label')} IN {ANEMIA_LIST} THEN 1 ELSE 0 END AS INTEGER) AS score,
       coalesce(substr(upper(trim(p.sex)), 1, 1), 'None') AS sex,
       coalesce(trim(p.ethnic_group), 'None') AS ethnic_group
FROM (SELECT DISTINCT ON (score_id) score_id, "index", predicted_label FROM panel_scores
      WHERE model_version = 3 AND predicted_label IS NOT NULL) s
JOIN ({_TRUTH_SQL}) t USING ("index")
JOIN (SELECT "index", min(patient_id) AS patient_id FROM blood_panels GROUP BY "index"
      HAVING min(patient_id) IS NOT NULL) w USING ("index")
JOIN patients p ON p.patient_id = w.patient_id"""

AUDIT_FRAME_SQL = _AUDIT_SQL

_LONG_AUDIT_SQL = f"""SELECT 'sex' AS attribute, sex AS attribute_value, label_value, score FROM ({_AUDIT_SQL})
UNION ALL SELECT 'ethnic_group', ethnic_group, label_value, score FROM ({_AUDIT_SQL})"""

_XTAB_SQL = f"""SELECT attribute, attribute_value, tp, fp, tn, fn, tp + fp AS pp, tn + fn AS pn,
       tp + fn AS label_pos, tn + fp AS label_neg, tp + fp + tn + fn AS group_size,
       sum(tp + fp + tn + fn) OVER (PARTITION BY attribute) AS total_entities
FROM (SELECT attribute, attribute_value,
        count(*) FILTER (WHERE label_value = 1 AND score = 1) AS tp,
        count(*) FILTER (WHERE label_value = 0 AND score = 1) AS fp,
        count(*) FILTER (WHERE label_value = 0 AND score = 0) AS tn,
        count(*) FILTER (WHERE label_value = 1 AND score = 0) AS fn
      FROM ({_LONG_AUDIT_SQL}) GROUP BY attribute, attribute_value)"""


def _audit(spark, folder):
    return audit_frame(spark, folder)


def group_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts per group of each sensitive attribute."""
    return fairness.group_crosstab(_audit(spark, folder), ATTRIBUTES)


GROUP_CROSSTAB_SQL = _XTAB_SQL


def _div(a, b):
    return f"(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END)"


_RATES_SQL = f"""SELECT attribute, attribute_value, group_size,
       {_div('tp', 'tp + fn')} AS tpr, {_div('tn', 'tn + fp')} AS tnr, {_div('fp', 'tn + fp')} AS fpr,
       {_div('fn', 'tp + fn')} AS fnr, {_div('tp', 'pp')} AS precision, {_div('fp', 'pp')} AS fdr,
       {_div('tn', 'pn')} AS npv, {_div('fn', 'pn')} AS for_,
       {_div('pp', 'sum(pp) OVER (PARTITION BY attribute)')} AS ppr,
       {_div('pp', 'group_size')} AS pprev, {_div('tp + fn', 'group_size')} AS prev
FROM ({_XTAB_SQL})"""


def group_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Eleven error and selection rates per group."""
    return fairness.group_rates(fairness.group_crosstab(_audit(spark, folder), ATTRIBUTES))


GROUP_RATES_SQL = _RATES_SQL

_METRICS = fairness.RATE_METRICS
_LONG_RATES_SQL = "\nUNION ALL ".join(
    f"SELECT attribute, attribute_value, group_size, '{m}' AS metric, {m} AS group_rate FROM r" for m in _METRICS)


def _ratio_sql(rate, ref):
    return (f"CASE WHEN {rate} IS NULL OR {ref} IS NULL THEN NULL WHEN {ref} = 0 THEN "
            f"(CASE WHEN {rate} > 0 THEN 10.0 END) ELSE {rate} / {ref} END")


_MAJORITY_SQL = f"""WITH r AS ({_RATES_SQL}), l AS ({_LONG_RATES_SQL}),
ref AS (SELECT attribute, attribute_value AS ref_group FROM (
          SELECT attribute, attribute_value, row_number() OVER (PARTITION BY attribute
                 ORDER BY group_size DESC, attribute_value) AS rn FROM r) WHERE rn = 1)
SELECT l.attribute, l.attribute_value, l.metric, l.group_rate, ref.ref_group, rr.group_rate AS ref_rate,
       {_ratio_sql('l.group_rate', 'rr.group_rate')} AS disparity
FROM l JOIN ref ON l.attribute = ref.attribute
JOIN l rr ON rr.attribute = l.attribute AND rr.attribute_value = ref.ref_group AND rr.metric = l.metric"""


def disparity_vs_majority(spark: SparkSession, folder: str) -> DataFrame:
    """Rates divided by those of each attribute's largest group."""
    return fairness.disparity_vs_majority(group_rates(spark, folder))


DISPARITY_VS_MAJORITY_SQL = _MAJORITY_SQL

_MIN_SQL = f"""WITH r AS ({_RATES_SQL}), l AS ({_LONG_RATES_SQL}),
ref AS (SELECT attribute, metric, attribute_value AS ref_group, group_rate AS ref_rate FROM (
          SELECT *, row_number() OVER (PARTITION BY attribute, metric ORDER BY group_rate, attribute_value) AS rn
          FROM l WHERE group_rate IS NOT NULL) WHERE rn = 1)
SELECT l.attribute, l.attribute_value, l.metric, l.group_rate, ref.ref_group, ref.ref_rate,
       {_ratio_sql('l.group_rate', 'ref.ref_rate')} AS disparity
FROM l LEFT JOIN ref ON l.attribute = ref.attribute AND l.metric = ref.metric"""


def disparity_vs_min(spark: SparkSession, folder: str) -> DataFrame:
    """Rates divided by the smallest value of that rate within the attribute."""
    return fairness.disparity_vs_min(group_rates(spark, folder))


DISPARITY_VS_MIN_SQL = _MIN_SQL


def disparity_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Welch t-tests of each group's rates against its attribute's largest group."""
    return fairness.disparity_significance(fairness.group_crosstab(_audit(spark, folder), ATTRIBUTES))


def parity_verdicts(spark: SparkSession, folder: str, tau: float = 0.8) -> DataFrame:
    """Fair/unfair verdicts per group from the disparities against the largest group."""
    return fairness.parity_verdicts(disparity_vs_majority(spark, folder), tau)


def _p(m):
    return f"max(CASE WHEN metric = '{m}' THEN (CASE WHEN disparity IS NULL THEN NULL ELSE disparity >= 0.8 AND disparity <= 1.25 END) END)"


PARITY_VERDICTS_SQL = f"""WITH d AS ({_MAJORITY_SQL}),
w AS (SELECT attribute, attribute_value, {_p('ppr')} AS ppr, {_p('pprev')} AS pprev, {_p('tpr')} AS tpr,
        {_p('fpr')} AS fpr, {_p('fdr')} AS fdr, {_p('fnr')} AS fnr, {_p('for_')} AS for_
      FROM d GROUP BY attribute, attribute_value)
SELECT attribute, attribute_value, ppr AS statistical_parity, pprev AS impact_parity, tpr AS tpr_parity,
       fpr AS fpr_parity, fdr AS fdr_parity, fnr AS fnr_parity, for_ AS for_parity,
       fdr AND fpr AS type_i_parity, for_ AND fnr AS type_ii_parity, tpr AND fpr AS equalized_odds,
       ppr AND pprev AS unsupervised_fairness, (fdr AND fpr) AND (for_ AND fnr) AS supervised_fairness
FROM w"""


def run_bias_audit(spark: SparkSession, scored_path: str, scored_format: str, folder: str,
                   out_dir: str, model_version: int = 3, attrs=ATTRIBUTES, tau: float = 0.8) -> DataFrame:
    """Audit a scored table: writes the group counts and the report, returns the report.

    Only the columns the audit needs are read from the scored table.
    """
    scores = read_scored(spark, scored_path, scored_format, SCORE_COLUMNS)
    audit = build_audit_frame(scores, read_input(spark, folder, "diagnoses"),
                              read_input(spark, folder, "blood_panels"),
                              read_input(spark, folder, "patients"), model_version)
    xtab = fairness.group_crosstab(audit, list(attrs))
    xtab.write.mode("overwrite").parquet(os.path.join(out_dir, "group_counts"))
    xtab = spark.read.parquet(os.path.join(out_dir, "group_counts"))
    rates = fairness.group_rates(xtab)
    maj = fairness.disparity_vs_majority(rates).select(
        "attribute", "attribute_value", "metric", "group_rate", F.col("disparity").alias("majority_disparity"))
    mn = fairness.disparity_vs_min(rates).select(
        "attribute", "attribute_value", "metric", F.col("disparity").alias("min_disparity"))
    sizes = rates.select("attribute", "attribute_value", "group_size")
    report = maj.join(mn, ["attribute", "attribute_value", "metric"]).join(sizes, ["attribute", "attribute_value"])
    parity = F.when(F.col("majority_disparity").isNotNull(),
                    (F.col("majority_disparity") >= tau) & (F.col("majority_disparity") <= 1.0 / tau))
    report = report.select("attribute", "attribute_value", "metric", "group_size", "group_rate",
                           "majority_disparity", "min_disparity", parity.alias("parity"))
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def bias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rates, disparities and parity per group of the stored panel scores."""
    out = new_run_dir(spark, "bias_audit")
    return run_bias_audit(spark, os.path.join(folder, "panel_scores.parquet"), "parquet", folder, out)


BIAS_AUDIT_SQL = f"""WITH maj AS ({_MAJORITY_SQL}), mn AS ({_MIN_SQL}),
sz AS (SELECT attribute, attribute_value, group_size FROM ({_RATES_SQL}))
SELECT maj.attribute, maj.attribute_value, maj.metric, sz.group_size, maj.group_rate,
       maj.disparity AS majority_disparity, mn.disparity AS min_disparity,
       CASE WHEN maj.disparity IS NULL THEN NULL ELSE maj.disparity >= 0.8 AND maj.disparity <= 1.25 END AS parity
FROM maj JOIN mn USING (attribute, attribute_value, metric) JOIN sz USING (attribute, attribute_value)"""


def confusion_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised confusion matrix of each group minus that of the attribute's other rows."""
    return fairness.confusion_difference(_audit(spark, folder), ATTRIBUTES)


CONFUSION_DIFFERENCE_SQL = f"""WITH x AS ({_XTAB_SQL}),
l AS (SELECT attribute, attribute_value, group_size, total_entities, 'tn' AS cell, tn AS k FROM x
      UNION ALL SELECT attribute, attribute_value, group_size, total_entities, 'fp', fp FROM x
      UNION ALL SELECT attribute, attribute_value, group_size, total_entities, 'fn', fn FROM x
      UNION ALL SELECT attribute, attribute_value, group_size, total_entities, 'tp', tp FROM x),
c AS (SELECT *, sum(k) OVER (PARTITION BY attribute, cell) AS cell_total FROM l)
SELECT attribute, attribute_value, cell, CAST(k AS DOUBLE) / group_size AS group_share,
       CASE WHEN total_entities - group_size > 0 THEN CAST(cell_total - k AS DOUBLE) / (total_entities - group_size) END AS rest_share,
       CAST(k AS DOUBLE) / group_size - CASE WHEN total_entities - group_size > 0 THEN CAST(cell_total - k AS DOUBLE) / (total_entities - group_size) END AS difference
FROM c"""


def metrics_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, recall, FPR, FNR and selection rate per group and true label."""
    return fairness.metrics_by_group(_audit(spark, folder), ATTRIBUTES)


def _z(a, b):
    return f"coalesce(CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / ({b}) END, 0.0)"


METRICS_BY_GROUP_SQL = f"""SELECT attribute, attribute_value, label_value, n,
       {_z('ok', 'n')} AS accuracy, {_z('tp', 'tp + fn')} AS recall, {_z('fp', 'fp + tn')} AS fpr,
       {_z('fn', 'tp + fn')} AS fnr, {_z('sel', 'n')} AS selection_rate
FROM (SELECT attribute, attribute_value, label_value, count(*) AS n,
        count(*) FILTER (WHERE score = label_value) AS ok,
        count(*) FILTER (WHERE label_value = 1 AND score = 1) AS tp,
        count(*) FILTER (WHERE label_value = 0 AND score = 1) AS fp,
        count(*) FILTER (WHERE label_value = 0 AND score = 0) AS tn,
        count(*) FILTER (WHERE label_value = 1 AND score = 0) AS fn,
        count(*) FILTER (WHERE score = 1) AS sel
      FROM ({_LONG_AUDIT_SQL}) GROUP BY attribute, attribute_value, label_value)"""


def balance_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows weighted so both label classes carry equal total weight."""
    return fairness.balance_weights(_audit(spark, folder).select("score_id", "label_value"))


BALANCE_WEIGHTS_SQL = f"""WITH a AS ({_AUDIT_SQL}),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE label_value = 1) AS p FROM a)
SELECT score_id, label_value,
       CASE WHEN label_value = 1 AND t.p > 0 THEN CAST(t.n AS DOUBLE) / t.p - 1 ELSE 1.0 END AS weight
FROM a, t"""


def score_truth_pairs(scores: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One (truth, prediction) pair per distinct score with a prediction and a truth."""
    s = distinct_scores(scores.select("score_id", "index", "model_version", "predicted_label", "scored_at"))
    truth = latest_valid_diagnosis(diagnoses)
    return s.join(truth, "index").select(
        "score_id", "model_version", "scored_at",
        F.col("label").alias("truth"), canonical_diagnosis("predicted_label").alias("pred"))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 per deployed model version."""
    pairs = score_truth_pairs(read_input(spark, folder, "panel_scores"), read_input(spark, folder, "diagnoses"))
    return weighted_metrics(pairs, ["model_version"])


_PAIRS_SQL = f"""SELECT s.score_id, s.model_version, s.scored_at, t.label AS truth,
       {canonical('s.predicted_label')} AS pred
FROM (SELECT DISTINCT ON (score_id) * FROM panel_scores WHERE predicted_label IS NOT NULL) s
JOIN ({_TRUTH_SQL}) t USING ("index")"""

CLASSIFICATION_METRICS_SQL = f"""WITH p AS ({_PAIRS_SQL}),
cm AS (SELECT model_version, truth, pred, count(*) AS k FROM p GROUP BY ALL),
ct AS (SELECT model_version, truth AS c, sum(k) AS n_true, sum(CASE WHEN truth = pred THEN k ELSE 0 END) AS tp FROM cm GROUP BY ALL),
cp AS (SELECT model_version, pred AS c, sum(k) AS n_pred FROM cm GROUP BY ALL),
cls AS (SELECT coalesce(ct.model_version, cp.model_version) AS model_version, coalesce(ct.n_true, 0) AS n_true,
          coalesce(ct.tp, 0) AS tp, coalesce(cp.n_pred, 0) AS n_pred
        FROM ct FULL JOIN cp ON ct.model_version = cp.model_version AND ct.c = cp.c),
m AS (SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0 END AS pr,
             CASE WHEN n_true > 0 THEN tp / n_true ELSE 0 END AS rc FROM cls)
SELECT model_version, CAST(sum(n_true) AS BIGINT) AS n, sum(tp) / sum(n_true) AS accuracy,
       sum(pr * n_true) / sum(n_true) AS precision, sum(rc * n_true) / sum(n_true) AS recall,
       sum(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END * n_true) / sum(n_true) AS f1
FROM m GROUP BY model_version"""


def live_accuracy_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily accuracy of each deployed model version."""
    pairs = score_truth_pairs(read_input(spark, folder, "panel_scores"), read_input(spark, folder, "diagnoses"))
    return accuracy_by(pairs, ["model_version", F.to_date("scored_at").alias("scored_day")])


LIVE_ACCURACY_BY_DAY_SQL = f"""SELECT model_version, CAST(scored_at AS DATE) AS scored_day, count(*) AS n,
       count(*) FILTER (WHERE truth = pred) AS n_correct,
       CAST(count(*) FILTER (WHERE truth = pred) AS DOUBLE) / count(*) AS accuracy
FROM ({_PAIRS_SQL}) GROUP BY ALL"""
