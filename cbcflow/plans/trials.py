"""Reports over the hyperparameter-search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cbcflow.operators import trials as ops
from cbcflow.sources.tables import read_input


def _trials(spark, folder):
    return read_input(spark, folder, "tuning_trials")


def flatten_trials(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per run with numbered trials, metrics and parameters."""
    return ops.flatten_trials(_trials(spark, folder))


_FLAT_SQL = """SELECT run_id, study, tag,
       CAST(row_number() OVER (PARTITION BY study ORDER BY started_at, run_id) AS INTEGER) AS trial_number,
       trial AS logged_trial, status,
       CASE WHEN isnan(loss) OR isinf(loss) THEN NULL ELSE loss END AS loss, duration_s,
       metrics.accuracy AS accuracy, metrics.f1_score AS f1_score, metrics.precision AS precision,
       metrics.recall AS recall, metrics.fpr_female AS fpr_female, metrics.fpr_male AS fpr_male,
       params.C AS C, params.max_iter AS max_iter, params.penalty AS penalty, params.max_depth AS max_depth,
       params.learning_rate AS learning_rate, params.n_estimators AS n_estimators
FROM tuning_trials"""

FLATTEN_TRIALS_SQL = _FLAT_SQL


def best_run(spark: SparkSession, folder: str) -> DataFrame:
    """The run with the highest F1 per experiment tag."""
    return ops.best_run(_trials(spark, folder))


BEST_RUN_SQL = """SELECT tag, run_id, study, metrics.f1_score AS f1_score, metrics.accuracy AS accuracy,
       metrics.recall AS recall
FROM tuning_trials WHERE metrics.f1_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY metrics.f1_score DESC, run_id) = 1"""


def compare_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with a positive group false-positive rate, in start order."""
    return ops.compare_runs(_trials(spark, folder))


COMPARE_RUNS_SQL = """SELECT run_id, tag, started_at, metrics.fpr_female AS fpr_female, metrics.fpr_male AS fpr_male,
       metrics.fpr_female - metrics.fpr_male AS fpr_gap,
       row_number() OVER (ORDER BY started_at, run_id) AS position
FROM tuning_trials WHERE metrics.fpr_female > 0 OR metrics.fpr_male > 0"""


def early_stop(spark: SparkSession, folder: str, patience: int = 10, pct: float = 0.01) -> DataFrame:
    """Where the no-progress stopping rule ends each study's search."""
    return ops.early_stop(ops.flatten_trials(_trials(spark, folder)), patience, pct)


_GAIN = "(f.loss IS NOT NULL AND (r.best IS NULL OR f.loss < r.best - abs(r.best * 0.0001)))"

EARLY_STOP_SQL = f"""WITH RECURSIVE f AS ({_FLAT_SQL}),
r(study, trial_number, best, misses, stopped) AS (
  SELECT study, trial_number, loss, 1, CASE WHEN 1 >= 10 THEN trial_number END FROM f WHERE trial_number = 1
  UNION ALL
  SELECT r.study, f.trial_number,
         CASE WHEN {_GAIN} THEN f.loss ELSE r.best END,
         CASE WHEN {_GAIN} THEN 0 ELSE r.misses + 1 END,
         CASE WHEN (CASE WHEN {_GAIN} THEN 0 ELSE r.misses + 1 END) >= 10 THEN f.trial_number END
  FROM r JOIN f ON f.study = r.study AND f.trial_number = r.trial_number + 1
  WHERE r.stopped IS NULL),
last AS (SELECT study, arg_max(best, trial_number) AS best_loss, max(stopped) AS stopped_after FROM r GROUP BY study)
SELECT study, (SELECT count(*) FROM f WHERE f.study = last.study) AS n_trials,
       CAST(stopped_after AS INTEGER) AS stopped_after, best_loss
FROM last"""
