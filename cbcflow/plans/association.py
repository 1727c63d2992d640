"""Associations between measurements and between patient attributes."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession

from cbcflow.operators.correlation import correlation_ratios, spearman_pairs, theils_u
from cbcflow.operators.drift import measurement_drift
from cbcflow.sources.schemas import MEASUREMENTS
from cbcflow.sources.tables import read_input

PATIENT_CATEGORIES = ["sex", "ethnic_group", "insurance", "home_site_id"]


def feature_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of every pair of the 14 measurements."""
    return spearman_pairs(read_input(spark, folder, "blood_panels"), list(MEASUREMENTS))


def _spearman_sql(a, b, k):
    x = f"(CASE WHEN isnan({a}) THEN NULL ELSE {a} END)"
    y = f"(CASE WHEN isnan({b}) THEN NULL ELSE {b} END)"
    return (f"SELECT {k} AS k, '{a}' AS column_a, '{b}' AS column_b, count(*) AS n, "
            f"CASE WHEN count(*) < 2 OR isnan(corr(rx, ry)) THEN NULL ELSE corr(rx, ry) END AS rho FROM ("
            f"SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx, "
            f"rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry "
            f"FROM (SELECT {x} AS x, {y} AS y FROM blood_panels) WHERE x IS NOT NULL AND y IS NOT NULL)")


FEATURE_RANK_CORRELATION_SQL = (
    "SELECT column_a, column_b, n, rho, coalesce(abs(rho) > 0.9, false) AS flagged FROM (\n"
    + "\nUNION ALL ".join(_spearman_sql(a, b, k) for k, (a, b) in enumerate(itertools.combinations(MEASUREMENTS, 2)))
    + ")")


def categorical_association(spark: SparkSession, folder: str) -> DataFrame:
    """Theil's uncertainty coefficient between the categorical patient columns."""
    return theils_u(read_input(spark, folder, "patients"), PATIENT_CATEGORIES)


def _theil_sql(x, y):
    return (f"SELECT '{x}' AS column_x, '{y}' AS column_y, hx, hxy FROM ("
            f"SELECT (SELECT -sum(c / n * ln(c / n)) FROM (SELECT count(*) AS c, sum(count(*)) OVER () AS n "
            f"FROM patients GROUP BY CAST({x} AS VARCHAR))) AS hx, "
            f"(SELECT -sum(nxy / n * ln(nxy / ny)) FROM (SELECT count(*) AS nxy, sum(count(*)) OVER () AS n, "
            f"sum(count(*)) OVER (PARTITION BY CAST({y} AS VARCHAR)) AS ny FROM patients "
            f"GROUP BY CAST({x} AS VARCHAR), CAST({y} AS VARCHAR))) AS hxy)")


CATEGORICAL_ASSOCIATION_SQL = (
    "SELECT column_x, column_y, u AS theils_u, u > 0.9 AS flagged FROM (SELECT column_x, column_y, "
    "CASE WHEN hx <= 1e-15 THEN 1.0 ELSE (hx - hxy) / hx END AS u FROM (\n"
    + "\nUNION ALL ".join(_theil_sql(x, y) for x in PATIENT_CATEGORIES for y in PATIENT_CATEGORIES if x != y)
    + "))")


PANEL_CATEGORIES = ["site_id", "analyzer", "sex", "ethnic_group"]


def correlation_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """How far site, analyzer, sex and ethnic group explain each measurement."""
    panels = read_input(spark, folder, "blood_panels").select("patient_id", "site_id", "analyzer", *MEASUREMENTS)
    patients = read_input(spark, folder, "patients").select("patient_id", "sex", "ethnic_group")
    return correlation_ratios(panels.join(patients, "patient_id", "left"), PANEL_CATEGORIES, list(MEASUREMENTS))


def _ratio_sql(c, m):
    return (f"SELECT '{c}' AS category_column, '{m}' AS measurement, count(*) AS n, CASE WHEN min(v) = max(v) THEN 0 "
            f"ELSE sqrt(sum((own - overall) ** 2) / sum((v - overall) ** 2)) END AS correlation_ratio FROM ("
            f"SELECT v, avg(v) OVER (PARTITION BY c) AS own, avg(v) OVER () AS overall FROM ("
            f"SELECT {c} AS c, {m} AS v FROM blood_panels LEFT JOIN patients USING (patient_id)) "
            f"WHERE v IS NOT NULL AND NOT isnan(v))")


CORRELATION_RATIO_SQL = (
    "SELECT *, correlation_ratio > 0.9 AS flagged FROM (\n"
    + "\nUNION ALL ".join(_ratio_sql(c, m) for c in PANEL_CATEGORIES for m in MEASUREMENTS)
    + ")")


#: The production model learned from panels received before this day.
LEARNED_UNTIL = dt.datetime(2025, 4, 1)


def feature_drift(spark: SparkSession, folder: str, cut: dt.datetime = LEARNED_UNTIL) -> DataFrame:
    """How far each month's measurements have moved from those that the production model learned from."""
    return measurement_drift(read_input(spark, folder, "blood_panels"), MEASUREMENTS, "received_at", cut)


_PARTS_SQL = ", ".join(f"avg(CAST(part = {i} AS INTEGER))" for i in range(11))
FEATURE_DRIFT_SQL = f"""WITH v AS (
  UNPIVOT (SELECT CASE WHEN received_at >= TIMESTAMP '2025-04-01' THEN date_trunc('month', received_at)::DATE END AS month,
           {", ".join(f"coalesce({m}, 'nan'::DOUBLE) AS {m}" for m in MEASUREMENTS)} FROM blood_panels)
  ON {", ".join(MEASUREMENTS)} INTO NAME measurement VALUE value),
e AS (SELECT measurement, quantile_disc(value, [{", ".join(f"{i / 10}" for i in range(1, 10))}]) AS edges
      FROM v WHERE month IS NULL AND NOT isnan(value) GROUP BY measurement),
p AS (SELECT v.month, v.measurement, e.edges IS NOT NULL AS known,
             CASE WHEN isnan(value) THEN 10 ELSE {" + ".join(f"coalesce(CAST(edges[{i}] < value AS INTEGER), 0)" for i in range(1, 10))} END AS part
      FROM v LEFT JOIN e USING (measurement)),
s AS (SELECT month, measurement, count(*) AS n, bool_or(known) AS known, unnest([{_PARTS_SQL}]) AS share, unnest(range(11)) AS part
      FROM p GROUP BY month, measurement)
SELECT c.month, c.measurement, any_value(c.n) AS n, max(c.share) FILTER (WHERE c.part = 10) AS missing_share,
       sum((greatest(c.share, 0.0001) - greatest(b.share, 0.0001)) * ln(greatest(c.share, 0.0001) / greatest(b.share, 0.0001))) AS psi
FROM s c LEFT JOIN s b ON b.month IS NULL AND b.known AND b.measurement = c.measurement AND b.part = c.part
WHERE c.month IS NOT NULL GROUP BY c.month, c.measurement"""
