"""Row-level reports and transforms of the raw blood-panel feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.functions.dates import parse_date_any
from cbcflow.functions.hashing import unit_hash_sql
from cbcflow.operators import features, ids, sampling
from cbcflow.operators.dedupe import latest_per_key
from cbcflow.functions.missing import nulls_low
from cbcflow.plans._sql import PANEL_COLUMNS, PANEL_ORDER, latest_panel_order, mean2, missing, num, std2
from cbcflow.sources.schemas import MEASUREMENTS
from cbcflow.sources.tables import read_input


_ALL_PANEL = [f.name for f in __import__("cbcflow.sources.schemas", fromlist=["SCHEMAS"]).SCHEMAS["blood_panels"].fields]


def _panels(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "blood_panels")


def row_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample standard deviation of WBC and RBC on every panel row."""
    df = features.add_row_statistics(_panels(spark, folder))
    return df.select("index", "received_at", "WBC", "RBC", "mean_WBC_RBC", "std_WBC_RBC")


ROW_STATISTICS_SQL = f"""
SELECT "index", received_at, WBC, RBC,
       {mean2('WBC', 'RBC')} AS mean_WBC_RBC, {std2('WBC', 'RBC')} AS std_WBC_RBC
FROM blood_panels
"""


def row_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Lymphocyte plus neutrophil count per panel, missing counted as zero."""
    df = features.add_row_sum(_panels(spark, folder), ["LYMn", "NEUTn"], "counted")
    return df.select("index", "received_at", "LYMn", "NEUTn", "counted")


ROW_SUM_SQL = f"""
SELECT "index", received_at, LYMn, NEUTn,
       coalesce({num('LYMn')}, 0) + coalesce({num('NEUTn')}, 0) AS counted
FROM blood_panels
"""

CLIP_LIMITS = {"WBC": 100.0, "PLT": 1000.0}


def clip_upper(spark: SparkSession, folder: str) -> DataFrame:
    """White-cell and platelet counts capped at their upper limits."""
    df = features.clip_upper(_panels(spark, folder), CLIP_LIMITS)
    return df.select("index", "received_at", "WBC", "PLT")


CLIP_UPPER_SQL = """
SELECT "index", received_at,
       CASE WHEN NOT isnan(WBC) AND WBC > 100 THEN 100.0 ELSE WBC END AS WBC,
       CASE WHEN NOT isnan(PLT) AND PLT > 1000 THEN 1000.0 ELSE PLT END AS PLT
FROM blood_panels
"""

PLT_LIMIT = 2000.0


def drop_above(spark: SparkSession, folder: str) -> DataFrame:
    """Panels whose platelet count is at most the limit or missing."""
    return features.drop_above(_panels(spark, folder), "PLT", PLT_LIMIT)


DROP_ABOVE_SQL = f"""
SELECT {PANEL_COLUMNS} FROM blood_panels WHERE {missing('PLT')} OR PLT <= 2000
"""


def largest_values(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The n panel rows with the largest platelet counts, ranked."""
    df = _panels(spark, folder).select("index", "received_at", "PLT")
    return features.largest(df, "PLT", n, tiebreak=[F.col("index"), F.col("received_at")])


LARGEST_VALUES_SQL = """
SELECT "index", received_at, PLT,
       CAST(row_number() OVER (ORDER BY PLT DESC, "index", received_at) AS INTEGER) AS rank
FROM blood_panels WHERE PLT IS NOT NULL AND NOT isnan(PLT)
QUALIFY rank <= 100
"""


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, quarter, month and week-of-month of each panel's collection time."""
    df = _panels(spark, folder).select("index", "received_at", "collected_at")
    return features.date_parts(df, "collected_at")


DATE_PARTS_SQL = """
SELECT "index", received_at, collected_at,
       CAST(year(collected_at) AS INTEGER) AS year,
       CAST(quarter(collected_at) AS INTEGER) AS quarter,
       CAST(month(collected_at) AS INTEGER) AS month,
       CAST(floor(day(collected_at) / 7) AS INTEGER) AS week
FROM blood_panels
"""

ANALYZER_FOLDS = {"hx-210": "HX-210", "CellQ 5 ": "CellQ 5"}


def merge_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Analyzer names with listed misspellings folded into the main spelling."""
    df = _panels(spark, folder).select("index", "received_at", "analyzer")
    return features.merge_categories(df, "analyzer", ANALYZER_FOLDS)


MERGE_CATEGORIES_SQL = """
SELECT "index", received_at,
       CASE analyzer WHEN 'hx-210' THEN 'HX-210' WHEN 'CellQ 5 ' THEN 'CellQ 5' ELSE analyzer END AS analyzer
FROM blood_panels
"""


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Alphabetical integer codes for analyzer names and insurance kinds."""
    panels = features.encode_categories(_panels(spark, folder), ["analyzer"])
    patients = features.encode_categories(read_input(spark, folder, "patients"), ["insurance"])
    return panels.unionByName(patients)


ENCODE_CATEGORIES_SQL = """
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT 'analyzer' AS column_name, analyzer AS value FROM blood_panels WHERE analyzer IS NOT NULL
      UNION
      SELECT DISTINCT 'insurance', insurance FROM patients WHERE insurance IS NOT NULL)
"""


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 measurements with missing values filled by column means."""
    df = _panels(spark, folder).select("index", "received_at", *MEASUREMENTS)
    return features.impute_mean(df, list(MEASUREMENTS))


IMPUTE_MEAN_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"avg({num(c)}) AS {c}" for c in MEASUREMENTS)
    + " FROM blood_panels)\nSELECT b.\"index\", b.received_at, "
    + ", ".join(f"CASE WHEN {missing('b.' + c)} THEN m.{c} ELSE b.{c} END AS {c}" for c in MEASUREMENTS)
    + "\nFROM blood_panels b, m"
)


def parse_draw_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The typed draw date turned into a date by the first matching format."""
    df = _panels(spark, folder).select("index", "received_at", "draw_date")
    return df.withColumn("draw_day", parse_date_any("draw_date"))


def _date_case(pattern: str, fmt: str) -> str:
    return f"WHEN regexp_full_match(draw_date, '{pattern}') AND try_strptime(draw_date, '{fmt}') IS NOT NULL THEN CAST(try_strptime(draw_date, '{fmt}') AS DATE)"


PARSE_DRAW_DATES_SQL = (
    "SELECT \"index\", received_at, draw_date, CASE "
    + " ".join([
        _date_case(r"\d{2}-\d{2}-\d{4}", "%m-%d-%Y"),
        _date_case(r"\d{2}-\d{2}-\d{4}", "%d-%m-%Y"),
        _date_case(r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y"),
        _date_case(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"),
        _date_case(r"\d{1,2}/\d{1,2}/\d{4}", "%m/%d/%Y"),
        _date_case(r"\d{1,2}/\d{2}/\d{4}", "%m/%d/%Y"),
        "WHEN regexp_full_match(draw_date, '\\d{2}/\\d{2}/\\d{2}') AND try_strptime('20' || substr(draw_date, 7, 2) || '-' || substr(draw_date, 1, 2) || '-' || substr(draw_date, 4, 2), '%Y-%m-%d') IS NOT NULL "
        "THEN CAST(try_strptime('20' || substr(draw_date, 7, 2) || '-' || substr(draw_date, 1, 2) || '-' || substr(draw_date, 4, 2), '%Y-%m-%d') AS DATE)",
        _date_case(r"\d{2}\.\d{2}\.\d{4}", "%m.%d.%Y"),
        _date_case(r"\d{2}\.\d{2}\.\d{4}", "%d.%m.%Y"),
        _date_case(r"\d{4}-\d{2}-\d{2}", "%Y-%d-%m"),
    ])
    + " END AS draw_day FROM blood_panels"
)


def hash_split(spark: SparkSession, folder: str, fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """About 80/20 train/test tags by a seeded hash of the panel key."""
    df = _panels(spark, folder).select("index", "received_at")
    return sampling.hash_split(df, "index", fraction, seed)


HASH_SPLIT_SQL = f"""
SELECT "index", received_at,
       CASE WHEN {unit_hash_sql(42, '"index"')} < 0.2 THEN 'test' ELSE 'train' END AS dataset_type
FROM blood_panels
"""


def bernoulli_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """A repeatable 10% sample of panel rows by key hash."""
    return sampling.bernoulli_sample(_panels(spark, folder), "index", fraction, seed)


BERNOULLI_SAMPLE_SQL = f"""
SELECT {PANEL_COLUMNS} FROM blood_panels WHERE {unit_hash_sql(123, '"index"')} < 0.1
"""


def dedupe_resent_panels(spark: SparkSession, folder: str) -> DataFrame:
    """One version per panel: the most recently received row, then greatest HGB."""
    df = _panels(spark, folder)
    return latest_per_key(df, ["index"], [F.col("received_at"), *nulls_low("HGB")])


DEDUPE_RESENT_PANELS_SQL = f"""
SELECT {PANEL_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY "index" ORDER BY {latest_panel_order(_ALL_PANEL)}) AS rn
  FROM blood_panels) WHERE rn = 1
"""


def assign_row_ids(spark: SparkSession, folder: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Gap-free ids 1..n for all panel rows in arrival order."""
    df = ids.panel_arrival_ids(_panels(spark, folder), rows_per_bucket=rows_per_bucket)
    return df.select("id", *[c for c in df.columns if c != "id"])


ASSIGN_ROW_IDS_SQL = f"""
SELECT row_number() OVER (ORDER BY {PANEL_ORDER}) AS id, {PANEL_COLUMNS}
FROM blood_panels
"""
