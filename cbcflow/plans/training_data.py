"""Assembling the labelled training rows and their splits and samples."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.functions.hashing import unit_hash_sql
from cbcflow.functions.missing import nan_to_null
from cbcflow.operators import features, sampling
from cbcflow.operators.labels import count_labels, newest_diagnosis, with_canonical_label
from cbcflow.operators.lineage import describe_table
from cbcflow.plans._sql import canonical, mean2, missing, newest_measurements_order, std2
from cbcflow.sources.label_codes import codes_table, grow_label_codes
from cbcflow.sources.schemas import MEASUREMENTS, MODEL_INPUTS, SCHEMAS
from cbcflow.sources.tables import read_input
from cbcflow.sources.workspace import new_run_dir

TRAINING_COLUMNS = ("index", *MODEL_INPUTS, "label")


def newest_measurements(before: dt.datetime | None = None) -> Column:
    """Aggregate: the measurements of a panel's newest version (received before an instant, if given).

    Of versions received together the greater HGB wins, then the other
    measurements in their order; missing values are lowest and come out as NULL.
    """
    version = F.struct("received_at", *[nan_to_null(m).alias(m) for m in ("HGB", *[m for m in MEASUREMENTS if m != "HGB"])])
    return F.max(version if before is None else F.when(F.col("received_at") < F.lit(before), version))


def _complete_rows(rows: DataFrame, *more: str) -> DataFrame:
    """Rows of (index, panel, truth) with their statistics; those missing any model input are dropped."""
    flat = rows.select(*more, "index", "panel.*", F.col("truth.label").alias("label"))
    complete = features.add_row_statistics(flat).dropna(subset=list(MODEL_INPUTS))
    return complete.select(*more, *TRAINING_COLUMNS)


def build_training_set(panels: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """One complete labelled row per panel key: its newest version joined with its latest valid diagnosis."""
    newest = panels.groupBy("index").agg(newest_measurements().alias("panel"))
    truth = with_canonical_label(diagnoses).where("label IS NOT NULL").groupBy("index").agg(newest_diagnosis().alias("truth"))
    return _complete_rows(newest.join(truth, "index"))


def training_sets_at(panels: DataFrame, diagnoses: DataFrame, instants: Sequence[dt.datetime]) -> DataFrame:
    """The training set as it was at each of several instants, told apart by the column `as_of`.

    Only panels received and diagnoses recorded before an instant count for it.
    All instants share one aggregate per table and one join.
    """
    newest = panels.groupBy("index").agg(F.array(*[newest_measurements(t) for t in instants]).alias("panels"))
    truths = with_canonical_label(diagnoses).where("label IS NOT NULL").groupBy("index").agg(
        F.array(*[newest_diagnosis(t) for t in instants]).alias("truths"))
    times = F.array(*[F.lit(t) for t in instants])
    at = newest.join(truths, "index").select("index", F.explode(F.arrays_zip(
        times.alias("as_of"), F.col("panels").alias("panel"), F.col("truths").alias("truth"))).alias("at"))
    known = at.select("index", "at.*").where("panel IS NOT NULL AND truth IS NOT NULL")
    return _complete_rows(known, "as_of")


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Latest panel per key with its row statistics and latest valid diagnosis."""
    return build_training_set(read_input(spark, folder, "blood_panels"),
                              read_input(spark, folder, "diagnoses"))


_LATEST_PANEL_SQL = f"""SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY "index" ORDER BY {newest_measurements_order()}) AS rn
    FROM blood_panels) WHERE rn = 1"""

_TRUTH_SQL = f"""SELECT "index", label FROM (
    SELECT "index", label, row_number() OVER (PARTITION BY "index" ORDER BY recorded_at DESC, label) AS rn
    FROM (SELECT "index", recorded_at, {canonical('Diagnosis')} AS label FROM diagnoses)
    WHERE label IS NOT NULL) WHERE rn = 1"""

_TRAINING_SQL = (
    f"""SELECT "index", {", ".join(MEASUREMENTS)}, mean_WBC_RBC, std_WBC_RBC, label FROM (
    SELECT p.*, t.label, {mean2('p.WBC', 'p.RBC')} AS mean_WBC_RBC, {std2('p.WBC', 'p.RBC')} AS std_WBC_RBC
    FROM ({_LATEST_PANEL_SQL}) p JOIN ({_TRUTH_SQL}) t USING ("index"))
WHERE """
    + " AND ".join(f"NOT {missing(c)}" for c in MEASUREMENTS)
    + " AND mean_WBC_RBC IS NOT NULL AND std_WBC_RBC IS NOT NULL"
)

TRAINING_SET_SQL = _TRAINING_SQL


def label_dictionary(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Label codes fitted over the whole label table (most frequent = 0) and stored under `state_dir`.

    Training and label jobs with the same `state_dir` use these codes. Codes
    stored by earlier runs stay; labels that are new since get the next ones.
    """
    counts = count_labels(read_input(spark, folder, "diagnoses"))
    codes = grow_label_codes(counts, os.path.join(state_dir or new_run_dir(spark, "label-dictionary"), "label_codes"))
    return counts.join(F.broadcast(codes_table(spark, codes)), "label")


LABEL_DICTIONARY_SQL = f"""
SELECT label, n, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS DOUBLE) AS code FROM (
  SELECT label, count(*) AS n FROM (SELECT {canonical('Diagnosis')} AS label FROM diagnoses)
  WHERE label IS NOT NULL GROUP BY label)
"""


def split_training_set(spark: SparkSession, folder: str, test_size: float = 0.2,
                       seed: int = 0) -> DataFrame:
    """Training rows tagged "train"/"test", exactly ceil(20%) test rows."""
    return sampling.exact_test_split(training_set(spark, folder), "index", test_size, seed)


def exact_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row's split: exactly ceil(20%) "test" by a seeded shuffle."""
    return sampling.exact_test_split(training_set(spark, folder).select("index"), "index")


_SPLIT_SQL = f"""SELECT *, CASE WHEN row_number() OVER (ORDER BY {unit_hash_sql(0, '"index"')}, "index")
    <= ceil(0.2 * count(*) OVER ()) THEN 'test' ELSE 'train' END AS dataset_type
    FROM ({_TRAINING_SQL})"""

EXACT_TEST_SPLIT_SQL = f'SELECT "index", dataset_type FROM ({_SPLIT_SQL})'


def tagged_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Train rows tagged "train" stacked with test rows tagged "test"."""
    tagged = split_training_set(spark, folder)
    train = sampling.select_split(tagged, "train")
    test = sampling.select_split(tagged, "test")
    return sampling.tag_and_stack(train, test)


TAGGED_SPLITS_SQL = _SPLIT_SQL


def select_split(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """The rows of one split with the tag column dropped."""
    return sampling.select_split(tagged_splits(spark, folder), split)


SELECT_SPLIT_SQL = f"SELECT * EXCLUDE (dataset_type) FROM ({_SPLIT_SQL}) WHERE dataset_type = 'test'"


def first_rows_by_key(spark: SparkSession, folder: str, n: int = 500) -> DataFrame:
    """The validation (test) rows capped at their n smallest keys."""
    test = sampling.select_split(split_training_set(spark, folder), "test")
    return sampling.first_rows_by_key(test.select("index", "label"), "index", n)


FIRST_ROWS_BY_KEY_SQL = f"""
SELECT "index", label FROM ({_SPLIT_SQL}) WHERE dataset_type = 'test' ORDER BY "index" LIMIT 500
"""


def sample_exact_n(spark: SparkSession, folder: str, n: int = 500, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) training rows by smallest seeded key hash."""
    return sampling.sample_exact_n(training_set(spark, folder).select("index", "label"),
                                   "index", n, seed)


SAMPLE_EXACT_N_SQL = f"""
SELECT "index", label FROM ({_TRAINING_SQL}) ORDER BY {unit_hash_sql(42, '"index"')}, "index" LIMIT 500
"""


def table_extent(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Row count and time range of each training input after the optional time filter."""
    from cbcflow.operators.extent import table_extent as extent

    panels = read_input(spark, folder, "blood_panels")
    diagnoses = read_input(spark, folder, "diagnoses")
    return extent(panels, "blood_panels", "received_at", start, end).unionByName(
        extent(diagnoses, "diagnoses", "recorded_at", start, end))


TABLE_EXTENT_SQL = """
SELECT 'blood_panels' AS table_name, count(*) AS row_count, min(received_at) AS min_time, max(received_at) AS max_time FROM blood_panels
UNION ALL
SELECT 'diagnoses', count(*), min(recorded_at), max(recorded_at) FROM diagnoses
"""


def distinct_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct raw values of the sensitive attributes and of the label, with counts."""
    from cbcflow.operators.extent import value_counts

    patients = read_input(spark, folder, "patients")
    diagnoses = read_input(spark, folder, "diagnoses")
    return value_counts(patients, ["sex", "ethnic_group"]).unionByName(
        value_counts(diagnoses, ["Diagnosis"]))


DISTINCT_GROUPS_SQL = """
SELECT 'sex' AS column_name, sex AS value, count(*) AS n FROM patients GROUP BY sex
UNION ALL SELECT 'ethnic_group', ethnic_group, count(*) FROM patients GROUP BY ethnic_group
UNION ALL SELECT 'Diagnosis', Diagnosis, count(*) FROM diagnoses GROUP BY Diagnosis
"""


def lineage_record(spark: SparkSession, folder: str) -> DataFrame:
    """Lineage entries of the panel and diagnosis tables as read."""
    panels = read_input(spark, folder, "blood_panels", declared=False)
    diagnoses = read_input(spark, folder, "diagnoses", declared=False)
    return describe_table(panels, "blood_panels", ("index",)).unionByName(
        describe_table(diagnoses, "diagnoses", ("index",)))


def _lineage_sql(table: str) -> str:
    parts = []
    for i, f in enumerate(SCHEMAS[table].fields):
        q = f'"{f.name}"'
        parts.append(
            f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, CAST({i + 1} AS INTEGER) AS position, "
            f"'{f.dataType.simpleString()}' AS data_type, {'true' if f.name == 'index' else 'false'} AS is_key, "
            f"count(*) AS row_count, count(*) - count({q}) AS null_count FROM {table}")
    return "\nUNION ALL ".join(parts)


LINEAGE_RECORD_SQL = _lineage_sql("blood_panels") + "\nUNION ALL " + _lineage_sql("diagnoses")
