"""Scheduled runs that take up what arrived since the last one, on catalog tables.

A run covers one calendar quarter of arrivals and happens at its end. It knows
nothing but the tables and markers that earlier runs saved in `state_dir`. Each
table has its own marker, committed after its partition is written; a run that
stopped in between does only what is missing, and replaces what it left half
done. The time range of a run reaches the scan of the source, so old rows are
not read again.
"""

from __future__ import annotations

import datetime as dt
import os
import zlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.functions.dates import epoch_millis
from cbcflow.functions.missing import is_missing
from cbcflow.operators import features
from cbcflow.operators.ids import panel_arrival_ids
from cbcflow.operators.labels import count_labels, encode_labels, with_canonical_label
from cbcflow.operators.linear import load_linear_model, score_linear
from cbcflow.plans._sql import PANEL_ORDER, canonical, mean2, std2
from cbcflow.plans.jobs import stamp_audit_columns
from cbcflow.plans.models import linear_score_sql, production_version
from cbcflow.sources.catalog import create_or_replace_partitions, open_table, table_refs
from cbcflow.sources.label_codes import codes_table, grow_label_codes
from cbcflow.sources.markers import commit_marker, read_commits
from cbcflow.sources.schemas import DERIVED, MODEL_INPUTS
from cbcflow.sources.tables import read_input
from cbcflow.sources.workspace import new_run_dir

RUN = "date"


def _next_quarter(t: dt.datetime) -> dt.datetime:
    month = (t.month - 1) // 3 * 3 + 4
    return dt.datetime(t.year + month // 12, month % 12, 1)


def quarters(source: DataFrame, time_col: str) -> Iterator[tuple[dt.datetime, dt.datetime]]:
    """Start and end of each calendar quarter from the first to the last time in a table."""
    first, last = source.agg(F.min(time_col), F.max(time_col)).first()
    if first is None:
        return
    start = dt.datetime(first.year, (first.month - 1) // 3 * 3 + 1, 1)
    while start <= last:
        yield start, _next_quarter(start)
        start = _next_quarter(start)


class Run:
    """One scheduled run at an instant, on the tables that its state folder holds."""

    def __init__(self, spark: SparkSession, state_dir: str, tables: tuple[str, ...], at: dt.datetime) -> None:
        self.spark, self.at = spark, at
        self.folder, self.log = os.path.join(state_dir, "tables"), os.path.join(state_dir, "markers")
        self.commits = read_commits(spark, self.log)
        # One database per state folder, so that two of them can be open in one session.
        self.tables = table_refs(f"cbcflow_{zlib.crc32(state_dir.encode()):08x}", tables, (RUN,))

    def done(self, table: str) -> bool:
        return self.commits.get(table, (0, 0))[0] >= epoch_millis(self.at)

    def rows(self, table: str) -> DataFrame | None:
        """What this run wrote to a table."""
        stored = open_table(self.spark, self.tables[table], self.folder)
        return None if stored is None else stored.where(F.col(RUN) == F.lit(self.at.date()))

    def write(self, table: str, make: Callable[[int], DataFrame | None]) -> None:
        """Write `make(rows committed so far)` to the table and commit it, unless that was done; no rows write nothing."""
        if self.done(table):
            return
        before = self.commits.get(table, (0, 0))[1]
        new = make(before)
        if new is None:
            return
        rows = create_or_replace_partitions(stamp_audit_columns(new, self.at), self.tables[table], self.folder)
        commit_marker(self.spark, self.log, table, epoch_millis(self.at), before + 1, rows)
        self.commits[table] = (epoch_millis(self.at), before + rows)


def _arrived(source: DataFrame, time_col: str, start: dt.datetime, end: dt.datetime) -> DataFrame | None:
    rows = source.where((F.col(time_col) >= F.lit(start)) & (F.col(time_col) < F.lit(end)))
    return None if rows.isEmpty() else rows


PANEL_TABLES = ("ingested_panels", "panel_features", "panel_scores")


def refresh_panels(spark: SparkSession, folder: str, state_dir: str, start: dt.datetime, end: dt.datetime,
                   model_name: str = "cbc_diagnosis") -> None:
    """Ingest, prepare and score the panels received from `start` to before `end`."""
    run = Run(spark, state_dir, PANEL_TABLES, end)

    def ingest(before: int) -> DataFrame | None:
        new = _arrived(read_input(spark, folder, "blood_panels"), "received_at", start, end)
        return None if new is None else panel_arrival_ids(new, start=before + 1)

    def score(_: int) -> DataFrame | None:
        rows = run.rows("panel_features")
        if rows is None:
            return None
        weights = read_input(spark, folder, "model_weights")
        model = load_linear_model(weights, model_name, production_version(weights, model_name))
        incomplete = rows.where(F.greatest(*[is_missing(c) for c in MODEL_INPUTS])).withColumn("prediction", F.lit(None).cast("string"))
        scored = score_linear(rows, model).drop("probability").unionByName(incomplete)
        return scored.select("id", "index", "received_at", *DERIVED, "prediction")

    run.write("ingested_panels", ingest)
    if run.done("ingested_panels"):
        run.write("panel_features", lambda _: features.add_row_statistics(run.rows("ingested_panels")))
        run.write("panel_scores", score)


def scheduled_refresh(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Ingest, prepare and score all panels in quarterly runs; returns the scored table after the last one."""
    state = state_dir or new_run_dir(spark, "scheduled_refresh")
    panels, end = read_input(spark, folder, "blood_panels"), dt.datetime(1970, 1, 1)
    for start, end in quarters(panels, "received_at"):
        refresh_panels(spark, folder, state, start, end)
    run = Run(spark, state, PANEL_TABLES, end)
    columns = ["id", "index", "received_at", *DERIVED, "prediction", "timestamp", "date"]
    scores = open_table(spark, run.tables["panel_scores"], run.folder)
    if scores is None:
        empty = features.add_row_statistics(panels.limit(0)).withColumns({"id": F.lit(0).cast("long"), "prediction": F.lit("")})
        scores = stamp_audit_columns(empty, end)
    return scores.select(*columns)


LABEL_TABLES = ("panel_labels", "rejected_labels")


def refresh_labels(spark: SparkSession, folder: str, state_dir: str, start: dt.datetime, end: dt.datetime) -> None:
    """Encode the diagnoses recorded from `start` to before `end`; rows without a valid label go to a table of their own."""
    run = Run(spark, state_dir, LABEL_TABLES, end)
    if run.done("panel_labels") and run.done("rejected_labels"):
        return
    new = _arrived(read_input(spark, folder, "diagnoses"), "recorded_at", start, end)
    if new is None:
        return
    codes = grow_label_codes(count_labels(new), os.path.join(state_dir, "label_codes"))
    coded = encode_labels(with_canonical_label(new), codes_table(spark, codes), out="code")

    def valid(_: int) -> DataFrame:
        return coded.where("label IS NOT NULL").select("index", "recorded_at", "label", F.col("code").alias("Diagnosis"))

    run.write("panel_labels", valid)
    run.write("rejected_labels", lambda _: coded.where("label IS NULL").drop("label", "code"))


def scheduled_label_refresh(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Encode all diagnoses in quarterly runs; returns the label table after the last one."""
    state = state_dir or new_run_dir(spark, "scheduled_label_refresh")
    diagnoses, end = read_input(spark, folder, "diagnoses"), dt.datetime(1970, 1, 1)
    for start, end in quarters(diagnoses, "recorded_at"):
        refresh_labels(spark, folder, state, start, end)
    run = Run(spark, state, LABEL_TABLES, end)
    labels = open_table(spark, run.tables["panel_labels"], run.folder)
    if labels is None:
        labels = with_canonical_label(diagnoses.limit(0)).withColumn("Diagnosis", F.lit(0.0))
    return labels.select("index", "recorded_at", "label", "Diagnosis")


_PRODUCTION = "SELECT max(version) FROM model_weights WHERE model_name = 'cbc_diagnosis' AND stage = 'Production'"
_NUMBERED = f"""SELECT row_number() OVER (ORDER BY {PANEL_ORDER}) AS rid, *, {mean2('WBC', 'RBC')} AS mean_WBC_RBC,
       {std2('WBC', 'RBC')} AS std_WBC_RBC, date_trunc('quarter', received_at) + INTERVAL 3 MONTH AS run_at FROM blood_panels"""

SCHEDULED_REFRESH_SQL = f"""WITH p AS ({_NUMBERED}), sc AS ({linear_score_sql('SELECT * FROM p', _PRODUCTION)})
SELECT p.rid AS id, p."index", p.received_at, p.mean_WBC_RBC, p.std_WBC_RBC, sc.prediction,
       epoch_ms(p.run_at::TIMESTAMP) AS timestamp, p.run_at::DATE AS date
FROM p LEFT JOIN sc USING (rid)"""

SCHEDULED_LABEL_REFRESH_SQL = f"""WITH d AS (
    SELECT "index", recorded_at, {canonical('Diagnosis')} AS label, date_trunc('quarter', recorded_at) AS q FROM diagnoses),
counts AS (SELECT label, q, count(*) AS n FROM d WHERE label IS NOT NULL GROUP BY label, q),
firsts AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY label ORDER BY q) = 1),
codes AS (SELECT label, CAST(row_number() OVER (ORDER BY q, n DESC, label) - 1 AS DOUBLE) AS code FROM firsts)
SELECT d."index", d.recorded_at, d.label, codes.code AS "Diagnosis" FROM d JOIN codes USING (label)"""
