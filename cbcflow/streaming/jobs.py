"""Streaming ingest, feature preparation and inference over arriving panel files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cbcflow.operators import features
from cbcflow.operators.ids import panel_arrival_ids
from cbcflow.operators.linear import load_linear_model, score_linear
from cbcflow.plans.jobs import stamp_audit_columns
from cbcflow.plans.models import production_version
from cbcflow.sources.schemas import schema_of
from cbcflow.sources.sinks import is_folder, overwrite_partitions, read_table
from cbcflow.sources.tables import read_input
from cbcflow.sources.workspace import new_run_dir

EPOCH = "epoch"


def panel_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Panel files arriving in `source_dir`, read as a stream with the declared schema."""
    reader = spark.readStream.schema(schema_of("blood_panels")).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def stored_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The `blood_panels` table of a folder of tables as a stream, be it one file or a folder of files."""
    table = os.path.join(folder, "blood_panels.parquet")
    return panel_stream(spark, table) if is_folder(spark, table) else panel_stream(spark, folder, "blood_panels.parquet")


def run_available(stream: DataFrame, handle_batch, checkpoint: str) -> None:
    """Process everything that has arrived (possibly in several micro-batches), then stop."""
    q = (stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _write_epoch(rows: DataFrame, sink: str, epoch_id: int) -> None:
    overwrite_partitions(rows.withColumn(EPOCH, F.lit(epoch_id).cast("long")), sink, [EPOCH])


LEDGER_SCHEMA = "epoch long, first_id long, rows long"


def _next_id(spark: SparkSession, ledger: str, epoch_id: int) -> int:
    """First free id for `epoch_id`: after all rows of earlier epochs (a replay reuses it)."""
    led = read_table(spark, ledger)
    if led is None:
        return 1
    r = led.filter(F.col("epoch") < epoch_id).agg(F.max(F.col("first_id") + F.col("rows")).alias("n")).first()
    return int(r["n"] or 1)


def ingest_handler(sink: str, ledger: str, clock=None):
    """foreachBatch function appending panels with audit columns and gap-free ids across batches."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        start = _next_id(spark, ledger, epoch_id)
        now = (clock or (lambda: dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))()
        cols = [*batch.columns, "timestamp", "date", "id"]
        rows = panel_arrival_ids(stamp_audit_columns(batch, now), start=start).select(*cols)
        _write_epoch(rows, sink, epoch_id)
        n = spark.read.parquet(sink).filter(F.col(EPOCH) == epoch_id).count()
        spark.createDataFrame([(epoch_id, start, n)], LEDGER_SCHEMA).write.mode("append").parquet(ledger)

    return handle


def features_handler(sink: str):
    """foreachBatch function appending raw panels with their WBC/RBC row statistics."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        _write_epoch(features.add_row_statistics(batch), sink, epoch_id)

    return handle


def inference_handler(sink: str, model: dict):
    """foreachBatch function appending scored complete panels."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        scored = score_linear(features.add_row_statistics(batch), model)
        _write_epoch(scored.select("index", "received_at", "prediction", "probability"), sink, epoch_id)

    return handle


def _sink_rows(spark: SparkSession, sink: str, like: DataFrame) -> DataFrame:
    out = read_table(spark, sink)
    return out.drop(EPOCH) if out is not None else like.limit(0)


def stream_ingest_panels(spark: SparkSession, folder: str) -> DataFrame:
    """Panels read as a stream into the ingested table; a restart with no new files adds nothing."""
    run = new_run_dir(spark, "stream_ingest_panels")
    sink, ledger, ck = (os.path.join(run, x) for x in ("panels", "ledger", "checkpoint"))
    for _ in range(2):
        run_available(stored_panels(spark, folder), ingest_handler(sink, ledger), ck)
    like = stamp_audit_columns(read_input(spark, folder, "blood_panels"), dt.datetime(1970, 1, 1))
    return _sink_rows(spark, sink, like.withColumn("id", F.lit(0)))


def stream_prepare_features(spark: SparkSession, folder: str) -> DataFrame:
    """Row statistics for panels read as a stream, exactly once across restarts."""
    run = new_run_dir(spark, "stream_prepare_features")
    sink, ck = os.path.join(run, "features"), os.path.join(run, "checkpoint")
    for _ in range(2):
        run_available(stored_panels(spark, folder), features_handler(sink), ck)
    like = features.add_row_statistics(read_input(spark, folder, "blood_panels"))
    return _sink_rows(spark, sink, like)


def stream_inference(spark: SparkSession, folder: str,
                     model_name: str = "cbc_diagnosis") -> DataFrame:
    """Panels read as a stream and scored with the production model, exactly once."""
    run = new_run_dir(spark, "stream_inference")
    sink, ck = os.path.join(run, "scores"), os.path.join(run, "checkpoint")
    weights = read_input(spark, folder, "model_weights")
    model = load_linear_model(weights, model_name, production_version(weights, model_name))
    for _ in range(2):
        run_available(stored_panels(spark, folder), inference_handler(sink, model), ck)
    out = read_table(spark, sink)
    if out is None:
        return spark.createDataFrame([], "index bigint, received_at timestamp_ntz, prediction string, "
                                         "probability array<double>")
    return out.drop(EPOCH)


def _stream_sql():
    from cbcflow.plans._sql import PANEL_COLUMNS, mean2, std2
    from cbcflow.plans.models import _PANEL_ROWS_SQL, linear_score_sql

    prod = "SELECT max(version) FROM model_weights WHERE model_name = 'cbc_diagnosis' AND stage = 'Production'"
    return (
        f"SELECT {PANEL_COLUMNS}, {mean2('WBC', 'RBC')} AS mean_WBC_RBC, {std2('WBC', 'RBC')} AS std_WBC_RBC "
        "FROM blood_panels",
        f"WITH p AS ({_PANEL_ROWS_SQL}), sc AS ({linear_score_sql('SELECT * FROM p', prod)})\n"
        "SELECT p.\"index\", p.received_at, sc.prediction, sc.probability FROM sc JOIN p USING (rid)",
    )


STREAM_PREPARE_FEATURES_SQL, STREAM_INFERENCE_SQL = _stream_sql()
