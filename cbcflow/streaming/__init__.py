"""Structured Streaming versions of ingest, feature preparation and scoring.

Sources are folders of Parquet files read with a declared schema. Each
micro-batch is written by `foreachBatch` into its own `epoch` partition with
dynamic overwrite, so a micro-batch replayed after a crash replaces its
earlier attempt; the checkpoint then guarantees every file is processed
once across stops and restarts.
"""
