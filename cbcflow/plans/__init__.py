"""Jobs and reports over the pipeline's tables.

Each public function takes a SparkSession and the folder holding the tables
(`<folder>/<name>.parquet`) and returns a DataFrame. Where the result can be
stated in plain SQL, a `*_SQL` constant beside the function states it for
DuckDB over the same tables, registered as views under their names.
"""
