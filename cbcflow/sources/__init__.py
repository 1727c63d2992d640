"""Reading inputs and writing outputs: tables, sinks, lineage, markers, models."""

from cbcflow.sources.schemas import SCHEMAS, schema_of
from cbcflow.sources.tables import TableRef, read_input, read_scored, scan_table
from cbcflow.sources.workspace import work_dir, new_run_dir

__all__ = [
    "SCHEMAS",
    "TableRef",
    "new_run_dir",
    "read_input",
    "read_scored",
    "scan_table",
    "schema_of",
    "work_dir",
]
