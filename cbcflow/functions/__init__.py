"""Column expressions shared by the operators (JVM-side, codegen friendly)."""

from cbcflow.functions.missing import is_missing, nan_to_null, nulls_low
from cbcflow.functions.labels import (
    ANEMIAS,
    CONDITIONS,
    canonical_diagnosis,
    is_anemia,
    valid_diagnosis,
)
from cbcflow.functions.rowstats import row_mean, row_std, row_sum
from cbcflow.functions.dates import DRAW_DATE_FORMATS, epoch_millis, ntz_micros, parse_date_any
from cbcflow.functions.hashing import unit_hash

__all__ = [
    "ANEMIAS",
    "CONDITIONS",
    "DRAW_DATE_FORMATS",
    "canonical_diagnosis",
    "is_anemia",
    "is_missing",
    "nan_to_null",
    "nulls_low",
    "ntz_micros",
    "epoch_millis",
    "parse_date_any",
    "row_mean",
    "row_std",
    "row_sum",
    "unit_hash",
    "valid_diagnosis",
]
