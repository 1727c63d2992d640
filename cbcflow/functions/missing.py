"""Missing values: NULL and floating NaN are the same thing for the pipeline."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating NaN into NULL; other values pass through."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing(c: Column | str) -> Column:
    """True when the value is NULL or NaN (never NULL itself)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | F.isnan(c)


def nulls_low(c: Column | str) -> list[Column]:
    """Sort keys placing NULL and NaN below every value: (present flag, value)."""
    v = nan_to_null(c)
    return [v.isNotNull().cast("int"), F.coalesce(v, F.lit(0.0))]


def missing_first(c: Column | str) -> list[Column]:
    """Ascending sort keys of a double column: NULL first, then NaN, then values."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNotNull().asc(), (~F.isnan(c)).asc_nulls_first(), c.asc_nulls_first()]


def trim_blank(c: Column | str) -> Column:
    """Strip leading and trailing white space of any kind (Unicode aware)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
