"""Statistics across the columns of one row, skipping missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cbcflow.functions.missing import nan_to_null


def _present(cols):
    return F.filter(F.array(*[nan_to_null(F.col(c) if isinstance(c, str) else c) for c in cols]),
                    lambda x: x.isNotNull())


def row_mean(*cols) -> Column:
    """Mean of the non-missing values (NULL and NaN skipped); NULL if none."""
    vals = _present(cols)
    n = F.size(vals)
    total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(n > 0, total / n)


def row_std(*cols) -> Column:
    """Sample standard deviation (divisor n - 1) of the non-missing values.

    NULL with fewer than two values. Two passes over the small array keep it
    numerically stable.
    """
    vals = _present(cols)
    n = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / n
    ss = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(n > 1, F.sqrt(ss / (n - 1)))


def row_sum(*cols) -> Column:
    """Sum with missing values (NULL and NaN) counted as zero."""
    total = F.lit(0.0)
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        total = total + F.coalesce(nan_to_null(c), F.lit(0.0))
    return total
