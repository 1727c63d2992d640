"""Row-wise feature transforms: statistics, caps, filters, dates, categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.functions.missing import is_missing, nan_to_null
from cbcflow.functions.rowstats import row_mean, row_std, row_sum


def add_row_statistics(df: DataFrame, a: str = "WBC", b: str = "RBC") -> DataFrame:
    """Add mean_<a>_<b> and std_<a>_<b> over the non-missing values of a and b."""
    return df.withColumns({
        f"mean_{a}_{b}": row_mean(a, b),
        f"std_{a}_{b}": row_std(a, b),
    })


def add_row_sum(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Add the sum of `cols` with missing values counted as zero."""
    return df.withColumn(name, row_sum(*cols))


def clip_upper(df: DataFrame, limits: dict[str, float]) -> DataFrame:
    """Cap each column at its limit. NULL stays NULL and NaN stays NaN.

    (`least` would turn NULL into the limit, and NaN compares above every
    number in Spark, so the cap is applied only to real values.)
    """
    return df.withColumns({
        c: F.when(~is_missing(c) & (F.col(c) > hi), F.lit(float(hi))).otherwise(F.col(c))
        for c, hi in limits.items()
    })


def drop_above(df: DataFrame, col: str, limit: float) -> DataFrame:
    """Drop rows whose value exceeds `limit`; rows with NULL or NaN stay."""
    return df.filter(is_missing(col) | (F.col(col) <= limit))


def largest(df: DataFrame, col: str, n: int, tiebreak: list | tuple = (),
            rank_col: str = "rank") -> DataFrame:
    """The n rows with the largest non-missing `col`, ranked 1..n.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its own n
    best rows, so only n rows per task reach the final merge.
    """
    order = [F.col(col).desc(), *tiebreak]
    top = df.filter(~is_missing(col)).orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def date_parts(df: DataFrame, col: str) -> DataFrame:
    """Add year, quarter, month and week = floor(day of month / 7) (0-4, not ISO)."""
    c = F.col(col)
    return df.withColumns({
        "year": F.year(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "week": F.floor(F.dayofmonth(c) / 7).cast("int"),
    })


def merge_categories(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Replace values equal to a mapping key (exactly) by the mapped value."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(col, F.coalesce(F.element_at(lookup, F.col(col)), F.col(col)))


def encode_categories(df: DataFrame, cols: list[str]) -> DataFrame:
    """Codes 0, 1, ... for the distinct non-NULL values of each column, by code point.

    Distinct values are found with one aggregate over an unpivot of the
    columns (map-side combined), then ranked per column.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ])).alias("kv")).select("kv.*").filter(F.col("value").isNotNull())
    distinct = long.distinct()
    w = Window.partitionBy("column_name").orderBy("value")
    return distinct.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULL and NaN with the column's mean over the non-missing values.

    The means are one aggregate row; a column with no value stays NULL.
    """
    means = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in cols]).first()
    return df.withColumns({
        c: F.coalesce(nan_to_null(c), F.lit(means[c]).cast("double")) for c in cols
    })
