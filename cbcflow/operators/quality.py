"""Data-integrity checks. Each returns one report row per table and column.

Columns are unpivoted into (column_name, value) pairs inside the scan and
counted with aggregates that combine map-side, so a table is read once per
check whatever its width, and repeated values never travel twice from one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cbcflow.functions.missing import nan_to_null, trim_blank

NULL_TEXTS = ("", "null", "none", "nan", "na", "n/a", "<na>")
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{N}]"


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _q(c: str):
    return F.col(f"`{c}`")


def _pairs(df: DataFrame, cols: list[str], value) -> DataFrame:
    """column_name and value(c) for every row and column in `cols`."""
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in cols])
    return df.select(F.explode(arr).alias("_p")).select("_p.column_name", "_p.value")


def _all_columns(df: DataFrame, table: str, cols: list[str], body: DataFrame, on="column_name") -> DataFrame:
    """Left-join the per-column results onto the full column list (absent -> zero)."""
    names = df.sparkSession.createDataFrame([(table, c) for c in cols], "table_name string, column_name string")
    return names.join(body, on, "left")


def _as_text(df: DataFrame, c: str):
    """A value as text for exact distinct counting (NaN and NULL both NULL)."""
    dt = df.schema[c].dataType
    v = _q(c)
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        v = nan_to_null(v)
    return v.cast("string") if not isinstance(dt, (T.StructType, T.ArrayType, T.MapType)) else F.to_json(v)


def check_single_value(df: DataFrame, table: str) -> DataFrame:
    """n_distinct = distinct non-missing values; single_value = (n_distinct = 1)."""
    cols = df.columns
    pairs = _pairs(df, cols, lambda c: _as_text(df, c)).filter(F.col("value").isNotNull())
    counts = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    out = _all_columns(df, table, cols, counts).fillna(0, subset=["n_distinct"])
    return out.select("table_name", "column_name", "n_distinct", (F.col("n_distinct") == 1).alias("single_value"))


def check_special_characters(df: DataFrame, table: str, max_share: float = 0.001) -> DataFrame:
    """Share of non-empty string values with no letter and no digit; fail above max_share."""
    cols = string_columns(df)
    pairs = _pairs(df, cols, _q).filter(F.col("value").isNotNull())
    special = (F.length("value") > 0) & ~F.col("value").rlike(LETTER_OR_DIGIT)
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values"),
                                              F.count_if(special).alias("n_special"))
    out = _all_columns(df, table, cols, counts).fillna(0, subset=["n_values", "n_special"])
    share = F.try_divide(F.col("n_special"), F.col("n_values"))
    return out.select("table_name", "column_name", "n_values", "n_special", share.alias("share"),
                      F.coalesce(share <= max_share, F.lit(True)).alias("passed"))


def check_mixed_nulls(df: DataFrame, table: str) -> DataFrame:
    """Every spelling of a missing value per column, and whether a column mixes several.

    Forms: SQL NULL ("sql_null"), NaN ("nan"), and texts whose trimmed
    lower-case form is a null word ("text", kept exactly as stored).
    """
    parts = []
    for f in df.schema.fields:
        c = _q(f.name)
        forms = [F.when(c.isNull(), F.struct(F.lit("sql_null").alias("kind"), F.lit(None).cast("string").alias("null_form")))]
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            forms.append(F.when(F.isnan(c), F.struct(F.lit("nan").alias("kind"), F.lit(None).cast("string").alias("null_form"))))
        if isinstance(f.dataType, T.StringType):
            forms.append(F.when(F.lower(trim_blank(c)).isin(*NULL_TEXTS),
                                F.struct(F.lit("text").alias("kind"), c.alias("null_form"))))
        parts.append(F.struct(F.lit(f.name).alias("column_name"), F.coalesce(*forms).alias("form")))
    x = df.select(F.explode(F.array(*parts)).alias("_p")).filter(F.col("_p.form").isNotNull())
    counts = x.groupBy(F.col("_p.column_name").alias("column_name"), F.col("_p.form.kind").alias("kind"),
                       F.col("_p.form.null_form").alias("null_form")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column_name")
    return counts.withColumn("forms_in_column", F.count(F.lit(1)).over(w)).select(
        F.lit(table).alias("table_name"), "column_name", "kind", "null_form", "n", "forms_in_column",
        (F.col("forms_in_column") <= 1).alias("passed"))


def check_mixed_types(df: DataFrame, table: str, low: float = 0.01, high: float = 0.10) -> DataFrame:
    """Numeric versus text share of each string column; flag a rare kind in [low, high]."""
    cols = string_columns(df)
    pairs = _pairs(df, cols, _q).filter(F.col("value").isNotNull())
    numeric = trim_blank("value").rlike(NUMERIC_TEXT)
    counts = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values"),
                                              F.count_if(numeric).alias("_num"))
    out = _all_columns(df, table, cols, counts).fillna(0, subset=["n_values", "_num"])
    num_share = F.try_divide(F.col("_num"), F.col("n_values"))
    out = out.withColumn("numeric_share", num_share).withColumn("text_share", 1 - F.col("numeric_share"))
    rare = F.least("numeric_share", "text_share")
    return out.select("table_name", "column_name", "n_values", "numeric_share", "text_share",
                      F.coalesce((rare >= low) & (rare <= high), F.lit(False)).alias("flagged"))


def check_string_variants(df: DataFrame, table: str) -> DataFrame:
    """Distinct spellings sharing one base form (lower case, letters and digits only)."""
    cols = string_columns(df)
    pairs = _pairs(df, cols, _q).filter(F.col("value").isNotNull())
    base = F.regexp_replace(F.lower("value"), NOT_LETTER_OR_DIGIT, "")
    spelled = pairs.withColumn("base_form", base).filter(F.length("base_form") > 0).groupBy(
        "column_name", "base_form", "value").agg(F.count(F.lit(1)).alias("_n"))
    g = spelled.groupBy("column_name", "base_form").agg(
        F.count(F.lit(1)).alias("n_variants"), F.sort_array(F.collect_list("value")).alias("variants"),
        F.sum("_n").alias("n_rows"))
    return g.filter(F.col("n_variants") >= 2).select(
        F.lit(table).alias("table_name"), "column_name", "base_form", "n_variants", "variants", "n_rows")


def check_duplicates(df: DataFrame, table: str, max_share: float = 0.05) -> DataFrame:
    """1 - distinct rows / rows (NULL = NULL, NaN = NaN, nested fields alike); fail above max_share."""
    groups = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    tot = groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
                     F.count(F.lit(1)).alias("n_distinct_rows"))
    share = 1 - F.try_divide(F.col("n_distinct_rows"), F.col("n_rows"))
    return tot.select(F.lit(table).alias("table_name"), "n_rows", "n_distinct_rows",
                           share.alias("duplicate_share"), F.coalesce(share <= max_share, F.lit(True)).alias("passed"))


ELIGIBLE = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.StringType, T.BooleanType)


def _categorical_stats(df: DataFrame, approx: bool, rsd: float):
    """One aggregate row: row count, per-column missing flags and whole-number flags.

    Distinct counts come from HyperLogLog sketches (approx) or from one
    unpivot-and-distinct pass (exact), instead of one Expand per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = _q(f.name)
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        v = nan_to_null(c) if is_float else c
        if approx:
            aggs.append(F.approx_count_distinct(v, rsd).alias(f"_d{i}"))
        aggs.append(F.max(v.isNull().cast("int")).alias(f"_m{i}"))
        if is_float:
            whole = (v == F.floor(v)) & (F.abs(v) != F.lit(float("inf")))
            aggs.append(F.coalesce(F.bool_and(F.when(v.isNotNull(), whole)), F.lit(True)).alias(f"_w{i}"))
    st = df.agg(*aggs).first().asDict()
    if not approx:
        pairs = _pairs(df, df.columns, lambda c: _as_text(df, c)).filter(F.col("value").isNotNull())
        counts = {r[0]: r[1] for r in pairs.distinct().groupBy("column_name").count().collect()}
        for i, f in enumerate(df.schema.fields):
            st[f"_d{i}"] = counts.get(f.name, 0)
    return st


def detect_categorical(df: DataFrame, table: str, threshold: float = 5.0, approx: bool = False,
                       rsd: float = 0.01) -> DataFrame:
    """Per column: distinct values (missing counts once), rows, and the categorical verdict.

    Eligible are integer, string and boolean columns, and double columns
    holding only whole numbers; never timestamps or dates. With `approx`,
    distinct counts come from HyperLogLog sketches merged across tasks.
    """
    st = _categorical_stats(df, approx, rsd)
    n_rows = int(st["_rows"])
    rows = []
    for i, f in enumerate(df.schema.fields):
        d = int(st[f"_d{i}"] or 0) + int(st[f"_m{i}"] or 0)
        if isinstance(f.dataType, ELIGIBLE):
            eligible = True
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            eligible = bool(st[f"_w{i}"])
        else:
            eligible = False
        rows.append((table, f.name, d, n_rows, eligible and d <= threshold / 100.0 * n_rows))
    name = "n_distinct_est" if approx else "n_distinct"
    dtype = "double" if approx else "bigint"
    schema = f"table_name string, column_name string, {name} {dtype}, n_rows bigint, categorical boolean"
    if approx:
        rows = [(t, c, float(d), n, k) for t, c, d, n, k in rows]
    return df.sparkSession.createDataFrame(rows, schema)


def check_string_length(df: DataFrame, table: str, categorical: set[str] = frozenset(),
                        k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Values of outlying length in non-categorical string columns (Tukey fences on lengths).

    Quartiles of the lengths come from mergeable quantile sketches.
    """
    cols = [c for c in string_columns(df) if c not in categorical]
    if not cols:
        return df.sparkSession.createDataFrame([], STRING_LENGTH_SCHEMA)
    pairs = _pairs(df, cols, _q).filter(F.col("value").isNotNull()).withColumn("len", F.length("value"))
    q = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("len", [0.25, 0.75], accuracy).alias("_q"),
        F.min("len").alias("min_length"), F.max("len").alias("max_length"))
    q = q.select("column_name", "n_values", "min_length", "max_length",
                 F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("q3"))
    q = q.withColumns({"lower_fence": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                       "upper_fence": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    flagged = pairs.join(F.broadcast(q.select("column_name", "lower_fence", "upper_fence")), "column_name").groupBy(
        "column_name").agg(F.count_if((F.col("len") < F.col("lower_fence")) | (F.col("len") > F.col("upper_fence")))
                           .alias("n_outliers"))
    out = q.join(flagged, "column_name", "left").fillna(0, subset=["n_outliers"])
    return out.select(F.lit(table).alias("table_name"), "column_name", "n_values", "min_length", "max_length",
                      "q1", "q3", "lower_fence", "upper_fence", "n_outliers",
                      (F.col("n_outliers") / F.col("n_values")).alias("outlier_share"))


STRING_LENGTH_SCHEMA = ("table_name string, column_name string, n_values bigint, min_length int, max_length int, "
                        "q1 double, q3 double, lower_fence double, upper_fence double, n_outliers bigint, "
                        "outlier_share double")
