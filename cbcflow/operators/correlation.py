"""Association between columns: Spearman rank correlation and Theil's U."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cbcflow.functions.missing import nan_to_null
from cbcflow.operators.running import running_sums
from cbcflow.sources.workspace import new_run_dir


def _value_ranks(clean: DataFrame, k: int) -> DataFrame:
    """(a, v, n, r): for value v of column a, its rows with each column present and their average rank.

    Only one row per distinct value is ranked, never data rows, so a value
    that fills much of the table is one row per task when it is shuffled.
    """
    present = F.array(*[F.col(f"c{b}").isNotNull().cast("long") for b in range(k)])
    values = F.array(*[F.struct(F.lit(a).alias("a"), F.col(f"c{a}").alias("v")) for a in range(k)])
    counts = (
        clean.select(F.explode(values).alias("e"), present.alias("p")).where("e.v IS NOT NULL")
        .groupBy("e.a", "e.v").agg(*[F.sum(F.col("p")[b]).alias(f"n{b}") for b in range(k)])
    )
    ranks = [F.col(f"upto_n{b}") - (F.col(f"n{b}") - 1) / 2.0 for b in range(k)]
    return running_sums(counts, "a", "v", [f"n{b}" for b in range(k)]).select("a", "v", F.array(*[f"n{b}" for b in range(k)]).alias("n"), F.array(*ranks).alias("r"))


def spearman_pairs(df: DataFrame, cols: list[str], threshold: float = 0.9) -> DataFrame:
    """column_a, column_b, n, rho, flagged for every pair of `cols` (a before b).

    Each pair uses the rows where both values are present (NULL and NaN are
    missing); rho is the Pearson correlation of the average ranks, NULL when
    fewer than two rows or a constant rank list.

    Ranks depend on a value and the other column's presence alone, so they are
    computed on counts per distinct value and joined back to the rows, which
    are then read once for the sums of products. Sums and squares of the ranks
    follow from the counts.
    """
    k, spark = len(cols), df.sparkSession
    clean = df.select(*[nan_to_null(c).alias(f"c{i}") for i, c in enumerate(cols)])
    path = new_run_dir(spark, "value-ranks")
    _value_ranks(clean, k).write.parquet(path)
    table = spark.read.parquet(path)
    squares = {r["a"]: r for r in table.groupBy("a").agg(
        *[F.sum(F.col("n")[b]).alias(f"n{b}") for b in range(k)],
        *[F.sum(F.col("n")[b] * F.col("r")[b] * F.col("r")[b]).alias(f"s{b}") for b in range(k)]).collect()}
    ranked = clean
    for a in range(k):
        own = table.where(F.col("a") == a).select(F.col("v").alias(f"v{a}"), F.col("r").alias(f"r{a}"))
        ranked = ranked.join(own, F.col(f"c{a}") == F.col(f"v{a}"), "left").drop(f"v{a}")
    pairs = list(itertools.combinations(range(k), 2))
    products = ranked.agg(*[F.sum(F.col(f"r{a}")[b] * F.col(f"r{b}")[a]).alias(f"p{a}_{b}") for a, b in pairs]).first()
    out = []
    for a, b in pairs:
        n = float(squares[a][f"n{b}"]) if a in squares else 0.0
        rho = None
        if n >= 2:
            centre = n * (n + 1) ** 2 / 4  # n times the squared mean rank
            vx, vy = squares[a][f"s{b}"] - centre, squares[b][f"s{a}"] - centre
            if min(vx, vy) > 1e-12 * centre:
                rho = max(-1.0, min(1.0, (products[f"p{a}_{b}"] - centre) / math.sqrt(vx * vy)))
        out.append((cols[a], cols[b], int(n), rho, rho is not None and abs(rho) > threshold))
    return spark.createDataFrame(out, "column_a string, column_b string, n bigint, rho double, flagged boolean")


def theils_u(df: DataFrame, cols: list[str], threshold: float = 0.9) -> DataFrame:
    """column_x, column_y, theils_u = (H(x) - H(x|y)) / H(x) (1 when H(x) = 0), flagged.

    Values compare exactly as text and NULL is its own category. Joint counts
    of each pair are one map-side combined aggregate; entropies are computed
    on those counts.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    ordered = [(x, y) for x in cols for y in cols if x != y]
    arr = F.array(*[F.struct(F.lit(x).alias("column_x"), F.lit(y).alias("column_y"),
                             F.col(x).alias("vx"), F.col(y).alias("vy")) for x, y in ordered])
    joint = text.select(F.explode(arr).alias("_p")).select("_p.*").groupBy(
        "column_x", "column_y", "vx", "vy").agg(F.count(F.lit(1)).alias("nxy"))
    wp = Window.partitionBy("column_x", "column_y")
    j = joint.withColumns({
        "n": F.sum("nxy").over(wp),
        "nx": F.sum("nxy").over(Window.partitionBy("column_x", "column_y", "vx")),
        "ny": F.sum("nxy").over(Window.partitionBy("column_x", "column_y", "vy")),
    })
    # H(x|y) accumulates per joint cell; H(x) per x value (once, via the first cell of that value).
    first_x = F.row_number().over(Window.partitionBy("column_x", "column_y", "vx").orderBy("vy")) == 1
    j = j.withColumns({
        "_hxy": -(F.col("nxy") / F.col("n")) * F.log(F.col("nxy") / F.col("ny")),
        "_hx": F.when(first_x, -(F.col("nx") / F.col("n")) * F.log(F.col("nx") / F.col("n"))).otherwise(0.0),
    })
    h = j.groupBy("column_x", "column_y").agg(F.sum("_hx").alias("hx"), F.sum("_hxy").alias("hxy"))
    u = F.when(F.col("hx") <= 1e-15, F.lit(1.0)).otherwise((F.col("hx") - F.col("hxy")) / F.col("hx"))
    return h.select("column_x", "column_y", u.alias("theils_u"), (u > threshold).alias("flagged"))


def correlation_ratios(df: DataFrame, categories: list[str], measurements: list[str], threshold: float = 0.9) -> DataFrame:
    """category_column, measurement, n, correlation_ratio, flagged for every such pair.

    The ratio is the root of the share of a measurement's variance that lies
    between categories: 0 if all its values are equal, NULL without values.
    NULL is a category of its own; NULL and NaN measurements are left out. Only
    counts, means and variances per category leave the first, map-side combined
    aggregate.
    """
    def moments(m):
        v = nan_to_null(m)
        return F.struct(F.lit(m).alias("measurement"), F.count(v).alias("k"), F.avg(v).alias("mean"), F.var_pop(v).alias("var"),
                        F.min(v).alias("low"), F.max(v).alias("high"))

    per_category = None
    for c in categories:
        part = df.groupBy(F.col(c).cast("string").alias("value")).agg(F.array(*map(moments, measurements)).alias("m"))
        part = part.select(F.lit(c).alias("category_column"), F.explode("m").alias("m")).select("category_column", "m.*")
        per_category = part if per_category is None else per_category.unionByName(part)
    pair = Window.partitionBy("category_column", "measurement")
    centred = per_category.withColumn("off", F.col("mean") - F.try_divide(F.sum(F.col("k") * F.col("mean")).over(pair), F.sum("k").over(pair)))
    sums = centred.groupBy("category_column", "measurement").agg(
        F.sum("k").alias("n"), F.sum(F.col("k") * F.col("off") ** 2).alias("between"), F.sum(F.col("k") * F.col("var")).alias("within"),
        (F.min("low") == F.max("high")).alias("constant"))
    ratio = F.when(F.col("constant"), 0.0).otherwise(F.sqrt(F.try_divide("between", F.col("between") + F.col("within"))))
    return sums.select("category_column", "measurement", "n", ratio.alias("correlation_ratio"), (ratio > threshold).alias("flagged"))
