"""Group fairness: confusion counts per group, rates, disparities, verdicts.

Every operator takes audit rows (one per scored entity, 0/1 `label_value`
and `score`, attributes as strings). Counting is one distributed aggregate
over an unpivot of the attributes, combined map-side, so a group holding a
third of all rows costs nothing extra; everything after that works on one
row per attribute value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

RATE_METRICS = ("tpr", "tnr", "fpr", "fnr", "precision", "fdr", "npv", "for_", "ppr", "pprev")
CELLS = ("tn", "fp", "fn", "tp")


def unpivot_attributes(audit: DataFrame, attrs: list[str], keep: list[str] = ("label_value", "score")) -> DataFrame:
    """attribute, attribute_value plus `keep`, one row per audit row and attribute."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("attribute_value"))
                      for a in attrs])
    return audit.select(*keep, F.explode(pairs).alias("_a")).select("_a.*", *keep)


def group_crosstab(audit: DataFrame, attrs: list[str], label: str = "label_value",
                   score: str = "score") -> DataFrame:
    """tp, fp, tn, fn, pp, pn, label_pos, label_neg, group_size, total_entities per group."""
    long = unpivot_attributes(audit.withColumnRenamed(label, "label_value").withColumnRenamed(score, "score"),
                              attrs)
    y, s = F.col("label_value"), F.col("score")
    counts = long.groupBy("attribute", "attribute_value").agg(
        F.count_if((y == 1) & (s == 1)).alias("tp"),
        F.count_if((y == 0) & (s == 1)).alias("fp"),
        F.count_if((y == 0) & (s == 0)).alias("tn"),
        F.count_if((y == 1) & (s == 0)).alias("fn"),
    )
    w = Window.partitionBy("attribute")
    return counts.select(
        "attribute", "attribute_value", "tp", "fp", "tn", "fn",
        (F.col("tp") + F.col("fp")).alias("pp"),
        (F.col("tn") + F.col("fn")).alias("pn"),
        (F.col("tp") + F.col("fn")).alias("label_pos"),
        (F.col("tn") + F.col("fp")).alias("label_neg"),
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("group_size"),
    ).withColumn("total_entities", F.sum("group_size").over(w))


def group_rates(xtab: DataFrame) -> DataFrame:
    """The eleven rates per group; a zero denominator gives NULL."""
    c = F.col
    w = Window.partitionBy("attribute")
    return xtab.select(
        "attribute", "attribute_value", "group_size",
        F.try_divide(c("tp"), c("tp") + c("fn")).alias("tpr"),
        F.try_divide(c("tn"), c("tn") + c("fp")).alias("tnr"),
        F.try_divide(c("fp"), c("tn") + c("fp")).alias("fpr"),
        F.try_divide(c("fn"), c("tp") + c("fn")).alias("fnr"),
        F.try_divide(c("tp"), c("pp")).alias("precision"),
        F.try_divide(c("fp"), c("pp")).alias("fdr"),
        F.try_divide(c("tn"), c("pn")).alias("npv"),
        F.try_divide(c("fn"), c("pn")).alias("for_"),
        F.try_divide(c("pp"), F.sum("pp").over(w)).alias("ppr"),
        F.try_divide(c("pp"), c("group_size")).alias("pprev"),
        F.try_divide(c("tp") + c("fn"), c("group_size")).alias("prev"),
    )


def _long_rates(rates: DataFrame) -> DataFrame:
    return rates.unpivot(["attribute", "attribute_value", "group_size"], list(RATE_METRICS),
                         "metric", "group_rate")


def _ratio(rate, ref, fill: float) -> F.Column:
    return (F.when(rate.isNull() | ref.isNull(), F.lit(None).cast("double"))
            .when(ref == 0, F.when(rate > 0, F.lit(fill)))
            .otherwise(rate / ref))


def majority_groups(rates: DataFrame) -> DataFrame:
    """Per attribute, the value with the largest group (ties: smallest value)."""
    w = Window.partitionBy("attribute").orderBy(F.col("group_size").desc(), F.col("attribute_value"))
    return (rates.select("attribute", "attribute_value", "group_size")
            .withColumn("_r", F.row_number().over(w)).filter("_r = 1")
            .select("attribute", F.col("attribute_value").alias("ref_group")))


def disparity_vs_majority(rates: DataFrame, fill: float = 10.0) -> DataFrame:
    """Each rate divided by that of the attribute's largest group."""
    long = _long_rates(rates)
    ref = majority_groups(rates)
    ref_rates = long.select("attribute", F.col("attribute_value").alias("ref_group"), "metric",
                            F.col("group_rate").alias("ref_rate"))
    out = long.join(ref, "attribute").join(ref_rates, ["attribute", "ref_group", "metric"])
    return out.select("attribute", "attribute_value", "metric", "group_rate", "ref_group", "ref_rate",
                      _ratio(F.col("group_rate"), F.col("ref_rate"), fill).alias("disparity"))


def disparity_vs_min(rates: DataFrame, fill: float = 10.0) -> DataFrame:
    """Each rate divided by the smallest non-NULL value of that rate in its attribute."""
    long = _long_rates(rates)
    w = Window.partitionBy("attribute", "metric").orderBy(F.col("group_rate").asc_nulls_last(),
                                                          F.col("attribute_value"))
    ref = (long.filter(F.col("group_rate").isNotNull())
           .withColumn("_r", F.row_number().over(w)).filter("_r = 1")
           .select("attribute", "metric", F.col("attribute_value").alias("ref_group"),
                   F.col("group_rate").alias("ref_rate")))
    out = long.join(ref, ["attribute", "metric"], "left")
    return out.select("attribute", "attribute_value", "metric", "group_rate", "ref_group", "ref_rate",
                      _ratio(F.col("group_rate"), F.col("ref_rate"), fill).alias("disparity"))


def parity_verdicts(disparities: DataFrame, tau: float = 0.8) -> DataFrame:
    """Fair/unfair per rate and combined, from disparities against the largest group.

    A rate is at parity when tau <= disparity <= 1/tau; combinations use SQL's
    three-valued AND (false wins, then NULL).
    """
    at = F.when(F.col("disparity").isNotNull(),
                (F.col("disparity") >= tau) & (F.col("disparity") <= 1.0 / tau))
    wide = (disparities.withColumn("_p", at).groupBy("attribute", "attribute_value")
            .pivot("metric", list(RATE_METRICS)).agg(F.first("_p")))
    c = F.col
    return wide.select(
        "attribute", "attribute_value",
        c("ppr").alias("statistical_parity"),
        c("pprev").alias("impact_parity"),
        c("tpr").alias("tpr_parity"),
        c("fpr").alias("fpr_parity"),
        c("fdr").alias("fdr_parity"),
        c("fnr").alias("fnr_parity"),
        c("for_").alias("for_parity"),
        (c("fdr") & c("fpr")).alias("type_i_parity"),
        (c("for_") & c("fnr")).alias("type_ii_parity"),
        (c("tpr") & c("fpr")).alias("equalized_odds"),
        (c("ppr") & c("pprev")).alias("unsupervised_fairness"),
        ((c("fdr") & c("fpr")) & (c("for_") & c("fnr"))).alias("supervised_fairness"),
    )


# Per metric: the population (which rows) and the indicator (which of them count).
SIGNIFICANCE_TESTS = {
    "tpr": ("label_pos", "tp"),
    "fnr": ("label_pos", "fn"),
    "tnr": ("label_neg", "tn"),
    "fpr": ("label_neg", "fp"),
    "precision": ("pp", "tp"),
    "fdr": ("pp", "fp"),
    "npv": ("pn", "tn"),
    "for_": ("pn", "fn"),
    "pprev": ("group_size", "pp"),
    "prev": ("group_size", "label_pos"),
}


def student_t_two_sided(t, df):
    """Two-sided p-values of Student's t, by integrating its density over the tails.

    With t = sqrt(df) * tan(angle) the density is proportional to
    cos(angle) ** (df - 1). The integral ends where that has fallen by
    exp(-40), or at a right angle, and its nodes crowd towards that end.
    """
    t, power = np.abs(np.asarray(t, dtype=float)), np.asarray(df, dtype=float) - 1
    start = np.arctan2(t, np.sqrt(power + 1))
    with np.errstate(divide="ignore"):
        fall = np.where(power > 0, np.exp(-40 / np.maximum(power, 0)), 0.0)
    width = np.arccos(np.cos(start) * fall) - start
    nodes, weights = np.polynomial.legendre.leggauss(128)
    left = (1 - nodes) / 2  # share of the way still to go, before crowding
    angles = start[:, None] + width[:, None] * (1 - left**4)
    log_scale = np.array([math.lgamma(p / 2 + 1) - math.lgamma((p + 1) / 2) for p in power]) - math.log(math.pi) / 2
    density = np.exp(log_scale[:, None] + power[:, None] * np.log1p(-np.minimum(np.sin(angles) ** 2, 1 - 1e-16)) / 2)
    return np.minimum(1.0, width * ((density * 4 * left**3) @ weights))


@F.pandas_udf(T.DoubleType())
def _t_pvalue(t: pd.Series, df: pd.Series) -> pd.Series:
    tv, dv = t.to_numpy(dtype=float, na_value=np.nan), df.to_numpy(dtype=float, na_value=np.nan)
    out = np.full(tv.shape, np.nan)
    ok = np.isfinite(tv) & np.isfinite(dv) & (dv > 0)
    if ok.any():
        out[ok] = student_t_two_sided(tv[ok], dv[ok])
    return pd.Series(out)


def disparity_significance(xtab: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch two-sample t-test of each group against its attribute's largest group.

    Means and variances of 0/1 indicators follow from the group counts, so
    the test runs on one row per group and metric.
    """
    ref = majority_groups(xtab)
    rows = []
    for metric, (pop, hit) in SIGNIFICANCE_TESTS.items():
        rows.append(xtab.select("attribute", "attribute_value", F.lit(metric).alias("metric"),
                                F.col(pop).cast("double").alias("n"), F.col(hit).cast("double").alias("k")))
    long = rows[0]
    for r in rows[1:]:
        long = long.unionByName(r)
    refs = long.join(ref, "attribute").filter(F.col("attribute_value") == F.col("ref_group")).select(
        "attribute", "metric", F.col("n").alias("n_r"), F.col("k").alias("k_r"))
    g = long.join(ref, "attribute").filter(F.col("attribute_value") != F.col("ref_group")).join(
        refs, ["attribute", "metric"])
    n_g, n_r = F.col("n"), F.col("n_r")
    p_g, p_r = F.try_divide(F.col("k"), n_g), F.try_divide(F.col("k_r"), n_r)
    a = F.try_divide(n_g * p_g * (1 - p_g) / (n_g - 1), n_g)
    b = F.try_divide(n_r * p_r * (1 - p_r) / (n_r - 1), n_r)
    valid = (n_g >= 2) & (n_r >= 2) & ((F.col("_a") + F.col("_b")) > 0)
    x = g.withColumns({"_pg": p_g, "_pr": p_r}).withColumns({
        "_a": F.when((n_g >= 2) & (n_r >= 2), a), "_b": F.when((n_g >= 2) & (n_r >= 2), b)})
    x = x.withColumns({
        "t_stat": F.when(valid, (F.col("_pg") - F.col("_pr")) / F.sqrt(F.col("_a") + F.col("_b"))),
        "df": F.when(valid, (F.col("_a") + F.col("_b")) ** 2
                     / (F.col("_a") ** 2 / (n_g - 1) + F.col("_b") ** 2 / (n_r - 1))),
    })
    x = x.withColumn("p_value", F.when(valid, _t_pvalue(F.col("t_stat"), F.col("df"))))
    return x.select("attribute", "attribute_value", "metric", "t_stat", "df", "p_value",
                    (F.col("p_value") < alpha).alias("significant"))


def confusion_difference(audit: DataFrame, attrs: list[str]) -> DataFrame:
    """Per group and cell: share in the group minus share among the attribute's other rows."""
    xtab = group_crosstab(audit, attrs)
    long = xtab.unpivot(["attribute", "attribute_value", "group_size", "total_entities"], list(CELLS),
                        "cell", "count")
    long = long.withColumn("_cell_total", F.sum("count").over(Window.partitionBy("attribute", "cell")))
    rest_n = F.col("total_entities") - F.col("group_size")
    group_share = F.col("count") / F.col("group_size")
    rest_share = F.when(rest_n > 0, (F.col("_cell_total") - F.col("count")) / rest_n)
    return long.select("attribute", "attribute_value", "cell",
                       group_share.alias("group_share"), rest_share.alias("rest_share"),
                       (group_share - rest_share).alias("difference"))


def metrics_by_group(audit: DataFrame, attrs: list[str]) -> DataFrame:
    """Accuracy, recall, FPR, FNR and selection rate per group and true label.

    Splitting by the true label leaves some denominators at zero; those give 0.
    """
    long = unpivot_attributes(audit, attrs)
    y, s = F.col("label_value"), F.col("score")
    g = long.groupBy("attribute", "attribute_value", "label_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == s).alias("_ok"),
        F.count_if((y == 1) & (s == 1)).alias("_tp"),
        F.count_if((y == 0) & (s == 1)).alias("_fp"),
        F.count_if((y == 0) & (s == 0)).alias("_tn"),
        F.count_if((y == 1) & (s == 0)).alias("_fn"),
        F.count_if(s == 1).alias("_sel"),
    )

    def share(num, den):
        return F.coalesce(F.try_divide(F.col(num), den), F.lit(0.0))

    c = F.col
    return g.select(
        "attribute", "attribute_value", c("label_value").cast("int").alias("label_value"), "n",
        share("_ok", c("n")).alias("accuracy"),
        share("_tp", c("_tp") + c("_fn")).alias("recall"),
        share("_fp", c("_fp") + c("_tn")).alias("fpr"),
        share("_fn", c("_tp") + c("_fn")).alias("fnr"),
        share("_sel", c("n")).alias("selection_rate"),
    )


def balance_weights(df: DataFrame, label: str = "label_value", weight_col: str = "weight") -> DataFrame:
    """Positive rows weigh n / positives - 1 and negative rows 1, so both classes carry equal weight.

    n and the positive count are one aggregate row.
    """
    tot = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("p")).first()
    n, p = int(tot["n"]), int(tot["p"])
    pos_w = (n / p - 1.0) if p else 1.0
    return df.withColumn(weight_col, F.when(F.col(label) == 1, F.lit(pos_w)).otherwise(F.lit(1.0)))
