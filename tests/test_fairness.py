"""Fairness operators on the worked two-group example and against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cbcflow.operators import fairness


def _audit(spark):
    # Made-up audit rows: group A (tp 3, fp 1, fn 1, tn 5), group B (tp 1, fp 2, fn 1, tn 2).
    rows = []
    for g, tp, fp, fn, tn in (("A", 3, 1, 1, 5), ("B", 1, 2, 1, 2)):
        rows += [(g, 1, 1)] * tp + [(g, 0, 1)] * fp + [(g, 1, 0)] * fn + [(g, 0, 0)] * tn
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "score_id bigint, grp string, label_value int, score int")


def test_rates_disparities_and_verdicts(spark):
    audit = _audit(spark)
    xtab = fairness.group_crosstab(audit, ["grp"])
    rates = {r["attribute_value"]: r for r in fairness.group_rates(xtab).collect()}
    a = rates["A"]
    assert abs(a["tpr"] - 0.75) < 1e-9 and abs(a["fpr"] - 1 / 6) < 1e-9
    assert abs(a["ppr"] - 4 / 7) < 1e-9 and abs(a["pprev"] - 0.4) < 1e-9
    d = {(r["attribute_value"], r["metric"]): r for r in fairness.disparity_vs_majority(fairness.group_rates(xtab)).collect()}
    assert d[("B", "tpr")]["ref_group"] == "A"
    assert abs(d[("B", "tpr")]["disparity"] - 2 / 3) < 1e-9 and abs(d[("B", "fpr")]["disparity"] - 3) < 1e-9
    assert abs(d[("B", "ppr")]["disparity"] - 0.75) < 1e-9 and abs(d[("B", "pprev")]["disparity"] - 1.25) < 1e-9
    v = {r["attribute_value"]: r for r in fairness.parity_verdicts(fairness.disparity_vs_majority(fairness.group_rates(xtab))).collect()}
    assert v["B"]["statistical_parity"] is False and v["B"]["impact_parity"] is True
    assert v["B"]["equalized_odds"] is False


def test_confusion_difference_example(spark):
    out = {(r["attribute_value"], r["cell"]): r["difference"] for r in fairness.confusion_difference(_audit(spark), ["grp"]).collect()}
    assert abs(out[("B", "tn")] + 0.166667) < 1e-6 and abs(out[("B", "fp")] - 0.233333) < 1e-6
    assert abs(out[("B", "fn")] - 0.066667) < 1e-6 and abs(out[("B", "tp")] + 0.133333) < 1e-6


def test_metrics_by_group_zero_denominators(spark):
    rows = {(r["attribute_value"], r["label_value"]): r for r in fairness.metrics_by_group(_audit(spark), ["grp"]).collect()}
    neg = rows[("A", 0)]
    assert neg["recall"] == 0.0 and neg["fnr"] == 0.0 and abs(neg["fpr"] - 1 / 6) < 1e-9


def _t_pvalue_numeric(t, df):
    """Two-sided Student t p-value by numerical integration of the density (brute force)."""
    x = np.linspace(abs(t), abs(t) + 200.0, 400_001)
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    dens = c * (1 + x * x / df) ** (-(df + 1) / 2)
    return 2 * np.trapezoid(dens, x)


@pytest.mark.parametrize("t,df", [(0.5, 3.0), (2.1, 10.5), (-1.3, 40.0), (3.5, 7.2)])
def test_student_t_against_integration(t, df):
    got = fairness.student_t_two_sided(np.array([t]), np.array([df]))[0]
    assert abs(got - _t_pvalue_numeric(t, df)) < 1e-6


def test_significance_statistic(spark):
    xtab = fairness.group_crosstab(_audit(spark), ["grp"])
    rows = {r["metric"]: r for r in fairness.disparity_significance(xtab).collect()}
    assert set(rows) == set(fairness.SIGNIFICANCE_TESTS)
    # pprev: A 4/10 vs B 3/6 positives; Welch statistic from the Bernoulli variances.
    pg, ng, pr, nr = 3 / 6, 6, 4 / 10, 10
    a, b = pg * (1 - pg) / (ng - 1), pr * (1 - pr) / (nr - 1)
    assert abs(rows["pprev"]["t_stat"] - (pg - pr) / math.sqrt(a + b)) < 1e-9
    assert 0 <= rows["pprev"]["p_value"] <= 1
