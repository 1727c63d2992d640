"""Classification metrics, trial-log replays and exact medians."""

from __future__ import annotations

import numpy as np
from cbcflow.operators.quantiles import exact_median, values_at_ranks


def test_exact_median_histogram_path(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=4001), np.full(500, 0.25), [np.nan] * 7])
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    clean = vals[~np.isnan(vals)]
    got = values_at_ranks(df, "v", [1, 2000, len(clean)], bins=16, small=50)
    s = np.sort(clean)
    assert got == {1: s[0], 2000: s[1999], len(clean): s[-1]}
    assert abs(exact_median(df, "v") - float(np.median(clean))) < 1e-12
