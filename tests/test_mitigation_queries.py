"""The attribution reports, the experiment and the study, with short fits."""

from __future__ import annotations

import numpy as np
import pytest
from cbcflow.operators.quality import check_string_length


def test_string_lengths_outside_the_fences(spark):
    # Made-up comments: lengths 4 to 7 are usual, one is far too long.
    rows = [("x" * (4 + i % 4), "same", i) for i in range(40)] + [("y" * 60, "same", 0), (None, None, 0)]
    out = {r.column_name: r for r in check_string_length(spark.createDataFrame(rows, "a string, b string, n int"), "t").collect()}
    a = out["a"]
    assert (a.n_values, a.min_length, a.max_length, a.q1, a.q3, a.n_outliers) == (41, 4, 60, 5.0, 7.0, 1)
    assert (a.lower_fence, a.upper_fence, a.outlier_share) == (2.0, 10.0, 1 / 41)
    assert out["b"].n_outliers == 0
    assert check_string_length(spark.createDataFrame([(1,)], "n int"), "t").count() == 0
