"""Whitening against numpy's own eigenvectors, close and missing directions included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cbcflow.llm.eigen import leading_eigenpairs
from cbcflow.llm.whitening import Whitening, components_as_rows, fixed_point, whiten

SCHEMA = "vec_id long, vector array<long>, x string, size int"


@pytest.mark.parametrize("size", [1, 2, 3, 40])
@pytest.mark.parametrize("kind", ["random", "equal", "zero", "pairs"])
def test_eigenpairs(size, kind):
    rng = np.random.default_rng(size)
    turn, _ = np.linalg.qr(rng.standard_normal((size, size)))
    values = {"random": rng.random(size) * 9, "equal": np.full(size, 2.0), "zero": np.zeros(size), "pairs": np.arange(size) // 2 + 1e-13 * np.arange(size)}[kind]
    matrix = (turn * values) @ turn.T
    found, axes = leading_eigenpairs((matrix + matrix.T) / 2, 10)
    assert np.allclose(found, np.sort(values)[::-1][:10], atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-11)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = np.floor(rng.standard_normal((400, 12)) @ rng.standard_normal((12, 12)) * 50).astype(int) + 1_000_000
    x[1] = x[0]
    odd = [(900, None, "", 0), (901, [], "", 0), (902, [1, None] + [3] * 10, "", 0), (903, [7], "", 0)]
    table = spark.createDataFrame([(i // 2, v.tolist(), "clash", 1) for i, v in enumerate(x)] + odd, SCHEMA).repartition(3)
    rows = components_as_rows(whiten(table, most=5)).collect()
    values, axes = np.linalg.eigh(np.cov((x - 1_000_000).T, bias=True))
    values, axes = values[::-1][:5], axes[:, ::-1][:, :5]
    want = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    apart = np.square(len(x) * x - x.sum(axis=0)).sum(axis=1)
    assert len(rows) == 5 * len(x) and {r.n for r in rows} == {len(x)} and max(r.identity_error for r in rows) < 1e-9
    expected = sorted((i // 2, c + 1, int(apart[i]), abs(want[i, c])) for i in range(len(x)) for c in range(5))
    assert np.allclose(sorted((r.vec_id, r.component, r.deviation, abs(r.whitened)) for r in rows), expected, rtol=1e-9)
    shares = {r.component: r.explained for r in rows}
    assert np.allclose([shares[c] for c in range(1, 6)], values / np.trace(np.cov(x.T, bias=True)))


def test_deviations_of_any_size_are_exact():
    for n, x in ((3, 5), (10**9, 2**33), (10**12, 2**52)):
        model = Whitening(n, np.array([n // 2, 7]), np.zeros((2, 0)), np.zeros(0), 1.0)
        assert model.deviations(np.array([[x, -x]])) == [(n * x - n // 2) ** 2 + (-n * x - 7) ** 2]


def test_tables_without_directions(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    assert whiten(spark.createDataFrame([(1, None, "", 0)], SCHEMA)).collect() == []
    same = whiten(spark.createDataFrame([(1, [4, 5], "", 0), (1, [4, 5], "", 0)], SCHEMA)).collect()
    assert [(r.vec_id, r.n, int(r.deviation), r.whitened, r.identity_error) for r in same] == [(1, 2, 0, [], 0.0)] * 2


def test_fixed_point(spark):
    values = [[0.5, -0.26], None, [1.0, None], [float("nan")], [float("inf")], [1e300], []]
    table = spark.createDataFrame([(v,) for v in values], "v array<double>")
    assert [r[0] for r in table.select(fixed_point(F.col("v"), 4)).collect()] == [[2, -2], None, None, None, None, None, []]
