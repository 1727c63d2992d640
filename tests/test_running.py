"""Running sums in ranges equal those over the whole group."""

from __future__ import annotations

import random

from cbcflow.operators import running


def test_running_sums_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(running, "RANGE_ROWS", 50)
    rng = random.Random(1)
    rows = [(g, float(v) if v % 7 else v / 1000, rng.randrange(5), rng.randrange(9)) for g, size in (("a", 300), ("b", 3)) for v in range(1, size)]
    out = running.running_sums(spark.createDataFrame(rows, "g string, v double, n long, m long"), "g", "v", ["n", "m"]).collect()
    assert len(out) == len(rows)
    for r in out:
        upto = [(n, m) for g, v, n, m in rows if g == r.g and v <= r.v]
        assert (r.upto_n, r.upto_m) == tuple(map(sum, zip(*upto, strict=True)))
    assert running.running_sums(spark.createDataFrame([], "g string, v double, n long"), "g", "v", ["n"]).collect() == []
