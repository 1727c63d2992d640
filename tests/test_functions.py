"""Column functions: row statistics, dates, labels and key hashes."""

from __future__ import annotations

import math

import duckdb

from cbcflow.functions import canonical_diagnosis, parse_date_any, row_mean, row_std, row_sum, unit_hash
from cbcflow.functions.hashing import unit_hash_sql


def test_row_statistics_worked_cases(spark):
    rows = [(10.0, 4.0), (5.0, 5.0), (float("nan"), 4.0), (None, 4.0), (None, None), (-1.0, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    got = df.select(row_mean("a", "b").alias("m"), row_std("a", "b").alias("s"), row_sum("a", "b").alias("t")).collect()
    assert got[0]["m"] == 7.0 and abs(got[0]["s"] - 4.242641) < 1e-6 and got[0]["t"] == 14.0
    assert got[1]["m"] == 5.0 and got[1]["s"] == 0.0
    assert got[2]["m"] == 4.0 and got[2]["s"] is None and got[2]["t"] == 4.0
    assert got[3]["m"] == 4.0 and got[3]["s"] is None
    assert got[4]["m"] is None and got[4]["s"] is None and got[4]["t"] == 0.0
    # The analyzer error code -1.0 is an ordinary value.
    assert got[5]["m"] == 1.0 and abs(got[5]["s"] - 4 / math.sqrt(2)) < 1e-12


def test_parse_date_any_order_and_junk(spark):
    cases = {
        "03-04-2024": "2024-03-04", "03/04/2024": "2024-03-04", "3/4/2024": "2024-03-04",
        "03.04.2024": "2024-03-04", "2024-03-04": "2024-03-04", "13-04-2024": "2024-04-13",
        "13.04.2024": "2024-04-13", "2024-13-04": "2024-04-13", "03/04/99": "2099-03-04",
        "02-30-2024": None, "junk": None, "": None, "n/a": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: (r["d"].isoformat() if r["d"] else None) for r in df.select("s", parse_date_any("s").alias("d")).collect()}
    assert got == cases


def test_canonical_diagnosis_variants(spark):
    raw = ["Healthy", " HEALTHY ", "Iron  deficiency anaemia", "Thalassaemia trait", "Leucocytosis",
           "Thrombocytopenia ", "normocytic\tanemia", "unknown", "N/A", "", None, "see note"]
    want = ["healthy", "healthy", "iron deficiency anemia", "thalassemia trait", "leukocytosis",
            "thrombocytopenia", "normocytic anemia", None, None, None, None, None]
    df = spark.createDataFrame([(r,) for r in raw], "s string")
    assert [r[0] for r in df.select(canonical_diagnosis("s")).collect()] == want


def test_unit_hash_matches_duckdb(spark):
    keys = [0, 1, 7, 42, 10_000_000_000, -5]
    got = [r[0] for r in spark.createDataFrame([(k,) for k in keys], "k bigint").select(unit_hash(42, "k")).collect()]
    con = duckdb.connect()
    want = [con.execute(f"SELECT {unit_hash_sql(42, str(k))}").fetchone()[0] for k in keys]
    assert all(abs(a - b) < 1e-15 for a, b in zip(got, want))
    assert all(0 <= g < 1 for g in got)
