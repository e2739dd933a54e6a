"""Sketch-based and randomised jobs: error bounds and exact counts."""

import math
from collections import Counter

from slicecopy.jobs import estimates
from slicecopy.operators.estimates import sample_per_slice
from tests.oracle import duck


def test_distinct_row_estimates_within_bounds(spark, small):
    con = duck(small)
    exact = dict(con.execute("SELECT ID_POK, count(DISTINCT ID_ROW) FROM t_data GROUP BY 1").fetchall())
    rows = dict(con.execute("SELECT ID_POK, count(*) FROM t_data GROUP BY 1").fetchall())
    for r in estimates.approx_distinct_rows_per_indicator(spark, small).collect():
        e = exact[r["id_pok"]]
        tol = 0.01 if e < 1000 else 0.05
        assert abs(r["approx_ids"] - e) <= tol * e or r["approx_ids"] == e
        assert r["rows"] == rows[r["id_pok"]]


def test_distinct_org_estimates_within_bounds(spark, small):
    con = duck(small)
    exact = {(d, o): n for d, o, n in con.execute("SELECT DDATE, ID_OIV, count(DISTINCT ID_ORG) FROM t_keys GROUP BY 1, 2").fetchall()}
    for r in estimates.approx_distinct_orgs_per_oiv(spark, small).collect():
        e = exact[(r["ddate"], r["id_oiv"])]
        assert (e == 0 and r["approx_orgs"] == 0) or abs(r["approx_orgs"] - e) <= 0.05 * e


def test_approx_quantiles_within_rank_error(spark, small):
    con = duck(small)
    counts = {
        t: sorted(c for (c,) in con.execute(f"SELECT count(*) FROM {src} GROUP BY DDATE, {i}").fetchall())
        for t, src, i in (("T_DATA", "t_data", "ID_POK"), ("T_KEYS", "t_keys", "ID_OIV"))
    }
    for r in estimates.approx_slice_size_quantiles(spark, small).collect():
        s = counts[r["table_name"]]
        n = len(s)
        target = math.ceil(r["q"] * n)
        lo, hi = max(1, math.floor(target - 0.01 * n)), min(n, math.ceil(target + 0.01 * n))
        assert s[lo - 1] <= r["value"] <= s[hi - 1]


def test_sample_sizes_are_exact_and_rows_real(spark):
    # made-up slices: one large, one with fewer rows than k, one with exact copies
    rows = [(1, 1, str(i), "v") for i in range(200)] + [(1, 2, "a", "x"), (1, 2, "b", None)] + [(2, 1, "c", "y")] * 3
    df = spark.createDataFrame(rows, "ddate INT, id_pok INT, id_row STRING, val STRING")
    got = sample_per_slice(df, 5).collect()
    per_slice = Counter((r["ddate"], r["id_pok"]) for r in got)
    assert per_slice == {(1, 1): 5, (1, 2): 2, (2, 1): 3}
    assert all(tuple(r) in set(rows) for r in got)


def test_sample_inclusion_is_near_uniform(spark):
    rows = [(1, 1, str(i), "v") for i in range(20)]
    df = spark.createDataFrame(rows, "ddate INT, id_pok INT, id_row STRING, val STRING").cache()
    hits = Counter()
    runs = 40
    for seed in range(runs):
        hits.update(r["id_row"] for r in sample_per_slice(df, 5, seed=seed, buckets=4).collect())
    expected = runs * 5 / 20
    assert all(abs(hits[str(i)] - expected) < 4 * math.sqrt(expected) for i in range(20))


def test_volume_forecast_has_one_row_per_indicator(spark, small):
    con = duck(small)
    n = con.execute("SELECT count(DISTINCT ID_POK) FROM t_data").fetchone()[0]
    out = estimates.slice_volume_forecast(spark, small).collect()
    assert len(out) == n and all(r["forecast_rows"] >= 0 for r in out)
