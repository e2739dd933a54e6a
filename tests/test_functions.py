"""Helpers checked against brute force in plain Python."""

import datetime
import random
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slicecopy.functions.dates import is_valid_yyyymmdd
from slicecopy.functions.ordering import number_rows, previous_in_order
from slicecopy.functions.quantiles import exact_quantiles
from slicecopy.operators.reconcile import row_checksum
from slicecopy.sources.jdbc import range_predicates_sql, split_dates


def _valid(v):
    if v is None or v < 10000:
        return None if v is None else False
    try:
        datetime.date(v // 10000, v // 100 % 100, v % 100)
        return True
    except ValueError:
        return False


def test_date_validity_matches_the_calendar(spark):
    values = [20230229, 20240229, 20221131, 20240431, 20230000, 19000229, 20000229, 99991231, 10101, 0, -20240101, None]
    rng = random.Random(7)
    values += [rng.randint(10000, 99999999) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "d INT")
    got = {r["d"]: r["ok"] for r in df.select("d", is_valid_yyyymmdd(F.col("d")).alias("ok")).collect()}
    for v in values:
        assert got[v] == _valid(v), v


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40)), min_size=0, max_size=60))
def test_number_rows_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g INT, v INT")
    out = number_rows(df, ["v"], group_cols=["g"], pos_col="pos", running=["v"], num_partitions=3).collect()
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for r in out:
        ordered = sorted(by_group[r["g"]])
        assert ordered[r["pos"] - 1] == r["v"]
        assert r["running_v"] == sum(ordered[: r["pos"]])
    positions = sorted((r["g"], r["pos"]) for r in out)
    assert positions == sorted((g, i + 1) for g, vs in by_group.items() for i in range(len(vs)))


def test_previous_in_order(spark):
    df = spark.createDataFrame([(1, 10), (1, 30), (1, 20), (2, 5)], "g INT, v INT")
    got = sorted(tuple(r) for r in previous_in_order(df, ["v"], ["v"], group_cols=["g"]).collect())
    assert got == [(1, 10, None), (1, 20, 10), (1, 30, 20), (2, 5, None)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=80))
def test_exact_quantiles_follow_the_definition(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c INT")
    got = exact_quantiles(df, [], "c", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).first()
    s = sorted(values)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        expected = min(c for c in s if sum(1 for x in s if x <= c) >= q * len(s) - 1e-9)
        assert got[name] == expected


def test_checksum_is_crc32_of_the_documented_bytes(spark):
    rows = [("12", "a"), ("R000000000001", None), ("7 ", "Привет"), ("", "")]
    df = spark.createDataFrame(rows, "id_row STRING, v STRING")
    got = [r[0] for r in df.select(row_checksum(F.col("id_row"), F.col("v"))).collect()]
    want = [
        zlib.crc32(i.encode() + b"\x1f" + (v.encode() if v is not None else b"\x00")) for i, v in rows
    ]
    assert got == want


@given(st.integers(20190101, 20241231), st.integers(0, 60000), st.integers(1, 40))
def test_split_dates_is_disjoint_and_covering(lo, width, parts):
    pieces = split_dates(lo, lo + width, parts)
    assert pieces[0][0] == lo and pieces[-1][1] == lo + width and len(pieces) <= parts
    assert all(a <= b for a, b in pieces)
    assert all(end + 1 == start for (_, end), (start, _) in zip(pieces, pieces[1:]))
    assert len(range_predicates_sql("ddate", lo, lo + width, parts)) == len(pieces)


def test_date_ranges_hold_about_equally_many_days():
    days = [int(f"{y}{m:02}{d:02}") for y in (2022, 2023, 2024) for m in range(1, 13) for d in range(1, 29)]
    held = [sum(a <= x <= b for x in days) for a, b in split_dates(20220101, 20241231, 32)]
    assert len(held) == 32 and min(held) >= 25 and max(held) <= 36


def test_predicates_quote_identifiers():
    assert range_predicates_sql('dd"ate', 1, 2, 1) == ['"dd""ate" >= 1 AND "dd""ate" <= 2']
