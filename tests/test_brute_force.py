"""Jobs without reference SQL, checked against plain-Python computations."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from slicecopy.functions.values import number_of
from slicecopy.jobs import estimates, migration, reconcile, streams
from slicecopy.jobs.migration import COPY_KEYS_SQL
from slicecopy.jobs.slices import sort_within_slice
from tests.oracle import duck


def test_slice_checksums_match_python_crc(spark, small):
    con = duck(small)
    src = con.execute("SELECT DDATE, ID_POK, ID_ROW, max(VAL) FROM t_data GROUP BY 1, 2, 3").fetchall()
    tgt = con.execute("SELECT ddate, id_pok, id_row, sval FROM t_data_target").fetchall()

    def sums(rows):
        out = {}
        for d, p, i, v in rows:
            h = zlib.crc32(i.encode() + b"\x1f" + (v.encode() if v is not None else b"\x00"))
            out[(d, p)] = out.get((d, p), 0) + h
        return out

    s, t = sums(src), sums(tgt)
    got = {(r["ddate"], r["id_pok"]): r for r in reconcile.slice_checksums(spark, small).collect()}
    assert set(got) == set(s) | set(t)
    for k, r in got.items():
        assert r["source_checksum"] == s.get(k) and r["target_checksum"] == t.get(k)
        assert r["same"] == (k in s and k in t and s[k] == t[k])


def test_predicted_remaining_time_matches_numpy_fit(spark, small):
    con = duck(small)
    audit = con.execute(
        "SELECT insert_dur_ms - coalesce(lag(insert_dur_ms) OVER (PARTITION BY table_name ORDER BY ddate, id_pok, id_oiv), 0), "
        "row_count FROM t_data_stats"
    ).fetchall()
    y = np.array([a for a, _ in audit], dtype=float)
    x = np.array([b for _, b in audit], dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    model = estimates.copy_duration_model(spark, small).first()
    assert math.isclose(model["ms_per_row"], slope, rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(model["intercept_ms"], intercept, rel_tol=1e-6, abs_tol=1e-9)
    pending = dict(
        ((t, (n, r)) for t, n, r in con.execute(
            "SELECT table_name, count(*), sum(row_count) FROM (" + reconcile_pending_sql() + ") GROUP BY 1"
        ).fetchall())
    )
    for r in reconcile.predict_remaining_time(spark, small).collect():
        n, rows = pending.get(r["table_name"], (0, 0))
        assert r["pending"] == n and r["pending_rows"] == rows
        expected = 0.0 if n == 0 else n * intercept + rows * slope
        assert math.isclose(r["predicted_ms"], expected, rel_tol=1e-6, abs_tol=1e-6)


def reconcile_pending_sql():
    from slicecopy.jobs.reconcile import PENDING_SLICES_SQL

    return PENDING_SLICES_SQL


def test_volume_forecast_matches_numpy_trend(spark, small):
    con = duck(small)
    from slicecopy.jobs.sql import valid_date

    rows = con.execute(
        f"SELECT ID_POK, (DDATE // 10000) * 12 + (DDATE // 100) % 100 AS m, count(*) FROM t_data "
        f"WHERE {valid_date('DDATE')} GROUP BY 1, 2"
    ).fetchall()
    last = max(m for _, m, _ in rows)
    per = {}
    for p, m, n in rows:
        per.setdefault(p, []).append((m, n))
    for r in estimates.slice_volume_forecast(spark, small).collect():
        pts = per[r["id_pok"]]
        assert r["months"] == len(pts)
        if len(pts) > 1 and len({m for m, _ in pts}) > 1:
            b, a = np.polyfit([m for m, _ in pts], [n for _, n in pts], 1)
            assert math.isclose(r["forecast_rows"], max(a + b * (last + 1), 0.0), rel_tol=1e-6, abs_tol=1e-6)


def test_streamed_audit_counts_every_source_row(spark, small):
    con = duck(small)
    total = con.execute("SELECT count(*) FROM t_data").fetchone()[0]
    audit = streams.stream_copy_with_audit(spark, small)
    assert audit.groupBy().sum("row_count").first()[0] == total


def _write_facts(folder, rows):
    table = pa.table(
        {
            "DDATE": pa.array([r[0] for r in rows], pa.int32()),
            "ID_POK": pa.array([r[1] for r in rows], pa.int32()),
            "ID_ROW": pa.array([r[2] for r in rows], pa.string()),
            "VAL": pa.array([r[3] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/t_data.parquet")


def test_wave_copy_numbers_waves_and_matches_plain_copy(spark, tmp_path):
    # made-up facts: 7 slices, a repeated key, a NULL value, an impossible date
    rows = [(20240100 + d, p, f"{d}{p}", f"v{d}") for d in (1, 2, 3) for p in (0, 5)]
    rows += [(20240101, 0, "10", None), (20240101, 0, "10", "z"), (20230229, 1, "x", "bad date")]
    _write_facts(tmp_path, rows)
    out = migration.wave_copy_facts(spark, str(tmp_path), wave_size=3).collect()
    order = sorted({(d, p) for d, p, _, _ in rows})
    got = {(r["ddate"], r["id_pok"]): r for r in out}
    stamps = {}
    for pos, key in enumerate(order, start=1):
        r = got[key]
        assert r["wave"] == math.ceil(pos / 3)
        assert r["row_count"] == sum(1 for x in rows if x[:2] == key)
        stamps.setdefault(r["wave"], set()).add(r["insert_dur_ms"])
    assert all(len(v) == 1 for v in stamps.values())
    per_wave = [stamps[w].pop() for w in sorted(stamps)]
    assert per_wave == sorted(per_wave)
    plain = sorted(tuple(r) for r in migration.copy_facts(spark, str(tmp_path)).collect())
    assert len(plain) == len({r[:3] for r in rows})


def test_row_id_near_duplicates_on_made_up_ids(spark):
    from slicecopy.operators.quality import row_id_near_duplicates

    # made-up ids: padded, blank-edged and plain spellings of the same number
    rows = [(1, 1, "42", "a"), (1, 1, "000042", "b"), (1, 1, "42 ", "c"), (1, 1, "42", "d"),
            (1, 1, "0", "e"), (1, 1, "000", "f"), (1, 2, "42", "g"), (1, 1, "7", "h")]
    df = spark.createDataFrame(rows, "ddate INT, id_pok INT, id_row STRING, val STRING")
    got = sorted(tuple(r) for r in row_id_near_duplicates(df).collect())
    assert got == [(1, 1, "0", 2, 2), (1, 1, "42", 3, 4)]


def test_value_forms_on_made_up_values(spark):
    from slicecopy.operators.quality import value_forms

    # made-up renderings of values
    vals = ["12", "-1.5", "1234,5", "1.234E+03", " 12.5 ", "n/a", "", "  ", None, "x" * 1001, "Привет"]
    df = spark.createDataFrame([(1, v) for v in vals], "id_pok INT, val STRING")
    got = {r["form"]: r["rows"] for r in value_forms(df).collect()}
    assert got == {"integer": 1, "decimal_point": 1, "decimal_comma": 1, "exponent": 1, "padded_number": 1,
                   "text": 2, "blank": 2, "null": 1, "long_text": 1}


def test_key_slice_hashes_equal_a_plain_version(spark, small):
    con = duck(small)

    def hashes(rows):
        out = {}
        for row in rows:
            text = b"\x1f".join(b"\x00" if v is None else str(v).encode() for v in row)
            out[row[0], row[3]] = out.get((row[0], row[3]), 0) + zlib.crc32(text)
        return out

    source = hashes(con.execute(COPY_KEYS_SQL).fetchall())
    target = hashes(con.execute("SELECT * FROM t_keys_target").fetchall())
    expected = {k: (source.get(k), target.get(k), k in source and source[k] == target.get(k)) for k in source.keys() | target.keys()}
    assert {(r[0], r[1]): tuple(r)[2:] for r in reconcile.reconcile_key_hashes(spark, small).collect()} == expected


def test_rows_within_a_slice_are_stored_in_order(spark, small):
    for path in sort_within_slice(spark, small).inputFiles():
        rows = pq.read_table(path.removeprefix("file://"), columns=["ddate", "id_pok", "row_pos"], partitioning=None).to_pylist()
        keys = [tuple(r.values()) for r in rows]
        assert keys == sorted(keys)


def test_numbers_in_value_texts(spark):
    # made-up values: what counts as a number, and what doesn't
    numbers = {"1,5": 1.5, " -12.3 ": -12.3, "1.234E+03": 1234.0, "+7": 7.0, "0": 0.0}
    others = ["1.000.000", "12 345,6", "", " ", "n/a", "1.", ".5", "1e999", "NaN", "\t1", "٣", None]
    df = spark.createDataFrame([(v,) for v in [*numbers, *others]], "v string")
    got = {r.v: r.x for r in df.select("v", number_of(F.col("v")).alias("x")).collect()}
    assert got == {**numbers, **dict.fromkeys(others)}
