"""Comparing a job's result with its reference SQL run by DuckDB."""

import math

import duckdb

TABLES = ["t_data", "t_data_delta", "t_data_target", "t_data_stats", "copy_scope", "t_keys", "t_keys_target"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same(df, con, sql, drop=()):
    cols = [c for c in df.columns if c not in drop]
    got = rows_of(df.select(*cols).collect())
    exp = rows_of(con.execute(sql).fetchall())
    assert len(got) == len(exp)
    assert got == exp
