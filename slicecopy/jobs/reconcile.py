"""Reconciliation jobs: source against target, delta against target, audit against source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicecopy.jobs import common
from slicecopy.operators import estimates, reconcile

_SRC = "SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, max(VAL) AS v FROM t_data GROUP BY 1, 2, 3"
_DELTA = "SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, max(VAL) AS v FROM t_data_delta GROUP BY 1, 2, 3"

RECONCILE_SLICE_COUNTS_SQL = """
WITH s AS (SELECT DDATE AS ddate, ID_POK AS id_pok, count(*) AS source_rows,
                  count(DISTINCT ID_ROW) AS source_keys FROM t_data GROUP BY 1, 2),
t AS (SELECT ddate, id_pok, count(*) AS target_rows FROM t_data_target GROUP BY 1, 2)
SELECT coalesce(s.ddate, t.ddate) AS ddate, coalesce(s.id_pok, t.id_pok) AS id_pok,
       coalesce(source_rows, 0) AS source_rows, coalesce(source_keys, 0) AS source_keys,
       coalesce(target_rows, 0) AS target_rows,
       CASE WHEN coalesce(target_rows, 0) = 0 THEN 'missing' WHEN coalesce(source_rows, 0) = 0 THEN 'extra'
            WHEN source_keys = target_rows THEN 'match' ELSE 'mismatch' END AS status
FROM s FULL JOIN t ON s.ddate = t.ddate AND s.id_pok = t.id_pok
"""

SLICE_CONTENT_DIFF_SQL = f"""
WITH s AS ({_SRC}), j AS (
  SELECT coalesce(s.ddate, t.ddate) AS ddate, coalesce(s.id_pok, t.id_pok) AS id_pok,
         s.id_row IS NOT NULL AS in_s, t.id_row IS NOT NULL AS in_t, s.v IS DISTINCT FROM t.sval AS diff
  FROM s FULL JOIN t_data_target t ON s.ddate = t.ddate AND s.id_pok = t.id_pok AND s.id_row = t.id_row)
SELECT ddate, id_pok, count(*) FILTER (WHERE in_s AND NOT in_t) AS inserted,
       count(*) FILTER (WHERE in_s AND in_t AND diff) AS updated,
       count(*) FILTER (WHERE in_t AND NOT in_s) AS deleted,
       count(*) FILTER (WHERE in_s AND in_t AND NOT diff) AS unchanged
FROM j GROUP BY 1, 2
"""

TARGET_ONLY_ROWS_SQL = """
SELECT * FROM t_data_target t WHERE NOT EXISTS (
  SELECT 1 FROM t_data s WHERE s.DDATE = t.ddate AND s.ID_POK = t.id_pok AND s.ID_ROW = t.id_row)
"""

CHANGED_FACT_VALUES_SQL = f"""
WITH s AS ({_SRC})
SELECT s.ddate, s.id_pok, s.id_row, s.v AS source_val, t.sval AS target_sval
FROM s JOIN t_data_target t ON s.ddate = t.ddate AND s.id_pok = t.id_pok AND s.id_row = t.id_row
WHERE s.v IS DISTINCT FROM t.sval
"""

DELTA_CHANGE_SUMMARY_SQL = f"""
WITH d AS ({_DELTA})
SELECT change, count(*) AS keys FROM (
  SELECT CASE WHEN t.id_row IS NULL THEN 'insert'
              WHEN d.v IS NULL AND t.sval IS NOT NULL THEN 'clear'
              WHEN d.v IS NOT NULL AND (t.sval IS NULL OR d.v <> t.sval) THEN 'update'
              ELSE 'same' END AS change
  FROM d LEFT JOIN t_data_target t ON d.ddate = t.ddate AND d.id_pok = t.id_pok AND d.id_row = t.id_row)
GROUP BY change
"""

DELTA_TOUCHED_SLICES_SQL = f"""
WITH d AS ({_DELTA}),
raw AS (SELECT DDATE AS ddate, ID_POK AS id_pok, count(*) AS delta_rows FROM t_data_delta GROUP BY 1, 2),
k AS (SELECT d.ddate, d.id_pok,
             count(*) FILTER (WHERE t.id_row IS NULL) AS new_keys,
             count(*) FILTER (WHERE t.id_row IS NOT NULL AND d.v IS DISTINCT FROM t.sval) AS changed_keys
      FROM d LEFT JOIN t_data_target t ON d.ddate = t.ddate AND d.id_pok = t.id_pok AND d.id_row = t.id_row
      GROUP BY 1, 2),
a AS (SELECT DISTINCT ddate, id_pok FROM t_data_stats WHERE table_name = 'T_DATA')
SELECT raw.ddate, raw.id_pok, delta_rows, new_keys, changed_keys, a.ddate IS NOT NULL AS audited
FROM raw JOIN k USING (ddate, id_pok) LEFT JOIN a USING (ddate, id_pok)
"""

_CURRENT = """
SELECT 'T_DATA' AS table_name, DDATE AS ddate, CAST(ID_POK AS BIGINT) AS slice_id, count(*) AS row_count
FROM t_data GROUP BY 1, 2, 3
UNION ALL
SELECT 'T_KEYS', DDATE, ID_OIV, count(*) FROM t_keys GROUP BY 1, 2, 3
"""

_AUDIT_KEYED = """
SELECT *, CASE WHEN table_name = 'T_KEYS' THEN id_oiv ELSE CAST(id_pok AS BIGINT) END AS slice_id
FROM t_data_stats
"""

AUDIT_COUNT_DRIFT_SQL = f"""
WITH c AS ({_CURRENT}), a AS ({_AUDIT_KEYED})
SELECT a.table_name, a.ddate, a.id_pok, a.id_oiv, a.row_count AS recorded,
       coalesce(c.row_count, 0) AS current, coalesce(c.row_count, 0) - a.row_count AS diff
FROM a LEFT JOIN c ON a.table_name = c.table_name AND a.ddate = c.ddate AND a.slice_id = c.slice_id
WHERE coalesce(c.row_count, 0) <> a.row_count
"""

STALE_AUDIT_ROWS_SQL = f"""
WITH c AS ({_CURRENT}), a AS ({_AUDIT_KEYED})
SELECT a.table_name, a.ddate, a.id_pok, a.id_oiv, a.row_count, a.insert_dur_ms FROM a
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.table_name = a.table_name AND c.ddate = a.ddate AND c.slice_id = a.slice_id)
"""

PENDING_SLICES_SQL = f"""
WITH c AS ({_CURRENT}), a AS ({_AUDIT_KEYED}),
p AS (SELECT * FROM c WHERE NOT EXISTS (
  SELECT 1 FROM a WHERE c.table_name = a.table_name AND c.ddate = a.ddate AND c.slice_id = a.slice_id))
SELECT table_name, ddate,
       CAST(CASE WHEN table_name = 'T_KEYS' THEN 0 ELSE slice_id END AS INT) AS id_pok,
       CASE WHEN table_name = 'T_KEYS' THEN slice_id ELSE 0 END AS id_oiv, row_count,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY ddate, slice_id) AS INT) AS pending_pos
FROM p
"""

MIGRATION_PROGRESS_SQL = f"""
WITH c AS ({_CURRENT}), a AS (SELECT DISTINCT table_name, ddate, slice_id FROM ({_AUDIT_KEYED})),
j AS (SELECT c.*, a.slice_id IS NOT NULL AS done FROM c LEFT JOIN a
      ON c.table_name = a.table_name AND c.ddate = a.ddate AND c.slice_id = a.slice_id),
g AS (SELECT table_name, count(*) AS source_slices, count(*) FILTER (WHERE done) AS done_slices,
             sum(row_count) AS source_rows, coalesce(sum(row_count) FILTER (WHERE done), 0) AS done_rows
      FROM j GROUP BY table_name),
l AS (SELECT * FROM (VALUES ('T_DATA'), ('T_KEYS')) v(table_name))
SELECT l.table_name, coalesce(source_slices, 0) AS source_slices, coalesce(done_slices, 0) AS done_slices,
       coalesce(source_slices, 0) - coalesce(done_slices, 0) AS pending_slices,
       CAST(coalesce(source_rows, 0) AS BIGINT) AS source_rows, CAST(coalesce(done_rows, 0) AS BIGINT) AS done_rows,
       CASE WHEN coalesce(source_slices, 0) = 0 THEN 0.0 ELSE 100.0 * done_slices / source_slices END AS pct_done
FROM l LEFT JOIN g USING (table_name)
"""


def reconcile_slice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact slice: source rows and keys against target rows, classified."""
    return reconcile.slice_counts_vs_target(common.facts(spark, folder), common.target(spark, folder))


def slice_content_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per fact slice: keys a fresh copy would insert or update, target-only keys, unchanged keys."""
    return reconcile.content_diff(common.facts(spark, folder), common.target(spark, folder))


def target_only_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target rows whose key no longer exists in the source (an upsert keeps them)."""
    return reconcile.target_only(common.facts(spark, folder), common.target(spark, folder))


def changed_fact_values(spark: SparkSession, folder: str) -> DataFrame:
    """Keys in both source and target whose stored value differs from what a copy writes now."""
    return reconcile.changed_values(common.facts(spark, folder), common.target(spark, folder))


def slice_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Order-independent CRC-32 checksums of each fact slice in source and target."""
    return reconcile.slice_checksums(common.facts(spark, folder), common.target(spark, folder))


def delta_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """A delta load's keys classified against the target: insert, update, clear, same."""
    return reconcile.delta_change_summary(common.facts(spark, folder, "t_data_delta"), common.target(spark, folder))


def delta_touched_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Slices a delta touches, its new and changed keys, and whether each is audited."""
    return reconcile.delta_touched_slices(
        common.facts(spark, folder, "t_data_delta"), common.target(spark, folder), common.audit(spark, folder)
    )


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.current_counts(common.facts(spark, folder), common.keys(spark, folder))


def audit_count_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows whose recorded count differs from the slice's current source count."""
    return reconcile.audit_count_drift(common.audit(spark, folder), _current(spark, folder))


def stale_audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Audit rows whose slice has no source rows any more."""
    return reconcile.stale_audit_rows(common.audit(spark, folder), _current(spark, folder))


def pending_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Source slices without an audit row, numbered in copy order per table."""
    return reconcile.pending_slices(_current(spark, folder), common.audit(spark, folder))


def migration_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Slices and rows copied and remaining per source table, from the audit."""
    return reconcile.migration_progress(_current(spark, folder), common.audit(spark, folder))


RESUME_PLAN_SQL = f"""
WITH p AS ({PENDING_SLICES_SQL}),
d AS (SELECT insert_dur_ms - coalesce(lag(insert_dur_ms) OVER (PARTITION BY table_name ORDER BY ddate, id_pok, id_oiv), 0) AS y,
             row_count AS x FROM t_data_stats),
m AS (SELECT coalesce(regr_intercept(y, x), 0) AS a, coalesce(regr_slope(y, x), 0) AS b FROM d),
w AS (SELECT *, CASE WHEN table_name = 'T_KEYS' THEN id_oiv ELSE CAST(id_pok AS BIGINT) END AS slice_id,
             CAST(ceil(pending_pos / 50.0) AS INT) AS wave FROM p)
SELECT table_name, wave, arg_min(ddate, pending_pos) AS first_ddate, arg_min(slice_id, pending_pos) AS first_slice_id,
       arg_max(ddate, pending_pos) AS last_ddate, arg_max(slice_id, pending_pos) AS last_slice_id,
       count(*) AS slices, sum(row_count) AS rows,
       count(*) * any_value(m.a) + sum(row_count) * any_value(m.b) AS predicted_ms
FROM w, m GROUP BY table_name, wave
"""


def resume_plan(spark: SparkSession, folder: str, wave_size: int = 50) -> DataFrame:
    """Waves a resumed run would copy, with their slices, rows and predicted time."""
    audit = common.audit(spark, folder)
    pending = reconcile.pending_slices(_current(spark, folder), audit)
    return estimates.resume_plan(pending, estimates.duration_model(audit), wave_size)


def predict_remaining_time(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted time to copy the pending slices, from the fitted duration model."""
    audit = common.audit(spark, folder)
    pending = reconcile.pending_slices(_current(spark, folder), audit)
    return estimates.predict_remaining(pending, estimates.duration_model(audit))


def reconcile_key_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Hashes of each key-table slice in source and target."""
    return reconcile.key_slice_hashes(common.keys(spark, folder), common.keys(spark, folder, "t_keys_target"))
