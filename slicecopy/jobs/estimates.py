"""Planning jobs: sketches, slice statistics, duration models, waves, sampling, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicecopy.jobs import common
from slicecopy.jobs.sql import valid_date
from slicecopy.operators import estimates
from slicecopy.operators.profiles import both_slice_counts
from slicecopy.operators.slices import slice_order, with_waves

SLICE_COUNT_ANOMALIES_SQL = f"""
WITH c AS (SELECT DDATE AS ddate, ID_POK AS id_pok, count(*) AS row_count FROM t_data
           WHERE {valid_date('DDATE')} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY id_pok ORDER BY row_count) AS k,
             count(*) OVER (PARTITION BY id_pok) AS n FROM c),
m AS (SELECT id_pok, min(row_count) FILTER (WHERE k >= ceil(n / 2.0)) AS median FROM r GROUP BY id_pok)
SELECT c.ddate, c.id_pok, c.row_count, m.median, c.row_count / m.median AS ratio
FROM c JOIN m USING (id_pok) WHERE c.row_count > 3 * m.median OR 3 * c.row_count < m.median
"""

_DURATIONS = """
SELECT table_name, ddate, id_pok, id_oiv, row_count,
       insert_dur_ms - coalesce(lag(insert_dur_ms) OVER (PARTITION BY table_name ORDER BY ddate, id_pok, id_oiv), 0)
         AS slice_ms
FROM t_data_stats
"""

AUDIT_SLICE_DURATIONS_SQL = _DURATIONS

AUDIT_SUMMARY_SQL = """
SELECT table_name, count(*) AS slices, sum(row_count) AS total_rows, max(insert_dur_ms) AS elapsed_ms,
       CASE WHEN max(insert_dur_ms) = 0 THEN NULL ELSE sum(row_count) / (max(insert_dur_ms) / 1000.0) END AS rows_per_sec
FROM t_data_stats GROUP BY table_name
"""

COPY_DURATION_MODEL_SQL = f"""
SELECT regr_intercept(slice_ms, row_count) AS intercept_ms, regr_slope(slice_ms, row_count) AS ms_per_row,
       regr_r2(slice_ms, row_count) AS r2, count(*) AS slices
FROM ({_DURATIONS})
"""

BALANCED_READ_RANGES_SQL = """
WITH c AS (SELECT DDATE AS ddate, ID_POK AS id_pok, count(*) AS row_count FROM t_data GROUP BY 1, 2),
r AS (SELECT *, coalesce(sum(row_count) OVER (ORDER BY ddate, id_pok ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(row_count) OVER () AS total FROM c),
g AS (SELECT *, CAST(floor(before * 8 / total) + 1 AS INT) AS range_id FROM r)
SELECT range_id, arg_min(ddate, (ddate, id_pok)) AS first_ddate, arg_min(id_pok, (ddate, id_pok)) AS first_id_pok,
       arg_max(ddate, (ddate, id_pok)) AS last_ddate, arg_max(id_pok, (ddate, id_pok)) AS last_id_pok,
       count(*) AS slices, sum(row_count) AS rows
FROM g GROUP BY range_id
"""

WAVE_PLAN_SQL = """
WITH c AS (SELECT 'T_DATA' AS table_name, DDATE AS ddate, CAST(ID_POK AS BIGINT) AS slice_id, count(*) AS row_count
           FROM t_data GROUP BY 1, 2, 3
           UNION ALL
           SELECT 'T_KEYS', DDATE, ID_OIV, count(*) FROM t_keys GROUP BY 1, 2, 3),
p AS (SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY ddate, slice_id) AS INT) AS slice_pos FROM c)
SELECT table_name, ddate, slice_id, slice_pos, CAST(ceil(slice_pos / 50.0) AS INT) AS wave, row_count FROM p
"""


def approx_distinct_rows_per_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct row ids and exact rows per indicator (HyperLogLog++)."""
    return estimates.approx_distinct_rows_per_indicator(common.facts(spark, folder))


def approx_distinct_orgs_per_oiv(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct organisations per key-table slice (HyperLogLog++)."""
    return estimates.approx_distinct_orgs_per_oiv(common.keys(spark, folder))


def approx_slice_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of rows per slice of both tables, in one pass."""
    return estimates.approx_slice_size_quantiles(common.facts(spark, folder), common.keys(spark, folder))


def slice_count_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Fact slices far from their indicator's median slice size."""
    return estimates.slice_count_anomalies(common.facts(spark, folder))


def audit_slice_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each audited slice's own copy time, from the cumulative times."""
    return estimates.audit_slice_durations(common.audit(spark, folder))


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Slices, rows, elapsed time and throughput per audited table."""
    return estimates.audit_summary(common.audit(spark, folder))


def copy_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of per-slice copy time against row count."""
    return estimates.duration_model(common.audit(spark, folder))


def balanced_read_ranges(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Ordered fact slices cut into n contiguous ranges of about equal rows."""
    return estimates.balanced_read_ranges(common.facts(spark, folder), n)


def wave_plan(spark: SparkSession, folder: str, wave_size: int = 50) -> DataFrame:
    """Copy position and wave of every slice of both tables."""
    counts = both_slice_counts(common.facts(spark, folder), common.keys(spark, folder))
    planned = with_waves(slice_order(counts, ["ddate", "slice_id"], group_cols=["table_name"]), wave_size)
    return planned.select("table_name", "ddate", "slice_id", "slice_pos", "wave", "row_count")


def sample_slice_rows(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Up to k uniformly drawn rows of every fact slice, for spot checks."""
    return estimates.sample_per_slice(common.facts(spark, folder), k)


def slice_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's fact rows per indicator from the monthly trend."""
    return estimates.volume_forecast(common.facts(spark, folder))
