"""Source profiling jobs: volumes, skew, value shapes, dates and row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicecopy.jobs import common
from slicecopy.jobs.sql import WHITE_CLASS, to_date, valid_date
from slicecopy.operators import profiles, totals
from slicecopy.spec import KEYS

DAILY_FACT_VOLUME_SQL = """
SELECT ddate, rows, slices, CAST(sum(rows) OVER (ORDER BY ddate) AS BIGINT) AS running_rows
FROM (SELECT DDATE AS ddate, count(*) AS rows, count(DISTINCT ID_POK) AS slices
      FROM t_data GROUP BY DDATE)
"""

INDICATOR_SHARE_SQL = """
SELECT id_pok, rows, rows / sum(rows) OVER () AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, id_pok) AS INT) AS rank
FROM (SELECT ID_POK AS id_pok, count(*) AS rows FROM t_data GROUP BY ID_POK)
"""

TOP_SLICES_BY_ROWS_SQL = """
SELECT CAST(rank AS INT) AS rank, ddate, id_pok, row_count FROM (
  SELECT row_number() OVER (ORDER BY row_count DESC, ddate, id_pok) AS rank, *
  FROM (SELECT DDATE AS ddate, ID_POK AS id_pok, count(*) AS row_count FROM t_data GROUP BY 1, 2)
) WHERE rank <= 20
"""

_SLICE_COUNTS_SQL = """
SELECT 'T_DATA' AS table_name, count(*) AS row_count FROM t_data GROUP BY DDATE, ID_POK
UNION ALL
SELECT 'T_KEYS', count(*) FROM t_keys GROUP BY DDATE, ID_OIV
"""

SLICE_SIZE_STATS_SQL = f"""
WITH c AS ({_SLICE_COUNTS_SQL}),
r AS (SELECT table_name, row_count,
             row_number() OVER (PARTITION BY table_name ORDER BY row_count) AS k,
             count(*) OVER (PARTITION BY table_name) AS n FROM c)
SELECT table_name, count(*) AS slices, min(row_count) AS min_rows, max(row_count) AS max_rows,
       avg(row_count) AS mean_rows,
       min(row_count) FILTER (WHERE k >= ceil(0.5 * n)) AS p50,
       min(row_count) FILTER (WHERE k * 100 >= 90 * n) AS p90,
       min(row_count) FILTER (WHERE k * 100 >= 99 * n) AS p99
FROM r GROUP BY table_name
"""

FACT_VALUE_PROFILE_SQL = f"""
SELECT ID_POK AS id_pok, count(*) AS rows,
       count(*) FILTER (WHERE VAL IS NULL) AS null_vals,
       count(*) FILTER (WHERE regexp_full_match(VAL, '{WHITE_CLASS}*')) AS blank_vals,
       CAST(coalesce(max(length(VAL)), 0) AS INT) AS max_chars,
       CAST(coalesce(max(octet_length(encode(VAL))), 0) AS INT) AS max_bytes
FROM t_data GROUP BY ID_POK
"""

KEYS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, CAST(min({c}) AS VARCHAR) AS min_value, "
    f"CAST(max({c}) AS VARCHAR) AS max_value FROM t_keys"
    for c in KEYS.names
)

KEYS_OIV_PROFILE_SQL = """
SELECT ID_OIV AS id_oiv, count(*) AS rows, count(DISTINCT ID_ROW) AS objects,
       count(DISTINCT ID_ORG) AS orgs, count(DISTINCT DDATE) AS months,
       count(*) FILTER (WHERE ID_UK IS NULL) AS null_uk
FROM t_keys GROUP BY ID_OIV
"""

SERV_WORK_CODE_USAGE_SQL = f"""
SELECT regexp_replace(ID_SERV_WORK, '^{WHITE_CLASS}+|{WHITE_CLASS}+$', '', 'g') AS code,
       count(*) AS rows, count(DISTINCT ID_SERV_WORK) AS spellings
FROM t_keys GROUP BY 1
"""

_FORM = f"""CASE
  WHEN regexp_matches(ID_ROW, '^{WHITE_CLASS}|{WHITE_CLASS}$') THEN 'edge_blank'
  WHEN regexp_full_match(ID_ROW, '0|[1-9][0-9]*') THEN 'plain'
  WHEN regexp_full_match(ID_ROW, '0[0-9]+') THEN 'zero_padded'
  WHEN regexp_full_match(ID_ROW, '[A-Za-z][0-9]+') THEN 'prefixed'
  ELSE 'other' END"""

ROW_ID_FORMS_SQL = f"""
SELECT 't_data' AS table_name, {_FORM} AS form, count(*) AS rows FROM t_data GROUP BY 1, 2
UNION ALL
SELECT 't_keys', {_FORM}, count(*) FROM t_keys GROUP BY 1, 2
"""

INDICATOR_DATE_COVERAGE_SQL = f"""
SELECT id_pok, first_ddate, last_ddate, dates, span_days, span_days - dates AS missing_days FROM (
  SELECT ID_POK AS id_pok, min(DDATE) AS first_ddate, max(DDATE) AS last_ddate,
         count(DISTINCT DDATE) AS dates,
         CAST(date_diff('day', {to_date('min(DDATE)')}, {to_date('max(DDATE)')}) + 1 AS BIGINT) AS span_days
  FROM t_data WHERE {valid_date('DDATE')} GROUP BY ID_POK)
"""

MISSING_INDICATOR_DATES_SQL = f"""
WITH v AS (SELECT DISTINCT ID_POK AS id_pok, DDATE AS ddate FROM t_data WHERE {valid_date('DDATE')}),
s AS (SELECT id_pok, {to_date('min(ddate)')} AS lo, {to_date('max(ddate)')} AS hi FROM v GROUP BY id_pok),
d AS (SELECT id_pok, CAST(strftime(unnest(generate_series(lo, hi, INTERVAL 1 DAY)), '%Y%m%d') AS INT) AS ddate FROM s)
SELECT id_pok, ddate FROM d EXCEPT SELECT id_pok, ddate FROM v
"""

INVALID_DATE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c.lower()}' AS column_name, {c} AS bad_value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND NOT {valid_date(c)} GROUP BY {c}"
    for t, c in [("t_data", "DDATE"), ("t_data_delta", "DDATE"), ("t_keys", "DDATE"), ("t_keys", "DDATE_ACTUAL")]
)

KEYS_LATE_ROWS_SQL = f"""
SELECT ddate, months_late, count(*) AS rows FROM (
  SELECT DDATE AS ddate,
         CAST((DDATE_ACTUAL // 10000) * 12 + (DDATE_ACTUAL // 100) % 100
              - (DDATE // 10000) * 12 - (DDATE // 100) % 100 AS INT) AS months_late
  FROM t_keys WHERE {valid_date('DDATE')} AND {valid_date('DDATE_ACTUAL')})
WHERE months_late > 0 GROUP BY 1, 2
"""

# Monthly totals of values that are numbers, per indicator and owning body.
INDICATOR_TOTALS_BY_BODY_SQL = r"""
WITH f AS (SELECT DDATE // 100 * 100 + 1 AS month, ID_POK AS id_pok, ID_ROW AS id_row, trim(max(VAL), ' ') AS v
           FROM t_data GROUP BY DDATE, ID_POK, ID_ROW),
n AS (SELECT *, CASE WHEN regexp_full_match(v, '[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)?')
                     THEN TRY_CAST(replace(v, ',', '.') AS DOUBLE) END AS x FROM f),
k AS (SELECT DISTINCT DDATE AS month, ID_ROW AS id_row, ID_OIV AS id_oiv FROM t_keys)
SELECT month, id_pok, id_oiv, count(*) AS facts, count(x) AS numbers, sum(x) AS total
FROM n LEFT JOIN k USING (month, id_row) GROUP BY month, id_pok, id_oiv
"""


def daily_fact_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and slices per date with a running total of rows."""
    return profiles.daily_fact_volume(common.facts(spark, folder))


def indicator_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each indicator's rows, share of all fact rows and rank by rows."""
    return profiles.indicator_share(common.facts(spark, folder))


def top_slices_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest fact slices: the likely stragglers of a copy."""
    return profiles.top_slices(common.facts(spark, folder), 20)


def slice_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of rows per slice for both source tables."""
    return profiles.slice_size_stats(common.facts(spark, folder), common.keys(spark, folder))


def fact_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank and length profile of the fact value text per indicator."""
    return profiles.fact_value_profile(common.facts(spark, folder))


def keys_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs, distinct values, minimum and maximum of every key-table column."""
    return profiles.column_profile(common.keys(spark, folder), KEYS.names)


def keys_oiv_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, objects, organisations, months and missing classifiers per owning body."""
    return profiles.keys_oiv_profile(common.keys(spark, folder))


def serv_work_code_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Service codes after trimming edge blanks, with their raw spellings."""
    return profiles.serv_work_code_usage(common.keys(spark, folder))


def row_id_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Forms of row ids in both sources, to find ids that will not match."""
    return profiles.row_id_forms({"t_data": common.facts(spark, folder), "t_keys": common.keys(spark, folder)})


def indicator_date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date of each indicator and the days without rows between."""
    return profiles.indicator_date_coverage(common.facts(spark, folder))


def missing_indicator_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days inside each indicator's span that have no fact rows."""
    return profiles.missing_indicator_dates(common.facts(spark, folder))


def invalid_date_values(spark: SparkSession, folder: str) -> DataFrame:
    """Integer date values that are not real calendar dates, per table and column."""
    facts, delta, keys = (
        common.facts(spark, folder),
        common.facts(spark, folder, "t_data_delta"),
        common.keys(spark, folder),
    )
    return profiles.invalid_date_values(
        [("t_data", "ddate", facts), ("t_data_delta", "ddate", delta), ("t_keys", "ddate", keys), ("t_keys", "ddate_actual", keys)]
    )


def keys_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Key-table rows whose actual date is in a later month than their report month."""
    return profiles.keys_late_rows(common.keys(spark, folder))


def indicator_totals_by_body(spark: SparkSession, folder: str) -> DataFrame:
    """Facts and the total of their numbers per month, indicator and owning body."""
    return totals.indicator_totals_by_body(common.facts(spark, folder), common.keys(spark, folder))
