"""Source quality jobs: repeated keys and rows, reduction, quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from slicecopy.functions.values import dedupe
from slicecopy.jobs import common
from slicecopy.jobs.migration import COPY_KEYS_SQL
from slicecopy.jobs.sql import WHITE_CLASS, valid_date
from slicecopy.operators import history, quality
from slicecopy.spec import FACT_SOURCE
from slicecopy.workspace import run_dir

DUPLICATE_FACT_KEYS_SQL = """
SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, count(*) AS rows,
       count(DISTINCT VAL) AS distinct_vals, bool_or(VAL IS NULL) AS has_null, max(VAL) AS kept_val
FROM t_data GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

DEDUPE_FACTS_SQL = """
SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, max(VAL) AS val FROM t_data GROUP BY 1, 2, 3
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT ddate, id_pok, rows, distinct_rows, rows - distinct_rows AS repeats FROM (
  SELECT ddate, id_pok, sum(n) AS rows, count(*) AS distinct_rows FROM (
    SELECT DDATE AS ddate, ID_POK AS id_pok, count(*) AS n FROM t_data GROUP BY DDATE, ID_POK, ID_ROW, VAL)
  GROUP BY 1, 2)
WHERE rows > distinct_rows
"""

KEYS_DUPLICATE_ROWS_SQL = """
SELECT ddate, id_oiv, id_row, sum(n) AS rows, count(*) = 1 AS identical FROM (
  SELECT DDATE AS ddate, ID_OIV AS id_oiv, ID_ROW AS id_row, count(*) AS n FROM t_keys
  GROUP BY ALL_COLUMNS_PLACEHOLDER)
GROUP BY 1, 2, 3 HAVING sum(n) >= 2
""".replace(
    "ALL_COLUMNS_PLACEHOLDER",
    "DDATE, DDATE_ACTUAL, ID_ROW, ID_OIV, ID_ORG, ID_CLASS_GRBS, ID_GP, ID_BUDGET, ID_INDUSTRY, "
    "ID_TERRITORY, ID_UK, ID_SERV_WORK, ID_MSP, ID_PREF, ID_INCOME_BUDGET, ID_GU_TYPE",
)

QUARANTINE_FACT_ROWS_SQL = f"""
SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, VAL AS val, 'bad_date' AS reason
FROM t_data WHERE NOT {valid_date('DDATE')}
UNION ALL
SELECT ddate, id_pok, id_row, val, 'repeated_key' FROM (
  SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, VAL AS val,
         row_number() OVER (PARTITION BY DDATE, ID_POK, ID_ROW ORDER BY VAL DESC NULLS LAST) AS rn
  FROM t_data WHERE {valid_date('DDATE')})
WHERE rn > 1
"""

KEYS_LATEST_STATE_SQL = """
SELECT ddate, ddate_actual, id_row, id_oiv, id_org, id_class_grbs, id_gp, id_budget, id_industry,
       id_territory, id_uk, id_serv_work, id_msp, id_pref, id_income_budget, id_gu_type FROM (
  SELECT DDATE AS ddate, DDATE_ACTUAL AS ddate_actual, ID_ROW AS id_row, ID_OIV AS id_oiv,
         ID_ORG AS id_org, ID_CLASS_GRBS AS id_class_grbs, ID_GP AS id_gp, ID_BUDGET AS id_budget,
         ID_INDUSTRY AS id_industry, ID_TERRITORY AS id_territory, ID_UK AS id_uk,
         ID_SERV_WORK AS id_serv_work, ID_MSP AS id_msp, ID_PREF AS id_pref,
         ID_INCOME_BUDGET AS id_income_budget, ID_GU_TYPE AS id_gu_type,
         row_number() OVER (PARTITION BY ID_OIV, ID_ROW ORDER BY DDATE DESC,
           DDATE_ACTUAL DESC NULLS LAST, ID_ORG DESC NULLS LAST, ID_CLASS_GRBS DESC NULLS LAST,
           ID_GP DESC NULLS LAST, ID_BUDGET DESC NULLS LAST, ID_INDUSTRY DESC NULLS LAST,
           ID_TERRITORY DESC NULLS LAST, ID_UK DESC NULLS LAST, ID_SERV_WORK DESC NULLS LAST,
           ID_MSP DESC NULLS LAST, ID_PREF DESC NULLS LAST, ID_INCOME_BUDGET DESC NULLS LAST,
           ID_GU_TYPE DESC NULLS LAST) AS rn
  FROM t_keys) WHERE rn = 1
"""

KEYS_OBJECT_CHURN_SQL = """
WITH o AS (SELECT DISTINCT DDATE AS ddate, ID_OIV AS id_oiv, ID_ROW AS id_row FROM t_keys),
m AS (SELECT ddate, lag(ddate) OVER (ORDER BY ddate) AS prev FROM (SELECT DISTINCT ddate FROM o)),
cur AS (SELECT o.ddate, o.id_oiv, o.id_row FROM o),
car AS (SELECT m.ddate, o.id_oiv, o.id_row FROM o JOIN m ON o.ddate = m.prev),
j AS (SELECT coalesce(c.ddate, p.ddate) AS ddate, c.id_row IS NOT NULL AS in_cur, p.id_row IS NOT NULL AS in_prev
      FROM cur c FULL JOIN car p ON c.ddate = p.ddate AND c.id_oiv = p.id_oiv AND c.id_row = p.id_row)
SELECT ddate, count(*) FILTER (WHERE in_cur) AS objects,
       count(*) FILTER (WHERE in_cur AND NOT in_prev) AS new_objects,
       count(*) FILTER (WHERE in_cur AND in_prev) AS kept_objects,
       count(*) FILTER (WHERE in_prev AND NOT in_cur) AS dropped_objects
FROM j GROUP BY ddate
"""

_COMPARED = [
    "id_org", "id_class_grbs", "id_gp", "id_budget", "id_industry", "id_territory",
    "id_uk", "id_serv_work", "id_msp", "id_pref", "id_income_budget", "id_gu_type",
]

KEYS_CLASSIFIER_CHANGES_SQL = (
    "WITH k AS (" + COPY_KEYS_SQL + "),\n"
    "p AS (SELECT *, " + ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in _COMPARED)
    + ", lag(ddate) OVER w AS prev_ddate FROM k WINDOW w AS (PARTITION BY id_oiv, id_row ORDER BY ddate))\n"
    "SELECT ddate, prev_ddate, id_oiv, id_row, changed FROM (\n"
    "  SELECT ddate, prev_ddate, id_oiv, id_row, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END" for c in _COMPARED)
    + "], lambda x: x IS NOT NULL) AS changed FROM p WHERE prev_ddate IS NOT NULL)\n"
    "WHERE len(changed) > 0"
)

KEYS_ORG_SPAN_SQL = """
SELECT ID_ORG AS id_org, list_sort(list(DISTINCT ID_OIV)) AS oivs, count(*) AS rows,
       count(DISTINCT (ID_OIV, ID_ROW)) AS objects
FROM t_keys WHERE ID_ORG IS NOT NULL GROUP BY ID_ORG HAVING count(DISTINCT ID_OIV) >= 2
"""


_NUMBER = "-?[0-9]+|-?[0-9]+\\.[0-9]+|-?[0-9]+,[0-9]+|-?[0-9]+(\\.[0-9]+)?[eE][+-]?[0-9]+"

FACT_VALUE_FORMS_SQL = f"""
SELECT ID_POK AS id_pok, CASE
  WHEN VAL IS NULL THEN 'null'
  WHEN regexp_full_match(VAL, '{WHITE_CLASS}*') THEN 'blank'
  WHEN regexp_full_match(VAL, '-?[0-9]+') THEN 'integer'
  WHEN regexp_full_match(VAL, '-?[0-9]+\\.[0-9]+') THEN 'decimal_point'
  WHEN regexp_full_match(VAL, '-?[0-9]+,[0-9]+') THEN 'decimal_comma'
  WHEN regexp_full_match(VAL, '-?[0-9]+(\\.[0-9]+)?[eE][+-]?[0-9]+') THEN 'exponent'
  WHEN regexp_full_match(regexp_replace(VAL, '^{WHITE_CLASS}+|{WHITE_CLASS}+$', '', 'g'), '{_NUMBER}') THEN 'padded_number'
  WHEN length(VAL) > 1000 THEN 'long_text'
  ELSE 'text' END AS form, count(*) AS rows
FROM t_data GROUP BY 1, 2
"""

ROW_ID_NEAR_DUPLICATES_SQL = f"""
WITH s AS (SELECT DISTINCT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row FROM t_data),
n AS (SELECT ddate, id_pok, id_row,
             regexp_replace(id_row, '^{WHITE_CLASS}+|{WHITE_CLASS}+$', '', 'g') AS t FROM s),
z AS (SELECT ddate, id_pok, id_row,
             CASE WHEN regexp_replace(t, '^0+', '') = '' AND t <> '' THEN '0' ELSE regexp_replace(t, '^0+', '') END AS norm_id
      FROM n)
SELECT z.ddate, z.id_pok, z.norm_id, count(*) AS spellings, sum(c.n) AS rows
FROM z JOIN (SELECT DDATE, ID_POK, ID_ROW, count(*) AS n FROM t_data GROUP BY 1, 2, 3) c
  ON c.DDATE = z.ddate AND c.ID_POK = z.id_pok AND c.ID_ROW = z.id_row
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

# Runs of equal reports: a new period starts where the last one differs or a report is missing.
KEYS_VALIDITY_PERIODS_SQL = f"""
WITH k AS ({COPY_KEYS_SQL}),
reports AS (SELECT ddate, row_number() OVER (ORDER BY ddate) AS report FROM (SELECT DISTINCT ddate FROM k)),
s AS (SELECT k.*, report, row(id_org, id_class_grbs, id_gp, id_budget, id_industry, id_territory, id_uk, id_serv_work, id_msp, id_pref, id_income_budget, id_gu_type) AS state FROM k JOIN reports USING (ddate)),
f AS (SELECT *, lag(report) OVER w IS DISTINCT FROM report - 1 OR lag(state) OVER w IS DISTINCT FROM state AS starts
      FROM s WINDOW w AS (PARTITION BY id_oiv, id_row ORDER BY ddate)),
p AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY id_oiv, id_row ORDER BY ddate) AS period FROM f)
SELECT id_oiv, id_row, min(ddate) AS valid_from, max(ddate) AS valid_to, count(*) AS reports,
       any_value(id_org), any_value(id_class_grbs), any_value(id_gp), any_value(id_budget), any_value(id_industry), any_value(id_territory), any_value(id_uk), any_value(id_serv_work), any_value(id_msp), any_value(id_pref), any_value(id_income_budget), any_value(id_gu_type)
FROM p GROUP BY id_oiv, id_row, period
"""


def fact_value_forms(spark: SparkSession, folder: str) -> DataFrame:
    """How fact values are written per indicator: numbers, padded numbers, text, blanks, NULLs."""
    return quality.value_forms(common.facts(spark, folder))


def row_id_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Row ids of one slice that become equal without edge blanks and leading zeros."""
    return quality.row_id_near_duplicates(common.facts(spark, folder))


def duplicate_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys held by several source rows, with how their values disagree."""
    return quality.duplicate_keys(common.facts(spark, folder))


def dedupe_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Source facts reduced to one row per key under the copy's tie rule."""
    return dedupe(common.facts(spark, folder), ["ddate", "id_pok", "id_row"], ["val"])


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fully repeated source rows per fact slice."""
    return quality.exact_duplicate_rows(common.facts(spark, folder))


def keys_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Key-table keys held by several rows, and whether those rows are identical."""
    return quality.keys_duplicate_rows(common.keys(spark, folder))


def keys_validity_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of consecutive reports in which an object's classifiers stayed the same."""
    return history.validity_periods(common.keys(spark, folder))


def quarantine_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Split facts into a clean staging table and a quarantine table; return the quarantine."""
    work = run_dir(spark, "quarantine_fact_rows")
    classified = quality.classify_fact_rows(common.facts(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{work}/t_data_clean")
        classified.where(F.col("reason").isNotNull()).write.parquet(f"{work}/t_data_quarantine")
    finally:
        classified.unpersist()
    schema = StructType(FACT_SOURCE.fields + [StructField("reason", StringType())])
    return spark.read.schema(schema).parquet(f"{work}/t_data_quarantine")


def keys_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each object's latest reported classifier row."""
    return history.latest_state(common.keys(spark, folder))


def keys_classifier_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which an object's classifiers differ from its previous month."""
    return history.classifier_changes(common.keys(spark, folder))


def keys_object_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Objects appearing, continuing and dropping out per report month."""
    return history.object_churn(common.keys(spark, folder))


def keys_org_span(spark: SparkSession, folder: str) -> DataFrame:
    """Organisations reported under more than one owning body."""
    return history.org_span(common.keys(spark, folder))
