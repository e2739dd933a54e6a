"""Copy jobs: whole tables, both tables, waves, allow-listed slices."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecopy.jobs import common
from slicecopy.operators.audit import audit_rows as build_audit_rows
from slicecopy.operators.audit import elapsed_stamps
from slicecopy.operators.slices import allowed_slices
from slicecopy.plans.migrate import (
    TableCopy,
    audit_store,
    migrate,
    staged_waves,
    table_staging,
    target_store,
    validation_report,
)
from slicecopy.spec import AUDIT, FACTS, KEY_TABLE
from slicecopy.workspace import run_dir

log = logging.getLogger(__name__)

# Audit of a full copy of both tables, without durations.
AUDIT_ROWS_SQL = """
SELECT 'T_DATA' AS table_name, DDATE AS ddate, ID_POK AS id_pok, CAST(0 AS BIGINT) AS id_oiv,
       count(*) AS row_count
FROM t_data GROUP BY DDATE, ID_POK
UNION ALL
SELECT 'T_KEYS', DDATE, 0, ID_OIV, count(*) FROM t_keys GROUP BY DDATE, ID_OIV
"""

# The shared audit table after both tables' audit rows were written.
AUDIT_WRITE_SQL = AUDIT_ROWS_SQL

# One row per fact key; the greatest value wins, NULL only if all are NULL.
COPY_FACTS_SQL = """
SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, max(VAL) AS sval
FROM t_data GROUP BY DDATE, ID_POK, ID_ROW
"""

# One row per key-table key: the row first under "other columns descending, NULLs last".
COPY_KEYS_SQL = """
SELECT ddate, ddate_actual, id_row, id_oiv, id_org, id_class_grbs, id_gp, id_budget, id_industry,
       id_territory, id_uk, id_serv_work, id_msp, id_pref, id_income_budget, id_gu_type
FROM (
  SELECT DDATE AS ddate, DDATE_ACTUAL AS ddate_actual, ID_ROW AS id_row, ID_OIV AS id_oiv,
         ID_ORG AS id_org, ID_CLASS_GRBS AS id_class_grbs, ID_GP AS id_gp, ID_BUDGET AS id_budget,
         ID_INDUSTRY AS id_industry, ID_TERRITORY AS id_territory, ID_UK AS id_uk,
         ID_SERV_WORK AS id_serv_work, ID_MSP AS id_msp, ID_PREF AS id_pref,
         ID_INCOME_BUDGET AS id_income_budget, ID_GU_TYPE AS id_gu_type,
         row_number() OVER (PARTITION BY DDATE, ID_OIV, ID_ROW ORDER BY
           DDATE_ACTUAL DESC NULLS LAST, ID_ORG DESC NULLS LAST, ID_CLASS_GRBS DESC NULLS LAST,
           ID_GP DESC NULLS LAST, ID_BUDGET DESC NULLS LAST, ID_INDUSTRY DESC NULLS LAST,
           ID_TERRITORY DESC NULLS LAST, ID_UK DESC NULLS LAST, ID_SERV_WORK DESC NULLS LAST,
           ID_MSP DESC NULLS LAST, ID_PREF DESC NULLS LAST, ID_INCOME_BUDGET DESC NULLS LAST,
           ID_GU_TYPE DESC NULLS LAST) AS rn
  FROM t_keys
) WHERE rn = 1
"""

# Cumulative elapsed time with a clock advancing 1000 ms per reading, waves of 50.
AUDIT_ELAPSED_SQL = f"""
SELECT *, CAST(1000 * ceil(row_number() OVER (PARTITION BY table_name
       ORDER BY ddate, id_pok, id_oiv) / 50.0) AS DOUBLE) AS insert_dur_ms
FROM ({AUDIT_ROWS_SQL})
"""

VALIDATE_BEFORE_COPY_SQL = """
SELECT 'T_DATA' AS table_name, 'null_slice_key' AS "check",
       count(*) FILTER (WHERE DDATE IS NULL OR ID_POK IS NULL) AS bad_rows,
       count(*) FILTER (WHERE DDATE IS NULL OR ID_POK IS NULL) = 0 AS passed FROM t_data
UNION ALL
SELECT 'T_DATA', 'null_row_id', count(*) FILTER (WHERE ID_ROW IS NULL),
       count(*) FILTER (WHERE ID_ROW IS NULL) = 0 FROM t_data
UNION ALL
SELECT 'T_KEYS', 'null_slice_key', count(*) FILTER (WHERE DDATE IS NULL OR ID_OIV IS NULL),
       count(*) FILTER (WHERE DDATE IS NULL OR ID_OIV IS NULL) = 0 FROM t_keys
UNION ALL
SELECT 'T_KEYS', 'null_row_id', count(*) FILTER (WHERE ID_ROW IS NULL),
       count(*) FILTER (WHERE ID_ROW IS NULL) = 0 FROM t_keys
"""

# Audit rows of the slices an allow-list admits, without their durations.
COPY_SCOPED_SLICES_COUNTS_SQL = """
WITH allowed AS (
  SELECT DISTINCT table_name, ddate, unnest(ids) AS slice_id FROM copy_scope
)
SELECT a.table_name, a.ddate, a.id_pok, a.id_oiv, a.row_count
FROM (""" + AUDIT_ROWS_SQL + """) a
JOIN allowed s ON s.table_name = a.table_name AND s.ddate = a.ddate
 AND s.slice_id = CASE WHEN a.table_name = 'T_DATA' THEN a.id_pok ELSE a.id_oiv END
"""


def copy_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every fact slice into an empty keyed target and audit it; return the target."""
    work = run_dir(spark, "copy_facts")
    source = common.raw(spark, folder, "t_data")
    target = target_store(f"{work}/t_data", FACTS)
    migrate(spark, [TableCopy(FACTS, source, target)], audit_store(f"{work}/t_data_stats"))
    return target.read(spark)


def copy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Copy every key-table slice into an empty keyed target and audit it; return the target."""
    work = run_dir(spark, "copy_keys")
    source = common.raw(spark, folder, "t_keys")
    target = target_store(f"{work}/t_keys", KEY_TABLE)
    migrate(spark, [TableCopy(KEY_TABLE, source, target)], audit_store(f"{work}/t_data_stats"))
    return target.read(spark)


def both_tables(spark: SparkSession, folder: str, work: str) -> list[TableCopy]:
    return [
        TableCopy(FACTS, common.raw(spark, folder, "t_data"), target_store(f"{work}/t_data", FACTS)),
        TableCopy(KEY_TABLE, common.raw(spark, folder, "t_keys"), target_store(f"{work}/t_keys", KEY_TABLE)),
    ]


def migrate_all(spark: SparkSession, folder: str) -> DataFrame:
    """Discover both tables' slices, copy facts then keys, and return the audit table."""
    work = run_dir(spark, "migrate_all")
    result = migrate(spark, both_tables(spark, folder, work), audit_store(f"{work}/t_data_stats"))
    log.info("migration finished in %.1f s", result.seconds)
    return result.audit


def wave_copy_facts(spark: SparkSession, folder: str, wave_size: int = 50) -> DataFrame:
    """Copy fact slices in waves of ``wave_size``; return audit rows with their wave."""
    work = run_dir(spark, "wave_copy_facts")
    source = common.raw(spark, folder, "t_data")
    target = target_store(f"{work}/t_data", FACTS)
    audit = audit_store(f"{work}/t_data_stats")
    migrate(spark, [TableCopy(FACTS, source, target)], audit, wave_size=wave_size, staging=f"{work}/staging")
    waves = staged_waves(spark, FACTS, table_staging(f"{work}/staging", 0, FACTS))
    return (
        audit.read(spark)
        .join(waves, ["table_name", "ddate", "id_pok", "id_oiv"])
        .select("table_name", "ddate", "id_pok", "id_oiv", "row_count", "wave", "insert_dur_ms")
    )


def copy_scoped_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Copy only the slices the allow-list admits; return this run's audit rows."""
    work = run_dir(spark, "copy_scoped_slices")
    scope = common.raw(spark, folder, "copy_scope")
    tables = [
        TableCopy(t.spec, t.source, t.target, allowed_slices(scope, t.spec.label, t.spec.slice_cols))
        for t in both_tables(spark, folder, work)
    ]
    return migrate(spark, tables, audit_store(f"{work}/t_data_stats")).audit


def audit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Audit records of both tables: label, slice key, 0 for the other id, row count."""
    return build_audit_rows(common.facts(spark, folder), FACTS).unionByName(
        build_audit_rows(common.keys(spark, folder), KEY_TABLE)
    )


class StepClock:
    """A deterministic clock: each reading advances by ``step`` milliseconds."""

    def __init__(self, step: float = 1000.0) -> None:
        self.step, self.now = step, -step

    def __call__(self) -> float:
        self.now += self.step
        return self.now


def audit_elapsed(spark: SparkSession, folder: str, wave_size: int = 50) -> DataFrame:
    """Audit records stamped per wave from a clock advancing 1000 ms per reading."""
    return elapsed_stamps(audit_rows(spark, folder), wave_size, StepClock(1000.0))


def audit_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write both tables' audit rows to one audit table in two appends; read it back."""
    work = run_dir(spark, "audit_write")
    store = audit_store(f"{work}/t_data_stats")
    for rows in (
        build_audit_rows(common.facts(spark, folder), FACTS),
        build_audit_rows(common.keys(spark, folder), KEY_TABLE),
    ):
        store.upsert(spark, rows.withColumn("insert_dur_ms", F.lit(0.0)).select(*AUDIT.names))
    return store.read(spark).drop("insert_dur_ms")


def validate_before_copy(spark: SparkSession, folder: str) -> DataFrame:
    """The four pre-copy checks of both sources; a migration refuses to start if any fails."""
    return validation_report(FACTS, common.raw(spark, folder, "t_data")).unionByName(
        validation_report(KEY_TABLE, common.raw(spark, folder, "t_keys"))
    )
