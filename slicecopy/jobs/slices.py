"""Slice-level jobs: discovery, counts, order, filters, extracts, reshaping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecopy.jobs import common
from slicecopy.operators import transforms
from slicecopy.operators.slices import allowed_slices, discovered_slices, distinct_slices, slice_order as number_slices, slice_row_counts as count_rows
from slicecopy.plans.migrate import target_store
from slicecopy.sources.jdbc import declared_types, read_range
from slicecopy.sources.tables import bind
from slicecopy.spec import FACT_SOURCE, FACT_TARGET, FACTS, KEY_TABLE, KEYS
from slicecopy.workspace import run_dir

# The slice with the most rows, ties to the smallest (ddate, id_pok).
_BIGGEST = "(SELECT DDATE, ID_POK FROM t_data GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)"

FACT_SLICES_SQL = "SELECT DISTINCT DDATE AS ddate, ID_POK AS id_pok FROM t_data"
KEYS_SLICES_SQL = "SELECT DISTINCT DDATE AS ddate, ID_OIV AS id_oiv FROM t_keys"
SLICE_ROW_COUNTS_SQL = "SELECT DDATE AS ddate, ID_POK AS id_pok, count(*) AS row_count FROM t_data GROUP BY 1, 2"
KEYS_SLICE_ROW_COUNTS_SQL = "SELECT DDATE AS ddate, ID_OIV AS id_oiv, count(*) AS row_count FROM t_keys GROUP BY 1, 2"
DISCOVER_SOURCE_SLICES_SQL = """
SELECT 'T_DATA' AS table_name, DDATE AS ddate, CAST(ID_POK AS BIGINT) AS slice_id, count(*) AS row_count FROM t_data GROUP BY 1, 2, 3
UNION ALL SELECT 'T_KEYS', DDATE, ID_OIV, count(*) FROM t_keys GROUP BY 1, 2, 3
"""
SLICE_ORDER_SQL = """
SELECT ddate, id_pok, CAST(row_number() OVER (ORDER BY ddate, id_pok) AS INT) AS slice_pos
FROM (SELECT DISTINCT DDATE AS ddate, ID_POK AS id_pok FROM t_data)
"""
SORT_WITHIN_SLICE_SQL = """
SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row,
       CAST(row_number() OVER (PARTITION BY DDATE, ID_POK ORDER BY ID_ROW) AS INT) AS row_pos
FROM t_data
"""
SLICE_FILTER_SQL = f"""
SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, VAL AS val FROM t_data
WHERE (DDATE, ID_POK) IN {_BIGGEST}
"""
PROJECT_ALIAS_SQL = "SELECT ID_ROW AS id_row, VAL AS sval FROM t_data"
POSITIONAL_RENAME_SQL = "SELECT * FROM t_data AS t(ddate, id_pok, id_row, sval)"
ATTACH_SLICE_KEY_SQL = f"""
SELECT ID_ROW AS id_row, VAL AS sval, DDATE AS ddate, ID_POK AS id_pok FROM t_data
WHERE (DDATE, ID_POK) IN {_BIGGEST}
"""
FACT_SLICE_EXTRACT_SQL = f"""
SELECT ID_ROW AS id_row, VAL AS sval, CAST(row_number() OVER (ORDER BY ID_ROW, VAL NULLS FIRST) AS INT) AS row_pos FROM t_data
WHERE (DDATE, ID_POK) IN {_BIGGEST}
"""
_KEYS_COLUMNS = (
    "DDATE AS ddate, DDATE_ACTUAL AS ddate_actual, ID_ROW AS id_row, ID_OIV AS id_oiv, ID_ORG AS id_org, "
    "ID_CLASS_GRBS AS id_class_grbs, ID_GP AS id_gp, ID_BUDGET AS id_budget, ID_INDUSTRY AS id_industry, "
    "ID_TERRITORY AS id_territory, ID_UK AS id_uk, ID_SERV_WORK AS id_serv_work, ID_MSP AS id_msp, "
    "ID_PREF AS id_pref, ID_INCOME_BUDGET AS id_income_budget, ID_GU_TYPE AS id_gu_type"
)
_KEYS_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in ["DDATE", "DDATE_ACTUAL", "ID_OIV", "ID_ORG", "ID_CLASS_GRBS", "ID_GP", "ID_BUDGET", "ID_INDUSTRY",
              "ID_TERRITORY", "ID_UK", "ID_SERV_WORK", "ID_MSP", "ID_PREF", "ID_INCOME_BUDGET", "ID_GU_TYPE"]
)
KEYS_SLICE_EXTRACT_SQL = f"""
SELECT {_KEYS_COLUMNS}, CAST(row_number() OVER (ORDER BY ID_ROW, {_KEYS_ORDER}) AS INT) AS row_pos FROM t_keys
WHERE DDATE = (SELECT max(DDATE) FROM t_keys) AND ID_OIV = -1
"""
SCHEMA_CONTRACT_SQL = f"SELECT {_KEYS_COLUMNS} FROM t_keys"
SLICE_ALLOWLIST_SQL = """
WITH allowed AS (SELECT DISTINCT table_name, ddate, unnest(ids) AS slice_id FROM copy_scope),
src AS (SELECT DISTINCT 'T_DATA' AS table_name, DDATE AS ddate, CAST(ID_POK AS BIGINT) AS slice_id FROM t_data
        UNION ALL SELECT DISTINCT 'T_KEYS', DDATE, ID_OIV FROM t_keys)
SELECT s.table_name, s.ddate, s.slice_id FROM src s
JOIN allowed a ON a.table_name = s.table_name AND a.ddate = s.ddate AND a.slice_id = s.slice_id
"""
JDBC_QUERY_SCAN_SQL = """
SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, VAL AS val FROM t_data
WHERE DDATE BETWEEN 20240101 AND 20240131
"""
JDBC_TYPE_OVERRIDE_SQL = "SELECT DDATE AS ddate, ID_ROW AS id_row, ID_OIV AS id_oiv, ID_ORG AS id_org, ID_UK AS id_uk FROM t_keys"
KEYED_UPSERT_WRITE_SQL = """
WITH a AS (SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, max(VAL) AS sval FROM t_data GROUP BY 1, 2, 3),
b AS (SELECT DDATE AS ddate, ID_POK AS id_pok, ID_ROW AS id_row, max(VAL) AS sval FROM t_data_delta GROUP BY 1, 2, 3)
SELECT * FROM a WHERE NOT EXISTS (SELECT 1 FROM b WHERE a.ddate = b.ddate AND a.id_pok = b.id_pok AND a.id_row = b.id_row)
UNION ALL SELECT * FROM b
"""


def biggest_fact_slice(facts: DataFrame) -> tuple[int, int]:
    """The slice with the most rows, ties to the smallest (ddate, id_pok)."""
    top = count_rows(facts, ["ddate", "id_pok"]).orderBy(F.desc("row_count"), "ddate", "id_pok").first()
    if top is None:
        return 0, 0  # no rows either
    return top["ddate"], top["id_pok"]


def _slice_key(spark: SparkSession, folder: str, ddate: int | None, id_pok: int | None) -> tuple[int, int]:
    if ddate is None or id_pok is None:
        return biggest_fact_slice(common.facts(spark, folder))
    return ddate, id_pok


def fact_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (ddate, id_pok) slices of the fact source."""
    return distinct_slices(common.facts(spark, folder), ["ddate", "id_pok"])


def keys_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (ddate, id_oiv) slices of the key source."""
    return distinct_slices(common.keys(spark, folder), ["ddate", "id_oiv"])


def slice_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows per fact slice, repeats and NULL values included."""
    return count_rows(common.facts(spark, folder), ["ddate", "id_pok"])


def keys_slice_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows per key-table slice, repeats included."""
    return count_rows(common.keys(spark, folder), ["ddate", "id_oiv"])


def discover_source_slices(spark: SparkSession, folder: str) -> DataFrame:
    """The slices of both source tables with their sizes, from one grouped read each.

    Over JDBC the database does the grouping (``sources/jdbc.py``).
    """
    facts = discovered_slices(common.facts(spark, folder), FACTS)
    return facts.unionByName(discovered_slices(common.keys(spark, folder), KEY_TABLE))


def slice_order(spark: SparkSession, folder: str) -> DataFrame:
    """Fact slices numbered in copy order (date, then indicator)."""
    return number_slices(fact_slices(spark, folder), ["ddate", "id_pok"])


def sort_within_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact slice's rows numbered by row id, written slice-sorted and read back."""
    work = run_dir(spark, "sort_within_slice")
    rows = common.facts(spark, folder).select("ddate", "id_pok", "id_row")
    numbered = transforms.sort_within_slice(rows, ["ddate", "id_pok"], "id_row")
    # Numbering has brought neighbours together, so the rows need not move again.
    (
        numbered.withColumn("ddate_month", (F.col("ddate") / 100).cast("int"))
        .sortWithinPartitions("ddate_month", "ddate", "id_pok", "row_pos")
        .write.partitionBy("ddate_month")
        .parquet(f"{work}/sorted")
    )
    schema = "ddate INT, id_pok INT, id_row STRING, row_pos INT, ddate_month INT"
    return spark.read.schema(schema).parquet(f"{work}/sorted").select("ddate", "id_pok", "id_row", "row_pos")


def slice_filter(spark: SparkSession, folder: str, ddate: int | None = None, id_pok: int | None = None) -> DataFrame:
    """Fact rows of one slice (default: the largest), all four columns."""
    d, k = _slice_key(spark, folder, ddate, id_pok)
    return transforms.slice_filter(common.facts(spark, folder), {"ddate": d, "id_pok": k})


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Fact payload columns with the value renamed to its target name."""
    return transforms.project_alias(common.facts(spark, folder), [("id_row", "id_row"), ("val", "sval")])


def positional_rename(spark: SparkSession, folder: str) -> DataFrame:
    """The fact columns named by position as ddate, id_pok, id_row, sval."""
    return transforms.positional_rename(common.raw(spark, folder, "t_data"), FACT_TARGET.names)


def attach_slice_key(spark: SparkSession, folder: str, ddate: int | None = None, id_pok: int | None = None) -> DataFrame:
    """One slice's payload with its key added back as typed constants."""
    d, k = _slice_key(spark, folder, ddate, id_pok)
    payload = transforms.project_alias(
        transforms.slice_filter(common.facts(spark, folder), {"ddate": d, "id_pok": k}),
        [("id_row", "id_row"), ("val", "sval")],
    )
    return transforms.attach_slice_key(payload, transforms.fact_slice_key(d, k))


def fact_slice_extract(spark: SparkSession, folder: str, ddate: int | None = None, id_pok: int | None = None) -> DataFrame:
    """One fact slice's (id_row, sval) in row-id order, with positions."""
    d, k = _slice_key(spark, folder, ddate, id_pok)
    rows = transforms.project_alias(
        transforms.slice_filter(common.facts(spark, folder), {"ddate": d, "id_pok": k}),
        [("id_row", "id_row"), ("val", "sval")],
    )
    return transforms.extract_ordered(rows, "id_row")


def keys_slice_extract(spark: SparkSession, folder: str, ddate: int | None = None, id_oiv: int = -1) -> DataFrame:
    """One key-table slice with all sixteen typed columns, in row-id order."""
    keys = common.keys(spark, folder)
    if ddate is None:
        ddate = keys.agg(F.max("ddate")).first()[0]
    rows = transforms.slice_filter(keys, {"ddate": ddate, "id_oiv": id_oiv})
    return transforms.extract_ordered(rows, "id_row").select(*KEYS.names, "row_pos")


def schema_contract(spark: SparkSession, folder: str) -> DataFrame:
    """The key source bound to its record by name, with exact type conversion."""
    return bind(common.raw(spark, folder, "t_keys"), KEYS)


def slice_allowlist(spark: SparkSession, folder: str) -> DataFrame:
    """Existing source slices an allow-list of dates and ids admits."""
    scope = common.raw(spark, folder, "copy_scope")
    parts = []
    for label, df, cols in (
        ("T_DATA", common.facts(spark, folder), ["ddate", "id_pok"]),
        ("T_KEYS", common.keys(spark, folder), ["ddate", "id_oiv"]),
    ):
        present = distinct_slices(df, cols)
        allowed = allowed_slices(scope, label, cols)  # BIGINT ids; the join widens the source's
        parts.append(
            present.join(allowed, cols).select(
                F.lit(label).alias("table_name"), "ddate", F.col(cols[1]).cast("bigint").alias("slice_id")
            )
        )
    return parts[0].unionByName(parts[1])


def jdbc_query_scan(spark: SparkSession, folder: str, first: int = 20240101, last: int = 20240131) -> DataFrame:
    """Fact rows of a date range.

    Over JDBC disjoint predicates give one query per partition; over files one
    filtered scan runs in parallel over their splits.
    """
    return read_range(common.facts(spark, folder), "ddate", first, last)


def jdbc_type_override(spark: SparkSession, folder: str) -> DataFrame:
    """The key source read with declared types, failing on values that do not fit."""
    typed = declared_types(common.raw(spark, folder, "t_keys"), KEYS)
    return typed.select("ddate", "id_row", "id_oiv", "id_org", "id_uk")


def keyed_upsert_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact source, then the delta, into one keyed target; read it back."""
    work = run_dir(spark, "keyed_upsert_write")
    target = target_store(f"{work}/t_data", FACTS)
    for name in ("t_data", "t_data_delta"):
        source = bind(common.raw(spark, folder, name), FACT_SOURCE).withColumnRenamed("val", "sval")
        target.upsert(spark, source)
    return target.read(spark)


