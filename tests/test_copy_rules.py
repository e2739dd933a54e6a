"""Copy semantics on small hand-made tables (all rows below are made up for the tests)."""

import glob
import os
import uuid

import pandas as pd
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slicecopy.plans.migrate import (
    MigrationBlocked,
    TableCopy,
    audit_store,
    copy_table,
    migrate,
    resume,
    target_store,
)
from slicecopy.sinks.keyed import KeyedTable
from slicecopy.sources.tables import SchemaMismatch, bind
from slicecopy.spec import FACTS, KEY_TABLE, KEYS

FACT_DDL = "DDATE INT, ID_POK INT, ID_ROW STRING, VAL STRING"
KEYS_DDL = ", ".join(f"{f.name.upper()} {f.dataType.simpleString()}" for f in KEYS.fields)


class Clock:
    def __init__(self, readings):
        self.readings = list(readings)

    def __call__(self):
        return self.readings.pop(0)


def facts(spark, rows):
    return spark.createDataFrame(rows, FACT_DDL)


def key_row(ddate, id_oiv, id_row, **over):
    row = {f.name: None for f in KEYS.fields}
    row.update(ddate=ddate, id_oiv=id_oiv, id_row=id_row, id_org=3000000001, id_gp=1, id_budget=2)
    row.update(over)
    return tuple(row[f.name] for f in KEYS.fields)


def keys(spark, rows):
    return spark.createDataFrame(rows, KEYS_DDL)


def stored(spark, store):
    return sorted(tuple(r) for r in store.read(spark).collect())


def test_elapsed_time_is_cumulative_per_wave(spark, work):
    src = facts(spark, [(20240101, 1, "a", "x"), (20240101, 2, "b", "y"), (20240102, 1, "c", "z")])
    audit = audit_store(f"{work}/audit")
    copy_table(
        spark, FACTS, src, target_store(f"{work}/t", FACTS), audit,
        clock=Clock([0, 10, 25, 45]), wave_size=1, staging=f"{work}/stage",
    )
    got = sorted((r["ddate"], r["id_pok"], r["insert_dur_ms"]) for r in audit.read(spark).collect())
    assert got == [(20240101, 1, 10.0), (20240101, 2, 25.0), (20240102, 1, 45.0)]


def test_upsert_replaces_clears_and_keeps(spark, work):
    store = target_store(f"{work}/t", FACTS)
    first = facts(spark, [(20240101, 1, "a", "1"), (20240101, 1, "b", "2"), (20240101, 1, "c", "3")])
    second = facts(spark, [(20240101, 1, "a", "9"), (20240101, 1, "b", None), (20240101, 1, "d", "4")])
    for src in (first, second):
        store.upsert(spark, src.withColumnRenamed("VAL", "sval"))
    assert stored(spark, store) == [
        (20240101, 1, "a", "9"), (20240101, 1, "b", None), (20240101, 1, "c", "3"), (20240101, 1, "d", "4")
    ]


def test_null_slice_key_blocks_every_write(spark, work):
    tables = [
        TableCopy(FACTS, facts(spark, [(20240101, 1, "a", "x")]), target_store(f"{work}/f", FACTS)),
        TableCopy(KEY_TABLE, keys(spark, [key_row(20240101, None, "k")]), target_store(f"{work}/k", KEY_TABLE)),
    ]
    audit = audit_store(f"{work}/audit")
    with pytest.raises(MigrationBlocked):
        migrate(spark, tables, audit)
    assert not tables[0].target.exists(spark) and not audit.exists(spark)


def test_null_row_id_blocks_and_other_nulls_copy(spark, work):
    ok = keys(spark, [key_row(20240101, 5, "k", id_uk=None)])
    target = target_store(f"{work}/k", KEY_TABLE)
    migrate(spark, [TableCopy(KEY_TABLE, ok, target)], audit_store(f"{work}/a"))
    assert target.read(spark).first()["id_uk"] is None
    bad = keys(spark, [key_row(20240101, 5, None)])
    with pytest.raises(MigrationBlocked):
        migrate(spark, [TableCopy(KEY_TABLE, bad, target_store(f"{work}/k2", KEY_TABLE))], audit_store(f"{work}/a2"))


def test_columns_bind_by_name_not_position(spark, work):
    src = keys(spark, [key_row(20240101, 5, "k", id_gp=7, id_budget=300)])
    swapped = src.select(*[c for c in src.columns if c not in ("ID_GP", "ID_BUDGET")], "ID_BUDGET", "ID_GP")
    target = target_store(f"{work}/k", KEY_TABLE)
    migrate(spark, [TableCopy(KEY_TABLE, swapped, target)], audit_store(f"{work}/a"))
    row = target.read(spark).first()
    assert (row["id_gp"], row["id_budget"]) == (7, 300)


def test_repeated_key_keeps_greatest_value_and_counts_all(spark, work):
    src = facts(spark, [(20240101, 1, "a", "x"), (20240101, 1, "a", "y"), (20240101, 1, "a", None)])
    target, audit = target_store(f"{work}/t", FACTS), audit_store(f"{work}/a")
    copy_table(spark, FACTS, src, target, audit)
    assert stored(spark, target) == [(20240101, 1, "a", "y")]
    assert audit.read(spark).first()["row_count"] == 3


def test_zero_ids_give_one_audit_row_per_table(spark, work):
    tables = [
        TableCopy(FACTS, facts(spark, [(20240101, 0, "a", "x")]), target_store(f"{work}/f", FACTS)),
        TableCopy(KEY_TABLE, keys(spark, [key_row(20240101, 0, "k")]), target_store(f"{work}/k", KEY_TABLE)),
    ]
    audit = migrate(spark, tables, audit_store(f"{work}/a")).audit
    got = sorted((r["table_name"], r["ddate"], r["id_pok"], r["id_oiv"]) for r in audit.collect())
    assert got == [("T_DATA", 20240101, 0, 0), ("T_KEYS", 20240101, 0, 0)]


def test_row_ids_are_stored_in_binary_order(spark, work):
    src = facts(spark, [(20240101, 1, "2", "x"), (20240101, 1, "10", "y"), (20240101, 1, "1", "z")])
    target = target_store(f"{work}/t", FACTS)
    copy_table(spark, FACTS, src, target, audit_store(f"{work}/a"))
    files = [f for f in glob.glob(f"{work}/t/**/*.parquet", recursive=True)]
    ids = [i for f in sorted(files) for i in pq.read_table(f).column("id_row").to_pylist()]
    assert ids == ["1", "10", "2"]


class FailingTable(KeyedTable):
    """A target whose second write fails, as a crashing store would."""

    calls = 0

    def take(self, spark, staged, load, stamp):
        FailingTable.calls += 1
        if FailingTable.calls == 2:
            raise RuntimeError("sink failed")
        super().take(spark, staged, load, stamp)


def test_failure_leaves_finished_waves_audited_and_rerun_completes(spark, work):
    rows = [(20240101, 1, "a", "x"), (20240101, 2, "b", "y"), (20240102, 1, "c", "z")]
    src = facts(spark, rows)
    plain = target_store(f"{work}/t", FACTS)
    failing = FailingTable(plain.path, plain.schema, plain.key_cols, plain.partition_cols, derived=plain.derived)
    audit = audit_store(f"{work}/a")
    with pytest.raises(RuntimeError):
        copy_table(spark, FACTS, src, failing, audit, wave_size=1, staging=f"{work}/s1")
    assert [(r["ddate"], r["id_pok"]) for r in audit.read(spark).collect()] == [(20240101, 1)]
    resume(spark, [TableCopy(FACTS, src, plain)], audit)
    assert stored(spark, plain) == sorted(rows)
    assert audit.read(spark).count() == 3


def test_empty_table_writes_no_audit_rows(spark, work):
    target, audit = target_store(f"{work}/t", FACTS), audit_store(f"{work}/a")
    copy_table(spark, FACTS, facts(spark, []), target, audit)
    assert audit.read(spark).count() == 0 and target.read(spark).count() == 0


def test_copy_twice_equals_copy_once_for_any_wave_size(spark, work):
    rows = [(20240100 + d, p, str(i), None if i % 4 == 0 else f"v{i % 3}") for d in (1, 2, 3) for p in (0, 1) for i in range(5)]
    rows += rows[:4]
    src = facts(spark, rows)
    results = []
    for i, wave_size in enumerate([None, 1, 2, 4]):
        target = target_store(f"{work}/t{i}", FACTS)
        for run in range(2):
            copy_table(spark, FACTS, src, target, audit_store(f"{work}/a{i}"), wave_size=wave_size, staging=f"{work}/s{i}-{run}")
        results.append(stored(spark, target))
    assert all(r == results[0] for r in results)
    assert len(results[0]) == len({r[:3] for r in rows})


def test_overflow_and_unknown_columns_fail(spark):
    from decimal import Decimal

    dec = spark.createDataFrame([(Decimal(3000000000),)], "ID_UK DECIMAL(12,0)")
    from pyspark.sql.types import IntegerType, StructField, StructType

    with pytest.raises(Exception, match="does not fit"):
        bind(dec, StructType([StructField("id_uk", IntegerType())])).collect()
    with pytest.raises(SchemaMismatch):
        bind(dec, StructType([StructField("id_gp", IntegerType())]))
    fraction = spark.createDataFrame([(1.5,)], "ID_UK DOUBLE")
    with pytest.raises(Exception, match="does not fit"):
        bind(fraction, StructType([StructField("id_uk", IntegerType())])).collect()


def test_two_stored_columns_matching_one_name_fail(spark):
    df = spark.createDataFrame([(1, 2)], "a INT, b INT").select(F.col("a").alias("ID_GP"), F.col("b").alias("id_gp"))
    from pyspark.sql.types import IntegerType, StructField, StructType

    with pytest.raises(SchemaMismatch):
        bind(df, StructType([StructField("id_gp", IntegerType())]))


def test_null_primary_key_is_rejected_by_the_sink(spark, work):
    store = target_store(f"{work}/t", FACTS)
    bad = facts(spark, [(20240101, 1, None, "x")]).withColumnRenamed("VAL", "sval")
    with pytest.raises(Exception, match="NULL in primary-key column id_row"):
        store.upsert(spark, bad)


def test_connector_table_passes_format_options_and_mode(spark, work):
    from slicecopy.sinks.keyed import ConnectorTable

    store = ConnectorTable("parquet", {"path": f"{work}/c"}, ("ddate", "id_pok", "id_row"), ("sval",))
    rows = facts(spark, [(20240101, 1, "a", "x"), (20240101, 1, "a", "y")]).withColumnRenamed("VAL", "sval")
    rows = rows.toDF("ddate", "id_pok", "id_row", "sval")
    store.upsert(spark, rows)
    assert [tuple(r) for r in store.read(spark).collect()] == [(20240101, 1, "a", "y")]


_fact_rows = st.lists(
    st.tuples(
        st.sampled_from([20240101, 20240102, 20230229]),
        st.integers(0, 3),
        st.sampled_from(["1", "10", "2", "2 ", "R000000000001", ""]),
        st.one_of(st.none(), st.sampled_from(["x", "y", " 1,5", "Ω"])),
    ),
    max_size=25,
)


@settings(max_examples=5, deadline=None)
@given(_fact_rows)
def test_audit_counts_sum_to_source_rows(spark, tmp_path_factory, rows):
    work = str(tmp_path_factory.mktemp("prop"))
    target, audit = target_store(f"{work}/t", FACTS), audit_store(f"{work}/a")
    copy_table(spark, FACTS, facts(spark, rows), target, audit)
    counted = audit.read(spark).groupBy().sum("row_count").first()[0] or 0
    assert counted == len(rows)
    assert target.read(spark).count() == len({r[:3] for r in rows})


def _jobs_of(spark, group, fn):
    spark.sparkContext.setJobGroup(group, group)
    try:
        fn()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_slices(spark, work):
    few = facts(spark, [(20240101, p, "a", "x") for p in range(2)])
    many = facts(spark, [(20240101 + d, p, "a", "x") for d in range(20) for p in range(10)])
    counts = []
    for i, src in enumerate((few, many)):
        counts.append(
            _jobs_of(
                spark,
                f"copy-{i}",
                lambda src=src, i=i: copy_table(
                    spark, FACTS, src, target_store(f"{work}/t{i}", FACTS), audit_store(f"{work}/a{i}")
                ),
            )
        )
    assert counts[0] == counts[1]


def test_copy_runs_against_a_connector_target(spark, work):
    from slicecopy.sinks.keyed import ConnectorTable

    target = ConnectorTable("parquet", {"path": f"{work}/c"}, FACTS.key_cols, FACTS.value_cols)
    src = facts(spark, [(20240101, 1, "a", "x"), (20240101, 1, "a", "y"), (20240102, 2, "b", None)])
    audit = migrate(spark, [TableCopy(FACTS, src, target)], audit_store(f"{work}/a")).audit
    assert sorted(tuple(r) for r in target.read(spark).collect()) == [
        (20240101, 1, "a", "y"), (20240102, 2, "b", None)
    ]
    assert sorted((r["ddate"], r["row_count"]) for r in audit.collect()) == [(20240101, 2), (20240102, 1)]


def test_jdbc_predicates_cover_nulls_once():
    from slicecopy.sources.jdbc import range_predicates_sql

    preds = range_predicates_sql("ddate", 20240101, 20240131, 4) + ['"ddate" IS NULL']
    assert len(preds) == 5 and preds[0].startswith('"ddate" >= 20240101')


def test_snapshot_copy_counts_the_rows_it_writes(spark, work):
    src = facts(spark, [(20240101, 1, "a", "x"), (20240101, 1, "a", None), (20240101, 2, "b", "z")])
    target, audit = target_store(f"{work}/t", FACTS), audit_store(f"{work}/a")
    migrate(spark, [TableCopy(FACTS, src, target)], audit, snapshot=True)
    assert sorted((r["id_pok"], r["row_count"]) for r in audit.read(spark).collect()) == [(1, 2), (2, 1)]
    assert stored(spark, target) == [(20240101, 1, "a", "x"), (20240101, 2, "b", "z")]


def test_key_table_upsert_merges_whole_rows(spark, work):
    target = target_store(f"{work}/k", KEY_TABLE)
    first = keys(spark, [key_row(20240101, 5, "a", id_gp=1), key_row(20240101, 5, "b", id_gp=2)])
    migrate(spark, [TableCopy(KEY_TABLE, first, target)], audit_store(f"{work}/a"))
    # second load: "a" twice (the greater id_org wins), "c" new, "b" untouched
    second = keys(
        spark,
        [key_row(20240101, 5, "a", id_gp=9, id_org=3000000005), key_row(20240101, 5, "a", id_gp=8, id_org=3000000009, id_uk=None),
         key_row(20240101, 5, "c", id_gp=3)],
    )
    migrate(spark, [TableCopy(KEY_TABLE, second, target)], audit_store(f"{work}/a"))
    got = {r["id_row"]: (r["id_gp"], r["id_org"]) for r in target.read(spark).collect()}
    assert got == {"a": (8, 3000000009), "b": (2, 3000000001), "c": (3, 3000000001)}


def _files(path):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_upsert_keeps_stored_rows_while_its_source_changes(spark, work):
    store = target_store(f"{work}/s", FACTS)
    store.upsert(spark, facts(spark, [(20240101, 1, "a", "1"), (20240202, 1, "b", "2"), (20240202, 1, "c", "3")]).toDF(*FACTS.target_schema.names))
    before = _files(store.path)

    # Made up for the test: a source that has another row each time it is read.
    def grow(batches):
        name = f"{work}/reads-{uuid.uuid4().hex}"
        open(name, "w").close()
        n = len(glob.glob(f"{work}/reads-*"))
        yield from batches
        yield pd.DataFrame({"ddate": [20240202], "id_pok": [1], "id_row": [f"new{n}"], "sval": ["x"]})

    source = facts(spark, [(20240101, 1, "a", "9")]).toDF(*FACTS.target_schema.names).coalesce(1)
    store.upsert(spark, source.mapInPandas(grow, FACTS.target_schema))
    rows = {r[:3]: r[3] for r in stored(spark, store)}
    assert rows[(20240101, 1, "a")] == "9" and rows[(20240202, 1, "b")] == "2" and rows[(20240202, 1, "c")] == "3"
    assert before.items() <= _files(store.path).items()


def test_compaction_keeps_rows_and_untouched_partitions(spark, work):
    store = target_store(f"{work}/s", FACTS)
    names = FACTS.target_schema.names
    store.upsert(spark, facts(spark, [(20240101, 1, "a", "1"), (20240202, 1, "b", "2"), (20240202, 1, "c", "3"), (20240303, 1, "z", "")]).toDF(*names))
    store.upsert(spark, facts(spark, [(20240202, 1, "b", None), (20240202, 1, "b", "0")]).toDF(*names))
    store.remove(spark, facts(spark, [(20240202, 1, "c", None), (20240303, 1, "z", None), (20250101, 1, "none", None)]).toDF(*names))
    expected = [(20240101, 1, "a", "1"), (20240202, 1, "b", "0")]
    assert stored(spark, store) == expected
    store.compact(spark)
    assert stored(spark, store) == expected
    assert sorted(glob.glob(f"{store.path}/load=4/*=*")) == [f"{store.path}/load=4/ddate_month=202402"]
    store.upsert(spark, facts(spark, [(20240202, 1, "c", "back")]).toDF(*names))
    assert stored(spark, store) == [*expected, (20240202, 1, "c", "back")]


def test_an_unfinished_load_is_not_read(spark, work):
    store = target_store(f"{work}/s", FACTS)
    row = facts(spark, [(20240101, 1, "a", "1")]).toDF(*FACTS.target_schema.names)
    store.upsert(spark, row)
    bad = row.withColumn("sval", F.lit("2")).union(row.withColumn("id_row", F.lit(None).cast("string")))
    with pytest.raises(Exception, match="NULL in primary-key column"):
        store.upsert(spark, bad)
    assert stored(spark, store) == [(20240101, 1, "a", "1")]


def test_listed_ids_beyond_the_column_type_match_nothing(spark):
    from slicecopy.operators.slices import restrict_to_slices

    rows = facts(spark, [(20240101, 1, "a", "1")]).toDF("ddate", "id_pok", "id_row", "val")
    listed = spark.createDataFrame([(20240101, 3000000000), (20240101, 1)], "ddate int, id_pok bigint")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            assert restrict_to_slices(rows, listed, ["ddate", "id_pok"]).count() == 1
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")
