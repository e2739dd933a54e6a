"""Comparing a source with its stored target, and finding what the target holds."""

from slicecopy.plans.migrate import target_store
from slicecopy.plans.sync import differences
from slicecopy.spec import FACTS

FACT = "ddate int, id_pok int, id_row string, sval string"


def test_differences_take_repeated_source_keys(spark):
    fresh = spark.createDataFrame(
        [(20240101, 1, "a", "1"), (20240101, 1, "a", "3"), (20240101, 1, "b", None), (20240101, 1, "b", "2"), (20240101, 1, "c", None), (20240101, 1, "c", None)], FACT
    )
    stored = spark.createDataFrame([(20240101, 1, "a", "3"), (20240101, 1, "b", "1"), (20240101, 1, "d", None)], FACT)
    found = differences(FACTS, fresh, stored)
    assert sorted((r["id_row"], r["sval"], r["change"]) for r in found.collect()) == [("b", "2", "updated"), ("c", None, "inserted"), ("d", None, "deleted")]


def test_stored_keys_need_no_values(spark, work):
    target = target_store(f"{work}/t", FACTS)
    assert target.keys(spark).count() == 0
    target.upsert(spark, spark.createDataFrame([(20240101, 1, "a", "1"), (20240101, 1, "b", "2"), (20240201, 1, "c", "3")], FACT))
    target.remove(spark, spark.createDataFrame([(20240101, 1, "a", None), (20240201, 1, "c", None)], FACT))
    target.upsert(spark, spark.createDataFrame([(20240201, 1, "c", None)], FACT))
    keys = target.keys(spark)
    assert sorted(map(tuple, keys.collect())) == sorted(tuple(r)[:3] for r in target.read(spark).collect()) == [(20240101, 1, "b"), (20240201, 1, "c")]
    assert "sval" not in keys._jdf.queryExecution().executedPlan().toString()
