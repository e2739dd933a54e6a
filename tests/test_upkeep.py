"""Jobs on an existing target and audit, against SQL over the same tables."""

from slicecopy.jobs import common, upkeep
from slicecopy.jobs.migration import COPY_FACTS_SQL, COPY_KEYS_SQL
from slicecopy.plans.migrate import audit_store, target_store
from slicecopy.spec import FACTS, KEY_TABLE
from tests.oracle import assert_same, duck

UPSERTED = """
SELECT t.* FROM t_data_target t WHERE NOT EXISTS (
  SELECT 1 FROM {new} n WHERE n.DDATE = t.ddate AND n.ID_POK = t.id_pok AND n.ID_ROW = t.id_row)
UNION ALL
SELECT DDATE, ID_POK, ID_ROW, max(VAL) FROM {new} GROUP BY 1, 2, 3
"""


def _existing_target(spark, small, work):
    store = target_store(f"{work}/t_data", FACTS)
    store.upsert(spark, common.target(spark, small))
    return store


def test_apply_delta_and_repeat(spark, small, work):
    store = _existing_target(spark, small, work)
    out = upkeep.apply_delta(spark, small, store.path, f"{work}/audit")
    assert_same(out, duck(small), UPSERTED.format(new="t_data_delta"))
    again = upkeep.apply_delta(spark, small, store.path, f"{work}/audit")
    assert_same(again, duck(small), UPSERTED.format(new="t_data_delta"))
    audit = audit_store(f"{work}/audit").read(spark)
    assert_same(
        audit.select("ddate", "id_pok", "row_count"),
        duck(small),
        "SELECT DDATE, ID_POK, count(*) FROM t_data_delta GROUP BY 1, 2",
    )


def test_refresh_keeps_target_only_rows(spark, small, work):
    store = _existing_target(spark, small, work)
    out = upkeep.refresh_target(spark, small, store.path, f"{work}/audit")
    assert_same(out, duck(small), UPSERTED.format(new="t_data"))


def test_stream_delta_equals_batch_delta(spark, small, work):
    store = _existing_target(spark, small, work)
    out = upkeep.stream_delta(spark, small, store.path, f"{work}/checkpoint")
    assert_same(out, duck(small), UPSERTED.format(new="t_data_delta"))


def test_resume_twice_adds_nothing(spark, small, work):
    first = upkeep.resume_run(spark, small, work)
    rows = sorted(tuple(r)[:5] for r in first.collect())
    second = upkeep.resume_run(spark, small, work)
    assert sorted(tuple(r)[:5] for r in second.collect()) == rows


def test_sync_repairs_both_targets_once(spark, small, work):
    facts = _existing_target(spark, small, work)
    keys = target_store(f"{work}/t_keys", KEY_TABLE)
    keys.upsert(spark, common.keys(spark, small, "t_keys_target"))
    repaired = upkeep.sync_targets(spark, small, facts.path, keys.path, f"{work}/audit")
    assert repaired.groupBy().sum("deleted").first()[0] > 0
    assert_same(facts.read(spark), duck(small), COPY_FACTS_SQL)
    assert_same(keys.read(spark), duck(small), COPY_KEYS_SQL)
    assert audit_store(f"{work}/audit").read(spark).count() == repaired.count()
    assert upkeep.sync_targets(spark, small, facts.path, keys.path, f"{work}/audit").count() == 0
    before = len(facts.loads(spark))
    upkeep.compact_target(spark, facts.path)
    assert_same(facts.read(spark), duck(small), COPY_FACTS_SQL)
    assert len(facts.loads(spark)) == before + 1
