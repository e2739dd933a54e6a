"""The JDBC reader's requests, checked with a stand-in for spark.read.jdbc.

No database runs here; the stand-in records what would be sent and answers
with made-up rows.
"""

import pytest

from slicecopy.plans.migrate import TableCopy, audit_store, migrate, target_store
from slicecopy.sources import jdbc
from slicecopy.sources.tables import SchemaMismatch
from slicecopy.spec import FACT_SOURCE, FACTS


class FakeReader:
    def __init__(self, spark, bounds):
        self.spark, self.bounds, self.calls = spark, bounds, []

    def jdbc(self, url, table, predicates=None, properties=None):
        self.calls.append({"url": url, "table": table, "predicates": predicates, "properties": dict(properties or {})})
        if table.startswith("(SELECT MIN("):
            return self.spark.createDataFrame([self.bounds], "lo INT, hi INT")
        # made-up stored table with upper-case names, as a database reports them
        return self.spark.createDataFrame([(20240101, 1, "7", "x")], "DDATE INT, ID_POK INT, ID_ROW STRING, VAL STRING")


class FakeSession:
    def __init__(self, spark, bounds):
        self.read = FakeReader(spark, bounds)


def test_whole_table_read_uses_disjoint_ranges_and_a_null_predicate(spark):
    fake = FakeSession(spark, (20240101, 20240131))
    df = jdbc.read_table_in_ranges(fake, "jdbc:x", "T_DATA", FACT_SOURCE, {"user": "u"}, parts=4)
    assert df.columns == ["ddate", "id_pok", "id_row", "val"]
    data_call = fake.read.calls[-1]
    preds = data_call["predicates"]
    assert len(preds) == 5 and preds[-1] == '"DDATE" IS NULL'
    assert preds[0] == '"DDATE" >= 20240101 AND "DDATE" <= 20240107'
    assert preds[3].endswith('<= 20240131')
    assert data_call["properties"]["fetchsize"] == "30000"
    assert data_call["properties"]["customSchema"].startswith("ddate INT, id_pok INT, id_row STRING")
    assert data_call["properties"]["user"] == "u"


def test_empty_table_reads_only_null_partition(spark):
    fake = FakeSession(spark, (None, None))
    jdbc.read_table_in_ranges(fake, "jdbc:x", "T_DATA", FACT_SOURCE, {}, parts=4)
    assert fake.read.calls[-1]["predicates"] == ['"DDATE" IS NULL']


def test_declared_names_must_exist():
    with pytest.raises(SchemaMismatch):
        jdbc.declared_schema_ddl(FACT_SOURCE, ["DDATE", "ID_POK", "ID_ROW"])


def test_slices_are_grouped_by_the_source_in_one_request(spark, work):
    calls = []

    class Reader:
        def jdbc(self, url, table, properties=None):
            calls.append(table)
            # made-up answer of a database: upper-case names, one row per slice
            return spark.createDataFrame([(20240101, 1, 3, 0), (20240102, 1, 1, 0)], "DDATE INT, ID_POK INT, ROW_COUNT BIGINT, NULL_ROW_IDS BIGINT")

    class Session:
        read = Reader()

    summary = jdbc.slice_summary_at_source(Session(), "jdbc:x", "T_DATA", FACTS)
    assert len(calls) == 1 and calls[0].endswith("FROM T_DATA GROUP BY ddate, id_pok) s")
    source = spark.createDataFrame([(20240101, 1, i, "x") for i in "aab"] + [(20240102, 1, "c", "y")], "DDATE INT, ID_POK INT, ID_ROW STRING, VAL STRING")
    copy = TableCopy(FACTS, source, target_store(f"{work}/t", FACTS), summary=summary)
    audit = migrate(spark, [copy], audit_store(f"{work}/a")).audit
    assert sorted((r.ddate, r.row_count) for r in audit.collect()) == [(20240101, 3), (20240102, 1)]
