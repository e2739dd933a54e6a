"""Every job with reference SQL returns exactly what the SQL returns."""

import pytest

from slicecopy.jobs import estimates, migration, profiles, quality, reconcile, slices, streams
from tests.oracle import assert_same, duck

MODULES = [slices, migration, profiles, quality, reconcile, estimates, streams]


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(module, name[: -len("_SQL")].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(module, name), id=job.__name__)


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


@pytest.mark.parametrize("job,sql", list(_cases()))
def test_job_matches_reference_sql(spark, small, con, job, sql):
    assert_same(job(spark, small), con, sql)


def test_copy_scoped_slices_matches_without_durations(spark, small, con):
    out = migration.copy_scoped_slices(spark, small)
    assert_same(out, con, migration.COPY_SCOPED_SLICES_COUNTS_SQL, drop=("insert_dur_ms",))


def test_migrate_all_audits_every_slice(spark, small, con):
    out = migration.migrate_all(spark, small)
    assert_same(out, con, migration.AUDIT_ROWS_SQL, drop=("insert_dur_ms",))
    durations = [r["insert_dur_ms"] for r in out.collect()]
    assert all(d >= 0 and d == int(d) for d in durations)


def test_stream_copy_facts_equals_batch_copy(spark, small, con):
    assert_same(streams.stream_copy_facts(spark, small), con, migration.COPY_FACTS_SQL)


def test_odd_tables(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck(odd)
    for job, sql in [
        (migration.copy_facts, migration.COPY_FACTS_SQL),
        (migration.copy_keys, migration.COPY_KEYS_SQL),
        (quality.quarantine_fact_rows, quality.QUARANTINE_FACT_ROWS_SQL),
        (profiles.invalid_date_values, profiles.INVALID_DATE_VALUES_SQL),
        (profiles.row_id_forms, profiles.ROW_ID_FORMS_SQL),
        (reconcile.slice_content_diff, reconcile.SLICE_CONTENT_DIFF_SQL),
    ]:
        assert_same(job(spark, odd), con, sql)
