"""Every job runs on empty tables; copies of nothing audit nothing."""

import pyarrow.parquet as pq
import pytest

from slicecopy.__main__ import available_jobs

TABLES = ["t_data", "t_data_delta", "t_data_target", "t_data_stats", "copy_scope", "t_keys", "t_keys_target"]
# jobs whose answer on empty tables is a fixed set of rows
FIXED_ROWS = {"keys_column_profile": 16, "validate_before_copy": 4, "migration_progress": 2, "predict_remaining_time": 2, "copy_duration_model": 1}


@pytest.fixture(scope="module")
def empty(small, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        schema = pq.read_schema(f"{small}/{t}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{t}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_on_empty_tables(spark, empty, name):
    job = available_jobs()[name]
    rows = job(spark, empty).collect()
    assert len(rows) == FIXED_ROWS.get(name, 0), rows
