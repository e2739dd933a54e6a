"""Streamed copies survive a stop: no batch is lost or applied twice."""

import pyarrow as pa
import pyarrow.parquet as pq

from slicecopy.jobs.upkeep import stream_delta
from slicecopy.plans.migrate import target_store
from slicecopy.spec import FACTS


def _write_part(folder, name, rows, source="t_data"):
    table = pa.table(
        {
            "DDATE": pa.array([r[0] for r in rows], pa.int32()),
            "ID_POK": pa.array([r[1] for r in rows], pa.int32()),
            "ID_ROW": pa.array([r[2] for r in rows], pa.string()),
            "VAL": pa.array([r[3] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/{source}.parquet/{name}.parquet")


def test_small_delta_files_share_a_batch(spark, work, tmp_path):
    src = tmp_path / "src"
    (src / "t_data_delta.parquet").mkdir(parents=True)
    target = target_store(f"{work}/t", FACTS)
    # made-up rows: one is cleared, one changed, one kept, and every file brings a new one
    stored = [(20240101, 1, "cleared", "1"), (20240101, 1, "changed", "2"), (20240101, 1, "kept", "3")]
    target.upsert(spark, spark.createDataFrame(stored, target.schema))
    changes = [(20240101, 1, "cleared", None), (20240101, 1, "changed", "9"), (20240102, 1, "x", "4"), (20240102, 1, "x", "4")]
    for i, change in enumerate(changes):
        _write_part(src, f"p{i}", [change, (20240103, 1, f"new{i}", str(i))], "t_data_delta")
    rows = stream_delta(spark, str(src), target.path, f"{work}/cp").collect()
    assert len(target.loads(spark)) == 2
    assert sorted(map(tuple, rows), key=repr) == sorted(
        [(20240101, 1, "cleared", None), (20240101, 1, "changed", "9"), (20240101, 1, "kept", "3"), (20240102, 1, "x", "4")]
        + [(20240103, 1, f"new{i}", str(i)) for i in range(4)], key=repr
    )
