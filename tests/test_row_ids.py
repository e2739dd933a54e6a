"""Row ids that differ only in spelling."""

from slicecopy.operators.quality import row_id_near_duplicates


def test_row_ids_are_dealt_to_more_tasks_as_rows_grow(spark):
    ids = ["7", "007", " 7", "7", "8", "0", "00", "x"]
    rows = spark.createDataFrame([(20240101, 1, i, None) for i in ids] + [(20240102, 1, "7", None)], "ddate int, id_pok int, id_row string, val string")
    found = row_id_near_duplicates(rows, task_rows=2)
    assert found.rdd.getNumPartitions() == 5
    assert sorted(map(tuple, found.collect())) == [(20240101, 1, "0", 2, 2), (20240101, 1, "7", 3, 4)]
