"""Audit records: one row per copied slice with its count and elapsed time.

The id column that does not apply to a table holds 0, not NULL, and labels are
upper case; audit rows of different tables are told apart by ``table_name``.
``insert_dur_ms`` is cumulative: milliseconds from the start of the table's copy
to the end of the write of the wave holding the slice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.operators.slices import slice_order, slice_row_counts, with_waves
from slicecopy.spec import AUDIT, TableSpec

Clock = Callable[[], float]


def audit_records(counts: DataFrame, spec: TableSpec, count_col: str = "row_count", keep: tuple[str, ...] = ()) -> DataFrame:
    """Audit columns without the duration, from per-slice counts.

    Columns named in ``keep`` are carried along after the audit columns.
    """
    date_col, id_col = spec.slice_cols
    ids = {
        "id_pok": F.col(id_col).cast("int") if spec.audit_id == "id_pok" else F.lit(0).cast("int"),
        "id_oiv": F.col(id_col).cast("bigint") if spec.audit_id == "id_oiv" else F.lit(0).cast("bigint"),
    }
    return counts.select(
        F.lit(spec.label).alias("table_name"),
        F.col(date_col).cast("int").alias("ddate"),
        ids["id_pok"].alias("id_pok"),
        ids["id_oiv"].alias("id_oiv"),
        F.col(count_col).cast("bigint").alias("row_count"),
        *keep,
    )


def stamp(records: DataFrame, elapsed_ms: float | None) -> DataFrame:
    """Add ``insert_dur_ms`` as a constant double (NULL when not measured)."""
    value = F.lit(None) if elapsed_ms is None else F.lit(float(elapsed_ms))
    return records.withColumn("insert_dur_ms", value.cast("double")).select(*AUDIT.names)


def audit_rows(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Audit records of every slice of a bound source table."""
    return audit_records(slice_row_counts(source, spec.slice_cols), spec)


def elapsed_stamps(records: DataFrame, wave_size: int, clock: Clock) -> DataFrame:
    """Stamp audit records per wave from an injected clock.

    Within each table the slices are numbered in (ddate, id) order and cut into
    waves of ``wave_size``.  The clock is read once when the table's copy starts
    and once after each wave; a slice gets its wave's reading minus the start.
    Only the wave numbers reach the driver, to read the clock; the stamps are
    joined back as a small table.
    """
    spark = records.sparkSession
    keyed = records.withColumn(
        "_slice_id", F.when(F.col("table_name") == "T_KEYS", F.col("id_oiv")).otherwise(F.col("id_pok").cast("bigint"))
    )
    planned = with_waves(slice_order(keyed, ["ddate", "_slice_id"], pos_col="_pos", group_cols=["table_name"]), wave_size, "_pos", "_wave")
    waves = planned.groupBy("table_name").agg(F.max("_wave").alias("n")).orderBy("table_name").collect()
    stamps = []
    for row in waves:
        start = clock()
        for wave in range(1, row["n"] + 1):
            stamps.append((row["table_name"], wave, float(int(clock() - start))))
    table = spark.createDataFrame(stamps, "table_name string, _wave int, insert_dur_ms double")
    return planned.join(F.broadcast(table), ["table_name", "_wave"]).select(*AUDIT.names)
