"""Bringing stored targets in line with their sources, deletions included."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicecopy.functions.joins import join_small
from slicecopy.functions.ordering import materialize
from slicecopy.operators.audit import audit_records, stamp
from slicecopy.plans.migrate import Clock, TableCopy, checked_summaries, prepare, wall_clock_ms
from slicecopy.sinks.keyed import KeyedTable
from slicecopy.spec import TableSpec


def differences(spec: TableSpec, fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows in which a fresh copy and a keyed table differ: the key, the fresh values and ``change``.

    ``fresh`` may repeat keys.  Both sides meet in one aggregation by key, combined
    map-side, which also picks the fresh row that the copy's tie rule keeps.
    """
    both = fresh.withColumn("_fresh", F.lit(True)).unionByName(stored.withColumn("_fresh", F.lit(False)))
    values = F.struct(*spec.value_cols)
    met = both.groupBy(*spec.key_cols).agg(F.max(F.when(F.col("_fresh"), values)).alias("new"), F.max(F.when(~F.col("_fresh"), values)).alias("old"))
    change = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted").when(~F.col("new").eqNullSafe(F.col("old")), "updated")
    return met.withColumn("change", change).where("change is not null").select(*spec.key_cols, "new.*", "change")


def sync_table(spark: SparkSession, table: TableCopy, summary: DataFrame, audit: KeyedTable, clock: Clock) -> DataFrame:
    """Repair one target; return what changed in each slice that differed."""
    spec, target, start = table.spec, table.target, clock()
    slices = list(spec.slice_cols)
    fresh = prepare(spec, table.source)
    # Stored before any write, as they come from the target that the writes change.
    changes = materialize(differences(spec, fresh, target.read(spark)))
    kinds = {kind: changes.where(F.col("change") == kind) for kind in ("inserted", "updated", "deleted")}
    per_slice = changes.groupBy(*slices).agg(*[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
    if not changes.isEmpty():
        target.upsert(spark, kinds["inserted"].union(kinds["updated"]), deduplicate=False)
        if not kinds["deleted"].isEmpty():
            target.remove(spark, kinds["deleted"])
        copied = per_slice.join(summary, slices, "left").select(*slices, F.coalesce("row_count", F.lit(0)).alias("row_count"))
        audit.upsert(spark, stamp(audit_records(copied, spec), int(clock() - start)), deduplicate=False)
    left = join_small(target.keys(spark), per_slice.select(*slices), slices, "left_semi").groupBy(*slices).agg(F.count("*").alias("target_rows"))
    return materialize(
        per_slice.join(left, slices, "left").select(
            F.lit(spec.label).alias("table_name"), F.col(slices[0]).alias("ddate"), F.col(slices[1]).cast("bigint").alias("slice_id"),
            *kinds, F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        )
    )


def sync(spark: SparkSession, tables: Sequence[TableCopy], audit: KeyedTable, *, clock: Clock = wall_clock_ms) -> DataFrame:
    """Make each target hold what a fresh copy would; return one row per repaired slice.

    All sources are checked for NULL keys before the first write.  Only changed
    rows are written, and each repaired slice gets an audit row after its data.
    Running it again right away changes nothing and returns no rows.
    """
    summaries = checked_summaries(tables)
    try:
        return reduce(DataFrame.unionAll, [sync_table(spark, t, s, audit, clock) for t, s in zip(tables, summaries)])
    finally:
        for summary in summaries:
            summary.unpersist()
