"""Copying tables slice by slice into keyed targets, with an audit row per slice.

One Spark plan copies many slices.  For each table:

1. bind the source to its record by name and rename to target columns;
2. reduce it to one row per primary key, counting the source rows of each key
   in the same aggregation, so the audit counts come from the very snapshot
   that is written (one read of the source);
3. cut the slices into waves of consecutive slices in (ddate, id) order - by
   default a single wave - and for each wave upsert its rows into the target,
   read the clock, and upsert the wave's audit rows.

Data is always written before the audit rows describing it, so an audit row
implies stored data; a rerun is safe because every write is an upsert.  Only
slice keys, wave numbers and partition values reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from slicecopy.functions.joins import join_small
from slicecopy.functions.values import ROWS, dedupe
from slicecopy.operators.audit import audit_records, stamp
from slicecopy.operators.slices import restrict_to_slices, slice_order, slice_row_counts, with_waves
from slicecopy.sinks.keyed import KeyedTable
from slicecopy.sources.tables import bind, to_target
from slicecopy.spec import AUDIT, AUDIT_KEY, TableSpec

Clock = Callable[[], float]


def wall_clock_ms() -> float:
    return time.monotonic() * 1000.0


class MigrationBlocked(RuntimeError):
    """A pre-copy check failed; nothing was written."""


def audit_store(path: str) -> KeyedTable:
    """The shared audit table, keyed by (table_name, ddate, id_pok, id_oiv)."""
    return KeyedTable(path, AUDIT, AUDIT_KEY, range_layout=False, stamp_col="insert_dur_ms")


def target_store(path: str, spec: TableSpec) -> KeyedTable:
    """A keyed target laid out by slice: partitioned on (a bucket of) the slice date."""
    return KeyedTable(path, spec.target_schema, spec.key_cols, spec.partition_cols, derived=spec.derived_partitions)


@dataclass(frozen=True)
class TableCopy:
    """One table of a migration: its spec, bound-or-raw source and target.

    ``summary`` may bring the slice summary from the source itself, so that
    planning the copy fetches no rows (see ``sources/jdbc.py``).
    """

    spec: TableSpec
    source: DataFrame
    target: KeyedTable
    slices: DataFrame | None = None
    summary: DataFrame | None = None


# ---------------------------------------------------------------- validation


def validation_report(spec: TableSpec, source: DataFrame) -> DataFrame:
    """(table_name, check, bad_rows, passed) for NULL slice keys and row ids.

    The source is bound to its record first, so stored names may differ in case.
    """
    date_col, id_col = spec.slice_cols
    source = bind(source, spec.source_schema).select(date_col, id_col, spec.sort_col)
    counts = source.agg(
        F.sum(F.when(F.col(date_col).isNull() | F.col(id_col).isNull(), 1).otherwise(0)).alias("null_slice_key"),
        F.sum(F.when(F.col(spec.sort_col).isNull(), 1).otherwise(0)).alias("null_row_id"),
    )
    checks = F.explode(
        F.array(
            F.struct(F.lit("null_slice_key").alias("check"), F.col("null_slice_key").alias("bad")),
            F.struct(F.lit("null_row_id").alias("check"), F.col("null_row_id").alias("bad")),
        )
    )
    return counts.select(checks.alias("c")).select(
        F.lit(spec.label).alias("table_name"),
        F.col("c.check").alias("check"),
        F.coalesce(F.col("c.bad"), F.lit(0)).cast("bigint").alias("bad_rows"),
        (F.coalesce(F.col("c.bad"), F.lit(0)) == 0).alias("passed"),
    )


def slice_summary(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Per slice: source rows and rows with a NULL row id, in one aggregation.

    A NULL slice key shows up as a slice with a NULL column.  The summary
    serves both the pre-copy checks and the audit counts, so the source is
    read for it once, with only the slice and row-id columns.
    """
    return rows.groupBy(*spec.slice_cols).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col(spec.sort_col).isNull(), 1).otherwise(0)).cast("bigint").alias("null_row_ids"),
    )


def summary_problems(spec: TableSpec, summary: DataFrame) -> list[str]:
    """Messages for NULL slice keys and NULL row ids found in a summary."""
    null_key = F.lit(False)
    for c in spec.slice_cols:
        null_key = null_key | F.col(c).isNull()
    row = summary.agg(
        F.sum(F.when(null_key, F.col("row_count")).otherwise(0)).alias("keys"),
        F.sum("null_row_ids").alias("ids"),
    ).first()
    problems = []
    if row["keys"]:
        problems.append(f"{spec.label}: {row['keys']} rows fail null_slice_key")
    if row["ids"]:
        problems.append(f"{spec.label}: {row['ids']} rows fail null_row_id")
    return problems


# ---------------------------------------------------------------- copy


def prepare(spec: TableSpec, source: DataFrame, slices: DataFrame | None = None) -> DataFrame:
    """Bound, renamed, optionally restricted source rows in target columns."""
    rows = to_target(bind(source, spec.source_schema), spec)
    if slices is not None:
        rows = restrict_to_slices(rows, slices, spec.slice_cols)
    return rows


def copy_table(
    spark: SparkSession,
    spec: TableSpec,
    source: DataFrame,
    target: KeyedTable,
    audit: KeyedTable,
    *,
    clock: Clock = wall_clock_ms,
    wave_size: int | None = None,
    slices: DataFrame | None = None,
    staging: str | None = None,
    snapshot: bool = False,
    counts: DataFrame | None = None,
) -> None:
    """Copy every slice of ``source`` (or those in ``slices``) into ``target``.

    ``counts`` may give the per-slice source rows (slice columns and
    ``row_count``) already computed for the copied slices.

    With a ``wave_size`` one job writes the files of all waves to ``staging``;
    each wave then ends as soon as its files are moved into place.

    Slice counts come from a separate aggregate that reads only the slice
    columns, which for immutable files is far cheaper than caching the data.
    For a live source (e.g. JDBC) pass ``snapshot=True``: the reduction then
    counts rows per key in the same aggregation and is cached, so the counts
    describe exactly the rows written.
    """
    rows = prepare(spec, source, slices)
    if snapshot:
        with_counts = dedupe(rows, spec.key_cols, spec.value_cols, count_rows=True).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        keyed = with_counts.drop(ROWS)
        counts = with_counts.groupBy(*spec.slice_cols).agg(F.sum(ROWS).cast("bigint").alias("row_count"))
    else:
        with_counts = None
        keyed = dedupe(rows, spec.key_cols, spec.value_cols)
        if counts is None:
            counts = slice_row_counts(rows, spec.slice_cols)
        else:
            counts = counts.select(*spec.slice_cols, "row_count")
    counts = counts.persist()
    try:
        records = audit_records(counts, spec)
        start = clock()
        if wave_size is None:
            target.upsert(spark, keyed if snapshot else rows, deduplicate=not snapshot)
            audit.upsert(spark, stamp(records, int(clock() - start)), deduplicate=False)
        else:
            if staging is None:
                raise ValueError("a wave copy needs a staging folder")
            _copy_in_waves(spark, spec, keyed, counts, target, audit, clock, start, wave_size, staging)
    finally:
        counts.unpersist()
        if with_counts is not None:
            with_counts.unpersist()


def wave_plan(counts: DataFrame, spec: TableSpec, wave_size: int) -> DataFrame:
    """Per-slice copy position and wave, from per-slice counts."""
    return with_waves(slice_order(counts, spec.slice_cols), wave_size)


def _copy_in_waves(
    spark: SparkSession,
    spec: TableSpec,
    keyed: DataFrame,
    counts: DataFrame,
    target: KeyedTable,
    audit: KeyedTable,
    clock: Clock,
    start: float,
    wave_size: int,
    staging: str,
) -> None:
    wave_plan(counts, spec, wave_size).select(*spec.slice_cols, "row_count", "wave").write.parquet(_staged_plan(staging))
    plan = spark.read.schema(_plan_schema(spec)).parquet(_staged_plan(staging))
    target.stage(join_small(keyed, plan.select(*spec.slice_cols, "wave"), spec.slice_cols), f"{staging}/rows", "wave")
    audit.stage(audit_records(plan, spec, keep=("wave",)), f"{staging}/audit", "wave")
    first, first_audit = target.next_load(spark), audit.next_load(spark)
    for i in range(plan.agg(F.max("wave")).first()[0] or 0):
        target.take(spark, f"{staging}/rows/wave={i + 1}", first + i, i + 1)
        audit.take(spark, f"{staging}/audit/wave={i + 1}", first_audit + i, float(int(clock() - start)))


def _staged_plan(staging: str) -> str:
    return f"{staging}/plan"


def _plan_schema(spec: TableSpec) -> StructType:
    slices = [spec.target_schema[c] for c in spec.slice_cols]
    return StructType([*slices, StructField("row_count", LongType()), StructField("wave", IntegerType())])


def staged_waves(spark: SparkSession, spec: TableSpec, staging: str) -> DataFrame:
    """The wave plan of a wave copy that staged under ``staging``: audit key columns and wave."""
    plan = spark.read.schema(_plan_schema(spec)).parquet(_staged_plan(staging))
    return audit_records(plan, spec, keep=("wave",)).drop("row_count")


@dataclass(frozen=True)
class MigrationResult:
    audit: DataFrame
    seconds: float


def migrate(
    spark: SparkSession,
    tables: Sequence[TableCopy],
    audit: KeyedTable,
    *,
    clock: Clock = wall_clock_ms,
    wave_size: int | None = None,
    staging: str | None = None,
    snapshot: bool = False,
) -> MigrationResult:
    """Check every source, then copy the tables in the given order.

    All slice lists are checked for NULL keys before the first write; the
    tables are copied one after another, each with its own elapsed-time origin.
    ``snapshot`` is for live sources (see :func:`copy_table`).  Returns the
    audit table read back and the total run time in seconds.
    """
    began = time.monotonic()
    summaries = checked_summaries(tables)
    try:
        for i, (t, summary) in enumerate(zip(tables, summaries)):
            counts = summary if t.slices is None else restrict_to_slices(summary, t.slices, t.spec.slice_cols)
            copy_table(
                spark,
                t.spec,
                t.source,
                t.target,
                audit,
                clock=clock,
                wave_size=wave_size,
                slices=t.slices,
                staging=None if staging is None else table_staging(staging, i, t.spec),
                snapshot=snapshot,
                counts=None if snapshot else counts,
            )
    finally:
        for summary in summaries:
            summary.unpersist()
    return MigrationResult(audit.read(spark), time.monotonic() - began)


def table_staging(staging: str, index: int, spec: TableSpec) -> str:
    """The staging folder of the index-th table of a migration."""
    return f"{staging}/{index}-{spec.label.lower()}"


def checked_summaries(tables: Sequence[TableCopy], done: Sequence[DataFrame] | None = None) -> list[DataFrame]:
    """Slice summaries of every source, checked before any write.

    Rows of ``done`` slices are left out first.  A NULL slice key matches none of them.
    """
    summaries = []
    for i, t in enumerate(tables):
        rows = prepare(t.spec, t.source) if t.summary is None else t.summary
        if done is not None:
            rows = join_small(rows, done[i], t.spec.slice_cols, "left_anti")
        summaries.append((slice_summary(t.spec, rows) if t.summary is None else rows).persist())
    problems = [p for t, summary in zip(tables, summaries) for p in summary_problems(t.spec, summary)]
    if problems:
        for summary in summaries:
            summary.unpersist()
        raise MigrationBlocked("; ".join(problems))
    return summaries


def done_slices(audit: KeyedTable, spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Slice keys that already have an audit row for this table."""
    date_col, id_col = spec.slice_cols
    return (
        audit.read(spark)
        .where(F.col("table_name") == spec.label)
        .select(F.col("ddate").alias(date_col), F.col(spec.audit_id).alias(id_col))
        .distinct()
    )


def resume(
    spark: SparkSession,
    tables: Sequence[TableCopy],
    audit: KeyedTable,
    *,
    clock: Clock = wall_clock_ms,
) -> MigrationResult:
    """Continue a stopped migration.

    Slices with an audit row are done and are neither recounted nor recopied.
    Every other source slice is upserted into its target and audited, with
    elapsed time restarting at this run's copy of each table.  Existing audit
    rows are kept unchanged.  Resuming again right away adds nothing.
    """
    began = time.monotonic()
    done = [done_slices(audit, spark, t.spec) for t in tables]
    summaries = checked_summaries(tables, done)
    try:
        for t, summary in zip(tables, summaries):
            copy_table(
                spark, t.spec, t.source, t.target, audit,
                clock=clock, slices=summary.select(*t.spec.slice_cols), counts=summary,
            )
    finally:
        for summary in summaries:
            summary.unpersist()
    return MigrationResult(audit.read(spark), time.monotonic() - began)
