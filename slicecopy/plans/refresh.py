"""Upserts into an existing target store: full refreshes and delta loads.

Both are a copy into a target that already holds rows: every source slice is
reduced to one row per key and upserted, so stored keys take the new value (a
NULL clears it), keys only in the target stay, and only the partitions the
source touches are rewritten.  Each touched slice gets one audit row with the
number of source rows it received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicecopy.plans.migrate import Clock, TableCopy, migrate, wall_clock_ms
from slicecopy.sinks.keyed import KeyedTable
from slicecopy.spec import TableSpec


def upsert_into_target(
    spark: SparkSession,
    spec: TableSpec,
    source: DataFrame,
    target: KeyedTable,
    audit: KeyedTable,
    *,
    clock: Clock = wall_clock_ms,
) -> DataFrame:
    """Upsert ``source`` into the existing ``target``; return the audit table."""
    return migrate(spark, [TableCopy(spec, source, target)], audit, clock=clock).audit
