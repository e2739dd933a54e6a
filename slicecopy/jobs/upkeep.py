"""Jobs on an existing target store and audit table.

Each takes the folder of source tables plus the folders of the keyed target,
the audit table or a checkpoint, and works on them in place.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from slicecopy.jobs import common
from slicecopy.jobs.migration import both_tables
from slicecopy.plans.migrate import audit_store, migrate, resume, target_store
from slicecopy.plans.refresh import upsert_into_target
from slicecopy.plans.sync import sync
from slicecopy.spec import FACTS, KEY_TABLE
from slicecopy.streaming.copy import file_stream, upsert_stream


def refresh_target(spark: SparkSession, folder: str, target_dir: str, audit_dir: str) -> DataFrame:
    """Upsert the whole current fact source into the fact target; return the target."""
    target = target_store(target_dir, FACTS)
    upsert_into_target(spark, FACTS, common.raw(spark, folder, "t_data"), target, audit_store(audit_dir))
    return target.read(spark)


def apply_delta(spark: SparkSession, folder: str, target_dir: str, audit_dir: str, name: str = "t_data_delta") -> DataFrame:
    """Apply a delta extract of fact rows to the fact target by key; return the target."""
    target = target_store(target_dir, FACTS)
    upsert_into_target(spark, FACTS, common.raw(spark, folder, name), target, audit_store(audit_dir))
    return target.read(spark)


def resume_run(spark: SparkSession, folder: str, work: str, fact_target_dir: str | None = None, audit_dir: str | None = None) -> DataFrame:
    """Resume a stopped migration of both tables; return the audit table."""
    facts, keys = both_tables(spark, folder, work)
    if fact_target_dir:
        facts = replace(facts, target=target_store(fact_target_dir, FACTS))
    audit = audit_store(audit_dir or f"{work}/t_data_stats")
    return resume(spark, [facts, keys], audit).audit


def merge_fresh_audit(spark: SparkSession, folder: str, work: str, audit_dir: str) -> DataFrame:
    """Copy both tables afresh under ``work``, merging the audit into ``audit_dir``."""
    return migrate(spark, both_tables(spark, folder, work), audit_store(audit_dir)).audit


def stream_delta(spark: SparkSession, folder: str, target_dir: str, checkpoint_dir: str, name: str = "t_data_delta") -> DataFrame:
    """Apply the delta files in ``folder`` as a stream to the fact target; return the target."""
    target = target_store(target_dir, FACTS)
    upsert_stream(file_stream(spark, folder, name), FACTS, target, checkpoint_dir).awaitTermination()
    return target.read(spark)


def sync_targets(spark: SparkSession, folder: str, fact_target_dir: str, keys_target_dir: str, audit_dir: str) -> DataFrame:
    """Make both targets hold what a fresh copy would; return the slices that differed."""
    facts, keys = both_tables(spark, folder, "")
    tables = [
        replace(facts, target=target_store(fact_target_dir, FACTS)),
        replace(keys, target=target_store(keys_target_dir, KEY_TABLE)),
    ]
    return sync(spark, tables, audit_store(audit_dir))


def compact_target(spark: SparkSession, target_dir: str) -> DataFrame:
    """Merge the loads of the fact target where several wrote to one partition; return the target."""
    target = target_store(target_dir, FACTS)
    target.compact(spark)
    return target.read(spark)
