"""Streaming jobs over the fact source read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicecopy.plans.migrate import target_store
from slicecopy.spec import FACTS
from slicecopy.streaming.copy import (
    file_stream,
    running_slice_counts,
    slice_counts_store,
    stream_audit_store,
    upsert_stream,
)
from slicecopy.workspace import run_dir

# Final state of a stream of the whole fact source, keys held once or by copies.
STREAM_SLICE_COUNTS_SQL = """
SELECT DDATE AS ddate, ID_POK AS id_pok, count(*) AS row_count FROM t_data GROUP BY 1, 2
"""


def stream_copy_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the fact source into a keyed target with a checkpoint; return the target."""
    work = run_dir(spark, "stream_copy_facts")
    target = target_store(f"{work}/t_data", FACTS)
    query = upsert_stream(file_stream(spark, folder, "t_data"), FACTS, target, f"{work}/checkpoint")
    query.awaitTermination()
    return target.read(spark)


def stream_slice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running row counts per fact slice over the source read as a stream."""
    work = run_dir(spark, "stream_slice_counts")
    counts = slice_counts_store(f"{work}/slice_counts", FACTS)
    query = running_slice_counts(file_stream(spark, folder, "t_data"), FACTS, counts, f"{work}/checkpoint")
    query.awaitTermination()
    return counts.read(spark)


def stream_copy_with_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream facts into the target, auditing each batch's touched slices; return the audit."""
    work = run_dir(spark, "stream_copy_with_audit")
    target = target_store(f"{work}/t_data", FACTS)
    audit = stream_audit_store(f"{work}/t_data_stats")
    query = upsert_stream(
        file_stream(spark, folder, "t_data"), FACTS, target, f"{work}/checkpoint", audit=audit
    )
    query.awaitTermination()
    return audit.read(spark)
