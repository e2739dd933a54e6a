"""Binding stored tables to declared records.

Relational sources report upper-case names and their own column order.  A
record is bound by name, case ignored: every record column must match exactly
one stored column, values convert exactly (see :mod:`slicecopy.functions.casts`)
and stored columns outside the record are dropped.  Binding never reorders by
position, never fills a missing column with NULL and never narrows silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicecopy.functions.casts import exact_cast
from slicecopy.spec import FACT_SOURCE, FACT_TARGET, KEYS, AUDIT, TableSpec


class SchemaMismatch(ValueError):
    """A stored table cannot be bound to a declared record."""


def match_columns(stored: list[str], wanted: list[str]) -> dict[str, str]:
    """Map each wanted name to the one stored name equal to it, case ignored."""
    by_lower: dict[str, list[str]] = {}
    for name in stored:
        by_lower.setdefault(name.lower(), []).append(name)
    missing = [w for w in wanted if w.lower() not in by_lower]
    if missing:
        raise SchemaMismatch(f"columns missing from the source: {', '.join(missing)}")
    doubled = [w for w in wanted if len(by_lower[w.lower()]) > 1]
    if doubled:
        raise SchemaMismatch(f"several stored columns match: {', '.join(doubled)}")
    return {w: by_lower[w.lower()][0] for w in wanted}


def bind(df: DataFrame, record: StructType) -> DataFrame:
    """Select the record's columns by name, in record order and types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    mapping = match_columns(list(stored), record.names)
    return df.select(
        *[
            exact_cast(F.col(f"`{mapping[f.name]}`"), stored[mapping[f.name]], f.dataType, f.name).alias(f.name)
            for f in record.fields
        ]
    )


def to_target(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename a bound source frame to the target's column names."""
    renames = dict(spec.renames)
    return df.select(*[F.col(n).alias(renames.get(n, n)) for n in spec.source_schema.names])


def read_bound(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    return bind(spark.read.parquet(path), record)


def fact_source(spark: SparkSession, path: str) -> DataFrame:
    """Source fact rows as (ddate, id_pok, id_row, val)."""
    return read_bound(spark, path, FACT_SOURCE)


def keys_source(spark: SparkSession, path: str) -> DataFrame:
    """Source key-table rows in record order, lower-case names."""
    return read_bound(spark, path, KEYS)


def fact_target(spark: SparkSession, path: str) -> DataFrame:
    """A stored fact target as (ddate, id_pok, id_row, sval)."""
    return read_bound(spark, path, FACT_TARGET)


def audit_table(spark: SparkSession, path: str) -> DataFrame:
    return read_bound(spark, path, AUDIT)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"
