"""Parallel reads from a relational source over JDBC.

A JDBC read is one query per partition.  To read a range in parallel the range
is cut into disjoint predicates, one partition each; together they cover the
range exactly once, so no row is lost or doubled.  Identifiers are quoted and
literals are rendered from Python integers only, so predicate text cannot be
injected.  Declared column types are passed as ``customSchema`` after checking
that every declared name exists, because the option silently ignores unknown
names.

File sources need none of this: their splits already parallelise the scan, and
:func:`read_range` filters it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from slicecopy.sources.tables import bind, match_columns
from slicecopy.spec import TableSpec

DEFAULT_FETCH_SIZE = 30000


def _date(value: int) -> date:
    """The calendar day at or near a ``yyyyMMdd`` number."""
    return date(max(1, value // 10000), min(12, max(1, value // 100 % 100)), min(28, max(1, value % 100)))


def split_dates(lo: int, hi: int, parts: int) -> list[tuple[int, int]]:
    """Cut [lo, hi] of ``yyyyMMdd`` numbers into ranges of about equally many days.

    The ranges leave no gap, so impossible dates are covered too.
    """
    if hi < lo:
        return []
    first, days = _date(lo), (_date(hi) - _date(lo)).days + 1
    cuts = {int((first + timedelta(days * i // parts)).strftime("%Y%m%d")) for i in range(1, parts)}
    starts = [lo, *sorted(c for c in cuts if lo < c <= hi)]
    return list(zip(starts, [s - 1 for s in starts[1:]] + [hi]))


def quote_identifier(name: str, quote: str = '"') -> str:
    return quote + name.replace(quote, quote * 2) + quote


def range_predicates_sql(column: str, lo: int, hi: int, parts: int, quote: str = '"') -> list[str]:
    """Disjoint SQL predicates covering [lo, hi] on a column of ``yyyyMMdd`` numbers."""
    ident = quote_identifier(column, quote)
    return [f"{ident} >= {int(a)} AND {ident} <= {int(b)}" for a, b in split_dates(int(lo), int(hi), parts)]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    predicates: Sequence[str],
    properties: dict[str, str] | None = None,
    *,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    custom_schema: str | None = None,
) -> DataFrame:
    """One partition per predicate; ``table`` may be ``(select ...) q``."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if custom_schema:
        props["customSchema"] = custom_schema
    return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)


def declared_schema_ddl(record: StructType, stored_names: Sequence[str]) -> str:
    """``customSchema`` text for a record, after checking every name exists."""
    match_columns(list(stored_names), record.names)
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in record.fields)


def read_jdbc_typed(
    spark: SparkSession,
    url: str,
    table: str,
    record: StructType,
    predicates: Sequence[str],
    properties: dict[str, str] | None = None,
    *,
    fetch_size: int = DEFAULT_FETCH_SIZE,
) -> DataFrame:
    """Read with declared types and bind the result to ``record`` by name."""
    stored = spark.read.jdbc(url, table, properties={**(properties or {})}).schema.names
    ddl = declared_schema_ddl(record, stored)
    df = read_jdbc(spark, url, table, predicates, properties, fetch_size=fetch_size, custom_schema=ddl)
    return bind(df, record)


def column_bounds(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    properties: dict[str, str] | None = None,
    quote: str = '"',
) -> tuple[int, int] | None:
    """(min, max) of an integer column, computed by the source database."""
    ident = quote_identifier(column, quote)
    query = f"(SELECT MIN({ident}) AS lo, MAX({ident}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, query, properties={**(properties or {})}).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_table_in_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    record: StructType,
    properties: dict[str, str] | None = None,
    *,
    column: str = "ddate",
    parts: int = 8,
    fetch_size: int = DEFAULT_FETCH_SIZE,
    quote: str = '"',
) -> DataFrame:
    """A whole table read in ``parts`` parallel ranges of ``column``.

    The ranges are disjoint and cover [min, max]; one more predicate takes the
    rows where the column is NULL, so every row is read exactly once (a NULL
    slice key is then reported by the pre-copy checks, not lost).
    """
    # Quoted names are case-sensitive, so the column goes out as the source spells it.
    stored = spark.read.jdbc(url, table, properties={**(properties or {})}).schema.names
    column = match_columns(stored, [column])[column]
    bounds = column_bounds(spark, url, table, column, properties, quote)
    predicates = [] if bounds is None else range_predicates_sql(column, bounds[0], bounds[1], parts, quote)
    predicates.append(f"{quote_identifier(column, quote)} IS NULL")
    return read_jdbc_typed(spark, url, table, record, predicates, properties, fetch_size=fetch_size)


def slice_summary_at_source(
    spark: SparkSession, url: str, table: str, spec: TableSpec, properties: dict[str, str] | None = None
) -> DataFrame:
    """Slices of a table with their rows and NULL row ids, counted by the source.

    One request; only one row per slice leaves the source.  Names go out
    unquoted, so that their case doesn't matter.
    """
    date_col, id_col = spec.slice_cols
    query = (
        f"(SELECT {date_col}, {id_col}, COUNT(*) AS row_count, COUNT(*) - COUNT({spec.sort_col}) AS null_row_ids"
        f" FROM {table} GROUP BY {date_col}, {id_col}) s"
    )
    counts = [StructField("row_count", LongType()), StructField("null_row_ids", LongType())]
    record = StructType([*[spec.target_schema[c] for c in spec.slice_cols], *counts])
    return bind(spark.read.jdbc(url, query, properties={**(properties or {})}), record)


def read_range(df: DataFrame, column: str, lo: int, hi: int) -> DataFrame:
    """Rows of a DataFrame source with ``lo <= column <= hi``.

    One filtered scan, which runs in parallel over the splits of the files.
    """
    return df.where(F.col(column).between(lo, hi))


def declared_types(df: DataFrame, record: StructType) -> DataFrame:
    """Apply declared types to a DataFrame source, with the JDBC path's checks."""
    return bind(df, record)
