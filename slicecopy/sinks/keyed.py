"""A keyed table on Parquet, written by upsert.

A wide-column store such as Cassandra writes by primary key: writing a row
whose key is stored replaces the stored values (a NULL clears a value), reruns
add no duplicates, and rows deleted at the source stay.  Parquet has no such
write, so :class:`KeyedTable` keeps every load and lets the latest one win:

* an upsert appends its rows in a folder ``load=<number>``; it reads neither the
  stored rows nor the incoming ones a second time, and no stored file changes;
* reading takes, for each key, the row of the latest load, and within a load the
  one that the copy's tie rule picks - one aggregation, combined map-side, and
  only over the partitions that several loads wrote to;
* :meth:`KeyedTable.compact` writes those partitions anew as a load of their own,
  before which earlier loads no longer count.

A load counts once its ``_SUCCESS`` file exists or its folder was moved into
place, so readers see all of it or nothing, and a lost executor or a stopped job leaves the table as it was.  A NULL
in any key column fails the write.  A single writer per table is assumed.  Files
of earlier loads stay until the owner of the folder removes them.

Rows are range-partitioned on the primary key and sorted within files, so each
slice of a load is stored contiguously and a hot slice spreads over several
tasks and files.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from slicecopy.functions.values import dedupe
from slicecopy.workspace import mark, matching_paths, move

#: Columns of the stored files beside the table's own.
LOAD, DELETED = "load", "_deleted"

#: Marks a load that holds all there is of the partitions it has.
WHOLE = "_WHOLE"


class NullKeyError(ValueError):
    """A row to be written has a NULL primary-key column."""


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table at ``path`` holding at most one row per ``key_cols``.

    With ``range_layout`` (the default) rows are range-partitioned on the key
    before the write, giving balanced tasks and few files per partition.  A
    table of aggregate-sized rows, such as an audit with one row per slice,
    can skip that shuffle.  A load that was moved into place (see :meth:`take`)
    carries the value of ``stamp_col`` in a folder's name.
    """

    path: str
    schema: StructType
    key_cols: tuple[str, ...]
    partition_cols: tuple[str, ...] = ()
    write_options: dict[str, str] = field(default_factory=dict)
    derived: tuple[tuple[str, str], ...] = ()
    range_layout: bool = True
    stamp_col: str = "wave"

    @property
    def value_cols(self) -> tuple[str, ...]:
        return tuple(n for n in self.schema.names if n not in self.key_cols)

    def loads(self, spark: SparkSession) -> list[int]:
        """Numbers of all finished loads, in order."""
        return sorted(_number(p) for p in matching_paths(spark, f"{self.path}/{LOAD}=*/{{_SUCCESS,{self.stamp_col}=*}}"))

    def exists(self, spark: SparkSession) -> bool:
        return bool(self.loads(spark))

    # ------------------------------------------------------------ reading

    def _scan(self, spark: SparkSession, loads: list[int]) -> DataFrame:
        """All rows of some loads, with the load's number and the derived partition columns."""
        # An explicit schema keeps partition columns at their declared types
        # (a BIGINT partition value would otherwise come back as INT).
        extra = [StructField(name, IntegerType()) for name, _ in self.derived]
        schema = StructType([*self.schema.fields, *extra, StructField(DELETED, BooleanType()), StructField(LOAD, IntegerType())])
        stamped = {_number(p) for p in matching_paths(spark, f"{self.path}/{LOAD}=*/{self.stamp_col}=*")}
        # Folders with and without a stamp differ in depth and can't be read together.
        groups = [[n for n in loads if (n in stamped) == both] for both in (False, True)]
        reader = spark.read.schema(schema).option("basePath", self.path)
        scans = [reader.parquet(*[f"{self.path}/{LOAD}={n}" for n in group]).select(*schema.names) for group in groups if group]
        return reduce(DataFrame.unionAll, scans)

    def _history(self, spark: SparkSession, loads: list[int], whole: set[int]) -> dict[str | None, list[int]]:
        """For each partition the loads that count: from its last whole one on."""
        history = defaultdict(list)
        if self.partition_cols:
            name = self.partition_cols[0]
            for path in matching_paths(spark, f"{self.path}/{LOAD}=*/{{,{self.stamp_col}=*/}}{name}=*"):
                history[path.rsplit("=", 1)[1]].append(_number(path))
        else:
            history[None] = loads
        for value, numbers in history.items():
            numbers = sorted(set(numbers) & set(loads))
            last = max((i for i, n in enumerate(numbers) if n in whole), default=0)
            history[value] = numbers[last:]
        return {value: numbers for value, numbers in history.items() if numbers}

    def _parts(self, spark: SparkSession) -> tuple[DataFrame | None, DataFrame | None]:
        """Rows of partitions that one whole load holds, and rows of all others, keys repeated."""
        loads = self.loads(spark)
        if not loads:
            return None, None
        whole = {_number(p) for p in matching_paths(spark, f"{self.path}/{LOAD}=*/{WHOLE}")}
        by_first = {True: defaultdict(list), False: defaultdict(list)}
        for value, numbers in self._history(spark, loads, whole).items():
            by_first[len(numbers) == 1 and numbers[0] in whole][numbers[0]].append(value)
        rows = self._scan(spark, loads)

        def chosen(firsts: dict[int, list]) -> DataFrame | None:
            if not firsts:
                return None
            if not self.partition_cols:
                return rows.where(F.col(LOAD) >= next(iter(firsts)))
            part = F.col(self.partition_cols[0]).cast("string")
            # one value per partition of the table: bounded by its folder count
            return rows.where(reduce(Column.__or__, [(F.col(LOAD) >= n) & part.isin(values) for n, values in firsts.items()]))

        return chosen(by_first[True]), chosen(by_first[False])

    def _resolved(self, rows: DataFrame) -> DataFrame:
        """The latest row of each key, unless it was removed."""
        latest = F.max(F.struct(LOAD, DELETED, *self.value_cols)).alias("_latest")
        found = rows.groupBy(*self.key_cols).agg(latest).where(f"not coalesce(_latest.{DELETED}, false)")
        return found.select(*[F.col(c if c in self.key_cols else f"_latest.{c}").alias(c) for c in self.schema.names])

    def read(self, spark: SparkSession) -> DataFrame:
        """The stored rows with the declared schema and column order."""
        settled, others = self._parts(spark)
        parts = [] if settled is None else [settled.select(*self.schema.names)]
        if others is not None:
            parts.append(self._resolved(others))
        return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], self.schema)

    def keys(self, spark: SparkSession) -> DataFrame:
        """The stored keys, found without moving any values."""
        settled, others = self._parts(spark)
        parts = [] if settled is None else [settled.select(*self.key_cols)]
        if others is not None:
            # Even for a stored row and odd for a removal, which wins within a load.
            latest = F.max(F.col(LOAD).cast("long") * 2 + F.coalesce(DELETED, F.lit(False)).cast("int")).alias("_latest")
            parts.append(others.groupBy(*self.key_cols).agg(latest).where("_latest % 2 = 0").select(*self.key_cols))
        return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], self.schema).select(*self.key_cols)

    # ------------------------------------------------------------ writing

    def _checked(self, df: DataFrame) -> DataFrame:
        """The table's columns in ``df`` at their declared types, keys without NULL; other columns as they are."""
        cols = []
        for name in df.columns:
            c = F.col(name)
            if name in self.key_cols:
                msg = F.lit(f"NULL in primary-key column {name} of {self.path}")
                c = F.when(c.isNull(), F.raise_error(msg)).otherwise(c)
            cols.append(c.cast(self.schema[name].dataType).alias(name) if name in self.schema.names else c)
        return df.select(*cols)

    def _write(self, rows: DataFrame, folder: str, first: tuple[str, ...] = ()) -> None:
        """Write rows in key order, in folders of ``first`` and of the table's partitions."""
        rows = rows.withColumns({name: F.expr(expr).cast("int") for name, expr in self.derived})
        if self.range_layout:
            rows = rows.repartitionByRange(*self.key_cols)
        parts = [*first, *self.partition_cols]
        # Partition columns lead the sort, or the writer would sort again without the key.
        writer = rows.sortWithinPartitions(*parts, *[c for c in self.key_cols if c not in parts]).write.options(**self.write_options)
        (writer.partitionBy(*parts) if parts else writer).parquet(folder)

    def next_load(self, spark: SparkSession) -> int:
        """The number of a new load, after all others, unfinished ones included."""
        return max((_number(p) for p in matching_paths(spark, f"{self.path}/{LOAD}=*")), default=0) + 1

    def folder(self, load: int) -> str:
        return f"{self.path}/{LOAD}={load}"

    def upsert(self, spark: SparkSession, rows: DataFrame, *, deduplicate: bool = True) -> None:
        """Write ``rows`` by primary key; ``deduplicate=False`` says that no key repeats."""
        new, first = rows.select(*self.schema.names), not self.exists(spark)
        if first and deduplicate:
            new = dedupe(new, self.key_cols, self.value_cols)
        folder = self.folder(self.next_load(spark))
        self._write(self._checked(new), folder)
        if first:
            mark(spark, f"{folder}/{WHOLE}")

    def remove(self, spark: SparkSession, keys: DataFrame) -> None:
        """Remove the rows with the given keys; a key that is not stored changes nothing."""
        self._write(self._checked(keys.select(*self.key_cols)).withColumn(DELETED, F.lit(True)), self.folder(self.next_load(spark)))

    def compact(self, spark: SparkSession) -> None:
        """Write the partitions that several loads wrote to as one; others keep their files."""
        others = self._parts(spark)[1]
        if others is not None:
            folder = self.folder(self.next_load(spark))
            self._write(self._resolved(others), folder)
            # Without this mark, after a crash, earlier loads still count, with the same result.
            mark(spark, f"{folder}/{WHOLE}")

    def stage(self, rows: DataFrame, folder: str, by: str) -> None:
        """Write future loads side by side under ``folder``, one per value of the column ``by``."""
        self._write(self._checked(rows), folder, (by,))

    def take(self, spark: SparkSession, staged: str, load: int, stamp: float) -> None:
        """Make one staged load part of the table, as number ``load``, by moving its folder.

        ``stamp`` is the value of ``stamp_col`` in all its rows, if the table has that column.
        """
        move(spark, staged, f"{self.folder(load)}/{self.stamp_col}={stamp}")


def _number(path: str) -> int:
    """The number of the load that a path lies in."""
    return int(path.rsplit(f"/{LOAD}=", 1)[1].split("/", 1)[0])


@dataclass(frozen=True)
class ConnectorTable:
    """A target reached through a Spark data source connector.

    Stores with native upsert (for example a wide-column store addressed by
    keyspace and table) take appended rows as writes by primary key, so the
    rows are only deduplicated and passed on with the given format, options
    and mode.  It offers the same calls as :class:`KeyedTable`, so copies,
    waves and audits run unchanged against it.
    """

    format: str
    options: dict[str, str]
    key_cols: tuple[str, ...]
    value_cols: tuple[str, ...]
    mode: str = "append"
    stamp_col: str = "wave"

    def exists(self, spark: SparkSession) -> bool:
        return True

    def upsert(self, spark: SparkSession, rows: DataFrame, *, deduplicate: bool = True) -> None:
        cols = [*self.key_cols, *self.value_cols]
        out = dedupe(rows, self.key_cols, self.value_cols) if deduplicate else rows.select(*cols)
        out.write.format(self.format).options(**self.options).mode(self.mode).save()

    def stage(self, rows: DataFrame, folder: str, by: str) -> None:
        rows.write.partitionBy(by).parquet(folder)

    def next_load(self, spark: SparkSession) -> int:
        return 1

    def take(self, spark: SparkSession, staged: str, load: int, stamp: float) -> None:
        rows = spark.read.parquet(staged).withColumn(self.stamp_col, F.lit(stamp))
        self.upsert(spark, rows, deduplicate=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.format(self.format).options(**self.options).load()
