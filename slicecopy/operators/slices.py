"""Slice discovery, counting, ordering and planning.

A slice is the set of rows sharing the slice columns, e.g. (ddate, id_pok).  The
slice list is an aggregate of the source, so it is as small as the number of
distinct slice keys and never holds data rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.functions.joins import join_small
from slicecopy.functions.ordering import number_rows
from slicecopy.spec import TableSpec


def distinct_slices(df: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    return df.select(*slice_cols).distinct()


def slice_row_counts(df: DataFrame, slice_cols: Sequence[str], name: str = "row_count") -> DataFrame:
    """Source rows per slice, repeats and NULL values included."""
    return df.groupBy(*slice_cols).agg(F.count(F.lit(1)).alias(name))


def slice_order(slices: DataFrame, slice_cols: Sequence[str], pos_col: str = "slice_pos", group_cols: Sequence[str] = ()) -> DataFrame:
    """Number slices 1..n in copy order: ascending slice columns."""
    return number_rows(slices, list(slice_cols), group_cols=group_cols, pos_col=pos_col)


def with_waves(ordered: DataFrame, wave_size: int, pos_col: str = "slice_pos", wave_col: str = "wave") -> DataFrame:
    """Wave number ceil(pos / wave_size) of consecutive slices."""
    if wave_size < 1:
        raise ValueError("wave_size must be at least 1")
    return ordered.withColumn(wave_col, F.ceil(F.col(pos_col) / F.lit(wave_size)).cast("int"))


def allowed_slices(scope: DataFrame, label: str, slice_cols: Sequence[str]) -> DataFrame:
    """Slice keys an allow-list admits for one table.

    Each scope row names a table, one date and an array of ids; a NULL or empty
    array admits nothing and a repeated id counts once.
    """
    date_col, id_col = slice_cols
    return (
        scope.where(F.col("table_name") == F.lit(label))
        .select(F.col("ddate").alias(date_col), F.explode(F.col("ids")).alias(id_col))
        .where(F.col(id_col).isNotNull())
        .distinct()
    )


def restrict_to_slices(df: DataFrame, slices: DataFrame, slice_cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose slice is listed in ``slices`` (a semi-join).

    A listed id that the column's type cannot hold matches nothing.
    """
    keys = slices.select(*[F.col(c).try_cast(df.schema[c].dataType).alias(c) for c in slice_cols]).distinct()
    return join_small(df, keys, slice_cols, "left_semi")


def discovered_slices(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The slices of one source table and their rows; fails if a slice key is NULL."""
    found = labelled_slice_counts(df, spec)
    message = F.lit(f"{spec.label} has rows with a NULL slice key")
    checked = {c: F.when(F.isnull(c), F.raise_error(message)).otherwise(F.col(c)) for c in ("ddate", "slice_id")}
    return found.withColumns(checked)


def labelled_slice_counts(df: DataFrame, spec: TableSpec, id_name: str = "slice_id") -> DataFrame:
    """(table_name, ddate, slice_id BIGINT, row_count) for one source table."""
    date_col, id_col = spec.slice_cols
    return (
        slice_row_counts(df, spec.slice_cols)
        .select(
            F.lit(spec.label).alias("table_name"),
            F.col(date_col).alias("ddate"),
            F.col(id_col).cast("bigint").alias(id_name),
            "row_count",
        )
    )
