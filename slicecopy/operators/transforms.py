"""Row-level reshaping of a slice: filter, project, rename, attach, order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType

from slicecopy.functions.ordering import number_rows


def slice_filter(df: DataFrame, key: dict[str, object]) -> DataFrame:
    """Rows equal to one composite slice key, e.g. {"ddate": D, "id_pok": K}."""
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def project_alias(df: DataFrame, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """Keep the given (source, target) columns, renamed."""
    return df.select(*[F.col(src).alias(dst) for src, dst in columns])


def positional_rename(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name the stored columns by position; the name count must match."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} columns")
    return df.toDF(*names)


def attach_slice_key(df: DataFrame, key: Sequence[tuple[str, object, DataType]]) -> DataFrame:
    """Add a slice's key back as typed constants.

    ``lit`` would pick INT or BIGINT from the value's size, so each constant is
    cast to its declared type.
    """
    return df.withColumns({name: F.lit(value).cast(dtype) for name, value, dtype in key})


def fact_slice_key(ddate: int, id_pok: int) -> list[tuple[str, object, DataType]]:
    return [("ddate", ddate, IntegerType()), ("id_pok", id_pok, IntegerType())]


def sort_within_slice(
    df: DataFrame,
    slice_cols: Sequence[str],
    order_col: str,
    pos_col: str = "row_pos",
) -> DataFrame:
    """Number each slice's rows 1..n in binary order of ``order_col``.

    Spark compares strings byte-wise in UTF-8, so '10' < '2' and 'R...' sorts
    after digits.  Large slices are numbered across several tasks.
    """
    return number_rows(df, [order_col], group_cols=slice_cols, pos_col=pos_col)


def extract_ordered(df: DataFrame, order_col: str, pos_col: str = "row_pos") -> DataFrame:
    """Number the rows of one extracted slice 1..n in ``order_col`` order.

    Rows with equal ``order_col`` are further ordered by the remaining columns
    (NULLs first), so the numbering is reproducible.
    """
    rest = [c for c in df.columns if c != order_col]
    return number_rows(df, [order_col, *rest], pos_col=pos_col)
