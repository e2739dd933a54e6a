"""Per-key reduction rules shared by copies, reconciliation and streaming.

The copy's tie rule: when several source rows share a primary key, keep the row
that sorts first when ordered by the non-key columns in record order, each
descending with NULLs last.  For a single value column that is simply the
greatest value in binary string order, NULL only if all values are NULL.

Both reductions are plain aggregates, so Spark combines them map-side before the
shuffle and a hot key never has to be gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = "_rows"


def keep_first_desc(value_cols: Sequence[str]) -> list[Column]:
    """Aggregates that pick the tie-rule winner's values, one per column."""
    value_cols = list(value_cols)
    if len(value_cols) == 1:
        c = value_cols[0]
        return [F.max(c).alias(c)]
    # struct ordering compares field by field with NULL smallest, so the
    # maximum struct is the first row under "descending, NULLs last"
    best = F.max(F.struct(*value_cols))
    return [best.getField(c).alias(c) for c in value_cols]


def dedupe(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    *,
    count_rows: bool = False,
) -> DataFrame:
    """One row per key under the tie rule; optionally ``_rows`` = source rows."""
    aggs = keep_first_desc(value_cols)
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias(ROWS))
    out = df.groupBy(*key_cols).agg(*aggs)
    cols = [*key_cols, *value_cols] + ([ROWS] if count_rows else [])
    return out.select(*cols)


def differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL equal only to NULL (byte-wise for strings)."""
    return ~a.eqNullSafe(b)


def number_of(value: Column) -> Column:
    """A value text as a double, or NULL if it is no number or too large for one.

    A number may have a sign, one decimal mark (point or comma), an exponent and
    spaces around it.
    """
    text = F.trim(value)
    number = F.replace(text, F.lit(","), F.lit(".")).try_cast("double")
    is_number = text.rlike(r"\A[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)?\z")
    return F.when(is_number & (F.abs(number) < F.lit(float("inf"))), number)
