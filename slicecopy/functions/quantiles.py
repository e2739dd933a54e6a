"""Exact order statistics of small-domain values, such as rows per slice.

The values are first reduced to a frequency table (value, how often), which is
tiny for counts, and the cumulative frequency is taken within each group.  The
q-quantile is the smallest value whose cumulative frequency reaches q * n.
Comparisons use integers scaled by 10^6 so 0.9 * n never suffers rounding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCALE = 1_000_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: dict[str, float],
) -> DataFrame:
    """One row per group with a column per quantile name.

    A quantile named in ``quantiles`` maps to q; its value is the smallest
    ``value_col`` c with at least a fraction q of the group's rows <= c.
    """
    group_cols = list(group_cols)
    freq = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_f"))
    w = Window.partitionBy(*(group_cols or [F.lit(0)])).orderBy(value_col)
    cum = freq.select(
        *group_cols,
        value_col,
        F.sum("_f").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.sum("_f").over(Window.partitionBy(*(group_cols or [F.lit(0)]))).alias("_n"),
    )
    aggs = []
    for name, q in quantiles.items():
        scaled = int(round(q * _SCALE))
        reached = F.col("_cum") * _SCALE >= F.col("_n") * scaled
        aggs.append(F.min(F.when(reached, F.col(value_col))).alias(name))
    if group_cols:
        return cum.groupBy(*group_cols).agg(*aggs)
    return cum.agg(*aggs)
