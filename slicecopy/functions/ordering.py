"""Positions and running totals in a global order, computed across many tasks.

``row_number()`` over a window puts a whole window partition into one task, and
a window without ``partitionBy`` puts the whole table there.  A hot slice can
hold a third of all rows, so positions are computed the way a distributed sort
works instead:

1. range-partition and sort the rows on (group, order) columns, so a large
   group is split across several tasks in order;
2. tag each row with its task id and a per-task increasing index, and
   checkpoint to shared storage so the tags are stable if an executor is lost;
3. summarise each (task, group) segment - first index, row count, sums - which
   is small (one row per segment);
4. give each segment the totals of the earlier segments of its group, and add
   them to the row's offset inside its segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicecopy.workspace import checkpoint_root

_PID, _IDX, _FIRST, _BEFORE, _N = "_seg_pid", "_seg_idx", "_seg_first", "_seg_before", "_seg_n"


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    *,
    group_cols: Sequence[str] = (),
    pos_col: str = "pos",
    running: Sequence[str] = (),
    num_partitions: int | None = None,
    pos_type: str = "int",
) -> DataFrame:
    """Add ``pos_col``, 1..n in ascending ``order_cols`` within each group.

    For every column in ``running`` a column ``running_<name>`` holds the sum of
    that column over the group's rows up to and including this one.  Rows with
    equal order values get consecutive positions in an arbitrary order.  Group
    columns must not be NULL.  ``pos_type`` must hold the size of the largest group.
    """
    order_cols, group_cols, running = list(order_cols), list(group_cols), list(running)
    keys = group_cols + order_cols
    checkpoint_root(df.sparkSession)
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # to its target partition size; merged ranges stay in order.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    tagged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_IDX, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    seg = tagged.groupBy(_PID, *group_cols).agg(
        F.min(_IDX).alias(_FIRST),
        F.count(F.lit(1)).alias(_N),
        *[F.sum(c).alias(f"_seg_sum_{c}") for c in running],
    )
    earlier = (
        Window.partitionBy(*(group_cols or [F.lit(0)]))
        .orderBy(_PID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seg = seg.select(
        _PID,
        *group_cols,
        _FIRST,
        F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE),
        *[
            F.coalesce(F.sum(f"_seg_sum_{c}").over(earlier), F.lit(0)).alias(f"_seg_before_{c}")
            for c in running
        ],
    )
    out = tagged.join(seg, [_PID, *group_cols])
    out = out.withColumn(pos_col, (F.col(_BEFORE) + F.col(_IDX) - F.col(_FIRST) + 1).cast(pos_type))
    if running:
        within = (
            Window.partitionBy(_PID, *group_cols)
            .orderBy(_IDX)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        for c in running:
            out = out.withColumn(f"running_{c}", F.col(f"_seg_before_{c}") + F.sum(c).over(within))
    helper = [_PID, _IDX, _FIRST, _BEFORE] + [f"_seg_before_{c}" for c in running]
    return out.drop(*helper)


def previous_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *,
    group_cols: Sequence[str] = (),
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the previous row's ``value_cols`` (by ``order_cols`` within group).

    Built on :func:`number_rows` and an equi-join on position, so no group has
    to fit in one task.  The first row of a group gets NULLs.
    """
    numbered = number_rows(df, order_cols, group_cols=group_cols, pos_col="_ord_pos")
    prev = numbered.select(
        *group_cols,
        (F.col("_ord_pos") + 1).alias("_ord_pos"),
        *[F.col(c).alias(f"{prefix}{c}") for c in value_cols],
    )
    return numbered.join(prev, [*group_cols, "_ord_pos"], "left").drop("_ord_pos")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small intermediate once and keep it in the checkpoint folder.

    Used for aggregates that a job reads twice (for example a total collected
    on the driver and the rows themselves), so the source is not scanned again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
