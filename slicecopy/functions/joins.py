"""Joins of large row sets against small lists, with a checked broadcast.

Joining data rows with a slice list on the slice key would shuffle the rows by
that key, which puts a hot slice into one task.  When the list is small it is
broadcast instead, so the rows never move.  Its size is counted first (the list
is an aggregate, so the count is cheap); a list over the limit falls back to a
shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slice lists up to this many rows are broadcast (a few MB of keys).
BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows."""
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner", max_rows: int = BROADCAST_ROWS) -> DataFrame:
    return big.join(small_side(small, max_rows), list(on), how)
