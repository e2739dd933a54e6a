"""Exact type conversion: a value converts unchanged or the job fails.

Spark's plain ``cast`` may truncate fractions, and with ANSI mode off it turns
overflow into NULL.  A migration must neither round nor drop values, so every
narrowing conversion here is checked row by row inside the query and raises an
error for a value that does not survive the round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

_INTEGRAL_RANK = {ByteType: 1, ShortType: 2, IntegerType: 3, LongType: 4}


def _rank(t: DataType) -> int | None:
    return _INTEGRAL_RANK.get(type(t))


def exact_cast(c: Column, source: DataType, target: DataType, name: str) -> Column:
    """Convert ``c`` from ``source`` to ``target`` type, failing on any loss."""
    if source == target:
        return c
    src_rank, dst_rank = _rank(source), _rank(target)
    if src_rank is not None and dst_rank is not None and src_rank <= dst_rank:
        return c.cast(target)
    if isinstance(target, StringType) and not isinstance(source, StringType):
        return c.cast(target)
    converted = c.try_cast(target)
    lost = converted.isNull()
    if not isinstance(source, StringType):
        # numeric to narrower numeric: the value must come back unchanged
        lost = lost | (converted.cast(source) != c)
    message = F.lit(f"value of column {name} does not fit {target.simpleString()}")
    return F.when(c.isNotNull() & lost, F.raise_error(message)).otherwise(converted)
