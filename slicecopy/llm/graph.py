"""Connected components of a link table, and what they mean for its rows.

Links never leave the cluster: every step is a join or an aggregation, and its
result is checkpointed, so a lost executor costs one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.functions.ordering import materialize
from slicecopy.workspace import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as compressed Parquet under the shared checkpoint folder and read back."""
    path = f"{checkpoint_root(df.sparkSession)}/stored-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``, both long).

    A component is named by its smallest node.  Alternates two steps until
    nothing changes: each node ties its larger neighbours to the smallest node
    it sees, then each node ties its smaller neighbours and itself to the
    smallest of them.  Depth shrinks by a constant factor each time.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs, before = materialize(pairs), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = materialize(smaller.union(lowest).distinct())
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def smallest_ids(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``class, component, component_id``: each class's component and the smallest id in it.

    ``classes`` has ``class`` and ``first_id``, the smallest id of its rows.
    """
    grouped = classes.join(components(links), classes["class"] == F.col("node"), "left").select(
        "class", "first_id", F.coalesce("component", "class").alias("component")
    )
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return grouped.join(lowest, "component").select("class", "component", "component_id")
