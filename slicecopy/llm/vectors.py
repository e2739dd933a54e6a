"""Near-duplicate vectors found by random projection passes.

In every pass each vector gets a key of random hyperplane signs, and all vectors
under one key are compared with each other.  Similar vectors agree in most
signs, so a pair missed in one pass is found in another with other hyperplanes.
The number of signs grows with the table, so that keys hold about as many
vectors at any size, and the number of passes grows with the signs, so that a
pair is found as surely at any size.  Small tables need no signs: one pass
compares every pair.  Only pairs whose exact cosine reaches the threshold become
links.

A key with many vectors, such as a large cluster, is cut into blocks, and every
two blocks meet in a task of their own, so no pair is left out.

Identical vectors are compared once and counted as often as they occur.  A pair
is counted in the first pass that gives both the same key, so no list of pairs
is needed: a task reports each vector's number of new links and one link to the
smallest vector of its local cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecopy.llm.graph import smallest_ids, stored

#: Vectors compared with each other in one task, and the most that keys hold on average.
BLOCK = 8192

#: Share of the pairs right at the threshold that all passes together may miss.
MISSED = 1e-5


def is_comparable(v: Column) -> Column:
    """True for vectors with at least one non-zero and only finite components."""
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def unit(vectors: list) -> np.ndarray:
    """Rows of equal length scaled to length 1, in double precision."""
    x = np.array(vectors, np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def signs_and_passes(count: int, least: float, block: int) -> tuple[int, int]:
    """Signs of a key and number of passes for ``count`` vectors."""
    signs = max(0, math.ceil(math.log2(max(1, count) / block)))
    agree = (1 - math.acos(least) / math.pi) ** signs
    return signs, 1 if agree == 1 else math.ceil(math.log(MISSED) / math.log1p(-agree))


def with_keys(vectors: DataFrame, signs: int, passes: int) -> DataFrame:
    """``class, vector, copies`` with ``dims`` and ``keys``: the signs beside random hyperplanes as one number for each pass."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {}
        for batch in batches:
            dims = batch.column(1).value_lengths().to_numpy()
            own = np.zeros((len(batch), passes), np.int32)
            for size in np.unique(dims).tolist():
                if size not in planes:
                    planes[size] = np.random.default_rng(size).standard_normal((size, passes * signs))
                at = np.flatnonzero(dims == size)
                for rows in np.array_split(at, -(-len(at) // 2048)):
                    above = unit(batch.column(1).take(pa.array(rows)).to_pylist()) @ planes[size] > 0
                    own[rows] = above.reshape(len(rows), passes, signs) @ (1 << np.arange(signs))
            listed = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * passes, own.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(dims.astype(np.int32)), listed], [*batch.schema.names, "dims", "keys"])

    kind = dict(vectors.dtypes)["vector"]
    return vectors.select("class", "vector", "copies").mapInArrow(
        keys, f"class long, vector {kind}, copies long, dims int, keys array<int>"
    )


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """``root``, the smallest member of each one's cluster, after links between ``i`` and ``j``."""
    a, b, low = root[i], root[j], np.arange(len(root))
    while (low[a] != low[b]).any():
        both = np.minimum(low[a], low[b])
        np.minimum.at(low, a, both)
        np.minimum.at(low, b, both)
        low = low[low]
    return low[root]


def link_blocks(rows: pd.DataFrame, number: int, first: int, second: int, least: float) -> pd.DataFrame:
    """New links of pass ``number`` between two blocks of one key, or within one.

    Returns ``class, links, root`` for each vector with a link.
    """
    rows = rows.sort_values("block", kind="stable")
    x, keys = unit(rows["vector"].tolist()), np.stack(rows["keys"].to_numpy())
    weight, links, root = rows["copies"].to_numpy(np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
    home = int((rows["block"] == first).sum())
    # Single precision decides all but the pairs within its rounding error of the threshold.
    short, error = x.astype(np.float32), 2.0**-22 * (x.shape[1] + 2)
    for start in range(0, home, 256):
        end = min(home, start + 256)
        other = start if first == second else home
        cosines = short[start:end] @ short[other:].T
        near = cosines >= least - error
        if first == second:
            near &= np.arange(other, len(rows)) > np.arange(start, end)[:, None]
        i, j = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        near, cosines = near[np.ix_(i, j)], cosines[np.ix_(i, j)]
        i, j = i + start, j + other
        a, b = np.nonzero(near & (cosines < least + error))
        for part in np.array_split(np.arange(len(a)), len(a) // 65536 + 1):
            near[a[part], b[part]] = (x[i[a[part]]] * x[j[b[part]]]).sum(axis=1) >= least
        for earlier in range(number):
            near &= keys[i, earlier][:, None] != keys[j, earlier]
        links[i] += near @ weight[j]
        links[j] += weight[i] @ near
        a, b = np.nonzero(near & (root[i][:, None] != root[j]))
        root = join_roots(root, i[a], j[b])
    linked, ids = links > 0, rows["class"].to_numpy()
    return pd.DataFrame({"class": ids[linked], "links": links[linked], "root": ids[root[linked]]})


def near_duplicates(
    vectors: DataFrame, least: float = 0.95, block: int = BLOCK, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """One row per input row: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors found with a cosine of at least
    ``least``; ``component_id`` is the smallest id that links reach; ``kept``
    marks rows that carry it.  A vector that is NULL, zero or not finite
    throughout links with nothing.  Equal vectors always find each other, also
    under one repeated id.  Up to ``block`` different vectors are compared pair by
    pair; beyond, a pair right at ``least`` is missed with a chance of ``MISSED``
    and closer ones more rarely.  Work grows with the square of a cluster's
    different vectors.
    """
    # Single-precision components stay so while they move; cosines are taken in double precision.
    kind = "array<float>" if dict(vectors.dtypes)[vector] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id).cast("long").alias(id), F.col(vector).cast(kind).alias("vector"))
    rows = rows.withColumn("class", F.when(is_comparable(F.col("vector")), F.xxhash64("vector")))
    distinct = stored(
        rows.where("class is not null").groupBy("class").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min(id).alias("first_id"))
    )
    signs, passes = signs_and_passes(distinct.count(), least, block)
    keyed = with_keys(distinct, signs, passes)
    key = ["dims", "pass", "key"]
    held = keyed.select("dims", F.posexplode("keys").alias("pass", "key")).groupBy(*key).count()
    cut = held.where(F.col("count") > block).select(*key, F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = keyed.select("*", F.posexplode("keys").alias("pass", "key")).join(F.broadcast(cut), key, "left")
    dealt = dealt.withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("block", F.pmod("class", "blocks").cast("int"))
    # Each block meets itself and every other block of its key.
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")})

    def compare(key: tuple[int, int, int, int, int], part: pd.DataFrame) -> pd.DataFrame:
        return link_blocks(part, key[1], key[3], key[4], least)

    tasks = dealt.select(*key, "first", "second", "block", "class", "vector", "copies", "keys").groupBy(*key, "first", "second")
    found = stored(tasks.applyInPandas(compare, "class long, links long, root long"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    smallest = smallest_ids(distinct, found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    per_class = distinct.join(links, "class", "left").join(smallest, "class").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    return rows.select(id, "class").join(per_class, "class", "left").select(
        id,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", id).alias("component_id"),
        F.coalesce(F.col(id) == F.coalesce("component_id", id), F.lit(True)).alias("kept"),
    )
