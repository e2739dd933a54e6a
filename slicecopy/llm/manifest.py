"""A hash tree over the rows of a table, with a proof for every row.

Every row is a leaf.  The leaves of a group, in order, hash in runs of eight to
their parents, those again, until one node is left; the groups' top nodes form a
tree of the same kind, whose top is the manifest's root.  The hashes beside a
row's way to the root prove that the row belongs to the table: with them the
root follows from the row alone.

A parent stands on the row of its first child.  Nodes of level k are then always
8**k rows apart, so ``lag`` and ``lead`` with fixed offsets reach a node's
siblings, and the node's slot in its run and the run's length tell which of them
exist.  Windows span blocks of 4,096 rows, which hold four whole levels; the
blocks' top nodes are the leaves of the next step.  A group of any size is thus
spread over many tasks, and ten steps of this kind would serve 10**36 rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slicecopy.functions.joins import join_small
from slicecopy.functions.ordering import number_rows
from slicecopy.llm.graph import stored

#: Children of a node.
FANOUT = 8

#: Levels within one block of rows.
LEVELS = 4
BLOCK = FANOUT**LEVELS

_PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value as its byte count, a colon and its text; ``-`` if NULL."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(columns: Sequence[Column]) -> Column:
    return digest(*[field(c) for c in columns])


def _block_levels(nodes: DataFrame) -> DataFrame:
    """Adds to ``tree, pos, n, node`` the ``top`` of each block (on its first row) and each row's ``path`` to it.

    ``n`` is the number of nodes in the row's tree.  ``path`` lists, level by
    level, the joined siblings before and after the row's ancestor.
    """
    by_pos = Window.partitionBy("tree", "block").orderBy("pos")
    so_far = by_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumns({"block": F.expr(f"pos div {BLOCK}"), "level_0": F.col("node")})
    for k in range(LEVELS):
        step, node = FANOUT**k, f"level_{k}"
        number = F.expr(f"pos div {step}")  # of the node on its level
        slot = number % FANOUT
        size = F.expr(f"(n + {step - 1}) div {step}")  # nodes on this level
        length = F.least(F.lit(FANOUT), size - (number - slot))
        before = [F.when(slot >= j, F.lag(node, j * step).over(by_pos)) for j in range(FANOUT - 1, 0, -1)]
        after = [F.when(slot + j < length, F.lead(node, j * step).over(by_pos)) for j in range(1, FANOUT)]
        here = F.col("pos") % step == 0
        rows = rows.withColumn(
            f"beside_{k}",
            F.when(here, F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))),
        )
        parent = F.when(size > 1, digest(F.col(node), F.col(f"beside_{k}.right"))).otherwise(F.col(node))
        rows = rows.withColumns(
            {
                f"level_{k + 1}": F.when(F.col("pos") % (step * FANOUT) == 0, parent),
                # every row takes the siblings of its ancestor, which stands on the last row that has some
                f"beside_{k}": F.when(size > 1, F.last(f"beside_{k}", ignorenulls=True).over(so_far)),
            }
        )
    path = F.filter(F.array(*[f"beside_{k}" for k in range(LEVELS)]), F.isnotnull)
    return rows.select(*nodes.columns, "block", F.col(f"level_{LEVELS}").alias("top"), path.alias("path"))


def grow(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash the trees of ``tree, pos, n, node, ...`` to their tops.

    Returns the nodes with ``block`` and the ``path`` within it, and for every
    block ``tree, block, above, top``: the rest of the path, and the tree's top.
    """
    levels, current = [], nodes
    while True:
        grown = _block_levels(current)
        tops = grown.where(f"pos % {BLOCK} = 0").select(
            "tree", F.col("block").alias("pos"), F.expr(f"(n + {BLOCK - 1}) div {BLOCK}").alias("n"), F.col("top").alias("node")
        )
        current = stored(tops)
        levels.append(grown)
        if current.where("n > 1").isEmpty():
            break
    # Down again: what lies above a block is known once its own block's is.
    known = current.select("tree", F.col("pos").alias("block"), F.expr(f"cast(array() as {_PATH})").alias("above"), F.col("node").alias("top"))
    for grown in reversed(levels[1:]):
        known = grown.drop("top").join(known, ["tree", "block"]).select(
            "tree", F.col("pos").alias("block"), F.concat("path", "above").alias("above"), "top"
        )
    return levels[0].drop("top"), known


def fold(node: Column, path: Column) -> Column:
    """The top that follows from a node and the siblings along its path."""
    return F.aggregate(path, node, lambda at, beside: digest(beside["left"], at, beside["right"]))


def build(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to ``rows`` (a ``group``, a ``leaf`` and others).

    Leaves ascend by the columns of ``order`` within their group, NULL first and
    ties by leaf; groups ascend in byte order, NULL first.  Repeated rows are
    leaves like any others.  An empty table gives no rows.
    """
    # NULL groups sort before all others, the empty string included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit(""))
    numbered = number_rows(rows.withColumn("tree", tree), [*order, "leaf"], group_cols=["tree"], pos_type="bigint")
    sizes = stored(numbered.groupBy("tree").agg(F.count("*").alias("n")))
    nodes = join_small(numbered, sizes, ["tree"]).withColumns({"pos": F.col("pos") - 1, "node": F.col("leaf")})
    leaves, blocks = grow(nodes)

    blocks = stored(blocks)
    tops = blocks.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("leaf"))
    top_nodes = number_rows(tops, ["name"], group_cols=["tree"], pos_type="bigint")
    top_nodes = top_nodes.withColumns({"pos": F.col("pos") - 1, "node": F.col("leaf"), "n": F.lit(sizes.count()).cast("long")})
    upper, upper_blocks = grow(top_nodes)
    roots = upper.join(upper_blocks, ["tree", "block"]).select(
        F.col("name").alias("tree"), F.concat("path", "above").alias("last"), F.col("top").alias("root")
    )
    above = join_small(blocks, stored(roots), ["tree"]).select(
        "tree", "block", F.concat("above", "last").alias("above"), F.col("top").alias("subroot"), "root"
    )
    joined = leaves.join(above, ["tree", "block"])
    return joined.withColumn("path", F.concat("path", "above")).select(*rows.columns, "subroot", "root", "path")


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings along a path, from the leaf to the root."""
    return F.sha2(F.concat_ws("", F.transform(path, lambda beside: F.concat(beside["left"], beside["right"]))), 256)


def verify(docs: DataFrame, columns: Sequence[str], presented: Sequence[Column], group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Whether each row, as someone presents it, belongs to ``docs``.

    ``columns`` make up a row's leaf, and ``presented`` are their values in the
    copy to be checked.  Returns for each row its ``order`` column, ``leaf``,
    the ``subroot`` of its group and the ``root``, ``proof_sha256`` over the
    siblings along its path, ``folded_root`` - the root that follows from the
    presented row and these siblings - and ``verified``, whether that is the root.
    """
    rows = docs.select(
        order, group, row_digest([F.col(c) for c in columns]).alias("leaf"), row_digest(presented).alias("presented")
    )
    proven = build(rows, group, [order]).withColumn("folded_root", fold(F.col("presented"), F.col("path")))
    return proven.select(
        order, "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
