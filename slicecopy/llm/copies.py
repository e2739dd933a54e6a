"""Exact duplicates of texts, up to the width of their blanks.

Rows are grouped by a 128-bit digest of the normalised text.  Two different
texts can share a digest, so the texts of every repeated digest are compared
byte by byte; where they differ, the group is split by the texts themselves.

Digests are stored once, with a number for every row.  All later steps work on
them, so texts move only to be compared, and copies of one text are combined
before they do: a text that a third of all rows repeat reaches the comparison
once per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecopy.functions.joins import BROADCAST_ROWS, join_small
from slicecopy.llm.graph import stored

MARKS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def normalised(text: Column) -> Column:
    """The text with one space for each run of blanks; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def content_hash(text: Column) -> Column:
    """A 128-bit digest."""
    return F.unhex(F.md5(text))


def mark_copies(docs: DataFrame, digest=content_hash, small: int = BROADCAST_ROWS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), copies included.

    ``doc_id, keep_id, group_size, kept, text_sha256``: the id of the row that
    stays, the number of rows with an equal text, whether this row stays, and
    the digest of the normalised text.  NULL and empty texts are equal.  The
    smallest id stays, NULL ids come last, and of rows that repeat the smallest
    id exactly one stays.  An empty table gives no rows.

    Up to ``small`` repeated digests are sent to every task, so that only their
    texts are compared; beyond, all texts are.
    """
    text = normalised(F.col("text"))
    rows = stored(
        docs.select("doc_id", text.alias("text")).select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            digest(F.col("text")).alias("digest"),
            F.sha2("text", 256).alias("text_sha256"),
        )
    )
    groups = _groups(rows, ["digest"])
    repeated = stored(groups.where("group_size > 1"))

    texts = docs.select(text.alias("text")).select(digest(F.col("text")).alias("digest"), "text")
    if repeated.count() <= small:
        texts = texts.join(F.broadcast(repeated.select("digest")), "digest", "left_semi")
    spread = texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    clashing = stored(spread.where("low <> high").select("digest"))
    if clashing.isEmpty():
        return _marked(join_small(rows, repeated, ["digest"], "left"))

    # Different texts under one digest: these rows are grouped by their texts.
    alone = _marked(join_small(join_small(rows, clashing, ["digest"], "left_anti"), repeated, ["digest"], "left"))
    numbered = stored(
        join_small(
            docs.select("doc_id", text.alias("text")).select("doc_id", digest(F.col("text")).alias("digest"), "text"),
            clashing,
            ["digest"],
            "left_semi",
        ).select("doc_id", "text", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"))
    )
    return alone.unionByName(_marked(numbered.join(_groups(numbered, ["text"]), "text", "left")))


def _groups(rows: DataFrame, by: list[str]) -> DataFrame:
    """``group_size`` and the ``first`` row of each group."""
    order = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")
    return rows.groupBy(*by).agg(F.count("*").alias("group_size"), F.min(order).alias("first"))


def _marked(rows: DataFrame) -> DataFrame:
    """Rows with their group's columns; a row without a group is alone."""
    alone = F.isnull("group_size")
    return rows.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all its columns unchanged.

    The row that :func:`mark_copies` keeps stays.  Of rows that repeat both id
    and text, one stays; which one is open if their other columns differ.
    """
    whole = docs.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.sha2(normalised(F.col("text")), 256).alias("sha")
    )
    marks = mark_copies(docs)
    entries = stored(
        marks.where("group_size > 1")
        .groupBy(F.col("doc_id").alias("other_id"), F.col("text_sha256").alias("other_sha"))
        .agg(F.max("kept").alias("stays"), F.count("*").alias("rows"))
        .where("not stays or rows > 1")
    )
    same = F.col("id").eqNullSafe(F.col("other_id")) & (F.col("sha") == F.col("other_sha"))
    single = whole.join(entries, same, "left_anti")
    tied = whole.join(entries.where("stays"), same, "left_semi").dropDuplicates(["id", "sha"])
    return single.union(tied).select("row.*")
