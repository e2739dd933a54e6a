"""Comparing sources with targets and audits, slice by slice and key by key.

Key-level comparisons join the source, reduced to one row per key under the
copy's tie rule, with the target on the full primary key.  Keys are unique on
both sides after reduction, so the join has no hot key.  Slice-level
comparisons join per-slice aggregates, which are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicecopy.functions.ordering import number_rows
from slicecopy.functions.values import ROWS, dedupe, differs
from slicecopy.operators.slices import labelled_slice_counts
from slicecopy.spec import AUDIT, FACTS, KEY_TABLE, KEYS, TableSpec

KEY = list(FACTS.key_cols)
SLICE = list(FACTS.slice_cols)


def reduced_source(facts: DataFrame, value_name: str = "source_val") -> DataFrame:
    """One row per fact key with the value a copy would write now."""
    return dedupe(facts, KEY, ["val"]).withColumnRenamed("val", value_name)


def key_diff(facts: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer join of reduced source and target on the key, with side flags."""
    src = reduced_source(facts).withColumn("_in_src", F.lit(True))
    tgt = target.select(*KEY, F.col("sval").alias("target_sval")).withColumn("_in_tgt", F.lit(True))
    return src.join(tgt, KEY, "full").select(
        *KEY,
        "source_val",
        "target_sval",
        F.coalesce("_in_src", F.lit(False)).alias("in_source"),
        F.coalesce("_in_tgt", F.lit(False)).alias("in_target"),
    )


def changed_values(facts: DataFrame, target: DataFrame) -> DataFrame:
    src = reduced_source(facts)
    tgt = target.select(*KEY, F.col("sval").alias("target_sval"))
    return src.join(tgt, KEY).where(differs(F.col("source_val"), F.col("target_sval")))


def target_only(facts: DataFrame, target: DataFrame) -> DataFrame:
    return target.join(facts.select(*KEY), KEY, "left_anti")


def _count_if(cond: Column, name: str) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(name)


def content_diff(facts: DataFrame, target: DataFrame) -> DataFrame:
    d = key_diff(facts, target)
    both = F.col("in_source") & F.col("in_target")
    changed = differs(F.col("source_val"), F.col("target_sval"))
    return d.groupBy(*SLICE).agg(
        _count_if(F.col("in_source") & ~F.col("in_target"), "inserted"),
        _count_if(both & changed, "updated"),
        _count_if(~F.col("in_source") & F.col("in_target"), "deleted"),
        _count_if(both & ~changed, "unchanged"),
    )


def slice_counts_vs_target(facts: DataFrame, target: DataFrame) -> DataFrame:
    per_key = facts.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_n"))
    src = per_key.groupBy(*SLICE).agg(
        F.sum("_n").cast("bigint").alias("source_rows"), F.count(F.lit(1)).alias("source_keys")
    )
    tgt = target.groupBy(*SLICE).agg(F.count(F.lit(1)).alias("target_rows"))
    j = src.join(tgt, SLICE, "full")
    sr, sk, tr = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("source_rows", "source_keys", "target_rows"))
    status = (
        F.when(tr == 0, "missing").when(sr == 0, "extra").when(sk == tr, "match").otherwise("mismatch")
    )
    return j.select(*SLICE, sr.alias("source_rows"), sk.alias("source_keys"), tr.alias("target_rows"), status.alias("status"))


def row_checksum(id_row: Column, value: Column) -> Column:
    """CRC-32 of UTF-8 id_row, byte 0x1F, then the value or byte 0x00 if NULL."""
    payload = F.concat(
        F.encode(id_row, "UTF-8"),
        F.unhex(F.lit("1F")),
        F.coalesce(F.encode(value, "UTF-8"), F.unhex(F.lit("00"))),
    )
    return F.crc32(payload)


def slice_checksums(facts: DataFrame, target: DataFrame) -> DataFrame:
    src = (
        reduced_source(facts)
        .groupBy(*SLICE)
        .agg(F.sum(row_checksum(F.col("id_row"), F.col("source_val"))).cast("bigint").alias("source_checksum"))
    )
    tgt = target.groupBy(*SLICE).agg(
        F.sum(row_checksum(F.col("id_row"), F.col("sval"))).cast("bigint").alias("target_checksum")
    )
    j = src.join(tgt, SLICE, "full")
    same = F.coalesce(F.col("source_checksum") == F.col("target_checksum"), F.lit(False))
    return j.select(*SLICE, "source_checksum", "target_checksum", same.alias("same"))


def record_checksum(record: StructType) -> Column:
    """CRC-32 of a whole row: its columns as text with byte 0x1F between them, NULL as byte 0x00."""
    texts = [F.coalesce(F.encode(F.col(c).cast("string"), "UTF-8"), F.unhex(F.lit("00"))) for c in record.names]
    between = F.unhex(F.lit("1F"))
    return F.crc32(F.concat(texts[0], *[part for text in texts[1:] for part in (between, text)]))


def key_slice_hashes(keys: DataFrame, target: DataFrame) -> DataFrame:
    """Sums of row checksums per key-table slice in source and target, which row order doesn't change."""
    source = dedupe(keys, KEY_TABLE.key_cols, KEY_TABLE.value_cols)
    sides = [
        rows.groupBy(*KEY_TABLE.slice_cols).agg(F.sum(record_checksum(KEYS)).cast("bigint").alias(name))
        for rows, name in ((source, "source_hash"), (target, "target_hash"))
    ]
    same = F.coalesce(F.col("source_hash") == F.col("target_hash"), F.lit(False))
    return sides[0].join(sides[1], list(KEY_TABLE.slice_cols), "full").withColumn("same", same)


def delta_classes(delta: DataFrame, target: DataFrame) -> DataFrame:
    d = reduced_source(delta, "delta_val")
    tgt = target.select(*KEY, F.col("sval").alias("target_sval"), F.lit(True).alias("_in_tgt"))
    j = d.join(tgt, KEY, "left")
    dv, tv = F.col("delta_val"), F.col("target_sval")
    change = (
        F.when(F.col("_in_tgt").isNull(), "insert")
        .when(dv.isNull() & tv.isNotNull(), "clear")
        .when(dv.isNotNull() & (tv.isNull() | (dv != tv)), "update")
        .otherwise("same")
    )
    return j.select(*KEY, change.alias("change"))


def delta_change_summary(delta: DataFrame, target: DataFrame) -> DataFrame:
    return delta_classes(delta, target).groupBy("change").agg(F.count(F.lit(1)).alias("keys"))


def delta_touched_slices(delta: DataFrame, target: DataFrame, audit: DataFrame) -> DataFrame:
    # one reduction of the delta gives both the value per key and its raw rows
    d = dedupe(delta, KEY, ["val"], count_rows=True).withColumnRenamed("val", "delta_val")
    tgt = target.select(*KEY, F.col("sval").alias("target_sval"), F.lit(True).alias("_in_tgt"))
    per_key = d.join(tgt, KEY, "left").groupBy(*SLICE).agg(
        F.sum(ROWS).cast("bigint").alias("delta_rows"),
        _count_if(F.col("_in_tgt").isNull(), "new_keys"),
        _count_if(F.col("_in_tgt").isNotNull() & differs(F.col("delta_val"), F.col("target_sval")), "changed_keys"),
    )
    audited = (
        audit.where(F.col("table_name") == FACTS.label)
        .select("ddate", "id_pok")
        .distinct()
        .withColumn("audited", F.lit(True))
    )
    return (
        per_key.join(audited, SLICE, "left")
        .select(*SLICE, "delta_rows", "new_keys", "changed_keys", F.coalesce("audited", F.lit(False)).alias("audited"))
    )


# ---------------------------------------------------------------- audit-side


def current_counts(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """(table_name, ddate, slice_id, row_count) of both sources now."""
    return labelled_slice_counts(facts, FACTS).unionByName(labelled_slice_counts(keys, KEY_TABLE))


def audit_slice_id(audit: DataFrame) -> Column:
    """The audit row's slice id: id_pok for facts, id_oiv for keys."""
    return F.when(F.col("table_name") == KEY_TABLE.label, F.col("id_oiv")).otherwise(F.col("id_pok").cast("bigint"))


def keyed_audit(audit: DataFrame) -> DataFrame:
    return audit.withColumn("slice_id", audit_slice_id(audit))


def audit_count_drift(audit: DataFrame, current: DataFrame) -> DataFrame:
    j = keyed_audit(audit).join(
        current.withColumnRenamed("row_count", "current"), ["table_name", "ddate", "slice_id"], "left"
    )
    cur = F.coalesce(F.col("current"), F.lit(0)).cast("bigint")
    return (
        j.select(
            "table_name", "ddate", "id_pok", "id_oiv",
            F.col("row_count").alias("recorded"), cur.alias("current"), (cur - F.col("row_count")).alias("diff"),
        ).where(F.col("diff") != 0)
    )


def stale_audit_rows(audit: DataFrame, current: DataFrame) -> DataFrame:
    return (
        keyed_audit(audit)
        .join(current.select("table_name", "ddate", "slice_id"), ["table_name", "ddate", "slice_id"], "left_anti")
        .select(*AUDIT.names)
    )


def done_keys(audit: DataFrame) -> DataFrame:
    return keyed_audit(audit).select("table_name", "ddate", "slice_id").distinct()


def pending_slices(current: DataFrame, audit: DataFrame) -> DataFrame:
    pending = current.join(done_keys(audit), ["table_name", "ddate", "slice_id"], "left_anti")
    numbered = number_rows(pending, ["ddate", "slice_id"], group_cols=["table_name"], pos_col="pending_pos")
    is_keys = F.col("table_name") == KEY_TABLE.label
    return numbered.select(
        "table_name",
        "ddate",
        F.when(is_keys, F.lit(0)).otherwise(F.col("slice_id")).cast("int").alias("id_pok"),
        F.when(is_keys, F.col("slice_id")).otherwise(F.lit(0)).cast("bigint").alias("id_oiv"),
        "row_count",
        "pending_pos",
    )


def labels_frame(spark, specs: tuple[TableSpec, ...] = (FACTS, KEY_TABLE)) -> DataFrame:
    return spark.createDataFrame([(s.label,) for s in specs], "table_name string")


def migration_progress(current: DataFrame, audit: DataFrame) -> DataFrame:
    done = done_keys(audit).withColumn("_done", F.lit(True))
    j = current.join(done, ["table_name", "ddate", "slice_id"], "left")
    agg = j.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("source_slices"),
        _count_if(F.col("_done").isNotNull(), "done_slices"),
        F.sum("row_count").cast("bigint").alias("source_rows"),
        F.sum(F.when(F.col("_done").isNotNull(), F.col("row_count")).otherwise(0)).cast("bigint").alias("done_rows"),
    )
    out = labels_frame(current.sparkSession).join(agg, "table_name", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        "table_name",
        z("source_slices").alias("source_slices"),
        z("done_slices").alias("done_slices"),
        (z("source_slices") - z("done_slices")).alias("pending_slices"),
        z("source_rows").alias("source_rows"),
        z("done_rows").alias("done_rows"),
        F.when(z("source_slices") == 0, F.lit(0.0))
        .otherwise(100.0 * z("done_slices") / z("source_slices"))
        .alias("pct_done"),
    )
