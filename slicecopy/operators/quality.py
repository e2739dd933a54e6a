"""Data-quality checks of the sources: repeated keys, repeated rows, quarantine.

Counting repeats uses two aggregation levels (first by the full row or by
(key, value), then by key or slice) rather than distinct aggregates, so every
step is combined map-side and no hot key is gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.functions.dates import is_valid_yyyymmdd

FACT_KEY = ("ddate", "id_pok", "id_row")

#: Rows that one task groups in memory where keys hardly repeat.
TASK_ROWS = 500_000


def duplicate_keys(facts: DataFrame, key: Sequence[str] = FACT_KEY, value: str = "val") -> DataFrame:
    """Keys held by two or more rows: rows, distinct non-NULL values, NULL seen, kept value."""
    per_value = facts.groupBy(*key, value).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy(*key)
        .agg(
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(value).alias("distinct_vals"),
            F.max(F.col(value).isNull()).alias("has_null"),
            F.max(value).alias("kept_val"),
        )
        .where(F.col("rows") >= 2)
    )


def repeated_rows_per_group(df: DataFrame, group: Sequence[str], row_cols: Sequence[str]) -> DataFrame:
    """Per group: rows, distinct full rows (NULL equal to NULL) and repeats."""
    per_row = df.groupBy(*row_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy(*group)
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("repeats", F.col("rows") - F.col("distinct_rows"))
    )


def exact_duplicate_rows(facts: DataFrame) -> DataFrame:
    out = repeated_rows_per_group(facts, ["ddate", "id_pok"], facts.columns)
    return out.where(F.col("repeats") >= 1).select("ddate", "id_pok", "rows", "distinct_rows", "repeats")


def keys_duplicate_rows(keys: DataFrame, key: Sequence[str] = ("ddate", "id_oiv", "id_row")) -> DataFrame:
    out = repeated_rows_per_group(keys, key, keys.columns)
    return out.where(F.col("rows") >= 2).select(*key, "rows", (F.col("distinct_rows") == 1).alias("identical"))


def classify_fact_rows(facts: DataFrame) -> DataFrame:
    """Tag every source row with a quarantine reason, NULL for clean rows.

    'bad_date' marks an impossible yyyyMMdd date.  Among good rows sharing a
    key one is kept - the greatest value in binary order, NULLs last - and the
    others, exact copies included, are 'repeated_key'.  Rows are told apart by
    an id assigned at the scan; the winner per key is a plain aggregate.
    """
    tagged = facts.withColumn("_rid", F.monotonically_increasing_id())
    good = F.coalesce(is_valid_yyyymmdd(F.col("ddate")), F.lit(False))
    winners = (
        tagged.where(good)
        .groupBy(*FACT_KEY)
        .agg(
            F.max(
                F.struct(
                    F.col("val").isNotNull().alias("has"),
                    F.col("val").alias("v"),
                    (-F.col("_rid")).alias("neg_rid"),
                )
            ).alias("_w")
        )
        .select(*FACT_KEY, (-F.col("_w.neg_rid")).alias("_kept"))
    )
    joined = tagged.join(winners, list(FACT_KEY), "left")
    reason = F.when(~good, F.lit("bad_date")).when(F.col("_rid") != F.col("_kept"), F.lit("repeated_key"))
    return joined.select(*facts.columns, reason.alias("reason"))


# Forms of a value's text, tested in this order; the first that matches wins.
NUMBER_FORMS = (
    ("integer", r"-?[0-9]+"),
    ("decimal_point", r"-?[0-9]+\.[0-9]+"),
    ("decimal_comma", r"-?[0-9]+,[0-9]+"),
    ("exponent", r"-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]+"),
)
LONG_TEXT_CHARS = 1000


def value_form(c):
    """null, blank, a number form, padded_number, long_text or text."""
    trimmed = F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")
    expr = F.when(c.isNull(), F.lit("null")).when(c.rlike(r"(?U)\A\s*\z"), F.lit("blank"))
    for name, pattern in NUMBER_FORMS:
        expr = expr.when(c.rlike(rf"\A{pattern}\z"), F.lit(name))
    any_number = "|".join(p for _, p in NUMBER_FORMS)
    expr = expr.when(trimmed.rlike(rf"\A({any_number})\z"), F.lit("padded_number"))
    return expr.when(F.length(c) > LONG_TEXT_CHARS, F.lit("long_text")).otherwise(F.lit("text"))


def value_forms(facts: DataFrame) -> DataFrame:
    return facts.groupBy("id_pok", value_form(F.col("val")).alias("form")).agg(F.count(F.lit(1)).alias("rows"))


def normalized_row_id(c):
    """Row id without edge white space and leading zeros ('0' stays '0')."""
    trimmed = F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")
    stripped = F.regexp_replace(trimmed, r"\A0+", "")
    return F.when((stripped == "") & (trimmed != ""), F.lit("0")).otherwise(stripped)


def row_id_near_duplicates(facts: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Slices holding several spellings of one normalized row id.

    Row ids hardly repeat within a slice, so combining rows before the shuffle
    would hold nearly all rows of an input split in memory.  Rows are dealt by
    normalized id instead, to as many tasks as keep each at about ``task_rows``.
    """
    rows = facts.select("ddate", "id_pok", "id_row", normalized_row_id(F.col("id_row")).alias("norm_id"))
    dealt = rows.repartition(facts.count() // task_rows + 1, "ddate", "id_pok", "norm_id")
    per_spelling = dealt.groupBy("ddate", "id_pok", "norm_id", "id_row").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy("ddate", "id_pok", "norm_id")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("rows"))
        .where(F.col("spellings") > 1)
    )
