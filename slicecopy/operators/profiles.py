"""Profiles of the source tables: volumes, shares, value shapes, dates.

All of these are aggregations (map-side combined before the shuffle), so a hot
indicator or slice never concentrates in one task.  Orderings over aggregated
results use :func:`slicecopy.functions.ordering.number_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicecopy.functions.dates import date_to_yyyymmdd, is_valid_yyyymmdd, month_index, yyyymmdd_to_date
from slicecopy.functions.ordering import materialize, number_rows
from slicecopy.functions.quantiles import exact_quantiles
from slicecopy.operators.slices import labelled_slice_counts, slice_row_counts
from slicecopy.spec import FACTS, KEY_TABLE

# Unicode White_Space, as a Java regular expression class


def is_blank(c):
    """Empty or only Unicode white space (NULL stays NULL)."""
    return c.rlike(r"(?U)\A\s*\z")


def trim_white(c):
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def daily_fact_volume(facts: DataFrame) -> DataFrame:
    per_day = facts.groupBy("ddate").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id_pok").alias("slices")
    )
    out = number_rows(per_day, ["ddate"], pos_col="_pos", running=["rows"])
    return out.select("ddate", "rows", "slices", F.col("running_rows").cast("bigint").alias("running_rows"))


def indicator_share(facts: DataFrame) -> DataFrame:
    counts = materialize(facts.groupBy("id_pok").agg(F.count(F.lit(1)).alias("rows")))
    total = counts.agg(F.sum("rows")).first()[0] or 0
    ranked = number_rows(counts.withColumn("_neg", -F.col("rows")), ["_neg", "id_pok"], pos_col="rank")
    return ranked.select(
        "id_pok",
        "rows",
        (F.col("rows") / F.lit(float(total) if total else None)).alias("share"),
        "rank",
    )


def top_slices(facts: DataFrame, k: int = 20) -> DataFrame:
    """The k largest slices; the limit is the report's purpose."""
    top = slice_row_counts(facts, ["ddate", "id_pok"]).orderBy(
        F.desc("row_count"), F.asc("ddate"), F.asc("id_pok")
    ).limit(k)
    # at most k rows remain, so one window over them is bounded
    w = Window.orderBy(F.desc("row_count"), F.asc("ddate"), F.asc("id_pok"))
    return top.select(F.row_number().over(w).alias("rank"), "ddate", "id_pok", "row_count")


def both_slice_counts(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """(table_name, ddate, slice_id, row_count) for both source tables."""
    return labelled_slice_counts(facts, FACTS).unionByName(labelled_slice_counts(keys, KEY_TABLE))


def slice_size_stats(facts: DataFrame, keys: DataFrame) -> DataFrame:
    counts = materialize(both_slice_counts(facts, keys))
    basic = counts.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("slices"),
        F.min("row_count").alias("min_rows"),
        F.max("row_count").alias("max_rows"),
        F.avg("row_count").alias("mean_rows"),
    )
    q = exact_quantiles(counts, ["table_name"], "row_count", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return basic.join(q, "table_name").select(
        "table_name", "slices", "min_rows", "max_rows", "mean_rows", "p50", "p90", "p99"
    )


def fact_value_profile(facts: DataFrame) -> DataFrame:
    v = F.col("val")
    return facts.groupBy("id_pok").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(v.isNull(), 1).otherwise(0)).cast("bigint").alias("null_vals"),
        F.sum(F.when(is_blank(v), 1).otherwise(0)).cast("bigint").alias("blank_vals"),
        F.coalesce(F.max(F.length(v)), F.lit(0)).cast("int").alias("max_chars"),
        F.coalesce(F.max(F.octet_length(v)), F.lit(0)).cast("int").alias("max_bytes"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """rows, nulls, distinct non-NULL values, min and max (as text) per column.

    One aggregation over the table: minimum and maximum use the column's own
    type (numeric order for numbers, binary order for strings) and are
    rendered as text afterwards.
    """
    columns = list(columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"n_{c}") for c in columns],
        *[F.countDistinct(c).alias(f"d_{c}") for c in columns],
        *[F.min(c).cast("string").alias(f"min_{c}") for c in columns],
        *[F.max(c).cast("string").alias(f"max_{c}") for c in columns],
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows").alias("rows"),
                        (F.col("rows") - F.col(f"n_{c}")).alias("nulls"),
                        F.col(f"d_{c}").alias("distinct_values"),
                        F.col(f"min_{c}").alias("min_value"),
                        F.col(f"max_{c}").alias("max_value"),
                    )
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.*")


def keys_oiv_profile(keys: DataFrame) -> DataFrame:
    return keys.groupBy("id_oiv").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("id_row").alias("objects"),
        F.countDistinct("id_org").alias("orgs"),
        F.countDistinct("ddate").alias("months"),
        F.sum(F.when(F.col("id_uk").isNull(), 1).otherwise(0)).cast("bigint").alias("null_uk"),
    )


def serv_work_code_usage(keys: DataFrame) -> DataFrame:
    return (
        keys.select(trim_white(F.col("id_serv_work")).alias("code"), "id_serv_work")
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id_serv_work").alias("spellings"))
    )


def row_id_form(c):
    """Form of a row id: edge_blank, plain, zero_padded, prefixed or other."""
    return (
        F.when(c.rlike(r"(?U)\A\s|\s\z"), "edge_blank")
        .when(c.rlike(r"\A(0|[1-9][0-9]*)\z"), "plain")
        .when(c.rlike(r"\A0[0-9]+\z"), "zero_padded")
        .when(c.rlike(r"\A[A-Za-z][0-9]+\z"), "prefixed")
        .otherwise("other")
    )


def row_id_forms(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(F.lit(name).alias("table_name"), row_id_form(F.col("id_row")).alias("form"))
        for name, df in tables.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "form").agg(F.count(F.lit(1)).alias("rows"))


def valid_dated(facts: DataFrame) -> DataFrame:
    return facts.where(is_valid_yyyymmdd(F.col("ddate")))


def indicator_date_coverage(facts: DataFrame) -> DataFrame:
    spans = valid_dated(facts).groupBy("id_pok").agg(
        F.min("ddate").alias("first_ddate"),
        F.max("ddate").alias("last_ddate"),
        F.countDistinct("ddate").alias("dates"),
    )
    span_days = (
        F.datediff(yyyymmdd_to_date(F.col("last_ddate")), yyyymmdd_to_date(F.col("first_ddate"))) + 1
    ).cast("bigint")
    return spans.select(
        "id_pok",
        "first_ddate",
        "last_ddate",
        "dates",
        span_days.alias("span_days"),
        (span_days - F.col("dates")).alias("missing_days"),
    )


def missing_indicator_dates(facts: DataFrame) -> DataFrame:
    """Calendar days inside each indicator's span with no rows.

    The calendar is generated per indicator from its first to its last date,
    so its size follows the date span, not the row count.
    """
    valid = valid_dated(facts).select("id_pok", "ddate")
    spans = valid.groupBy("id_pok").agg(F.min("ddate").alias("lo"), F.max("ddate").alias("hi"))
    days = spans.select(
        "id_pok",
        F.explode(
            F.sequence(yyyymmdd_to_date(F.col("lo")), yyyymmdd_to_date(F.col("hi")), F.expr("INTERVAL 1 DAY"))
        ).alias("day"),
    ).select("id_pok", date_to_yyyymmdd(F.col("day")).alias("ddate"))
    present = valid.distinct()
    return days.join(present, ["id_pok", "ddate"], "left_anti")


def invalid_date_values(columns: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows per impossible yyyyMMdd value, for (table, column, frame) triples."""
    parts = [
        df.where(is_valid_yyyymmdd(F.col(col)) == F.lit(False)).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("bad_value")
        )
        for table, col, df in columns
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name", "column_name", "bad_value").agg(F.count(F.lit(1)).alias("rows"))


def keys_late_rows(keys: DataFrame) -> DataFrame:
    ok = is_valid_yyyymmdd(F.col("ddate")) & is_valid_yyyymmdd(F.col("ddate_actual"))
    late = (month_index(F.col("ddate_actual")) - month_index(F.col("ddate"))).cast("int")
    return (
        keys.where(ok)
        .select("ddate", late.alias("months_late"))
        .where(F.col("months_late") > 0)
        .groupBy("ddate", "months_late")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
