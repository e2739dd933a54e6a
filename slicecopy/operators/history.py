"""Month-over-month views of the key table: objects, classifiers, organisations.

An object is (id_oiv, id_row).  After reduction to one row per
(ddate, id_oiv, id_row), an object has at most one row per report month, so a
window over one object is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicecopy.functions.joins import join_small, small_side
from slicecopy.functions.ordering import number_rows, previous_in_order
from slicecopy.functions.values import dedupe, keep_first_desc
from slicecopy.spec import KEY_TABLE, KEYS

OBJECT = ("id_oiv", "id_row")
COMPARED = (
    "id_org",
    "id_class_grbs",
    "id_gp",
    "id_budget",
    "id_industry",
    "id_territory",
    "id_uk",
    "id_serv_work",
    "id_msp",
    "id_pref",
    "id_income_budget",
    "id_gu_type",
)


def latest_state(keys: DataFrame) -> DataFrame:
    """Each object's row with the greatest ddate, ties under the copy rule."""
    others = [c for c in KEYS.names if c not in OBJECT]
    return keys.groupBy(*OBJECT).agg(*keep_first_desc(others)).select(*KEYS.names)


def classifier_changes(keys: DataFrame) -> DataFrame:
    rows = dedupe(keys, KEY_TABLE.key_cols, KEY_TABLE.value_cols)
    w = Window.partitionBy(*OBJECT).orderBy("ddate")
    prev = rows.select(
        "ddate",
        *OBJECT,
        *COMPARED,
        F.lag("ddate").over(w).alias("prev_ddate"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in COMPARED],
    ).where(F.col("prev_ddate").isNotNull())
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c)) for c in COMPARED])
    )
    return (
        prev.select("ddate", "prev_ddate", *OBJECT, changed.alias("changed"))
        .where(F.size("changed") > 0)
        .select("ddate", "prev_ddate", "id_oiv", "id_row", "changed")
    )


def object_churn(keys: DataFrame) -> DataFrame:
    objects = keys.select("ddate", *OBJECT).distinct()
    months = objects.select("ddate").distinct()
    # next month of every month, from "previous month" numbering of the month list
    follows = previous_in_order(months, ["ddate"], ["ddate"], prefix="prev_").where(F.col("prev_ddate").isNotNull())
    # the month list is small: broadcast it so objects are not shuffled by month
    months_next = small_side(follows.select(F.col("ddate").alias("_next"), F.col("prev_ddate").alias("ddate")))
    carried = objects.join(months_next, "ddate").select(F.col("_next").alias("ddate"), *OBJECT, F.lit(1).alias("_prev"))
    both = objects.withColumn("_cur", F.lit(1)).join(carried, ["ddate", *OBJECT], "full")
    return (
        both.groupBy("ddate")
        .agg(
            F.sum(F.coalesce("_cur", F.lit(0))).cast("bigint").alias("objects"),
            F.sum(F.when(F.col("_cur").isNotNull() & F.col("_prev").isNull(), 1).otherwise(0)).cast("bigint").alias("new_objects"),
            F.sum(F.when(F.col("_cur").isNotNull() & F.col("_prev").isNotNull(), 1).otherwise(0)).cast("bigint").alias("kept_objects"),
            F.sum(F.when(F.col("_cur").isNull() & F.col("_prev").isNotNull(), 1).otherwise(0)).cast("bigint").alias("dropped_objects"),
        )
    )


def org_span(keys: DataFrame) -> DataFrame:
    """Organisations seen under two or more owning bodies.

    The collected id list per organisation is bounded by the number of owning
    bodies.
    """
    per_obj = keys.where(F.col("id_org").isNotNull()).groupBy("id_org", *OBJECT).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_obj.groupBy("id_org")
        .agg(
            F.array_sort(F.collect_set("id_oiv")).alias("oivs"),
            F.sum("_n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("objects"),
        )
        .where(F.size("oivs") >= 2)
    )


def validity_periods(keys: DataFrame) -> DataFrame:
    """Runs of an object's rows that agree in all classifiers and skip no report date.

    A report date is any ``ddate`` of ``keys``.  Within the rows of one object
    with the same classifiers, the number of the report minus the row's own
    position stays the same for as long as no report is skipped.
    """
    rows = dedupe(keys, KEY_TABLE.key_cols, KEY_TABLE.value_cols)
    reports = number_rows(keys.select("ddate").distinct(), ["ddate"], pos_col="_report")
    state = [*OBJECT, *COMPARED]
    place = F.row_number().over(Window.partitionBy(*state).orderBy("ddate"))
    # the calendar is small: broadcast it so rows are not shuffled by date
    runs = join_small(rows, reports, ["ddate"]).withColumn("_run", F.col("_report") - place)
    periods = runs.groupBy(*state, "_run").agg(
        F.min("ddate").alias("valid_from"), F.max("ddate").alias("valid_to"), F.count(F.lit(1)).alias("reports")
    )
    return periods.select(*OBJECT, "valid_from", "valid_to", "reports", *COMPARED)
