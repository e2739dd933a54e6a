"""Facts joined with the classifier rows of their month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.functions.values import dedupe, number_of


def indicator_totals_by_body(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Facts, numbers and their total per month, indicator and owning body.

    A fact belongs to every body that reports its row id in its month, and to
    body NULL if none does.  Facts of one month, indicator and row id go into
    the join as one row, so that it moves no single facts.
    """
    month = (F.expr("ddate div 100") * 100 + 1).cast("int")
    number = number_of(F.col("val"))
    per_row = (
        dedupe(facts, ["ddate", "id_pok", "id_row"], ["val"])
        .groupBy(month.alias("month"), "id_pok", "id_row")
        .agg(F.count(F.lit(1)).alias("facts"), F.count(number).alias("numbers"), F.sum(number).alias("total"))
    )
    bodies = keys.select(F.col("ddate").alias("month"), "id_row", "id_oiv").distinct()
    return (
        per_row.join(bodies, ["month", "id_row"], "left")
        .groupBy("month", "id_pok", "id_oiv")
        .agg(F.sum("facts").alias("facts"), F.sum("numbers").alias("numbers"), F.sum("total").alias("total"))
    )
