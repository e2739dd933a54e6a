"""Sketches, order statistics, duration models and sampling.

Approximate answers use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna for quantiles), which combine map-side.  Exact order
statistics of slice sizes use :mod:`slicecopy.functions.quantiles`.  Linear
fits use the built-in ``regr_*`` aggregates, one pass over the audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slicecopy.functions.dates import is_valid_yyyymmdd, month_index
from slicecopy.functions.joins import join_small
from slicecopy.functions.ordering import materialize, number_rows, previous_in_order
from slicecopy.functions.quantiles import exact_quantiles
from slicecopy.operators.profiles import both_slice_counts
from slicecopy.operators.reconcile import labels_frame
from slicecopy.operators.slices import slice_row_counts

# Relative standard deviation of the distinct-count sketch: 1% needs 2^14
# registers per group, so the 5% bound on large groups is five deviations.
SKETCH_RSD = 0.01
QUANTILE_ACCURACY = 10000
# Groups with fewer distinct values than this are counted exactly.
EXACT_BELOW = 1000


def distinct_estimate(
    df: DataFrame,
    group_cols: list[str],
    col: str,
    name: str,
    *,
    rsd: float = SKETCH_RSD,
    exact_below: int = EXACT_BELOW,
) -> DataFrame:
    """Distinct non-NULL ``col`` per group: a sketch for large groups, exact for small.

    HyperLogLog++ can be off by one collision on a few dozen values, so groups
    whose estimate is under ``exact_below`` (with a 10% margin) are counted
    exactly in a second pass restricted to those groups; the list of small
    groups is itself small.
    """
    est = materialize(df.groupBy(*group_cols).agg(F.approx_count_distinct(col, rsd).alias("_est")))
    small = est.where(F.col("_est") < F.lit(int(exact_below * 1.1))).select(*group_cols)
    exact = (
        join_small(df, small, group_cols, "left_semi")
        .groupBy(*group_cols)
        .agg(F.countDistinct(col).alias("_exact"))
    )
    return est.join(exact, group_cols, "left").select(
        *group_cols, F.coalesce(F.col("_exact"), F.col("_est")).cast("double").alias(name)
    )


def approx_distinct_rows_per_indicator(facts: DataFrame) -> DataFrame:
    rows = facts.groupBy("id_pok").agg(F.count(F.lit(1)).alias("rows"))
    ids = distinct_estimate(facts, ["id_pok"], "id_row", "approx_ids")
    return rows.join(ids, "id_pok").select("id_pok", "rows", "approx_ids")


def approx_distinct_orgs_per_oiv(keys: DataFrame) -> DataFrame:
    return distinct_estimate(keys, ["ddate", "id_oiv"], "id_org", "approx_orgs")


def approx_slice_size_quantiles(facts: DataFrame, keys: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    counts = both_slice_counts(facts, keys)
    sketch = counts.groupBy("table_name").agg(
        F.percentile_approx("row_count", list(qs), QUANTILE_ACCURACY).alias("_v")
    )
    return sketch.select(
        "table_name",
        F.posexplode("_v").alias("_i", "value"),
    ).select(
        "table_name",
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"),
    )


def slice_count_anomalies(facts: DataFrame, factor: int = 3) -> DataFrame:
    """Slices whose count is over ``factor`` times, or under 1/``factor`` of,
    their indicator's lower median slice count."""
    counts = slice_row_counts(facts.where(is_valid_yyyymmdd(F.col("ddate"))), ["ddate", "id_pok"])
    medians = exact_quantiles(counts, ["id_pok"], "row_count", {"median": 0.5})
    j = counts.join(medians, "id_pok")
    far = (F.col("row_count") > factor * F.col("median")) | (factor * F.col("row_count") < F.col("median"))
    return j.where(far).select(
        "ddate", "id_pok", "row_count", F.col("median").cast("bigint").alias("median"),
        (F.col("row_count") / F.col("median")).alias("ratio"),
    )


AUDIT_ORDER = ["ddate", "id_pok", "id_oiv"]


def audit_slice_durations(audit: DataFrame) -> DataFrame:
    """Each audit row's own time: its cumulative time minus the previous row's."""
    prev = previous_in_order(audit, AUDIT_ORDER, ["insert_dur_ms"], group_cols=["table_name"])
    return prev.select(
        "table_name", "ddate", "id_pok", "id_oiv", "row_count",
        (F.col("insert_dur_ms") - F.coalesce(F.col("prev_insert_dur_ms"), F.lit(0.0))).alias("slice_ms"),
    )


def audit_summary(audit: DataFrame) -> DataFrame:
    agg = audit.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("slices"),
        F.sum("row_count").cast("bigint").alias("total_rows"),
        F.max("insert_dur_ms").alias("elapsed_ms"),
    )
    return agg.withColumn(
        "rows_per_sec",
        F.when(F.col("elapsed_ms") == 0, F.lit(None)).otherwise(F.col("total_rows") / (F.col("elapsed_ms") / 1000.0)),
    )


def duration_model(audit: DataFrame) -> DataFrame:
    """OLS fit slice_ms ~ intercept_ms + ms_per_row * row_count over all audit rows."""
    d = audit_slice_durations(audit)
    return d.agg(
        F.regr_intercept(F.col("slice_ms"), F.col("row_count")).alias("intercept_ms"),
        F.regr_slope(F.col("slice_ms"), F.col("row_count")).alias("ms_per_row"),
        F.regr_r2(F.col("slice_ms"), F.col("row_count")).alias("r2"),
        F.count(F.lit(1)).alias("slices"),
    )


def predict_remaining(pending: DataFrame, model: DataFrame) -> DataFrame:
    """Predicted copy time of the pending slices of each table.

    The model is one row of two coefficients, read as constants.
    """
    m = model.first()
    intercept = float(m["intercept_ms"] or 0.0)
    slope = float(m["ms_per_row"] or 0.0)
    agg = pending.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("pending"), F.sum("row_count").cast("bigint").alias("pending_rows")
    )
    out = labels_frame(pending.sparkSession).join(agg, "table_name", "left")
    n = F.coalesce(F.col("pending"), F.lit(0)).cast("bigint")
    r = F.coalesce(F.col("pending_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "table_name",
        n.alias("pending"),
        r.alias("pending_rows"),
        F.when(n == 0, F.lit(0.0)).otherwise(n * F.lit(intercept) + r * F.lit(slope)).alias("predicted_ms"),
    )


def balanced_read_ranges(facts: DataFrame, n: int = 8) -> DataFrame:
    """Contiguous ranges of ordered slices holding about 1/n of the rows each."""
    counts = materialize(slice_row_counts(facts, ["ddate", "id_pok"]))
    total = counts.agg(F.sum("row_count")).first()[0] or 0
    ordered = number_rows(counts, ["ddate", "id_pok"], pos_col="_pos", running=["row_count"])
    before = F.col("running_row_count") - F.col("row_count")
    ranged = ordered.withColumn(
        "range_id", (F.floor(before * F.lit(n) / F.lit(max(total, 1))) + 1).cast("int")
    )
    first = F.min(F.struct("ddate", "id_pok"))
    last = F.max(F.struct("ddate", "id_pok"))
    return ranged.groupBy("range_id").agg(
        first.getField("ddate").alias("first_ddate"),
        first.getField("id_pok").alias("first_id_pok"),
        last.getField("ddate").alias("last_ddate"),
        last.getField("id_pok").alias("last_id_pok"),
        F.count(F.lit(1)).alias("slices"),
        F.sum("row_count").cast("bigint").alias("rows"),
    )


def sample_per_slice(facts: DataFrame, k: int = 5, seed: int | None = None, buckets: int = 64) -> DataFrame:
    """min(k, n) rows of every slice, uniformly without replacement.

    Each row draws a uniform key and the k smallest keys per slice win, which
    makes every k-subset equally likely.  To keep a hot slice off a single task
    the slice is first cut into ``buckets`` sub-groups by key range; the top k
    of each sub-group are candidates, and the final top k is taken over at
    most k * buckets candidates per slice.
    """
    keyed = facts.withColumn("_u", F.rand(seed)).withColumn("_b", F.floor(F.col("_u") * buckets).cast("int"))
    stage1 = Window.partitionBy("ddate", "id_pok", "_b").orderBy("_u")
    candidates = keyed.withColumn("_r", F.row_number().over(stage1)).where(F.col("_r") <= k)
    stage2 = Window.partitionBy("ddate", "id_pok").orderBy("_u")
    return (
        candidates.withColumn("_r", F.row_number().over(stage2))
        .where(F.col("_r") <= k)
        .select(*facts.columns)
    )


def volume_forecast(facts: DataFrame) -> DataFrame:
    """Next month's rows per indicator from a linear trend of monthly totals.

    Only valid dates count.  Months are numbered year*12+month; the fit uses the
    indicator's months with rows, and the forecast is for the month after the
    last month of the whole table, never below 0.
    """
    valid = facts.where(is_valid_yyyymmdd(F.col("ddate")))
    monthly = materialize(
        valid.groupBy("id_pok", month_index(F.col("ddate")).alias("m")).agg(F.count(F.lit(1)).alias("rows"))
    )
    last = monthly.agg(F.max("m")).first()[0]
    if last is None:
        return monthly.select("id_pok").where(F.lit(False)).withColumns(
            {"next_month": F.lit(0), "months": F.lit(0).cast("bigint"), "forecast_rows": F.lit(0.0), "trend_per_month": F.lit(0.0)}
        )
    nxt = last + 1
    fit = monthly.groupBy("id_pok").agg(
        F.count(F.lit(1)).alias("months"),
        F.regr_slope(F.col("rows"), F.col("m")).alias("slope"),
        F.regr_intercept(F.col("rows"), F.col("m")).alias("intercept"),
        F.avg("rows").alias("mean_rows"),
    )
    point = F.coalesce(F.col("intercept") + F.col("slope") * F.lit(nxt), F.col("mean_rows"))
    year, month = (nxt - 1) // 12, (nxt - 1) % 12 + 1
    return fit.select(
        "id_pok",
        F.lit(year * 100 + month).alias("next_month"),
        F.col("months").cast("bigint").alias("months"),
        F.greatest(point, F.lit(0.0)).alias("forecast_rows"),
        F.coalesce(F.col("slope"), F.lit(0.0)).alias("trend_per_month"),
    )


def resume_plan(pending: DataFrame, model: DataFrame, wave_size: int = 50) -> DataFrame:
    """Pending slices grouped into the waves a resumed copy would run.

    ``pending`` has table_name, ddate, id_pok, id_oiv, row_count and
    pending_pos (copy order within the table); each wave of ``wave_size``
    consecutive pending slices gets its first and last slice, its rows and a
    predicted duration from the fitted model's two coefficients.
    """
    m = model.first()
    intercept = float(m["intercept_ms"] or 0.0)
    slope = float(m["ms_per_row"] or 0.0)
    keyed = pending.withColumn(
        "slice_id", F.when(F.col("table_name") == "T_KEYS", F.col("id_oiv")).otherwise(F.col("id_pok").cast("bigint"))
    ).withColumn("wave", F.ceil(F.col("pending_pos") / F.lit(wave_size)).cast("int"))
    first = F.min(F.struct("pending_pos", "ddate", "slice_id"))
    last = F.max(F.struct("pending_pos", "ddate", "slice_id"))
    return keyed.groupBy("table_name", "wave").agg(
        first.getField("ddate").alias("first_ddate"),
        first.getField("slice_id").alias("first_slice_id"),
        last.getField("ddate").alias("last_ddate"),
        last.getField("slice_id").alias("last_slice_id"),
        F.count(F.lit(1)).alias("slices"),
        F.sum("row_count").cast("bigint").alias("rows"),
        (F.count(F.lit(1)) * F.lit(intercept) + F.sum("row_count") * F.lit(slope)).alias("predicted_ms"),
    )
