"""Physical plans: pushed filters, pruned columns, no Python in the hot path."""

from slicecopy.jobs import common, slices
from slicecopy.operators.transforms import slice_filter


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filter_is_pushed_to_the_scan(spark, small):
    df = slice_filter(common.facts(spark, small), {"ddate": 20240115, "id_pok": 3})
    plan = _plan(df)
    assert "PushedFilters" in plan and "EqualTo(DDATE,20240115)" in plan and "EqualTo(ID_POK,3)" in plan


def test_projection_reads_only_needed_columns(spark, small):
    plan = _plan(slices.project_alias(spark, small))
    assert "ReadSchema: struct<ID_ROW:string,VAL:string>" in plan


def test_range_read_is_one_filtered_scan(spark, small):
    plan = _plan(slices.jdbc_query_scan(spark, small))
    assert plan.count("FileScan") == 1 and "GreaterThanOrEqual(DDATE" in plan


def test_counts_use_partial_aggregation(spark, small):
    plan = _plan(slices.slice_row_counts(spark, small))
    assert "partial_count" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_no_python_udfs_in_jobs(spark, small):
    from slicecopy.jobs import profiles, reconcile

    for df in (profiles.fact_value_profile(spark, small), reconcile.slice_checksums(spark, small)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_level_jobs_never_gather_rows_in_one_task(spark, small):
    from slicecopy.jobs import estimates, quality, reconcile

    jobs = [
        slices.sort_within_slice,
        slices.fact_slice_extract,
        slices.slice_order,
        reconcile.pending_slices,
        estimates.sample_slice_rows,
        quality.keys_classifier_changes,
        quality.quarantine_fact_rows,
        reconcile.slice_content_diff,
    ]
    for job in jobs:
        plan = _final_plan(job(spark, small)).splitlines()
        for i, line in enumerate(plan):
            if "Exchange SinglePartition" not in line:
                continue
            # allowed only over an aggregate (e.g. one row per task segment)
            depth = len(line) - len(line.lstrip(" :+-"))
            below = []
            for child in plan[i + 1 :]:
                if len(child) - len(child.lstrip(" :+-")) <= depth:
                    break
                below.append(child)
            assert any("Aggregate" in c for c in below[:3]), (job.__name__, line)
