"""Physical plans: input rows are summed before any shuffle or sort, without Python, over pruned scans."""

from pregao.plans import reports
from pregao.plans.refinement import refine_holdings


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_refinement_sums_rows_before_it_moves_or_sorts_them(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(refine_holdings(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # One exchange for the totals by key and segment, one for those totals by key.
    assert plan.count("Exchange hashpartitioning") == 2
    on_input_rows = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "HashAggregate" in on_input_rows and "Sort" not in on_input_rows
    assert "Python" not in plan and "ArrowEval" not in plan


def test_refinement_reads_only_needed_columns(spark, small_dir):
    plan = _plan(refine_holdings(spark, small_dir))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    text = " ".join(scan)
    assert "partAcum" not in text and "data_processamento" not in text


def test_latest_run_join_is_broadcast_at_runtime(spark, small_dir):
    df = reports.latest_run_per_day(spark, small_dir)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final or "BroadcastHashJoin" in _plan(df)
