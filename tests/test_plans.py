"""Physical plans: no Python evaluation, pruned scans, broadcast calendars, one scan for
the quality report."""

from stockledger.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_python_and_prunes_columns(spark, small_dir):
    plan = _plan(reports.fiscal_summary_job(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<inventory_id:string,unit_price" in plan or "unit_price" in plan
    assert "product_name" not in plan


def test_calendar_join_is_broadcast(spark, small_dir):
    plan = _plan(reports.txn_calendar_view_job(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_quality_report_scans_once(spark, small_dir):
    plan = _plan(reports.quality_report_job(spark, small_dir))
    assert plan.count("FileScan") == 1
