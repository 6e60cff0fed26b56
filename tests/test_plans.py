"""Physical plans: date bounds reach the scan, no Python runs per row, no
cartesian products between facts."""

import pytest

from cuadre.plans import gt_reports, ledger, ledger_reports, markets, pos, pos_analytics, pos_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_dates_reach_the_scan(spark, small):
    facts = pos_reports.report_facts(spark, small, "SV", ["2024-06-15"])
    plan = _plan(facts.groupBy("store_name").count())
    assert "PushedFilters: [IsNotNull(create_date), GreaterThanOrEqual(create_date,2024-06-01T05:00)" in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(pos.store_business_day_sales(spark, small))
    line_scan = [s for s in plan.split("\n") if "pos_order_line" in s and "ReadSchema" in s][0]
    assert "full_product_name" not in line_scan and "price_unit" not in line_scan


@pytest.mark.parametrize("job", [
    pos.pos_sales_lines, pos_analytics.store_month_kpis, pos_analytics.store_mtd_running,
    ledger.journal_revenue, markets.daily_sales_all_markets,
    lambda s, r: pos_reports.report_mx(s, r, run_dates=["2024-06-15"]),
    lambda s, r: gt_reports.report_gt(s, r, run_dates=["2024-06-15"]),
    lambda s, r: ledger_reports.report_cr(s, r, run_dates=["2024-06-15"]),
])
def test_no_python_and_no_cartesian(spark, small, job):
    plan = _plan(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
