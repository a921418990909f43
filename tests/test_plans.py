"""Plan properties: no row-at-a-time Python, filters and column pruning reach the scans."""

from __future__ import annotations

import pytest

from souk.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [reports.monthly_dynamics, reports.category_performance, reports.delivery_by_state],
)
def test_reports_run_without_python_functions(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.01"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_delivered_filter_and_columns_reach_the_scan(spark, data_dir):
    plan = reports.delivery_overview(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan
    assert "review_comment_message" not in plan  # unrelated tables and columns are never read
