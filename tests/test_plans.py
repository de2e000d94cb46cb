"""Physical plans: no nested-loop or Cartesian joins, filters reach the scan."""

from __future__ import annotations

import pytest

from shopfloor import queries

PURE = [
    "open_operations", "task_queue", "task_queue_terminal", "task_queue_distinct", "task_summary", "operation_tasks",
    "active_assignments", "center_assignments", "expanded_assignments", "assignment_counts", "center_backlog_hours",
    "unassigned_open_operations", "time_history", "production_sessions", "latest_sessions_per_center",
    "center_staffing_performance", "operator_summary", "hours_vs_estimate", "task_progress", "job_progress",
    "operator_center_hours", "duplicate_bookings", "integrity_audit", "validate_time_reports",
    "reference_check_reports", "debounce_signal", "motor_run_intervals", "bounce_rate_by_device",
    "event_delivery_quality", "device_registry_mismatch", "order_completion_forecast",
]


@pytest.fixture(autouse=True)
def whole_plans(spark, monkeypatch):
    """Checkpoints cut a plan off from what lies before them; without them, all of it can be tested."""
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: df)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_nested_loop_or_cartesian_join(spark, small, name):
    plan = _plan(getattr(queries, name)(spark, small))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_day_filter_reaches_the_ledger_scan(spark, small):
    plan = _plan(queries.time_history(spark, small))
    assert "PushedFilters: [IsNotNull(record_date), GreaterThanOrEqual(record_date" in plan
