"""Named queries over a folder of shop-floor tables.

Each function takes ``(spark, base)``, where ``base`` is the folder holding the
tables, and returns the query's result as a DataFrame.  Jobs that write
(ledger appends, quarantines, snapshots, documents) write below the session's
shared working folder (``spark.checkpoint.dir``) and return what they wrote.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import dispatch, ingest, ledger, orders, oversight, planning, reports, sessions, signals
from .plans import  loads, snapshots
from .plans import orders as order_plans
from .session import job_dir, use_utc
from .sources import sinks
from .sources.tables import Erp

# Reporting window and clock of the plant data these queries serve: the
# daily report covers these UTC days, and "now" for defaults and timeouts is
# AS_OF.
FIRST_DAY = "2026-02-04"
LAST_DAY = "2026-03-03"
AS_OF = "2026-03-05 00:00:00"
HISTORY_DAY = "2026-02-16"
STATUS_AS_OF = "2026-02-20 12:00:00"


def _erp(spark: SparkSession, base: str) -> Erp:
    use_utc(spark)
    return Erp(spark, base)


def output_dir(spark: SparkSession, name: str, base: str) -> str:
    """Output folder of one job over the tables at ``base`` (one per input folder)."""
    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return job_dir(spark, name, tag)


# ------------------------------------------------------------------ dispatch

def open_operations(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.open_operations(_erp(spark, base))


def task_queue(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.task_queue(_erp(spark, base))


def task_queue_terminal(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.task_queue(_erp(spark, base), terminal=True)


def task_queue_distinct(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.task_queue_distinct(_erp(spark, base))


def task_summary(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.task_summary(_erp(spark, base))


def operation_tasks(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.operation_tasks(_erp(spark, base))


def active_employees(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.active_employees(_erp(spark, base))


def active_assignments(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.active_assignments(_erp(spark, base))


def center_assignments(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.center_assignments(_erp(spark, base))


def expanded_assignments(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.expanded_assignments(_erp(spark, base))


def expanded_assignments_deduped(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.expanded_assignments(_erp(spark, base), dedupe=True).select(
        "requested_center", "assignment_id", "member_operation", "employee", "job_operation",
        "op_group", "job", "work_center", "es_grupo", "position", "list_size")


def assignment_counts(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.assignment_counts(_erp(spark, base))


def center_backlog_hours(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.center_backlog_hours(_erp(spark, base))


def unassigned_open_operations(spark: SparkSession, base: str) -> DataFrame:
    return dispatch.unassigned_open_operations(_erp(spark, base))


# ------------------------------------------------------------------- reports

def daily_center_report(spark: SparkSession, base: str) -> DataFrame:
    """Daily center report, written partitioned by day (a rerun replaces its days)."""
    erp = _erp(spark, base)
    df = reports.daily_center_report(erp, FIRST_DAY, LAST_DAY)
    out = output_dir(spark, "daily_center_report", base)
    sinks.replace_partitions(df, out, ["day"])
    stored = spark.read.parquet(out)
    return stored.select(*df.columns).where(stored["day"].between(FIRST_DAY, LAST_DAY))


def time_history(spark: SparkSession, base: str) -> DataFrame:
    return reports.time_history(_erp(spark, base), HISTORY_DAY)


PRODUCTION_SESSION_COLUMNS = [
    "record_id", "employee", "full_name", "job", "job_operation", "work_center", "order_quantity",
    "completed_quantity", "motor_time_seconds", "actual_run_hrs", "status", "session_date", "session_time",
]


def production_sessions(spark: SparkSession, base: str) -> DataFrame:
    return reports.production_sessions(_erp(spark, base)).select(*PRODUCTION_SESSION_COLUMNS)


def latest_sessions(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_sessions(_erp(spark, base))


def latest_sessions_per_center(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_sessions_per_center(_erp(spark, base))


def center_staffing_performance(spark: SparkSession, base: str) -> DataFrame:
    return reports.center_staffing_performance(_erp(spark, base), HISTORY_DAY)


def operator_summary(spark: SparkSession, base: str) -> DataFrame:
    return reports.operator_summary(_erp(spark, base))


def hours_vs_estimate(spark: SparkSession, base: str) -> DataFrame:
    return reports.hours_vs_estimate(_erp(spark, base))


def task_progress(spark: SparkSession, base: str) -> DataFrame:
    return reports.task_progress(_erp(spark, base))


def job_progress(spark: SparkSession, base: str) -> DataFrame:
    return reports.job_progress(_erp(spark, base))


def operator_center_hours(spark: SparkSession, base: str) -> DataFrame:
    return reports.operator_center_hours(_erp(spark, base))


def approx_session_hours_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_session_hours_quantiles(_erp(spark, base))


def approx_distinct_operators_daily(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_operators_daily(_erp(spark, base))


# -------------------------------------------------------------------- ledger

def conform_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Conformed ledger, written partitioned by UTC record day."""
    df = ledger.conform_ledger(_erp(spark, base))
    out = output_dir(spark, "conformed_ledger", base)
    sinks.replace_partitions(df, out, ["record_day"])
    stored = spark.read.parquet(out)
    return stored.select("record_id", "record_day", "writer", "jobs", "actual_run_hrs")


def duplicate_bookings(spark: SparkSession, base: str) -> DataFrame:
    return ledger.duplicate_bookings(_erp(spark, base))


def integrity_audit(spark: SparkSession, base: str) -> DataFrame:
    return ledger.integrity_audit(_erp(spark, base))


# ----------------------------------------------------------------- ingestion

def parse_time_reports(spark: SparkSession, base: str) -> DataFrame:
    return ingest.parse_time_reports(_erp(spark, base).raw_report).select(*ingest.PARSED_COLUMNS)


def validate_time_reports(spark: SparkSession, base: str) -> DataFrame:
    parsed = ingest.parse_time_reports(_erp(spark, base).raw_report)
    return ingest.validate_time_reports(parsed).select("ingest_id", "valid", "reject_reason", "hours")


def reference_check_reports(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    return ingest.reference_check_reports(ingest.parse_time_reports(erp.raw_report), erp)


def complete_assignments_api(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    d = ingest.ingest_decisions(ingest.parse_time_reports(erp.raw_report), erp, AS_OF)
    return ingest.complete_assignments(erp.emp_assignment, d, "api").select(
        "assignment_id", "employee", "job_operation", "status", "last_updated", "completed_date", "changed")


def complete_assignments_proc(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    d = ingest.record_actual_decisions(ingest.parse_time_reports(erp.raw_report), erp, AS_OF)
    return ingest.complete_assignments(erp.emp_assignment, d, "proc").select(
        "assignment_id", "status", "last_updated", "completed_date", "changed")


def load_operation_rows(spark: SparkSession, base: str) -> DataFrame:
    """Load the operation rows as an incoming batch: new table plus quarantine."""
    erp = _erp(spark, base)
    checked = ingest.load_operation_rows(erp.job_operation, erp, AS_OF)
    stored = loads.publish_load(checked, output_dir(spark, "load_operation_rows", base), "1")
    return stored.select("job_operation", "accepted", "reject_reason", "created_date")


def load_assignment_rows(spark: SparkSession, base: str) -> DataFrame:
    """Load the assignment rows as an incoming batch: new table plus quarantine."""
    erp = _erp(spark, base)
    checked = ingest.load_assignment_rows(erp.emp_assignment, erp, AS_OF)
    stored = loads.publish_load(checked, output_dir(spark, "load_assignment_rows", base), "1")
    return stored.select("assignment_id", "accepted", "reject_reason", "last_updated", "assigned_date")


def resent_reports(spark: SparkSession, base: str) -> DataFrame:
    return ingest.resent_reports(_erp(spark, base).raw_report)


def ingest_quality_daily(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    d = ingest.ingest_decisions(ingest.parse_time_reports(erp.raw_report), erp, AS_OF)
    return ingest.ingest_quality_daily(d)


def shift_hours_by_center(spark: SparkSession, base: str) -> DataFrame:
    return reports.shift_hours_by_center(_erp(spark, base))


# ------------------------------------------------------------ signals, sessions

def _sessions(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    return sessions.all_sessions(erp.terminal_event, erp.center_device)


def debounce_signal(spark: SparkSession, base: str) -> DataFrame:
    return signals.debounce_signal(_erp(spark, base).terminal_event)


def motor_run_intervals(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    return signals.motor_run_intervals(erp.terminal_event, erp.center_device)


def bounce_rate_by_device(spark: SparkSession, base: str) -> DataFrame:
    return signals.bounce_rate_by_device(_erp(spark, base).terminal_event)


def event_delivery_quality(spark: SparkSession, base: str) -> DataFrame:
    return signals.event_delivery_quality(_erp(spark, base).terminal_event)


def device_registry_mismatch(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    return signals.device_registry_mismatch(erp.terminal_event, erp.center_device)


def motor_time_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.motor_time_sessions(_sessions(spark, base))


def elapsed_time_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.elapsed_time_sessions(_sessions(spark, base))


def completed_quantity(spark: SparkSession, base: str) -> DataFrame:
    return sessions.completed_quantity(_sessions(spark, base))


def expired_sessions(spark: SparkSession, base: str) -> DataFrame:
    return sessions.expired_sessions(_sessions(spark, base))


def enabled_intervals(spark: SparkSession, base: str) -> DataFrame:
    return sessions.enabled_intervals(_sessions(spark, base))


def time_report_payloads(spark: SparkSession, base: str) -> DataFrame:
    return sessions.time_report_payloads(_sessions(spark, base)).drop("ended_at")


def live_terminal_status(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    return sessions.live_terminal_status(erp.terminal_event, erp.center_device, STATUS_AS_OF)


def motor_utilization_daily(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    runs = signals.motor_run_intervals(erp.terminal_event, erp.center_device)
    return sessions.motor_utilization_daily(runs, _sessions(spark, base), erp.center_device)


def session_ledger_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    return sessions.session_ledger_reconciliation(_sessions(spark, base), erp.time_ledger)


def timed_out_hours_daily(spark: SparkSession, base: str) -> DataFrame:
    return sessions.timed_out_hours_daily(_sessions(spark, base))


def off_center_sessions(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    return sessions.off_center_sessions(_sessions(spark, base), erp.job_operation)


def simultaneous_operator_sessions(spark: SparkSession, base: str) -> DataFrame:
    return oversight.simultaneous_operator_sessions(_sessions(spark, base))


def motor_outside_sessions(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    runs = signals.motor_run_intervals(erp.terminal_event, erp.center_device)
    return oversight.motor_outside_sessions(runs, _sessions(spark, base), erp.center_device)


def operator_utilization_daily(spark: SparkSession, base: str) -> DataFrame:
    erp = _erp(spark, base)
    runs = signals.motor_run_intervals(erp.terminal_event, erp.center_device)
    return oversight.operator_utilization_daily(runs, _sessions(spark, base), erp.employee)


def report_latency_daily(spark: SparkSession, base: str) -> DataFrame:
    return oversight.report_latency_daily(_sessions(spark, base), _erp(spark, base).terminal_booking)


def _union_sessions_view(s: DataFrame) -> DataFrame:
    seconds = F.when(F.col("profile") == "motor", F.col("motor_seconds")) \
        .otherwise(F.floor(F.col("elapsed_ms") / 1000).cast("long"))
    return s.select("device_id", "start_seq", "profile", "started_at", "ended_at", "outcome", "employee",
                    "work_center", seconds.alias("seconds"))


def assignment_snapshot_replay(spark: SparkSession, base: str) -> DataFrame:
    """Apply accepted reports day by day, publishing each day's snapshot."""
    erp = _erp(spark, base)
    d = ingest.ingest_decisions(ingest.parse_time_reports(erp.raw_report), erp, AS_OF)
    return snapshots.replay_days(erp.emp_assignment, d, output_dir(spark, "assignment_snapshots", base))


# ----------------------------------------------------------------- streaming

def _terminal_stream(spark: SparkSession, base: str, name: str) -> str:
    from .sources.tables import table_path
    from .streaming import terminal
    erp = _erp(spark, base)
    root = output_dir(spark, name, base)
    terminal.finish(spark, [table_path(spark, base, "terminal_event")], erp.center_device, root, AS_OF)
    return root


def stream_terminal_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Sessions emitted once by the continuous fold, after draining the stream."""
    from .streaming import terminal
    root = _terminal_stream(spark, base, "terminal_stream")
    s = sessions.with_timestamps(terminal.stream_sessions(spark, root).drop("batch"))
    seconds = F.when(F.col("profile") == "motor", F.col("motor_seconds")) \
        .otherwise(F.floor(F.col("elapsed_ms") / 1000).cast("long"))
    return s.select("device_id", "start_seq", "profile", "employee", "work_center", "started_at", "ended_at",
                    "outcome", seconds.alias("seconds"),
                    F.when(F.col("profile") == "motor", F.col("completed_quantity")).alias("completed_quantity"))


def stream_live_status(spark: SparkSession, base: str) -> DataFrame:
    """Each registered terminal's latest status from the continuous fold."""
    from .functions.exprs import hms
    from .streaming import terminal
    erp = _erp(spark, base)
    root = _terminal_stream(spark, base, "terminal_stream")
    st = terminal.stream_status(spark, root)
    reg = signals.device_profiles(erp.center_device).select("device_id").distinct()
    j = reg.join(st, "device_id", "left")
    secs = F.coalesce(F.col("seconds_so_far"), F.lit(0).cast("long"))
    return j.select("device_id", F.coalesce("state", F.lit("idle")).alias("state"), "start_seq", "employee",
                    "job_operations", F.coalesce("motor_on", F.lit(False)).alias("motor_on"),
                    secs.alias("seconds_so_far"), hms(secs).alias("display"))


def stream_center_motor_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Motor seconds per center and 15-minute window, appended once final."""
    from .streaming import terminal
    root = _terminal_stream(spark, base, "terminal_stream")
    return terminal.stream_windows(spark, root)


def center_motor_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the 15-minute motor windows (same definition as the stream)."""
    from .streaming import terminal
    erp = _erp(spark, base)
    runs = signals.motor_run_intervals(erp.terminal_event, erp.center_device).where(F.col("off_at").isNotNull())
    center = erp.center_device.select("device_id", F.col("work_center").alias("center"))
    r = runs.join(center, "device_id").select("center", F.unix_micros("on_at").alias("on_at"),
                                              F.unix_micros("off_at").alias("off_at"))
    return terminal.window_rows(terminal.motor_windows(r))


def stream_event_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Terminal events once each, from the stream's append-only sink."""
    from .sources.tables import table_path
    from .streaming import ledger as stream_ledger
    _erp(spark, base)
    root = output_dir(spark, "stream_event_dedup", base)
    return stream_ledger.dedup_events(spark, table_path(spark, base, "terminal_event"), root)


def stream_daily_center_report(spark: SparkSession, base: str) -> DataFrame:
    """The daily center report maintained per micro-batch of ledger rows."""
    from .sources.tables import table_path
    from .streaming import ledger as stream_ledger
    erp = _erp(spark, base)
    root = output_dir(spark, "stream_daily_center_report", base)
    out = stream_ledger.daily_report_stream(spark, table_path(spark, base, "time_ledger"), erp.work_center, root)
    return out.select("work_center", "day", "operators", "operations", "pieces", "motor_seconds", "total_hours",
                      "mean_hours", "last_activity")


def stream_time_report_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Report ingestion run per micro-batch; the decisions of every report."""
    from .sources.tables import table_path
    from .streaming import ledger as stream_ledger
    erp = _erp(spark, base)
    root = output_dir(spark, "stream_time_report_ingest", base)
    out = stream_ledger.ingest_stream(spark, table_path(spark, base, "raw_report"), erp, root, AS_OF)
    return out.select(*ingest.DECISION_COLUMNS)


# -------------------------------------------------------------------- orders

def advance_order_status(spark: SparkSession, base: str) -> DataFrame:
    """Operations and jobs moved on by the booked work, published with the changes for the ERP."""
    return order_plans.advance_order_status(_erp(spark, base), output_dir(spark, "advance_order_status", base), AS_OF)


def settle_order_hours(spark: SparkSession, base: str) -> DataFrame:
    """Booked hours split over the orders they were worked for, published with each order's total."""
    return order_plans.settle_order_hours(_erp(spark, base), output_dir(spark, "settle_order_hours", base))


def order_flow_between_centers(spark: SparkSession, base: str) -> DataFrame:
    return orders.order_flow_between_centers(_erp(spark, base))


# ------------------------------------------------------------------ planning

def run_hours_model(spark: SparkSession, base: str) -> DataFrame:
    return planning.run_hours_model(_erp(spark, base))


def session_hours_forecast(spark: SparkSession, base: str) -> DataFrame:
    return planning.session_hours_forecast(_erp(spark, base))


def order_completion_forecast(spark: SparkSession, base: str) -> DataFrame:
    return planning.order_completion_forecast(_erp(spark, base), AS_OF, FIRST_DAY, LAST_DAY)
