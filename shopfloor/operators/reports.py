"""Reports over the time ledger: daily center performance, session lists,
operator summaries, booked against estimated hours, and progress."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import utc_day, utc_day_start, utc_time_of_day
from ..functions.ordering import numbered
from ..sources.tables import Erp
from . import dispatch


def _day_lit(day: dt.date | str) -> Column:
    return F.lit(day if isinstance(day, str) else day.isoformat()).cast("date")


def _mean(c: str) -> Column:
    return F.sum(c).cast("double") / F.count(c)


def ledger_day_measures(ledger: DataFrame) -> DataFrame:
    """Per (work_center, UTC day): distinct operators and operations, pieces,
    motor seconds, hours, mean hours per row and last activity.

    Partial aggregation runs before the shuffle, so a busy center costs only
    its distinct (employee, operation) values per day in the exchange.
    """
    return (ledger.withColumn("day", utc_day("record_date"))
            .groupBy("work_center", "day").agg(
                F.count_distinct("employee").alias("operators"),
                F.count_distinct("job_operation").alias("operations"),
                F.sum("completed_quantity").cast("long").alias("pieces"),
                F.sum("motor_time_seconds").cast("long").alias("motor_seconds"),
                F.sum("actual_run_hrs").cast("decimal(20,4)").alias("total_hours"),
                _mean("actual_run_hrs").alias("mean_hours"),
                F.max("record_date").alias("last_activity")))


def daily_center_report(erp: Erp, first_day: str, last_day: str) -> DataFrame:
    """Per active work center and UTC day in [first_day, last_day], idle days kept.

    The center x day spine is generated per center (no join), then the ledger's
    pre-aggregated day measures are joined on (work_center, day).
    """
    days = erp.work_center.where(F.col("active") == F.lit(True)).select(
        "work_center",
        F.explode(F.sequence(_day_lit(first_day), _day_lit(last_day), F.expr("INTERVAL 1 DAY")))
        .alias("day"))
    ledger = erp.time_ledger.where(
        (F.col("record_date") >= utc_day_start(_day_lit(first_day)))
        & (F.col("record_date") < utc_day_start(F.date_add(_day_lit(last_day), 1))))
    m = ledger_day_measures(ledger)
    j = days.join(m, ["work_center", "day"], "left")
    return j.select(
        "work_center", "day",
        F.coalesce("operators", F.lit(0).cast("long")).alias("operators"),
        F.coalesce("operations", F.lit(0).cast("long")).alias("operations"),
        "pieces", "motor_seconds", "total_hours", "mean_hours", "last_activity")


def time_history(erp: Erp, day: str) -> DataFrame:
    """Ledger entries booked on one UTC day, newest first (position 1)."""
    d = _day_lit(day)
    rows = erp.time_ledger.where(
        (F.col("record_date") >= utc_day_start(d)) & (F.col("record_date") < utc_day_start(F.date_add(d, 1)))
    ).select("record_id", "employee", "job", "job_operation", "actual_run_hrs", "record_date",
             d.alias("record_day"))
    return numbered(rows, [], [F.col("record_date").desc_nulls_last(), F.col("record_id").desc_nulls_last()])


def production_sessions(erp: Erp) -> DataFrame:
    """Ledger sessions of known employees with full name, UTC date and time of day."""
    emp = erp.employee.select("employee", "first_name", "last_name")
    j = erp.time_ledger.join(emp, "employee", "inner")
    return j.select(
        "record_id", "employee",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "job", "job_operation", "work_center", "order_quantity", "completed_quantity",
        "motor_time_seconds", "actual_run_hrs", "status", "record_date",
        utc_day("record_date").alias("session_date"),
        utc_time_of_day("record_date").alias("session_time"))


def latest_sessions(erp: Erp, n: int = 10) -> DataFrame:
    """The n newest production sessions (a distributed top-k, then ranked)."""
    top = production_sessions(erp).orderBy(F.col("record_date").desc_nulls_last(),
                                           F.col("record_id").desc()).limit(n)
    w = Window.orderBy(F.col("record_date").desc_nulls_last(), F.col("record_id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "record_id", "full_name",
                      "work_center", "job_operation", "actual_run_hrs", "session_date", "session_time")


def latest_sessions_per_center(erp: Erp, n: int = 10) -> DataFrame:
    """The n newest production sessions of each work center.

    ``row_number() <= n`` lets Spark keep only n rows per center on each map
    task before the shuffle, so a busy center ships n rows per task.
    """
    w = Window.partitionBy("work_center").orderBy(F.col("record_date").desc_nulls_last(),
                                                  F.col("record_id").desc())
    ranked = production_sessions(erp).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "work_center", "rank", "record_id", "full_name", "job_operation", "actual_run_hrs", "session_date")


def center_staffing_performance(erp: Erp, day: str) -> DataFrame:
    """Per active center: staffing from active assignments and one day's hours.

    ``total_hours_today`` keeps the original view's inflation: the day's hours
    times the number of active assignment rows (or 1).  ``booked_hours`` is
    the true sum.  Both sides are aggregated before joining to the centers.
    """
    d = _day_lit(day)
    a = erp.emp_assignment.where(F.col("status").isin(dispatch.ACTIVE_ASSIGNMENT)).groupBy("work_center").agg(
        F.count_distinct("employee").alias("active_employees"),
        F.count_distinct("job_operation").alias("operations_in_progress"),
        F.count(F.lit(1)).alias("_a_rows"))
    lg = erp.time_ledger.where(
        (F.col("record_date") >= utc_day_start(d)) & (F.col("record_date") < utc_day_start(F.date_add(d, 1)))
    ).groupBy("work_center").agg(
        _mean("actual_run_hrs").alias("avg_actual_hours"),
        F.max("record_date").alias("last_activity"),
        F.sum("actual_run_hrs").cast("decimal(20,4)").alias("booked_hours"))
    c = erp.work_center.where(F.col("active") == F.lit(True)).select("work_center", "description")
    j = c.join(a, "work_center", "left").join(lg, "work_center", "left")
    factor = F.coalesce(F.col("_a_rows"), F.lit(1)).cast("decimal(20,0)")
    return j.select(
        "work_center", "description",
        F.coalesce("active_employees", F.lit(0).cast("long")).alias("active_employees"),
        F.coalesce("operations_in_progress", F.lit(0).cast("long")).alias("operations_in_progress"),
        "avg_actual_hours", "last_activity",
        (F.col("booked_hours") * factor).cast("decimal(30,4)").alias("total_hours_today"),
        "booked_hours")


def operator_summary(erp: Erp) -> DataFrame:
    """Per day, center and operator full name: sessions, pieces and motor hours."""
    ps = production_sessions(erp)
    return ps.groupBy("session_date", "work_center", "full_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("completed_quantity").cast("long").alias("pieces"),
        (F.sum("motor_time_seconds").cast("double") / 3600.0).alias("motor_hours"))


def _ledger_by_operation(erp: Erp) -> DataFrame:
    """Booked hours, pieces and rows per operation (pre-aggregated ledger)."""
    return erp.time_ledger.groupBy("job_operation").agg(
        F.sum("actual_run_hrs").alias("_booked"),
        F.sum("completed_quantity").cast("long").alias("_pieces"))


def hours_vs_estimate(erp: Erp) -> DataFrame:
    """Booked against estimated hours per work center and task (any status)."""
    groups = erp.op_group.select(F.col("op_group").alias("_g"))
    ops = erp.job_operation.join(groups, erp.job_operation["op_group"] == groups["_g"], "left")
    ops = ops.select("job_operation", "work_center", "est_run_hrs",
                     F.coalesce(F.col("_g"), F.col("job_operation")).alias("task_id"))
    j = ops.join(_ledger_by_operation(erp), "job_operation", "left")
    t = j.groupBy("work_center", "task_id").agg(
        F.sum("est_run_hrs").cast("decimal(20,2)").alias("est_hours"),
        F.coalesce(F.sum("_booked"), F.lit(0)).cast("decimal(20,4)").alias("booked_hours"))
    return t.select(
        "work_center", "task_id", "est_hours", "booked_hours",
        (F.col("booked_hours") - F.col("est_hours")).cast("decimal(21,4)").alias("difference"),
        F.when(F.col("est_hours") != 0, F.col("booked_hours").cast("double") / F.col("est_hours").cast("double"))
        .alias("ratio"))


def task_progress(erp: Erp) -> DataFrame:
    """Pieces booked against each open task's target quantity."""
    rows = dispatch._task_rows(erp, "listed")
    j = rows.join(_ledger_by_operation(erp), "job_operation", "left")
    t = j.groupBy("work_center", "task_id", "name", "es_grupo").agg(
        F.sum(F.col("order_quantity").cast("long")).alias("target"),
        F.coalesce(F.sum("_pieces"), F.lit(0).cast("long")).alias("pieces_booked"))
    return t.select("work_center", "task_id", "name", "es_grupo", "target", "pieces_booked",
                    F.when(F.col("target") != 0, F.col("pieces_booked").cast("double") / F.col("target"))
                    .alias("progress"))


def job_progress(erp: Erp) -> DataFrame:
    """Per job: operations, complete ones, estimated and booked hours, pieces."""
    ops = erp.job_operation.join(_ledger_by_operation(erp), "job_operation", "left")
    per_job = ops.groupBy("job").agg(
        F.count(F.lit(1)).alias("operations"),
        F.sum(F.when(F.col("operation_status") == F.lit("Complete"), 1).otherwise(0)).cast("long").alias("complete"),
        F.sum("est_run_hrs").alias("est_hours"),
        F.sum("_booked").alias("booked_hours"),
        F.sum("_pieces").alias("pieces_booked"))
    j = erp.job.select("job", "job_status").join(per_job, "job", "left")
    return j.select(
        "job", "job_status",
        F.coalesce("operations", F.lit(0).cast("long")).alias("operations"),
        F.coalesce("complete", F.lit(0).cast("long")).alias("complete"),
        F.coalesce("est_hours", F.lit(0)).cast("decimal(20,2)").alias("est_hours"),
        F.coalesce("booked_hours", F.lit(0)).cast("decimal(20,4)").alias("booked_hours"),
        F.coalesce("pieces_booked", F.lit(0)).cast("long").alias("pieces_booked"))


def operator_center_hours(erp: Erp) -> DataFrame:
    """Booked hours per employee and center, report-API and terminal rows apart."""
    api = F.col("motor_time_seconds").isNull()
    zero = F.lit(0).cast("decimal(10,4)")
    return erp.time_ledger.groupBy("employee", "work_center").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(api, F.col("actual_run_hrs")).otherwise(zero)).cast("decimal(20,4)").alias("api_hours"),
        F.sum(F.when(~api, F.col("actual_run_hrs")).otherwise(zero)).cast("decimal(20,4)").alias("terminal_hours"))


def approx_session_hours_quantiles(erp: Erp, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of booked hours per work center.

    ``percentile_approx`` keeps a mergeable quantile summary per center, so
    the shuffle carries summaries, not rows; each answer is an actual value
    within about 1/accuracy of the requested rank.
    """
    q = F.percentile_approx(F.col("actual_run_hrs").cast("double"), [0.5, 0.9, 0.99], accuracy)
    t = erp.time_ledger.groupBy("work_center").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return t.select("work_center", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_distinct_operators_daily(erp: Erp, lg_k: int = 14) -> DataFrame:
    """Approximate distinct operators per work center and UTC day.

    An HLL sketch per cell: exact-looking for a handful of operators (the
    sketch keeps the values' hashes until it fills), about 0.8 % relative
    error at lg_k = 14, and mergeable across days or centers.
    """
    t = erp.time_ledger.withColumn("day", utc_day("record_date")).groupBy("work_center", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_agg("employee", lg_k).alias("_sk"))
    return t.select("work_center", "day", "rows",
                    F.round(F.hll_sketch_estimate("_sk")).cast("long").alias("operators"))


def shift_hours_by_center(erp: Erp) -> DataFrame:
    """Booked hours per work center and employee shift, within and outside the shift's times.

    A shift whose end isn't after its start crosses midnight.  Rows whose
    employee or shift is unknown are kept under a NULL shift.
    """
    clock = F.date_format("record_date", "HH:mm:ss")
    valid = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"
    start, end = (F.when(F.col(c).rlike(valid), F.col(c)) for c in ("start_time", "end_time"))
    inside = F.when(start < end, (clock >= start) & (clock < end)).otherwise((clock >= start) | (clock < end))
    inside = F.when(start.isNotNull() & end.isNotNull(), inside)
    shifts = erp.work_shift.select("shift", "shift_name", "start_time", "end_time").dropDuplicates(["shift"])
    people = erp.employee.select("employee", "shift").dropDuplicates(["employee"]).join(shifts, "shift")
    hours = F.col("actual_run_hrs")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, hours)), F.lit(0)).cast("decimal(20,4)")

    return (erp.time_ledger.select("work_center", "employee", "record_date", "actual_run_hrs")
            .join(people, "employee", "left").groupBy("work_center", "shift", "shift_name").agg(
                F.count("*").alias("sessions"), total(F.lit(True)).alias("booked_hours"),
                total(inside).alias("in_shift_hours"), total(~inside).alias("outside_hours")))
