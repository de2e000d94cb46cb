"""Terminal sessions from the event stream, and the reports built on them.

Level changes come from ``signals`` (window functions in the JVM); key events
and changes of one device then go through ``fold.DeviceFold`` with
``applyInPandas``, one Arrow batch per device.  Everything after the fold
(time reports, expiries, utilisation by day, reconciliation with the ledger)
is DataFrame code again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
)

from ..functions.exprs import hms, seconds_between, utc_day, utc_day_start, whole_seconds_between
import sys
import warnings

from ..session import shared_dir, ship_by_value
from . import fold as _fold_module
from . import signals
from .fold import STATE_FIELDS, WORK_FIELDS, DeviceFold, DeviceState, state_from_row, state_row

ship_by_value(_fold_module, sys.modules[__name__])

KEY_KINDS = ["start", "stop", "submit", "qty_up", "qty_down"]

_S, _L, _I, _A = StringType(), LongType(), IntegerType(), ArrayType(StringType())

SESSION_SCHEMA = StructType([
    StructField("device_id", _S), StructField("profile", _S), StructField("start_seq", _L),
    StructField("started_at", _L), StructField("stopped_at", _L), StructField("ended_at", _L),
    StructField("motor_from", _L), StructField("outcome", _S), StructField("elapsed_ms", _L),
    StructField("motor_seconds", _L), StructField("ups", _I), StructField("downs", _I),
    StructField("completed_quantity", _I), StructField("employee", _S), StructField("work_center", _S),
    StructField("jobs", _A), StructField("job_operations", _A), StructField("op_group", _S),
    StructField("part_number", _S), StructField("order_quantity", _I),
])

_STATE_TYPES = {
    "profile": _S, "state": _S, "level": BooleanType(), "on_at": _L, "start_seq": _L, "started_at": _L,
    "employee": _S, "work_center": _S, "jobs": _A, "job_operations": _A, "op_group": _S, "part_number": _S,
    "order_quantity": _I, "clock": _L, "motor_s": _L, "stopped_at": _L, "ups": _I, "downs": _I, "qty": _I,
    "rd_level": BooleanType(), "rd_first": _L, "rd_qual": _I,
}
STATE_SCHEMA = StructType([StructField("device_id", _S)] + [StructField(k, _STATE_TYPES[k]) for k in STATE_FIELDS])

STATUS_SCHEMA = StructType([
    StructField("device_id", _S), StructField("state", _S), StructField("start_seq", _L),
    StructField("employee", _S), StructField("job_operations", _A), StructField("motor_on", BooleanType()),
    StructField("seconds_so_far", _L),
])

TS_COLUMNS = ["started_at", "stopped_at", "ended_at", "motor_from"]


# ---------------------------------------------------------------- fold input

def fold_input(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Key events and acted-on level changes of registered terminals, one row each."""
    prof = signals.device_profiles(devices).select("device_id", "profile")
    keys = (signals.by_device(events.where(F.col("kind").isin(KEY_KINDS))
                              .select("device_id", "seq", "ts", "kind", *WORK_FIELDS))
            .join(prof, "device_id", "inner")
            .select("device_id", "profile", F.unix_micros("ts").alias("ts_us"), "seq", "kind",
                    *WORK_FIELDS))
    changes = signals.level_changes(events, devices) \
        .join(prof, "device_id", "inner").select(
        "device_id", "profile", F.unix_micros("changed_at").alias("ts_us"), "seq",
        F.when(F.col("level"), F.lit("on")).otherwise(F.lit("off")).alias("kind"),
        *[F.lit(None).cast(SESSION_SCHEMA[c].dataType).alias(c) for c in WORK_FIELDS])
    return keys.unionByName(changes)


def _work(row) -> dict:
    w = {}
    for k in WORK_FIELDS:
        v = getattr(row, k)
        if k in ("jobs", "job_operations"):
            v = None if v is None else [str(x) for x in v]
        elif k == "order_quantity":
            v = None if v is None or pd.isna(v) else int(v)
        elif v is not None and not isinstance(v, str) and pd.isna(v):
            v = None
        w[k] = v
    return w


def _run(fold: DeviceFold, pdf: pd.DataFrame) -> None:
    pdf = pdf.sort_values(["ts_us", "seq"], kind="mergesort")
    has_level = "level" in pdf.columns
    for r in pdf.itertuples(index=False):
        fold.step(r.kind, int(r.ts_us), int(r.seq), _work(r) if r.kind == "start" else None,
                  bool(r.level) if has_level and r.kind == "reading" else None)


def _sessions_frame(device_id: str, rows: list) -> pd.DataFrame:
    cols = [f.name for f in SESSION_SCHEMA.fields]
    if not rows:
        return pd.DataFrame({c: pd.Series([], dtype=object) for c in cols})
    df = pd.DataFrame(rows)
    df["device_id"] = device_id
    for c in ("start_seq", "started_at", "stopped_at", "ended_at", "motor_from", "elapsed_ms", "motor_seconds"):
        df[c] = df[c].astype("Int64")
    for c in ("ups", "downs", "completed_quantity", "order_quantity"):
        df[c] = df[c].astype("Int32")
    return df[cols]


def _fold_devices(close_open_run: bool):
    def fold_device(pdf: pd.DataFrame) -> pd.DataFrame:
        fold = DeviceFold(DeviceState(profile=pdf["profile"].iloc[0]), close_open_run=close_open_run)
        _run(fold, pdf)
        fold.finish()
        return _sessions_frame(pdf["device_id"].iloc[0], fold.out)
    return fold_device


def with_timestamps(df: DataFrame) -> DataFrame:
    return df.select(*[F.timestamp_micros(c).alias(c) if c in TS_COLUMNS else F.col(c) for c in df.columns])


def all_sessions(events: DataFrame, devices: DataFrame, close_open_run: bool = False) -> DataFrame:
    """Every session of every registered terminal (both profiles), whole history.

    ``close_open_run`` makes a motor run still on at a motor-time stop count
    up to the stop (by default it counts nothing).

    The result is checkpointed to the shared folder: reports join sessions
    with things derived from the same sessions, and the fold should run once
    for all of them (a plan that evaluates the pandas fold twice and joins
    the two results is not reliable).
    """
    shared_dir(events.sparkSession)
    folded = fold_input(events, devices).groupBy("device_id").applyInPandas(
        _fold_devices(close_open_run), SESSION_SCHEMA)
    return with_timestamps(folded.checkpoint(eager=True))


MOTOR_SESSION_COLUMNS = ["device_id", "start_seq", "started_at", "stopped_at", "ended_at", "outcome", "employee",
                         "work_center", "jobs", "job_operations", "op_group", "order_quantity", "motor_seconds",
                         "completed_quantity"]
ELAPSED_SESSION_COLUMNS = ["device_id", "start_seq", "started_at", "motor_from", "ended_at", "outcome", "employee",
                           "work_center", "jobs", "job_operations", "op_group", "part_number", "elapsed_ms"]


def motor_time_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("profile") == "motor").select(*MOTOR_SESSION_COLUMNS)


def elapsed_time_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("profile") == "elapsed").select(*ELAPSED_SESSION_COLUMNS)


def completed_quantity(sessions: DataFrame) -> DataFrame:
    """Pieces entered per motor-time session: accepted ups and downs, final count."""
    return sessions.where(F.col("profile") == "motor").select(
        "device_id", "start_seq", "ups", "downs", "completed_quantity")


def expired_sessions(sessions: DataFrame) -> DataFrame:
    """Elapsed-time sessions that timed out, with the time the terminal discarded."""
    return sessions.where((F.col("profile") == "elapsed") & (F.col("outcome") == "timeout")).select(
        "device_id", "start_seq", "started_at", F.col("ended_at").alias("expired_at"), "employee", "work_center",
        F.col("elapsed_ms").alias("discarded_ms"),
        (F.col("elapsed_ms").cast("double") / 3_600_000.0).alias("discarded_hours"))


def enabled_intervals(sessions: DataFrame, *others: str) -> DataFrame:
    """When each terminal let its machine run: start to stop (or timeout), with any ``others`` of the session's columns."""
    to = F.when(F.col("profile") == "motor", F.col("stopped_at")).otherwise(F.col("ended_at"))
    return sessions.select(
        "device_id", "start_seq", "profile", F.col("started_at").alias("enabled_from"), to.alias("enabled_to"),
        whole_seconds_between("started_at", to).alias("enabled_seconds"), *others)


def _report_json(employee: Column, job: Column, op: Column, group: Column, center: Column, part: Column,
                 hours: Column, stamp: Column) -> Column:
    return F.to_json(F.struct(
        employee.alias("Employee"), job.alias("Job"), op.alias("Job_Operation"), group.alias("Op_Group"),
        center.alias("Work_Center"), part.alias("Part_Number"), hours.alias("Actual_Run_Hrs"),
        F.lit("Completed").alias("Status"), stamp.alias("Timestamp")), {"ignoreNullFields": "false"})


def time_report_payloads(sessions: DataFrame) -> DataFrame:
    """The nine-field JSON time report of each closed elapsed-time session.

    Timestamp is the session's end in milliseconds since the epoch (the
    device's clock in the terminal's report).
    """
    closed = sessions.where((F.col("profile") == "elapsed") & (F.col("outcome") == "closed"))
    hours = F.col("elapsed_ms").cast("double") / 3_600_000.0
    job, op = F.get(F.col("jobs"), 0), F.get(F.col("job_operations"), 0)
    stamp = F.floor(F.unix_micros("ended_at") / 1000).cast("long")
    return closed.select(
        "device_id", "start_seq",
        _report_json(F.col("employee"), job, op, F.col("op_group"), F.col("work_center"), F.col("part_number"),
                     hours, stamp).alias("report"),
        "employee", job.alias("job"), op.alias("job_operation"), "op_group", "work_center", "part_number",
        hours.alias("actual_run_hrs"), F.lit("Completed").alias("status"), "ended_at")


# --------------------------------------------------------------- live status

def _status_device(as_of: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        fold = DeviceFold(DeviceState(profile=pdf["profile"].iloc[0]))
        _run(fold, pdf)
        st = fold.status(as_of)
        st["device_id"] = pdf["device_id"].iloc[0]
        out = pd.DataFrame([st])
        out["start_seq"] = out["start_seq"].astype("Int64")
        return out[[f.name for f in STATUS_SCHEMA.fields]]
    return run


def live_terminal_status(events: DataFrame, devices: DataFrame, as_of: str) -> DataFrame:
    """What each registered terminal shows at ``as_of``: state, operator, task,
    motor level and time so far (with its HH:MM:SS display)."""
    spark = events.sparkSession
    as_of_us = spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]
    cut = events.where(F.col("ts") <= F.lit(as_of).cast("timestamp"))
    st = fold_input(cut, devices).groupBy("device_id").applyInPandas(_status_device(as_of_us), STATUS_SCHEMA)
    reg = signals.device_profiles(devices).select("device_id").distinct()
    j = reg.join(st, "device_id", "left")
    secs = F.coalesce(F.col("seconds_so_far"), F.lit(0).cast("long"))
    return j.select(
        "device_id", F.coalesce(F.col("state"), F.lit("idle")).alias("state"), "start_seq", "employee",
        "job_operations", F.coalesce(F.col("motor_on"), F.lit(False)).alias("motor_on"),
        secs.alias("seconds_so_far"), hms(secs).alias("display"))


# ----------------------------------------------------------- day carry-over

def raw_fold_input(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Key events and raw readings of registered terminals (for folds that
    debounce inside the state machine: day by day, or streaming)."""
    prof = signals.device_profiles(devices).select("device_id", "profile")
    ev = events.where(F.col("kind").isin(KEY_KINDS) | ((F.col("kind") == "signal") & F.col("level").isNotNull()))
    return ev.join(prof, "device_id", "inner").select(
        "device_id", "profile", F.unix_micros("ts").alias("ts_us"), "seq",
        F.when(F.col("kind") == "signal", F.lit("reading")).otherwise(F.col("kind")).alias("kind"),
        "level", *WORK_FIELDS)


def _state_frame(rows: list[dict]) -> pd.DataFrame:
    cols = [f.name for f in STATE_SCHEMA.fields]
    df = pd.DataFrame(rows, columns=cols)
    for c in cols:
        t = _STATE_TYPES.get(c)
        if isinstance(t, LongType):
            df[c] = df[c].astype("Int64")
        elif isinstance(t, IntegerType):
            df[c] = df[c].astype("Int32")
        elif isinstance(t, BooleanType):
            df[c] = df[c].astype("boolean")
    return df


def _clean(v):
    if v is None:
        return None
    if isinstance(v, float) and pd.isna(v):
        return None
    if v is pd.NA:
        return None
    return v


def fold_day(day_events: DataFrame, carried: DataFrame) -> DataFrame:
    """Fold one day's raw events from each device's carried state.

    Returns rows of ``CARRY_SCHEMA``: sessions that ended during the day
    (``kind='session'``) and every device's state at the day's end
    (``kind='state'``); devices without events keep their state.
    """
    def run(key, ev: pd.DataFrame, st: pd.DataFrame) -> pd.DataFrame:
        device_id = key[0]
        if len(st):
            state = state_from_row({k: _clean(v) for k, v in st.iloc[0].to_dict().items()})
        else:
            state = DeviceState(profile=ev["profile"].iloc[0])
        fold = DeviceFold(state)
        if len(ev):
            _run(fold, ev)
        sess = _sessions_frame(device_id, fold.out)
        sess.insert(0, "kind", "session")
        row = state_row(fold.st)
        row["device_id"] = device_id
        stf = _state_frame([row])
        stf.insert(0, "kind", "state")
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", FutureWarning)
            out = pd.concat([sess, stf], ignore_index=True)
        return out[[f.name for f in CARRY_SCHEMA.fields]]

    return day_events.groupBy("device_id").cogroup(carried.groupBy("device_id")).applyInPandas(run, CARRY_SCHEMA)


_SESSION_NAMES = {f.name for f in SESSION_SCHEMA.fields}
CARRY_SCHEMA = StructType([StructField("kind", _S)] + SESSION_SCHEMA.fields + [
    f for f in STATE_SCHEMA.fields if f.name not in _SESSION_NAMES])


def finish_states(carried: DataFrame) -> DataFrame:
    """Close what is still open at the end of input (elapsed-time timeouts and
    open motor-time sessions), as the whole-history fold does."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        frames = []
        for rec in pdf.to_dict("records"):
            fold = DeviceFold(state_from_row({k: _clean(v) for k, v in rec.items()}))
            fold.finish()
            frames.append(_sessions_frame(rec["device_id"], fold.out))
        frames = [f for f in frames if len(f)]
        return pd.concat(frames, ignore_index=True) if frames else _sessions_frame("", [])
    return carried.groupBy("device_id").applyInPandas(run, SESSION_SCHEMA)


# -------------------------------------------------------- per-day reporting

def split_by_day(df: DataFrame, start: str, end: str) -> DataFrame:
    """One row per UTC day an interval [start, end) touches, with the seconds
    (microsecond precision) of the interval inside that day."""
    x = df.where(F.col(end).isNotNull() & (F.col(end) > F.col(start))).withColumn(
        "day", F.explode(F.sequence(utc_day(start), utc_day(F.col(end) - F.expr("INTERVAL 1 MICROSECOND")))))
    lo = F.greatest(F.col(start), utc_day_start("day"))
    hi = F.least(F.col(end), utc_day_start(F.date_add("day", 1)))
    return x.withColumn("_secs", seconds_between(lo, hi))


def motor_utilization_daily(runs: DataFrame, sessions: DataFrame, devices: DataFrame) -> DataFrame:
    """Per work center and UTC day: motor-on seconds against enabled seconds."""
    center = devices.select("device_id", F.col("work_center").alias("center"))
    motor = split_by_day(runs, "on_at", "off_at").join(center, "device_id", "inner") \
        .groupBy(F.col("center").alias("work_center"), "day").agg(F.sum("_secs").alias("motor_seconds"))
    enabled = split_by_day(enabled_intervals(sessions), "enabled_from", "enabled_to").join(
        center, "device_id", "inner").groupBy(F.col("center").alias("work_center"), "day") \
        .agg(F.sum("_secs").alias("enabled_seconds"))
    j = motor.join(enabled, ["work_center", "day"], "full")
    m = F.coalesce("motor_seconds", F.lit(0.0))
    e = F.coalesce("enabled_seconds", F.lit(0.0))
    return j.select("work_center", "day", m.alias("motor_seconds"), e.alias("enabled_seconds"),
                    F.when(e != 0, m / e).alias("utilization")).where((m > 0) | (e > 0))


def session_ledger_reconciliation(sessions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Submitted motor-time sessions against terminal bookings per center and day."""
    s = sessions.where((F.col("profile") == "motor") & (F.col("outcome") == "submitted")).groupBy(
        "work_center", utc_day("ended_at").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), (F.sum("motor_seconds").cast("double") / 3600.0).alias("session_hours"))
    b = ledger.where(F.col("motor_time_seconds").isNotNull()).groupBy(
        "work_center", utc_day("record_date").alias("day")).agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("actual_run_hrs").cast("double").alias("booked_hours"))
    j = s.join(b, ["work_center", "day"], "full")
    sh = F.coalesce("session_hours", F.lit(0.0))
    bh = F.coalesce("booked_hours", F.lit(0.0))
    return j.select("work_center", "day", F.coalesce("sessions", F.lit(0).cast("long")).alias("sessions"),
                    sh.alias("session_hours"), F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"),
                    bh.alias("booked_hours"), (sh - bh).alias("difference_hours"))


def timed_out_hours_daily(sessions: DataFrame) -> DataFrame:
    """Per center and UTC start day: sessions lost to the timeout and their hours."""
    e = expired_sessions(sessions)
    return e.groupBy("work_center", utc_day("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("timeouts"), F.sum("discarded_hours").alias("discarded_hours"),
        F.sum((F.col("discarded_ms") == 0).cast("long")).alias("never_ran"))


def off_center_sessions(sessions: DataFrame, operations: DataFrame) -> DataFrame:
    """Session operations that do not exist or belong to another work center."""
    x = sessions.select("device_id", "start_seq", F.col("work_center").alias("session_center"),
                        F.explode(F.array_distinct(F.array_compact("job_operations"))).alias("job_operation"))
    ops = operations.select("job_operation", F.col("work_center").alias("operation_center"))
    j = x.join(ops, "job_operation", "left")
    problem = F.when(F.col("operation_center").isNull(), F.lit("unknown_operation")) \
        .when(F.col("operation_center") != F.col("session_center"), F.lit("other_center"))
    return j.select("device_id", "start_seq", "job_operation", problem.alias("problem"), "session_center",
                    "operation_center").where(F.col("problem").isNotNull())


def unrecorded_sessions(sessions: DataFrame, ledger: DataFrame, within_minutes: int = 10) -> DataFrame:
    """Closed elapsed-time sessions with no ledger row for the same employee,
    first operation and center recorded within ``within_minutes`` after the end.

    An equi-join on (employee, operation, center) with the time window as an
    extra condition, written as a left anti join.
    """
    p = time_report_payloads(sessions)
    lg = ledger.select(F.col("employee").alias("_e"), F.col("job_operation").alias("_o"),
                       F.col("work_center").alias("_c"), F.col("record_date").alias("_t"))
    cond = ((p["employee"] == lg["_e"]) & (p["job_operation"] == lg["_o"]) & (p["work_center"] == lg["_c"])
            & (lg["_t"] >= p["ended_at"])
            & (lg["_t"] <= p["ended_at"] + F.expr(f"INTERVAL {int(within_minutes)} MINUTES")))
    return p.join(lg, cond, "left_anti").select(
        "device_id", "start_seq", "employee", "job_operation", "work_center", "ended_at", "report")
