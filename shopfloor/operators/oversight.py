"""Checks of terminals, operators and bookings against each other over time.

Sessions are those of ``operators.sessions``; a session enables its machine in
[enabled_from, enabled_to).  Motor runs are those of ``operators.signals``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.asof import last_before
from ..functions.exprs import seconds_between, utc_day
from ..functions.intervals import gaps, overlaps
from .sessions import enabled_intervals, split_by_day

BOOKING_KEY = ["employee", "work_center", "job_operation"]


def _enabled(sessions: DataFrame) -> DataFrame:
    """Enabled intervals with their operator: ``device_id``, ``start_seq``, ``employee``, ``start``, ``end``."""
    return enabled_intervals(sessions, "employee").select(
        "device_id", "start_seq", "employee", F.col("enabled_from").alias("start"), F.col("enabled_to").alias("end"))


def _runs(runs: DataFrame) -> DataFrame:
    return runs.where("off_at is not null").select("device_id", "on_seq", F.col("on_at").alias("start"), F.col("off_at").alias("end"))


def simultaneous_operator_sessions(sessions: DataFrame) -> DataFrame:
    """Pairs of one operator's sessions that ran at the same time on different terminals.

    A wrongly picked name or hours booked twice show here.  Each pair appears once.
    """
    own = _enabled(sessions)
    pairs = overlaps(own, own, "employee").where("left.device_id < right.device_id")
    return pairs.select(
        F.col("left.device_id").alias("device_a"), F.col("left.start_seq").alias("start_seq_a"),
        F.col("right.device_id").alias("device_b"), F.col("right.start_seq").alias("start_seq_b"), "employee",
        F.col("start").alias("overlap_from"), F.col("end").alias("overlap_to"), seconds_between("start", "end").alias("overlap_seconds"))


def motor_outside_sessions(runs: DataFrame, sessions: DataFrame, devices: DataFrame) -> DataFrame:
    """Stretches of motor runs in which no session enabled the terminal's machine.

    The terminal's interlock should have prevented them.  A session that was
    never stopped enables its machine for good.
    """
    runs = _runs(runs)
    last = runs.agg(F.max("end")).first()[0]
    enabled = _enabled(sessions).withColumn("end", F.coalesce("end", F.lit(last).cast("timestamp")))
    shared = overlaps(runs, enabled, "device_id").groupBy("device_id", F.col("left.on_seq").alias("on_seq")) \
        .agg(F.collect_list(F.struct("start", "end")).alias("covers"))
    free = gaps(runs.join(shared, ["device_id", "on_seq"], "left"), "start", "end", "covers")
    center = devices.select("device_id", "work_center")
    return free.join(center, "device_id").select(
        "device_id", F.col("start").alias("from_at"), F.col("end").alias("to_at"), "on_seq", "work_center",
        seconds_between("start", "end").alias("seconds"))


def operator_utilization_daily(runs: DataFrame, sessions: DataFrame, employees: DataFrame) -> DataFrame:
    """Per operator and UTC day: how much of the time their sessions enabled a machine its motor ran.

    Sessions without an operator form rows with a null one.
    """
    enabled = _enabled(sessions)
    ran = overlaps(enabled, _runs(runs), "device_id").select(F.col("left.employee").alias("employee"), "start", "end")
    seconds = split_by_day(enabled, "start", "end").select("employee", "day", F.col("_secs").alias("enabled"), F.lit(0.0).alias("motor")) \
        .unionByName(split_by_day(ran, "start", "end").select("employee", "day", F.lit(0.0).alias("enabled"), F.col("_secs").alias("motor")))
    daily = seconds.groupBy("employee", "day").agg(F.sum("motor").alias("motor_seconds"), F.sum("enabled").alias("enabled_seconds"))
    names = employees.select("employee", F.concat("first_name", F.lit(" "), "last_name").alias("full_name")).dropDuplicates(["employee"])
    # Sums of the same seconds in another order may differ in the last digit.
    share = F.least(F.col("motor_seconds") / F.col("enabled_seconds"), F.lit(1.0))
    return daily.join(names, "employee", "left").select(
        "employee", "day", "full_name", "motor_seconds", "enabled_seconds", share.alias("utilization"))


def report_latency_daily(sessions: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per terminal and UTC day: how long after a session's end its ledger row was written, and how many have none.

    A ledger row books the session of its operator, work center and first
    operation that ended last before it; of several rows for one session, the
    first counts.
    """
    finished = F.when(F.col("profile") == "motor", F.col("outcome") == "submitted").otherwise(F.col("outcome") == "closed")
    ended = sessions.where(finished).select(
        "device_id", "ended_at", "employee", "work_center", F.get("job_operations", F.lit(0)).alias("job_operation"))
    rows = bookings.select(*BOOKING_KEY, "record_date").dropna()
    booked = last_before(rows, ended.withColumn("time", F.col("ended_at")), BOOKING_KEY, "record_date", "ended_at") \
        .groupBy(*BOOKING_KEY, "ended_at").agg(F.min("record_date").alias("booked_at"))
    delay = seconds_between("ended_at", "booked_at")
    return ended.join(booked, [*BOOKING_KEY, "ended_at"], "left").groupBy("device_id", utc_day("ended_at").alias("day")).agg(
        F.count("*").alias("sessions"), F.count("booked_at").alias("booked"),
        F.avg(delay).alias("mean_delay_seconds"), F.max(delay).alias("max_delay_seconds"))
