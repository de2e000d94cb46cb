"""Sessions, motor runs and bookings held against each other, compared with plain loops over all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shopfloor import queries
from shopfloor.functions.asof import last_before
from shopfloor.functions.intervals import overlaps
from shopfloor.operators import oversight, sessions, signals
from shopfloor.sources.tables import Erp

DAY0 = dt.datetime(2026, 2, 1)
SESSION = ("device_id string, start_seq long, profile string, outcome string, employee string, work_center string, "
           "job_operations array<string>, started_at timestamp, stopped_at timestamp, ended_at timestamp")


def at(hours: float) -> dt.datetime:
    return DAY0 + dt.timedelta(hours=hours)


def seconds(a, b) -> float:
    return (b - a) / dt.timedelta(seconds=1)


def made_up_sessions(spark, n: int = 120):
    """Random sessions: mostly short, some of months, some without operator or end, on few terminals."""
    rng = random.Random(1)
    rows = []
    for k in range(n):
        start = rng.choice([rng.uniform(0, 900), 24.0 * rng.randint(0, 30)])
        end = start + rng.choice([0, 0.2, 3, 3, 30, 4000])
        ended = None if rng.random() < 0.1 else at(end)
        rows.append((f"d{k % 7}", k, rng.choice(["motor", "elapsed"]), rng.choice(["submitted", "closed", "timeout"]), rng.choice(["anna", "ben", None]),
                     rng.choice(["w1", "w2"]), rng.choice([["o1", "o2"], ["o2"], [], None]), at(start), ended, ended))
    return spark.createDataFrame(rows, SESSION)


def made_up_runs(spark, n: int = 150):
    rng, rows, clock = random.Random(2), [], defaultdict(float)
    for k in range(n):
        device = f"d{k % 8}"
        start = clock[device] + rng.choice([0.001, 1, 40])
        clock[device] = start + rng.choice([0.0, 0.5, 20, 500])
        rows.append((device, k, at(start), None if k > n - 4 else at(clock[device])))
    return spark.createDataFrame(rows, "device_id string, on_seq long, on_at timestamp, off_at timestamp")


def test_every_overlap_is_found_once(spark):
    enabled = made_up_sessions(spark).selectExpr("employee", "start_seq as n", "started_at as start", "ended_at as end")
    rows = [r for r in enabled.collect() if r.employee and r.end and r.end > r.start]
    want = sorted((a.n, b.n, max(a.start, b.start), min(a.end, b.end)) for a in rows for b in rows
                  if a.employee == b.employee and max(a.start, b.start) < min(a.end, b.end))
    got = overlaps(enabled, enabled, "employee").select("left.n", F.col("right.n").alias("m"), "start", "end").collect()
    assert sorted(map(tuple, got)) == want


def test_simultaneous_sessions(spark):
    own = made_up_sessions(spark)
    rows = [(r.device_id, r.start_seq, r.employee, r.enabled_from, r.enabled_to) for r in sessions.enabled_intervals(own, "employee").collect()]
    want = sorted((a[0], a[1], b[0], b[1], a[2], max(a[3], b[3]), min(a[4], b[4]), seconds(max(a[3], b[3]), min(a[4], b[4])))
                  for a in rows for b in rows if a[0] < b[0] and a[2] and a[2] == b[2] and a[4] and b[4] and max(a[3], b[3]) < min(a[4], b[4])
                  and a[4] > a[3] and b[4] > b[3])
    assert sorted(map(tuple, oversight.simultaneous_operator_sessions(own).collect())) == want != []


def free_stretches(run, enabled):
    """Points where anything starts or ends cut the run; pieces that no session covers are joined again."""
    cuts = sorted({run.on_at, run.off_at, *[t for a, b in enabled for t in (a, b) if run.on_at < t < run.off_at]})
    out = []
    for a, b in zip(cuts, cuts[1:]):
        if not any(s <= a and b <= e for s, e in enabled):
            if out and out[-1][1] == a:
                out[-1] = (out[-1][0], b)
            else:
                out.append((a, b))
    return out


def test_motor_time_outside_sessions(spark):
    own, runs = made_up_sessions(spark), made_up_runs(spark)
    devices = spark.createDataFrame([(f"d{k}", "w") for k in range(8)], "device_id string, work_center string")
    enabled = defaultdict(list)
    for r in sessions.enabled_intervals(own).collect():
        if r.enabled_to is None or r.enabled_to > r.enabled_from:
            enabled[r.device_id].append((r.enabled_from, r.enabled_to or dt.datetime(9000, 1, 1)))
    want = sorted((r.device_id, a, b, r.on_seq, "w", seconds(a, b))
                  for r in runs.collect() if r.off_at for a, b in free_stretches(r, enabled[r.device_id]))
    assert sorted(map(tuple, oversight.motor_outside_sessions(runs, own, devices).collect())) == want != []


def test_latency_takes_the_last_session_before_each_booking(spark):
    own, rng = made_up_sessions(spark, 200), random.Random(4)
    ends = [r.ended_at for r in own.collect() if r.ended_at]
    rows = [(k, rng.choice(["anna", "ben"]), rng.choice(["o1", "o2"]), rng.choice(["w1", "w2"]), rng.choice(ends) + dt.timedelta(seconds=rng.choice([0, 0, 1, 9, 90000])))
            for k in range(150)] + [(900, "anna", None, "w1", at(3)), (901, "anna", "o1", "w1", None)]
    bookings = spark.createDataFrame(rows, "record_id long, employee string, job_operation string, work_center string, record_date timestamp")
    finished = [(r.device_id, r.ended_at, (r.employee, (r.job_operations or [None])[0], r.work_center)) for r in own.collect()
                if r.ended_at and r.outcome == {"motor": "submitted", "elapsed": "closed"}[r.profile]]
    delays = defaultdict(list)
    for _, employee, operation, center, written in rows:
        fits = [s for s in finished if s[2] == (employee, operation, center) and None not in s[2] and written and s[1] <= written]
        for s in fits:
            if s[1] == max(f[1] for f in fits):
                delays[s].append(seconds(s[1], written))
    days = defaultdict(list)
    for s in finished:
        days[s[0], s[1].date()].append(min(delays[s]) if delays[s] else None)
    want = {key: (len(found), len(known := [d for d in found if d is not None]), sum(known) / len(known) if known else None, max(known, default=None))
            for key, found in days.items()}
    got = {(r.device_id, r.day): tuple(r)[2:] for r in oversight.report_latency_daily(own.where("ended_at is not null"), bookings).collect()}
    assert {k: pytest.approx(v) for k, v in want.items()} == got and any(v[1] for v in want.values())


def test_last_before_carries_times_over_days(spark):
    events = spark.createDataFrame([("a", at(1)), ("a", at(100)), ("a", at(0)), ("b", at(5)), (None, at(5))], "k string, t timestamp")
    times = spark.createDataFrame([("a", at(1)), ("a", at(0.5)), ("a", at(101)), (None, at(1)), ("b", at(6))], "k string, time timestamp")
    got = {(r.k, r.t): r.found for r in last_before(events, times, ["k"], "t", "found").collect()}
    assert got == {("a", at(1)): at(1), ("a", at(100)): at(1), ("a", at(0)): None, ("b", at(5)): None, (None, at(5)): None}


def test_utilization_adds_up_on_the_tables(spark, small):
    erp = Erp(spark, small)
    daily = queries.operator_utilization_daily(spark, small)
    assert daily.where("utilization < 0 or utilization > 1 or enabled_seconds <= 0").count() == 0
    total = lambda df: {r.day: pytest.approx(r.s) for r in df.groupBy("day").agg(F.sum("enabled_seconds").alias("s")).collect() if r.s}
    assert total(daily) == total(queries.motor_utilization_daily(spark, small))
    # Enabled motor time and motor time outside sessions make up all runs.
    runs = signals.motor_run_intervals(erp.terminal_event, erp.center_device).where("off_at is not null")
    whole = runs.agg(F.sum((F.unix_micros("off_at") - F.unix_micros("on_at")) / 1e6)).first()[0]
    outside = queries.motor_outside_sessions(spark, small).agg(F.sum("seconds")).first()[0] or 0
    inside = daily.agg(F.sum("motor_seconds")).first()[0]
    still_open = sessions.enabled_intervals(queries._sessions(spark, small)).where("enabled_to is null").count()
    assert outside + inside == pytest.approx(whole) or (still_open and outside + inside < whole)
