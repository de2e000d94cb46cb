"""Signals and sessions equal a plain sequential model of the terminals,
on the smallest tables and on the odd copy (late, repeated and stray events)."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from shopfloor import queries


def _us(c):
    return F.unix_micros(c)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, data_dir):
    base = os.path.join(data_dir, request.param)
    ev, dev = bf.load(base)
    return base, bf.per_device(ev), bf.profiles(dev)


def test_debounce_matches_model(spark, case):
    base, devs, _ = case
    got = {(r[0], r[1], r[2], r[3]) for r in queries.debounce_signal(spark, base)
           .select("device_id", "seq", _us("changed_at"), "level").collect()}
    want = set()
    for d, events in devs.items():
        readings = [(e["t"], e["seq"], e["level"]) for e in events if e["kind"] == "signal" and e["level"] is not None]
        want |= {(d, seq, t, lv) for seq, t, lv in bf.debounce(readings)}
    assert got == want


def test_run_intervals_match_model(spark, case):
    base, devs, prof = case
    got = {tuple(r) for r in queries.motor_run_intervals(spark, base)
           .select("device_id", "on_seq", _us("on_at"), _us("off_at"), "seconds").collect()}
    want = set()
    for d, events in devs.items():
        if d not in prof:
            continue
        for on_seq, on_t, off_t, _ in bf.runs_of(bf.device_changes(events, prof[d])):
            want.add((d, on_seq, on_t, off_t, None if off_t is None else (off_t - on_t) // bf.US))
    assert got == want


def test_motor_sessions_match_model(spark, case):
    base, devs, prof = case
    cols = ["start_seq", "started_at", "stopped_at", "ended_at", "outcome", "motor_seconds"]
    got = {tuple(r) for r in queries.motor_time_sessions(spark, base).select(
        "device_id", "start_seq", _us("started_at"), _us("stopped_at"), _us("ended_at"), "outcome",
        "motor_seconds").collect()}
    qty = {tuple(r) for r in queries.completed_quantity(spark, base).collect()}
    want, want_qty = set(), set()
    for d, events in devs.items():
        if prof.get(d) != "motor":
            continue
        for s in bf.motor_sessions(events, bf.device_changes(events, "motor")):
            want.add((d,) + tuple(s[c] for c in cols))
            want_qty.add((d, s["start_seq"], s["ups"], s["downs"], s["completed_quantity"]))
    assert got == want
    assert qty == want_qty


def test_elapsed_sessions_match_model(spark, case):
    base, devs, prof = case
    cols = ["start_seq", "started_at", "motor_from", "ended_at", "outcome", "elapsed_ms"]
    got = {tuple(r) for r in queries.elapsed_time_sessions(spark, base).select(
        "device_id", "start_seq", _us("started_at"), _us("motor_from"), _us("ended_at"), "outcome",
        "elapsed_ms").collect()}
    want = set()
    for d, events in devs.items():
        if prof.get(d) != "elapsed":
            continue
        for s in bf.elapsed_sessions(events, bf.device_changes(events, "elapsed")):
            want.add((d,) + tuple(s[c] for c in cols))
    assert got == want


def test_day_windowed_changes_match_model(spark, case):
    from shopfloor.operators import signals
    from shopfloor.sources.tables import Erp
    base, devs, prof = case
    erp = Erp(spark, base)
    got = {tuple(r) for r in signals.level_changes(erp.terminal_event, erp.center_device)
           .select("device_id", "seq", _us("changed_at"), "level").collect()}
    want = set()
    for d, events in devs.items():
        if d in prof:
            want |= {(d, seq, t, lv) for seq, t, lv in bf.device_changes(events, prof[d])}
    assert got == want


def test_day_windowed_changes_across_midnight(spark):
    import datetime as dt
    from shopfloor.operators import signals
    # Made-up readings of two terminals around midnight (times in seconds from
    # 23:59:59 on day 1): a run confirmed only after midnight, a run spanning
    # a whole day, and bounces.
    t0 = dt.datetime(2026, 2, 10, 23, 59, 59, tzinfo=dt.timezone.utc)
    trace = [(0.0, True), (0.95, True), (1.02, True), (1.1, False), (1.2, True), (1.3, True), (1.45, True),
             (1.5, True), (90000.0, True), (90000.1, False), (90000.2, False), (90000.3, False),
             (90000.4, False), (176400.0, True), (176400.05, True), (176400.3, True)]
    rows = []
    for dev in ("E1", "M1"):
        for i, (sec, lv) in enumerate(trace):
            ts = t0 + dt.timedelta(seconds=sec)
            rows.append((dev, i + 1, ts, "C 1", "signal", lv, None, None, None, None, None, None, ts))
    from shopfloor.sources.schemas import CENTER_DEVICE, TERMINAL_EVENT
    ev = spark.createDataFrame(rows, TERMINAL_EVENT)
    devs = spark.createDataFrame([("E1", "C 1", None, "ESP32", None, None, None, True, None),
                                  ("M1", "C 1", None, "RPI-ZERO", None, None, None, True, None)], CENTER_DEVICE)
    whole = {tuple(r) for r in signals.level_changes(ev, devs).collect()}
    readings = [(bf.micros(t0 + dt.timedelta(seconds=sec)), i + 1, lv) for i, (sec, lv) in enumerate(trace)]
    want_e = {(s, lv) for s, _, lv in bf.debounce(readings)}
    assert {(r[1], r[3]) for r in whole if r[0] == "E1"} == want_e
    want_m = {(s, lv) for s, _, lv in bf.raw_changes(readings)}
    assert {(r[1], r[3]) for r in whole if r[0] == "M1"} == want_m


def test_bouncing_signals_around_midnight_match_the_model(spark):
    """Made-up readings within a second of midnight, some delivered twice, over several holds and confirmation counts."""
    import datetime as dt
    import random
    from shopfloor.operators import signals
    from shopfloor.sources.schemas import TERMINAL_EVENT
    chance = random.Random(5)
    midnight = dt.datetime(2026, 2, 11, tzinfo=dt.timezone.utc)
    traces = {}
    for device in range(60):
        level, at, traces[f"E{device}"] = True, -900, []
        for seq in range(1, 41):
            at += chance.choice([0, 10, 40, 70, 150])
            level ^= chance.random() < 0.2
            traces[f"E{device}"].append((seq, midnight + dt.timedelta(milliseconds=at), level))
    rows = [(d, seq, ts, "C 1", "signal", level, *[None] * 6, ts)
            for d, trace in traces.items() for seq, ts, level in trace for _ in range(1 + (seq % 7 == 0))]
    events = spark.createDataFrame(rows, TERMINAL_EVENT)
    for hold, confirmations in ((150, 2), (0, 1), (60, 3)):
        got = {(r.device_id, r.seq, r.level) for r in signals.debounce_signal(events, hold, confirmations).collect()}
        want = {(d, seq, level) for d, trace in traces.items() for seq, _, level in
                bf.debounce([(bf.micros(ts), seq, level) for seq, ts, level in trace], hold * 1000, confirmations)}
        assert got == want and want


def test_live_status_matches_model(spark, case):
    import datetime as dt
    base, devs, prof = case
    as_of = bf.micros(dt.datetime.fromisoformat(queries.STATUS_AS_OF).replace(tzinfo=dt.timezone.utc))
    got = {r["device_id"]: (r["state"], r["start_seq"], r["motor_on"], r["seconds_so_far"])
           for r in queries.live_terminal_status(spark, base).collect()}
    for d, p in prof.items():
        events = devs.get(d, [])
        want = bf.status_at(events, bf.device_changes(events, p), p, as_of)
        assert got[d] == want, d
