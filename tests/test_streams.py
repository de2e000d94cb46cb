"""Terminal streams: sessions open at the end, and windows while a terminal is silent."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopfloor import queries
from shopfloor.operators.fold import DeviceFold, DeviceState
from shopfloor.sources.schemas import CENTER_DEVICE, TERMINAL_EVENT
from shopfloor.streaming import terminal

DAY = datetime(2026, 2, 4)


def _table(spark, schema, rows):
    """Rows given as dicts; absent columns are null."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _event(device, seq, hours, kind, **more):
    at = DAY + timedelta(hours=hours)
    return dict(device_id=device, seq=seq, ts=at, received_at=at, work_center="X", kind=kind, **more)


def _devices(spark, **centers):
    return _table(spark, CENTER_DEVICE, [
        dict(device_id=d, work_center=c, device_type="ESP32" if d.startswith("E") else "RPI-ZERO", active=True)
        for d, c in centers.items()])


def test_windows_go_on_while_a_terminal_is_silent_or_left_on(spark, tmp_path):
    # Made-up readings: M1 runs once and falls silent, M2 is left on, M3 runs an hour a day.
    devices = _devices(spark, M1="A", M2="B", M3="C")
    days = [[_event("M1", 1, 1, "signal", level=True), _event("M1", 2, 1.5, "signal", level=False),
             _event("M2", 1, 1, "signal", level=True)]] + [[] for _ in range(7)]
    for d, events in enumerate(days):
        events += [_event("M3", 2 * d + 1, 24 * d + 2, "signal", level=True),
                   _event("M3", 2 * d + 2, 24 * d + 3, "signal", level=False)]
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "stream")
    for events in days:
        # The query stops after every day and starts again from its checkpoint.
        _table(spark, TERMINAL_EVENT, events).coalesce(1).write.mode("append").parquet(inbox)
        terminal.run_terminal_stream(spark, [inbox], devices, root)
    got = terminal.stream_windows(spark, root).groupBy("work_center").agg(F.sum("motor_seconds"), F.count("*")).collect()
    found = {r[0]: (r[1], r[2]) for r in got}
    assert found["A"] == (1800.0, 2) and "B" not in found
    assert found["C"][0] == 900.0 * found["C"][1] and found["C"][1] >= 4 * 5
    windows = terminal.stream_windows(spark, root)
    assert windows.count() == windows.select("work_center", "window_start").distinct().count()


def test_elapsed_session_open_at_the_end_times_out(spark, tmp_path):
    # Made-up session that starts an hour before the end of input.
    devices = _devices(spark, E1="A")
    inbox, root = str(tmp_path / "inbox"), str(tmp_path / "stream")
    _table(spark, TERMINAL_EVENT, [_event("E1", 1, 23, "start", employee="P")]).write.parquet(inbox)
    terminal.finish(spark, [inbox], devices, root, "2026-02-05 00:00:00")
    assert [(r.start_seq, r.outcome) for r in terminal.stream_sessions(spark, root).collect()] == [(1, "timeout")]
    assert [r.state for r in terminal.stream_status(spark, root).collect()] == ["enabled"]


def test_windows_equal_the_batch_form(spark, small):
    got, want = queries.stream_center_motor_minutes(spark, small), queries.center_motor_minutes(spark, small)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("profile", ["motor", "elapsed"])
def test_readings_left_out_change_no_fold(profile):
    for seed in range(200):
        # Made-up events: bouncing and steady readings with some keys, in two steps.
        r = random.Random(seed)
        steps = [r.choice([0, 20_000, 60_000, 100_000, 10_000_000, 4 * 3600 * 1_000_000]) for _ in range(60)]
        codes = [r.choice(range(2, 7)) if r.random() < 0.15 else int(r.random() < (0.9 if i % 20 < 10 else 0.1)) for i in range(60)]
        events, cut = np.array([np.cumsum(steps), range(60), codes]), r.randrange(61)
        found = []
        for every in (True, False):
            fold = DeviceFold(DeviceState(profile=profile))
            for part in np.split(events, [cut], axis=1):
                few = part if every else part[:, terminal._acted_on(part[0], part[2], fold.st)]
                for ts, seq, code in few.T.tolist():
                    fold.step(terminal.KINDS[code], ts, seq, {}, code == 1)
            fold.expire_before(sum(steps) + 1)
            found.append((fold.out, fold.runs, fold.st.state, fold.st.level, fold.st.on_at))
        assert found[0] == found[1]


def test_events_waiting_for_the_watermark_take_little_room():
    class State:
        """A terminal's state without a running stream."""
        exists, get, watermark = False, None, 0

        def getCurrentWatermarkMs(self):
            return self.watermark

        def update(self, value):
            self.exists, self.get = True, value

        def setTimeoutTimestamp(self, at):
            pass

    # Made-up readings, ten a second, the motor changing every 50 seconds; each arrives twice.
    n, state = 10_000, State()
    events = pd.DataFrame({"profile": "motor", "center": "A", "ts_us": np.arange(n) * 100_000 + 1_000_000, "seq": np.arange(n),
                           "code": np.arange(n) // 500 % 2, "work": None})
    list(terminal._device_step(("M1",), [events, events[::-1]], state))
    assert sum(len(v) for v in state.get if isinstance(v, (str, bytes))) < 10 * n
    state.watermark = 10_000_000
    out = pd.concat(terminal._device_step(("M1",), [], state))
    assert out["row"].str.contains('"kind": "run"').sum() == n // 1000 - 1
