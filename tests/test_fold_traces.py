"""The terminals' state machines on short made-up traces (times in seconds)."""

from __future__ import annotations

from shopfloor.operators.fold import DeviceFold, DeviceState

S = 1_000_000


def run(profile, trace, close_open_run=False):
    fold = DeviceFold(DeviceState(profile=profile), close_open_run=close_open_run)
    for i, (t, kind) in enumerate(trace):
        level = None
        if kind in ("r1", "r0"):
            kind, level = "reading", kind == "r1"
        fold.step(kind, int(t * S), i + 1, {"employee": "E1"} if kind == "start" else None, level)
    fold.finish()
    return fold.out


def test_motor_time_counts_whole_runs_inside_the_session():
    out = run("motor", [(0, "start"), (10, "on"), (20.9, "off"), (30, "on"), (40.9, "off"), (50, "stop"),
                        (55, "submit")])
    assert [(s["outcome"], s["motor_seconds"]) for s in out] == [("submitted", 20)]


def test_motor_time_drops_a_run_still_on_at_stop():
    out = run("motor", [(0, "start"), (10, "on"), (50, "stop"), (55, "submit")])
    assert out[0]["motor_seconds"] == 0
    out = run("motor", [(0, "start"), (10, "on"), (50, "stop"), (55, "submit")], close_open_run=True)
    assert out[0]["motor_seconds"] == 40


def test_motor_on_before_start_counts_from_start():
    out = run("motor", [(0, "on"), (5, "start"), (15, "off"), (20, "stop"), (21, "submit")])
    assert out[0]["motor_seconds"] == 10


def test_elapsed_time_includes_pauses_and_ignores_early_stop():
    out = run("elapsed", [(0, "start"), (10, "on"), (20.9, "off"), (30, "on"), (40.9, "off"), (50, "stop")])
    assert [(s["outcome"], s["elapsed_ms"]) for s in out] == [("closed", 40_000)]
    out = run("elapsed", [(0, "start"), (10, "stop"), (20, "on"), (30, "stop")])
    assert [(s["outcome"], s["elapsed_ms"]) for s in out] == [("closed", 10_000)]
    out = run("elapsed", [(0, "on"), (5, "start"), (15, "off"), (20, "stop")])
    assert out[0]["elapsed_ms"] == 15_000


def test_elapsed_time_five_hour_timeout():
    assert run("elapsed", [(0, "start"), (10, "on"), (18_000, "stop")])[0]["elapsed_ms"] == 17_990_000
    out = run("elapsed", [(0, "start"), (10, "on"), (18_001, "stop")])
    assert [(s["outcome"], s["ended_at"], s["elapsed_ms"]) for s in out] == [("timeout", 18_000 * S, 17_990_000)]
    out = run("elapsed", [(0, "start")])
    assert out[0]["outcome"] == "timeout" and out[0]["elapsed_ms"] == 0


def test_piece_count_never_below_zero():
    trace = [(0, "start"), (1, "stop")] + [(2 + i, k) for i, k in enumerate(
        ["qty_down", "qty_up", "qty_up", "qty_down", "qty_down", "qty_down", "qty_up"])] + [(20, "submit")]
    s = run("motor", trace)[0]
    assert (s["completed_quantity"], s["ups"], s["downs"]) == (1, 3, 4)


def test_debounce_needs_two_readings_after_the_hold():
    out = run("elapsed", [(0, "r1"), (0.1, "r1"), (0.2, "r1"), (0.3, "r1"), (0.31, "start"), (1, "stop")])
    assert out[0]["motor_from"] == int(0.31 * S)
    fold = DeviceFold(DeviceState(profile="elapsed"))
    for i, (t, lv) in enumerate([(0, True), (0.1, True), (0.2, True), (0.3, False)]):
        fold.step("reading", int(t * S), i, None, lv)
    assert fold.st.level is False
