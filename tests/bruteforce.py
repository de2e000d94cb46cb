"""Plain sequential models of the terminals, written straight from the rules,
used to check the distributed jobs on small tables.  Times are microseconds."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

US = 1_000_000
TIMEOUT = 5 * 3600 * US


def load(base: str):
    ev = pq.read_table(os.path.join(base, "terminal_event.parquet")).to_pylist()
    dev = pq.read_table(os.path.join(base, "center_device.parquet")).to_pylist()
    return ev, dev


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(t) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def per_device(ev):
    seen, out = set(), {}
    for e in ev:
        k = (e["device_id"], e["seq"])
        if k in seen:
            continue
        seen.add(k)
        out.setdefault(e["device_id"], []).append(dict(e, t=micros(e["ts"])))
    for v in out.values():
        v.sort(key=lambda e: (e["t"], e["seq"]))
    return out


def debounce(readings, hold_us=150_000, confirmations=2):
    """readings: [(t, seq, level)] in order -> [(seq, t, level)] accepted changes."""
    accepted, changes = False, []
    run_level, run_first, qualifying = None, None, 0
    for t, seq, level in readings:
        if level != run_level:
            run_level, run_first, qualifying = level, t, 0
        if t >= run_first + hold_us:
            qualifying += 1
            if qualifying == confirmations and level != accepted:
                accepted = level
                changes.append((seq, t, level))
    return changes


def raw_changes(readings):
    prev, out = False, []
    for t, seq, level in readings:
        if level != prev:
            out.append((seq, t, level))
        prev = level
    return out


def runs_of(changes):
    """[(seq, t, level)] -> [(on_seq, on_t, off_t or None)]."""
    out = []
    for i, (seq, t, level) in enumerate(changes):
        if level:
            nxt = changes[i + 1] if i + 1 < len(changes) else None
            out.append((seq, t, nxt[1] if nxt else None, nxt[0] if nxt else None))
    return out


def profiles(dev):
    m = {"ESP32": "elapsed", "RPI-ZERO": "motor"}
    return {d["device_id"]: m[d["device_type"]] for d in dev if d["device_type"] in m}


def device_changes(events, profile):
    readings = [(e["t"], e["seq"], e["level"]) for e in events if e["kind"] == "signal" and e["level"] is not None]
    return debounce(readings) if profile == "elapsed" else raw_changes(readings)


def motor_sessions(events, changes):
    """Motor-time sessions from the rules: control states first, then runs."""
    runs = runs_of(changes)
    sessions, cur, state = [], None, "idle"
    for e in events:
        k = e["kind"]
        if k == "start" and state == "idle":
            cur = dict(start=e, stop=None, end=None, ups=0, downs=0, qty=0)
            state = "monitoring"
        elif k == "stop" and state == "monitoring":
            cur["stop"], state = e, "counting"
        elif k in ("qty_up", "qty_down") and state == "counting":
            if k == "qty_up":
                cur["ups"] += 1
                cur["qty"] += 1
            else:
                cur["downs"] += 1
                cur["qty"] = max(0, cur["qty"] - 1)
        elif k == "submit" and state == "counting":
            cur["end"] = e
            sessions.append(cur)
            cur, state = None, "idle"
    if cur is not None:
        sessions.append(cur)
    out = []
    for s in sessions:
        st = s["start"]
        lo = (st["t"], st["seq"])
        hi = (s["stop"]["t"], s["stop"]["seq"]) if s["stop"] else None
        secs = 0
        for on_seq, on_t, off_t, off_seq in runs:
            if off_t is None:
                continue
            key = (off_t, off_seq)
            if key > lo and (hi is None or key < hi):
                secs += (off_t - max(on_t, st["t"])) // US
        out.append(dict(start_seq=st["seq"], started_at=st["t"],
                        stopped_at=s["stop"]["t"] if s["stop"] else None,
                        ended_at=s["end"]["t"] if s["end"] else None,
                        outcome="submitted" if s["end"] else "open",
                        motor_seconds=secs, ups=s["ups"], downs=s["downs"], completed_quantity=s["qty"]))
    return out


def elapsed_sessions(events, changes):
    """Elapsed-time sessions from the rules, with the five-hour timeout."""
    items = [(e["t"], e["seq"], e["kind"], e) for e in events if e["kind"] in ("start", "stop")]
    items += [(t, seq, "on" if lv else "off", None) for seq, t, lv in changes]
    items.sort(key=lambda x: (x[0], x[1]))
    level, state, cur, out = False, "idle", None, []

    def close(outcome, end, ms):
        out.append(dict(start_seq=cur["seq"], started_at=cur["t"], motor_from=cur["clock"], ended_at=end,
                        outcome=outcome, elapsed_ms=ms))

    for t, seq, kind, e in items:
        if state != "idle" and t > cur["t"] + TIMEOUT:
            end = cur["t"] + TIMEOUT
            close("timeout", end, (end - cur["clock"]) // 1000 if cur["clock"] is not None else 0)
            state, cur = "idle", None
        if kind in ("on", "off"):
            level = kind == "on"
            if level and state == "enabled":
                state, cur["clock"] = "monitoring", t
        elif kind == "start" and state == "idle":
            cur = dict(seq=seq, t=t, clock=t if level else None)
            state = "monitoring" if level else "enabled"
        elif kind == "stop" and state == "monitoring":
            close("closed", t, (t - cur["clock"]) // 1000)
            state, cur = "idle", None
    if state != "idle":
        end = cur["t"] + TIMEOUT
        close("timeout", end, (end - cur["clock"]) // 1000 if cur["clock"] is not None else 0)
    return out


def status_at(events, changes, profile, as_of):
    """What a terminal shows at ``as_of``, from events up to then."""
    ev = [e for e in events if e["t"] <= as_of]
    ch = [c for c in changes if c[1] <= as_of]
    level = ch[-1][2] if ch else False
    on_at = ch[-1][1] if ch and ch[-1][2] else None
    if profile == "motor":
        runs = runs_of(ch)
        sessions = motor_sessions(ev, ch)
        last = sessions[-1] if sessions and sessions[-1]["outcome"] == "open" else None
        if last is None:
            return ("idle", None, level, 0)
        start = next(e for e in ev if e["seq"] == last["start_seq"])
        if last["stopped_at"] is not None:
            return ("counting", last["start_seq"], level, last["motor_seconds"])
        secs = 0
        for on_seq, on_t, off_t, off_seq in runs:
            if off_t is not None and (off_t, off_seq) > (start["t"], start["seq"]):
                secs += (off_t - max(on_t, start["t"])) // US
        if level and on_at is not None:
            secs += (as_of - max(on_at, start["t"])) // US
        return ("monitoring", last["start_seq"], level, secs)
    items = [(e["t"], e["seq"], e["kind"]) for e in ev if e["kind"] in ("start", "stop")]
    items += [(t, seq, "on" if lv else "off") for seq, t, lv in ch]
    items.sort()
    lv, state, cur = False, "idle", None
    for t, seq, kind in items:
        if state != "idle" and t > cur["t"] + TIMEOUT:
            state, cur = "idle", None
        if kind in ("on", "off"):
            lv = kind == "on"
            if lv and state == "enabled":
                state, cur["clock"] = "monitoring", t
        elif kind == "start" and state == "idle":
            cur = dict(seq=seq, t=t, clock=t if lv else None)
            state = "monitoring" if lv else "enabled"
        elif kind == "stop" and state == "monitoring":
            state, cur = "idle", None
    if state != "idle" and cur["t"] + TIMEOUT <= as_of:
        state, cur = "idle", None
    if state == "idle":
        return ("idle", None, level, 0)
    secs = (as_of - cur["clock"]) // US if state == "monitoring" else 0
    return (state, cur["seq"], level, secs)
