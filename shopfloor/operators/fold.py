"""The terminals' session state machines, folded over one device's control events.

Input per device, sorted by (ts, seq): key events (start, stop, submit,
qty_up, qty_down) and either the level changes the terminal acts on
("on"/"off", computed by window functions, so the whole-history fold sees
only a device's sparse control stream) or raw readings.  Times are
microseconds since the epoch.

* motor-time terminals: idle -start-> monitoring -stop-> counting -submit->
  idle.  Motor seconds add up each run ending while monitoring, from the later
  of its start and the session start, floored to whole seconds.  Pieces count
  up and down (never below 0) while counting.  No timeout.
* elapsed-time terminals: idle -start-> enabled; the motor on at the start or
  the next change to on begins monitoring (the clock); a stop in monitoring
  closes the session.  A session not closed by start + 5 h times out then.

The same ``DeviceFold`` runs the whole history at once, one day at a time
with its state carried between days, and inside a streaming state function.
The whole-history job feeds it level changes computed by window functions;
the day-by-day and streaming jobs feed it raw readings ("reading" events),
which it debounces itself with the debounce state carried along.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field, fields

TIMEOUT_US = 5 * 3600 * 1_000_000
US = 1_000_000
HOLD_US = 150_000
CONFIRMATIONS = 2

WORK_FIELDS = ("employee", "work_center", "jobs", "job_operations", "op_group", "part_number", "order_quantity")


@dataclass
class DeviceState:
    """Everything a device's fold carries from one event (or day) to the next."""

    profile: str = "motor"
    state: str = "idle"
    level: bool = False
    on_at: int | None = None
    start_seq: int | None = None
    started_at: int | None = None
    employee: str | None = None
    work_center: str | None = None
    jobs: list | None = None
    job_operations: list | None = None
    op_group: str | None = None
    part_number: str | None = None
    order_quantity: int | None = None
    clock: int | None = None
    motor_s: int = 0
    stopped_at: int | None = None
    ups: int = 0
    downs: int = 0
    qty: int = 0
    rd_level: bool | None = None
    rd_first: int | None = None
    rd_qual: int = 0


STATE_FIELDS = [f.name for f in fields(DeviceState)]


@dataclass
class DeviceFold:
    st: DeviceState
    out: list = field(default_factory=list)
    runs: list = field(default_factory=list)
    close_open_run: bool = False

    # ------------------------------------------------------------ sessions
    def _emit(self, outcome: str, ended_at: int | None, elapsed_ms: int | None) -> None:
        s = self.st
        row = {k: getattr(s, k) for k in WORK_FIELDS}
        row.update(profile=s.profile, start_seq=s.start_seq, started_at=s.started_at,
                   stopped_at=s.stopped_at, ended_at=ended_at, outcome=outcome,
                   motor_from=s.clock, elapsed_ms=elapsed_ms,
                   motor_seconds=s.motor_s if s.profile == "motor" else None,
                   ups=s.ups, downs=s.downs, completed_quantity=s.qty)
        self.out.append(row)

    def _reset(self) -> None:
        s = self.st
        s.state = "idle"
        s.start_seq = s.started_at = s.clock = s.stopped_at = None
        for k in WORK_FIELDS:
            setattr(s, k, None)
        s.motor_s = s.ups = s.downs = s.qty = 0

    def _timeout(self) -> None:
        s = self.st
        end = s.started_at + TIMEOUT_US
        self._emit("timeout", end, (end - s.clock) // 1000 if s.clock is not None else 0)
        self._reset()

    def expire_before(self, ts: int, inclusive: bool = False) -> None:
        """Time out an elapsed-time session whose deadline lies before ``ts``."""
        s = self.st
        if s.profile == "elapsed" and s.state in ("enabled", "monitoring"):
            deadline = s.started_at + TIMEOUT_US
            if deadline < ts or (inclusive and deadline <= ts):
                self._timeout()

    # --------------------------------------------------------------- events
    def _change(self, on: bool, ts: int) -> None:
        """The level the terminal acts on changes."""
        s = self.st
        motor = s.profile == "motor"
        if not on and motor and s.state == "monitoring" and s.level and s.on_at is not None:
            s.motor_s += (ts - max(s.on_at, s.started_at)) // US
        if not on and s.level and s.on_at is not None:
            self.runs.append((s.on_at, ts))
        s.level = on
        s.on_at = ts if on else None
        if on and not motor and s.state == "enabled":
            s.state, s.clock = "monitoring", ts

    def _reading(self, level: bool, ts: int) -> None:
        """A raw motor reading: motor-time terminals act on every flip,
        elapsed-time terminals on debounced changes."""
        s = self.st
        if s.profile == "motor":
            if level != bool(s.rd_level):
                self._change(level, ts)
            s.rd_level = level
            return
        if s.rd_level is None or level != s.rd_level:
            s.rd_level, s.rd_first, s.rd_qual = level, ts, 0
        if ts >= s.rd_first + HOLD_US and s.rd_qual <= CONFIRMATIONS:
            s.rd_qual += 1
            if s.rd_qual == CONFIRMATIONS and level != s.level:
                self._change(level, ts)

    def step(self, kind: str, ts: int, seq: int, work: dict | None = None, level: bool | None = None) -> None:
        s = self.st
        self.expire_before(ts)
        motor = s.profile == "motor"
        if kind == "on" or kind == "off":
            self._change(kind == "on", ts)
        elif kind == "reading":
            self._reading(bool(level), ts)
        elif kind == "start":
            if s.state == "idle":
                s.start_seq, s.started_at = seq, ts
                for k in WORK_FIELDS:
                    setattr(s, k, (work or {}).get(k))
                s.motor_s = s.ups = s.downs = s.qty = 0
                s.stopped_at = None
                if motor:
                    s.state = "monitoring"
                elif s.level:
                    s.state, s.clock = "monitoring", ts
                else:
                    s.state, s.clock = "enabled", None
        elif kind == "stop":
            if s.state == "monitoring":
                if motor:
                    if self.close_open_run and s.level and s.on_at is not None:
                        # Optionally a run still on at stop counts up to the stop.
                        s.motor_s += (ts - max(s.on_at, s.started_at)) // US
                    s.state, s.stopped_at = "counting", ts
                else:
                    self._emit("closed", ts, (ts - s.clock) // 1000)
                    self._reset()
        elif kind == "submit":
            if motor and s.state == "counting":
                self._emit("submitted", ts, None)
                self._reset()
        elif kind == "qty_up":
            if motor and s.state == "counting":
                s.ups += 1
                s.qty += 1
        elif kind == "qty_down":
            if motor and s.state == "counting":
                s.downs += 1
                if s.qty > 0:
                    s.qty -= 1

    def finish(self) -> None:
        """End of input: time out an elapsed-time session, report an open one."""
        s = self.st
        if s.state == "idle":
            return
        if s.profile == "elapsed":
            self._timeout()
        else:
            self._emit("open", None, None)

    def status(self, as_of: int) -> dict:
        """What the terminal shows at ``as_of`` (after folding events up to it)."""
        self.expire_before(as_of, inclusive=True)
        s = self.st
        secs = 0
        if s.profile == "elapsed" and s.state == "monitoring":
            secs = (as_of - s.clock) // US
        elif s.profile == "motor" and s.state in ("monitoring", "counting"):
            secs = s.motor_s
            if s.state == "monitoring" and s.level and s.on_at is not None:
                secs += (as_of - max(s.on_at, s.started_at)) // US
        busy = s.state != "idle"
        return {"state": s.state, "start_seq": s.start_seq if busy else None,
                "employee": s.employee if busy else None,
                "job_operations": s.job_operations if busy else None,
                "motor_on": bool(s.level), "seconds_so_far": int(secs)}


def state_row(st: DeviceState) -> dict:
    return asdict(st)


def state_from_row(row: dict) -> DeviceState:
    kw = {k: row.get(k) for k in STATE_FIELDS}
    st = DeviceState(**{k: v for k, v in kw.items() if v is not None})
    for k in ("jobs", "job_operations"):
        v = kw.get(k)
        st.__dict__[k] = list(v) if v is not None else None
    return st
