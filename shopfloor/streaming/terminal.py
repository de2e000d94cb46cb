"""The terminal event stream folded continuously into sessions, live status
and motor runs.

Events are read as a stream with a declared schema and an event-time
watermark.  Per device, ``applyInPandasWithState`` keeps the fold's state and
the events not yet final: an event is folded only once the watermark has
passed it, in (ts, seq) order, so late and out-of-order arrivals within the
watermark delay give the same result as the batch fold.  Copies (same
device_id and seq) are dropped inside the state function.

``foreachBatch`` writes each micro-batch's output under its batch id
(overwriting on a replay), so a restarted query writes nothing twice:

* ``sessions/``: sessions once they end (submitted, closed, timeout);
* ``status/``: each device's status as of the batch's watermark;
* ``runs/``: closed motor runs with the device's registered center;
* ``windows/``: motor time per center and 15-minute window; a window becomes
  final once no device of its center can still add to it (see ``_emit_windows``).

End of input is a control row per registered device (kind ``end``) at the
end instant, plus one clock row 36 h later that moves the watermark there;
``finish`` writes them into a folder the job owns and restarts the query.
"""

from __future__ import annotations

import json
import os
import sys
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
)

from ..operators import fold as fold_module
from ..operators import signals
from ..operators.fold import WORK_FIELDS, DeviceFold, DeviceState, state_from_row, state_row
from ..session import ship_by_value
from ..sources import sinks
from ..sources.schemas import TERMINAL_EVENT

ship_by_value(fold_module, sys.modules[__name__])

WATERMARK = "36 hours"
WINDOW_MINUTES = 15
_S, _L, _I, _B, _A = StringType(), LongType(), IntegerType(), BooleanType(), ArrayType(StringType())

OUT_SCHEMA = StructType([
    StructField("kind", _S), StructField("device_id", _S), StructField("profile", _S),
    StructField("start_seq", _L), StructField("started_at", _L), StructField("stopped_at", _L),
    StructField("ended_at", _L), StructField("motor_from", _L), StructField("outcome", _S),
    StructField("elapsed_ms", _L), StructField("motor_seconds", _L), StructField("completed_quantity", _I),
    StructField("employee", _S), StructField("work_center", _S), StructField("job_operations", _A),
    StructField("state", _S), StructField("motor_on", _B), StructField("seconds_so_far", _L),
    StructField("open_since", _L), StructField("as_of", _L), StructField("center", _S),
    StructField("on_at", _L), StructField("off_at", _L),
])

#: Events not yet final are packed (see ``_pack``); ``starts`` has the work fields of the start events among them, by seq.
STATE_TYPES = StructType([StructField("center", _S), StructField("ended", _B), StructField("pending", BinaryType()),
                          StructField("starts", _S), StructField("fold", _S)])

#: An event's code is its place here; readings have their level as code.
KINDS = ["reading", "reading", "start", "stop", "submit", "qty_up", "qty_down", "end", "clock"]
START, END = KINDS.index("start"), KINDS.index("end")


def _pack(events: np.ndarray) -> bytes:
    """Events (rows ts, seq and code; in order) as few bytes: steps between neighbours are small and much alike."""
    return zlib.compress(np.diff(events, prepend=0).astype("<i8").tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), "<i8").reshape(3, -1).cumsum(axis=1)


def _acted_on(ts: np.ndarray, code: np.ndarray, st: DeviceState) -> np.ndarray:
    """Which events the fold acts on after ``st``: all but readings that only repeat a level.

    An elapsed-time terminal also counts a level's first readings after the hold time.
    """
    keep = code >= START
    at = np.flatnonzero(~keep)
    level, t = code[at], ts[at]
    flip = level != np.concatenate([[-1 if st.rd_level is None else int(st.rd_level)], level[:-1]])[:len(at)]
    if st.profile == "motor":
        keep[at] = flip
        return keep
    run = flip.cumsum()
    held = t >= np.concatenate([[st.rd_first or 0], t[flip]])[run] + fold_module.HOLD_US
    so_far = held.cumsum()
    keep[at] = flip | (held & (so_far - np.concatenate([[0], so_far[flip]])[run] <= fold_module.CONFIRMATIONS + 1))
    return keep


def _status_row(device_id: str, profile: str, fold: DeviceFold, as_of: int, center, ended: bool) -> dict:
    st = fold.status(as_of)
    s = fold.st
    open_since = None if ended or not s.level else s.on_at
    return {"kind": "status", "device_id": device_id, "profile": profile, "start_seq": st["start_seq"],
            "employee": st["employee"], "job_operations": st["job_operations"], "state": st["state"],
            "motor_on": st["motor_on"], "seconds_so_far": st["seconds_so_far"], "open_since": open_since,
            "as_of": as_of, "center": center}


def _device_step(key, frames, state):
    """State function: buffer events, fold those behind the watermark.  Yields output rows as JSON."""
    device_id = key[0]
    if state.exists:
        center, ended, packed, starts_json, fold_json = state.get
        st = state_from_row(json.loads(fold_json))
        events, starts = [_unpack(packed)], {int(k): v for k, v in json.loads(starts_json).items()}
    else:
        center, ended, st, events, starts = None, False, None, [], {}
    for pdf in frames:
        if len(pdf) == 0:
            continue
        if st is None:
            st = DeviceState(profile=str(pdf["profile"].iloc[0]))
        center = center or pdf["center"].iloc[0]
        events.append(pdf[["ts_us", "seq", "code"]].to_numpy("int64").T)
        work = pdf["work"].to_numpy()
        for i in np.flatnonzero(events[-1][2] == START):
            starts.setdefault(int(events[-1][1, i]), work[i])
    if st is None:
        return
    wm = int(state.getCurrentWatermarkMs()) * 1000
    pending = np.concatenate(events, axis=1)
    pending = pending[:, np.unique(pending[1], return_index=True)[1]]
    pending = pending[:, np.argsort(pending[0], kind="stable")]
    ready, pending = np.split(pending, [np.searchsorted(pending[0], wm, "right")], axis=1)
    fold = DeviceFold(st)
    end_at = None
    for ts, seq, code in ready[:, _acted_on(ready[0], ready[2], st)].T.tolist():
        if code == END:
            end_at = ts
            continue
        fold.step(KINDS[code], ts, seq, json.loads(starts.pop(seq)) if code == START else None, code == 1)
    if end_at is not None:
        ended = True
    as_of = end_at if end_at is not None else wm
    fold.expire_before(as_of)
    rows = [dict(s, kind="session", device_id=device_id) for s in fold.out]
    fold.out = []
    rows.append(_status_row(device_id, st.profile, fold, as_of, center, ended))
    if end_at is not None:
        # The status is that of the end; a session still running then has no later event to close it.
        fold.finish()
    rows += [dict(kind="run", device_id=device_id, center=center, on_at=a, off_at=b) for a, b in fold.runs]
    rows += [dict(s, kind="session", device_id=device_id) for s in fold.out]
    s = fold.st
    state.update((center, ended, _pack(pending), json.dumps(starts), json.dumps(state_row(s))))
    wake = pending[0, :1].tolist()
    if s.profile == "elapsed" and s.state != "idle" and s.started_at is not None:
        wake.append(s.started_at + fold_module.TIMEOUT_US)
    if wake:
        state.setTimeoutTimestamp(max(min(wake) // 1000, int(state.getCurrentWatermarkMs()) + 1))
    yield pd.DataFrame({"row": [json.dumps(r) for r in rows]})


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A parquet stream over a folder, or over one file (its folder, filtered).

    ``max_files`` caps the files per micro-batch (arrival pacing)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if sinks.is_file(spark, path):
        folder, name = os.path.split(path)
        return r.option("pathGlobFilter", name).parquet(folder)
    return r.parquet(path)


def event_stream(spark: SparkSession, sources: list[str], max_files: int | None = None) -> DataFrame:
    """Terminal events from parquet files or folders, read as one stream."""
    streams = [file_stream(spark, p, TERMINAL_EVENT, max_files) for p in sources]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def folded_stream(events: DataFrame, devices: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    prof = signals.device_profiles(devices).select("device_id", "profile", F.col("device_center").alias("center"))
    keyed = events.withWatermark("ts", watermark).join(prof, "device_id", "inner")
    # Clock rows must reach the watermark: filters without the event time are
    # pushed below it, so this filter lets them through (the registry join
    # above has already dropped them).
    ev = keyed.where(F.col("kind").isin("start", "stop", "submit", "qty_up", "qty_down", "end", "clock")
                     | ((F.col("kind") == "signal") & F.col("level").isNotNull()))
    kind = F.array_position(F.lit(KINDS), F.col("kind")).cast("long") - 1
    ev = ev.select("device_id", "profile", "center", "ts", F.unix_micros("ts").alias("ts_us"), "seq",
                   F.when(F.col("kind") == "signal", F.col("level").cast("long")).otherwise(kind).alias("code"),
                   F.when(F.col("kind") == "start", F.to_json(F.struct(*WORK_FIELDS))).alias("work"))
    rows = ev.groupBy("device_id").applyInPandasWithState(
        _device_step, "row string", STATE_TYPES, "append", GroupStateTimeout.EventTimeTimeout)
    return rows.select(F.from_json("row", OUT_SCHEMA).alias("row")).select("row.*")


WINDOW_SCHEMA = "work_center string, window_us long, micros long, runs long, final boolean"


def motor_windows(runs: DataFrame) -> DataFrame:
    """Motor time (``micros``) and number of runs per center and 15-minute window.

    ``runs`` has ``center``, ``on_at`` and ``off_at`` (microseconds).
    """
    step = WINDOW_MINUTES * 60 * 1_000_000
    w = runs.select("center", "on_at", "off_at", F.explode(F.sequence(
        F.floor(F.col("on_at") / step).cast("long"), F.floor((F.col("off_at") - 1) / step).cast("long"))).alias("_w"))
    lo = F.greatest(F.col("on_at"), F.col("_w") * step)
    hi = F.least(F.col("off_at"), (F.col("_w") + 1) * step)
    return w.groupBy(F.col("center").alias("work_center"), (F.col("_w") * step).alias("window_us")).agg(
        F.sum(hi - lo).alias("micros"), F.count(F.lit(1)).alias("runs"))


def window_rows(windows: DataFrame) -> DataFrame:
    """Windows with motor time, as reported."""
    return windows.where("micros > 0").select(
        "work_center", F.timestamp_micros("window_us").alias("window_start"),
        (F.col("micros") / 1e6).alias("motor_seconds"), "runs")


def _emit_windows(spark: SparkSession, root: str, batch_id: int) -> None:
    """Add this batch's runs to the open windows and mark those that became final.

    A window is final when the watermark has passed its end and no device of
    its center has a run open since before its end.  Silent devices hold back
    nothing.  Windows not final yet are carried to the next batch, so each
    batch reads only its own runs and the open windows.
    """
    latest = spark.read.parquet(os.path.join(root, "latest", f"batch={batch_id}"))
    watermark = F.lit(latest.agg(F.max("as_of")).first()[0]).cast("long")
    windows = motor_windows(spark.read.parquet(os.path.join(root, "runs", f"batch={batch_id}")))
    carried = os.path.join(root, "windows", f"batch={batch_id - 1}")
    if sinks.exists(spark, carried):
        before = spark.read.schema(WINDOW_SCHEMA).parquet(carried).where("not final").drop("final")
        windows = windows.unionByName(before).groupBy("work_center", "window_us").agg(
            F.sum("micros").alias("micros"), F.sum("runs").alias("runs"))
    running = (latest.where("open_since is not null").groupBy(F.col("center").alias("_center"))
               .agg(F.min("open_since").alias("_open_since")))
    end = F.col("window_us") + WINDOW_MINUTES * 60 * 1_000_000
    (windows.join(running, F.col("work_center").eqNullSafe(F.col("_center")), "left")
     .select("work_center", "window_us", "micros", "runs",
             F.coalesce(end <= F.least(watermark, "_open_since"), F.lit(False)).alias("final"))
     .write.mode("overwrite").partitionBy("final").parquet(os.path.join(root, "windows", f"batch={batch_id}")))


def _compact_status(spark: SparkSession, root: str, batch_id: int, status: DataFrame) -> None:
    """Each device's latest status after this batch: the previous compacted
    table updated with this batch's rows (one row per device, whatever the
    stream's age)."""
    cur = status.withColumn("batch", F.lit(batch_id))
    prev = os.path.join(root, "latest", f"batch={batch_id - 1}")
    if sinks.exists(spark, prev):
        cur = cur.unionByName(spark.read.parquet(prev).withColumn("batch", F.lit(batch_id - 1)), allowMissingColumns=True)
    cols = [c for c in cur.columns if c != "batch"]
    latest = cur.groupBy("device_id").agg(F.max_by(F.struct(*cols), "batch").alias("s")).select("s.*")
    latest.write.mode("overwrite").parquet(os.path.join(root, "latest", f"batch={batch_id}"))


def _sink(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stage = os.path.join(root, "stage", f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(stage)
        done = spark.read.parquet(stage)
        for kind in ("session", "status", "run"):
            part = done.where(F.col("kind") == kind)
            sub = {"session": "sessions", "status": "status", "run": "runs"}[kind]
            part.write.mode("overwrite").parquet(os.path.join(root, sub, f"batch={batch_id}"))
        _compact_status(spark, root, batch_id, done.where(F.col("kind") == "status"))
        _emit_windows(spark, root, batch_id)
    return write


def run_terminal_stream(spark: SparkSession, sources: list[str], devices: DataFrame, root: str,
                        max_files: int | None = None) -> None:
    """Run the stream over everything available now (restartable from its checkpoint)."""
    ev = event_stream(spark, sources, max_files)
    out = folded_stream(ev, devices)
    w = out.writeStream.foreachBatch(_sink(root)).option("checkpointLocation", os.path.join(root, "checkpoint"))
    q = w.trigger(availableNow=True).start()
    q.awaitTermination()


def end_of_input(spark: SparkSession, devices: DataFrame, folder: str, end: str, watermark_hours: int = 36,
                 clock_seconds: int = 1) -> None:
    """Control rows closing the input at ``end``: one ``end`` row per
    registered device and one clock row that moves the watermark to ``end``."""
    prof = signals.device_profiles(devices).select("device_id")
    end_ts = F.lit(end).cast("timestamp")
    rows = prof.select("device_id", F.lit(-1).cast("long").alias("seq"), end_ts.alias("ts"),
                       F.lit("end").alias("kind"))
    clock = spark.range(1).select(F.lit("__clock__").alias("device_id"), F.lit(-1).cast("long").alias("seq"),
                                  (end_ts + F.expr(f"INTERVAL {watermark_hours} HOURS")
                                   + F.expr(f"INTERVAL {clock_seconds} SECONDS")).alias("ts"),
                                  F.lit("clock").alias("kind"))
    both = rows.unionByName(clock)
    for f in TERMINAL_EVENT.fields:
        if f.name not in both.columns:
            both = both.withColumn(f.name, F.lit(None).cast(f.dataType))
    both = both.withColumn("work_center", F.coalesce(F.col("work_center"), F.lit("")))
    both = both.withColumn("received_at", F.col("ts"))
    both.select(*[f.name for f in TERMINAL_EVENT.fields]).coalesce(1).write.mode("append").parquet(folder)


def _mkdir(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)


def finish(spark: SparkSession, sources: list[str], devices: DataFrame, root: str, end: str,
           max_files: int | None = None) -> None:
    """Drain the table, close the input at ``end``, and drain the close.

    The stream always reads the table and the job's control folder.  The
    control rows are written only after the table is drained (so no table
    row is behind the watermark they set), in two clock steps: the first
    moves the watermark to ``end``, the second makes every device fold what
    the first released.  Each step is a restart from the checkpoint.
    """
    control = os.path.join(root, "control")
    _mkdir(spark, control)
    all_sources = sources + [control]
    run_terminal_stream(spark, all_sources, devices, root, max_files)
    for step in (1, 2):
        marker = os.path.join(root, f"control_written_{step}")
        if not sinks.exists(spark, marker):
            end_of_input(spark, devices if step == 1 else devices.limit(0), control, end, clock_seconds=step)
            sinks.write_text_file(spark, marker, end)
        run_terminal_stream(spark, all_sources, devices, root, max_files)


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    s = spark.read.parquet(os.path.join(root, "sessions"))
    return s.where(F.col("outcome").isin("submitted", "closed", "timeout"))


def stream_status(spark: SparkSession, root: str) -> DataFrame:
    """Each device's latest status: the newest compacted status table."""
    latest = os.path.join(root, "latest")
    return spark.read.parquet(os.path.join(latest, f"batch={sinks.newest_version(spark, latest)}"))


def stream_windows(spark: SparkSession, root: str) -> DataFrame:
    """Final windows, each from the batch that made it final."""
    schema = f"{WINDOW_SCHEMA}, batch long"
    return window_rows(spark.read.schema(schema).parquet(os.path.join(root, "windows")).where("final"))
