"""Motor signals of the terminals: debouncing, level changes, run intervals,
and link / registry quality of the event stream.

All sequential logic here is window functions over readings in (ts, seq)
order, evaluated in the JVM: first within each terminal's UTC day, which leaves
the few readings of every run that can matter, then over each terminal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ..functions.exprs import seconds_between, utc_day, whole_seconds_between

ELAPSED = "ESP32"
MOTOR = "RPI-ZERO"
PROFILE_OF_TYPE = {ELAPSED: "elapsed", MOTOR: "motor"}
CHANGE = ("device_id", "seq", "changed_at", "level")
HOLD_MS = 150
CONFIRMATIONS = 2


def by_device(events: DataFrame) -> DataFrame:
    """Events once each (exact copies share device_id and seq).

    Copies are collapsed by a partial aggregate in each input task before
    any shuffle, so even a massively re-delivered event costs one row per
    task downstream.  Filter and project before calling: copies are exact,
    so dropping them after a filter is the same as before it, and the
    shuffle carries only the columns needed.
    """
    return events.dropDuplicates(["device_id", "seq"])


def readings(events: DataFrame) -> DataFrame:
    """Motor readings: signal rows with a level, copies included."""
    return events.where((F.col("kind") == F.lit("signal")) & F.col("level").isNotNull()) \
        .select("device_id", "seq", "ts", "level")


def debounce_signal(events: DataFrame, hold_ms: int = HOLD_MS, confirmations: int = CONFIRMATIONS) -> DataFrame:
    """Accepted level changes of every terminal: (device_id, seq, changed_at, level).

    The accepted level starts false.  A run of equal readings whose level
    differs from the accepted level is accepted at its ``confirmations``-th
    reading at least ``hold_ms`` after the run's first reading.  So the
    changes are the confirming runs whose level differs from the previous
    confirming run's level.
    """
    return _run_marks(readings(events), hold_ms, confirmations).where("accepted").select(*CHANGE)


def device_profiles(devices: DataFrame) -> DataFrame:
    """Registered devices of a known terminal type with their profile and center."""
    profile = F.when(F.col("device_type") == F.lit(ELAPSED), F.lit("elapsed")) \
        .when(F.col("device_type") == F.lit(MOTOR), F.lit("motor"))
    return devices.select("device_id", profile.alias("profile"),
                          F.col("work_center").alias("device_center"), "active") \
        .where(F.col("profile").isNotNull())


def level_changes(events: DataFrame, devices: DataFrame, hold_ms: int = HOLD_MS,
                  confirmations: int = CONFIRMATIONS) -> DataFrame:
    """The level changes each terminal type acts on: debounced for elapsed-time
    terminals, raw flips for motor-time terminals; unregistered devices left out.
    """
    prof = device_profiles(devices).select("device_id", "profile")
    marks = _run_marks(readings(events).join(prof, "device_id"), hold_ms, confirmations)
    return marks.where(F.when(F.col("profile") == "motor", F.col("flipped")).otherwise(F.col("accepted"))).select(*CHANGE)


def _in_runs(r: DataFrame, order: WindowSpec, hold_ms: int, confirmations: int) -> DataFrame:
    """``r`` with ``_before`` (previous level), ``_open`` (its run has no earlier confirming reading) and
    ``_confirms`` (it is the run's ``confirmations``-th reading at least ``hold_ms`` after the first)."""
    r = r.withColumns({
        "_before": F.lag("level").over(order), "_n": F.row_number().over(order),
        "_last": F.lag("_t", confirmations - 1).over(order), "_earlier": F.lag("_t", confirmations).over(order)})
    r = r.withColumn("_first", F.last(
        F.when(~F.col("_before").eqNullSafe(F.col("level")), F.struct("_t", "_n")), ignorenulls=True)
        .over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    held_from, place = F.col("_first._t") + hold_ms * 1000, F.col("_n") - F.col("_first._n")
    r = r.withColumn("_open", (place < confirmations) | (F.col("_earlier") < held_from))
    r = r.withColumn("_confirms", F.col("_open") & (place >= confirmations - 1) & (F.col("_last") >= held_from))
    return r.drop("_n", "_last", "_earlier", "_first")


def _run_marks(r: DataFrame, hold_ms: int, confirmations: int) -> DataFrame:
    """Readings that start or confirm a run, as changes with ``flipped`` (level differs from the reading before) and
    ``accepted`` (confirms a level other than the one accepted before).

    Within a terminal's UTC day, only the readings of each run up to its
    confirming one are kept.  A run that began the day before is confirmed no
    later than it would be if it began at midnight, so these are enough to
    apply the same rule again over the whole terminal.
    """
    in_day = Window.partitionBy("device_id", "_day").orderBy("ts", "seq")
    order = Window.partitionBy("device_id").orderBy("ts", "seq")
    r = r.withColumns({"_day": utc_day("ts"), "_t": F.unix_micros("ts")})
    # Copies of a reading are neighbours in this order.
    r = r.withColumn("_copy", F.lag("seq").over(in_day).eqNullSafe(F.col("seq"))).where("not _copy")
    few = _in_runs(r, in_day, hold_ms, confirmations).where("_open").drop("_day", "_copy", "_before", "_open", "_confirms")
    r = _in_runs(few, order, hold_ms, confirmations)
    accepted_before = F.last(F.when(F.col("_confirms"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    off = F.lit(False)
    return r.withColumns({
        "changed_at": F.col("ts"),
        "flipped": F.col("level") != F.coalesce("_before", off),
        "accepted": F.col("_confirms") & (F.col("level") != F.coalesce(accepted_before, off)),
    }).where("flipped or accepted")


def pair_runs(changes: DataFrame) -> DataFrame:
    """Pair each change to true with the device's next change (to false)."""
    w = _order_changes()
    x = changes.select("device_id", "seq", "changed_at", "level",
                       F.lead("changed_at").over(w).alias("_next_at"))
    on = x.where(F.col("level"))
    return on.select("device_id", F.col("seq").alias("on_seq"), F.col("changed_at").alias("on_at"),
                     F.col("_next_at").alias("off_at"),
                     whole_seconds_between("changed_at", "_next_at").alias("seconds"))


def _order_changes():
    return Window.partitionBy("device_id").orderBy("changed_at", "seq")


def motor_run_intervals(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Motor-on intervals per terminal with whole-second durations."""
    return pair_runs(level_changes(events, devices))


def bounce_rate_by_device(events: DataFrame, hold_ms: int = HOLD_MS, confirmations: int = CONFIRMATIONS) -> DataFrame:
    """Per device and UTC day: readings, raw flips, accepted changes, rejected flips."""
    per_day = readings(events).groupBy("device_id", utc_day("ts").alias("day"), "seq").agg(F.lit(1)) \
        .groupBy("device_id", "day").agg(F.count(F.lit(1)).alias("readings"))
    marks = _run_marks(readings(events), hold_ms, confirmations).groupBy("device_id", utc_day("changed_at").alias("day")) \
        .agg(F.count_if("flipped").alias("raw_flips"), F.count_if("accepted").alias("accepted"))
    zero = F.lit(0).cast("long")
    return per_day.join(marks, ["device_id", "day"], "left").select(
        "device_id", "day", "readings", F.coalesce("raw_flips", zero).alias("raw_flips"),
        F.coalesce("accepted", zero).alias("accepted"),
        (F.coalesce("raw_flips", zero) - F.coalesce("accepted", zero)).alias("rejected"))


def event_delivery_quality(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per device and UTC event day: rows, distinct events, copies, late arrivals, max delay."""
    day = utc_day("ts")
    totals = events.groupBy("device_id", day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    delay = seconds_between("ts", "received_at")
    distinct = events.dropDuplicates(["device_id", "seq"]).groupBy("device_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("distinct_events"),
        F.sum((delay > late_after_seconds).cast("long")).alias("late_events"),
        F.max(delay).alias("max_delay_seconds"))
    j = totals.join(distinct, ["device_id", "day"], "inner")
    return j.select("device_id", "day", "rows", "distinct_events",
                    (F.col("rows") - F.col("distinct_events")).alias("copies"),
                    F.coalesce("late_events", F.lit(0).cast("long")).alias("late_events"), "max_delay_seconds")


def device_registry_mismatch(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Devices whose events disagree with the registry.

    ``unregistered`` (no registry row), ``inactive`` (no row with active
    true), and ``center_mismatch`` per event work center that matches none
    of the device's registered centers.  Events are counted per (device,
    center) first, so the registry joins see one row per pair.
    """
    per_center = events.groupBy("device_id", "work_center").agg(F.count(F.lit(1)).alias("events"))
    reg = devices.groupBy("device_id").agg(
        F.max(F.coalesce(F.col("active"), F.lit(False)).cast("int")).alias("_any_active"))
    per_device = per_center.groupBy("device_id").agg(F.sum("events").alias("events"))
    d = per_device.join(reg, "device_id", "left")
    unregistered = d.where(F.col("_any_active").isNull()).select(
        "device_id", F.lit("unregistered").alias("issue"), F.lit(None).cast("string").alias("work_center"), "events")
    inactive = d.where(F.col("_any_active") == 0).select(
        "device_id", F.lit("inactive").alias("issue"), F.lit(None).cast("string").alias("work_center"), "events")
    centers = devices.select(F.col("device_id").alias("_d"), F.col("work_center").alias("_c")).distinct()
    registered = per_center.join(reg.select("device_id"), "device_id", "left_semi")
    mismatch = registered.join(centers, (registered["device_id"] == centers["_d"])
                               & (registered["work_center"] == centers["_c"]), "left_anti").select(
        "device_id", F.lit("center_mismatch").alias("issue"), "work_center", "events")
    return unregistered.unionByName(inactive).unionByName(mismatch)
