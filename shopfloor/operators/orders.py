"""Production orders (jobs) seen through the ledger: their status, their hours, and their way through the plant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import utc_day
from ..functions.ordering import numbered
from ..sources.tables import Erp
from .dispatch import OPEN_JOB
from .ledger import conform_ledger

US_PER_HOUR = 3_600_000_000


def _quantities(erp: Erp) -> DataFrame:
    return erp.job.groupBy("job").agg(F.max("order_quantity").alias("_quantity"))


def advanced_operations(erp: Erp, as_of: str) -> DataFrame:
    """The operation table after the booked work, with the former status as ``previous_status``.

    An operation is complete once a booking without pieces says so, or once the
    pieces booked reach its order's quantity.  One with any booking has at least begun.
    """
    booked = erp.time_ledger.groupBy("job_operation").agg(
        F.count("*").alias("_rows"), F.sum("completed_quantity").alias("_pieces"),
        F.bool_or(F.col("completed_quantity").isNull() & (F.col("status") == "Completed")).alias("_finished"))
    before = F.col("operation_status")
    complete = F.coalesce("_finished", F.lit(False)) | F.coalesce(F.col("_pieces") >= F.col("_quantity"), F.lit(False))
    after = F.when(complete, "Complete").when((before == "Not_Started") & F.col("_rows").isNotNull(), "In_Progress").otherwise(before)
    rows = erp.job_operation.join(booked, "job_operation", "left").join(_quantities(erp), "job", "left")
    return _changed(rows, erp.job_operation.columns, "operation_status", after, as_of)


def advanced_jobs(jobs: DataFrame, operations: DataFrame, as_of: str) -> DataFrame:
    """The job table after its ``operations`` moved on, with the former status as ``previous_status``.

    An open job closes with its last operation, and is in progress from its first.
    """
    status = F.col("operation_status")
    of_job = operations.groupBy("job").agg(
        F.bool_and(F.coalesce(status == "Complete", F.lit(False))).alias("_all"), F.bool_or(status.isin("In_Progress", "Complete")).alias("_any"))
    before = F.col("job_status")
    after = F.when(before.isin(OPEN_JOB) & F.col("_all"), "Closed").when((before == "Open") & F.col("_any"), "In_Progress").otherwise(before)
    closes = (after == "Closed") & (before != "Closed")
    rows = jobs.join(of_job, "job", "left").withColumn("closed_date", F.when(closes, F.lit(as_of).cast("timestamp")).otherwise(F.col("closed_date")))
    return _changed(rows, jobs.columns, "job_status", after, as_of)


def _changed(rows: DataFrame, columns: list[str], status: str, after: Column, as_of: str) -> DataFrame:
    """``columns`` with the new status, and the time of the change where there is one."""
    modified = F.when(after.eqNullSafe(F.col(status)), F.col("last_modified")).otherwise(F.lit(as_of).cast("timestamp"))
    return rows.withColumns({"previous_status": F.col(status), status: after, "last_modified": modified}).select(*columns, "previous_status")


def settled_hours(erp: Erp) -> DataFrame:
    """Every booking's hours split over its jobs, by order quantity: ``record_id``, ``job``, ``hours``.

    The parts add up to the booked hours exactly: each is cut to the ledger's
    fourth decimal, and what is missing goes to those that lost most, one unit each.
    If no job has a quantity, all count alike.  Ledger rows that repeat a
    ``record_id`` with the same hours are one booking.
    """
    booking = ["record_id", "actual_run_hrs"]
    listed = conform_ledger(erp).select(*booking, F.explode_outer("jobs").alias("job")).groupBy(*booking, "job").agg(F.count("*").alias("_times"))
    whole = Window.partitionBy(*booking)
    weight = F.greatest(F.coalesce("_quantity", F.lit(0)), F.lit(0)).cast("long") * F.col("_times")
    rows = listed.join(_quantities(erp), "job", "left").withColumn("_weight", weight)
    rows = rows.withColumn("_weight", F.when(F.sum("_weight").over(whole) > 0, F.col("_weight")).otherwise(F.col("_times")))
    # In ten-thousandths of an hour; the products can exceed a long.
    rows = rows.withColumns({"_units": (F.abs("actual_run_hrs") * 10000).cast("decimal(19,0)"), "_total": F.sum("_weight").over(whole)})
    product = "(_units * cast(_weight as decimal(19,0)))"
    rows = rows.withColumns({"_cut": F.expr(f"{product} div _total"), "_lost": F.expr(f"{product} % _total")})
    rows = rows.withColumns({"_missing": F.col("_units") - F.sum("_cut").over(whole),
                             "_turn": F.row_number().over(whole.orderBy(F.desc("_lost"), "job"))})
    units = F.col("_cut") + F.when(F.col("_turn") <= F.col("_missing"), 1).otherwise(0)
    hours = F.when(F.col("actual_run_hrs") < 0, -units).otherwise(units).cast("decimal(14,0)") * F.lit("0.0001").cast("decimal(4,4)")
    return rows.select("record_id", "job", hours.cast("decimal(10,4)").alias("hours"))


def order_flow_between_centers(erp: Erp) -> DataFrame:
    """How orders move between work centers: how often, how long they wait, and how often they go back a step.

    A move is two successive bookings of an order at different centers; it waits
    from the first booking to the time when the second one's work began.
    """
    steps = erp.job_operation.where("job is not null").select("job_operation", "job", "sequence_number").distinct()
    booked = erp.time_ledger.where("record_date is not null").select("record_id", "record_date", "job_operation", "work_center", "actual_run_hrs")
    rows = booked.join(steps, "job_operation").select(
        "job", utc_day("record_date").alias("day"), "actual_run_hrs", F.struct("record_date", "record_id", "work_center", "sequence_number").alias("now"))
    # Bookings look back within their order's day; only the first of a day needs the last of an earlier one.
    last = rows.groupBy("job", "day").agg(F.max("now").alias("_last"))
    earlier = last.select("job", "day", F.lag("_last").over(Window.partitionBy("job").orderBy("day")).alias("_earlier"))
    pairs = rows.withColumn("_before", F.lag("now").over(Window.partitionBy("job", "day").orderBy("now"))).join(earlier, ["job", "day"]) \
        .withColumn("before", F.coalesce("_before", "_earlier")).where("before.work_center <> now.work_center")
    worked = (F.col("actual_run_hrs") * F.lit(US_PER_HOUR)).cast("long")
    wait = F.greatest(F.lit(0), F.unix_micros("now.record_date") - worked - F.unix_micros("before.record_date"))
    moves = pairs.select(F.col("before.work_center").alias("from_center"), F.col("now.work_center").alias("to_center"), wait.alias("wait"),
                         F.expr("now.sequence_number < before.sequence_number").alias("back"))
    # The exact median is read off the places in sorted order, so no task holds all waits of a busy pair.
    placed = numbered(moves, ["from_center", "to_center"], [F.col("wait")], "_n", size="_of")
    middle = F.expr("_n in ((_of + 1) div 2, _of div 2 + 1)")
    return placed.groupBy("from_center", "to_center").agg(
        F.count("*").alias("moves"), (F.avg(F.when(middle, F.col("wait"))) / US_PER_HOUR).alias("median_wait_hours"),
        (F.sum("wait") / US_PER_HOUR).alias("total_wait_hours"), F.count_if("back").alias("returns"))
