"""Planning from ledger history: expected run hours per open operation, and a
next-day forecast of booked hours per work center."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import utc_day
from ..functions.ordering import running_total
from ..sources.tables import Erp
from . import dispatch

HOLDOUT_MOD = 5
MEDIAN_ACCURACY = 10_000


def _median(c: str) -> Column:
    return F.percentile_approx(F.col(c).cast("double"), 0.5, MEDIAN_ACCURACY)


def labelled_rows(erp: Erp) -> DataFrame:
    """Ledger hours of known operations, with the operation's group, center and estimate."""
    ops = erp.job_operation.select("job_operation", "op_group", "work_center",
                                   F.coalesce(F.col("est_run_hrs").cast("double"), F.lit(0.0)).alias("est"))
    lg = erp.time_ledger.select("record_id", "job_operation", F.col("actual_run_hrs").cast("double").alias("y"))
    return lg.join(ops, "job_operation", "inner")


def _fit(train: DataFrame, min_rows: int) -> dict[str, DataFrame | float]:
    """Medians of the training labels at each level: operation, group, center, all."""
    return {
        "op": train.groupBy("job_operation").agg(_median("y").alias("m_op"), F.count(F.lit(1)).alias("n_op")),
        "group": train.where(F.col("op_group").isNotNull()).groupBy("op_group").agg(
            _median("y").alias("m_group"), F.count(F.lit(1)).alias("n_group")),
        "center": train.groupBy("work_center").agg(_median("y").alias("m_center"),
                                                   F.count(F.lit(1)).alias("n_center")),
        "all": train.agg(_median("y")).first()[0],
        "min_rows": min_rows,
    }


CANDIDATES = ["estimate", "overall", "center", "group", "operation"]


def _predict(rows: DataFrame, fit: dict, candidate: str) -> DataFrame:
    """Rows (job_operation, op_group, work_center, est, ...) with ``pred``."""
    k = fit["min_rows"]
    x = (rows.join(fit["op"], "job_operation", "left").join(fit["group"], "op_group", "left")
         .join(fit["center"], "work_center", "left"))
    overall = F.lit(fit["all"]).cast("double")
    center = F.when(F.col("n_center") >= k, F.col("m_center")).otherwise(overall)
    group = F.when(F.col("n_group") >= k, F.col("m_group")).otherwise(center)
    op = F.when(F.col("n_op") >= k, F.col("m_op")).otherwise(group)
    pred = {"estimate": F.col("est"), "overall": overall, "center": center, "group": group, "operation": op}[candidate]
    return x.withColumn("pred", F.greatest(F.coalesce(pred, F.col("est")), F.lit(0.0)))


def _mae(scored: DataFrame) -> float:
    return scored.agg(F.avg(F.abs(F.col("y") - F.col("pred")))).first()[0]


def run_hours_model(erp: Erp, min_rows: int = 3) -> DataFrame:
    """Predict each open operation's run hours from ledger history.

    Rows with record_id mod 5 = 0 are held out.  The training rows are split
    once more (record_id mod 5 = 1 validates) to choose among the estimate
    itself and medians of booked hours by operation, group, center or
    overall (each falling back to the next level when it has fewer than
    ``min_rows`` rows).  The chosen level is refitted on all training rows;
    ``holdout_mae`` is its mean absolute error on the held-out rows.
    """
    rows = labelled_rows(erp).withColumn("_fold", F.pmod(F.col("record_id"), F.lit(HOLDOUT_MOD)))
    train = rows.where(F.col("_fold") != 0)
    holdout = rows.where(F.col("_fold") == 0)
    inner_fit = _fit(train.where(F.col("_fold") != 1), min_rows)
    valid = train.where(F.col("_fold") == 1)
    scores = {c: _mae(_predict(valid, inner_fit, c)) for c in CANDIDATES}
    scores = {c: v for c, v in scores.items() if v is not None}
    best = min(scores, key=scores.get) if scores else "estimate"
    fit = _fit(train, min_rows)
    holdout_mae = _mae(_predict(holdout, fit, best))
    targets = dispatch.open_operations(erp).select(
        "job_operation", "op_group", "work_center",
        F.coalesce(F.col("est_run_hrs").cast("double"), F.lit(0.0)).alias("est"))
    return _predict(targets, fit, best).select(
        "job_operation", F.col("pred").alias("predicted_hours"),
        F.lit(holdout_mae).cast("double").alias("holdout_mae"))


def session_hours_forecast(erp: Erp, history_days: int = 28) -> DataFrame:
    """Next-day booked hours per active work center.

    Daily hours per center (missing days count as 0) over the last
    ``history_days`` days of the ledger; the forecast blends the mean of the
    last 7 days with the mean of the same weekday over the history, so a
    plant closed on Sundays is not planned for Sunday work.
    """
    lg = erp.time_ledger.withColumn("day", utc_day("record_date"))
    last_day = lg.agg(F.max("day")).first()[0]
    daily = lg.groupBy("work_center", "day").agg(F.sum("actual_run_hrs").cast("double").alias("hours"))
    centers = erp.work_center.where(F.col("active") == F.lit(True)).select("work_center")
    spine = centers.select(
        "work_center", F.lit(last_day).alias("last_day"),
        F.explode(F.sequence(F.date_sub(F.lit(last_day), history_days - 1), F.lit(last_day))).alias("day"))
    s = spine.join(daily, ["work_center", "day"], "left").withColumn("hours", F.coalesce("hours", F.lit(0.0)))
    target = F.date_add(F.col("last_day"), 1)
    same_weekday = F.dayofweek("day") == F.dayofweek(target)
    recent = F.col("day") > F.date_sub("last_day", 7)
    agg = s.groupBy("work_center", "last_day").agg(
        F.avg(F.when(recent, F.col("hours"))).alias("recent_mean"),
        F.avg(F.when(same_weekday, F.col("hours"))).alias("weekday_mean"),
        F.count(F.lit(1)).alias("basis_days"))
    fc = 0.5 * F.col("recent_mean") + 0.5 * F.coalesce(F.col("weekday_mean"), F.col("recent_mean"))
    return agg.select("work_center", F.date_add("last_day", 1).alias("forecast_day"),
                      F.round(fc, 4).alias("forecast_hours"), "recent_mean", "weekday_mean", "basis_days")


def order_completion_forecast(erp: Erp, as_of: str, first_day: str, last_day: str) -> DataFrame:
    """When each open order will finish, and whether that is after its due date.

    A work center does its open operations one by one, by due date, at the pace
    of the hours booked there from ``first_day`` to ``last_day``.  An order is done when its last
    operation is; one at a center without pace makes that unknown.
    """
    days = (F.unix_date(F.lit(last_day).cast("date")) - F.unix_date(F.lit(first_day).cast("date")) + 1).cast("double")
    pace = (erp.time_ledger.where(utc_day("record_date").between(F.lit(first_day), F.lit(last_day)))
            .groupBy("work_center").agg((F.sum("actual_run_hrs").cast("double") / days).alias("pace")))
    booked = erp.time_ledger.groupBy("job_operation").agg(F.sum("actual_run_hrs").alias("booked"))
    none = F.lit(0).cast("decimal(20,4)")
    left = F.greatest(F.coalesce("est_run_hrs", none) - F.coalesce("booked", none), none).cast("decimal(20,4)")
    queue = (dispatch.open_operations(erp).select("job_operation", "job", "work_center", "est_run_hrs")
             .join(erp.job.select("job", "due_date"), "job").join(booked, "job_operation", "left")
             .select("job", "due_date", "work_center", "job_operation", left.alias("hours")))
    queue = running_total(queue, ["work_center"], [F.col("due_date").asc_nulls_last(), F.col("job_operation")], "hours", "hours_until_done")
    done = queue.join(pace.where("pace > 0"), "work_center", "left").withColumn("days", F.col("hours_until_done").cast("double") / F.col("pace"))
    orders = done.groupBy("job", "due_date").agg(
        F.sum("hours").cast("decimal(20,4)").alias("remaining_hours"),
        F.when(F.count("days") == F.count("*"), F.max("days")).alias("days_to_finish"))
    finish = F.unix_micros(F.lit(as_of).cast("timestamp")) + F.col("days_to_finish") * 86_400_000_000
    return orders.select("job", "due_date", "remaining_hours", "days_to_finish", (finish > F.unix_micros("due_date")).alias("late"))
