"""Order hours and statuses: exact splits, and tables that are published together and settle."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from shopfloor.operators import orders
from shopfloor.plans import orders as plans
from shopfloor.sources import schemas
from shopfloor.sources.tables import Erp

AS_OF = "2026-03-05 00:00:00"
UNIT = Decimal("0.0001")


def table(spark, name: str, rows: list[dict]):
    """Made-up rows of a table; columns that are not given are null."""
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def split(hours: Decimal, jobs: list[str], quantity: dict) -> dict[str, Decimal]:
    """Largest remainders in exact fractions."""
    units, sign = int(abs(hours) / UNIT), -1 if hours < 0 else 1
    weight = {j: max(quantity.get(j) or 0, 0) * jobs.count(j) for j in jobs}
    if not any(weight.values()):
        weight = {j: jobs.count(j) for j in jobs}
    exact = {j: Fraction(units * w, sum(weight.values())) for j, w in weight.items()}
    parts = {j: int(e) for j, e in exact.items()}
    for j in sorted(exact, key=lambda j: (parts[j] - exact[j], j))[:units - sum(parts.values())]:
        parts[j] += 1
    return {j: sign * n * UNIT for j, n in parts.items()}


def test_hours_are_split_by_quantity_without_loss(spark, small, tmp_path):
    quantity = {"J-1": 1, "J-2": 1, "J-3": 1, "K": 2_000_000_000, "L": -5, "M": 0}
    lists = [["J-1", "J-2", "J-3"], ["K", "J-1"], ["L", "M"], ["L", "M", "M"], ["K", "K", "J-2"], ["nowhere"], ["J-3", "M"]]
    hours = [Decimal(h) for h in ("1.0000", "0.0001", "0.0000", "999999.9999", "-1.0000", "7.7777")]
    cases = {k: (h, jobs) for k, (h, jobs) in enumerate((h, jobs) for h in hours for jobs in lists)}
    erp = Erp(spark, small).with_table("job", table(spark, "job", [{"job": j, "order_quantity": q} for j, q in quantity.items()])) \
        .with_table("time_ledger", table(spark, "time_ledger", [
            {"record_id": k, "job": "-".join(jobs), "actual_run_hrs": h} for k, (h, jobs) in cases.items()]))
    got = {(r.record_id, r.job): r.hours for r in plans.settle_order_hours(erp, str(tmp_path)).collect()}
    assert got == {(k, j): part for k, (h, jobs) in cases.items() for j, part in split(h, jobs, quantity).items()}
    totals = {r.job: r.hours for r in plans.published(spark, str(tmp_path), "job_hours").collect()}
    assert totals == {j: sum(h for (_, job), h in got.items() if job == j) for j in {j for _, j in got}}


def test_all_booked_hours_are_settled(spark, small):
    erp = Erp(spark, small)
    parts = orders.settled_hours(erp).groupBy("record_id").agg(F.sum("hours").alias("hours"))
    assert parts.join(erp.time_ledger, "record_id", "full").where("not (hours <=> actual_run_hrs)").count() == 0


def test_statuses_are_published_together_and_settle(spark, small, tmp_path):
    erp, root = Erp(spark, small), str(tmp_path)
    first = sorted(plans.advance_order_status(erp, root, AS_OF).collect(), key=str)
    changes = {(r.changed_table, r.id): (r.previous_status, r.status) for r in plans.published(spark, root, "changes").collect()}
    jobs, operations = (plans.published(spark, root, name) for name in ("job", "job_operation"))
    for name, now, status in (("job", jobs, "job_status"), ("job_operation", operations, "operation_status")):
        before = {r[name]: r[status] for r in getattr(erp, name).collect()}
        assert {r[name]: (before[r[name]], r[status]) for r in now.collect() if r[status] != before[r[name]]} \
            == {key: change for (table_name, key), change in changes.items() if table_name == name} != {}
        assert now.columns == getattr(erp, name).columns
    closed = {key for (name, key), change in changes.items() if name == "job" and change[1] == "Closed"}
    assert {r.job for r in jobs.where(F.col("closed_date") == F.lit(AS_OF).cast("timestamp")).collect()} == closed
    again = erp.with_table("job", jobs).with_table("job_operation", operations)
    assert sorted(plans.advance_order_status(again, root, "2026-04-01 00:00:00").collect(), key=str) == first
    assert plans.published(spark, root, "changes").count() == 0
