"""Loose key lookups, repaired reports, running sums over queues, and moving older tables (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from shopfloor import queries
from shopfloor.plans import migration
from shopfloor.sources.tables import Erp


def plant(spark, small):
    keys = {"employee": ["E1", "José", "Jose", "Anna", "anna"], "job_operation": ["OP 1", "οδος"], "job": ["J1 ", "J2"], "work_center": ["LATHE 6", "LATHE  6"]}
    erp = Erp(spark, small)
    for name, values in keys.items():
        rows = getattr(erp, name)
        empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema if f.name != name]
        erp = erp.with_table(name, spark.createDataFrame([(v,) for v in values], f"{name} string").select(name, *empty).select(rows.columns))
    return erp


def test_migration_writes_all_tables_or_none(spark, tmp_path):
    made_up = {
        "employee": spark.createDataFrame([("e", "A", None, None)], "employee string, first_name string, last_name string, active boolean"),
        "op_group": spark.createDataFrame([("g", "n")], "op_group string, name string"), "job": spark.createDataFrame([("j", 3)], "job string, order_quantity int"),
        "job_operation": spark.createDataFrame([("o", "Complete", 1.25)], "job_operation string, Status string, est_run_hrs double"),
        "time_ledger": spark.createDataFrame([(7, 0.12345, dt.datetime(2026, 2, 3, 20)), (8, None, None)], "ID long, actual_run_hrs double, record_date timestamp_ntz")}
    new = Erp(spark, migration.migrate(made_up, str(tmp_path), "2026-03-05 00:00:00", "-06:00"))
    first, second = new.time_ledger.orderBy("record_id").collect()
    assert (first.record_id, str(first.actual_run_hrs), first.record_date, first.op_group) == (7, "0.1235", dt.datetime(2026, 2, 4, 2), None)
    assert (second.record_id, second.actual_run_hrs, second.record_date) == (8, None, None)
    person, operation = new.employee.first(), new.job_operation.first()
    assert (person.active, person.hire_date, person.created_date) == (None, None, dt.datetime(2026, 3, 5)) and operation.operation_status == "Complete"
    assert new.op_group.first().active is True and new.job.first().job_status is None
    made_up["time_ledger"] = spark.createDataFrame([(7, 1e9)], "ID long, actual_run_hrs double")
    with pytest.raises(ValueError, match="actual_run_hrs"):
        migration.migrate(made_up, str(tmp_path / "other"), "2026-03-05 00:00:00", "-06:00")
    assert not (tmp_path / "other").exists()
