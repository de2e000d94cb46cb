"""Older table layouts conform to the declared schema."""

from __future__ import annotations

import datetime as dt

from shopfloor.sources import schemas
from shopfloor.sources.conform import conform_table, conform_union


def test_minimal_ledger_layout(spark):
    # Made-up rows in the minimal layout: ID key, FLOAT hours, local times.
    rows = [(7, "E1", "J1", "O1", "C 1", 10, 8, 7200, 2.00004, "Completed", dt.datetime(2026, 2, 5, 6, 0, 0))]
    df = spark.createDataFrame(rows, "ID long, Employee string, Job string, Job_Operation string, Work_Center string, "
                                     "Order_Quantity int, Completed_Quantity int, Motor_Time_Seconds int, "
                                     "Actual_Run_Hrs double, Status string, Record_Date timestamp")
    out = conform_table(df, "time_ledger", "2026-03-05 00:00:00", source_tz="UTC")
    assert out.schema == schemas.TIME_LEDGER
    r = out.first()
    assert r["record_id"] == 7 and str(r["actual_run_hrs"]) == "2.0000" and r["op_group"] is None


def test_operation_status_and_defaults_for_absent_columns(spark):
    df = spark.createDataFrame([("O1", "Not_Started", "J1", "C 1", "x", None, None)],
                               "Job_Operation string, Status string, Job string, Work_Center string, "
                               "Description string, Op_Group string, Est_Run_Hrs double")
    out = conform_table(df, "job_operation", "2026-03-05 00:00:00")
    r = out.first()
    assert r["operation_status"] == "Not_Started"
    assert r["est_run_hrs"] is None  # present but NULL stays NULL
    assert r["created_date"] == dt.datetime(2026, 3, 5, 0, 0)
    emp = spark.createDataFrame([("E1", "A", "B")], "Employee string, First_Name string, Last_Name string")
    both = conform_union([emp, emp], "employee", "2026-03-05 00:00:00")
    assert both.count() == 2 and both.first()["active"] is True


def test_report_views_cover_one_day(spark, small):
    from pyspark.sql import functions as F
    from shopfloor.sources.conform import register_views
    from shopfloor.sources.tables import load
    erp = load(spark, small)
    day = erp.time_ledger.agg(F.max("record_date")).first()[0].date().isoformat()
    register_views(spark, erp, day)
    hours = spark.sql(f"""select sum(actual_run_hrs) from time_ledger join work_center using (work_center)
                          where active and record_date >= '{day}' and record_date < date_add('{day}', 1)""").first()[0]
    assert hours and spark.sql("select sum(booked_hours) from center_staffing_performance").first()[0] == hours
    assert spark.sql("select sum(total_hours) from daily_center_report").first()[0] == hours


def test_one_center_equals_its_part_of_all(spark, small):
    from shopfloor.operators import dispatch
    from shopfloor.sources.tables import load
    erp = load(spark, small)
    for rows in (dispatch.task_queue, dispatch.center_assignments):
        everywhere = rows(erp).collect()
        center = everywhere[0]["work_center"]
        key = lambda r: r["position"]
        assert sorted(rows(erp, center=center).collect(), key=key) == sorted(
            (r for r in everywhere if r["work_center"] == center), key=key)
