"""Properties of the writing jobs and of the queries SQL cannot state."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor import queries
from shopfloor.operators import ingest, planning
from shopfloor.sources import sinks


def test_snapshot_replay_ends_at_the_api_snapshot(spark, small):
    queries.assignment_snapshot_replay(spark, small)
    root = queries.output_dir(spark, "assignment_snapshots", small)
    newest = sinks.read_text_file(spark, os.path.join(root, sinks.MARKER))
    before = spark.read.parquet(os.path.join(root, "versions", newest))
    rows = before.count()
    queries.assignment_snapshot_replay(spark, small)
    assert before.count() == rows  # a rerun leaves the version in use whole
    newest = sinks.read_text_file(spark, os.path.join(root, sinks.MARKER))
    final = spark.read.parquet(os.path.join(root, "versions", newest)).select("assignment_id", "status", "last_updated")
    api = queries.complete_assignments_api(spark, small).select("assignment_id", "status", "last_updated")
    assert final.exceptAll(api).count() == 0 and api.exceptAll(final).count() == 0


def test_stream_sessions_equal_batch(spark, small):
    a = queries.stream_terminal_sessions(spark, small).drop("completed_quantity")
    s = queries._sessions(spark, small).where(F.col("outcome").isin("submitted", "closed", "timeout"))
    b = queries._union_sessions_view(s).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approximate_quantiles_within_rank_bound(spark, small):
    got = {r["work_center"]: r for r in queries.approx_session_hours_quantiles(spark, small).collect()}
    lg = spark.read.parquet(os.path.join(small, "time_ledger.parquet"))
    for wc, rows in lg.groupBy("work_center").agg(F.sort_array(F.collect_list(
            F.col("actual_run_hrs").cast("double"))).alias("v")).collect():
        n = len(rows)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            val = got[wc][col]
            ranks = [i + 1 for i, x in enumerate(rows) if x == val]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approximate_distinct_operators(spark, small):
    lg = spark.read.parquet(os.path.join(small, "time_ledger.parquet"))
    exact = {(r[0], r[1]): r[2] for r in lg.groupBy(
        "work_center", F.to_date("record_date").alias("d")).agg(F.countDistinct("employee")).collect()}
    for r in queries.approx_distinct_operators_daily(spark, small).collect():
        e = exact[(r["work_center"], r["day"])]
        assert r["operators"] == e if e <= 20 else abs(r["operators"] - e) <= round(0.05 * e)


def test_run_hours_model_beats_the_estimate(spark, small):
    from shopfloor.sources.tables import Erp
    erp = Erp(spark, small)
    out = queries.run_hours_model(spark, small)
    assert out.where(F.col("predicted_hours") < 0).count() == 0
    mae = out.select("holdout_mae").distinct().collect()
    assert len(mae) <= 1
    rows = planning.labelled_rows(erp).where(F.pmod("record_id", F.lit(5)) == 0)
    base = rows.agg(F.avg(F.abs(F.col("y") - F.col("est")))).first()[0]
    if mae:
        assert mae[0][0] <= base + 1e-9


def test_parse_and_validate_made_up_bodies(spark):
    # Made-up report bodies for the test, one per rule.
    bodies = [
        (1, '{"Employee":"E1","Job":"J1","Job_Operation":"O1","Work_Center":"C 1","Part_Number":"P",'
            '"Actual_Run_Hrs":1.25,"Status":"Completed"}', None),
        (2, '{oops', "invalid_json"), (3, '{}', "invalid_json"), (4, '[]', "invalid_json"), (5, '', "invalid_json"),
        (6, '{"Employee":"E1","Job":"","Job_Operation":"O1"}', "missing_Job"),
        (7, '{"Employee":"E1","Job":"J1","Job_Operation":"O1","Work_Center":"C","Part_Number":"P",'
            '"Actual_Run_Hrs":"1.5h","Status":"Partial"}', None),
        (8, '{"Employee":"E1","Job":"J1","Job_Operation":"O1","Work_Center":"C","Part_Number":"P",'
            '"Actual_Run_Hrs":-0.1,"Status":"Completed"}', "negative_hours"),
        (9, '{"Employee":"E1","Job":"J1","Job_Operation":"O1","Work_Center":"C","Part_Number":"P",'
            '"Actual_Run_Hrs":24.00001,"Status":"Completed"}', "hours_over_24"),
        (10, '{"Employee":"E1","Job":"J1","Job_Operation":"O1","Work_Center":"C","Part_Number":"P",'
             '"Actual_Run_Hrs":24,"Status":"Completed"}', None),
        (11, '{"Employee":"E1","Job":"J1","Job_Operation":"O1","Work_Center":"C","Part_Number":"P",'
             '"Actual_Run_Hrs":"abc","Status":"Completed"}', None),
    ]
    raw = spark.createDataFrame([(i, None, b) for i, b, _ in bodies], "ingest_id long, received_at timestamp, body string")
    v = {r["ingest_id"]: r for r in ingest.validate_time_reports(ingest.parse_time_reports(raw)).collect()}
    for i, _, reason in bodies:
        assert v[i]["reject_reason"] == reason, i
    assert v[7]["hours"] == 1.5 and v[11]["hours"] == 0.0 and v[10]["hours"] == 24.0


def test_master_row_loads_quarantine_bad_rows(spark):
    from shopfloor.sources.tables import Erp
    erp = Erp(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    # Made-up incoming employees: a good one, a repeated key, a blank name, an over-long id.
    rows = [("N1", "Ana", "Lopez"), ("N2", "Bo", "X"), ("N2", "Bo", "Y"), ("N3", "", "Z"), ("N" * 60, "C", "D")]
    inc = spark.createDataFrame(rows, "employee string, first_name string, last_name string")
    got = {(r["employee"], r["reject_reason"]) for r in ingest.load_master_rows(inc, erp, "employee", "2026-03-05").collect()}
    assert got == {("N1", None), ("N2", "duplicate_key"), ("N3", "missing_required"), ("N" * 60, "too_long")}


def test_stream_independent_of_micro_batch_split(spark, small, tmp_path):
    from shopfloor.operators import sessions
    from shopfloor.sources.tables import Erp
    from shopfloor.streaming import terminal
    erp = Erp(spark, small)
    # The events arrive as four files in order of arrival, one file per micro-batch.
    ev = erp.terminal_event.withColumn("_part", F.ntile(4).over(Window.orderBy("received_at", "device_id", "seq")))
    inbox = str(tmp_path / "inbox")
    for i in range(1, 5):
        ev.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(inbox)
    root = str(tmp_path / "stream")
    terminal.finish(spark, [inbox], erp.center_device, root, queries.AS_OF, max_files=1)
    got = sessions.with_timestamps(terminal.stream_sessions(spark, root).drop("batch")).select(
        "device_id", "start_seq", "outcome", "ended_at", "motor_seconds", "elapsed_ms")
    want = queries._sessions(spark, small).where(F.col("outcome").isin("submitted", "closed", "timeout")).select(
        "device_id", "start_seq", "outcome", "ended_at", "motor_seconds", "elapsed_ms")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_time_reports_parse_back_to_their_fields(spark, small):
    p = queries.time_report_payloads(spark, small)
    raw = p.select("device_id", "start_seq", F.lit(None).cast("timestamp").alias("received_at"),
                   F.col("report").alias("body"))
    parsed = ingest.parse_time_reports(raw, keys=("device_id", "start_seq"))
    cols = ["employee", "job", "job_operation", "op_group", "work_center", "part_number", "status"]
    a = p.select("device_id", "start_seq", *cols, F.col("actual_run_hrs").alias("hours"))
    b = parsed.select("device_id", "start_seq", *cols, "hours")
    assert parsed.where(~F.col("is_object")).count() == 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bodies_with_text_after_the_object_are_no_reports(spark):
    made_up = ['{"a": 1}', ' {"a": 1}\n ', '{"a": 1} x', '{"a": 1} {"b": 2}', '{"a": 1}}', '{"a": 1},', '{"a": 1}, {"b": 2}', '{"a": 1}, "b": 2',
               '{"a": 1}] x', '{"a": 1}} x', "[1]", "{}", None]
    raw = spark.createDataFrame(list(enumerate(made_up)), "ingest_id long, body string").withColumn("received_at", F.lit(None).cast("timestamp"))
    assert [r.ingest_id for r in ingest.parse_time_reports(raw).where("is_object").collect()] == [0, 1]
