"""Streams over appended rows: deduplicated terminal events, the daily center
report kept current, and continuous time-report ingestion.

Every stream reads with a declared schema and keeps its progress in a
checkpoint; ``foreachBatch`` sinks write under the batch id (overwritten if
a batch is replayed after a restart) or append keyed rows that are not yet
stored, so a replayed micro-batch writes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import utc_day
from ..operators import ingest, reports
from ..sources import sinks
from ..sources.schemas import RAW_REPORT, TERMINAL_EVENT, TIME_LEDGER
from ..sources.tables import Erp
from .terminal import file_stream

WATERMARK = "36 hours"


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------------ dedupe

def dedup_events(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Terminal events once per (device_id, seq), appended to a parquet sink.

    Copies share every value, so the watermark on ``ts`` bounds how long a
    key is remembered; a copy later than the watermark delay would be late.
    """
    ev = file_stream(spark, source, TERMINAL_EVENT).withWatermark("ts", WATERMARK)
    out = ev.dropDuplicatesWithinWatermark(["device_id", "seq"]).select(
        "device_id", "seq", "ts", "kind", "level", "received_at")
    sink = os.path.join(root, "events")
    _run(out.writeStream.format("parquet").option("path", sink).outputMode("append"),
         os.path.join(root, "checkpoint"))
    return spark.read.parquet(sink)


# ----------------------------------------------------- daily center report

REPORT_ROW_COLUMNS = ["record_id", "employee", "job_operation", "work_center", "completed_quantity",
                      "motor_time_seconds", "actual_run_hrs", "record_date"]


def daily_report_stream(spark: SparkSession, source: str, centers: DataFrame, root: str) -> DataFrame:
    """Keep the daily report current as ledger rows are appended.

    Each micro-batch stores its rows by day under its batch id, then
    recomputes only the days it touched from all stored rows of those days
    and replaces those day partitions of the report.
    """
    rows_path = os.path.join(root, "rows")
    report_path = os.path.join(root, "report")
    active = centers.where(F.col("active") == F.lit(True)).select("work_center")

    def write(batch: DataFrame, batch_id: int) -> None:
        b = batch.select(*REPORT_ROW_COLUMNS).withColumn("day", utc_day("record_date"))
        b.write.mode("overwrite").partitionBy("day").parquet(os.path.join(rows_path, f"batch={batch_id}"))
        days = [r[0] for r in b.select("day").distinct().collect()]
        if not days:
            return
        stored = spark.read.parquet(rows_path).where(F.col("day").isin(days))
        m = reports.ledger_day_measures(stored.drop("day")).join(active, "work_center", "left_semi")
        sinks.replace_partitions(m, report_path, ["day"])

    lg = file_stream(spark, source, TIME_LEDGER)
    _run(lg.writeStream.foreachBatch(write), os.path.join(root, "checkpoint"))
    if not sinks.exists(spark, report_path):
        return spark.createDataFrame([], "work_center string")
    return spark.read.parquet(report_path)


# ------------------------------------------------------ report ingestion

def ingest_stream(spark: SparkSession, source: str, erp: Erp, root: str, as_of: str) -> DataFrame:
    """Run the report API's ingestion per micro-batch.

    Per batch: decisions (stored under the batch id), accepted rows appended
    to the ledger keyed by record_id, rejects appended keyed by ingest_id,
    and the assignment snapshot: the latest completion time per (employee,
    operation) so far is carried as a small table, and each batch publishes
    the snapshot the report API rule gives for all completions so far.
    """
    dec_path = os.path.join(root, "decisions")
    comp_path = os.path.join(root, "completions")

    def write(batch: DataFrame, batch_id: int) -> None:
        d = ingest.ingest_decisions(ingest.parse_time_reports(batch), erp, as_of)
        target = os.path.join(dec_path, f"batch={batch_id}")
        d.write.mode("overwrite").parquet(target)
        d = spark.read.parquet(target)
        sinks.append_new(ingest.ledger_rows(d, with_group=True, recorded_by="api"), os.path.join(root, "ledger"),
                         ["record_id"], ["record_day"])
        rejects = d.where(~F.col("accepted")).select("ingest_id", "reject_reason", "received_at")
        sinks.append_new(rejects, os.path.join(root, "quarantine"), ["ingest_id"])
        new = (d.where(F.col("accepted") & (F.col("status") == F.lit("Completed")))
               .select("employee", "job_operation", "record_date"))
        prev = os.path.join(comp_path, f"batch={batch_id - 1}")
        if sinks.exists(spark, prev):
            new = new.unionByName(spark.read.parquet(prev))
        comp = new.groupBy("employee", "job_operation").agg(F.max("record_date").alias("record_date"))
        comp_target = os.path.join(comp_path, f"batch={batch_id}")
        comp.write.mode("overwrite").parquet(comp_target)
        comp = spark.read.parquet(comp_target).select(
            "employee", "job_operation", "record_date", F.lit(True).alias("accepted"),
            F.lit("Completed").alias("status"))
        snap = ingest.complete_assignments(erp.emp_assignment, comp, "api")
        sinks.publish(snap, os.path.join(root, "assignments"), str(batch_id))

    raw = file_stream(spark, source, RAW_REPORT)
    _run(raw.writeStream.foreachBatch(write), os.path.join(root, "checkpoint"))
    return spark.read.parquet(dec_path)
