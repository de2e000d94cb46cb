"""Results about production orders that several tables share, published as one version.

Each run writes to a folder of its own below ``root``; readers follow the marker,
which is written last, so they see all tables of one run or those of the run before.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import orders
from ..sources import sinks
from ..sources.tables import Erp


def _stored(df: DataFrame, folder: str, table: str) -> DataFrame:
    path = os.path.join(folder, table)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """``table`` of the newest whole run, or None before the first."""
    version = sinks.read_text_file(spark, os.path.join(root, sinks.MARKER))
    return spark.read.parquet(os.path.join(root, f"v={version}", table)) if version else None


def advance_order_status(erp: Erp, root: str, as_of: str) -> DataFrame:
    """Write the tables ``job_operation`` and ``job`` after all booked work, and ``changes`` for the ERP.

    Returns each operation with its new status and its job's.  A run on its own result changes nothing.
    """
    version = uuid.uuid4().hex
    folder = os.path.join(root, f"v={version}")
    operations = _stored(orders.advanced_operations(erp, as_of), folder, "checked_operations")
    jobs = _stored(orders.advanced_jobs(erp.job, operations, as_of), folder, "checked_jobs")
    changes = None
    for rows, table, status in ((operations, "job_operation", "operation_status"), (jobs, "job", "job_status")):
        _stored(rows.drop("previous_status"), folder, table)
        changed = rows.where(~F.col(status).eqNullSafe(F.col("previous_status"))).select(
            F.lit(table).alias("changed_table"), F.col(table).alias("id"), "previous_status", F.col(status).alias("status"))
        changes = changed if changes is None else changes.unionByName(changed)
    _stored(changes, folder, "changes")
    sinks.write_text_file(erp.spark, os.path.join(root, sinks.MARKER), version)
    of_job = jobs.groupBy("job").agg(F.max("job_status").alias("job_status"))
    return operations.join(of_job, "job", "left").select("job_operation", "job", "operation_status", "job_status")


def settle_order_hours(erp: Erp, root: str) -> DataFrame:
    """Write ``hours`` (each booking's, split over its jobs) and ``job_hours`` (their total by job).  Returns the former."""
    version = uuid.uuid4().hex
    folder = os.path.join(root, f"v={version}")
    hours = _stored(orders.settled_hours(erp), folder, "hours")
    _stored(hours.groupBy("job").agg(F.sum("hours").cast("decimal(20,4)").alias("hours")), folder, "job_hours")
    sinks.write_text_file(erp.spark, os.path.join(root, sinks.MARKER), version)
    return hours
