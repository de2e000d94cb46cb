"""Replay received time reports onto the assignment snapshot, one UTC day at
a time, each day's snapshot building on the previous day's.

Applying day after day the rule "a completed report marks its (employee,
operation) assignments Completed with the report time" gives, after day d,
Completed with the latest report time up to d for every pair hit by day d.
So all daily versions come from one pass: each assignment carries its pair's
short list of hit days, the list of report days is exploded per row (a
generator, not a join), and every version is written in one partitioned
write, to a folder of the run's own.  The marker naming that folder is written
last, so readers keep the earlier run's versions until the new ones are whole.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import utc_day
from ..sources import sinks


def replay_days(assignments: DataFrame, decisions: DataFrame, root: str) -> DataFrame:
    """Write one snapshot version per report day; return per day the accepted
    reports, the rows hit that day and the rows Completed after it."""
    spark = decisions.sparkSession
    acc = decisions.where(F.col("accepted")).withColumn("day", utc_day("record_date"))
    reports = acc.groupBy("day").agg(F.count(F.lit(1)).alias("reports"))
    days = sorted(r["day"] for r in reports.select("day").collect())
    if not days:
        return spark.createDataFrame([], "day date, reports long, hits long, completed_total long")
    hits = (acc.where(F.col("status") == F.lit("Completed"))
            .groupBy(F.col("employee").alias("_e"), F.col("job_operation").alias("_o"), "day")
            .agg(F.max("record_date").alias("at"))
            .groupBy("_e", "_o").agg(F.collect_list(F.struct("day", "at")).alias("_hits")))
    a = assignments.join(hits, (assignments["employee"] == hits["_e"])
                         & (assignments["job_operation"] == hits["_o"]), "left")
    x = a.withColumn("v", F.explode(F.array(*[F.lit(d) for d in days])))
    upto = F.filter(F.coalesce("_hits", F.array()), lambda h: h["day"] <= F.col("v"))
    hit = F.size(upto) > 0
    last = F.array_max(F.transform(upto, lambda h: h["at"]))
    today = F.exists(F.coalesce("_hits", F.array()), lambda h: h["day"] == F.col("v"))
    cols = []
    for c in assignments.columns:
        if c == "status":
            cols.append(F.when(hit, F.lit("Completed")).otherwise(F.col("status")).alias("status"))
        elif c == "last_updated":
            cols.append(F.when(hit, last).otherwise(F.col("last_updated")).alias("last_updated"))
        else:
            cols.append(F.col(c))
    versions = x.select(*cols, today.alias("changed"), "v")
    run = uuid.uuid4().hex
    path = os.path.join(root, "versions", f"run={run}")
    versions.write.partitionBy("v").parquet(path)
    sinks.write_text_file(spark, os.path.join(root, sinks.MARKER), f"run={run}/v={days[-1].isoformat()}")
    stored = spark.read.parquet(path)
    per_day = stored.groupBy(F.col("v").cast("date").alias("day")).agg(
        F.sum(F.col("changed").cast("long")).alias("hits"),
        F.sum((F.col("status") == F.lit("Completed")).cast("long")).alias("completed_total"))
    return reports.join(per_day, "day").select("day", "reports", "hits", "completed_total")
