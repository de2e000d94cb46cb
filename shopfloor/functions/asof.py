"""For each event, the last earlier time of its key, without joining all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .exprs import utc_day


def last_before(events: DataFrame, times: DataFrame, by: Sequence[str], at: str, name: str) -> DataFrame:
    """``events`` with ``name``: the latest ``time`` in ``times`` of equal ``by`` that isn't after ``at``; null if none.

    Both are put in one order of time.  This is done within each UTC day of a key
    first; only the latest time of each day then passes on to later days.  So a
    key with many events is spread over its days.  Null keys have no times.
    """
    kept = F.struct(*events.columns)
    known = times.dropna(subset=[*by, "time"]).select(*by, F.col("time").alias("_at"), F.col("time").alias("_time")).distinct()
    both = events.select(*by, F.col(at).alias("_at"), kept.alias("_event")).unionByName(known, allowMissingColumns=True) \
        .withColumn("_day", utc_day("_at"))
    # At equal times, the known time comes first and counts.
    in_day = Window.partitionBy(*by, "_day").orderBy("_at", F.col("_event").isNotNull())
    days = both.groupBy(*by, "_day").agg(F.max("_time").alias("_latest"))
    carried = F.max("_latest").over(Window.partitionBy(*by).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*[F.col(c).alias(f"_k_{c}") for c in (*by, "_day")], carried.alias("_carried"))
    found = both.withColumn("_time", F.max("_time").over(in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .where("_event is not null")
    same = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in (*by, "_day")]
    return found.join(days, same, "left").select("_event.*", F.coalesce("_time", "_carried").alias(name))
