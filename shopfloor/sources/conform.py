"""Conform the plant's table layouts to one schema, and expose SQL views.

Two older layouts exist besides the current one: a minimal layout (ledger
key ``ID``, operation status column ``Status``, hours as FLOAT, local
times) and column names in the ERP's original capitalisation.  Conforming
renames, casts to the declared types, converts local times to UTC, adds
missing columns and fills defaults only where a column is absent (present
NULLs stay NULL).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas
from .tables import Erp

# Columns renamed from older layouts to the current names.
RENAMES = {
    "time_ledger": {"id": "record_id"},
    "job_operation": {"status": "operation_status"},
}

# Defaults for columns a layout does not have at all.
ABSENT_DEFAULTS = {"active": True, "est_run_hrs": 0}
DATE_DEFAULTS = ("created_date", "last_modified", "record_date", "last_updated", "assigned_date")


def conform_table(df: DataFrame, name: str, as_of: str, source_tz: str = "UTC", *others: str) -> DataFrame:
    """``df`` in the declared schema of table ``name``, and any ``others`` of its columns as they are.

    Column names are matched case-insensitively after the renames; times are
    read as wall-clock times of ``source_tz`` and stored as UTC instants;
    absent date columns get ``as_of``, absent flags true, an absent estimate 0.
    """
    target = schemas.TABLES[name]
    renames = RENAMES.get(name, {})
    present = {}
    for c in df.columns:
        low = c.lower()
        present[renames.get(low, low)] = c
    cols = []
    for f in target.fields:
        if f.name in present:
            c = F.col(present[f.name])
            if f.dataType.simpleString() == "timestamp" and source_tz != "UTC":
                c = F.to_utc_timestamp(c.cast("timestamp"), source_tz)
            elif f.dataType.simpleString().startswith("decimal"):
                c = F.round(c.try_cast("decimal(38,10)"), f.dataType.scale)
            cols.append(c.try_cast(f.dataType).alias(f.name))
        elif f.name in ABSENT_DEFAULTS:
            cols.append(F.lit(ABSENT_DEFAULTS[f.name]).cast(f.dataType).alias(f.name))
        elif f.name in DATE_DEFAULTS:
            cols.append(F.lit(as_of).cast("timestamp").alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *others)


def conform_union(frames: list[DataFrame], name: str, as_of: str, source_tz: str = "UTC") -> DataFrame:
    """Rows of several layouts of one table, conformed and unioned."""
    out = None
    for df in frames:
        c = conform_table(df, name, as_of, source_tz)
        out = c if out is None else out.unionByName(c)
    return out


def register_views(spark: SparkSession, erp: Erp, day: str | None = None) -> None:
    """Temp views of the tables and of the four report views, for ``spark.sql``.

    The two views of work centers report on the UTC ``day``, or on the day of this call.
    """
    from ..operators import dispatch, reports
    for t in schemas.TABLES:
        getattr(erp, t).createOrReplaceTempView(t)
    dispatch.active_assignments(erp).createOrReplaceTempView("active_assignments")
    reports.production_sessions(erp).createOrReplaceTempView("production_sessions")
    day = day or dt.datetime.now(dt.timezone.utc).date().isoformat()
    reports.center_staffing_performance(erp, day).createOrReplaceTempView("center_staffing_performance")
    reports.daily_center_report(erp, day, day).createOrReplaceTempView("daily_center_report")
