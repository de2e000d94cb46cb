"""The time ledger: conforming both writers' rows, repeated bookings, and the
integrity audit of the ERP tables against the schema's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import seconds_between, utc_day
from ..sources.tables import Erp

JOB_SEPARATOR = "-"


def split_joined_jobs(rows: DataFrame, jobs: DataFrame, text_col: str = "job",
                      id_col: str = "record_id") -> DataFrame:
    """Read '-'-joined job lists back into job keys.

    Job keys contain '-' themselves, so a joined text is segmented at '-'
    boundaries into the fewest pieces that are all job keys: candidate pieces
    (at most as many '-'-separated tokens as the longest key) are semi-joined
    with the job table, and a shortest path over the piece boundaries picks
    the segmentation, all in Spark expressions.  Returns ``(id_col, jobs)``
    for the rows that can be segmented into two or more keys.
    """
    keys = jobs.select(F.col("job").alias("_key"))
    max_tokens = keys.select(F.max(F.size(F.split("_key", JOB_SEPARATOR, -1)))).first()[0] or 1
    t = rows.select(id_col, F.split(F.col(text_col), JOB_SEPARATOR, -1).alias("_tok")) \
        .withColumn("_m", F.size("_tok"))
    cand = (t.select(id_col, "_tok", "_m", F.explode(F.sequence(F.lit(0), F.col("_m") - 1)).alias("_i"))
            .select(id_col, "_tok", "_m", "_i",
                    F.explode(F.sequence(F.lit(1), F.least(F.lit(max_tokens), F.col("_m") - F.col("_i"))))
                    .alias("_len"))
            .select(id_col, "_m", "_i", (F.col("_i") + F.col("_len")).alias("_j"),
                    F.array_join(F.slice("_tok", F.col("_i") + 1, F.col("_len")), JOB_SEPARATOR).alias("_piece")))
    edges = cand.join(keys, cand["_piece"] == keys["_key"], "left_semi")
    per_row = edges.groupBy(id_col, "_m").agg(
        F.sort_array(F.collect_list(F.struct("_i", "_j", "_piece"))).alias("_edges"))
    big = F.lit(1 << 30)
    init = F.transform(F.sequence(F.lit(0), F.col("_m")),
                       lambda p: F.struct(F.when(p == 0, F.lit(0)).otherwise(big).alias("n"),
                                          F.lit(-1).alias("prev"), F.lit("").alias("piece")))

    def relax(acc: Column, e: Column) -> Column:
        cand_n = acc[e["_i"]]["n"] + 1
        return F.transform(acc, lambda v, idx: F.when(
            (idx == e["_j"]) & (cand_n < v["n"]),
            F.struct(cand_n.alias("n"), e["_i"].alias("prev"), e["_piece"].alias("piece"))).otherwise(v))

    dp = per_row.select(id_col, "_m", F.aggregate("_edges", init, relax).alias("_dp"))
    dp = dp.where(F.col("_dp")[F.col("_m")]["n"] < big)

    def back(acc: Column, _x: Column) -> Column:
        pos = acc["pos"]
        step = F.col("_dp")[pos]
        return F.when(pos > 0, F.struct(step["prev"].alias("pos"),
                                        F.concat(F.array(step["piece"]), acc["segs"]).alias("segs"))).otherwise(acc)

    init_back = F.struct(F.col("_m").alias("pos"), F.array().cast("array<string>").alias("segs"))
    out = dp.select(id_col, F.aggregate(F.sequence(F.lit(1), F.col("_m")), init_back, back)["segs"].alias("jobs"))
    return out.where(F.size("jobs") >= 2)


def conform_ledger(erp: Erp) -> DataFrame:
    """Ledger rows of both writers with a job list, writer tag and UTC record day.

    ``jobs`` is [job] for a job key, else the shortest segmentation of the
    joined text into two or more job keys, else [job].
    """
    ledger = erp.time_ledger
    keys = erp.job.select(F.col("job").alias("_key"))
    unknown = ledger.join(keys, ledger["job"] == keys["_key"], "left_anti").select("record_id", "job")
    split = split_joined_jobs(unknown, erp.job).withColumnRenamed("jobs", "_split")
    j = ledger.join(split, "record_id", "left")
    return j.select(
        *ledger.columns,
        utc_day("record_date").alias("record_day"),
        F.when(F.col("motor_time_seconds").isNotNull(), F.lit("terminal")).otherwise(F.lit("api")).alias("writer"),
        F.coalesce(F.col("_split"), F.array(F.col("job"))).alias("jobs"))


BOOKING_KEY = ["employee", "job", "job_operation", "work_center", "actual_run_hrs", "status"]


def duplicate_bookings(erp: Erp, within_seconds: int = 60) -> DataFrame:
    """Ledger rows repeating an earlier booking of the same work within a minute.

    The nearest earlier row of the same booking key in (record_date,
    record_id) order is the previous row of that key.  So that one heavily
    repeated booking does not land in one task, rows are split into
    ``within_seconds`` buckets per key: the previous row is either the
    previous row inside the bucket (a window over key and bucket) or the last
    row of the key's previous bucket (an aggregate joined back); anything
    older is too old anyway.
    """
    step = int(within_seconds) * 1_000_000
    x = erp.time_ledger.select(*BOOKING_KEY, "record_id", "record_date").withColumn(
        "_b", F.floor(F.unix_micros("record_date") / step))
    w = Window.partitionBy(*BOOKING_KEY, "_b").orderBy(F.col("record_date").asc_nulls_first(), "record_id")
    x = x.withColumn("_prev", F.lag(F.struct("record_date", "record_id")).over(w))
    last = x.groupBy(*BOOKING_KEY, "_b").agg(F.max(F.struct("record_date", "record_id")).alias("_last"))
    last = last.select(*[F.col(c).alias(f"_k_{c}") for c in BOOKING_KEY], (F.col("_b") + 1).alias("_k_b"), "_last")
    first = x.where(F.col("_prev").isNull() & F.col("_b").isNotNull())
    cond = [first[c].eqNullSafe(last[f"_k_{c}"]) for c in BOOKING_KEY] + [first["_b"] == last["_k_b"]]
    from_prev_bucket = first.join(last, cond, "inner").select("record_id", "record_date", F.col("_last").alias("_e"))
    in_bucket = x.where(F.col("_prev").isNotNull()).select("record_id", "record_date", F.col("_prev").alias("_e"))
    cand = in_bucket.unionByName(from_prev_bucket)
    gap = seconds_between(F.col("_e.record_date"), F.col("record_date"))
    return cand.where(gap <= within_seconds).select(
        "record_id", F.col("_e.record_id").alias("earlier_record_id"), gap.alias("gap_seconds"))


def _fk(child: DataFrame, table: str, key: str, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    p = parent.select(F.col(parent_key).alias("_pk"))
    missing = child.where(F.col(column).isNotNull()).join(p, F.col(column) == F.col("_pk"), "left_anti")
    return missing.select(F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
                          F.lit(f"fk:{column}").alias("rule"))


NOT_NULL_RULES = {
    "employee": ["first_name", "last_name"],
    "job": ["part_number", "order_quantity"],
    "op_group": ["name"],
    "job_operation": ["job", "work_center"],
    "emp_assignment": ["employee", "work_center"],
    "time_ledger": ["employee", "job", "job_operation", "work_center", "actual_run_hrs"],
    "center_device": ["work_center"],
}

AUDITED_TABLES = ["employee", "job", "op_group", "work_center", "job_operation", "emp_assignment",
                  "time_ledger", "center_device"]


def integrity_audit(erp: Erp) -> DataFrame:
    """One row per (table, key, rule) the ERP tables violate.

    Rules: duplicate first column, the schema's NOT NULL columns, and foreign
    keys (non-null values must exist in the parent; the ledger's job counts
    each element of its conformed job list).
    """
    parts = []
    for name in AUDITED_TABLES:
        df = getattr(erp, name)
        key = df.columns[0]
        dup = df.groupBy(key).count().where(F.col("count") > 1)
        parts.append(dup.select(F.lit(name).alias("table"), F.col(key).cast("string").alias("key"),
                                F.lit("duplicate_key").alias("rule")))
        cols = NOT_NULL_RULES.get(name, [])
        if cols:
            arr = F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols])
            parts.append(df.select(F.lit(name).alias("table"), F.col(key).cast("string").alias("key"),
                                   F.explode(F.array_compact(arr)).alias("rule")))
    ops, a, lg = erp.job_operation, erp.emp_assignment, erp.time_ledger
    parts += [
        _fk(ops, "job_operation", "job_operation", "job", erp.job, "job"),
        _fk(ops, "job_operation", "job_operation", "op_group", erp.op_group, "op_group"),
        _fk(ops, "job_operation", "job_operation", "work_center", erp.work_center, "work_center"),
        _fk(a, "emp_assignment", "assignment_id", "employee", erp.employee, "employee"),
        _fk(a, "emp_assignment", "assignment_id", "job_operation", erp.job_operation, "job_operation"),
        _fk(a, "emp_assignment", "assignment_id", "op_group", erp.op_group, "op_group"),
        _fk(a, "emp_assignment", "assignment_id", "work_center", erp.work_center, "work_center"),
        _fk(lg, "time_ledger", "record_id", "employee", erp.employee, "employee"),
        _fk(lg, "time_ledger", "record_id", "job_operation", erp.job_operation, "job_operation"),
        _fk(lg, "time_ledger", "record_id", "work_center", erp.work_center, "work_center"),
        _fk(erp.center_device, "center_device", "device_id", "work_center", erp.work_center, "work_center"),
    ]
    keys = erp.job.select(F.col("job").alias("_key"))
    unknown = lg.where(F.col("job").isNotNull()).join(keys, lg["job"] == keys["_key"], "left_anti") \
        .select("record_id", "job")
    split = split_joined_jobs(unknown, erp.job)
    parts.append(unknown.join(split, "record_id", "left_anti").select(
        F.lit("time_ledger").alias("table"), F.col("record_id").cast("string").alias("key"),
        F.lit("fk:job").alias("rule")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()
