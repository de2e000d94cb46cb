"""Dispatch: what each work center's terminal offers an operator.

Open operations, task lists (groups of operations or standalone operations),
assignment lists and the per-center dispatch lists, for every work center in
one job.  Status values are compared exactly (binary), as stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import numbered
from ..sources.tables import Erp

OPEN_JOB = ["Open", "In_Progress"]
OPEN_OPERATION = ["Not_Started", "In_Progress"]
ACTIVE_ASSIGNMENT = ["Assigned", "In_Progress"]

OPEN_OPERATION_COLUMNS = [
    "job_operation", "job", "op_group", "work_center", "description", "est_run_hrs",
    "operation_status", "job_status", "order_quantity", "part_number",
]


def _operation_filter(rule: str) -> Column:
    job_open = F.col("job_status").isin(OPEN_JOB)
    if rule == "listed":
        return job_open & F.col("operation_status").isin(OPEN_OPERATION)
    if rule == "not_complete":
        return job_open & (F.col("operation_status") != F.lit("Complete"))
    if rule == "job_only":
        return job_open
    if rule == "all":
        return F.lit(True)
    raise ValueError(f"unknown operation rule {rule!r}")


def operations_with_job(erp: Erp, rule: str = "listed") -> DataFrame:
    """Operations joined exactly to their job, filtered by ``rule``.

    ``listed``: open job and operation Not_Started or In_Progress;
    ``not_complete``: open job, operation status not 'Complete';
    ``job_only``: open job; ``all``: every operation whose job exists.
    NULL statuses fail every test.
    """
    ops = erp.job_operation
    jobs = erp.job.select("job", "job_status", "order_quantity", "part_number")
    return (ops.join(jobs, "job", "inner")
            .where(_operation_filter(rule)))


def open_operations(erp: Erp, rule: str = "listed") -> DataFrame:
    """Open operations of open jobs for every work center (the task-queue base)."""
    return operations_with_job(erp, rule).select(*OPEN_OPERATION_COLUMNS)


def _with_task_key(ops: DataFrame, erp: Erp) -> DataFrame:
    """Attach the task key: the matched group, else the operation itself."""
    groups = erp.op_group.select(F.col("op_group").alias("_g_id"), F.col("name").alias("_g_name"))
    j = ops.join(groups, ops["op_group"] == groups["_g_id"], "left")
    matched = F.col("_g_id").isNotNull()
    return j.select(
        *ops.columns,
        F.when(matched, F.col("_g_id")).otherwise(F.col("job_operation")).alias("task_id"),
        F.when(matched, F.col("_g_name")).otherwise(F.col("description")).alias("name"),
        F.when(matched, 1).otherwise(0).alias("es_grupo"),
        F.col("_g_id").alias("matched_group"),
    )


def _mean_double(c: str) -> Column:
    """Mean of the non-null decimals as double: exact decimal sum / count."""
    return (F.sum(c).cast("double") / F.count(c)).alias(c + "_mean")


def _task_rows(erp: Erp, rule: str) -> DataFrame:
    ops = operations_with_job(erp, rule)
    return _with_task_key(ops, erp)


def task_queue(erp: Erp, rule: str = "listed", terminal: bool = False, center: str | None = None) -> DataFrame:
    """Per work center, the tasks an operator can pick, numbered by name.

    A task is a matched operation group (es_grupo 1) or a standalone operation.
    Lists are sorted, jobs keep repeats; ``total_quantity`` counts a job once
    per member operation and ``distinct_job_quantity`` once per task.
    ``terminal=True`` gives the motor-time terminal's variant: any operation not
    'Complete' counts, standalone ids are NULL and missing totals are 0.
    With ``center``, only that work center's operations are read and numbered.
    """
    if terminal:
        rule = "not_complete"
    rows = _task_rows(erp, rule)
    if center is not None:
        rows = rows.where(F.col("work_center") == center)
    keys = ["work_center", "task_id", "name", "es_grupo"]
    # One row per job of a task first: a job's quantity then counts once without comparing jobs.
    per_job = rows.groupBy(*keys, "job", F.col("order_quantity").cast("long").alias("_quantity")).agg(
        F.max("matched_group").alias("_group"),
        F.collect_list("job").alias("_jobs"),
        F.collect_list("job_operation").alias("_operations"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("est_run_hrs").alias("_hours"),
        F.count("est_run_hrs").alias("_estimated"))
    agg = per_job.groupBy(*keys).agg(
        F.max("_group").alias("_group"),
        F.sort_array(F.flatten(F.collect_list("_jobs"))).alias("jobs"),
        F.sort_array(F.flatten(F.collect_list("_operations"))).alias("job_operations"),
        F.sum(F.col("_quantity") * F.col("_n")).alias("total_quantity"),
        F.coalesce(F.sum("_quantity"), F.lit(0).cast("long")).alias("distinct_job_quantity"),
        (F.sum("_hours").cast("double") / F.sum("_estimated")).alias("est_hours"))
    if terminal:
        agg = agg.select(
            *keys, F.col("_group").alias("op_group_id"), "jobs", "job_operations",
            F.coalesce("total_quantity", F.lit(0).cast("long")).alias("total_quantity"),
            "distinct_job_quantity",
            F.coalesce("est_hours", F.lit(0.0)).alias("est_hours"))
    else:
        agg = agg.select(
            *keys, F.coalesce("_group", F.lit("")).alias("op_group_id"), "jobs",
            "job_operations", "total_quantity", "distinct_job_quantity", "est_hours")
    out = numbered(agg, ["work_center"], [F.col("name").asc_nulls_first(), F.col("task_id").asc_nulls_first(),
                                          F.col("es_grupo")])
    return out.select("work_center", "task_id", "op_group_id", "name", "es_grupo", "jobs",
                      "job_operations", "total_quantity", "distinct_job_quantity", "est_hours",
                      "position")


def task_queue_distinct(erp: Erp) -> DataFrame:
    """Task list with distinct sorted lists; a standalone task's id is its operation."""
    rows = _task_rows(erp, "listed")
    keys = ["work_center", "task_id", "name", "es_grupo"]
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_set("job")).alias("jobs"),
        F.sort_array(F.collect_set("job_operation")).alias("job_operations"),
        F.sum(F.col("order_quantity").cast("long")).alias("total_quantity"),
        _mean_double("est_run_hrs").alias("est_hours"),
    ).select("work_center", "task_id", F.col("task_id").alias("op_group_id"), "name", "es_grupo",
             "jobs", "job_operations", "total_quantity", "est_hours")


def task_summary(erp: Erp) -> DataFrame:
    """Tasks over all operations of open jobs, finished ones included."""
    rows = _task_rows(erp, "job_only")
    return rows.groupBy("work_center", "task_id", "name").agg(
        F.coalesce(F.max("matched_group"), F.lit("")).alias("op_group_id"),
        F.sort_array(F.collect_list("job")).alias("jobs"),
        F.sum(F.col("order_quantity").cast("long")).alias("total_quantity"),
    ).select("work_center", "task_id", "op_group_id", "name", "jobs", "total_quantity")


def operation_tasks(erp: Erp) -> DataFrame:
    """One task row per operation (any status) whose job exists."""
    rows = _task_rows(erp, "all")
    return rows.select(
        "work_center", "job_operation", "task_id",
        F.coalesce("matched_group", F.lit("")).alias("op_group_id"), "name", "es_grupo",
        F.array("job").alias("jobs"),
        F.col("order_quantity").cast("long").alias("total_quantity"),
        F.col("est_run_hrs").cast("double").alias("est_hours"))


def active_employees(erp: Erp) -> DataFrame:
    """Active employees with a display name, numbered as the terminal lists them."""
    emp = erp.employee.where(F.col("active") == F.lit(True)).select(
        "employee", "first_name", "last_name",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("display_name"))
    return numbered(emp, [], [F.col("first_name").asc_nulls_first(), F.col("last_name").asc_nulls_first(),
                              F.col("employee").asc_nulls_first()])


# ---------------------------------------------------------------- assignments

def _assignment_details(erp: Erp, a: DataFrame, own_op: bool = True) -> DataFrame:
    """Employee names and shift, own operation, group name and job of assignments."""
    emp = erp.employee.select("employee", "first_name", "last_name",
                              F.col("shift").alias("employee_shift_code"), F.col("active").alias("_emp_active"))
    shifts = erp.work_shift.select(F.col("shift").alias("_shift"), F.col("shift_name").alias("employee_shift_name"))
    groups = erp.op_group.select(F.col("op_group").alias("_grp"), F.col("name").alias("op_group_name"))
    ops = erp.job_operation.select(F.col("job_operation").alias("_op"), F.col("job").alias("_op_job"),
                                   F.col("description").alias("_op_desc"),
                                   F.col("est_run_hrs").alias("_op_est"))
    jobs = erp.job.select(F.col("job").alias("_job"), "order_quantity", "part_number", "due_date")
    x = a.join(emp, "employee", "inner")
    x = x.join(shifts, x["employee_shift_code"] == shifts["_shift"], "left")
    x = x.join(ops, x["job_operation"] == ops["_op"], "left")
    x = x.join(groups, x["op_group"] == groups["_grp"], "left")
    x = x.join(jobs, x["_op_job"] == jobs["_job"], "left")
    return x


def active_assignments(erp: Erp) -> DataFrame:
    """Assignments Assigned or In_Progress of active employees, with their details."""
    a = erp.emp_assignment.where(F.col("status").isin(ACTIVE_ASSIGNMENT))
    x = _assignment_details(erp, a).where(F.col("_emp_active") == F.lit(True))
    group_only = F.col("job_operation").isNull()
    return x.select(
        "assignment_id", "employee", "first_name", "last_name", "employee_shift_code",
        "employee_shift_name", "op_group", "job_operation", "work_center", "status", "last_updated",
        F.when(group_only, F.lit(None)).otherwise(F.col("_op_est")).cast("decimal(10,2)").alias("est_run_hrs"),
        F.when(group_only, F.lit(None)).otherwise(F.col("_op_job")).cast("string").alias("job"),
        F.when(group_only, F.col("op_group_name")).otherwise(F.col("_op_desc")).alias("description"),
        "op_group_name", "order_quantity", "part_number", "due_date",
        F.when(F.col("op_group").isNotNull() & group_only, 1).otherwise(0).alias("es_grupo"),
    )


def center_assignments(erp: Erp, center: str | None = None) -> DataFrame:
    """Per work center, or for ``center`` only, active employees' assignments that are not Closed, numbered."""
    a = erp.emp_assignment.where(F.col("status") != F.lit("Closed"))
    if center is not None:
        a = a.where(F.col("work_center") == center)
    x = _assignment_details(erp, a).where(F.col("_emp_active") == F.lit(True))
    group_only = F.col("job_operation").isNull()
    rows = x.select(
        "work_center", "assignment_id", "employee", "first_name", "last_name", "status",
        "job_operation", "op_group",
        F.when(group_only, F.lit(None)).otherwise(F.col("_op_job")).cast("string").alias("job"),
        F.when(group_only, F.col("op_group_name")).otherwise(F.col("_op_desc")).alias("description"),
        F.when(F.col("op_group").isNotNull() & group_only, 1).otherwise(0).alias("es_grupo"),
        "last_updated")
    return numbered(rows, ["work_center"], [F.col("employee").asc_nulls_first(),
                                            F.col("last_updated").desc_nulls_last(),
                                            F.col("assignment_id").asc_nulls_first()])


def _assignment_members(a: DataFrame, members: DataFrame, dedupe: bool) -> DataFrame:
    """Open assignments ``a`` paired with each of ``members`` (operations by ``_m_group``) of their group.

    The pairing is an inner join plus the assignments without members, rather
    than a left join, so adaptive execution may split a large group on both
    sides of the join.  What a list shows of assignments and members is joined to
    them before, while they are few; the pairs are many more.
    """
    expandable = a.where(F.col("op_group").isNotNull())
    if dedupe:
        expandable = expandable.where(F.col("job_operation").isNull())
    pairs = expandable.join(members, expandable["op_group"] == members["_m_group"], "inner").drop("_m_group")
    # Assignments that do not expand: no group, not expandable, or a group
    # without member operations (checked against the distinct groups only).
    groups = members.select("_m_group").distinct()
    not_expanded = a.where(F.col("op_group").isNull())
    if dedupe:
        not_expanded = not_expanded.unionByName(a.where(F.col("op_group").isNotNull() & F.col("job_operation").isNotNull()))
    no_members = expandable.join(groups, expandable["op_group"] == groups["_m_group"], "left_anti")
    return pairs.unionByName(not_expanded.unionByName(no_members), allowMissingColumns=True)


def _open_assignments(erp: Erp) -> DataFrame:
    return erp.emp_assignment.where(F.col("status") != F.lit("Closed"))


#: Dispatch rows that a task sorts at a time.
TASK_ROWS = 50_000


def list_tasks(erp: Erp) -> int:
    """Tasks to deal the rows of ``expanded_assignments`` to, by the number of assignments and members of each group.

    The rows repeat so much that their compressed size, by which Spark joins small tasks, says little about the memory they take.
    """
    members = erp.job_operation.groupBy(F.col("op_group").alias("_m_group")).agg(F.count(F.lit(1)).alias("_members"))
    a = _open_assignments(erp).groupBy("op_group").agg(F.count(F.lit(1)).alias("_n"))
    rows = a.join(members, a["op_group"] == members["_m_group"], "left").agg(F.sum(F.col("_n") * F.coalesce("_members", F.lit(1)))).first()[0]
    return (rows or 0) // TASK_ROWS + 1


def _requested_center() -> Column:
    """A row for each distinct center of a pair's own operation and its member."""
    return F.explode(F.array_distinct(F.array_compact(F.array("_own.work_center", "_mem.work_center")))).alias("requested_center")


def expanded_assignments(erp: Erp, dedupe: bool = False) -> DataFrame:
    """Per requested center, open assignments with each assigned group expanded.

    A pair (assignment, member) is listed under each distinct center of its
    own operation and its member.  Details come from the own operation if the
    assignment names one, else from the member.  ``dedupe=True`` expands only
    group-only assignments.
    """
    emp = erp.employee.select("employee", "first_name", "last_name",
                              F.col("shift").alias("employee_shift_code"))
    shifts = erp.work_shift.select(F.col("shift").alias("_shift"), F.col("shift_name").alias("employee_shift_name"))
    groups = erp.op_group.select(F.col("op_group").alias("_grp"), F.col("name").alias("op_group_name"))
    jobs = erp.job.select(F.col("job").alias("_job"), "order_quantity", "part_number")
    ops = erp.job_operation.join(jobs, erp.job_operation["job"] == jobs["_job"], "left").select(
        F.col("job_operation").alias("_op"), F.col("op_group").alias("_m_group"),
        F.struct("est_run_hrs", "job", "description", "work_center", "order_quantity", "part_number").alias("_details"))
    own = ops.select("_op", F.col("_details").alias("_own"))
    members = ops.select("_m_group", F.col("_op").alias("member_operation"), F.col("_details").alias("_mem"))
    a = _open_assignments(erp).select("assignment_id", "employee", "job_operation", "op_group", "status", "last_updated")
    a = a.join(emp, "employee", "inner")
    a = a.join(shifts, a["employee_shift_code"] == shifts["_shift"], "left")
    a = a.join(groups, a["op_group"] == groups["_grp"], "left")
    a = a.join(own, a["job_operation"] == own["_op"], "left").drop("_shift", "_grp", "_op")
    x = _assignment_members(a, members, dedupe).withColumn(
        "_shown", F.when(F.col("job_operation").isNotNull(), F.col("_own")).otherwise(F.col("_mem")))
    rows = x.select(
        _requested_center(), "assignment_id", "member_operation", "employee", "first_name",
        "last_name", "employee_shift_code", "employee_shift_name", "op_group", "job_operation",
        "last_updated", "status", "_shown.est_run_hrs", "_shown.job", "_shown.description", "op_group_name",
        "_shown.work_center", "_shown.order_quantity", "_shown.part_number",
        F.when(F.col("op_group").isNotNull() & F.col("job_operation").isNull(), 1).otherwise(0)
        .alias("es_grupo"))
    return numbered(rows, ["requested_center"], [
        F.col("employee").asc_nulls_first(), F.col("last_updated").desc_nulls_last(),
        F.col("assignment_id").asc_nulls_first(), F.col("member_operation").asc_nulls_first()],
        partitions=list_tasks(erp), size="list_size")


def dispatch_row_counts(erp: Erp) -> DataFrame:
    """Number of dispatch rows per requested center (no positions needed)."""
    center = F.struct("work_center")
    own = erp.job_operation.select(F.col("job_operation").alias("_op"), center.alias("_own"))
    members = erp.job_operation.select(F.col("op_group").alias("_m_group"), center.alias("_mem"))
    a = _open_assignments(erp).select("employee", "job_operation", "op_group").join(erp.employee.select("employee"), "employee", "left_semi")
    a = a.join(own, a["job_operation"] == own["_op"], "left").drop("_op")
    x = _assignment_members(a, members, dedupe=False).select(_requested_center())
    return x.groupBy("requested_center").agg(F.count(F.lit(1)).alias("row_count"))


def assignment_counts(erp: Erp) -> DataFrame:
    """Dispatch rows each work center's terminal would receive, 0 if none."""
    counts = dispatch_row_counts(erp)
    centers = erp.work_center.select("work_center")
    j = centers.join(counts, centers["work_center"] == counts["requested_center"], "left")
    return j.select("work_center", F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"))


# ------------------------------------------------------------- open workload

def center_backlog_hours(erp: Erp) -> DataFrame:
    """Open operations, open tasks and their estimated hours per work center."""
    ops = open_operations(erp)
    op_agg = ops.groupBy("work_center").agg(
        F.count(F.lit(1)).alias("open_operations"),
        F.sum("est_run_hrs").alias("backlog_hours"),
        F.sum(F.when(F.col("est_run_hrs").isNull(), 1).otherwise(0)).cast("long").alias("unestimated"))
    tasks = _with_task_key(ops, erp).select("work_center", "task_id", "name", "es_grupo").distinct() \
        .groupBy("work_center").agg(F.count(F.lit(1)).alias("open_tasks"))
    centers = erp.work_center.select("work_center")
    j = centers.join(op_agg, "work_center", "left").join(tasks, "work_center", "left")
    return j.select(
        "work_center",
        F.coalesce("open_operations", F.lit(0).cast("long")).alias("open_operations"),
        F.coalesce("open_tasks", F.lit(0).cast("long")).alias("open_tasks"),
        F.coalesce("backlog_hours", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("backlog_hours"),
        F.coalesce("unestimated", F.lit(0).cast("long")).alias("unestimated"))


def unassigned_open_operations(erp: Erp) -> DataFrame:
    """Open operations no active assignment covers, directly or through their group."""
    ops = open_operations(erp)
    act = erp.emp_assignment.where(F.col("status").isin(ACTIVE_ASSIGNMENT))
    direct = act.where(F.col("job_operation").isNotNull()).select(F.col("job_operation").alias("_d"))
    via_group = act.where(F.col("job_operation").isNull() & F.col("op_group").isNotNull()) \
        .select(F.col("op_group").alias("_g"))
    left = ops.join(direct, ops["job_operation"] == direct["_d"], "left_anti")
    left = left.join(via_group, left["op_group"] == via_group["_g"], "left_anti")
    return left.select("job_operation", "job", "op_group", "work_center", "est_run_hrs")
