"""Time-report ingestion and master-data loads.

Raw report bodies are decoded once into a VARIANT, checked in the API's order
(first failing rule wins), looked up against master data with set-based
joins, and turned into ledger rows and assignment updates.  Bulk loads of
operations and assignments quarantine bad rows instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import blank, lenient_decimal, number_prefix_text, saturated_decimal, try_cast, utc_day
from ..sources.schemas import REQUIRED_REPORT_FIELDS
from ..sources.tables import Erp

TEXT_FIELDS = {
    "Employee": "employee", "Job": "job", "Job_Operation": "job_operation", "Op_Group": "op_group",
    "Work_Center": "work_center", "Part_Number": "part_number", "Status": "status",
}
HOURS_FIELD = "Actual_Run_Hrs"
EXACT = "decimal(38,18)"


def _field(v: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", kind)


def _is_number(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _text(body: Column, v: Column, name: str) -> Column:
    """A top-level field as text; a number as written in the body.

    The decoded value is normalised (``1.50`` reads back as ``1.5``), so the
    literal is taken from the body: the last one of this name, as the decoder
    does, and only if it denotes the same value.
    """
    lit = F.try_element_at(F.regexp_extract_all(
        body, F.lit('"' + name + r'"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1)), F.lit(-1))
    number = _is_number(F.schema_of_variant(_field(v, name, "variant")))
    return F.coalesce(F.when(number, F.when(try_cast(lit, "double") == _field(v, name, "double"), lit)),
                      _field(v, name, "string"))


def parse_time_reports(raw: DataFrame, keys: tuple[str, ...] = ("ingest_id",),
                       keep_body: bool = False) -> DataFrame:
    """Decode report bodies: one row per body, typed fields, ``is_object`` flag.

    A body counts when it parses as a JSON object with at least one field and
    nothing else follows; otherwise every field is NULL.  Texts are taken as given; a number's text
    is its value written back.  ``hours`` is a number's value, a text's
    leading decimal number (``"1.5h"`` is 1.5), or 0; NULL when absent or
    null.  ``hours_exact`` keeps the exact decimal for rounding.
    """
    # Of a repeated field the last value counts; the parser refuses such bodies by default.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json("body")
    t = raw.select(*keys, "received_at", "body", v.alias("_v"))
    kind = F.schema_of_variant("_v")
    # The parser stops after the first value.  Text after it can't continue both a list and an object, so one of these fails.
    alone = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull() \
        & F.try_parse_json(F.concat(F.lit('{"":'), "body", F.lit("}"))).isNotNull()
    is_object = F.coalesce(kind.startswith("OBJECT<") & (kind != F.lit("OBJECT<>")) & alone, F.lit(False))
    t = t.withColumn("is_object", is_object).withColumn(
        "_v", F.when(F.col("is_object"), F.col("_v")))
    h = _field(F.col("_v"), HOURS_FIELD, "variant")
    h_kind = F.schema_of_variant(h)
    numeric = h_kind.startswith("DECIMAL") | h_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    h_text = _text(F.col("body"), F.col("_v"), HOURS_FIELD)
    hours_exact = (
        F.when(h.isNull() | (h_kind == F.lit("VOID")), F.lit(None).cast(EXACT))
        .when(numeric, F.coalesce(_field(F.col("_v"), HOURS_FIELD, EXACT),
                                  saturated_decimal(_field(F.col("_v"), HOURS_FIELD, "double"))))
        .when(h_kind.isin("DOUBLE", "FLOAT"),
              saturated_decimal(_field(F.col("_v"), HOURS_FIELD, "double")))
        .when(h_kind == F.lit("STRING"), lenient_decimal(h_text))
        .otherwise(F.lit(0).cast(EXACT)))
    ts_kind = F.schema_of_variant(_field(F.col("_v"), "Timestamp", "variant"))
    cols = [F.col(k) for k in keys] + [F.col("received_at"), F.col("is_object")]
    cols += [_text(F.col("body"), F.col("_v"), k).alias(c) for k, c in TEXT_FIELDS.items()
             if c not in ("status",)]
    cols += [
        h_text.alias("hours_text"),
        F.when(F.abs(hours_exact) > 10**15, try_cast(number_prefix_text(h_text), "double"))
        .otherwise(hours_exact.cast("double")).alias("hours"),
        _text(F.col("body"), F.col("_v"), "Status").alias("status"),
        F.when(ts_kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
               _field(F.col("_v"), "Timestamp", "bigint")).alias("device_uptime"),
        hours_exact.alias("hours_exact"),
    ]
    if keep_body:
        cols.append(F.col("body"))
    return t.select(*cols)


PARSED_COLUMNS = ["ingest_id", "received_at", "is_object", "employee", "job", "job_operation", "op_group",
                  "work_center", "part_number", "hours_text", "hours", "status", "device_uptime"]

FIELD_COLUMN = {
    "Employee": "employee", "Job": "job", "Job_Operation": "job_operation", "Work_Center": "work_center",
    "Part_Number": "part_number", "Actual_Run_Hrs": "hours_text", "Status": "status",
}


def content_reason(parsed: DataFrame) -> Column:
    """The first failing content rule of a parsed report, NULL if none."""
    r = F.when(~F.col("is_object"), F.lit("invalid_json"))
    for field in REQUIRED_REPORT_FIELDS:
        r = r.when(blank(FIELD_COLUMN[field]), F.lit(f"missing_{field}"))
    r = r.when(F.col("hours_exact") < 0, F.lit("negative_hours"))
    r = r.when(F.col("hours_exact") > 24, F.lit("hours_over_24"))
    return r


def validate_time_reports(parsed: DataFrame) -> DataFrame:
    """Every report with its first failing content rule (before any lookup)."""
    return parsed.withColumn("reject_reason", content_reason(parsed)) \
        .withColumn("valid", F.col("reject_reason").isNull())


def _with_key_flags(df: DataFrame, erp: Erp) -> DataFrame:
    """Flags telling whether each referenced master key exists (exact match)."""
    lookups = [
        ("employee", erp.employee.select("employee")),
        ("job_operation", erp.job_operation.select("job_operation")),
        ("job", erp.job.select("job")),
        ("work_center", erp.work_center.select("work_center")),
    ]
    out = df
    for col, keys in lookups:
        k = keys.select(F.col(col).alias(f"_k_{col}")).distinct()
        out = out.join(k, out[col] == k[f"_k_{col}"], "left") \
            .withColumn(f"_has_{col}", F.col(f"_k_{col}").isNotNull()).drop(f"_k_{col}")
    return out


API_LOOKUP_ORDER = [("employee", "employee_not_found"), ("job_operation", "operation_not_found"),
                    ("job", "job_not_found"), ("work_center", "work_center_not_found")]
PROC_LOOKUP_ORDER = [("job_operation", "operation_not_found"), ("employee", "employee_not_found"),
                     ("job", "job_not_found"), ("work_center", "work_center_not_found")]


def _missing_reason(order) -> Column:
    r = F.when(F.lit(False), F.lit(None).cast("string"))
    for col, reason in order:
        r = r.when(~F.col(f"_has_{col}"), F.lit(reason))
    return r


def with_missing_reference(parsed: DataFrame, erp: Erp) -> DataFrame:
    """Content-valid reports with ``missing``, the first referenced master record that doesn't exist."""
    valid = validate_time_reports(parsed).where(F.col("valid"))
    return _with_key_flags(valid, erp).select(*parsed.columns, _missing_reason(API_LOOKUP_ORDER).alias("missing"))


def reference_check_reports(parsed: DataFrame, erp: Erp) -> DataFrame:
    """For content-valid reports, the first referenced master record missing."""
    return with_missing_reference(parsed, erp).select("ingest_id", "missing")


def ingest_decisions(parsed: DataFrame, erp: Erp, as_of: str, keys: tuple[str, ...] = ("ingest_id",)) -> DataFrame:
    """The API's decision for every report: accepted, or the first reject reason.

    Accepted rows carry the ledger fields: record_id = ingest_id, hours rounded
    half up to 4 places, record_date = received_at else ``as_of``.
    """
    v = validate_time_reports(parsed)
    flagged = _with_key_flags(v, erp)
    reason = F.coalesce(F.col("reject_reason"), _missing_reason(API_LOOKUP_ORDER))
    d = flagged.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    acc = F.col("accepted")
    record_id = F.col("ingest_id") if "ingest_id" in keys else F.lit(None).cast("long")
    extra = [F.when(~acc, F.col("body")).alias("body")] if "body" in parsed.columns else []
    return d.select(
        *keys, "accepted", "reject_reason", *extra,
        F.when(acc, record_id).alias("record_id"),
        F.when(acc, try_cast(F.round(F.col("hours_exact"), 4), "decimal(10,4)")).alias("actual_run_hrs"),
        F.when(acc, F.coalesce(F.col("received_at"), F.lit(as_of).cast("timestamp"))).alias("record_date"),
        "received_at", "employee", "job", "job_operation", "op_group", "work_center", "part_number", "status")


def record_actual_decisions(parsed: DataFrame, erp: Erp, as_of: str) -> DataFrame:
    """The stored procedure's decision for complete reports (others are not output).

    No range test on hours; hours that do not fit DECIMAL(10,4) fail the call.
    Then the operation is checked, then the other references.
    """
    complete = parsed.where(F.col("is_object"))
    for field in REQUIRED_REPORT_FIELDS:
        complete = complete.where(~blank(FIELD_COLUMN[field]))
    hours = try_cast(F.round(F.col("hours_exact"), 4), "decimal(10,4)")
    flagged = _with_key_flags(complete.withColumn("_hours", hours), erp)
    reason = F.when(F.col("_hours").isNull(), F.lit("hours_out_of_range")).otherwise(
        _missing_reason(PROC_LOOKUP_ORDER))
    d = flagged.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    acc = F.col("accepted")
    return d.select(
        "ingest_id", "accepted", "reject_reason",
        F.when(acc, F.col("ingest_id")).alias("record_id"),
        F.when(acc, F.col("_hours")).alias("actual_run_hrs"),
        F.when(acc, F.coalesce(F.col("received_at"), F.lit(as_of).cast("timestamp"))).alias("record_date"),
        "received_at", "employee", "job", "job_operation", "op_group", "work_center", "part_number", "status")


DECISION_COLUMNS = ["ingest_id", "accepted", "reject_reason", "record_id", "actual_run_hrs"]

LEDGER_COLUMNS = ["record_id", "employee", "job", "job_operation", "op_group", "work_center", "part_number",
                  "actual_run_hrs", "status", "record_date", "recorded_by", "order_quantity",
                  "completed_quantity", "motor_time_seconds"]


def ledger_rows(decisions: DataFrame, with_group: bool, recorded_by: str) -> DataFrame:
    """Accepted decisions as ledger rows with their UTC record day."""
    return ledger_row(decisions.where(F.col("accepted")), with_group, recorded_by)


def ledger_row(decisions: DataFrame, with_group: bool, recorded_by: str, *others: str) -> DataFrame:
    return decisions.select(
        *others, "record_id", "employee", "job", "job_operation",
        (F.col("op_group") if with_group else F.lit(None).cast("string")).alias("op_group"),
        "work_center", "part_number", "actual_run_hrs", "status", "record_date",
        F.lit(recorded_by).alias("recorded_by"),
        F.lit(None).cast("int").alias("order_quantity"), F.lit(None).cast("int").alias("completed_quantity"),
        F.lit(None).cast("int").alias("motor_time_seconds"),
        utc_day("record_date").alias("record_day"))


def _completions(decisions: DataFrame) -> DataFrame:
    """Latest record time per (employee, operation) of accepted Completed reports.

    Pre-aggregated to one row per pair before it meets the assignments.
    """
    return (decisions.where(F.col("accepted") & (F.col("status") == F.lit("Completed")))
            .groupBy(F.col("employee").alias("_e"), F.col("job_operation").alias("_o"))
            .agg(F.max("record_date").alias("_done_at")))


def complete_assignments(assignments: DataFrame, decisions: DataFrame, profile: str) -> DataFrame:
    """New assignment snapshot after bookings.

    ``api``: every assignment of a completed report's (employee, operation)
    becomes Completed with ``last_updated`` = latest report time, even Closed
    ones.  ``proc``: not-NULL, not-Closed assignments become Completed with
    ``completed_date`` = latest report time.  Group-only assignments never
    match.  ``changed`` tells which rows were hit.
    """
    c = _completions(decisions)
    j = assignments.join(c, (assignments["employee"] == c["_e"]) & (assignments["job_operation"] == c["_o"]),
                         "left")
    hit = F.col("_done_at").isNotNull()
    if profile == "proc":
        hit = hit & F.col("status").isNotNull() & (F.col("status") != F.lit("Closed"))
    out = []
    for name in assignments.columns:
        if name == "status":
            out.append(F.when(hit, F.lit("Completed")).otherwise(F.col("status")).alias("status"))
        elif name == "last_updated" and profile == "api":
            out.append(F.when(hit, F.col("_done_at")).otherwise(F.col("last_updated")).alias("last_updated"))
        elif name == "completed_date" and profile == "proc":
            out.append(F.when(hit, F.col("_done_at")).otherwise(F.col("completed_date")).alias("completed_date"))
        else:
            out.append(F.col(name))
    return j.select(*out, F.coalesce(hit, F.lit(False)).alias("changed"))


# ------------------------------------------------------------- master loads

def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    r = F.when(checks[0][0], F.lit(checks[0][1]))
    for cond, reason in checks[1:]:
        r = r.when(cond, F.lit(reason))
    return r


def _duplicated(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, counted with a partial aggregate."""
    return df.groupBy(key).count().where(F.col("count") > 1).select(F.col(key).alias(f"_dup_{key}"))


def _absent(df: DataFrame, col: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_key).alias(f"_p_{flag}")).distinct()
    return df.join(keys, df[col] == keys[f"_p_{flag}"], "left") \
        .withColumn(flag, F.col(col).isNotNull() & F.col(f"_p_{flag}").isNull()).drop(f"_p_{flag}")


def load_operation_rows(incoming: DataFrame, erp: Erp, as_of: str) -> DataFrame:
    """Check incoming operations: each row accepted or rejected with the first reason."""
    d = _duplicated(incoming, "job_operation")
    x = incoming.join(d, incoming["job_operation"] == d["_dup_job_operation"], "left") \
        .withColumn("_dup", F.col("_dup_job_operation").isNotNull())
    x = _absent(x, "job", erp.job, "job", "_no_job")
    x = _absent(x, "op_group", erp.op_group, "op_group", "_no_group")
    x = _absent(x, "work_center", erp.work_center, "work_center", "_no_wc")
    too_long = ((F.length("job_operation") > 100) | (F.length("work_center") > 100) | (F.length("job") > 50)
                | (F.length("op_group") > 50) | (F.length("description") > 500))
    reason = _first_reason([
        (blank("job_operation") | blank("job") | blank("work_center"), "missing_required"),
        (F.coalesce(too_long, F.lit(False)), "too_long"),
        (F.col("_dup"), "duplicate_key"),
        (F.col("_no_job"), "job_not_found"),
        (F.col("_no_group"), "group_not_found"),
        (F.col("_no_wc"), "work_center_not_found"),
    ])
    now = F.lit(as_of).cast("timestamp")
    x = x.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    acc = F.col("accepted")
    cols = []
    for c in incoming.columns:
        if c in ("created_date", "last_modified"):
            cols.append(F.when(acc, F.coalesce(F.col(c), now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return x.select(*cols, "accepted", "reject_reason")


def load_assignment_rows(incoming: DataFrame, erp: Erp, as_of: str) -> DataFrame:
    """Check incoming assignments: each row accepted or rejected with the first reason."""
    d = _duplicated(incoming, "assignment_id")
    x = incoming.join(d, incoming["assignment_id"] == d["_dup_assignment_id"], "left") \
        .withColumn("_dup", F.col("_dup_assignment_id").isNotNull())
    x = _absent(x, "employee", erp.employee, "employee", "_no_emp")
    x = _absent(x, "job_operation", erp.job_operation, "job_operation", "_no_op")
    x = _absent(x, "op_group", erp.op_group, "op_group", "_no_group")
    x = _absent(x, "work_center", erp.work_center, "work_center", "_no_wc")
    reason = _first_reason([
        (blank("employee") | blank("work_center"), "missing_required"),
        (F.col("_dup"), "duplicate_key"),
        (F.col("_no_emp"), "employee_not_found"),
        (F.col("_no_op"), "operation_not_found"),
        (F.col("_no_group"), "group_not_found"),
        (F.col("_no_wc"), "work_center_not_found"),
    ])
    now = F.lit(as_of).cast("timestamp")
    x = x.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())
    acc = F.col("accepted")
    cols = []
    for c in incoming.columns:
        if c in ("last_updated", "assigned_date"):
            cols.append(F.when(acc, F.coalesce(F.col(c), now)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return x.select(*cols, "accepted", "reject_reason")


# Column limits and required columns of the master tables, as the ERP schema
# declares them (VARCHAR lengths), with the parent each reference must name.
MASTER_RULES = {
    "employee": {"required": ["employee", "first_name", "last_name"],
                 "lengths": {"employee": 50, "first_name": 100, "last_name": 100, "shift": 10, "email": 100,
                             "phone": 20},
                 "references": {}},
    "work_shift": {"required": ["shift", "shift_name"], "lengths": {"shift": 10, "shift_name": 100},
                   "references": {}},
    "work_center": {"required": ["work_center"],
                    "lengths": {"work_center": 100, "description": 500, "location": 200}, "references": {}},
    "job": {"required": ["job", "part_number", "order_quantity"],
            "lengths": {"job": 50, "part_number": 100, "customer": 200, "job_status": 50}, "references": {}},
    "op_group": {"required": ["op_group", "name"], "lengths": {"op_group": 50, "name": 200, "description": 500},
                 "references": {}},
    "center_device": {"required": ["device_id", "work_center"],
                      "lengths": {"device_id": 100, "work_center": 100, "device_name": 200, "device_type": 50,
                                  "mac_address": 20, "ip_address": 50},
                      "references": {"work_center": "work_center"}},
}


def load_master_rows(incoming: DataFrame, erp: Erp, name: str, as_of: str) -> DataFrame:
    """Check incoming rows of a master table (employees, shifts, centers, jobs,
    groups, terminals): missing required values, values over the column
    length, repeated keys (all copies), then references.  Accepted rows get
    ``as_of`` in absent creation and modification times.
    """
    rules = MASTER_RULES[name]
    key = incoming.columns[0]
    d = _duplicated(incoming, key)
    x = incoming.join(d, incoming[key] == d[f"_dup_{key}"], "left").withColumn("_dup", F.col(f"_dup_{key}").isNotNull())
    checks = []
    missing = F.lit(False)
    types = dict(incoming.dtypes)
    for c in rules["required"]:
        if c not in types:
            missing = F.lit(True)
        else:
            missing = missing | (F.col(c).isNull() if types[c] != "string" else blank(c))
    checks.append((missing, "missing_required"))
    too_long = F.lit(False)
    for c, n in rules["lengths"].items():
        if c in types:
            too_long = too_long | F.coalesce(F.length(c) > n, F.lit(False))
    checks.append((too_long, "too_long"))
    checks.append((F.col("_dup"), "duplicate_key"))
    for col, parent in rules["references"].items():
        flag = f"_no_{col}"
        x = _absent(x, col, getattr(erp, parent), parent, flag)
        checks.append((F.col(flag), f"{parent}_not_found"))
    now = F.lit(as_of).cast("timestamp")
    x = x.withColumn("reject_reason", _first_reason(checks)).withColumn("accepted", F.col("reject_reason").isNull())
    cols = [F.when(F.col("accepted"), F.coalesce(F.col(c), now)).otherwise(F.col(c)).alias(c)
            if c in ("created_date", "last_modified", "registered_date") else F.col(c) for c in incoming.columns]
    return x.select(*cols, "accepted", "reject_reason")


# ----------------------------------------------------------------- monitoring

def resent_reports(raw: DataFrame) -> DataFrame:
    """Report bodies received more than once (byte-equal), with first and last id."""
    return (raw.where(F.col("body").isNotNull()).groupBy("body")
            .agg(F.min("ingest_id").alias("first_ingest_id"), F.max("ingest_id").alias("last_ingest_id"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_ingest_id", "last_ingest_id", "copies"))


def ingest_quality_daily(decisions: DataFrame) -> DataFrame:
    """Reports per UTC receipt day and outcome, with accepted hours."""
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.col("reject_reason"))
    return (decisions.withColumn("day", utc_day("received_at")).withColumn("outcome", outcome)
            .groupBy("day", "outcome")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum("actual_run_hrs").cast("decimal(20,4)").alias("hours")))
