"""Declared schemas of the shop-floor tables.

Every scan goes through these types, so a file written with a drifting schema
fails loudly instead of being silently re-inferred.  Times are UTC instants
(``TimestampType`` with the session zone pinned to UTC).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S = StringType()
I = IntegerType()
L = LongType()
B = BooleanType()
T = TimestampType()
EST = DecimalType(10, 2)
HOURS = DecimalType(10, 4)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


WORK_SHIFT = _schema(
    ("shift", S), ("shift_name", S), ("start_time", S), ("end_time", S),
    ("active", B), ("created_date", T),
)

WORK_CENTER = _schema(
    ("work_center", S), ("description", S), ("location", S),
    ("capacity_per_hour", I), ("setup_time_minutes", I), ("active", B),
    ("created_date", T),
)

CENTER_DEVICE = _schema(
    ("device_id", S), ("work_center", S), ("device_name", S), ("device_type", S),
    ("mac_address", S), ("ip_address", S), ("last_heartbeat", T), ("active", B),
    ("registered_date", T),
)

EMPLOYEE = _schema(
    ("employee", S), ("first_name", S), ("last_name", S), ("shift", S),
    ("email", S), ("phone", S), ("active", B), ("hire_date", T),
    ("created_date", T), ("last_modified", T),
)

JOB = _schema(
    ("job", S), ("part_number", S), ("order_quantity", I), ("customer", S),
    ("due_date", T), ("priority", I), ("job_status", S), ("created_date", T),
    ("closed_date", T), ("last_modified", T),
)

OP_GROUP = _schema(
    ("op_group", S), ("name", S), ("description", S), ("sequence_order", I),
    ("active", B), ("created_date", T),
)

JOB_OPERATION = _schema(
    ("job_operation", S), ("job", S), ("op_group", S), ("work_center", S),
    ("description", S), ("sequence_number", I), ("est_run_hrs", EST),
    ("est_setup_minutes", I), ("operation_status", S), ("created_date", T),
    ("last_modified", T),
)

EMP_ASSIGNMENT = _schema(
    ("assignment_id", L), ("employee", S), ("job_operation", S), ("op_group", S),
    ("work_center", S), ("status", S), ("last_updated", T), ("assigned_date", T),
    ("completed_date", T),
)

TIME_LEDGER = _schema(
    ("record_id", L), ("employee", S), ("job", S), ("job_operation", S),
    ("op_group", S), ("work_center", S), ("part_number", S),
    ("actual_run_hrs", HOURS), ("status", S), ("record_date", T),
    ("recorded_by", S), ("order_quantity", I), ("completed_quantity", I),
    ("motor_time_seconds", I),
)

RAW_REPORT = _schema(("ingest_id", L), ("received_at", T), ("body", S))

TERMINAL_EVENT = _schema(
    ("device_id", S), ("seq", L), ("ts", T), ("work_center", S), ("kind", S),
    ("level", B), ("employee", S), ("jobs", ArrayType(S)),
    ("job_operations", ArrayType(S)), ("op_group", S), ("part_number", S),
    ("order_quantity", I), ("received_at", T),
)

TERMINAL_BOOKING = _schema(
    ("record_id", L), ("employee", S), ("job_operation", S), ("work_center", S),
    ("actual_run_hrs", HOURS), ("status", S), ("record_date", T),
)

TABLES: dict[str, StructType] = {
    "work_shift": WORK_SHIFT,
    "work_center": WORK_CENTER,
    "center_device": CENTER_DEVICE,
    "employee": EMPLOYEE,
    "job": JOB,
    "op_group": OP_GROUP,
    "job_operation": JOB_OPERATION,
    "emp_assignment": EMP_ASSIGNMENT,
    "time_ledger": TIME_LEDGER,
    "raw_report": RAW_REPORT,
    "terminal_event": TERMINAL_EVENT,
    "terminal_booking": TERMINAL_BOOKING,
}

# Time-report body fields, spelled as the terminals send them.
REPORT_FIELDS = (
    "Employee", "Job", "Job_Operation", "Op_Group", "Work_Center",
    "Part_Number", "Actual_Run_Hrs", "Status", "Timestamp",
)
# Fields a report must carry, in the order the API checks them.
REQUIRED_REPORT_FIELDS = (
    "Employee", "Job", "Job_Operation", "Work_Center", "Part_Number",
    "Actual_Run_Hrs", "Status",
)
