-- Ledger rows of known employees with full name, UTC session date and time of day.
SELECT l.record_id, l.employee, e.first_name || ' ' || e.last_name AS full_name, l.job, l.job_operation,
       l.work_center, l.order_quantity, l.completed_quantity, l.motor_time_seconds, l.actual_run_hrs,
       l.status, (l.record_date AT TIME ZONE 'UTC')::DATE AS session_date,
       strftime(l.record_date AT TIME ZONE 'UTC', '%H:%M:%S') AS session_time
FROM time_ledger l JOIN employee e ON l.employee = e.employee
