-- The ten newest production sessions.
SELECT row_number() OVER (ORDER BY l.record_date DESC, l.record_id DESC)::INTEGER AS rank,
       l.record_id, e.first_name || ' ' || e.last_name AS full_name, l.work_center, l.job_operation,
       l.actual_run_hrs, (l.record_date AT TIME ZONE 'UTC')::DATE AS session_date,
       strftime(l.record_date AT TIME ZONE 'UTC', '%H:%M:%S') AS session_time
FROM time_ledger l JOIN employee e ON l.employee = e.employee
QUALIFY rank <= 10
