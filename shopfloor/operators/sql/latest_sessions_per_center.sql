-- The ten newest production sessions of each work center.
SELECT l.work_center,
       row_number() OVER (PARTITION BY l.work_center ORDER BY l.record_date DESC, l.record_id DESC)::INTEGER AS rank,
       l.record_id, e.first_name || ' ' || e.last_name AS full_name, l.job_operation, l.actual_run_hrs,
       (l.record_date AT TIME ZONE 'UTC')::DATE AS session_date
FROM time_ledger l JOIN employee e ON l.employee = e.employee
QUALIFY rank <= 10
