-- Daily report rows for every active (work_center, day) that has ledger rows.
SELECT l.work_center, (l.record_date AT TIME ZONE 'UTC')::DATE AS day,
       count(DISTINCT l.employee) AS operators, count(DISTINCT l.job_operation) AS operations,
       sum(l.completed_quantity)::BIGINT AS pieces, sum(l.motor_time_seconds)::BIGINT AS motor_seconds,
       sum(l.actual_run_hrs)::DECIMAL(20,4) AS total_hours,
       sum(l.actual_run_hrs)::DOUBLE / count(l.actual_run_hrs) AS mean_hours, max(l.record_date) AS last_activity
FROM time_ledger l JOIN work_center w ON l.work_center = w.work_center AND w.active
WHERE l.record_date IS NOT NULL
GROUP BY ALL
