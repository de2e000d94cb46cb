-- Per active center: staffing from active assignments and 2026-02-16's booked hours,
-- with the view's total multiplied by the number of active assignment rows.
WITH a AS (
    SELECT work_center, count(DISTINCT employee) AS active_employees,
           count(DISTINCT job_operation) AS operations_in_progress, count(*) AS n
    FROM emp_assignment WHERE status IN ('Assigned', 'In_Progress') GROUP BY ALL
), l AS (
    SELECT work_center, sum(actual_run_hrs)::DOUBLE / count(*) AS avg_actual_hours,
           max(record_date) AS last_activity, sum(actual_run_hrs)::DECIMAL(20,4) AS booked_hours
    FROM time_ledger
    WHERE record_date >= TIMESTAMPTZ '2026-02-16 00:00:00+00' AND record_date < TIMESTAMPTZ '2026-02-17 00:00:00+00'
    GROUP BY ALL
)
SELECT w.work_center, w.description, coalesce(a.active_employees, 0) AS active_employees,
       coalesce(a.operations_in_progress, 0) AS operations_in_progress, l.avg_actual_hours,
       l.last_activity, (l.booked_hours * coalesce(a.n, 1))::DECIMAL(30,4) AS total_hours_today,
       l.booked_hours
FROM work_center w LEFT JOIN a ON w.work_center = a.work_center LEFT JOIN l ON w.work_center = l.work_center
WHERE w.active
