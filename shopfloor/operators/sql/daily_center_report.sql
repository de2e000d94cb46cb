-- Per active work center and UTC day 2026-02-04..2026-03-03: operators, operations,
-- pieces, motor seconds, hours, mean hours and last activity; idle days kept.
WITH days AS (
    SELECT w.work_center, d::DATE AS day
    FROM work_center w, range(DATE '2026-02-04', DATE '2026-03-04', INTERVAL 1 DAY) r(d)
    WHERE w.active
), m AS (
    SELECT work_center, (record_date AT TIME ZONE 'UTC')::DATE AS day,
           count(DISTINCT employee) AS operators, count(DISTINCT job_operation) AS operations,
           sum(completed_quantity)::BIGINT AS pieces, sum(motor_time_seconds)::BIGINT AS motor_seconds,
           sum(actual_run_hrs)::DECIMAL(20,4) AS total_hours,
           sum(actual_run_hrs)::DOUBLE / count(actual_run_hrs) AS mean_hours,
           max(record_date) AS last_activity
    FROM time_ledger GROUP BY ALL
)
SELECT days.work_center, days.day, coalesce(m.operators, 0) AS operators,
       coalesce(m.operations, 0) AS operations, m.pieces, m.motor_seconds, m.total_hours,
       m.mean_hours, m.last_activity
FROM days LEFT JOIN m ON days.work_center = m.work_center AND days.day = m.day
