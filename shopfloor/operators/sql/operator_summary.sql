-- Per UTC day, work center and operator full name: sessions, pieces, motor hours.
SELECT (l.record_date AT TIME ZONE 'UTC')::DATE AS session_date, l.work_center,
       e.first_name || ' ' || e.last_name AS full_name, count(*) AS sessions,
       sum(l.completed_quantity)::BIGINT AS pieces, sum(l.motor_time_seconds)::DOUBLE / 3600 AS motor_hours
FROM time_ledger l JOIN employee e ON l.employee = e.employee
GROUP BY ALL
