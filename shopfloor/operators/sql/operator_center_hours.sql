-- Booked hours per employee and work center, report-API and terminal rows apart.
SELECT employee, work_center, count(*) AS sessions,
       coalesce(sum(actual_run_hrs) FILTER (WHERE motor_time_seconds IS NULL), 0)::DECIMAL(20,4) AS api_hours,
       coalesce(sum(actual_run_hrs) FILTER (WHERE motor_time_seconds IS NOT NULL), 0)::DECIMAL(20,4) AS terminal_hours
FROM time_ledger GROUP BY ALL
