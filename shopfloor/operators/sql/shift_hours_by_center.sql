WITH coded AS (
  SELECT l.work_center, s.shift, s.shift_name, l.actual_run_hrs AS hours, (l.record_date AT TIME ZONE 'UTC')::TIME AS clock,
         TRY_CAST(s.start_time AS TIME) AS from_time, TRY_CAST(s.end_time AS TIME) AS to_time
  FROM time_ledger l
  LEFT JOIN (SELECT employee, any_value(shift) AS shift FROM employee GROUP BY employee) e ON e.employee = l.employee
  LEFT JOIN (SELECT DISTINCT ON (shift) * FROM work_shift) s ON s.shift = e.shift
), placed AS (
  SELECT *, CASE WHEN to_time > from_time THEN clock >= from_time AND clock < to_time
                 ELSE NOT (clock >= to_time AND clock < from_time) END AS inside
  FROM coded
)
SELECT work_center, shift, shift_name, count(*) AS sessions,
       coalesce(sum(hours), 0)::DECIMAL(20, 4) AS booked_hours,
       coalesce(sum(hours) FILTER (inside), 0)::DECIMAL(20, 4) AS in_shift_hours,
       coalesce(sum(hours) FILTER (NOT inside), 0)::DECIMAL(20, 4) AS outside_hours
FROM placed
GROUP BY work_center, shift, shift_name
