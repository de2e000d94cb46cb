-- Successive bookings of an order at different work centers, and the wait between them in hours.
WITH steps AS (
  SELECT DISTINCT job_operation, job, sequence_number FROM job_operation WHERE job IS NOT NULL
), booked AS (
  SELECT s.job, s.sequence_number, t.record_id, t.record_date, t.work_center, epoch_us(t.record_date) AS us,
         CAST(t.actual_run_hrs * 3600000000 AS BIGINT) AS worked
  FROM time_ledger t JOIN steps s ON t.job_operation = s.job_operation
  WHERE t.record_date IS NOT NULL
), pairs AS (
  SELECT lag(work_center) OVER o AS from_center, work_center AS to_center,
         greatest(0, us - worked - lag(us) OVER o) AS wait, sequence_number < lag(sequence_number) OVER o AS back
  FROM booked
  WINDOW o AS (PARTITION BY job ORDER BY record_date, record_id, work_center NULLS FIRST, sequence_number NULLS FIRST)
)
SELECT from_center, to_center, count(*) AS moves, median(wait) / 3.6e9 AS median_wait_hours,
       sum(wait) / 3.6e9 AS total_wait_hours, count_if(back) AS returns
FROM pairs
WHERE from_center <> to_center
GROUP BY from_center, to_center
