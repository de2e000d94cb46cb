WITH booked AS (SELECT job_operation, sum(actual_run_hrs) AS hours FROM time_ledger GROUP BY job_operation),
pace AS (
  SELECT work_center, sum(actual_run_hrs)::DOUBLE / 28 AS pace FROM time_ledger
  WHERE record_date >= TIMESTAMPTZ '2026-02-04 00:00:00+00' AND record_date < TIMESTAMPTZ '2026-03-04 00:00:00+00'
  GROUP BY work_center),
work AS (
  SELECT o.job, j.due_date, o.work_center, o.job_operation,
         greatest(coalesce(o.est_run_hrs, 0) - coalesce(b.hours, 0), 0) AS hours
  FROM job_operation o JOIN job j USING (job) LEFT JOIN booked b USING (job_operation)
  WHERE j.job_status IN ('Open', 'In_Progress') AND o.operation_status IN ('Not_Started', 'In_Progress')),
queue AS (
  SELECT *, sum(hours) OVER (PARTITION BY work_center ORDER BY due_date NULLS LAST, job_operation ROWS UNBOUNDED PRECEDING)::DOUBLE AS until_done
  FROM work),
done AS (SELECT q.*, CASE WHEN p.pace > 0 THEN q.until_done / p.pace END AS days FROM queue q LEFT JOIN pace p USING (work_center)),
orders AS (
  SELECT job, due_date, sum(hours) AS remaining_hours, CASE WHEN count(days) = count(*) THEN max(days) END AS days_to_finish
  FROM done GROUP BY job, due_date)
SELECT *, epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') + days_to_finish * 86400000000 > epoch_us(due_date) AS late FROM orders
