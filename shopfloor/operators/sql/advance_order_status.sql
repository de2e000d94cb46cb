-- Statuses of operations and of their jobs after all booked work.
WITH booked AS (
  SELECT job_operation, sum(completed_quantity) AS pieces,
         count(*) FILTER (WHERE completed_quantity IS NULL AND status = 'Completed') AS finished
  FROM time_ledger GROUP BY job_operation
), jobs AS (
  SELECT job, max(order_quantity) AS quantity FROM job GROUP BY job
), operations AS (
  SELECT o.job_operation, o.job,
         CASE WHEN b.finished > 0 OR b.pieces >= j.quantity THEN 'Complete'
              WHEN o.operation_status = 'Not_Started' AND b.finished IS NOT NULL THEN 'In_Progress'
              ELSE o.operation_status END AS operation_status
  FROM job_operation o LEFT JOIN booked b ON o.job_operation = b.job_operation LEFT JOIN jobs j ON o.job = j.job
), progress AS (
  SELECT job, count(*) AS n, count(*) FILTER (WHERE operation_status = 'Complete') AS complete,
         count(*) FILTER (WHERE operation_status IN ('In_Progress', 'Complete')) AS begun
  FROM operations GROUP BY job
), statuses AS (
  SELECT j.job, max(CASE WHEN j.job_status IN ('Open', 'In_Progress') AND p.n = p.complete THEN 'Closed'
                         WHEN j.job_status = 'Open' AND p.begun > 0 THEN 'In_Progress'
                         ELSE j.job_status END) AS job_status
  FROM job j LEFT JOIN progress p ON j.job = p.job GROUP BY j.job
)
SELECT o.job_operation, o.job, o.operation_status, s.job_status
FROM operations o LEFT JOIN statuses s ON o.job = s.job
