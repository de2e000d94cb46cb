-- Per job: operations, complete ones, estimated and booked hours, pieces booked.
WITH b AS (
    SELECT job_operation, sum(actual_run_hrs) AS booked, sum(completed_quantity) AS pieces
    FROM time_ledger GROUP BY ALL
), o AS (
    SELECT o.job, count(*) AS operations, count(*) FILTER (WHERE o.operation_status = 'Complete') AS complete,
           sum(o.est_run_hrs) AS est_hours, sum(b.booked) AS booked_hours, sum(b.pieces) AS pieces_booked
    FROM job_operation o LEFT JOIN b ON o.job_operation = b.job_operation GROUP BY ALL
)
SELECT j.job, j.job_status, coalesce(o.operations, 0) AS operations, coalesce(o.complete, 0) AS complete,
       coalesce(o.est_hours, 0)::DECIMAL(20,2) AS est_hours, coalesce(o.booked_hours, 0)::DECIMAL(20,4) AS booked_hours,
       coalesce(o.pieces_booked, 0)::BIGINT AS pieces_booked
FROM job j LEFT JOIN o ON j.job = o.job
