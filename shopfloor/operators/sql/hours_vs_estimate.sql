-- Booked against estimated hours per work center and task over all operations.
WITH ops AS (
    SELECT o.job_operation, o.work_center, o.est_run_hrs, coalesce(g.op_group, o.job_operation) AS task_id
    FROM job_operation o LEFT JOIN op_group g ON o.op_group = g.op_group
), b AS (
    SELECT job_operation, sum(actual_run_hrs) AS booked FROM time_ledger GROUP BY ALL
), t AS (
    SELECT ops.work_center, ops.task_id, sum(ops.est_run_hrs)::DECIMAL(20,2) AS est_hours,
           coalesce(sum(b.booked), 0)::DECIMAL(20,4) AS booked_hours
    FROM ops LEFT JOIN b ON ops.job_operation = b.job_operation GROUP BY ALL
)
SELECT work_center, task_id, est_hours, booked_hours, (booked_hours - est_hours)::DECIMAL(21,4) AS difference,
       CASE WHEN est_hours <> 0 THEN booked_hours::DOUBLE / est_hours::DOUBLE END AS ratio
FROM t
