-- Open operations no active assignment covers directly or through their group.
WITH ops AS (
    SELECT o.* FROM job_operation o JOIN job j ON o.job = j.job
    WHERE j.job_status IN ('Open', 'In_Progress') AND o.operation_status IN ('Not_Started', 'In_Progress')
), act AS (SELECT * FROM emp_assignment WHERE status IN ('Assigned', 'In_Progress'))
SELECT job_operation, job, op_group, work_center, est_run_hrs FROM ops
WHERE NOT EXISTS (SELECT 1 FROM act WHERE act.job_operation = ops.job_operation)
  AND NOT EXISTS (SELECT 1 FROM act WHERE act.job_operation IS NULL AND act.op_group = ops.op_group)
